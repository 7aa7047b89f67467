"""Sources and sinks: stored tables, the CSV export feed and CSV folders."""
