"""Jobs that chain operators and write their outputs to a folder."""
