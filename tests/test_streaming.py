"""Streams end equal to the batch jobs, across restarts and replayed batches."""

from __future__ import annotations

import os
import random

from fixtures import raw_frame, raw_row
from pyspark.sql import functions as F
from rowcompare import diff_rows

from tallyspark.operators import cleaning, slices
from tallyspark.plans.publish_job import publish_dashboard, published_tables
from tallyspark.schema import CLEAN_COLUMNS, LOADED_RAW_SCHEMA, RAW_COLUMNS
from tallyspark.sources import landing
from tallyspark.sources.tables import landing_lines, raw_transactions
from tallyspark.streaming.incremental import TransactionStreamTables, start_landing_stream, start_transaction_stream
from tallyspark.streaming.live_dashboard import LiveDashboard, replaced_sales, start_dashboard_stream


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _stage(raw, source, months):
    part = raw.where(F.date_format("loaded_at", "yyyy-MM").isin(months))
    part.coalesce(1).write.mode("overwrite").parquet(os.path.join(source, "-".join(months)))


def test_transaction_stream_restart_and_replay(spark, small_dir, scratch_dir):
    raw = raw_transactions(spark, small_dir).select(*LOADED_RAW_SCHEMA.fieldNames())
    months = sorted(r[0] for r in raw.select(F.date_format("loaded_at", "yyyy-MM")).distinct().collect())
    source = os.path.join(scratch_dir, "arrivals")
    tables_dir = os.path.join(scratch_dir, "tables")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    chunks = [months[i : i + 4] for i in range(0, len(months), 4)]
    half = len(chunks) // 2
    for chunk in chunks[:half]:
        _stage(raw, source, chunk)

    query, tables = start_transaction_stream(spark, source + "/*", raw.schema, tables_dir, checkpoint, refresh_every=3)
    query.awaitTermination()
    for chunk in chunks[half:]:
        _stage(raw, source, chunk)

    # Simulate a stop after the last batch wrote its output but before it was committed.
    query, tables = start_transaction_stream(spark, source + "/*", raw.schema, tables_dir, checkpoint)
    query.awaitTermination()
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    query, tables = start_transaction_stream(spark, source + "/*", raw.schema, tables_dir, checkpoint)
    query.awaitTermination()

    assert _same(tables.returns_table(), cleaning.split_returns(raw))
    want = cleaning.clean_transactions(raw)
    assert _same(tables.dedup_table().select(*RAW_COLUMNS, "ingest_seq"), want.dedup)
    assert _same(tables.clean_table().select(*CLEAN_COLUMNS), want.table())


def test_landing_stream_whole_files(spark, small_dir, scratch_dir):
    lines = landing_lines(spark, small_dir)
    source = os.path.join(scratch_dir, "arrivals")
    lines.repartition(4, "file_path").write.parquet(source)
    schema = lines.schema
    query, tables = start_landing_stream(
        spark, source, schema, os.path.join(scratch_dir, "tables"),
        os.path.join(scratch_dir, "checkpoint"), files_per_batch=2,
    )
    query.awaitTermination()
    typed, quarantine = landing.ingest(lines.select(*schema.fieldNames()))
    assert _same(tables.typed_table(), typed)
    assert _same(tables.quarantine_table(), quarantine)


def test_landing_batches_can_be_bounded_by_size(spark, small_dir, scratch_dir):
    lines = landing_lines(spark, small_dir)
    source, out = os.path.join(scratch_dir, "arrivals"), os.path.join(scratch_dir, "tables")
    lines.repartition(4, "file_path").write.parquet(source)
    query, tables = start_landing_stream(spark, source, lines.schema, out, os.path.join(scratch_dir, "checkpoint"), bytes_per_batch=2**25)
    query.awaitTermination()
    assert [name for name in os.listdir(os.path.join(out, "typed")) if name.startswith("batch_id")] == ["batch_id=0"]
    assert _same(tables.typed_table(), landing.ingest(lines)[0])


def test_base_follows_the_batches_and_old_snapshots_go(spark, scratch_dir):
    empty = raw_frame(spark, [])
    tables = TransactionStreamTables(spark, scratch_dir, empty.schema, compact_after=2)
    assert tables.clean_table().count() == tables.dedup_table().count() == 0
    for batch in range(5):
        # T0 comes with every batch, each time as an earlier delivery than before.
        rows = [raw_row(100 - batch, "T0", "2023-01-02", 1000.0 * batch), raw_row(200 + batch, f"T{batch + 1}", "2023-01-03", 5000.0)]
        tables.write_batch(raw_frame(spark, rows), batch)
        assert not os.path.exists(os.path.join(scratch_dir, "clean"))
        first = {row.transaction_id: row.ingest_seq for row in tables.dedup_table().collect()}
        assert first == {"T0": 100 - batch} | {f"T{k + 1}": 200 + k for k in range(batch + 1)}
    bases = sorted(name.split(".")[0] for name in os.listdir(os.path.join(scratch_dir, "base")))
    assert bases == ["version=1", "version=3"]
    tables.write_batch(raw_frame(spark, rows), 4)  # the last batch again, as after a restart
    for batch in range(5, 8):
        assert tables.clean_table().count() == tables.clean_table().count() > 0
        tables.write_batch(raw_frame(spark, [raw_row(300 + batch, f"T{batch + 1}", "2023-01-04", 5000.0)]), batch)
    assert tables.clean_table().where("transaction_id = 'T8'").count() == 1
    assert len(os.listdir(os.path.join(scratch_dir, "clean"))) == 2


def test_live_dashboard_equals_a_fresh_one_after_every_batch(spark, scratch_dir):
    """Replaced sales, repeated lines, returns, missing ids, moving trim bounds and a replayed batch."""
    schema = raw_frame(spark, []).schema
    live = LiveDashboard(TransactionStreamTables(spark, scratch_dir, schema, compact_after=2))
    rng, seen = random.Random(8), []
    for batch in range(5):
        rows = []
        for k in range(60):
            seq = 1000 * (5 - batch) + k if k % 3 else 10_000 * batch + k  # a third comes in order, the others replace earlier ones
            revenue = rng.choice([None, -5000.0, 0.0, 1e6 * batch, 1000.0 * rng.randrange(50)])
            rows.append(raw_row(
                seq, rng.choice([None, *(f"T{n}" for n in range(80))]), f"2023-{1 + k % 12:02d}-{1 + k % 28:02d}", revenue,
                category=rng.choice([None, "Beauty", "Fashion"]), channel=rng.choice(["Email", "Organic", "Marketplace"][: 1 + batch]),
            ))
        rows += rng.sample(seen, min(5, len(seen)))
        seen += rows
        live.write_batch(raw_frame(spark, rows), batch)
        if batch == 3:
            live.write_batch(raw_frame(spark, rows), batch)
        if batch in (0, 3, 4):
            fresh = os.path.join(scratch_dir, f"fresh {batch}")
            publish_dashboard(cleaning.clean_transactions(raw_frame(spark, seen)).clean, fresh)
            for name, want in published_tables(spark, fresh).items():
                got = live.published()[name]
                assert got.columns == want.columns
                only_live, only_fresh = diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
                assert not only_live and not only_fresh, (batch, name, only_live[:3], only_fresh[:3])


def test_live_dashboard_stream_survives_a_restart(spark, small_dir, scratch_dir):
    raw = raw_transactions(spark, small_dir).select(*LOADED_RAW_SCHEMA.fieldNames())
    source, folders = os.path.join(scratch_dir, "arrivals"), [os.path.join(scratch_dir, name) for name in ("tables", "checkpoint")]
    for part in range(2):
        raw.where(F.pmod("ingest_seq", F.lit(2)) == part).coalesce(1).write.mode("append").parquet(source)
        query, live = start_dashboard_stream(spark, source, raw.schema, *folders)
        query.awaitTermination()
    want = slices.kpi_all_slices(cleaning.clean_transactions(raw).clean)
    only_live, only_batch = diff_rows([tuple(r) for r in live.published()["dashboard_all_slices"].collect()], [tuple(r) for r in want.collect()])
    assert not only_live and not only_batch


def test_batches_keep_repeated_ids_until_they_are_read(spark, scratch_dir):
    rows = [raw_row(2, "T1", "2023-01-02", 2000.0), raw_row(1, "T1", "2023-01-02", 1000.0), raw_row(3, "T2", "2023-01-02", 3000.0)]
    tables = TransactionStreamTables(spark, scratch_dir, raw_frame(spark, []).schema)
    tables.write_batch(raw_frame(spark, rows), 0)
    assert tables.sales_lines(0).count() == 3
    assert sorted(row.ingest_seq for row in tables.dedup_table().collect()) == [1, 3]


def test_replaced_sales_take_repeated_ids_on_both_sides(spark):
    def sales(*pairs):
        return spark.createDataFrame(pairs, "transaction_id string, ingest_seq bigint")

    earlier = sales(("A", 5), ("A", 7), ("B", 2), (None, 9), ("C", 4))
    arrived = sales(("A", 3), ("A", 6), ("B", 8), (None, 1), (None, 9), ("D", 10), ("D", 11))
    changes = {tuple(row) for row in replaced_sales(arrived, earlier).collect()}
    assert changes == {("A", 3, 1), ("A", 5, -1), (None, 1, 1), (None, 9, -1), ("D", 10, 1)}
