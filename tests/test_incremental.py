"""Incremental master maintenance equals a full rebuild, and re-applying batches changes nothing."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import functions as F

from chargecast.jobs import common, incremental
from chargecast.sources.feeds import read_deliveries, read_table, store_deliveries
from chargecast.streaming import incremental as INC
from table_checks import data_dir

MEASURE_TOL = 1e-9


def _rows(df):
    return {(r["series_id"], r["timestamp"]): r for r in df.collect()}


def _same(a, b):
    assert a.keys() == b.keys()
    for k in a:
        for c in a[k].asDict():
            x, y = a[k][c], b[k][c]
            if isinstance(x, float) or isinstance(y, float):
                assert (x is None and y is None) or abs(x - y) <= MEASURE_TOL * max(1.0, abs(x)), (k, c, x, y)
            else:
                assert x == y, (k, c, x, y)


def test_upsert_in_runs_equals_full_build(spark):
    d = data_dir("sf0.001")
    feeds = {f: read_table(spark, d, t) for f, t in INC.FEED_TABLES.items()}
    root = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "store")
    pending = INC.pending_batches(spark, feeds, root)
    assert pending == sorted(pending) and len(pending) > 1
    half = len(pending) // 2
    INC.apply_batches(spark, feeds, root, pending[:half])
    partial = _rows(INC.read_master(spark, root))
    INC.apply_batches(spark, feeds, root, INC.pending_batches(spark, feeds, root))
    full = _rows(INC.read_master(spark, root))
    _same(full, _rows(common.master(spark, d)))
    assert len(partial) <= len(full)
    # Applying an already applied block again leaves the table unchanged.
    INC.apply_batches(spark, feeds, root, pending[:half])
    _same(_rows(INC.read_master(spark, root)), full)
    assert INC.pending_batches(spark, feeds, root) == []


def test_updates_read_only_their_deliveries(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="deliveries-"), "solar")
    solar = read_table(spark, data_dir("sf0.001"), "solar_raw")
    store_deliveries(solar, path)
    stored = read_deliveries(spark, path, "solar_raw")
    assert stored.schema == solar.schema
    assert stored.exceptAll(solar).isEmpty() and solar.exceptAll(stored).isEmpty()
    batch = solar.agg(F.min("batch_id")).first()[0]
    store_deliveries(solar.where(F.col("batch_id") == batch), path)
    again = read_deliveries(spark, path, "solar_raw")
    assert again.count() == solar.count()
    files = {r[0] for r in again.select(F.input_file_name()).distinct().collect()}
    chosen = again.where(F.col("batch_id").isin([batch]))
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*batch_id", plan)
    read = {r[0] for r in chosen.select(F.input_file_name()).distinct().collect()}
    assert read == {f for f in files if f"batch_id={batch}/" in f} and len(read) < len(files)


def test_upsert_job_equals_full_build(spark):
    d = data_dir("odd")
    _same(_rows(incremental.upsert_master_from_batches(spark, d)), _rows(common.master(spark, d)))


def test_regions_without_valid_measurements_keep_their_columns(spark):
    feeds = {f: read_table(spark, data_dir("sf0.001"), t) for f, t in INC.FEED_TABLES.items()}
    feeds["wind"] = feeds["wind"].withColumn("measured", F.expr("CASE WHEN region = 'Offshore' THEN 'n/a' ELSE measured END"))
    root = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "store")
    INC.apply_batches(spark, feeds, root, INC.pending_batches(spark, feeds, root))
    offshore = INC.read_master(spark, root).select("area_offshore_wind_production").distinct().collect()
    assert [r[0] for r in offshore] == [None]


def test_late_rows_add_no_files(spark):
    """Partials and master rows lie in few files, however many deliveries hold rows of a month."""
    feeds = {f: read_table(spark, data_dir("sf0.001"), t) for f, t in INC.FEED_TABLES.items()}
    root = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "store")
    INC.apply_batches(spark, feeds, root, INC.pending_batches(spark, feeds, root))
    months = feeds["solar"].select(F.date_trunc("month", "ts")).distinct().count()
    for table in ("partials/solar", "regions/solar", "master"):
        assert len(spark.read.parquet(os.path.join(root, table)).inputFiles()) <= months
