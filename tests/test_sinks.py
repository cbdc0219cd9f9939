"""Writes: upserts, vintages, retention and the streaming refresh are idempotent
and survive restarts."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from gridflux.plans import burn, vintages
from gridflux.sources import feeds, sinks
from gridflux.streaming import refresh
from tests.compare import assert_same_rows


def fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), name)


def test_upsert_takes_nulls_and_is_idempotent(spark):
    path = fresh("table")
    stored = spark.createDataFrame([("a", 1.0, "p"), ("b", 2.0, "p")],
                                   "k string, v double, part string")
    sinks.write_table(stored, path, ["part"])
    update = spark.createDataFrame([("a", None, "p"), ("c", 3.0, "p")],
                                   "k string, v double, part string")
    want = {"a": None, "b": 2.0, "c": 3.0}
    first = sinks.upsert(spark, path, update, ["k"], ["part"])
    assert {r.k: r.v for r in first.collect()} == want
    second = sinks.upsert(spark, path, update, ["k"], ["part"])
    assert {r.k: r.v for r in second.collect()} == want


def test_vintage_publish_in_batches_equals_one_batch(spark, data_root):
    rows = spark.read.parquet(os.path.join(data_root, "odd", "outlook_vintages.parquet"))
    one = vintages.publish_outlook(spark, fresh("v1"), rows).toPandas()
    path = fresh("v2")
    stamps = sorted({r[0] for r in rows.select(F.to_date("written_at")).distinct().collect()})
    for day in stamps:
        out = vintages.publish_outlook(spark, path, rows.filter(F.to_date("written_at") == day))
    assert_same_rows(out.toPandas()[one.columns], one)
    again = vintages.publish_outlook(spark, path, rows)
    assert_same_rows(again.toPandas()[one.columns], one)


def test_retention_keeps_newest_publications(spark):
    rows = spark.createDataFrame(
        [(date(2025, 7, 1), date(2025, 6, d), "hybrid", "r", "s", 1.0, datetime(2025, 6, d), d)
         for d in (1, 2, 3)],
        "valid_day date, published date, forecast_model string, region string, sector string, "
        "value_bcf double, written_at timestamp_ntz, row_id long")
    path = fresh("v")
    vintages.publish_outlook(spark, path, rows)
    kept = sinks.keep_latest_partitions(spark, path, "published", 2)
    assert sorted(r.published.day for r in kept.collect()) == [2, 3]


def test_stream_refresh_restarts_without_loss(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "fuel_records.parquet"))
    landing, root = fresh("landing"), fresh("state")
    early = raw.filter(F.col("landed_at") < F.lit("2025-06-01").cast("timestamp_ntz"))
    late = raw.filter(F.col("landed_at") >= F.lit("2025-06-01").cast("timestamp_ntz"))
    early.repartition(3).write.mode("append").parquet(landing)
    args = (f"{root}/table", f"{root}/pending", f"{root}/checkpoint")
    # First run settles little; the held-back hours must land in the second run.
    refresh.refresh_fuel_mix(spark, landing, *args, "2025-06-10")
    late.repartition(3).write.mode("append").parquet(landing)
    out = refresh.refresh_fuel_mix(spark, landing, *args, "2025-07-01")
    cutoff = refresh.settled_cutoff("2025-07-01", "America/Denver")
    want = (feeds.load_fuel_mix(raw).filter(F.col("ts") <= F.lit(cutoff))
            .select("respondent", "fuel_type", "ts", "mw", "landed_at").toPandas())
    got = out.select("respondent", "fuel_type", "ts", "mw", "landed_at").toPandas()
    assert_same_rows(got, want)


def test_burn_vintages_keep_what_each_day_knew(spark):
    """Made-up gas output: hour 5 is revised on the 27th, and a day arrives late."""
    def record(n: int, period: str, value: str, landed: datetime) -> tuple:
        return n, period, "R1", "ALDER", "NG", value, "megawatthours", landed

    raw = spark.createDataFrame([
        record(1, "2025-06-20T05", "100000", datetime(2025, 6, 21)),
        record(2, "2025-06-20T05", "200000", datetime(2025, 6, 27, 23, 59)),
        record(3, "2025-06-20T06", "50000", datetime(2025, 6, 21)),
        record(4, "2025-06-26T00", "10000", datetime(2025, 6, 28))], refresh.FUEL_RECORD_SCHEMA)
    path, days = fresh("burn"), [date(2025, 6, d) for d in (26, 27, 28)]
    want = [(date(2025, 6, 20), days[0], 1080, None), (date(2025, 6, 20), days[1], 1800, 720),
            (date(2025, 6, 20), days[2], 1800, 0), (date(2025, 6, 26), days[2], 72, None)]
    assert sorted(map(tuple, burn.revision_history(spark, raw, path, days).collect()), key=lambda r: r[:2]) == want
    burn.publish_as_known(spark, raw, path, days[0])  # a rerun changes nothing
    assert sorted(map(tuple, burn.revisions(sinks.stored_table(spark, path)).collect()),
                  key=lambda r: r[:2]) == want
