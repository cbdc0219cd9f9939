"""Hourly gas disaggregation conserves each month's total.

Gas regions have no landed stations in the test tables, so the test assigns
stations to gas regions itself through the ``station_table`` argument.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from gridflux.plans import gas


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hourly_split_sums_to_monthly_total(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    codes = sorted(r[0] for r in spark.read.parquet(f"{base}/stations.parquet")
                   .select("station_code").distinct().collect())
    regions = sorted(r[0] for r in spark.read.parquet(f"{base}/area_states.parquet")
                     .filter(F.col("region").isNotNull()).select("region").distinct().collect())
    assignment = spark.createDataFrame(
        [(c, regions[i % len(regions)]) for i, c in enumerate(codes)],
        "station_code string, region string")
    hourly = gas.disaggregate_monthly_gas(spark, base, assignment)
    totals = gas.seasonal_month_fill(spark, base).select(
        "region", "sector", "month", F.col("mmcf").alias("total"))
    sums = (hourly.groupBy("region", "sector", F.trunc("ts", "month").alias("month"))
            .agg(F.sum("mmcf").alias("split"), F.count("mmcf").alias("hours"))
            .join(totals, ["region", "sector", "month"]))
    rows = sums.collect()
    assert rows, "no region-month has both a total and hours"
    for r in rows:
        if r["total"] is None or r["hours"] == 0:
            assert r["split"] is None
        else:
            assert abs(r["split"] - r["total"]) <= 1e-9 * max(1.0, abs(r["total"])), r
    # every hourly row belongs to a region-month that has a total
    assert hourly.join(totals, [hourly.region == totals.region, hourly.sector == totals.sector,
                                F.trunc(hourly.ts, "month") == totals.month],
                       "left_anti").count() == 0
