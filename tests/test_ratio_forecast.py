"""The per-step window model and the ratio training rows, on made-up series."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np
import pytest

from gridflux.operators import common
from gridflux.plans import grid

T0 = datetime(2025, 1, 1)
SCHEMA = "respondent string, ts timestamp_ntz, target double, known boolean, c double"


def wave(key: str, n: int, phase: float) -> list[tuple]:
    return [(key, T0 + timedelta(hours=i), 0.5 + 0.3 * math.sin(2 * math.pi * i / 24 + phase)
             + 0.05 * math.sin(i / 31) + 0.01 * math.sin(i * 1.7), i % 13 != 0, math.cos(i / 17))
            for i in range(n)]


@pytest.fixture
def feed(spark, tmp_path) -> str:
    """Two fuels of one respondent for three hours, with their capacities and rules."""
    at = "timestamp_ntz'2025-01-01 00:00:00'"
    tables = {
        "fuel_records": f"""SELECT id AS record_id, concat('2025-01-01T0', id % 3) AS period, 'AAA' AS respondent,
            'ALDER' AS region, IF(id < 3, 'NG', 'OTH') AS fuel_type, string(id) AS value, 'megawatthours' AS value_units,
            {at} AS landed_at FROM range(6)""",
        "capacity_reports": f"""SELECT id AS report_id, 'AAA' AS respondent, 'ALDER' AS region_label,
            IF(id = 0, 'Natural_Gas', 'Other') AS technology, {at} AS reported_at, 10D AS capacity_mw,
            {at} AS received_at FROM range(2)""",
        "ratio_rules": """SELECT id AS rule_id, 'ALDER' AS region, IF(id = 0, 'NG_RATIO', 'OTH_RATIO') AS ratio_name,
            IF(id = 0, 'NG', 'OTH') AS mw_metric, IF(id = 0, 'Natural_Gas', 'Other') AS capacity_technology,
            IF(id = 0, 'thermal', 'other') AS category, 0D AS min_ratio, 1D AS max_ratio FROM range(2)""",
        "metric_rules": f"""SELECT 1L AS rule_id, 'ALDER' AS region, 'fold_mw' AS rule_kind, 'OIL' AS source_name,
            'OTH' AS target_name, {at} AS start_at"""}
    for name, query in tables.items():
        spark.sql(query).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_only_fuels_of_the_named_ratios_get_a_capacity(spark, feed):
    assert {r.fuel_type for r in grid.capacity_asof(spark, feed, names=["OTH_RATIO"]).collect()} == {"OTH"}
    made = [(r.ts.hour, r.ratio) for r in grid.rated(spark, feed, names=["OTH_RATIO"]).collect()]
    assert sorted(made) == [(0, 0.3), (1, 0.4), (2, 0.5)]
    assert sorted(made) == sorted((r.ts.hour, r.ratio) for r in grid.rated(spark, feed).where(
        "ratio_name = 'OTH_RATIO'").collect())


def test_more_fuel_rows_are_given_capacity_in_more_parts(spark, feed, monkeypatch):
    monkeypatch.setattr(common, "ROWS_PER_PART", 1)
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 2)
    try:
        assert grid.fuel_mix(spark, feed).rdd.getNumPartitions() == 6  # as many as there are records
        assert grid.capacity_asof(spark, feed).rdd.getNumPartitions() == 6
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
