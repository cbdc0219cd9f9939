"""Backtest without leaks, and files whose columns differ, on made-up rows."""

from __future__ import annotations

import tempfile
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gridflux.operators.reshape import pivot_measures
from gridflux.plans import accuracy
from gridflux.sources import files, sinks


def test_a_withheld_month_never_changes_its_forecast(spark):
    hours = [datetime(2024, 4, 1) + timedelta(hours=h) for h in range(24 * 120)]
    hours += [datetime(2025, 3, 1) + timedelta(hours=h) for h in range(24 * 61)]
    temps = spark.createDataFrame([("R", t, 40.0 + t.day + t.hour / 3) for t in hours],
                                  "region string, ts timestamp_ntz, mean_t double")
    months = [date(2024, m, 1) for m in (4, 5, 6, 7)] + [date(2025, 3, 1)]
    known = [("R", s, m, 1000.0 + 10 * m.month) for m in months for s in ("residential", "commercial", "industrial")]

    def run(april: float) -> dict:
        rows = [*known, ("R", "residential", date(2025, 4, 1), april), ("R", "commercial", date(2025, 4, 1), None),
                ("R", "industrial", date(2025, 4, 1), april)]
        monthly = spark.createDataFrame(rows, "region string, sector string, month date, mmcf double")
        return {r.sector: r for r in accuracy.backtest_sectors(monthly, temps, "2025-04-01", trees=2).collect()}

    low, high = run(900.0), run(9000.0)
    assert set(low) == set(high) == {"residential", "industrial"}  # no volume, no row
    for sector, row in low.items():
        assert row.days == 30 and abs(row.actual_bcf - 0.9) < 1e-9 and row.naive_mae_bcf is not None
        assert row.forecast_bcf == pytest.approx(high[sector].forecast_bcf, rel=1e-9)
        assert row.mae_bcf < high[sector].mae_bcf


def test_files_with_their_own_columns_are_read_back_as_one_table(spark):
    t = [datetime(2025, 1, 1, h) for h in range(3)]
    rows = [("007", t[1], 1.00005, None, 2.5), ("007", t[0], None, None, -3.0), ("B/x", t[2], 4.0, 5.0, None),
            ("none", t[0], None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "respondent string, ts timestamp_ntz, a double, b double, c double")
    path = str(Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "files"))
    sinks.export_own_columns(df, path, "respondent", "ts", ["a", "b", "c"], 4, "a")
    written = [p.read_text() for p in Path(path, "respondent=007").glob("*.txt")]
    assert written == ["date,a,c\n2025-01-01 00:00:00,,-3.0000\n2025-01-01 01:00:00,1.0001,2.5000\n"]
    back = files.scan_by_header(spark, path, "respondent", ["a", "b", "c"])
    assert sorted(map(tuple, back.collect()), key=lambda r: r[:2]) == [
        ("007", "2025-01-01 00:00:00", "date,a,c", None, None, -3.0),
        ("007", "2025-01-01 01:00:00", "date,a,c", 1.0001, None, 2.5),
        ("B/x", "2025-01-01 02:00:00", "date,a,b", 4.0, 5.0, None)]


def test_measures_lie_side_by_side_for_every_entity(spark):
    df = spark.createDataFrame([(1, "A", 2.0, 3.0), (1, "X", 9.0, 9.0), (2, "B", 0.0, None)],
                               "day int, region string, h double, c double")
    wide = pivot_measures(df, ["day"], "region", ["A", "B"], {"h": "hdd", "c": "cdd"}).orderBy(F.col("day"))
    assert wide.columns == ["day", "a_hdd", "a_cdd", "b_hdd", "b_cdd"]
    assert [tuple(r) for r in wide.collect()] == [(1, 2.0, 3.0, None, None), (2, None, None, 0.0, None)]
