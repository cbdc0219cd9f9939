"""File sources and column-set operators on small files and frames built here."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridflux.operators.schema import (conform_schema, covariate_columns, select_covariates,
                                       select_features)
from gridflux.sources.files import scan_csv, scan_family, time_column


def test_scan_csv_parses_the_time_column(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up export rows, one with a malformed date
    with open(os.path.join(folder, "CNTR.csv"), "w") as f:
        f.write("Date,ng_mw,col_mw\n2025-06-01 00:00:00,1.500,\n2025-06-01 01:00:00,2.000,3.000\n"
                "2025-13-01 00:00:00,4.000,5.000\n")
    df = scan_csv(spark, folder, "Date string, ng_mw double, col_mw double")
    rows = sorted(df.collect(), key=lambda r: (r.Date is None, r.Date))
    assert [r.Date for r in rows] == [datetime(2025, 6, 1, 0), datetime(2025, 6, 1, 1), None]
    assert [r.ng_mw for r in rows] == [1.5, 2.0, 4.0]
    assert rows[0].col_mw is None
    assert time_column(["region", "Timestamp", "date"]) == "Timestamp"
    with pytest.raises(ValueError):
        time_column(["region", "mw"])


def _write(folder: str, name: str, table: pa.Table) -> None:
    pq.write_table(table, os.path.join(folder, name))


def test_scan_family_tags_rows_from_file_names(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t0, t1 = datetime(2025, 1, 6), datetime(2025, 1, 13)
    cap = pa.table({"ts": pa.array([t0, t1], pa.timestamp("us")), "mw": [10.0, 12.0]})
    _write(folder, "capacity_ALDER_Wind.parquet", cap)
    _write(folder, "capacity_CORAL_Solar.parquet", cap.slice(0, 1))
    _write(folder, "load_BRISK.parquet", cap.slice(1, 1))
    _write(folder, "notes.parquet", cap)                      # no pattern matches
    _write(folder, "capacity_EMBER_Coal.parquet", pa.table({"mw": [1.0]}))   # no time column
    patterns = [(r"^capacity_([A-Z]+)_([A-Za-z]+)\.parquet$", ["region", "technology"]),
                (r"^(?:capacity|load)_([A-Z]+)\.parquet$", ["region"])]
    df = scan_family(spark, f"{folder}/*.parquet", patterns)
    got = sorted((r.region, r.technology, r.ts, r.mw) for r in df.collect())
    assert got == [("ALDER", "Wind", t0, 10.0), ("ALDER", "Wind", t1, 12.0),
                   ("BRISK", None, t1, 12.0), ("CORAL", "Solar", t0, 10.0)]


def test_conform_schema_adds_casts_orders_and_renames(spark):
    df = spark.createDataFrame([("x", "1.5", 7)], "Respondent string, b string, extra int")
    out = conform_schema(df, "respondent string, b double, c double, d string", default=0.0,
                         renames={"Respondent": "respondent"})
    assert out.columns == ["respondent", "b", "c", "d"]
    assert out.first().asDict() == {"respondent": "x", "b": 1.5, "c": 0.0, "d": None}
    plain = conform_schema(df.drop("b"), "Respondent string, b double")
    assert plain.first().asDict() == {"Respondent": "x", "b": None}


def test_feature_and_covariate_selection(spark):
    cols = ["date", "ng_mw", "ng_ratio", "load_mw", "wnd_mw", "ALDER_temp", "BRISK_temp",
            "ng_mw_lag", "flag"]
    df = spark.createDataFrame([tuple(range(len(cols)))], ", ".join(f"{c} int" for c in cols))
    feats = select_features(df, ["date", "ng_mw"], ["ng_ratio", "load_mw", "sun_mw"], r"_temp$")
    assert feats.columns == ["date", "ng_mw", "ng_ratio", "load_mw", "ALDER_temp", "BRISK_temp"]
    with pytest.raises(ValueError):
        select_features(df, ["date", "coal_mw"])
    assert covariate_columns(cols, "date", ["ng_mw"], ["_lag"], ["flag"]) == \
        ["ALDER_temp", "BRISK_temp", "load_mw", "ng_ratio", "wnd_mw"]
    assert select_covariates(df, "date", ["ng_mw"], ["_lag"], ["flag"]).columns == \
        ["date", "ng_mw", "ALDER_temp", "BRISK_temp", "load_mw", "ng_ratio", "wnd_mw"]
