"""Shuffles whose tasks sort or group their rows keep their number of parts, however small these are."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridflux.operators import align, forecast, reshape
from gridflux.operators.common import dealt
from gridflux.sources import feeds, sinks

PARTS = 8  # of the session's shuffles


def hours(spark):
    return spark.range(600).select(
        F.concat(F.lit("r"), F.col("id") % 20).alias("respondent"), F.when(F.col("id") >= 0, "ALDER").alias("region"),
        F.when(F.col("id") >= 0, "NG").alias("fuel"), F.timestamp_add("HOUR", F.floor(F.col("id") / 20), F.lit(
            "2025-01-01 00:00:00").cast("timestamp_ntz")).alias("ts"), F.col("id").cast("double").alias("mw"))


def parts(df) -> int:
    return df.rdd.getNumPartitions()


def test_more_parts_can_be_asked_for(spark):
    assert (parts(dealt(hours(spark), ["ts"])), parts(dealt(hours(spark), ["ts"], 30))) == (PARTS, 30)


def test_winner_of_each_key(spark):
    assert parts(feeds.pick_per_key(hours(spark), ["respondent", "ts"], ["mw"], ["mw"])) == PARTS


def test_fold_and_pivot(spark):
    rules = spark.createDataFrame([("ALDER", "OIL", "OTH")], "region string, source_name string, target_name string")
    folded = reshape.fold_categories(hours(spark), rules, ["respondent", "region", "ts"], "fuel", "mw")
    wide = reshape.pivot_metrics(hours(spark), ["respondent", "ts"], "fuel", "mw", {"NG": "ng"}, by=["respondent"],
                                 least=20)
    assert (parts(folded), parts(wide), wide.count(), wide.agg(F.sum("ng")).first()[0]) == (PARTS, 20, 600, 179700)


def test_numbered_series_never_share_a_part(spark):
    rows = hours(spark).withColumn("part", F.substring("respondent", 2, 2).cast("int"))
    wide = reshape.pivot_metrics(rows, ["part", "respondent", "ts"], "fuel", "mw", {"NG": "ng"}, by=["part"], least=20,
                                 numbered=True)
    held = wide.groupBy(F.spark_partition_id()).agg(F.count_distinct("respondent"), F.count("ng")).collect()
    assert sorted(map(tuple, held)) == [(k, 1, 30) for k in range(20)]


def test_as_of_and_tail(spark):
    points = hours(spark).select("respondent", "ts", F.col("mw").alias("cap"))
    facts = hours(spark).select("respondent", "ts", "mw")
    assert parts(align.attach_asof(facts, points, ["respondent"], "cap")) == PARTS
    assert parts(forecast.tail_stats(facts, ["respondent"], "mw")) == PARTS


@pytest.mark.parametrize("export", ["all", "own"])
def test_exported_files_are_written_by_many_tasks(spark, tmp_path, export):
    df = hours(spark).select("respondent", "ts", "mw")
    if export == "all":
        sinks.export_csv(df, str(tmp_path / "out"), "respondent", ["ts"])
    else:
        sinks.export_own_columns(df, str(tmp_path / "out"), "respondent", "ts", ["mw"], 1, "mw")
    files = [p.name.split("-")[1] for p in (tmp_path / "out").glob("*/part-*")]
    assert len(files) == 20 and len(set(files)) > 1
