"""What became of the landed feed rows: how soon hours are final, and why rows were not loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridflux.functions.parse import parse_hour, parse_month, parse_number
from gridflux.session import work_path
from gridflux.sources import feeds, sinks
from gridflux.sources.tables import read_table

LONGEST_HOLDBACK_DAYS = 30


def days_until(landed: str, ts: str = "ts") -> Column:
    """Whole days after ``ts`` by which ``landed`` had come, 0 at least."""
    late = F.timestamp_diff("MICROSECOND", F.col(ts), F.col(landed))
    return F.greatest(F.lit(0), F.ceil(late / 86_400_000_000).cast("int"))


def settlement(fuel_records: DataFrame, longest: int = LONGEST_HOLDBACK_DAYS) -> DataFrame:
    """Shares of each region's series hours that had arrived, and were final, after 0 to ``longest`` days.

    An hour has arrived with its first record and is settled with the one that wins.  Keys are
    reduced to counts by (region, days) before any holdback is applied to them.
    """
    order = F.struct("landed_at", "record_id")
    hours = feeds.load_fuel_mix_rows(fuel_records).groupBy("respondent", "fuel_type", "ts").agg(
        F.min("landed_at").alias("_first"), F.max("landed_at").alias("_last"),
        F.max_by("region", order).alias("region"))
    counts = hours.groupBy("region", days_until("_first").alias("_arrived"), days_until("_last").alias("_settled")) \
        .agg(F.count(F.lit(1)).alias("_n"))
    each = counts.select("*", F.explode(F.sequence(F.lit(0), F.lit(longest))).alias("holdback_days"))

    def share(days: str) -> Column:
        return F.sum(F.when(F.col(days) <= F.col("holdback_days"), F.col("_n")).otherwise(0)) / F.sum("_n")

    return each.groupBy("region", "holdback_days").agg(
        F.sum("_n").alias("series_hours"), share("_arrived").alias("arrived_share"),
        share("_settled").alias("settled_share"))


def fuel_feed_settlement(spark: SparkSession, base: str) -> DataFrame:
    """How much of the hourly fuel data is in, and final, after each number of days."""
    return settlement(read_table(spark, base, "fuel_records"))


def feed_rows(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The rows of the four feeds in one layout.

    ``series`` and ``at`` complete the sender to the key that the feed's loader keeps one row of;
    ``reason`` says why a row is unusable; ``raw_period`` and ``raw_value`` are as landed.
    """
    def rows(name: str, sender: str, series: Column | str, at: Column, value: str = "value",
             landed: str = "landed_at", record: str = "record_id", period: str = "period",
             reason: Column | None = None) -> DataFrame:
        number = parse_number(F.col(value).cast("string"))
        return read_table(spark, base, name).select(
            F.lit(name).alias("feed"), F.col(sender).alias("sender"),
            (F.col(series) if isinstance(series, str) else series).alias("series"),
            at.cast("timestamp_ntz").alias("at"), F.col(landed).alias("landed"), F.col(record).alias("record"),
            number.isNull().alias("no_value"),
            (F.when(at.isNull(), "bad_period") if reason is None else reason).alias("reason"),
            F.col(period).cast("string").alias("raw_period"), F.col(value).cast("string").alias("raw_value"))

    month = parse_month("period")
    return {
        "fuel_records": rows("fuel_records", "respondent", "fuel_type", parse_hour("period")),
        "demand_records": rows("demand_records", "respondent", "type", parse_hour("period")),
        "gas_volumes": rows("gas_volumes", "duoarea", "process", month, reason=F.when(
            month.isNull(), "bad_period").when(parse_number("value").isNull(), "bad_value")),
        "capacity_reports": rows("capacity_reports", "respondent", feeds.canonical_technology("technology"),
                                 F.col("reported_at"), "capacity_mw", "received_at", "report_id", "reported_at",
                                 F.lit(None).cast("string")),
    }


def outcomes(rows: DataFrame, newest: bool = True) -> DataFrame:
    """Count the rows of one feed by (feed, sender, outcome), see ``landed_rows_audit``.

    Copies are counted before the shuffle, and unusable rows compete with none, so no key gathers
    more than its own revisions.
    """
    once = rows.drop("raw_period", "raw_value").groupBy(
        "feed", "sender", "series", "at", "landed", "record", "no_value", "reason").agg(
        F.count(F.lit(1)).alias("_n"))
    alone = F.when(F.col("reason").isNotNull(), F.col("record"))
    order = F.struct("landed", "record")
    rivals = Window.partitionBy("sender", "series", "at", alone)
    winner = (F.max(order) if newest else F.min(order)).over(rivals)
    judged = once.withColumn("_own", F.coalesce("reason", F.when(order == winner, "kept").otherwise("superseded")))
    parts = F.array(F.struct(F.col("_own").alias("outcome"), F.lit(1).cast("long").alias("n")),
                    F.struct(F.lit("copy").alias("outcome"), (F.col("_n") - 1).alias("n")))
    return judged.select("feed", "sender", "landed", "no_value", F.inline(parts)).where("n > 0") \
        .groupBy("feed", "sender", "outcome").agg(
            F.sum("n").alias("row_count"), F.sum(F.when(F.col("no_value"), F.col("n")).otherwise(0)).alias("null_values"),
            F.min("landed").alias("first_landed"), F.max("landed").alias("last_landed"))


def quarantine(rows: DataFrame) -> DataFrame:
    """Unusable rows as they landed, copies once, with the reason."""
    return rows.where("reason IS NOT NULL").select(
        "feed", "reason", "record", "sender", "series", "raw_period", "raw_value", "landed").distinct()


def landed_rows_audit(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Account for every landed row of four feeds, by sender.

    Each row is a ``copy`` of a record that counts already, has a ``bad_period`` or (monthly volumes
    only) a ``bad_value``, is ``superseded`` by another row of its key, or is ``kept``.  Unusable rows
    are written to a quarantine table at ``path``, partitioned by feed.
    """
    feed = feed_rows(spark, base)
    unusable, audited = None, None
    for name, rows in feed.items():
        bad, counted = quarantine(rows), outcomes(rows, newest=name != "demand_records")
        unusable = bad if unusable is None else unusable.unionByName(bad)
        audited = counted if audited is None else audited.unionByName(counted)
    sinks.write_table(unusable, path or work_path(spark, "quarantine"), ["feed"])
    return audited
