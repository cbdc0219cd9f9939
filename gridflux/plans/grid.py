"""Hourly generation jobs: fuel mix, capacity, ratios, fills and roll-ups.

Each job takes ``(spark, base)`` where ``base`` is the folder holding the
landed tables, and returns a DataFrame.  Jobs that persist a table write it
below the session's checkpoint folder and return what they read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridflux.functions.calendar import local_wall_hour, shift_hours
from gridflux.functions.numeric import fixed_decimals
from gridflux.operators import align, gaps, reshape, rollup
from gridflux.operators.common import bounded_broadcast, parts_for, running, whole
from gridflux.operators.ratios import apply_ratio_rules, ratio_audit as audit_ratios
from gridflux.operators.ratios import self_scaled_ratio
from gridflux.session import work_path
from gridflux.sources import feeds, sinks
from gridflux.sources.tables import read_table

# Fuel codes of the generation feed and their wide column names.
FUEL_COLUMNS = {
    "NG": "ng_mw", "COL": "col_mw", "NUC": "nuc_mw", "WAT": "wat_mw", "OTH": "oth_mw",
    "OIL": "oil_mw", "WND": "wnd_mw", "SUN": "sun_mw", "BAT": "bat_mw", "GEO": "geo_mw",
    "PS": "ps_mw", "SNB": "snb_mw", "UES": "ues_mw", "OES": "oes_mw",
}


def fuel_mix(spark: SparkSession, base: str) -> DataFrame:
    """Hourly generation values (see ``feeds.load_fuel_mix``)."""
    return feeds.load_fuel_mix(read_table(spark, base, "fuel_records"))


def fuel_parts(spark: SparkSession, base: str) -> int:
    """In how many parts at least the hourly fuel rows are sorted or grouped."""
    return parts_for(read_table(spark, base, "fuel_records"))


def capacity(spark: SparkSession, base: str) -> DataFrame:
    return feeds.load_capacity_reports(read_table(spark, base, "capacity_reports"))


def metric_rules(spark: SparkSession, base: str, kind: str) -> DataFrame:
    return read_table(spark, base, "metric_rules").filter(F.col("rule_kind") == kind)


def load_fuel_mix(spark: SparkSession, base: str) -> DataFrame:
    """Write the hourly generation table, partitioned by region, and read it back."""
    path = work_path(spark, "fuel_mix")
    sinks.write_table(fuel_mix(spark, base), path, ["region"])
    return spark.read.parquet(path).select("respondent", "region", "fuel_type", "ts",
                                           "mw", "landed_at", "record_id")


def load_capacity_reports(spark: SparkSession, base: str) -> DataFrame:
    """Write the canonical capacity table and read it back."""
    path = work_path(spark, "capacity")
    sinks.write_table(capacity(spark, base), path, ["region"])
    return spark.read.parquet(path).select("respondent", "region", "technology",
                                           "reported_at", "capacity_mw")


def pivot_fuels(fm: DataFrame) -> DataFrame:
    return reshape.pivot_metrics(fm, ["respondent", "ts"], "fuel_type", "mw",
                                 FUEL_COLUMNS, carry={"region": "max"})


def pivot_fuel_mix(spark: SparkSession, base: str) -> DataFrame:
    """One row per (respondent, hour) with a column per known fuel code."""
    return pivot_fuels(fuel_mix(spark, base)).select(
        "respondent", "region", "ts", *FUEL_COLUMNS.values())


def folded_fuels(spark: SparkSession, base: str, fm: DataFrame | None = None) -> DataFrame:
    """Fuel rows folded by the regional rules; ``fm`` is an already loaded fuel mix."""
    fm = fuel_mix(spark, base) if fm is None else fm
    return reshape.fold_categories(fm, metric_rules(spark, base, "fold_mw"),
                                   ["respondent", "region", "ts"], "fuel_type", "mw",
                                   least=fuel_parts(spark, base))


def fold_fuel_categories(spark: SparkSession, base: str) -> DataFrame:
    """Minor fuels summed into their regional targets (e.g. oil into other)."""
    return folded_fuels(spark, base).select("respondent", "fuel_type", "ts", "mw")


def folded_capacity(spark: SparkSession, base: str) -> DataFrame:
    return reshape.fold_categories(capacity(spark, base),
                                   metric_rules(spark, base, "fold_capacity"),
                                   ["respondent", "region", "reported_at"], "technology",
                                   "capacity_mw")


def fold_capacity_technologies(spark: SparkSession, base: str) -> DataFrame:
    """Minor capacity technologies summed into their targets."""
    return folded_capacity(spark, base).select("respondent", "technology", "reported_at",
                                               "capacity_mw")


def capacity_asof(spark: SparkSession, base: str, fm: DataFrame | None = None,
                  names: Sequence[str] | None = None) -> DataFrame:
    """Folded hourly fuel rows with the latest known capacity at or before them.

    Capacity reports reach a fuel series through the rule mapping of their
    region; series without any fuel row are dropped after the as-of pass, so
    the fuel rows are read once.  With ``names``, only the fuels of those ratios take part.
    """
    rules = read_table(spark, base, "ratio_rules").filter(
        F.col("capacity_technology").isNotNull())
    if names is not None:
        rules = rules.join(rules.filter(F.col("ratio_name").isin(*names)).select("region", "mw_metric"),
                           ["region", "mw_metric"], "left_semi")
    mapping = bounded_broadcast(rules.select(
        "region", F.col("mw_metric").alias("fuel_type"),
        F.col("capacity_technology").alias("technology")).distinct())
    facts = folded_fuels(spark, base, fm).join(mapping.select("region", "fuel_type"),
                                           ["region", "fuel_type"], "left_semi")
    points = (folded_capacity(spark, base).join(mapping, ["region", "technology"])
              .select("respondent", "region", "fuel_type", F.col("reported_at").alias("ts"),
                      "capacity_mw"))
    keys = ["respondent", "region", "fuel_type"]
    out = align.attach_asof(facts.select(*keys, "ts", "mw"), points, keys, "capacity_mw",
                            fact_flag="_has_fact", least=fuel_parts(spark, base))
    return (out.withColumn("_series", F.max(F.col("_has_fact").cast("int")).over(whole(keys)))
            .filter(F.col("_series") == 1).drop("_has_fact", "_series"))


def attach_capacity_asof(spark: SparkSession, base: str) -> DataFrame:
    """Each hourly fuel value with its technology's latest capacity as of that hour."""
    return capacity_asof(spark, base).select("respondent", "fuel_type", "ts", "mw",
                                             "capacity_mw")


def rated(spark: SparkSession, base: str, fm: DataFrame | None = None,
          names: Sequence[str] | None = None) -> DataFrame:
    """Hourly ratios of every rule, or of those ``names``; ``fm`` is an already loaded fuel mix."""
    rules = read_table(spark, base, "ratio_rules")
    return apply_ratio_rules(capacity_asof(spark, base, fm, names),
                             rules if names is None else rules.filter(F.col("ratio_name").isin(*names)))


def capacity_ratios(spark: SparkSession, base: str) -> DataFrame:
    """Hourly utilisation (output over capacity) clipped to each rule's bounds."""
    return rated(spark, base).select("respondent", "ratio_name", "ts", "ratio")


def ratio_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per ratio series: null inputs, unusable capacities, zero fills, clipped values."""
    return audit_ratios(rated(spark, base), ["respondent", "ratio_name"])


def self_scaled_interchange(spark: SparkSession, base: str) -> DataFrame:
    """Interchange scaled by its largest absolute value per respondent."""
    ti = feeds.load_grid_demand(read_table(spark, base, "demand_records")) \
        .filter(F.col("type") == "TI")
    return self_scaled_ratio(ti, ["respondent"], "mw", "interchange_ratio") \
        .select("respondent", "ts", "interchange_ratio")


def zero_fill_before_start(spark: SparkSession, base: str) -> DataFrame:
    """Unreported storage output counts as zero before its regional start time."""
    return gaps.zero_fill_before(fuel_mix(spark, base),
                                 metric_rules(spark, base, "zero_before"),
                                 ["respondent"], "fuel_type", "mw")


def extend_to_peer(spark: SparkSession, base: str) -> DataFrame:
    """Battery output repeated up to the gas series' last reported hour."""
    wide = pivot_fuels(fuel_mix(spark, base)).select("respondent", "ts", "bat_mw", "ng_mw")
    return gaps.extend_to_peer(wide, ["respondent"], "bat_mw", "ng_mw") \
        .select("respondent", "ts", "bat_mw")


def fuel_long(spark: SparkSession, base: str) -> DataFrame:
    """The pivot laid back out long: one row per (respondent, fuel code, hour)."""
    wide = pivot_fuels(fuel_mix(spark, base))
    stacked = wide.unpivot(["respondent", "ts"], list(FUEL_COLUMNS.values()), "_col", "mw")
    code = F.create_map(*[F.lit(x) for kv in FUEL_COLUMNS.items() for x in kv[::-1]])
    return stacked.select("respondent", F.try_element_at(code, F.col("_col")).alias("fuel_type"),
                          "ts", F.col("mw").cast("double").alias("mw"))


def backfill_gated(spark: SparkSession, base: str, cutoff: str = "2025-01-01 00:00:00"
                   ) -> DataFrame:
    """Back-fill each fuel column wholly when it has a gap before the cutoff."""
    return gaps.backfill_gated(fuel_long(spark, base), ["respondent", "fuel_type"], "mw",
                               cutoff).select("respondent", "fuel_type", "ts", "mw")


def mask_after_cutoff(spark: SparkSession, base: str,
                      cutoff: str = "2025-06-27 23:00:00") -> DataFrame:
    """Null other-fuel output and its ratio after the last trusted hour.

    Both branches start from one loaded fuel mix, so the loader's
    de-duplication shuffle is planned once and reused.
    """
    fm = fuel_mix(spark, base)
    wide = pivot_fuels(fm).select("respondent", "ts", "oth_mw")
    oth = (rated(spark, base, fm, ["OTH_RATIO"])
           .select("respondent", "ts", F.col("ratio").alias("oth_ratio")))
    keep = F.col("ts") <= F.lit(cutoff).cast("timestamp_ntz")
    return (wide.join(oth, ["respondent", "ts"], "left")
            .select("respondent", "ts", F.when(keep, F.col("oth_mw")).alias("oth_mw"),
                    F.when(keep, F.col("oth_ratio")).alias("oth_ratio")))


def hourly_calendar_spine(spark: SparkSession, base: str) -> DataFrame:
    """Every hour of each fuel series' span; absent hours as zero, flagged."""
    fm = fuel_mix(spark, base).select("respondent", "fuel_type", "ts", "mw")
    return align.fill_hour_gaps(fm, ["respondent", "fuel_type"], "mw")


def to_local_hour(spark: SparkSession, base: str) -> DataFrame:
    """UTC generation hours as Denver wall-clock and fixed UTC-7 hours."""
    fm = fuel_mix(spark, base)
    return fm.select("respondent", "fuel_type", "ts",
                     local_wall_hour("ts", "America/Denver").alias("denver_ts"),
                     shift_hours("ts", -7).alias("fixed_ts"))


EXPORT_COLUMNS = ["ng_mw", "col_mw", "nuc_mw", "wat_mw", "oth_mw"]


def export_feature_csv(spark: SparkSession, base: str) -> DataFrame:
    """Write one sorted CSV per respondent (3 decimals) and return it read back."""
    wide = pivot_fuels(fuel_mix(spark, base))
    text = wide.select(
        "respondent", "ts", F.date_format("ts", "yyyy-MM-dd HH:mm:ss").alias("date"),
        *[fixed_decimals(c, 3).alias(c) for c in EXPORT_COLUMNS])
    path = work_path(spark, "feature_csv")
    # The zero-padded date text sorts in time order.
    sinks.export_csv(text.drop("ts"), path, "respondent", ["date"])
    schema = "date string, " + ", ".join(f"{c} string" for c in EXPORT_COLUMNS) + \
        ", respondent string"
    back = spark.read.option("header", True).schema(schema).csv(path)
    return back.select("respondent", "date",
                       *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in EXPORT_COLUMNS])


def generation_table(fm: DataFrame) -> DataFrame:
    """Hourly generation rows keyed for the stored table (partitioned by month)."""
    return fm.select("respondent", "fuel_type", "ts", "mw",
                     F.trunc("ts", "month").alias("ts_month"))


def store_generation(spark: SparkSession, fm: DataFrame, path: str) -> None:
    """Write hourly generation as the stored table at ``path``."""
    sinks.write_table(generation_table(fm).withColumn("updated", F.lit(False)), path,
                      ["ts_month"])


def upsert_hourly_generation(spark: SparkSession, path: str, update: DataFrame
                             ) -> DataFrame:
    """Merge revised hourly values into the stored table; matched keys take the
    update even when it is null, new keys are inserted, and only the touched
    month partitions are rewritten."""
    merged = sinks.upsert(spark, path, generation_table(update),
                          ["respondent", "fuel_type", "ts"], ["ts_month"], flag="updated")
    return merged.select("respondent", "fuel_type", "ts", "mw", "updated")


# Region and technology pairs whose capacity series must not be used.
EXCLUDED_PAIRS = [("LUMEN", "Wind"), ("ALDER", "Coal"), ("CORAL", "Nuclear")]


def exclude_region_technology_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Canonical capacity without the excluded (region, technology) pairs."""
    pairs = spark.createDataFrame(EXCLUDED_PAIRS, "region string, technology string")
    return align.exclude_pairs(capacity(spark, base), pairs, ["region", "technology"]) \
        .select("respondent", "region", "technology", "reported_at", "capacity_mw")


def unpivot_prefixed_columns(wide: DataFrame) -> DataFrame:
    """Wide ``RESPONDENT_FUEL_MW`` columns back to (respondent, fuel_type, ts, mw)."""
    return reshape.unpivot_prefixed(wide, "ts", r"^([^_]*)_(.*)_MW$",
                                    ["respondent", "fuel_type"], "mw")


def daily_generation(spark: SparkSession, base: str) -> DataFrame:
    return rollup.daily_totals(fuel_mix(spark, base), ["respondent", "fuel_type"], "mw",
                               dense=True, out="mwh")


def daily_generation_totals(spark: SparkSession, base: str) -> DataFrame:
    """Daily generation per fuel series, empty days in its span as zero."""
    return daily_generation(spark, base).select("respondent", "fuel_type", "day", "mwh",
                                                "hours")


def monthly_generation_summary(spark: SparkSession, base: str) -> DataFrame:
    """Monthly total and mean daily generation per fuel series."""
    m = rollup.monthly_summary(daily_generation(spark, base), ["respondent", "fuel_type"],
                               "mwh")
    return m.select("respondent", "fuel_type", "month", F.col("total").alias("total_mwh"),
                    F.col("mean_daily").alias("mean_daily_mwh"), "days")


def burn_rollup(burn: DataFrame) -> DataFrame:
    """Daily regional and Lower-48 totals of hourly burn rows (region, ts, mmcf)."""
    daily = burn.select("region", F.to_date("ts").alias("day"),
                        F.coalesce(F.col("mmcf"), F.lit(0.0)).alias("mmcf"))
    return rollup.region_day_rollup(daily, "mmcf").select("day", "region", "mmcf")


def publish_power_burn(spark: SparkSession, burn: DataFrame, path: str,
                       published: str, model: str = "burn") -> DataFrame:
    """Publish the daily Lower-48 burn into the vintage table at ``path`` in whole
    MMcf; rows of the same (day, published) are replaced, so reruns are idempotent."""
    l48 = burn_rollup(burn).filter(F.col("region").isNull())
    batch = l48.select("day", F.lit(published).cast("date").alias("published"),
                       F.lit(model).alias("forecast_model"),
                       F.rint(F.coalesce(F.col("mmcf"), F.lit(0.0))).cast("long").alias("mmcf"))
    batch = batch.checkpoint()  # one row a day, but made from every hour: the change reads it several times
    out = sinks.replace_keys(spark, path, batch, ["day", "published"], ["published"])
    return out.select("day", "published", "forecast_model", "mmcf")


def rank_region_contributions(burn: DataFrame) -> DataFrame:
    """Regions ranked by mean daily burn and stacked cumulatively per day."""
    regional = burn_rollup(burn).filter(F.col("region").isNotNull())
    means = regional.groupBy("region").agg(F.avg("mmcf").alias("_mean"))
    # One row per region: ranking this small aggregate in a single partition is cheap.
    by_mean = Window.orderBy(F.col("_mean").desc_nulls_last(), F.col("region").asc())
    ranks = means.select("region", F.row_number().over(by_mean).alias("rank"))
    joined = regional.join(bounded_broadcast(ranks), "region")
    cum = F.sum("mmcf").over(running(["day"], "rank"))
    return joined.select("day", "region", "mmcf", F.col("rank").cast("int").alias("rank"),
                         cum.alias("cumulative"))


def profile_hourly_series(spark: SparkSession, base: str) -> DataFrame:
    """Counts, nulls, span and distribution statistics of every fuel series."""
    return rollup.series_profile(fuel_mix(spark, base), ["respondent", "fuel_type"], "mw")


def approx_series_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of every fuel series."""
    return rollup.approx_quantiles(fuel_mix(spark, base), ["respondent", "fuel_type"], "mw")
