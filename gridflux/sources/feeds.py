"""Landed feed records to typed, de-duplicated tables.

Each loader parses the feed's text columns, drops rows whose time cannot be
parsed and keeps one row per natural key.  The winner is chosen with a keyed
aggregate (``max_by``/``min_by`` on an ordering struct) rather than a window.
Few rows are copies or revisions, so all are dealt out by key first and sorted
once, in small parts whose number grows with the feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflux.functions.parse import parse_hour, parse_month, parse_number
from gridflux.operators.common import dealt, parts_for

# Canonical capacity technology names.
CANONICAL_TECHNOLOGIES = [
    "Natural_Gas", "Coal", "Nuclear", "Hydroelectric", "Pumped_Storage", "Solar",
    "Solar_Batteries", "Wind", "Batteries", "Biomass", "Geothermal", "Oil", "Other",
]
# Technology aliases seen in capacity reports (compared trimmed, case-insensitive).
TECHNOLOGY_ALIASES = {
    "Natural Gas": "Natural_Gas",
    "NaturalGas": "Natural_Gas",
    "NG": "Natural_Gas",
    "Hydro": "Hydroelectric",
    "Pumped Storage": "Pumped_Storage",
    "Solar PV": "Solar",
    "Solar Batteries": "Solar_Batteries",
    "Solar+Storage": "Solar_Batteries",
    "Onshore Wind": "Wind",
    "Battery": "Batteries",
    "Wood/Biomass": "Biomass",
    "Petroleum": "Oil",
    "Other Sources": "Other",
}
# The thirteen balancing regions of the grid data set.
REGIONS = [
    "ALDER", "BRISK", "CORAL", "DUNMORE", "EMBER", "FALLOW", "GRANITE", "HARBOR",
    "IVORY", "JUNIPER", "KESTREL", "LUMEN", "MARLOW",
]


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 values: Sequence[str], newest: bool = True, least: int = 1) -> DataFrame:
    """One row per ``keys``: the values of the row with the largest (``newest``)
    or smallest ``order`` tuple.  Ties on the whole tuple are exact copies.
    The rows are grouped in ``least`` parts or more (see ``dealt``)."""
    pick = F.max_by if newest else F.min_by
    winner = pick(F.struct(*values), F.struct(*order)).alias("_winner")
    rows = df.select(*dict.fromkeys([*keys, *order, *values]))
    return dealt(rows, keys, least).groupBy(*keys).agg(winner).select(*keys, "_winner.*")


def load_fuel_mix_rows(fuel_records: DataFrame) -> DataFrame:
    """Typed fuel-mix records; rows with an unparseable period dropped."""
    return (fuel_records
            .select("respondent", "region", "fuel_type",
                    parse_hour("period").alias("ts"),
                    parse_number("value").alias("mw"),
                    "landed_at", "record_id")
            .filter(F.col("ts").isNotNull()))


def load_fuel_mix(fuel_records: DataFrame) -> DataFrame:
    """Hourly generation per (respondent, fuel_type, UTC hour); newest revision wins.

    Rows with an unparseable period are dropped; unparseable values become null
    and still compete (a null revision replaces an earlier number).
    """
    parsed = load_fuel_mix_rows(fuel_records)
    out = pick_per_key(parsed, ["respondent", "fuel_type", "ts"],
                       ["landed_at", "record_id"],
                       ["region", "mw", "landed_at", "record_id"],
                       least=parts_for(fuel_records))
    return out.select("respondent", "region", "fuel_type", "ts", "mw",
                      "landed_at", "record_id")


def load_grid_demand_rows(demand_records: DataFrame) -> DataFrame:
    """Typed demand records; rows with an unparseable period dropped."""
    return (demand_records
            .select("respondent", "respondent_name", "type",
                    parse_hour("period").alias("ts"),
                    parse_number("value").alias("mw"),
                    "landed_at", "record_id")
            .filter(F.col("ts").isNotNull()))


def load_grid_demand(demand_records: DataFrame) -> DataFrame:
    """Hourly demand-side values per (respondent, type, UTC hour); first arrival wins."""
    parsed = load_grid_demand_rows(demand_records)
    out = pick_per_key(parsed, ["respondent", "type", "ts"],
                       ["landed_at", "record_id"],
                       ["respondent_name", "mw", "landed_at", "record_id"],
                       newest=False, least=parts_for(demand_records))
    return out.select("respondent", "respondent_name", "type", "ts", "mw",
                      "landed_at", "record_id")


def parse_gas_volumes(gas_volumes: DataFrame) -> DataFrame:
    """Typed monthly volumes; rows with a bad month or an unusable value dropped."""
    return (gas_volumes
            .select("record_id", "duoarea", "process",
                    parse_month("period").alias("month"),
                    parse_number("value").alias("mmcf"), "landed_at")
            .filter(F.col("month").isNotNull() & F.col("mmcf").isNotNull()))


def load_gas_volumes(gas_volumes: DataFrame) -> DataFrame:
    """Monthly volume per (duoarea, process, month); latest revision wins."""
    out = pick_per_key(parse_gas_volumes(gas_volumes),
                       ["duoarea", "process", "month"],
                       ["landed_at", "record_id"], ["mmcf", "landed_at"])
    return out.select("duoarea", "process", "month", "mmcf", "landed_at")


def _map_literal(mapping: dict[str, str]) -> Column:
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    return F.create_map(*pairs)


def canonical_technology(c: Column | str) -> Column:
    """Map technology aliases and case variants to canonical names; others pass."""
    raw = F.col(c) if isinstance(c, str) else c
    lookup = {k.lower(): v for k, v in TECHNOLOGY_ALIASES.items()}
    lookup.update({name.lower(): name for name in CANONICAL_TECHNOLOGIES})
    return F.coalesce(F.try_element_at(_map_literal(lookup), F.lower(F.trim(raw))), raw)


def canonical_region(c: Column | str, regions: Sequence[str] = REGIONS) -> Column:
    """Trim and upper-case a region label; a three-letter label becomes the one
    region whose name starts with it."""
    label = F.upper(F.regexp_replace(F.col(c) if isinstance(c, str) else c,
                                     r"^\s+|\s+$", ""))
    prefixes: dict[str, list[str]] = {}
    for name in regions:
        prefixes.setdefault(name[:3], []).append(name)
    unique = {p: names[0] for p, names in prefixes.items() if len(names) == 1}
    expanded = F.try_element_at(_map_literal(unique), label)
    return F.when(F.length(label) == 3, F.coalesce(expanded, label)).otherwise(label)


def load_capacity_reports(capacity_reports: DataFrame,
                          regions: Sequence[str] = REGIONS) -> DataFrame:
    """Canonical capacity per (respondent, technology, reported_at); latest resend wins."""
    canon = capacity_reports.select(
        "respondent", canonical_region("region_label", regions).alias("region"),
        canonical_technology("technology").alias("technology"),
        "reported_at", "capacity_mw", "received_at", "report_id")
    out = pick_per_key(canon, ["respondent", "technology", "reported_at"],
                       ["received_at", "report_id"], ["region", "capacity_mw"])
    return out.select("respondent", "region", "technology", "reported_at",
                      "capacity_mw")


# Feeds whose records must all carry these fields, else the page is skipped.
VOLUME_FEEDS = ["consumption", "supply-balance"]
VOLUME_REQUIRED_FIELDS = ["period", "duoarea", "process", "process-name", "value"]
RECORD_TEXT_FIELDS = ["period", "respondent", "fueltype", "type", "duoarea", "process"]


def read_api_pages(api_pages: DataFrame) -> DataFrame:
    """Flatten landed API pages, one row per record.

    Bodies that are not JSON or lack ``response.data`` as a list are skipped;
    volume feeds are skipped whole when a record lacks a required field.  Each
    record is kept as raw JSON first so that an absent field can be told from a
    null one.
    """
    envelope = "struct<response:struct<data:array<string>>>"
    record = "struct<" + ",".join(
        f"`{f}`:string" for f in RECORD_TEXT_FIELDS + ["value"]) + ">"
    pages = (api_pages
             .select("page_id", "feed",
                     F.from_json("body", envelope).alias("j"))
             .select("page_id", "feed", F.col("j.response.data").alias("data"))
             .filter(F.col("data").isNotNull()))
    required = F.array(*[F.lit(f) for f in VOLUME_REQUIRED_FIELDS])
    lacks = F.exists("data", lambda r: F.size(F.array_except(
        required, F.coalesce(F.json_object_keys(r), F.array().cast("array<string>")))) > 0)
    kept = pages.filter(~(F.col("feed").isin(VOLUME_FEEDS) & lacks))
    rows = kept.select("page_id", "feed", F.posexplode("data").alias("pos", "rec"))
    parsed = rows.select("page_id", "pos", "feed", F.from_json("rec", record).alias("r"))
    return parsed.select(
        "page_id", F.col("pos").cast("int").alias("pos"), "feed",
        *[F.col(f"r.`{f}`").alias(f) for f in RECORD_TEXT_FIELDS],
        parse_number(F.col("r.value")).alias("value"))
