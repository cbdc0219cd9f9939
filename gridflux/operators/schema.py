"""Column sets: conforming a frame to a stored schema and choosing model inputs."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform_schema(df: DataFrame, schema: StructType | str, default: float | None = None,
                   renames: Mapping[str, str] | None = None) -> DataFrame:
    """Rename, add, cast and order columns to match ``schema`` in one select.

    Columns the frame lacks are added as null, or as ``default`` for numeric
    columns when one is given (tables published with zeros for absent
    metrics).  Columns outside ``schema`` are dropped.
    """
    target = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    renamed = df
    for old, new in (renames or {}).items():
        if old in renamed.columns:
            renamed = renamed.withColumnRenamed(old, new)
    cols = []
    for field in target.fields:
        if field.name in renamed.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            numeric = field.dataType.typeName() in ("double", "float", "integer", "long",
                                                    "decimal", "short")
            fill = F.lit(default) if default is not None and numeric else F.lit(None)
            cols.append(fill.cast(field.dataType).alias(field.name))
    return renamed.select(*cols)


def select_features(df: DataFrame, required: Sequence[str], optional: Sequence[str] = (),
                    pattern: str | None = None) -> DataFrame:
    """Required columns (all must exist), then the optional ones present, then
    the columns matching ``pattern`` in name order."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns {missing}")
    chosen = list(required) + [c for c in optional if c in df.columns and c not in required]
    if pattern:
        rx = re.compile(pattern)
        chosen += sorted(c for c in df.columns if rx.search(c) and c not in chosen)
    return df.select(*chosen)


def covariate_columns(columns: Sequence[str], time: str, targets: Sequence[str],
                      leak_suffixes: Sequence[str] = (), deny: Sequence[str] = ()) -> list[str]:
    """Every column except the time, the targets, columns ending in a leakage
    suffix (values derived from a target) and a deny-list, in name order."""
    skip = {time, *targets, *deny}
    return sorted(c for c in columns
                  if c not in skip and not any(c.endswith(s) for s in leak_suffixes))


def select_covariates(df: DataFrame, time: str, targets: Sequence[str],
                      leak_suffixes: Sequence[str] = (), deny: Sequence[str] = ()
                      ) -> DataFrame:
    """The time, the targets and the covariates (see ``covariate_columns``)."""
    cov = covariate_columns(df.columns, time, targets, leak_suffixes, deny)
    return df.select(time, *targets, *cov)
