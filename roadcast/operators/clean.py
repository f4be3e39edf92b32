"""Cleaning operators for collected observations and labelled trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.functions.scalar import nan_to_null, read_number


def coerce_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Cast the listed columns that exist to DOUBLE; bad text, empty and NaN become NULL."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: read_number(c) for c in present})


def nan_columns_to_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """NaN to NULL in the listed (default: all floating) columns."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")]
    return df.withColumns({c: nan_to_null(c) for c in cols})


def drop_null_rows(df: DataFrame, subset: list[str]) -> DataFrame:
    return df.na.drop(subset=subset)


def keep_positive(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep rows where every listed column is strictly above 0 (NULL and NaN fail)."""
    cond = None
    for c in cols:
        term = F.coalesce(nan_to_null(c) > 0, F.lit(False))
        cond = term if cond is None else cond & term
    return df.where(cond)


def drop_repeats(df: DataFrame, key: str) -> DataFrame:
    """One row per group of rows equal in every column but ``key``, carrying the smallest key.

    NULL equals NULL and text compares exactly. Grouping on all value columns
    hashes the full row, so a hot value of one column does not skew the shuffle;
    the partial aggregate removes map-side repeats before it.
    """
    rest = [c for c in df.columns if c != key]
    return df.groupBy(*rest).agg(F.min(key).alias(key)).select(*df.columns)


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` when rows sharing a key are known to be identical copies."""
    return df.dropDuplicates([key])


def varying_groups(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Groups of ``key`` (NULL excluded) with more than one distinct non-null value in any of ``cols``."""
    conds = [F.min(c) != F.max(c) for c in cols]
    flag = conds[0]
    for c in conds[1:]:
        flag = flag | c
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.coalesce(flag, F.lit(False)).alias("_varies"))
        .where("_varies")
        .select(key)
    )


def keep_varying_groups(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Keep rows whose ``key`` group varies in ``cols``; if no group varies, keep every row.

    The varying set has one row per group, so it is broadcast behind a size check
    (or joined by shuffle above it). Whether any group varies is one scalar.
    """
    from roadcast.session import broadcast_if_small

    groups = varying_groups(df, key, cols).withColumn("_keep", F.lit(True))
    groups = broadcast_if_small(groups.cache())
    if groups.limit(1).count() == 0:
        return df
    return df.join(groups, key, "left_semi")


def drop_sparse_rows(df: DataFrame, cols: list[str], min_fraction: float = 0.7) -> DataFrame:
    """Keep rows holding at least int(min_fraction x len(cols)) non-null values; adds ``n_values``."""
    need = int(min_fraction * len(cols))
    n_values = sum((F.col(c).isNotNull().cast("int") for c in cols), F.lit(0))
    return df.withColumn("n_values", n_values.cast("int")).where(F.col("n_values") >= need)
