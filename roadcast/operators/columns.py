"""Column-set operators: dropping, choosing by type, aligning to a feature order, one-hot codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadcast.functions.scalar import round_even


def drop_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop the listed columns that exist."""
    return df.drop(*[c for c in cols if c in df.columns])


def drop_empty_columns(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Drop columns that are NULL in every row (one aggregate job decides which)."""
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns]).first().asDict()
    return df.select(*[c for c in df.columns if counts[c] > 0 or c in keep])


def select_by_type(df: DataFrame, kind: str = "numeric", exclude: tuple[str, ...] = ()) -> list[str]:
    """Names of numeric (or non-numeric) columns, minus the excluded ones."""
    want_numeric = kind == "numeric"
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) == want_numeric and f.name not in exclude]


def select_features(df: DataFrame, label: str, drop: tuple[str, ...] = ("variant",),
                    keep: tuple[str, ...] = ()) -> list[str]:
    """Feature order: every column but the label, the leaking columns and kept id columns."""
    return [c for c in df.columns if c != label and c not in drop and c not in keep]


def align_features(df: DataFrame, feature_cols: list[str], on_missing: str = "zero",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Columns in training order, extras dropped; an absent column is 0 or an error."""
    missing = [c for c in feature_cols if c not in df.columns]
    if missing and on_missing != "zero":
        raise ValueError(f"missing feature columns: {missing}")
    return df.select(*keep, *[F.col(c) if c in df.columns else F.lit(0.0).alias(c) for c in feature_cols])


def append_rows(original: DataFrame, extra: DataFrame, origin_col: str | None = "origin") -> DataFrame:
    """Union by name, originals first (origin 0, extra 1); a one-sided column is NULL on the other side."""
    if origin_col is None:
        return original.unionByName(extra, allowMissingColumns=True)
    return original.withColumn(origin_col, F.lit(0)).unionByName(
        extra.withColumn(origin_col, F.lit(1)), allowMissingColumns=True)


def round_numeric(df: DataFrame, places: int = 6, whole: tuple[str, ...] = ()) -> DataFrame:
    """Half-to-even rounding of every floating column; the ``whole`` ones to whole numbers."""
    out = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            out[f.name] = round_even(f.name, 0 if f.name in whole else places)
    return df.withColumns(out)


def one_hot(df: DataFrame, col: str, prefix: str = "cond", max_values: int = 1000) -> DataFrame:
    """One ``<prefix>_<value>`` 0/1 column per sorted distinct value; the source column is dropped.

    The vocabulary is a bounded distinct aggregate (an error above ``max_values``,
    since each value becomes a column); NULL sets every flag to 0.
    """
    values = [r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct()
              .orderBy(col).limit(max_values + 1).collect()]
    if len(values) > max_values:
        raise ValueError(f"{col} has more than {max_values} distinct values")
    flags, seen = {}, set()
    for v in values:
        name = f"{prefix}_{v}"
        # Column names compare without case, so values differing only in case get a suffix.
        n = 1
        while name.lower() in seen:
            n += 1
            name = f"{prefix}_{v}_{n}"
        seen.add(name.lower())
        flags[name] = F.coalesce((F.col(col) == F.lit(v)).cast("int"), F.lit(0))
    return df.withColumns(flags).drop(col)


def rank_codes(df: DataFrame, col: str) -> DataFrame:
    """(value, code) for distinct non-null values in sorted order, coded 0..n-1."""
    values = df.select(F.col(col).alias("value")).where(F.col("value").isNotNull()).distinct()
    # One row per distinct value: numbering this small table in one partition is cheap.
    return values.select("value", (F.row_number().over(Window.orderBy("value")) - 1).cast("int").alias("code"))
