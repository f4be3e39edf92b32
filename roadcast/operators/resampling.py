"""Synthetic columns: values redrawn from a column's own value domain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.functions import draws
from roadcast.operators.ordering import positions
from roadcast.session import broadcast_if_small


def redraw_texts(df: DataFrame, cols: list[str], key: str, seed: int = 42) -> DataFrame:
    """Replace the text in each of ``cols`` by one of the column's distinct values, all equally likely.

    How often a value occurs doesn't matter, and null counts as a value. Draws hash the
    unique ``key``, so they are the same however rows are ordered or split. Drawing by number
    spreads a large domain's rows evenly over the join; a small domain is broadcast.
    """
    out = df
    for c in cols:
        values = df.select(F.col(c).alias("_value")).distinct()
        numbered = positions(values, [F.col("_value").isNull(), F.coalesce("_value", F.lit(""))], pos_col="_number")
        drawn = F.floor(draws.uniform(seed, f"redraw {c}", key) * numbered.count()).cast("long")
        out = out.withColumn("_number", drawn).join(broadcast_if_small(numbered), "_number").withColumn(c, F.col("_value"))
        out = out.drop("_number", "_value")
    return out.select(*df.columns)
