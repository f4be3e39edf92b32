"""Whole-table order without a single-partition window.

A bare ``Window.orderBy`` (or a window whose partition holds a third of the
table) moves every row of the partition into one task. ``positions`` instead
range-partitions the rows on the full ordering key, numbers rows inside each
range task after a local sort, and adds a small per-range offset table. The
range boundaries come from Spark's sampled range partitioner, so a hot value
of the leading key is still split across tasks by the tie-breaking columns.

The numbered rows are checkpointed to the shared checkpoint folder: this
freezes the range assignment (the sampled boundaries would differ if the plan
ran again) and cuts lineage, so a lost executor never renumbers rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadcast.session import broadcast_if_small, checkpoint_dir

_IDX_BITS = 33
_IDX_MASK = (1 << _IDX_BITS) - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def positions(
    df: DataFrame,
    order_by: list[Column | str],
    partition_by: list[str] | None = None,
    rows_per_task: int = 2_000_000,
    pos_col: str = "_pos",
    count_col: str | None = None,
) -> DataFrame:
    """Add ``pos_col``: 0-based row number by ``order_by`` within each ``partition_by`` group.

    ``order_by`` must make the order total (end with a unique column), and its
    columns must be non-null. With ``count_col`` the group's row count is added too.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    partition_by = list(partition_by or [])
    order_cols = [_col(c) for c in order_by]
    sort_cols = [F.col(c) for c in partition_by] + order_cols

    n = df.count()
    default_parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    n_ranges = max(1, min(max(default_parts, math.ceil(n / rows_per_task)), max(1, n)))

    numbered = (
        df.repartitionByRange(n_ranges, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_rng", F.shiftright("_mid", _IDX_BITS))
        .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit(_IDX_MASK)))
        .drop("_mid")
        .checkpoint(eager=True)
    )

    # One row per (range, group): small, bounded by ranges + groups.
    per = numbered.groupBy("_rng", *partition_by).agg(
        F.count(F.lit(1)).alias("_n_rg"), F.min("_idx").alias("_min_idx")
    )
    per_range = per.groupBy("_rng").agg(F.sum("_n_rg").alias("_n_r"))
    # One row per range: the running sum over this small table gives each range's offset.
    w = Window.orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        "_rng", F.coalesce(F.sum("_n_r").over(w), F.lit(0)).cast("long").alias("_off")
    )
    per = per.join(offsets, "_rng")
    starts = per.groupBy(*partition_by).agg(
        F.min(F.col("_off") + F.col("_min_idx")).alias("_start"),
        F.sum("_n_rg").cast("long").alias("_n_g"),
    ) if partition_by else None

    out = numbered.join(broadcast_if_small(offsets), "_rng")
    if partition_by:
        out = out.join(broadcast_if_small(starts), partition_by)
        pos = F.col("_off") + F.col("_idx") - F.col("_start")
    else:
        pos = F.col("_off") + F.col("_idx")
    out = out.withColumn(pos_col, pos.cast("long"))
    if count_col:
        out = out.withColumn(count_col, F.col("_n_g") if partition_by else F.lit(n).cast("long"))
    return out.drop("_rng", "_idx", "_off", "_start", "_n_g")


def cyclic_index(df: DataFrame, order_by: list[Column | str], period: int = 7) -> DataFrame:
    """``position`` 0..n-1 in ``order_by`` order and ``day`` = position mod period + 1."""
    out = positions(df, order_by, pos_col="position")
    return out.withColumn("day", (F.pmod("position", F.lit(period)) + 1).cast("int"))


def rank_first(df: DataFrame, value: str, tiebreak: str, rank_col: str = "rank") -> DataFrame:
    """Rank 1..n by ``value``, ties by ``tiebreak``; also adds ``_n`` the row count."""
    out = positions(df, [value, tiebreak], pos_col="_p", count_col="_n")
    return out.withColumn(rank_col, F.col("_p") + 1).drop("_p")


def quantile_bins(rank: Column, n: Column, q: int = 4) -> Column:
    """Quantile cut of a 1-based rank: max(0, ceil(q (r - 1) / (n - 1)) - 1), 0 when n = 1.

    Equal values can land in different bins, unlike ``ntile``-free cuts on the value.
    """
    raw = F.ceil(q * (rank - 1) / (n - 1)) - 1
    return F.when(n <= 1, F.lit(0)).otherwise(F.greatest(F.lit(0), raw)).cast("int")


def fill_forward_backward(
    df: DataFrame, col: str, order_by: list[Column | str], rows_per_task: int = 2_000_000
) -> DataFrame:
    """Carry the last non-null ``col`` forward in ``order_by`` order; leading nulls take the first non-null.

    Each range task fills its own rows; a small table of per-range last values
    supplies the carry-in from earlier ranges, so no task sees the whole table.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    sort_cols = [_col(c) for c in order_by]
    n = df.count()
    default_parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    n_ranges = max(1, min(max(default_parts, math.ceil(n / rows_per_task)), max(1, n)))
    numbered = (
        df.repartitionByRange(n_ranges, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_rng", F.shiftright("_mid", _IDX_BITS))
        .checkpoint(eager=True)
    )
    # Last and first non-null value of each range, by position inside the range.
    edge = (
        numbered.where(F.col(col).isNotNull())
        .groupBy("_rng")
        .agg(F.max_by(col, "_mid").alias("_last"), F.min_by(col, "_mid").alias("_first"))
    )
    # Carry-in of a range: the last known value of the nearest earlier range that has one.
    # This table has one row per range, so its whole-table windows are cheap.
    w_prev = Window.orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.orderBy("_rng").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carry = (
        numbered.select("_rng").distinct()
        .join(edge, "_rng", "left")
        .select(
            "_rng",
            F.last("_last", ignorenulls=True).over(w_prev).alias("_carry"),
            F.first("_first", ignorenulls=True).over(w_all).alias("_gf"),
        )
    )
    w_in = Window.partitionBy("_rng").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    filled = (
        numbered.withColumn("_own", F.last(col, ignorenulls=True).over(w_in))
        .join(broadcast_if_small(carry), "_rng", "left")
        .withColumn(col, F.coalesce(F.col("_own"), F.col("_carry"), F.col("_gf")))
    )
    return filled.drop("_mid", "_rng", "_own", "_carry", "_gf")
