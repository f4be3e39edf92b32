"""Table statistics: imputation, exact and approximate medians, value domains, group ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcast.operators.ordering import positions
from roadcast.session import broadcast_if_small


def column_means(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row: the mean of each column over its non-null values (NULL when all are null)."""
    return df.agg(*[F.avg(c).alias(c) for c in cols])


def impute_mean(df: DataFrame, cols: list[str]) -> DataFrame:
    """Fill NULLs with the column mean; an all-null column stays null.

    The means are one partial-plus-final aggregate; the one-row result is
    attached with a broadcast join on a constant key.
    """
    means = column_means(df, cols).select(
        F.lit(1).alias("_one"), *[F.col(c).alias(f"_mean_{c}") for c in cols]
    )
    out = df.withColumn("_one", F.lit(1)).join(F.broadcast(means), "_one")
    out = out.withColumns({c: F.coalesce(F.col(c), F.col(f"_mean_{c}")) for c in cols})
    return out.drop("_one", *[f"_mean_{c}" for c in cols])


def stacked_values(df: DataFrame, cols: list[str], *keep: str) -> DataFrame:
    """(``keep``, _name, _value): one row per column and value, without NULL and NaN."""
    return df.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(c).alias("_name"), F.col(c).cast("double").alias("_value")) for c in cols
    ])).alias("_s")).select(*keep, "_s._name", "_s._value").where(
        F.col("_value").isNotNull() & ~F.isnan("_value"))


def ranked_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Stacked values with their 0-based position ``_p`` in their column and its count ``_n``.

    The range-partitioned ``positions`` operator ranks them, so no task or
    aggregation buffer has to hold all distinct values of a column.
    """
    return positions(
        stacked_values(df, cols).withColumn("_tb", F.monotonically_increasing_id()),
        ["_value", "_tb"], partition_by=["_name"], pos_col="_p", count_col="_n",
    )


#: How far around the middle, as a share of the rows, exact medians look first, and the sketch's accuracy.
NEAR_MIDDLE, SKETCH = 0.0002, 20_000


def exact_medians(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row: the exact median of each column (mean of the two middle values for an even count).

    A quantile sketch brackets the middle of each column. Rows below the bracket are only
    counted and those inside are ranked, a few in ten thousand. A column whose bracket
    misses the middle is ranked whole. NULL and NaN don't count.
    """
    numbers = df.select(*[F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None)).alias(f"v{i}") for i, c in enumerate(cols)])
    about = numbers.agg(*[
        F.struct(F.count(v), F.percentile_approx(v, [0.5 - NEAR_MIDDLE, 0.5 + NEAR_MIDDLE], SKETCH)).alias(v) for v in numbers.columns
    ]).first()
    brackets = {v: (n, *ends) for v, (n, ends) in zip(numbers.columns, about) if n}
    medians = _middle_values(numbers, brackets)
    missed = {v: (n, float("-inf"), float("inf")) for v, (n, *_) in brackets.items() if v not in medians}
    medians |= _middle_values(numbers, missed)
    return df.sparkSession.createDataFrame(
        [tuple(medians.get(v) for v in numbers.columns)], ", ".join(f"`{c}` double" for c in cols))


def _middle_values(numbers: DataFrame, brackets: dict[str, tuple[int, float, float]]) -> dict[str, float]:
    """Medians of the columns whose middle lies in their bracket (row count, least and largest value)."""
    if not brackets:
        return {}
    below = numbers.agg(*[F.count_if(F.col(v) < low).alias(v) for v, (_, low, _) in brackets.items()]).first().asDict()
    near = F.array(*[F.when(F.col(v).between(low, high), F.struct(F.lit(v).alias("name"), F.col(v).alias("value")))
                     for v, (_, low, high) in brackets.items()])
    counts = numbers.select(F.explode(F.array_compact(near)).alias("x")).groupBy("x.name", "x.value").count()
    spans = [(v, below[v], (n - 1) // 2, n // 2) for v, (n, *_) in brackets.items()]
    spans = numbers.sparkSession.createDataFrame(spans, "name string, below long, lower long, upper long")
    until = F.sum("count").over(Window.partitionBy("name").orderBy("value"))
    ranked = counts.withColumn("until", until).join(F.broadcast(spans), "name").withColumn("until", F.col("until") + F.col("below"))
    holds = [(F.col("until") - F.col("count") <= F.col(k)) & (F.col(k) < F.col("until")) for k in ("lower", "upper")]
    middle = ranked.where(holds[0] | holds[1]).groupBy("name").agg(
        F.max(F.when(holds[0], F.col("value"))).alias("lower"), F.max(F.when(holds[1], F.col("value"))).alias("upper"))
    rows = middle.where("lower is not null and upper is not null").collect()  # one for each column
    return {r["name"]: (r["lower"] + r["upper"]) / 2 for r in rows}


def impute_with_row(df: DataFrame, fill_row: DataFrame, cols: list[str]) -> DataFrame:
    """Fill NULLs of ``cols`` from a one-row frame holding a value per column."""
    fills = fill_row.select(F.lit(1).alias("_one"), *[F.col(c).alias(f"_fill_{c}") for c in cols])
    out = df.withColumn("_one", F.lit(1)).join(F.broadcast(fills), "_one")
    out = out.withColumns({c: F.coalesce(F.col(c), F.col(f"_fill_{c}")) for c in cols})
    return out.drop("_one", *[f"_fill_{c}" for c in cols])


def approx_medians(df: DataFrame, cols: list[str], accuracy: int = 10_000) -> DataFrame:
    """One row of approximate medians; rank error about 1/accuracy of the count."""
    return df.agg(*[
        F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c) for c in cols
    ])


def value_domains(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, ordinal, value, n_rows): each column's distinct values, NULL as one value.

    Ordinals follow binary code-point order with NULL last. Counting happens in
    a partial aggregate before the shuffle; the numbering window runs per
    column over distinct values only.
    """
    stacked = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in cols
        ])).alias("_s")
    ).select("_s.column_name", "_s.value")
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy("column_name").orderBy(F.col("value").asc_nulls_last())
    return counts.select(
        "column_name",
        (F.row_number().over(w) - 1).cast("int").alias("ordinal"),
        "value",
        "n_rows",
    )


def rank_groups_by_mean(df: DataFrame, key: str, value: str) -> DataFrame:
    """Mean of ``value`` per ``key``, ranked 0.. by ascending mean (ties to the smaller key)."""
    g = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(value).alias("mean_value")
    )
    # One row per group: ranking this small table in one partition is cheap.
    w = Window.orderBy(F.col("mean_value").asc_nulls_last(), F.col(key))
    return g.withColumn("rank", (F.row_number().over(w) - 1).cast("int"))


def attach_row(df: DataFrame, row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame to every row (broadcast join on a constant)."""
    r = row.withColumn("_one", F.lit(1))
    return df.withColumn("_one", F.lit(1)).join(broadcast_if_small(r, 10), "_one").drop("_one")
