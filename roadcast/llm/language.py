"""Predict the language of documents with a byte network trained on labelled ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadcast.llm.byte_rnn import ByteRnn, train
from roadcast.llm.tables import read_table
from roadcast.llm.text_groups import groups

#: The language of texts without a letter.
UNKNOWN = "und"


def fit_language_model(docs: DataFrame, per_language: int = 300, slice_length: int = 1000) -> ByteRnn | None:
    """Train on ``text`` and ``lang``; None if no row has both.

    Of each language at most ``per_language`` different texts are used, chosen by their
    hash, and of each text one slice of at most ``slice_length`` characters at a random place.
    """
    order = F.xxhash64("text", F.lit(1))
    labelled = docs.where("lang is not null and text is not null").select("lang", "text", order.alias("order"))
    # A range of hashes that holds about three times as many as are wanted is cut out first.
    counts = labelled.groupBy("lang").agg(F.approx_count_distinct("order").alias("n"))
    some = F.pmod("order", F.lit(1_000_000)) < F.lit(3_000_000 * per_language) / F.col("n")
    start = F.pmod("order", F.greatest(F.length("text") - slice_length, F.lit(1))).cast("int") + 1
    slices = (
        labelled.join(F.broadcast(counts), "lang").where(some)  # a row for each language
        .select("lang", "order", F.substring("text", start, F.lit(slice_length)).alias("text"))
        .dropDuplicates(["lang", "order"])
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("order"))
    rows = slices.withColumn("rank", rank).where(F.col("rank") <= per_language).orderBy("lang", "rank").collect()
    return train([r.text.encode() for r in rows], [r.lang for r in rows]) if rows else None


def language(text: Column, model: ByteRnn | None) -> Column:
    """``lang`` and ``score`` (its mean probability over all bytes); texts without a letter are ``und``, score 0."""

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [model.label([t.encode() for t in texts]) for texts in groups(batch)]
            scores = np.concatenate(parts)
            best = scores.argmax(axis=1)
            names = pa.array(model.labels).take(pa.array(best))
            yield pa.StructArray.from_arrays([names, pa.array(scores.max(axis=1))], ["lang", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown
    once = predict.asNondeterministic()  # else a filter on the result would compute it a second time
    return F.when(text.rlike(r"\p{L}"), once(text)).otherwise(unknown)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document; a third of them, set apart by id, never trains the model."""
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "utf-8")) % 3 == 1
    docs = read_table(spark, tables, "documents").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    model = fit_language_model(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
