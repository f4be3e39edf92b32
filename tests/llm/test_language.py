"""The byte network: exact gradients, held-out accuracy, odd texts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from roadcast.llm import byte_rnn
from roadcast.llm.language import document_languages, fit_language_model, language
from roadcast.llm.tables import read_table
from roadcast.llm.text_groups import groups


def test_gradients_match_small_changes():
    rng = np.random.default_rng(0)
    cell = byte_rnn.Cell(rng.normal(0, 0.5, (6, 256)), rng.normal(0, 0.5, (6, 2)))
    data, wanted = rng.integers(0, 5, (4, 3)).astype(np.uint8), rng.normal(size=(4, 2, 3))
    loss = lambda: float((cell.run(data).astype(float) * wanted).sum())
    trace = []
    cell.run(data, trace)
    grads = cell.gradients(data, trace, wanted)
    for weights, grad in zip((cell.seen, cell.kept), grads):
        for at in [(0, 1), (2, 1), (4, 0), (5, 1)]:
            weights[at] += 1e-2
            up = loss()
            weights[at] -= 2e-2
            slope = (up - loss()) / 2e-2
            weights[at] += 1e-2
            assert abs(slope - grad[at]) < 2e-3 * max(1, abs(slope))


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = document_languages(spark, folder).join(read_table(spark, folder, "documents"), "doc_id")
    rows = found.where("held_out and lang is not null and lang_pred <> 'und'").select("lang", "lang_pred").collect()
    assert len(rows) > 200
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.95


def test_odd_texts(spark):
    rows = [("aaaa bbbb " * 50, "x"), ("zzzz yyyy " * 50, "y"), (None, "x"), ("", "y"), ("12 !", None), ("bbbb " * 30_000, None), ("z", None)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = fit_language_model(docs)
    got = [r.p for r in docs.select(language(F.col("text"), model).alias("p")).collect()]
    assert [p.lang for p in got[:-1]] == ["x", "y", "und", "und", "und", "x"]
    assert got[-1].lang in "xy"
    assert all(0 <= p.score <= 1 for p in got)
    assert fit_language_model(docs.limit(0)) is None
    assert docs.select(language(F.col("text"), None).alias("p")).where("p.lang = 'und'").count() == len(rows)


def test_no_texts_have_no_labels():
    model = byte_rnn.train([b"aaaa " * 20, b"zzzz " * 20], ["x", "y"], steps=1)
    assert model.label([]).shape == (0, 2)


def test_a_batch_that_ends_with_a_full_group():
    assert [*groups(pa.array(["ab", None, "cd"]), 4)] == [["ab", "", "cd"]]
    assert [*groups(pa.array(["abcd", "e"]), 4)] == [["abcd"], ["e"]]
    assert [*groups(pa.array([], pa.string()), 4)] == [[]]
