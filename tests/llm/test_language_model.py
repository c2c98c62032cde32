"""Text scores: exact counts, a true probability distribution, and better predictions of texts not learned from."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import language_model, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, score double"


def tokens(text):
    return [*WORD.findall((text or "").translate(LOWER)), "\n"]


def check_counts(found, docs, held_out):
    own = {doc: tokens(text) for doc, text in docs}
    count = Counter(t for doc, ts in own.items() if not held_out(doc) for t in ts)
    n = sum(count.values())
    assert len(found) == len(docs)
    for r in found:
        ts = own[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out(r.doc_id), len(ts), sum(t in count for t in ts), n)
        base = sum(math.log10((count[t] + 0.5) / (n + 0.5 * (len(count) + 1))) for t in ts)
        assert r.base_score == pytest.approx(base, rel=1e-9, abs=1e-9) and r.score < 0


def test_scores_of_generated_documents(spark, tables_dir):
    folder = f"{tables_dir}/sf0.01"
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    found = queries.text_scores(spark, folder).collect()
    check_counts(found, docs, lambda doc: zlib.crc32(str(doc).encode()) % 5 == 1)
    held = [r for r in found if r.held_out]
    assert sum(r.score for r in held) > 0.95 * sum(r.base_score for r in held)
    assert np.mean([r.score > r.base_score for r in held]) > 0.9


@pytest.mark.parametrize("frequent", [3, 1000])
def test_scores_of_odd_texts(spark, frequent):
    # invented texts: NULL, blank, one word, a word that only held-out texts have, a very long text
    texts = [None, "", " \t\n", "One", "one two", "x\x0by \xa0 é İ", "two one two"] * 3 + ["new " * 500, "one " * 40000]
    docs = list(enumerate(texts))
    table = spark.createDataFrame([(i, t, 1.0) for i, t in docs], SCHEMA)
    found = language_model.score_texts(table, F.col("doc_id") % 4 == 1, frequent).collect()
    check_counts(found, docs, lambda doc: doc % 4 == 1)


def test_nothing_to_learn_from(spark):
    table = spark.createDataFrame([(1, "a b", 1.0), (1, "a b", 1.0), (None, None, None)], SCHEMA)
    found = language_model.score_texts(table, F.lit(True)).collect()
    assert [(r.n_known, r.train_tokens, r.base_score) for r in found] == [(0, 0, 0.0)] * 3
    assert language_model.score_texts(table.limit(0), F.lit(False)).isEmpty()


def test_probabilities_add_up(spark):
    words = ["alpha", "beta", "gamma", "delta"]
    learn = [(i, " ".join(words[(i + k) % 4] for k in range(30)), None) for i in range(8)]
    # every text of one word, one of them unknown, after the same start
    ask = [(100 + i, w, None) for i, w in enumerate(["", *words])]
    found = language_model.score_texts(spark.createDataFrame(learn + ask, SCHEMA), F.col("doc_id") >= 100, frequent=1000).collect()
    scores = {r.doc_id: 10 ** r.score for r in found}
    assert sum(scores[100 + i] for i in range(5)) <= 1 and all(0 < s < 1 for s in scores.values())


def test_model_rows_are_distributions_and_follow_the_counts():
    random = np.random.default_rng(2)
    pairs = random.poisson(5, (2, 6, 6)).astype(float)
    pairs[0, 2] = [0, 900, 0, 0, 0, 0]
    chances = language_model.train(pairs, np.full(6, 1 / 6))
    assert np.allclose(chances.sum(2), 1) and chances[0, 2, 1] > 0.8
