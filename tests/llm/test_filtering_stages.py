"""Stages that keep, drop or repeat whole rows, on rows made up for the tests."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kestrel.llm.exact_copies import DigestIndex, drop_copies, text_digest
from kestrel.llm.mixing import apply_mix, mix_sources
from kestrel.llm.near_copies import drop_near_copies


@pytest.fixture()
def index(spark):
    table = f"digests_{uuid.uuid4().hex}"
    yield DigestIndex(spark, table, buckets=4)
    spark.sql(f"DROP TABLE {table}")


@pytest.fixture()
def docs(spark):
    """Extra columns carry names that the stages might use themselves."""
    rows = [(i, f"s{i % 3}" if i % 7 else None, " ".join(f"w{i}-{j}" for j in range(i % 11))) for i in range(200)]
    rows += [(None, "s1", "only text"), (500, "s1", None), (501, "s2", "only text")]
    extra = ("_id", "row", "copies", "size", "digest", "kept", "least", "most", "of")
    return spark.createDataFrame(rows, "doc_id long, source string, text string").select(
        "*", *[F.lit(name).alias(name) for name in extra])


def test_the_mix_repeats_each_row_as_often_as_planned(docs):
    mix = mix_sources(docs)
    planned = {r.doc_id: r.copies for r in mix.collect()}
    mixed = apply_mix(docs, mix)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({k: v for k, v in planned.items() if v})
    assert len(set(planned.values())) > 1


def test_texts_are_repeated_without_a_shuffle(spark, docs):
    mix, name = mix_sources(docs), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, -1)
    try:
        plan = apply_mix(docs, mix)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(name, before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_one_row_of_each_text_stays(docs, index):
    kept = drop_copies(docs, index)
    assert kept.columns == docs.columns
    texts = [r.text or "" for r in kept.collect()]
    assert len(texts) == len(set(texts)) and set(texts) == {r.text or "" for r in docs.collect()}


def test_a_second_batch_keeps_the_documents_of_the_first(spark, index):
    def add(*rows):
        batch = spark.createDataFrame(rows, "doc_id long, text string")
        return {r.keep_id for r in index.add(batch.select("doc_id", text_digest("text").alias("digest"))).collect()}
    assert add((1, "a"), (2, "a"), (3, "b")) == {2, 3}
    assert add((8, "a"), (9, "c")) == {2, 9}
    assert index.rows().count() == 3


def test_near_copies_keep_columns_and_unlinked_rows(docs):
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in kept.collect()} <= {None, 501}


def test_stages_take_an_empty_table(docs, index):
    none = docs.filter("false")
    assert drop_near_copies(none).isEmpty() and drop_copies(none, index).isEmpty() and apply_mix(none, mix_sources(none)).isEmpty()
