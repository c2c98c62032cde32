"""Cleaning operators on small hand-built rows with repeated keys, NULL keys,
case variants, tokens and missing values."""

from __future__ import annotations

from pyspark.sql import functions as F

from kestrel.functions.text import title_case
from kestrel.operators.cleaning import (clean_column_names, clean_sentinels, dedup_keep,
                                        dedup_normalized, fill_constant, impute_group_median,
                                        split_entities)
from kestrel.operators.outliers import trim_above_iqr_fence
from tests import reference_math as ref


def test_column_names(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], ["User Score", "userScore", "NA_sales ", "Year of Release"])
    assert clean_column_names(df).columns == ["user_score", "user_score_2", "na_sales", "year_of_release"]


def test_sentinels_and_fill(spark):
    df = spark.createDataFrame([("tbd", "12.0", "yes"), (" 7.5 ", "unknown", "0"), ("abc", "3", None),
                                ("NaN", "4.5", "maybe")], "score string, year string, flag string")
    got = clean_sentinels(df, {"score": "double", "year": "int", "flag": "boolean"}).collect()
    assert [(r.score, r.year, r.flag) for r in got] == [
        (None, 12, True), (7.5, None, False), (None, 3, None), (None, None, None)]
    filled = fill_constant(clean_sentinels(df, {"score": "double"}), {"score": 0.0}).collect()
    assert [r.score for r in filled] == [0.0, 7.5, 0.0, 0.0]


def test_impute_group_median_each_column_from_itself(spark):
    rows = [("a", 1.0, 10.0), ("a", 3.0, None), ("a", None, 30.0), ("a", 4.0, 20.0),
            ("b", None, None), ("b", None, 5.0), (None, 2.0, None), (None, None, 1.0)]
    df = spark.createDataFrame(rows, "g string, eu double, jp double")
    got = impute_group_median(df, ["eu", "jp"], by="g").collect()
    eu_a = ref.linear_quantile([1.0, 3.0, 4.0], 0.5)
    jp_a = ref.linear_quantile([10.0, 30.0, 20.0], 0.5)
    by_g = {}
    for r in got:
        by_g.setdefault(r.g, []).append((r.eu, r.jp))
    assert sorted(by_g["a"]) == sorted([(1.0, 10.0), (3.0, jp_a), (eu_a, 30.0), (4.0, 20.0)])
    assert sorted(by_g["b"], key=str) == sorted([(None, 5.0), (None, 5.0)], key=str)
    assert sorted(by_g[None], key=str) == sorted([(2.0, 1.0), (2.0, 1.0)], key=str)


def test_dedup_keep_first_and_last_with_hot_key(spark):
    rows = [("hot", i, f"p{i}") for i in range(2000, 0, -1)] + [
        ("k", 2, "second"), ("k", 1, "first"), (None, 5, "n5"), (None, 3, "n3")]
    df = spark.createDataFrame(rows, "key string, seq int, payload string")
    first = {r.key: r.payload for r in dedup_keep(df, "key", ["seq"]).collect()}
    last = {r.key: r.payload for r in dedup_keep(df, "key", ["seq"], keep="last").collect()}
    assert first == {"hot": "p1", "k": "first", None: "n3"}
    assert last == {"hot": "p2000", "k": "second", None: "n5"}


def test_title_case_and_normalized_dedup(spark):
    # Venue names below are made up for the test.
    rows = [(1, "o'neil CAFE", "main st"), (2, "O'NEIL cafe", "Main St"), (3, "ROLE-playing 3d", "x"),
            (4, "кофе ХАУС", "y"), (5, "Кофе хаус", "Y")]
    df = spark.createDataFrame(rows, "id int, name string, address string")
    titled = [r.t for r in df.select(title_case(F.col("name")).alias("t")).orderBy("id").collect()]
    assert titled == ["O'Neil Cafe", "O'Neil Cafe", "Role-Playing 3D", "Кофе Хаус", "Кофе Хаус"]
    kept = dedup_normalized(df, ["name", "address"], ["id"]).orderBy("id").collect()
    assert [r.id for r in kept] == [1, 3, 4]


def test_split_entities(spark):
    rows = [(1, "acme", 10, 100.0), (1, "acme", 11, 200.0), (2, "beta", None, None), (None, None, None, None)]
    df = spark.createDataFrame(rows, "company_id int, name string, round_id int, raised double")
    companies, rounds = split_entities(df, ["company_id", "name"], ["round_id", "company_id", "raised"])
    assert sorted(tuple(r) for r in companies.collect()) == [(1, "acme"), (2, "beta")]
    assert sorted((tuple(r) for r in rounds.collect()), key=str) == sorted(
        [(10, 1, 100.0), (11, 1, 200.0), (None, 2, None)], key=str)


def test_trim_above_iqr_fence(spark):
    values = [1.0, 2.0, 2.0, 3.0, 4.0, 100.0, None]
    df = spark.createDataFrame([("a", v) for v in values] + [("b", 5.0)], "g string, v double")
    q1, q3 = ref.linear_quantile(values[:-1], 0.25), ref.linear_quantile(values[:-1], 0.75)
    fence = q3 + 1.5 * (q3 - q1)
    got = sorted((r.g, r.v) for r in trim_above_iqr_fence(df, "v", by="g").collect())
    assert got == sorted([("a", v) for v in values[:-1] if v < fence])
