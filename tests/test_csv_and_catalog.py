"""Typed CSV cells at the edges of their types, and games that share a key but are not copies."""

from __future__ import annotations

from pyspark.sql import types as T

from kestrel.plans.game_catalog import clean_catalog
from kestrel.sources.csv import read_csv_typed


def test_whole_numbers_are_exact_or_null(spark, tmp_path):
    (tmp_path / "cells.csv").write_text("id,n\n9007199254740993,3000000000\n-9223372036854775808,12.0\n1e30,1.5\ntbd,7\n")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("n", T.IntegerType())])
    rows = [tuple(r) for r in read_csv_typed(spark, str(tmp_path), schema).collect()]
    assert rows == [(9007199254740993, None), (-9223372036854775808, 12), (None, None), (None, 7)]


def test_plain_files_are_split_across_tasks(spark, tmp_path):
    (tmp_path / "long.csv").write_text("id\n" + "\n".join(map(str, range(20000))))
    schema, before = T.StructType([T.StructField("id", T.LongType())]), spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = read_csv_typed(spark, str(tmp_path), schema)
        assert df.rdd.getNumPartitions() > 1 and df.distinct().count() == 20000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_only_identical_games_are_dropped(spark):
    # made-up catalog: one game twice, once more with other sales, and once in other letter case
    columns = "Name string, Platform string, Year_of_Release string, Genre string, NA_sales string, EU_sales string, " \
              "JP_sales string, Other_sales string, Critic_Score string, User_Score string, Rating string"
    game = ["star kart", "ps2", "2005", "racing", "1.5", "0.5", "0.1", "0.0", "80", "7.5", "E"]
    other = [*game[:4], "2.5", *game[5:]]
    found = clean_catalog(spark.createDataFrame([game, game, other, ["STAR KART", *game[1:]]], columns))
    assert sorted(r.na_sales for r in found.collect()) == [1.5, 2.5]
