"""Loading orders day by day gives the same table as one full preparation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kestrel.plans.ticket_load import OrderTable
from kestrel.plans.tickets import PREPARED_COLUMNS, prepare_orders, raw_tables


def _rows(df):
    """Rows without order_id, since any of several copies may stay."""
    return sorted(map(repr, df.select(*PREPARED_COLUMNS[1:]).collect()))


def test_days_added_one_by_one_equal_a_full_run(spark, tables_dir, tmp_path):
    orders, events, rates = raw_tables(spark, f"{tables_dir}/sf0.01")
    days = [r[0] for r in orders.select("created_dt_msk").distinct().orderBy("created_dt_msk").collect()]
    # a few deliveries of different sizes; rising and falling amounts move the caps both ways
    cuts = [days[0], days[1], days[4], days[-1]]
    day = F.col("created_dt_msk")
    factor = F.when(day <= cuts[0], 1.0).when(day <= cuts[1], 3.0).when(day <= cuts[2], 0.2).otherwise(1.0)
    orders = orders.where(day.isin(*days[:5], *days[-2:])).withColumn("revenue", F.col("revenue") * factor)
    path = str(tmp_path / "orders.parquet")
    orders.write.parquet(path)
    orders = spark.read.parquet(path)

    folder, sizes = str(tmp_path / "table"), [0]
    assert OrderTable(spark, folder).orders().isEmpty()
    for last in cuts:
        upto = orders.where(day <= last)
        table = OrderTable(spark, folder)  # as a new run would open it
        assert table.add(upto, events, rates)  # earlier days are delivered again
        assert table.add(upto, events, rates) == []
        found = OrderTable(spark, folder).orders()
        assert _rows(found) == _rows(prepare_orders(upto, events, rates))
        sizes.append(found.count())
        change = table.log().agg(F.sum("added") + F.sum("brought_back") - F.sum("removed")).first()[0]
        assert change == sizes[-1]
    moved = OrderTable(spark, folder).log().agg(F.sum("brought_back"), F.sum("removed")).first()
    assert moved[0] > 0 and moved[1] > 0


def test_a_run_that_stopped_before_the_log_is_repeated(spark, tables_dir, tmp_path, monkeypatch):
    orders, events, rates = raw_tables(spark, f"{tables_dir}/sf0.001")
    orders = orders.where(F.col("created_dt_msk") < "2025-06-04")
    table = OrderTable(spark, str(tmp_path))

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(table, "_settle", stop)
    try:
        table.add(orders, events, rates)
    except KeyboardInterrupt:
        pass
    again = OrderTable(spark, str(tmp_path))
    assert again.orders().isEmpty() and len(again.add(orders, events, rates)) == 3
    assert _rows(again.orders()) == _rows(prepare_orders(orders, events, rates))


def test_what_a_load_collects_does_not_grow_with_the_different_amounts(spark, tables_dir, tmp_path, monkeypatch):
    orders, events, rates = raw_tables(spark, f"{tables_dir}/sf0.001")
    day = F.date_add(F.lit(dt.date(2025, 6, 1)), (F.col("id") % 3).cast("int"))
    first = orders.where("currency_code = 'rub'").limit(1).drop("order_id", "created_dt_msk", "revenue")
    # 6000 made-up orders, each with an amount of its own
    many = spark.range(6000).crossJoin(first).select(
        F.col("id").alias("order_id"), day.alias("created_dt_msk"), F.exp(F.col("id") / 600).alias("revenue"), *first.columns)
    table, values, collect = OrderTable(spark, str(tmp_path)), [], type(orders).collect

    def counted(df):
        rows = collect(df)
        values.extend(v for r in rows for c in r for v in (c if isinstance(c, list) else [c]))
        return rows

    with monkeypatch.context() as m:
        m.setattr(type(orders), "collect", counted)
        assert len(table.add(many, events, rates)) == 3
    assert len(values) < 100
    assert _rows(table.orders()) == _rows(prepare_orders(many.select(*orders.columns), events, rates))
