"""Declared schemas of the raw product tables and a Parquet reader.

Reading with a declared schema (never inference) keeps the types stable from
one load to the next and lets Spark prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _F = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.FloatType()
_DT, _TS, _B = T.DateType(), T.TimestampNTZType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "ticket_orders": _schema(
        ("order_id", _L), ("user_id", _S), ("created_dt_msk", _DT), ("created_ts_msk", _TS),
        ("event_id", _L), ("cinema_circuit", _S), ("age_limit", _I), ("currency_code", _S),
        ("device_type_canonical", _S), ("revenue", _D), ("service_name", _S),
        ("tickets_count", _I), ("total", _D), ("days_since_prev", _D)),
    "ticket_events": _schema(
        ("event_id", _L), ("event_name", _S), ("event_type_description", _S),
        ("event_type_main", _S), ("organizers", _S), ("region_name", _S), ("city_name", _S),
        ("city_id", _L), ("venue_id", _L), ("venue_name", _S), ("venue_address", _S)),
    "tenge_rates": _schema(("data", _DT), ("nominal", _I), ("curs", _D), ("cdx", _S)),
    "ab_participants": _schema(("user_id", _S), ("group", _S), ("ab_test", _S), ("device", _S)),
    "ab_events": _schema(("user_id", _S), ("event_dt", _TS), ("event_name", _S), ("details", _D)),
    "app_sessions": _schema(
        ("user_id", _S), ("session_id", _S), ("session_date", _DT), ("session_start_ts", _TS),
        ("install_date", _DT), ("session_number", _I), ("registration_flag", _I),
        ("page_counter", _I), ("region", _S), ("device", _S), ("test_group", _S)),
    "riders": _schema(("user_id", _L), ("name", _S), ("age", _I), ("city", _S),
                      ("subscription_type", _S)),
    "rides": _schema(("user_id", _L), ("distance", _D), ("duration", _D), ("date", _DT)),
    "ride_plans": _schema(("subscription_type", _S), ("minute_price", _I),
                          ("start_ride_price", _I), ("subscription_fee", _I)),
    "players": _schema(("id", _S), ("race_id", _S), ("payer", _I)),
    "purchases": _schema(("transaction_id", _S), ("id", _S), ("date", _S), ("time", _S),
                         ("item_code", _I), ("amount", _F)),
    "flat_ads": _schema(
        ("id", _L), ("city", _S), ("type", _S), ("first_day_exposition", _DT),
        ("days_exposition", _D), ("last_price", _D), ("total_area", _D), ("rooms", _I),
        ("balcony", _I), ("ceiling_height", _D), ("floor", _I)),
    "vacancies": _schema(
        ("vacancy_id", _L), ("name", _S), ("area", _S), ("employer", _S), ("employment", _S), ("schedule", _S),
        ("experience", _S), ("key_skills", T.ArrayType(_S)), ("salary_from", _D), ("salary_to", _D)),
    "venues": _schema(
        ("id", _L), ("name", _S), ("address", _S), ("district", _S), ("category", _S), ("hours", _S),
        ("rating", _D), ("chain", _I), ("seats", _D), ("price", _S), ("avg_bill", _S)),
    "company_rounds": _schema(
        ("row_no", _L), ("company_id", _L), ("name", _S), ("category_code", _S), ("status", _S),
        ("founded_at", _DT), ("closed_at", _DT), ("domain", _S), ("country_code", _S),
        ("investment_rounds", _I), ("funding_rounds", _I), ("funding_total", _D), ("milestones", _I),
        ("funding_round_id", _L), ("round_company_id", _L), ("funded_at", _DT), ("funding_round_type", _S),
        ("raised_amount", _D), ("pre_money_valuation", _D), ("participants", _I),
        ("is_first_round", _B), ("is_last_round", _B)),
    "reader_hours": _schema(("row_no", _L), ("puid", _L), ("city", _S), ("hours", _D)),
    "region": _schema(("r_regionkey", _I), ("r_name", _S)),
    "nation": _schema(("n_nationkey", _I), ("n_name", _S), ("n_regionkey", _I)),
    "customer": _schema(("c_custkey", _L), ("c_name", _S), ("c_nationkey", _I),
                        ("c_acctbal", _D), ("c_mktsegment", _S)),
    "supplier": _schema(("s_suppkey", _L), ("s_name", _S), ("s_nationkey", _I),
                        ("s_acctbal", _D)),
    "part": _schema(("p_partkey", _L), ("p_name", _S), ("p_brand", _S), ("p_type", _S),
                    ("p_size", _I), ("p_retailprice", _D)),
    "orders": _schema(("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S),
                      ("o_totalprice", _D), ("o_orderdate", _TS), ("o_orderpriority", _S)),
    "lineitem": _schema(
        ("l_orderkey", _L), ("l_partkey", _L), ("l_suppkey", _L), ("l_linenumber", _I),
        ("l_quantity", _D), ("l_extendedprice", _D), ("l_discount", _D), ("l_tax", _D),
        ("l_returnflag", _S), ("l_linestatus", _S), ("l_shipdate", _TS)),
    "events": _schema(("event_id", _L), ("ts", _TS), ("user_id", _L), ("event_type", _S),
                      ("value", _D), ("props", _S)),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read several tables from ``root``, in the order given."""
    return [read_table(spark, root, name) for name in names]
