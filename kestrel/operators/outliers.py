"""Outlier limits and trims: percentile caps, IQR fences, per-group caps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators._util import as_list, attach_groups, with_row
from kestrel.operators.quantiles import exact_quantiles


def long_values(df: DataFrame, columns: Sequence[str], by: Sequence[str] | str | None = None,
                name: str = "measure", value: str = "v") -> DataFrame:
    """Unpivot ``columns`` into (by..., measure, v) rows with v as double."""
    by = as_list(by)
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in columns]))
    return df.select(*by, cells.alias("_cell")).select(*by, f"_cell.{name}", f"_cell.{value}")


def percentile_limits(df: DataFrame, rules: Mapping[str, tuple[str, float]],
                      method: str = "disc") -> DataFrame:
    """One row with a column per rule ``limit -> (column, p)``: that column's
    percentile over all rows (NULL and NaN ignored).  All columns are ranked in
    one distributed pass."""
    columns = sorted({c for c, _ in rules.values()})
    probs = sorted({p for _, p in rules.values()})
    names = {p: f"q{i}" for i, p in enumerate(probs)}
    q = exact_quantiles(long_values(df, columns), "v", {names[p]: p for p in probs},
                        by="measure", method=method)
    return q.agg(*[F.max(F.when(F.col("measure") == c, F.col(names[p]))).alias(limit)
                   for limit, (c, p) in rules.items()])


def iqr_fences(df: DataFrame, value: str, by: Sequence[str] | str | None = None,
               k: float = 1.5, extra: Mapping[str, float] | None = None) -> DataFrame:
    """Per group: n, q1, median, q3 (linear), lower/upper fences at k x IQR,
    and any ``extra`` named quantiles."""
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75, **(extra or {})}
    q = exact_quantiles(df, value, probs, by=by, method="linear")
    iqr = F.col("q3") - F.col("q1")
    return (q.withColumn("lower_fence", F.col("q1") - iqr * k)
             .withColumn("upper_fence", F.col("q3") + iqr * k))


def trim_below_group_quantile(df: DataFrame, value: str, p: float,
                              by: Sequence[str] | str | None = None) -> DataFrame:
    """Keep rows whose ``value`` is strictly below their group's interpolated
    p-quantile; ties at the cap are dropped with it, and so are rows without a group."""
    by = as_list(by)
    caps = exact_quantiles(df, value, {"_cap": p}, by=by, method="linear").drop("n")
    return attach_groups(df, caps, by, null_matches=False).where(F.col(value) < F.col("_cap")).drop("_cap")


def row_loss(before: DataFrame, after: DataFrame, step: str) -> DataFrame:
    """One row: rows before and after a cleaning step, rows removed and percent
    of the original rows."""
    b = before.agg(F.count("*").alias("rows_before"))
    a = after.agg(F.count("*").alias("rows_after"))
    return (with_row(b, a)
            .select(F.lit(step).alias("step"), "rows_before", "rows_after",
                    (F.col("rows_before") - F.col("rows_after")).alias("removed"),
                    F.try_divide((F.col("rows_before") - F.col("rows_after")) * 100.0,
                                 F.col("rows_before")).alias("removed_percent")))


def strictly_inside(col: str, low: Column | None = None, high: Column | None = None,
                    keep_null: bool = True) -> Column:
    """low < col < high (either bound optional); NULL passes when ``keep_null``."""
    c = F.col(col)
    cond = F.lit(True)
    if low is not None:
        cond = cond & (c > low)
    if high is not None:
        cond = cond & (c < high)
    return (c.isNull() | cond) if keep_null else (c.isNotNull() & cond)


def trim_above_iqr_fence(df: DataFrame, value: str, by: Sequence[str] | str | None = None,
                         k: float = 1.5) -> DataFrame:
    """Keep rows whose ``value`` is strictly below their group's upper fence
    q3 + k x IQR (interpolated quartiles); NULL values and rows without a group are dropped."""
    by = as_list(by)
    fences = iqr_fences(df.where(F.col(value).isNotNull()), value, by=by, k=k).select(*by, "upper_fence")
    return attach_groups(df, fences, by, null_matches=False).where(F.col(value) < F.col("upper_fence")).drop("upper_fence")
