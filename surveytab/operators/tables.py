"""Table shaping: shares, widening, stacking and ordering of small result tables.

These run on aggregated cells (one row per group and category), never on
person rows, so their shuffles move a few rows per group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def share_within(df: DataFrame, value: str, within: Sequence[str], name: str = "share") -> DataFrame:
    """``value`` over its total within each ``within`` group; null when that total is 0 or null."""
    total = F.sum(value).over(Window.partitionBy(*within))
    return df.withColumn(name, F.try_divide(F.col(value), total))


def share_of_total(df: DataFrame, value: str, name: str = "prop") -> DataFrame:
    """``value`` over the total of ``value`` across all rows of ``df``.

    The total is a scalar subquery (partial sums per partition, one value out),
    so no task receives all cells and no join is needed.
    """
    total = df.agg(F.sum(value)).scalar()
    return df.withColumn(name, F.try_divide(F.col(value), total))


def widen(
    df: DataFrame,
    ids: Sequence[str],
    names_from: str,
    values_from: str,
    levels: Sequence[str],
    fill: float | None = None,
) -> DataFrame:
    """One column per level of ``names_from`` holding ``values_from``; absent cells null (or ``fill``).

    The levels are explicit so the output schema does not depend on the data.
    Each (ids, level) cell must be unique; a repeated cell raises an error.
    """
    aggs = []
    for lvl in levels:
        hit = F.col(names_from) == F.lit(lvl)
        cell = F.max(F.when(hit, F.col(values_from)))
        dup = F.count_if(hit) > 1
        value = F.when(dup, F.raise_error(F.lit(f"repeated cell for level {lvl}"))).otherwise(cell)
        if fill is not None:
            value = F.coalesce(value, F.lit(fill))
        aggs.append(value.alias(lvl))
    return df.groupBy(*ids).agg(*aggs)


def stacked_offsets(
    df: DataFrame, partition: Sequence[str], order: Sequence[Column], value: str
) -> DataFrame:
    """Start and end of each stacked segment: ``start`` sums the non-null values before it."""
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.coalesce(F.col(value), F.lit(0.0))).over(w), F.lit(0.0))
    return df.withColumn("start", start).withColumn("end", F.col("start") + F.col(value))


def reader_order(col: Column) -> Column:
    """Sort key for names in dictionary order: letters first ignoring accents and case, then accents, then case."""
    return F.collate(col, "UNICODE")


def order_levels(df: DataFrame, column: str, name: str = "position", descending: bool = False) -> DataFrame:
    """Distinct values of ``column`` numbered 1..k in reader order (binary order breaks exact ties).

    The levels of a category are few, so the single ordered window here sees a
    bounded number of rows.
    """
    levels = df.select(column).where(F.col(column).isNotNull()).distinct()
    key = reader_order(F.col(column))
    order = [key.desc(), F.col(column).desc()] if descending else [key.asc(), F.col(column).asc()]
    return levels.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def unpivot_long(df: DataFrame, ids: Sequence[str], values: Sequence[str], name: str = "name", value: str = "value") -> DataFrame:
    """Columns ``values`` to ``(name, value)`` rows, keeping null values."""
    return df.unpivot(list(ids), list(values), name, value)


def columns_matching(
    columns: Sequence[str],
    prefixes: Sequence[str] = (),
    names: Sequence[str] = (),
    between: tuple[str, str] | None = None,
    exclude: Sequence[str] = (),
) -> list[str]:
    """Column names picked by prefix, by name, by an inclusive position range, minus ``exclude``.

    Names are returned once each, in the order of ``columns``.
    """
    picked = set(names)
    picked |= {c for c in columns if any(c.startswith(p) for p in prefixes)}
    if between is not None:
        lo, hi = columns.index(between[0]), columns.index(between[1])
        picked |= set(columns[lo : hi + 1])
    return [c for c in columns if c in picked and c not in set(exclude)]


def map_columns(df: DataFrame, columns: Sequence[str], fn: Callable[[Column], Column]) -> DataFrame:
    """Apply one Column expression to many columns in a single projection."""
    return df.withColumns({c: fn(F.col(c)) for c in columns})


def summarize_columns(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], fn: Callable[[Column], Column] = F.sum
) -> DataFrame:
    """One aggregate over each of ``columns`` per ``by`` group, keeping the column names."""
    return df.groupBy(*by).agg(*[fn(F.col(c)).alias(c) for c in columns])


def order_levels_by_measure(df: DataFrame, column: str, measure: str, name: str = "position") -> DataFrame:
    """Levels of ``column`` numbered 1..k by the mean of ``measure`` (ties by reader order of the level).

    Works on aggregated cells: one ordered window over the distinct levels.
    """
    means = df.groupBy(column).agg(F.avg(measure).alias("_mean"))
    order = Window.orderBy(F.col("_mean").asc_nulls_first(), reader_order(F.col(column)), F.col(column))
    return means.select(column, F.row_number().over(order).cast("int").alias(name))


def one_row_per(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the smallest by the other columns, so repeated keys resolve the same way every run.

    Meant for small lookup tables whose key should be unique; the row is picked
    by one aggregation, not by arrival order.
    """
    rest = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_row")).select(*keys, "_row.*")


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on the shared ``keys`` where null keys match each other; key columns come from ``left``
    (from ``right`` for a right join)."""
    if not keys:
        raise ValueError("join_null_safe needs at least one key")
    r = right.select(*[F.col(c).alias(f"_rk_{c}") for c in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for c in keys:
        term = F.col(c).eqNullSafe(F.col(f"_rk_{c}"))
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, how)
    if how == "right":
        joined = joined.drop(*keys).select(*[F.col(f"_rk_{c}").alias(c) for c in keys], "*")
        return joined.drop(*[f"_rk_{c}" for c in keys])
    return joined.drop(*[f"_rk_{c}" for c in keys])
