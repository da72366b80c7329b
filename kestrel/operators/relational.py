"""Relational building blocks: joins, cogroups, set operations and ranking.

Everything here is a composition of DataFrame operators, so Catalyst plans
the shuffles. Helpers that change a plan's physical shape (salting, the
order-id partitioning used before deduplication) say why they exist.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


# --- joins -----------------------------------------------------------------

def join_on(left: DataFrame, right: DataFrame, keys: str | Sequence[str],
            how: str = "inner", null_safe: bool = False) -> DataFrame:
    """Equi-join on ``keys`` (inner, left, right, anti...). Repeated keys multiply.

    SQL semantics by default (a null key matches nothing); ``null_safe``
    makes null match null, as key equality does in keyed bags.
    """
    keys = _keys(keys)
    if not null_safe:
        return left.join(right, keys, how)
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    if how in ("left_anti", "left_semi", "anti", "semi"):
        return out
    for k in keys:
        if how in ("right", "right_outer"):
            out = out.withColumn(k, F.col(f"__r_{k}"))
        elif how in ("full", "full_outer", "outer"):
            out = out.withColumn(k, F.coalesce(F.col(k), F.col(f"__r_{k}")))
        out = out.drop(f"__r_{k}")
    return out


def join_salted(skewed: DataFrame, other: DataFrame, keys: str | Sequence[str], hot_keys: DataFrame) -> DataFrame:
    """Inner join that spreads hot keys over several tasks.

    ``hot_keys`` has the hot keys and, as ``salts``, the number of parts each
    is cut into. A row of a hot key goes to a part chosen by its own columns;
    the other side's rows for that key are copied to every part. The rest
    joins as usual, and the result equals the plain inner join as a bag. The
    list of hot keys must be short: it is sent to every task.
    """
    keys = _keys(keys)
    hot = F.broadcast(hot_keys.select(*keys, F.col("salts").cast("int").alias("__salts")))
    parts = F.coalesce("__salts", F.lit(1))
    row_hash = F.xxhash64(*[F.col(c) for c in skewed.columns])
    left = skewed.join(hot, keys, "left").withColumn("__salt", F.pmod(row_hash, parts).cast("int")).drop("__salts")
    right = other.join(hot, keys, "left").withColumn("__salt", F.explode(F.sequence(F.lit(0), parts - 1))).drop("__salts")
    return left.join(right, keys + ["__salt"], "inner").drop("__salt")


def lookup(table: DataFrame, small: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Left join to a lookup table; Spark broadcasts it if it is small."""
    return table.join(small, _keys(key), "left")


# --- grouping into lists ---------------------------------------------------

def collect_sorted(col: str | Column, keep_nulls: bool = True) -> Column:
    """All values of a group, duplicates kept, sorted ascending (nulls first).

    ``collect_list`` skips nulls, so values are wrapped in a struct first.
    """
    c = F.col(col) if isinstance(col, str) else col
    if not keep_nulls:
        return F.sort_array(F.collect_list(c))
    return F.sort_array(F.transform(F.collect_list(F.struct(c.alias("v"))), lambda s: s["v"]))


def cogroup(sides: Sequence[tuple[DataFrame, str, str]], key: str) -> DataFrame:
    """For every key on any side, the sorted values of each side.

    ``sides`` is a list of ``(table, value column, output name)``. Each side is
    aggregated on its own, then the aggregates are full-joined on the key; a
    missing side gives an empty array. Null keys match each other.
    """
    out = None
    names = []
    for df, value, name in sides:
        agg = df.groupBy(key).agg(collect_sorted(value).alias(name))
        names.append((name, df.schema[value].dataType))
        out = agg if out is None else join_on(out, agg, key, "full_outer", null_safe=True)
    cols = [F.col(key)]
    for name, dtype in names:
        cols.append(F.coalesce(F.col(name), F.array().cast(ArrayType(dtype))).alias(name))
    return out.select(*cols)


# --- set operations --------------------------------------------------------

def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Concatenation, duplicates kept."""
    return a.unionByName(b)


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Union without duplicates."""
    return a.unionByName(b).distinct()


def intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both."""
    return a.intersect(b)


def subtract_keep_duplicates(a: DataFrame, b: DataFrame) -> DataFrame:
    """Every row of ``a`` that occurs nowhere in ``b``; survivors keep duplicates.

    Differs from ``exceptAll`` (which removes one copy per match) and from
    ``subtract`` (which also removes duplicates): a null-safe anti join on all
    columns.
    """
    return join_on(a, b.distinct(), a.columns, "left_anti", null_safe=True)


# --- ranking ---------------------------------------------------------------

def top_n_per_group(df: DataFrame, group: str | Sequence[str], order: Sequence[Column],
                    n: int = 3, rank_col: str = "rank") -> DataFrame:
    """At most ``n`` rows per group by ``order``, with their 1-based rank.

    ``order`` must be total (end with a unique tie-breaker) for a repeatable
    result. Filtering on ``row_number`` lets Spark limit each group before
    and after the shuffle.
    """
    w = Window.partitionBy(*_keys(group)).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_n_values(df: DataFrame, key: str, value: str, n: int = 5,
                 out: str = "top") -> DataFrame:
    """The ``n`` largest non-null values per key, descending, padded with nulls.

    Each key keeps at most ``n`` rows before its values are gathered, so a hot
    key never builds a large list.
    """
    ranked = top_n_per_group(df.where(F.col(value).isNotNull()), key,
                             [F.col(value).desc()], n, "__rn")
    dtype = df.schema[value].dataType.simpleString()
    vals = F.sort_array(F.collect_list(F.col(value)), asc=False)
    padded = F.concat(vals, F.array_repeat(F.lit(None).cast(dtype), F.lit(n) - F.size(vals)))
    keys_all = df.select(key).distinct()
    agg = ranked.groupBy(key).agg(padded.alias(out))
    empty = F.array_repeat(F.lit(None).cast(dtype), n)
    return keys_all.join(agg, key, "left").select(
        key, F.coalesce(F.col(out), empty).alias(out))


def top_k(df: DataFrame, order: Sequence[Column], k: int = 3, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in a total order, with their rank."""
    w = Window.orderBy(*order)
    return df.orderBy(*order).limit(k).withColumn(rank_col, F.row_number().over(w))
