"""Keyed merges as pure DataFrame functions.

Every merge here is one shuffle on the key: rows of both sides are unioned,
tagged, and reduced per key with ``max``/``min`` of a struct whose leading
fields encode the priority. Spark plans that as a partial (map-side) plus a
final aggregate, so repeated deliveries of a key collapse before the shuffle,
and the result is deterministic whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PICK = "__pick"


def _packed(df: DataFrame, keys: Sequence[str],
            order: Sequence[Column | str]) -> tuple[Column, list[str]]:
    """A struct with the priority fields first, then every other non-key column once.

    A priority given as a column name is that column itself, so it is not
    carried twice through the sort and the shuffle.
    """
    rest = [c for c in df.columns if c not in keys]
    fields, placed = [], set()
    for i, e in enumerate(order):
        if isinstance(e, str) and e in rest and e not in placed:
            fields.append(F.col(e))
            placed.add(e)
        else:
            fields.append((F.col(e) if isinstance(e, str) else e).alias(f"__o{i}"))
    fields += [F.col(c) for c in rest if c not in placed]
    return F.struct(*fields), rest


def one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                keep: str = "max") -> DataFrame:
    """Reduce ``df`` to one row per key.

    The kept row has the largest (``keep='max'``) or smallest (``'min'``)
    value of ``order`` (column names or expressions), compared left to
    right; the remaining columns break any leftover tie, so the choice is
    total. Nulls compare below any value.
    """
    packed, rest = _packed(df, keys, order)
    agg = F.max(packed) if keep == "max" else F.min(packed)
    return (df.groupBy(*keys).agg(agg.alias(_PICK))
              .select(*keys, *[F.col(f"{_PICK}.{c}").alias(c) for c in rest]))


def _tagged_union(target: DataFrame, source: DataFrame, tag: str) -> DataFrame:
    cols = target.columns
    return (target.withColumn(tag, F.lit(1))
                  .unionByName(source.select(*cols).withColumn(tag, F.lit(0))))


def update_if_newer(target: DataFrame, source: DataFrame, keys: Sequence[str],
                    version: str) -> DataFrame:
    """Replace a target row by the source row of its key when the source is strictly newer.

    Keys only in the source are not added. A newer null replaces a value.
    Both sides must already hold one row per key.
    """
    tag = "__is_target"
    both = _tagged_union(target, source, tag)
    # Newer version first; on a tie the target row (tag 1) wins.
    rest = [c for c in target.columns if c not in keys]
    packed = F.struct(F.col(version), F.col(tag), *[F.col(c) for c in rest if c != version])
    return (both.groupBy(*keys)
                .agg(F.max(packed).alias(_PICK), F.max(tag).alias("__has_target"))
                .where(F.col("__has_target") == 1)
                .select(*keys, *[F.col(f"{_PICK}.{c}").alias(c) for c in rest]))


def insert_if_absent(target: DataFrame, source: DataFrame, keys: Sequence[str],
                     source_order: Sequence[Column]) -> DataFrame:
    """All target rows unchanged, plus source rows whose key the target lacks.

    Among several source rows of a new key, the smallest ``source_order`` wins.
    """
    tag = "__is_target"
    both = _tagged_union(target, source, tag)
    # Target rows first (negated tag), then source rows by their own order.
    order = [-F.col(tag), *[F.when(F.col(tag) == 0, e) for e in source_order]]
    return one_per_key(both, keys, order, keep="min").drop(tag)


def upsert_latest(target: DataFrame, source: DataFrame, keys: Sequence[str],
                  version: str, tie_break: Sequence[Column] = ()) -> DataFrame:
    """Latest version of every key wins; on a version tie the target row wins.

    The source may hold several rows per key; ``tie_break`` orders those
    (largest first) when they share a version.
    """
    tag = "__is_target"
    both = _tagged_union(target, source, tag)
    order = [version, tag, *tie_break]
    return one_per_key(both, keys, order, keep="max").drop(tag)


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Row count and distinct-key count; a null inside a key counts as a value."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.count_distinct(F.struct(*keys)).alias("keys"))
