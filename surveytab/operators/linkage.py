"""Probabilistic record linkage: which two records are one person, learned without labels."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CERTAIN = 1e-5


def agreement(field: str) -> Column:
    """1 where ``a_<field>`` and ``b_<field>`` agree, 0 where they differ, null where either is unknown."""
    return (F.col(f"a_{field}") == F.col(f"b_{field}")).cast("int").alias(f"_g_{field}")


def _patterns(pairs: DataFrame, fields: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct agreement patterns (at most three to the number of fields) and how often each occurs."""
    rows = pairs.groupBy(*[f"_g_{f}" for f in fields]).agg(F.count("*").alias("n")).toPandas()
    return rows.drop(columns="n").to_numpy(dtype=float), rows["n"].to_numpy(dtype=float)


def _likelihood(patterns: np.ndarray, agree: np.ndarray) -> np.ndarray:
    odds = np.where(patterns == 1, agree, np.where(patterns == 0, 1 - agree, 1.0))
    return odds.prod(axis=1)


def match_odds(pairs: DataFrame, strangers: DataFrame, fields: Sequence[str], rounds: int = 200) -> Column:
    """Odds, as a column over ``pairs``, that both records of a pair are one person.

    Both tables have the columns of :func:`agreement`.  ``strangers`` are pairs known to be different
    people; they tell how often strangers agree on a field by chance.  How often one person's
    records agree, and how many pairs are one person, is found by expectation maximisation over the
    counts of agreement patterns.  Unknown values speak neither for nor against.
    """
    patterns, n = _patterns(pairs, fields)
    others, n_others = _patterns(strangers, fields)
    known = [(n_others * (others[:, i] == v)).sum() for i in range(len(fields)) for v in (0, 1)]
    chance = np.clip([(known[2 * i + 1] + 0.5) / (known[2 * i] + known[2 * i + 1] + 1) for i in range(len(fields))], _CERTAIN, 1 - _CERTAIN)
    same, share = np.full(len(fields), 0.95), 0.3
    for _ in range(rounds if len(n) else 0):
        yes, no = share * _likelihood(patterns, same), (1 - share) * _likelihood(patterns, chance)
        one = n * yes / (yes + no)
        share = np.clip(one.sum() / n.sum(), _CERTAIN, 1 - _CERTAIN)
        agreed, told = ((one[:, None] * (patterns == v)).sum(axis=0) for v in (1, 0))
        same = np.clip((agreed + 0.95) / (agreed + told + 1), np.maximum(chance, 0.5), 1 - _CERTAIN)
    odds = F.lit(float(share / (1 - share)))
    for field, s, c in zip(fields, same, chance):
        g = F.col(f"_g_{field}")
        odds = odds * F.when(g == 1, float(s / c)).when(g == 0, float((1 - s) / (1 - c))).otherwise(1.0)
    return odds


def one_to_one(pairs: DataFrame, group: Sequence[str], order: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """The pairs of each group that remain when they are accepted in ``order`` and no record is used twice.

    ``a`` and ``b`` name the records of a pair; they and the columns ``keep`` are returned.  A group
    must be small, as a household is.
    """
    keep = ["a", "b", *keep]
    chosen = F.aggregate(
        F.sort_array(F.collect_list(F.struct(*order, *keep))),
        F.expr("array()").cast(_array_of(pairs, [*order, *keep])),
        lambda taken, pair: F.when(
            F.exists(taken, lambda t: (t["a"] == pair["a"]) | (t["b"] == pair["b"])), taken
        ).otherwise(F.concat(taken, F.array(pair))),
    )
    return pairs.groupBy(*group).agg(chosen.alias("_taken")).select(*group, F.explode("_taken").alias("_t")).select(*group, *[f"_t.{c}" for c in keep])


def _array_of(pairs: DataFrame, columns: Sequence[str]) -> str:
    return "array<struct<" + ",".join(f"{c}:{pairs.schema[c].dataType.simpleString()}" for c in columns) + ">>"


def all_of(conditions: Sequence[Column]) -> Column:
    return reduce(Column.__and__, conditions)
