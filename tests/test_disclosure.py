"""Small figures of a published table cannot be worked out, proved by linear algebra on every table."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveytab.functions.recode import occupation_group
from surveytab.operators.disclosure import covering_figures, deducible
from surveytab.plans.protected import protected_occupation_tables


def solvable(figures, withheld):
    """The withheld figures that the sums of rows and columns determine, totals being sums themselves."""
    order = sorted(withheld)
    sums = defaultdict(lambda: np.zeros(len(order)))
    for at, i in enumerate(order):
        row, column = figures[i]
        sums["row", row][at] = -1 if column == "all" else 1
        sums["column", column][at] = -1 if row == "all" else 1
    if not order:
        return set()
    _, sizes, basis = np.linalg.svd(np.array(list(sums.values())))
    free = basis[(sizes > 1e-9).sum() :]
    return {i for at, i in enumerate(order) if np.abs(free[:, at]).max(initial=0) < 1e-9}


def made_up_table(seed):
    """People behind each figure of a table of random size with some combinations missing, all totals included."""
    dice = random.Random(seed)
    people = defaultdict(int)
    for row in range(dice.randint(1, 7)):
        for column in range(dice.randint(1, 6)):
            if dice.random() < 0.7:
                n = dice.choice([1, 2, 3, 5, 9, 40])
                for key in ((row, column), (row, "all"), ("all", column), ("all", "all")):
                    people[key] += n
    return list(people), list(people.values())


def check(figures, people):
    small = {i for i, n in enumerate(people) if n < 3}
    cover = covering_figures(figures, people, small)
    assert not cover & small and not solvable(figures, small | cover)
    assert all(solvable(figures, (small | cover) - {i}) for i in cover)
    return cover


def test_nothing_follows_from_the_published_figures_and_nothing_is_withheld_without_need():
    assert sum(len(check(*made_up_table(seed))) for seed in range(300)) > 300


def test_deducible_figures_equal_those_that_the_sums_determine():
    for seed in range(200):
        figures, _ = made_up_table(seed)
        withheld = {i for i in range(len(figures)) if random.Random(seed * 1000 + i).random() < 0.4}
        assert deducible(figures, withheld) == solvable(figures, withheld)


def test_a_table_without_small_figures_is_published_whole():
    figures = [(r, c) for r in (1, 2, "all") for c in (1, 2, "all")]
    assert covering_figures(figures, [5] * 9, set()) == set()


@pytest.mark.parametrize("tables", ["root", "odd_root"])
def test_every_quarter_is_protected(spark, request, tables):
    root = request.getfixturevalue(tables)
    got = defaultdict(dict)
    for r in protected_occupation_tables(spark, root).collect():
        got[r.ano, r.trimestre][r.uf, r.grp] = (r.n, r.reason)
    people = spark.read.parquet(f"{root}/respondents.parquet").distinct().where("V4010 is not null")
    want = defaultdict(lambda: defaultdict(lambda: [0, 0.0]))
    for r in people.select("Ano", "Trimestre", "UF", occupation_group(F.col("V4010")).alias("grp"), "V1028").collect():
        for key in ((r.UF, r.grp), (r.UF, "all"), ("all", r.grp), ("all", "all")):
            figure = want[r.Ano, r.Trimestre][key]
            figure[0] += 1
            figure[1] += r.V1028
    assert got.keys() == want.keys()
    for quarter, table in want.items():
        assert got[quarter].keys() == table.keys()
        figures = list(table)
        reasons = [got[quarter][f][1] for f in figures]
        assert [r == "small" for r in reasons] == [table[f][0] < 3 for f in figures]
        assert all(got[quarter][f][0] == (None if r else pytest.approx(table[f][1])) for f, r in zip(figures, reasons))
        withheld = {i for i, r in enumerate(reasons) if r}
        assert not solvable(figures, withheld)
        assert all(solvable(figures, withheld - {i}) for i in withheld if reasons[i] == "cover")


def test_no_rows_give_no_tables(spark, root):
    none = spark.read.parquet(f"{root}/respondents.parquet").where("false")
    assert protected_occupation_tables(spark, root, none).count() == 0
