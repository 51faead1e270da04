"""The error of a change between quarters, on designs small enough to work out by hand."""

from __future__ import annotations

import math

import pytest

from surveytab.plans.design_checks import quarter_change_se

ROWS = (
    "UF string, Ano int, Trimestre int, UPA long, Estrato string, V1008 int, V1014 int, V4010 string, V1028 double"
)


def change(spark, rows):
    """``rows``: (quarter, unit, employed weight, stratum); one household per row."""
    data = [("35", 2022, q, u, h, 1, 1, "1111" if w else None, float(w)) for q, u, w, h in rows]
    (row,) = quarter_change_se(spark, "", 2022, 4, respondents=spark.createDataFrame(data, ROWS), distinct=True).collect()
    return row


def variance(totals):
    m = len(totals)
    return m / (m - 1) * sum((t - sum(totals) / m) ** 2 for t in totals)


def test_without_shared_units_the_variances_add_up(spark):
    before, after = [10, 14, 0], [20, 26, 31, 7]
    rows = [(3, i, w, "a") for i, w in enumerate(before)] + [(4, 10 + i, w, "a") for i, w in enumerate(after)]
    row = change(spark, rows)
    assert row["change"] == sum(after) - sum(before) and row["shared_households"] == 0
    assert math.isclose(row["change_se"] ** 2, variance(before) + variance(after))


def test_with_all_units_shared_it_is_the_variance_of_the_differences(spark):
    before, after = [10, 14, 3, 8], [12, 13, 9, 0]
    row = change(spark, [(q, i, w, "a") for q, side in ((3, before), (4, after)) for i, w in enumerate(side)])
    assert math.isclose(row["change_se"] ** 2, variance([a - b for a, b in zip(after, before)]))
    assert row["shared_households"] == 4


def test_some_units_shared_and_a_stratum_of_one_unit(spark):
    before, after = {1: 10, 2: 14, 3: 3}, {2: 12, 3: 9, 4: 5, 5: 0}
    rows = [(3, u, w, "a") for u, w in before.items()] + [(4, u, w, "a") for u, w in after.items()]
    row = change(spark, [*rows, (4, 9, 6, "b")])
    mb, ma = sum(before.values()) / 3, sum(after.values()) / 4
    shared = sum((before[u] - mb) * (after[u] - ma) for u in before.keys() & after.keys())
    expected = variance(list(before.values())) + variance(list(after.values())) - 2 * math.sqrt(3 / 2 * 4 / 3) * shared + 6**2
    assert math.isclose(row["change_se"] ** 2, expected)


def test_the_same_quarter_twice_has_no_error(spark):
    row = change(spark, [(q, i, w, "a") for q in (3, 4) for i, w in enumerate([5, 9, 1])])
    assert row["change"] == 0 and row["change_se"] == pytest.approx(0)
