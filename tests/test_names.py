"""Matching misspelt names equals comparing all pairs."""

from __future__ import annotations

import random

import pytest

from surveytab.operators.names import closest_names


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_equals_comparing_all_pairs(spark, edits):
    """Random names over few letters, and copies of them with random wrong letters, made up for this test."""
    dice = random.Random(edits)
    others = sorted({"".join(dice.choices("abc ", k=dice.randint(1, 14))).strip() or "a" for _ in range(150)})
    names = set(others[::7]) | {"", "a"}
    for name in others:
        letters = list(name)
        for _ in range(dice.randint(1, 3)):
            at = dice.randrange(len(letters) + 1)
            letters[at : at + dice.randint(0, 1)] = dice.choice(["", "a", "c"])
        names.add("".join(letters))
    left = spark.createDataFrame([(i % 2, n, 1) for i, n in enumerate(sorted(names))], "uf int, name string, records int")
    right = spark.createDataFrame([(i % 2, o, i) for i, o in enumerate(others)], "uf int, other string, code int")
    expected = set()
    for uf, name, _ in left.collect():
        near = [(distance(name, r.other), r.code) for r in right.collect() if r.uf == uf]
        near = [n for n in near if n[0] <= edits]
        expected |= {(uf, name, code, d) for d, code in near if d == min(near)[0]} or {(uf, name, None, None)}
    matched = closest_names(left, right, ["uf"], edits)
    assert {(r.uf, r.name, r.code, r.distance) for r in matched.select("uf", "name", "code", "distance").collect()} == expected
    plan = matched._jdf.queryExecution().optimizedPlan().toString()
    assert "Cartesian" not in plan and "Join Cross" not in plan
