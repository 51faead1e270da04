"""Neighbouring areas against a comparison of all pairs."""

from __future__ import annotations

import random
import struct

import pytest

from surveytab.operators.shapes import read_outline, touching_areas
from surveytab.plans.neighbours import unemployment_against_neighbours


def polygon(points, order="<"):
    ring = [*points, points[0]]
    return struct.pack(f"{order}BII", order == "<", 3, 1) + struct.pack(f"{order}I{2 * len(ring)}d", len(ring), *[v for p in ring for v in p])


def box(x, y, width, height):
    return [(x, y), (x + width, y), (x + width, y + height), (x, y + height)]


def test_boxes_that_touch_overlap_or_lie_inside(spark):
    """Made-up boxes on whole numbers, where the common points of any two are plain to see."""
    dice = random.Random(8)
    boxes = [(dice.randint(0, 30), dice.randint(0, 30), dice.randint(1, 9), dice.randint(1, 9)) for _ in range(40)]
    rows = [(i % 2, i, bytearray(polygon(box(*b), "<>"[i % 3 == 0]))) for i, b in enumerate(boxes)]
    got = touching_areas(spark.createDataFrame(rows, "year int, area int, geom binary"), ["year"])

    def common(a, b):
        return all(a[i] <= b[i] + b[i + 2] and b[i] <= a[i] + a[i + 2] for i in (0, 1))

    expected = {(i % 2, i, j) for i, a in enumerate(boxes) for j, b in enumerate(boxes) if i != j and i % 2 == j % 2 and common(a, b)}
    assert {tuple(r) for r in got.collect()} == expected and got.count() == len(expected)


def test_many_polygons_and_other_geometries():
    parts = [polygon(box(0, 0, 1, 1)), polygon(box(5, 5, 1, 1))]
    assert len(read_outline(struct.pack("<BII", 1, 6, 2) + b"".join(parts))) == 8
    assert read_outline(None) == []
    with pytest.raises(ValueError):
        read_outline(struct.pack("<BIdd", 1, 1, 0, 0))


@pytest.mark.parametrize("folder", ["root", "odd_root"])
@pytest.mark.parametrize("year", [2019, 2020])
def test_being_neighbours_is_mutual(spark, folder, year, request, tmp_path):
    root = request.getfixturevalue(folder)
    rows = unemployment_against_neighbours(spark, root, year, str(tmp_path)).toPandas()
    pairs = {tuple(r) for r in spark.read.parquet(str(tmp_path)).where(f"year = {year}").select("area", "other").collect()}
    assert pairs and pairs == {(b, a) for a, b in pairs}
    assert dict(zip(rows["uf"], rows["neighbours"])) == {uf: sum(a == uf for a, _ in pairs) for uf in rows["uf"]}
    one = rows.dropna(subset="neighbour_rate").iloc[0]
    near = rows[(rows["ano"] == one["ano"]) & (rows["trimestre"] == one["trimestre"]) & rows["uf"].isin([b for a, b in pairs if a == one["uf"]])]
    assert near["rate"].min() - 1e-12 <= one["neighbour_rate"] <= near["rate"].max() + 1e-12
