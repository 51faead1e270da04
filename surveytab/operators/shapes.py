"""Which areas have a point in common, from their outlines."""

from __future__ import annotations

import struct
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Side of the squares in which segments look for each other, in units of the coordinates.
SQUARE = 1.0
_SEGMENTS = "array<struct<x1:double,y1:double,x2:double,y2:double>>"


def read_outline(wkb: bytes | None) -> list[tuple[float, float, float, float]]:
    """Segments of all rings of a polygon or multipolygon in well-known binary."""
    out, at = [], 0

    def take(pattern: str) -> tuple:
        nonlocal at
        values = struct.unpack_from(order + pattern, wkb, at)
        at += struct.calcsize(order + pattern)
        return values

    def geometry() -> None:
        nonlocal at, order
        order = "<" if wkb[at] else ">"
        at += 1
        (kind,) = take("I")
        if kind & 0x20000000:  # an id of the coordinate system follows
            take("I")
        size = 2 + bool(kind & 0x80000000 or kind % 10000 // 1000 in (1, 3)) + bool(kind & 0x40000000 or kind % 10000 // 1000 in (2, 3))
        kind = (kind & 0xFFFF) % 1000
        if kind not in (3, 6):
            raise ValueError(f"not a polygon: geometry type {kind}")
        for _ in range(take("I")[0]):
            if kind == 6:
                geometry()
                continue
            numbers = take(f"{take('I')[0] * size}d")
            points = list(zip(numbers[::size], numbers[1::size]))
            out.extend((*a, *b) for a, b in zip(points, points[1:]))

    order = "<"
    if wkb:
        geometry()
    return out


def _side(px: str, py: str) -> Column:
    """On which side of the other segment a point lies: 1, -1, or 0 on its line."""
    other = "a" if px[0] == "b" else "b"
    c = lambda name: F.col(f"{other}_{name}")
    return F.signum((c("x2") - c("x1")) * (F.col(py) - c("y1")) - (c("y2") - c("y1")) * (F.col(px) - c("x1")))


def _meet() -> Column:
    """Whether segments a and b have a point in common, ends included."""
    boxes = [F.greatest(f"{s}_{v}1", f"{s}_{v}2") >= F.least(f"{t}_{v}1", f"{t}_{v}2") for v in "xy" for s, t in ("ab", "ba")]
    parted = [_side(f"{s}_x1", f"{s}_y1") * _side(f"{s}_x2", f"{s}_y2") <= 0 for s in "ab"]
    return boxes[0] & boxes[1] & boxes[2] & boxes[3] & parted[0] & parted[1]


def _squares(low: Column, high: Column) -> Column:
    return F.explode(F.sequence(F.floor(low / SQUARE), F.floor(high / SQUARE)))


def touching_areas(shapes: DataFrame, within: Sequence[str]) -> DataFrame:
    """Pairs ``area, other`` of ``shapes`` (``within, area, geom``) with a point in common, in both orders.

    Outlines meet if two of their segments do; only segments in the same square are compared.  An area
    inside another one is found by counting how often a line from one of its points to the left
    crosses the other's outline.
    """
    outline = F.pandas_udf(lambda shapes: pd.Series([[dict(zip(("x1", "y1", "x2", "y2"), s)) for s in read_outline(g)] for g in shapes]), _SEGMENTS)
    segments = shapes.select(*within, "area", F.posexplode(outline("geom")).alias("number", "s")).select(*within, "area", "number", "s.*")

    def side(name: str, rows: DataFrame) -> DataFrame:
        return rows.withColumnsRenamed({c: f"{name}_{c}" for c in ("area", "number", "x1", "y1", "x2", "y2")})

    in_rows = segments.withColumn("_row", _squares(F.least("y1", "y2"), F.greatest("y1", "y2")))
    in_squares = in_rows.withColumn("_column", _squares(F.least("x1", "x2"), F.greatest("x1", "x2")))
    crossing = side("a", in_squares).join(side("b", in_squares), [*within, "_row", "_column"]).where(F.col("a_area") < F.col("b_area")).where(_meet())
    pairs = crossing.select(*within, F.col("a_area").alias("area"), F.col("b_area").alias("other"))

    points = segments.where("number = 0").withColumn("_row", F.floor(F.col("y1") / SQUARE))
    left = side("a", points).join(side("b", in_rows), [*within, "_row"]).where(F.col("a_area") != F.col("b_area"))
    crosses = (F.col("b_y1") > F.col("a_y1")) != (F.col("b_y2") > F.col("a_y1"))
    at = F.col("b_x1") + (F.col("a_y1") - F.col("b_y1")) * (F.col("b_x2") - F.col("b_x1")) / (F.col("b_y2") - F.col("b_y1"))
    inside = left.where(crosses).where(at < F.col("a_x1")).groupBy(*within, F.col("a_area").alias("area"), F.col("b_area").alias("other")).count().where("count % 2 = 1")
    pairs = pairs.unionByName(inside.drop("count"))
    return pairs.unionByName(pairs.select(*within, F.col("other").alias("area"), F.col("area").alias("other"))).distinct()
