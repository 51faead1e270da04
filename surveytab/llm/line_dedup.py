"""Removing boilerplate lines: those that many pages of the same site repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveytab.llm.storage import stored

#: A line goes when more than this share of its site's pages have it: few templates cover a whole site ...
BOILERPLATE_RATIO = 0.01
#: ... and at least this many do, so that the lines of a small site are not all boilerplate.
LEAST_PAGES = 10


def _line_code(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(pages: DataFrame, ratio: float, least_pages: int) -> DataFrame:
    """``host, lines``: hashes of each host's boilerplate lines, for pages with ``host, text``.

    Pages of a host with the same text count once, above and below the line of the fraction, so
    copies of one page do not turn its text into boilerplate.  At most ``lines per page / ratio``
    lines of a host can qualify.
    """
    pages = pages.where("text is not null").select("host", F.xxhash64("text").alias("page"), "text")
    totals = pages.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    codes = F.array_distinct(F.transform(F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""), _line_code))
    counts = (
        pages.select("host", "page", F.explode(codes).alias("line")).distinct()
        .groupBy("host", "line").agg(F.count("*").alias("with_line")).where(F.col("with_line") >= least_pages)
    )
    same_host = counts["host"].eqNullSafe(totals["host"])
    frequent = counts.join(totals, same_host).where(F.col("with_line") > ratio * F.col("pages"))
    return frequent.groupBy(counts["host"]).agg(F.collect_list("line").alias("lines"))


def drop_boilerplate(
    docs: DataFrame, host: Column, ratio: float = BOILERPLATE_RATIO, least_pages: int = LEAST_PAGES
) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``; no row is dropped.

    ``host`` names a row's site, for example ``F.parse_url("url", F.lit("HOST"))``; rows with a null host form one
    site.  Lines are compared without outer blanks, empty lines stay, null texts stay null, and a
    text made of boilerplate alone becomes empty.  All other columns keep their values.
    """
    rows = docs.select(host.alias("host"), F.col("text"), F.struct("*").alias("row"))
    marked = stored(boilerplate_lines(rows.select("host", "text"), ratio, least_pages), "boilerplate-lines")
    joined = rows.join(marked.withColumnRenamed("host", "site"), F.col("host").eqNullSafe(F.col("site")), "left")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("lines", _line_code(x))), "\n")
    cleaned = F.when(F.col("lines").isNull(), F.col("text")).otherwise(kept)
    return joined.select(*[cleaned.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
