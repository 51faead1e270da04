"""The survey design: person rows plus the roles of their columns.

A ``Design`` holds the delivered person rows of the analysed period (exact
copies included) and the names of the weight, replicate, stratum, sampling
unit and post-stratum columns.  It keeps no data of its own; each estimator
asks it for the distinct rows of the few columns it needs, so the scan reads
and the shuffle moves only those columns plus a row fingerprint.

Rows that are known to hold no exact copies (the person store, or a quarter
staged from it) are marked ``distinct``; estimators then read them directly and
only partial aggregates are shuffled.

A domain (subpopulation) is a predicate kept next to the rows.  Totals use
only rows inside the domain; design-based standard errors still count every
sampling unit of the period, which is what keeps them right for small domains.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveytab import DEFAULT_QUARTER, DEFAULT_YEAR
from surveytab.sources.respondents import (
    REPLICATE_COUNT,
    distinct_rows,
    in_period,
    read_respondents,
)


@dataclass(frozen=True)
class Design:
    frame: DataFrame
    weight: str = "V1028"
    replicates: str | None = "V1028_reps"
    replicate_count: int = REPLICATE_COUNT
    stratum: str = "Estrato"
    psu: str = "UPA"
    base_weight: str = "V1027"
    post: str = "posest"
    population: str = "V1029"
    domain: Column | None = None
    distinct: bool = False

    @classmethod
    def of_period(
        cls,
        spark: SparkSession,
        root: str,
        year: int | None = DEFAULT_YEAR,
        quarter: int | None = DEFAULT_QUARTER,
        respondents: DataFrame | None = None,
        distinct: bool = False,
        **roles,
    ) -> "Design":
        """Design over the person rows of one quarter (every quarter when both are None).

        ``respondents`` replaces the root's ``respondents`` table, for example
        with rows read from the person store; ``distinct`` says those rows hold
        no exact copies, which saves the de-duplicating shuffle.
        """
        rows = read_respondents(spark, root) if respondents is None else respondents
        return cls(in_period(rows, year, quarter), distinct=distinct, **roles)

    def subset(self, predicate: Column) -> "Design":
        """Restrict estimates to a domain; a null predicate counts as outside."""
        pred = F.coalesce(predicate, F.lit(False))
        return replace(self, domain=pred if self.domain is None else (self.domain & pred))

    def with_columns(self, columns: dict[str, Column]) -> "Design":
        """Add derived columns (recodes, bins) to the person rows."""
        return replace(self, frame=self.frame.withColumns(columns))

    def rows(self, columns: Iterable[str | Column], in_domain: bool = True) -> DataFrame:
        """Distinct person rows, projected to ``columns`` (the domain applied unless asked not to)."""
        frame = self.frame
        if in_domain and self.domain is not None:
            frame = frame.where(self.domain)
        if self.distinct:
            return frame.select(*columns)
        return distinct_rows(frame, columns)

    def units(self) -> DataFrame:
        """Number of sampling units per stratum over all rows of the period: ``(stratum, m)``."""
        return (
            self.frame.select(self.stratum, self.psu)
            .distinct()
            .groupBy(self.stratum)
            .agg(F.count(F.lit(1)).alias("_m"))
        )
