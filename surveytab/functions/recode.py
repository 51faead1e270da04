"""Recodes: classify codes by prefix or numeric range, bin ages, attach labels.

The classification tables are data, held here in the order they are applied.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Occupation major groups by prefix of the 4-character occupation code, first match wins.
OCCUPATION_GROUPS = [
    ("0000", "ill_defined"),
    ("0", "armed_forces"),
    ("1", "managers"),
    ("2", "professionals"),
    ("3", "technicians"),
    ("4", "clerical_support"),
    ("5", "service_sales"),
    ("6", "skilled_agriculture"),
    ("7", "craft_trades"),
    ("8", "machine_operators"),
    ("9", "elementary"),
]
OCCUPATION_OTHER = "number"
OCCUPATION_LEVELS = [label for _, label in OCCUPATION_GROUPS] + [OCCUPATION_OTHER]

# Economic sectors of the 5-character activity code: the ill-defined prefix, then
# inclusive ranges of the code read as an integer, first match wins.
SECTOR_ILL_DEFINED = ("00000", "ill_defined")
SECTOR_RANGES = [
    (1101, 3002, "agriculture"),
    (5000, 39000, "industry"),
    (41000, 43000, "construction"),
    (45010, 48100, "trade"),
    (49010, 53002, "transport"),
    (55000, 56020, "accommodation_food"),
    (58000, 82009, "information_finance"),
    (84011, 88000, "public_admin_social"),
    (97000, 97000, "domestic"),
    (90000, 96090, "other_services"),
    (99000, 99000, "other_services"),
]
SECTOR_LEVELS = [
    "ill_defined", "agriculture", "industry", "construction", "trade", "transport",
    "accommodation_food", "information_finance", "public_admin_social", "domestic",
    "other_services",
]

# Age bands, right-closed: (14,23], (23,33], ..., (63,Inf].
AGE_BREAKS = [14, 23, 33, 43, 53, 63, math.inf]

# Display labels of coded answers.
SEX_LABELS = {"1": "man", "2": "woman"}
RACE_LABELS = {"1": "white", "2": "black", "3": "Asian", "4": "mixed", "5": "Indigenous"}
SCHOOLING_LABELS = {
    "02": "preschool",
    "03": "literacy class",
    "04": "adult literacy",
    "05": "former primary",
    "06": "former lower secondary",
    "07": "regular basic",
    "08": "adult basic",
    "09": "former upper secondary",
    "10": "regular secondary",
    "11": "adult secondary",
    "12": "undergraduate",
    "13": "specialisation",
    "14": "master's",
    "15": "doctorate",
}
DISCOURAGEMENT_REASONS = {
    "03": "no suitable work",
    "04": "no experience or qualification",
    "05": "seen as too young or old",
    "06": "no work in the area",
}
BENEFIT_STATUS = {"1": "recebe", "2": "nao_recebe"}
BENEFIT_LEVELS = ["recebe", "nao_recebe"]

# Job-search method codes merged into broader methods; other codes keep their codebook label.
SEARCH_METHOD_MERGES = {
    "1": "contacted an employer",
    "3": "employment agency",
    "4": "employment agency",
    "5": "civil-service exam",
    "6": "relative, friend or colleague",
    "7": "steps to start a business",
    "8": "no action or other",
    "9": "no action or other",
}


def classify_by_prefix(col: Column, rules: Sequence[tuple[str, str]], default: str | None = None) -> Column:
    """Label of the first prefix that ``col`` starts with; ``default`` otherwise; null stays null."""
    expr = F.when(col.isNull(), F.lit(None).cast("string"))
    for prefix, label in rules:
        expr = expr.when(col.startswith(prefix), F.lit(label))
    return expr.otherwise(F.lit(default).cast("string"))


def classify_by_range(
    col: Column,
    rules: Sequence[tuple[float, float, str]],
    closed: str = "both",
    compare: str = "number",
) -> Column:
    """Label of the first range holding ``col``; null when none does.

    ``closed`` is ``both`` (inclusive bounds) or ``neither`` (strict bounds).
    ``compare`` is ``number`` (the code read as an integer; text that is not a
    number matches nothing) or ``text`` (the code compared with the bounds
    written without leading zeros, as text).
    """
    if compare == "number":
        value = col.try_cast("bigint")
        lo_of = hi_of = F.lit
    elif compare == "text":
        value = col
        lo_of = hi_of = lambda b: F.lit(str(int(b)))
    else:
        raise ValueError(f"compare must be 'number' or 'text', not {compare!r}")
    expr = None
    for lo, hi, label in rules:
        if lo == hi:
            cond = value == lo_of(lo)
        elif closed == "both":
            cond = (value >= lo_of(lo)) & (value <= hi_of(hi))
        elif closed == "neither":
            cond = (value > lo_of(lo)) & (value < hi_of(hi))
        else:
            raise ValueError(f"closed must be 'both' or 'neither', not {closed!r}")
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def sector_of(code: Column, closed: str = "both", compare: str = "number") -> Column:
    """Economic sector of an activity code; null when no rule covers it."""
    prefix, label = SECTOR_ILL_DEFINED
    return F.when(code.startswith(prefix), F.lit(label)).otherwise(
        classify_by_range(code, SECTOR_RANGES, closed=closed, compare=compare)
    )


def occupation_group(code: Column) -> Column:
    """Occupation major group of an occupation code; null when the code is null."""
    return classify_by_prefix(code, OCCUPATION_GROUPS, OCCUPATION_OTHER)


def _fmt_break(b: float) -> str:
    return "Inf" if math.isinf(b) else f"{b:g}"


def bin_labels(breaks: Sequence[float], include_lowest: bool = False) -> list[str]:
    labels = [f"({_fmt_break(lo)},{_fmt_break(hi)}]" for lo, hi in zip(breaks, breaks[1:])]
    if include_lowest and labels:
        labels[0] = "[" + labels[0][1:]
    return labels


def bins(col: Column, breaks: Sequence[float], include_lowest: bool = False) -> Column:
    """Right-closed interval label of ``col``: ``(lo,hi]``; null outside every interval.

    With ``include_lowest`` the first interval also holds its lower bound and is
    written ``[lo,hi]``.
    """
    labels = bin_labels(breaks, include_lowest)
    expr = None
    for i, (lo, hi, label) in enumerate(zip(breaks, breaks[1:], labels)):
        lower = (col >= lo) if (include_lowest and i == 0) else (col > lo)
        cond = lower if math.isinf(hi) else lower & (col <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def age_band(age: Column) -> Column:
    return bins(age, AGE_BREAKS)


def whole_age_band(age: Column) -> Column:
    """Like :func:`age_band`, with a band for children of up to 14 years."""
    return bins(age, [0, *AGE_BREAKS], include_lowest=True)


def label_codes(col: Column, labels: Mapping[str, str], keep_unknown: bool = True) -> Column:
    """Display label of a code; an unlisted code shows as itself (or null), null stays null."""
    expr = F.when(col.isNull(), F.lit(None).cast("string"))
    for code, label in labels.items():
        expr = expr.when(col == F.lit(code), F.lit(label))
    return expr.otherwise(col if keep_unknown else F.lit(None).cast("string"))


def collapse_categories(col: Column, groups: Mapping[str, Sequence[str]]) -> Column:
    """Merge categories: each listed value becomes its group name; others pass through."""
    expr = F.when(col.isNull(), F.lit(None).cast("string"))
    for new, olds in groups.items():
        expr = expr.when(col.isin(list(olds)), F.lit(new))
    return expr.otherwise(col)


def benefit_status(code: Column) -> Column:
    """'recebe' for a household that gets the cash-transfer benefit, 'nao_recebe' for one that does not."""
    return label_codes(code, BENEFIT_STATUS, keep_unknown=False)


def in_set(col: Column, values: Sequence[str]) -> Column:
    """Membership test where a null value gives false rather than null."""
    return F.coalesce(col.isin(list(values)), F.lit(False))
