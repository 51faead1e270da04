"""Small tables of documents that the tests build. All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba de ki lo mu na po ri sa te vu xo zi gar hin jel".split()
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"


def words(count: int, seed: int) -> list[str]:
    """``count`` words of one to three syllables."""
    dice = random.Random(seed)
    return ["".join(dice.choices(SYLLABLES, k=dice.randint(1, 3))) for _ in range(count)]


def prose(count: int, seed: int) -> str:
    return " ".join(words(count, seed)).capitalize() + "."


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]], source: str | None = "a") -> DataFrame:
    return spark.createDataFrame([(i, t, "en", source, len(t or "")) for i, t in texts], DOCUMENTS)


#: Odd rows: nulls, empty texts, white space, a very long text, repeated ids and repeated rows.
ODD = [
    (1, ""), (2, None), (3, " \t\r\n\x0b\x0c"), (4, prose(30_000, 4)), (5, "one"), (5, "one"), (5, "Another text"),
    (None, "one"), (None, None), (6, "O ne"), (7, "one "), (8, "é́ \U0001f600 <|im_end|> \x00 end"),
]
