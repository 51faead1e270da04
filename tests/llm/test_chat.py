"""Conversations are read back as they were. The turns are made up for the test."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from surveytab.llm.chat import CONTROL, format_conversations, read_turns, trained_text

TURNS = "conv_id long, turn long, role string, text string"
PIECES = st.sampled_from([*CONTROL, "\\", "<", "[", "<\\", "s>", "|im_sep|>", "a", " ", "\n", "é", "\U0001f600", "$1"])
TEXTS = st.one_of(st.none(), st.lists(PIECES, max_size=6).map("".join))


def check(spark, turns):
    formatted = format_conversations(spark.createDataFrame(turns, TURNS))
    read = formatted.select("conv_id", "formatted", "segments", read_turns(F.col("formatted")).alias("turns"), trained_text(F.col("segments")).alias("trained"))
    expected = {}
    for conv_id, turn, role, text in turns:
        expected.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    rows = read.collect()
    assert len(rows) == len(expected)
    for row in rows:
        spoken = [t[2:] for t in sorted(expected[row.conv_id])]
        assert [tuple(t) for t in row.turns] == spoken
        assert row.trained == "".join(text for role, text in spoken if role == "assistant")
        assert row.formatted == "".join(s.text for s in row.segments)
    return rows


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", None, "<|im_sep|>"]), TEXTS), min_size=1, max_size=8))
def test_any_turns_are_read_back(spark, turns):
    check(spark, [(i % 2, i, role, text) for i, (role, text) in enumerate(turns)])


def test_adjacent_turns_of_a_role_share_a_message(spark):
    row = check(spark, [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")])[0]
    assert row.formatted == "<|im_start|>user<|im_sep|>a<|im_sep|>b<|im_end|><|im_start|>assistant<|im_sep|>c<|im_end|>"


def test_null_ids_repeated_rows_and_a_long_conversation(spark):
    check(spark, [(None, 0, "user", "x"), (None, 0, "user", "x"), (None, None, "assistant", "y"), (3, 5, "assistant", None)] + [(9, i, "user", "t" * (i % 7)) for i in range(3000)])
    assert format_conversations(spark.createDataFrame([], TURNS)).count() == 0
