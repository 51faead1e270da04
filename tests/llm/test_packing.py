import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from surveytab.llm.packing import pack, plan_packing, token_pieces
from surveytab.llm.storage import stored
from tests.llm.rows import ODD, documents, prose


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_have_the_ids_of_whole_texts(spark, tokenizer_file):
    special = [(20, "x.<|endoftext|> y<|startoftext|>"), (21, "It's we'll 'S don't."), (22, "ΑΣ ς. Éa, ñ;b́ a.b,c"), (23, "a\xa0b　c.\x1cd")]
    rows = [(i if i is not None else 90 + n, t) for n, (i, t) in enumerate(ODD) if i != 5] + special
    tokenizer, pieces = Tokenizer.from_file(tokenizer_file), defaultdict(list)
    for r in token_pieces(documents(spark, rows).withColumn("ids", F.lit(1)), tokenizer_file, 1, 1000).collect():
        assert r.length == len(r.ids) // 4 <= 1000
        pieces[r.doc_id].append((r.piece, r.start, bytes(r.ids)))
    for doc_id, text in rows:
        parts = sorted(pieces[doc_id])
        assert [p[:2] for p in parts] == [(i, 1000 * i) for i in range(len(parts))]
        ids = np.frombuffer(b"".join(p[2] for p in parts), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_sequences_have_no_gaps_and_are_few(spark, tokenizer_file):
    texts = [(i, prose(5 + i * 7 % 180, i)) for i in range(800)] + ODD
    pieces = stored(token_pieces(documents(spark, texts), tokenizer_file, 1, 512), "pieces")
    packed, sequences = pack(pieces, 512).collect(), defaultdict(list)
    assert len(packed) == pieces.count()
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 512
    assert len(sequences) <= 1.01 * sum(r.length for r in packed) / 512 + 1


def test_plans_for_any_histogram():
    dice = np.random.default_rng(2)
    for lengths in (dice.integers(1, 65, 5000), np.full(999, 64), np.full(1000, 33), np.ones(130, int), dice.integers(20, 40, 77)):
        plan = plan_packing(np.bincount(lengths, minlength=65), 64)
        used = defaultdict(int)
        for length, _, count, sequence, offset in plan.tolist():
            for s in range(sequence, sequence + count):
                used[s] = max(used[s], offset + length)
        assert plan[:, 2].sum() == len(lengths) and max(used.values()) <= 64
        assert sum(used.values()) == lengths.sum()
    assert len(plan_packing(np.zeros(65, int), 64)) == 0


def test_empty_table(spark, tokenizer_file):
    assert pack(token_pieces(documents(spark, []), tokenizer_file, 1, 64), 64).count() == 0
