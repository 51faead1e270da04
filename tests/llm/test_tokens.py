import tracemalloc

import pyarrow as pa

from surveytab.llm.tokens import cut_words


def test_only_the_texts_being_cut_are_copied():
    batch = pa.record_batch({"text": pa.array([None, "A b " * 5000] * 500)})
    tracemalloc.start()
    words = sum(len(w.codes) for w in cut_words([batch], chunk_bytes=1 << 16))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert words == 500 * 10_000
    assert peak < batch.nbytes / 4


def test_chunks_of_a_slice_give_the_words_of_its_rows():
    texts = pa.array(["left out", "A b  C", None, "", " \u00e9 B\t", None, "c"]).slice(1)
    for chunk_bytes in (1, 5, 1 << 20):
        cut = list(cut_words([pa.record_batch({"text": texts})], chunk_bytes=chunk_bytes))
        rows = [w.hashes[w.codes[a:b]].tolist() for w in cut for a, b in zip(w.starts, w.starts[1:])]
        assert [len(r) for r in rows] == [3, 0, 0, 2, 0, 1]
        assert rows[0][1] == rows[3][1] and rows[0][2] == rows[5][0]
