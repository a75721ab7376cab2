import re
import tracemalloc

import numpy as np
import pyarrow as pa

from vidcharts.llm.columns import compute_pieces, text_pieces
from vidcharts.llm.words import ALNUM, SPACED, hash_words, pieces, shingles

TEXTS = ["", "One one ONE two", "  ", "É é\tx-ray 7up", "a" * 5000 + " b", "\n\nlast", " wide x"]


def test_equal_words_have_equal_hashes_and_different_ones_do_not():
    for table, pattern in ((ALNUM, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), (SPACED, r"[^\x20\x09-\x0D]+")):
        lowered = [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TEXTS]
        expected = [re.findall(pattern, t) for t in lowered]
        words = hash_words(TEXTS, table)
        assert np.diff(words.first).tolist() == [len(x) for x in expected]
        names = dict(zip(words.hashes.tolist(), [w for x in expected for w in x]))
        assert [names[h] for h in words.hashes.tolist()] == [w for x in expected for w in x]
        assert len(names) == len({w for x in expected for w in x})


def test_shingles_of_short_texts_hold_all_their_words():
    hashes, first = shingles(hash_words(["a b c d", "a b", "b a", "", "b c d", "a b"]), 3)
    assert np.diff(first).tolist() == [2, 1, 1, 0, 1, 1]
    assert hashes[1] == hashes[4] and hashes[2] == hashes[5] and len(set(hashes.tolist())) == 4


def test_pieces_hold_every_text_once():
    assert [t for _, own in pieces(TEXTS, 10) for t in own] == TEXTS
    assert [b for b, _ in pieces([None, "abc", None], 1)] == [0, 1, 2]
    assert list(pieces([])) == []


def test_results_are_handed_on_piece_by_piece():
    calls = []
    batch = pa.RecordBatch.from_pydict({"id": [1, 2, 3, 4, 5], "__text": ["aaaa", None, "b" * 30, "", "cc"]})
    made = compute_pieces([batch], ["id"], ["size"], lambda texts: calls.append(texts) or [[len(t) for t in texts]], chars=6)
    assert next(made).to_pydict() == {"id": [1, 2], "size": [4, 0]} and calls == [["aaaa", ""]]
    assert [b.to_pydict() for b in made] == [{"id": [3], "size": [30]}, {"id": [4, 5], "size": [0, 2]}]


def test_a_column_is_cut_like_a_list_of_texts():
    texts = [None, *TEXTS, None]
    for chars in (1, 6, 10, 10_000):
        assert list(text_pieces(pa.array(texts), chars)) == list(pieces(texts, chars))
    assert list(text_pieces(pa.array(["out", *texts]).slice(1), 6)) == list(pieces(texts, 6))
    assert list(text_pieces(pa.array([], pa.string()))) == []


def test_a_batch_of_long_texts_is_not_held_as_strings():
    batch = pa.RecordBatch.from_pydict({"__text": ["a" * 100_000] * 200})
    tracemalloc.start()
    try:
        sizes = [n for made in compute_pieces([batch], [], ["size"], lambda texts: [[len(t) for t in texts]]) for n in made.column(0).to_pylist()]
        assert sizes == [100_000] * 200 and tracemalloc.get_traced_memory()[1] < 5_000_000
    finally:
        tracemalloc.stop()
