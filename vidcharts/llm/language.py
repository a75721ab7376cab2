"""Tell a text's language by its words, and by character n-grams where a word is new.

A known word scores the logarithm of its frequency in each language.  A word
that training never saw falls back to its longest character n-grams that are
known: five characters, then four, and so on down to single ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidcharts.llm.columns import add_text_columns, sample_each
from vidcharts.llm.words import ALNUM, char_values, code_points, hash_words, mix, pieces, powers
from vidcharts.session import checkpoint_dir

UNDETERMINED = "und"
_GRAMS = (5, 4, 3, 2, 1)
#: A text of more words than this is no surer of its language than one of so many.
_EVIDENCE = 10


@dataclass
class LanguageModel:
    languages: list[str]
    #: For whole words (0) and each n-gram length: sorted hashes, and a row of log frequencies for each.
    tables: dict[int, tuple[np.ndarray, np.ndarray]]


def _grams(values: np.ndarray, start: np.ndarray, length: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words' n-grams, and the word of each."""
    count = np.maximum(length - n + 1, 0)
    word = np.repeat(np.arange(len(start)), count)
    at = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count) + start[word]
    out = np.zeros(len(at), np.uint64)
    for k in range(n):
        out += values[at + k] * powers(n)[k]
    return mix(out), word


def _count(texts: list[str]) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """For words (0) and each n-gram length the hashes and counts; a document counts an n-gram once for each word that has it."""
    lowered = [t.lower() for t in texts]
    words = hash_words(lowered)
    found = [(0, *np.unique(words.hashes, return_counts=True))]
    _, once = np.unique(words.hashes ^ mix(words.text_of().astype(np.uint64)), return_index=True)
    values = char_values(code_points(lowered)[0], ALNUM)
    return found + [(n, *np.unique(_grams(values, words.start[once], words.length[once], n)[0], return_counts=True)) for n in _GRAMS]


def _frequencies(hashes: np.ndarray, counts: np.ndarray, language: np.ndarray, n_languages: int) -> tuple[np.ndarray, np.ndarray]:
    known, at = np.unique(hashes, return_inverse=True)
    table = np.bincount(at * n_languages + language, weights=counts, minlength=len(known) * n_languages).reshape(-1, n_languages)
    return known, np.log((table + 0.1) / (table.sum(0) + 0.1 * len(known) + 1)).astype(np.float32)


def fit_language_model(docs: DataFrame, text: str = "text", lang: str = "lang", max_docs: int = 4000, max_counts: int = 3_000_000) -> LanguageModel:
    """Learn from about ``max_docs`` rows of each labelled language, picked by a hash of the whole row.

    A language with fewer rows is learned from all of them, however large the table.
    Words and n-grams are counted in Spark.  The model holds ``max_counts`` of the
    counts at most: each language has the same share, its most frequent ones.
    Rows without a text or language teach nothing; without any such row the
    model knows no language and every text is undetermined.
    """
    rows = sample_each(docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()), lang, max_docs).select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))

    def count(batches):
        for batch in batches:
            texts, names = batch.column("text").to_pylist(), np.array(batch.column("lang").to_pylist(), object)
            for name in set(names):
                for _, own in pieces([texts[i] for i in np.flatnonzero(names == name)]):
                    for n, hashes, counts in _count(own):
                        yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(hashes), pa.string()), "n": pa.array(np.full(len(hashes), n, np.int32)), "hash": hashes.view(np.int64), "count": counts})

    counted = rows.mapInArrow(count, "lang string, n int, hash bigint, count bigint").groupBy("lang", "n", "hash").agg(F.sum("count").alias("count"))
    checkpoint_dir(docs.sparkSession)
    counted = counted.checkpoint()
    languages = sorted(r.lang for r in counted.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], {})
    most = max(1, max_counts // (len(languages) * (1 + len(_GRAMS))))
    first = Window.partitionBy("lang", "n").orderBy(F.col("count").desc(), "hash")
    kept = counted.withColumn("place", F.row_number().over(first)).where(F.col("place") <= most).select("lang", "n", "hash", "count").toArrow()
    code = pc.index_in(kept["lang"], pa.array(languages)).to_numpy()
    n, hashes, counts = (kept[c].to_numpy() for c in ("n", "hash", "count"))
    return LanguageModel(languages, {k: _frequencies(hashes[n == k].view(np.uint64), counts[n == k], code[n == k], len(languages)) for k in (0, *_GRAMS)})


def _look_up(table: tuple[np.ndarray, np.ndarray], hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    known, rows = table
    at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
    return (known[at] == hashes if len(known) else np.zeros(len(hashes), bool)), rows[at] if len(known) else rows


def score_words(model: LanguageModel, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's mean log frequency by language, and its number of words."""
    lowered = [t.lower() for t in texts]
    words = hash_words(lowered)
    distinct, once, at = np.unique(words.hashes, return_index=True, return_inverse=True)
    hit, rows = _look_up(model.tables[0], distinct)
    scores = np.zeros((len(distinct), len(model.languages)))
    scores[hit] = rows[hit]
    left = np.flatnonzero(~hit)
    if len(left):
        values = char_values(code_points(lowered)[0], ALNUM)
    for n in _GRAMS:
        if not len(left):
            break
        hashes, word = _grams(values, words.start[once[left]], words.length[once[left]], n)
        hit, rows = _look_up(model.tables[n], hashes)
        counts = np.bincount(word[hit], minlength=len(left))
        for k in range(len(model.languages)):
            sums = np.bincount(word[hit], weights=rows[hit, k], minlength=len(left))
            scores[left, k] = sums / np.maximum(counts, 1)
        left = left[counts == 0]
    n_words = np.diff(words.first)
    text_of = words.text_of()
    sums = [np.bincount(text_of, weights=scores[at, k], minlength=len(texts)) for k in range(len(model.languages))]
    return np.stack(sums, 1) / np.maximum(n_words, 1)[:, None], n_words


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text", keep=None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the share of belief in that language (0 to 1).

    A text that is NULL or has no letter gets ``und`` and score 0.  Equal
    scores go to the language that comes first in the alphabet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: list[str]):
        model = shared.value
        lettered = np.array([any(map(str.isalpha, t)) for t in texts]) & bool(model.languages)
        if not lettered.any():
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        means, n_words = score_words(model, texts)
        belief = np.exp((means - means.max(1, keepdims=True)) * np.minimum(n_words, _EVIDENCE)[:, None])
        best = belief.argmax(1)
        names = np.where(lettered, np.array(model.languages, object)[best], UNDETERMINED)
        return names, np.where(lettered, 1 / belief.sum(1), 0.0)

    return add_text_columns(docs, text, "lang_pred string, score double", compute, keep)
