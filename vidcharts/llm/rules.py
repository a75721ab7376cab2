"""Keep a ledger of quality rules: each document's measurements, and one bit for each rule that it fails.

Texts are read once.  The rules are conditions on the measurements, so the ledger
answers later questions without the texts: whether a policy, a named and versioned
set of rules, keeps a document, and what each rule of a policy costs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidcharts.llm.columns import add_text_columns
from vidcharts.llm.words import SPACED_CASED, Words, code_points, hash_words, mix, powers

_SPACE = " \t\n\v\f\r"
#: Words in a window that counts as repeated if the text has it twice.
_WINDOW = 8

MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_lines bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_stutters bigint, n_capitals bigint, n_letters bigint"
)


@dataclass(frozen=True)
class Rule:
    """A condition under which a document fails, on the measurements' columns."""

    bit: int
    name: str
    fails: str


#: A rule keeps its bit for good, so that stored ledgers stay readable; a changed rule gets a new one.
RULES = (
    Rule(0, "few_words", "n_words < 20"),
    Rule(1, "repeated_windows", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "short_words", "word_chars < 2 * n_words"),
    Rule(3, "long_words", "word_chars > 20 * n_words"),
    Rule(4, "symbols", "10 * n_symbols > n_words"),
    Rule(5, "repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule(6, "stuttering", "100 * n_stutters > 15 * n_words"),
    Rule(7, "capitals", "100 * n_capitals > 40 * n_letters"),
    Rule(8, "few_letters", "100 * n_letters < 50 * word_chars"),
)


@dataclass(frozen=True)
class Policy:
    """A document is kept if it fails none of these rules."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        bits = {r.name: r.bit for r in RULES}
        return sum(1 << bits[name] for name in set(self.rules))


BASE = Policy("base", 1, ("few_words", "repeated_windows"))
WEB_TEXT = Policy("web_text", 1, tuple(r.name for r in RULES))


def repeated_words(words: Words, window: int = _WINDOW) -> np.ndarray:
    """How many of each text's words stand in a run of ``window`` words that the text has at least twice."""
    text_of, runs = words.text_of(), max(0, len(words.hashes) - window + 1)
    hashes = np.zeros(runs, np.uint64)
    for k in range(window):
        hashes += words.hashes[k : k + runs] * powers(window)[k]
    inside = np.flatnonzero(text_of[:runs] == text_of[window - 1 :]) if runs else np.zeros(0, np.int64)
    _, at, counts = np.unique(mix(hashes[inside]) ^ mix(text_of[inside].astype(np.uint64)), return_inverse=True, return_counts=True)
    again = inside[counts[at] > 1]
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + window, -1)
    return np.bincount(text_of[np.cumsum(edges[:-1]) > 0], minlength=len(words.first) - 1)


def _lines(text: str) -> tuple[int, int]:
    """How many lines hold a word, and how many of them equal an earlier one."""
    held = [line for line in text.split("\n") if line.strip(_SPACE)]
    return len(held), len(held) - len(set(held))


_SYMBOL, _CAPITAL, _LETTER = (np.array([chr(i) in chars for i in range(128)]) for chars in ("#*$%&|<>", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))


def measure(texts: list[str]) -> tuple[np.ndarray, ...]:
    """The columns of `MEASURES` for each text."""
    words = hash_words(texts, SPACED_CASED)
    points, starts = code_points(texts)
    low = np.minimum(points, 127)
    sums = np.concatenate([[0], np.cumsum(words.length)])
    n_lines, n_dup_lines = np.array([_lines(t) for t in texts], np.int64).T
    text_of = words.text_of()
    stutter = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (text_of[1:] == text_of[:-1]))

    def count(marked: np.ndarray) -> np.ndarray:
        return np.add.reduceat(marked.astype(np.int64), starts[:-1])

    letters = count(_LETTER[low] | (points > 127))
    return (
        np.diff(words.first), sums[words.first[1:]] - sums[words.first[:-1]], count(_SYMBOL[low]), n_lines, n_dup_lines,
        repeated_words(words), np.bincount(text_of[stutter], minlength=len(texts)), count(_CAPITAL[low]), letters,
    )


def rule_ledger(docs: DataFrame, text: str = "text", keep=None) -> DataFrame:
    """Add the measurements and ``failed``, the bits of all rules that each document fails.

    Words stand between ASCII white space and keep their case.  A NULL text has
    no words.  Every row gets an entry of its own, repeated ones too.
    """
    measured = add_text_columns(docs, text, MEASURES, measure, keep=keep)
    bits = [F.when(F.expr(r.fails), F.lit(1 << r.bit)).otherwise(0) for r in RULES]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed.cast("bigint"))


def passes(policy: Policy) -> Column:
    """Whether a ledger's document meets a policy."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0


def ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy costs: ``n_failed`` documents fail it, and ``n_regained`` would be kept without it.

    ``words_regained`` counts the latter's words.  Documents with the same
    failures are added up first, so only a few sums are shuffled.
    """
    sums = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("bits")).agg(F.count("*").alias("n"), F.sum("n_words").alias("words"))
    rules = F.array(*(F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("bigint").alias("bit")) for r in RULES if r.name in policy.rules))
    each = sums.select("bits", "n", "words", F.inline(rules))
    fails, alone = F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("bits") == F.col("bit")
    added = lambda when, column: F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0))
    return each.groupBy("rule").agg(added(fails, "n").alias("n_failed"), added(alone, "n").alias("n_regained"), added(alone, "words").alias("words_regained"))
