"""The rule ledger against counts made word by word, and policies and ablations against its rows."""

import random
import re

from pyspark.sql import functions as F

from .conftest import WORDS
from vidcharts.llm import rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    """Words, their characters, symbols, repeated lines and words in repeated windows, by brute force."""
    text = text or ""
    words, lines = WORD.findall(text), text.split("\n")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    dup = sum(bool(WORD.search(line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(again)


def test_measurements_equal_brute_force(docs):
    draw = random.Random(1)
    texts = [None, "", " \n\t", "a", "The the THE", "one line\none line\n\n\none line ", "é\x1c x # *", "\U0001f600 " * 9, " ".join(WORDS) * 300]
    for _ in range(150):
        own = draw.choices(WORDS[:4] + ["The", "#1"], k=3) if draw.random() < 0.5 else WORDS
        texts.append("".join(w + draw.choice([" ", "\n", "  "]) for w in draw.choices(own, k=draw.randint(1, 60))))
    rows = {r.doc_id: r for r in rules.rule_ledger(docs(texts), keep=["doc_id"]).collect()}
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for _, r in sorted(rows.items())] == [counted(t) for t in texts]


def test_each_rule_has_its_case(docs):
    prose = " ".join(WORDS * 2)
    shuffled = " ".join(random.Random(2).sample(WORDS * 2, 2 * len(WORDS)))
    cases = {
        "few_words": "too short",
        "repeated_windows": prose,
        "short_words": " ".join("abcdefghijklmnopqrstuvwxyz"),
        "long_words": " ".join("x" * (30 + i) for i in range(25)),
        "symbols": shuffled + " ***** | | |",
        "repeated_lines": "\n".join(WORDS[:12] + ["of"] * 20),
        "stuttering": " ".join(w + " " + w for w in WORDS),
        "capitals": shuffled.upper(),
        "few_letters": " ".join(str(i * 7919) for i in range(40)),
    }
    ledger = rules.rule_ledger(docs([*cases.values(), shuffled]), keep=["doc_id"])
    failed = {r.doc_id: r.failed for r in ledger.collect()}
    bits = {r.name: 1 << r.bit for r in rules.RULES}
    assert set(cases) == set(bits) and failed[len(cases)] == 0
    assert all(failed[i] & bits[name] for i, name in enumerate(cases))


def test_policies_and_ablations_read_the_ledger_alone(spark):
    ledger = spark.createDataFrame([(0, 10), (0, 20), (1, 5), (3, 7), (16, 100), (18, 50)], "failed long, n_words long")
    kept = ledger.where(rules.passes(rules.BASE)).agg(F.sum("n_words")).first()[0]
    assert kept == 130
    policy = rules.Policy("trial", 2, ("few_words", "repeated_windows", "symbols"))
    found = {r.rule: (r.n_failed, r.n_regained, r.words_regained) for r in rules.ablations(ledger, policy).collect()}
    assert found == {"few_words": (2, 1, 5), "repeated_windows": (2, 0, 0), "symbols": (2, 1, 100)}


def test_bits_are_unique_and_an_empty_table_gives_an_empty_ledger(docs):
    assert len({r.bit for r in rules.RULES}) == len({r.name for r in rules.RULES}) == len(rules.RULES)
    assert rules.rule_ledger(docs([])).count() == 0
