"""Each job over a small folder of tables, with answers worked out by hand or by plain Python."""

import os
from hashlib import sha256

import pytest
import sentencepiece

from .conftest import WORDS
from vidcharts.llm import jobs

PROSE = " ".join(WORDS)
ITEM = "one two three four five six seven eight nine ten eleven"
LONG = "alpha beta " * 60_000
TEXTS = [PROSE, PROSE, None, "", f"Before that, {ITEM.upper()} and more", "Under the MIT License, or the Apache License.", LONG, "½ ²", PROSE + " again"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": ([(i, t, "en", "src", 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, lang string, source string, n_chars long"),
        "benchmark": ([("b", ITEM), ("a", "Apache License"), ("c", None)], "item_id string, text string"),
        "labels": ([(i, i % 2, 0) for i in range(len(TEXTS))], "doc_id long, quality int, toxic int"),
        "embeddings": ([(1, [1.0, 0.0], 0), (2, [1.0, 0.01], 0), (3, [1.0, 0.0], 1), (4, None, 0)], "vec_id long, embedding array<float>, label int"),
        "pages": ([(1, "http://a.org/1", "<nav>Menu</nav><article><h1>A &amp; B</h1><p>é</p></article>"), (2, None, None)], "page_id long, url string, html string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(path, f"{name}.parquet"))
        spark.createDataFrame([], schema).write.parquet(os.path.join(path, "empty", f"{name}.parquet"))
    return str(path)


def rows(df):
    return [tuple(r) for r in df.orderBy(df.columns[0]).collect()]


def test_embedding_duplicates(spark, folder):
    assert rows(jobs.embedding_duplicates(spark, folder)) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True)]


def test_document_tokens(spark, folder):
    library = sentencepiece.SentencePieceProcessor(model_file=jobs.tokenizer_file())
    digest = lambda text: sha256(text.encode()).hexdigest()
    expected = []
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "")
        expected.append((i, len(ids) + 1, digest(" ".join(map(str, [*ids, library.eos_id()]))), digest(library.decode(ids))))
    assert [r[:4] for r in rows(jobs.document_tokens(spark, folder))] == expected


def test_benchmark_contamination(spark, folder):
    digest = lambda *ids: sha256(",".join(ids).encode()).hexdigest()
    hits = {4: (15, 11, 1, digest("b"), True), 5: (8, 2, 1, digest("a"), True)}
    sizes = [len(WORDS), len(WORDS), 0, 0, 0, 0, 120_000, 2, len(WORDS) + 1]
    assert rows(jobs.benchmark_contamination(spark, folder)) == [(i, *hits.get(i, (n, 0, 0, digest(), False))) for i, n in enumerate(sizes)]


def test_page_text(spark, folder):
    assert rows(jobs.page_text(spark, folder)) == [(1, "http://a.org/1", "A & B\n\né", 8), (2, None, "", 0)]


def test_document_duplicates(spark, folder):
    found = rows(jobs.document_duplicates(spark, folder))
    runs = len(WORDS) - 2
    assert [r[:3] for r in found] == [(0, runs, 0), (1, runs, 0), (2, 0, 2), (3, 0, 3), (4, 13, 4), (5, 6, 5), (6, 2, 6), (7, 1, 7), (8, runs + 1, 0)]


def test_license_notices(spark, folder):
    found = rows(jobs.license_notices(spark, folder))
    assert found[5][:7] == (5, 8, 2, 2, 6, "apache,mit", "apache,mit") and 0 < found[5][7] <= 1
    assert all(r[2:] == (0, None, None, "", "", 0.0) for r in found if r[0] != 5)


def test_document_language(spark, folder):
    found = rows(jobs.document_language(spark, folder))
    assert [r[2] for r in found] == ["en", "en", "und", "und", "en", "en", "en", "und", "en"]
    assert len({r[1] for r in found}) == 2 and all((r[3] == 0) == (r[2] == "und") for r in found)


def test_document_quality(spark, folder):
    found = rows(jobs.document_quality(spark, folder))
    assert len(found) == len(TEXTS) and all(0 <= score <= 1 and predicted == (score >= 0.3) for _, _, score, predicted in found)
    assert found[2][2] == found[3][2] and {r[1] for r in found} == {True, False}


def test_document_rules(spark, folder):
    found = rows(jobs.document_rules(spark, folder))
    assert found[0][:8] == (0, len(WORDS), sum(map(len, WORDS)), 0, 0, 0, False, True)
    assert found[2][:8] == (2, 0, 0, 0, 0, 0, True, False)
    assert found[6][:8] == (6, 120_000, 540_000, 0, 0, 120_000, True, False)


def test_repeated_passages_and_lines(spark, folder):
    assert rows(jobs.passage_duplicates(spark, folder)) == []
    assert [r[:2] for r in rows(jobs.documents_without_repeated_lines(spark, folder))] == [(i, int(i == 1)) for i in range(len(TEXTS))]


JOBS = [
    jobs.embedding_duplicates, jobs.passage_duplicates, jobs.document_quality, jobs.document_tokens, jobs.benchmark_contamination, jobs.page_text,
    jobs.document_duplicates, jobs.documents_without_repeated_lines, jobs.license_notices, jobs.document_language, jobs.document_rules,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_empty_results(spark, folder, job):
    assert job(spark, os.path.join(folder, "empty")).count() == 0
