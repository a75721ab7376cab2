import random

import pytest

import corpus_pipeline
from .conftest import WORDS


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A made-up corpus: a clean document per topic, with copies, leaks, junk and odd rows among them."""
    draw = random.Random(6)
    fresh = lambda n: " ".join(draw.choice(WORDS) + draw.choice("abcdefgh") * draw.randint(0, 3) for _ in range(n))
    texts = {i: "\n".join(fresh(40) for _ in range(3)) for i in range(10)}
    item = fresh(30)
    texts[20] = texts[3]
    texts[21] = texts[4].replace("\n", " ") + " more"
    texts[22] = fresh(30) + " " + item + " " + fresh(30)
    texts[23] = texts[5] + "\n" + fresh(40)
    texts |= {24: None, 25: "", 26: "123 !!", 27: fresh(9000)}
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "src", len(t or ""), 0.0) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, "the"), (3, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_drops_what_it_should_and_keeps_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, clean, left = docs.columns, {*range(10), 27}, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert left == [clean | {20, 21, 22, 23}, clean | {21, 22, 23}, clean | {22, 23}, clean | {23}]
    own = docs.where("doc_id = 23").first()
    assert own.n_chars == len(own.text) and "\n" not in own.text


def test_run_returns_tokens(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} == {*range(10), 23, 27}
    assert all(r.n_tokens == len(r.token_ids.split()) and r.decoded for r in rows)
