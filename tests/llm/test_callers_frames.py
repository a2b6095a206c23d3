"""Corpus operators on empty tables, and on frames whose columns have the names they add."""

import numpy as np
import pytest

from sluice.llm import quality_cnn, toxicity_cnn
from sluice.llm.decontaminate import drop_contaminated
from sluice.llm.exact_dedup import drop_duplicates
from sluice.llm.labelled import labelled_texts, learn_from_all
from sluice.llm.near_dedup import drop_near_duplicates
from sluice.llm.packing import pieces
from sluice.llm.page_text import extract_text
from sluice.llm.revisits import canonical_url

NAMES = ["kept", "keep_id", "k", "in_keys", "overlap", "own_key", "id", "component", "n"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, "one two three four five six", *NAMES), (2, "one two three four five six", *NAMES), (3, None, *NAMES)]
    return spark.createDataFrame(rows, ["doc_id", "text", *NAMES])


@pytest.mark.parametrize("drop, left", [
    (drop_duplicates, {2, 3}), (drop_near_duplicates, {1, 3}),
    (lambda docs: drop_contaminated(docs, docs.select("text", docs.doc_id.alias("item_id"))), {3})])
def test_columns_of_the_caller_stay(docs, drop, left):
    got = drop(docs)
    assert got.columns == docs.columns
    assert {r.doc_id for r in got.collect()} == left
    assert {tuple(r)[2:] for r in got.collect()} == {tuple(NAMES)}


def test_classifiers_without_labels(spark, docs):
    labels = spark.createDataFrame([], "doc_id bigint, label int")
    quality, toxicity = quality_cnn.train(docs, labels), toxicity_cnn.train(docs, labels)
    assert {r[0] for r in docs.select(quality_cnn.quality_score(quality, docs.text)).collect()} == {0.5}
    assert toxicity_cnn.drop_toxic(docs, toxicity).count() == 3
    assert toxicity_cnn.drop_toxic(docs.limit(0), toxicity).count() == 0


def test_classifiers_learn_from_every_labelled_text(spark):
    docs = spark.createDataFrame([(i, "x" * (20_000 if i == 7 else i)) for i in range(60)], "doc_id bigint, text string")
    texts = labelled_texts(docs, docs.where("doc_id < 50").selectExpr("doc_id", "1 as label"))

    def learn(own, labels, start):
        return {"seen": np.array([len(own), sum(map(len, own))], np.float32)}

    seen = learn_from_all(texts, learn, shard_texts=10)["seen"] * 5  # the mean of five shards
    assert seen.tolist() == [50, sum(range(50)) - 7 + 20_000]


def test_parameters_that_choose_content_are_kept(spark):
    urls = spark.createDataFrame([("http://a.example/x?ref=v1",), ("http://a.example/x?ref=v2&utm_source=b",)], "u string")
    assert {r[0] for r in urls.select(canonical_url(urls.u)).collect()} == {"a.example/x?ref=v1", "a.example/x?ref=v2"}


def test_title_in_the_articles_own_header(spark):
    html = "<header>Site</header><article><header><h1>Title</h1></header><p>Body</p></article>"
    pages = spark.createDataFrame([(1, "http://a.example/1", html)], "page_id bigint, url string, html string")
    assert extract_text(pages).first().text == "Title Body"


def test_labelled_texts_are_shuffled_once(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(20)] * 2, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i % 10, i % 2) for i in range(20)] + [(None, 1), (11, None)], "doc_id bigint, label int")
    texts = labelled_texts(docs, labels)
    assert "t" not in texts.marks.columns and texts.marks.count() == 40
    assert "Exchange hashpartitioning" not in texts.texts._jdf.queryExecution().executedPlan().toString()

    def learn(own, labels, start):
        return {"seen": np.array([len(own), sum(t == "text 3" for t in own)], np.float32)}

    assert learn_from_all(texts, learn)["seen"].tolist() == [40, 4]  # every copy with every label


def test_each_text_is_tokenised_once(docs):
    plan = pieces(docs, "unused")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
