"""Fitted operators over whole tables with odd rows, and the mix against a plain loop. All rows are made up."""

import random

import pytest
from pyspark.sql import functions as F

from finguard.llm import html_text, language_id, mixing, quality, toxicity
from finguard.llm.common import held_out, within_memory

LABELS = "doc_id long, quality int, toxic int, text string"


@pytest.fixture(scope="module")
def documents(spark):
    """Plain and repetitive texts by turns, then odd rows; extra columns bear the operators' own names."""
    rng = random.Random(4)
    rows = []
    for i in range(160):
        words = [f"w{rng.randrange(300)}" for _ in range(50)] if i % 2 else ["same"] * 45 + ["blarg"] * 5  # a made-up insult
        rows.append((i, " ".join(words), "xx" if i % 2 else "yy"))
    rows += [(1, rows[1][1], "xx"), (200, None, None), (201, "", "xx"), (None, "12 34", None), (202, "word " * 40_000, None)]
    return spark.createDataFrame([(*r, "score", "stats") for r in rows], "doc_id long, text string, lang string, score string, stats string")


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, 1 - i % 2, "t") for i in range(160)] + [(200, None, None, None), (999, 1, 0, "t")], LABELS)


def test_quality_learns_nothing_from_held_out_labels(spark, documents, labels):
    rows = quality.score(documents, quality.train(documents, labels)).collect()
    assert len(rows) == 165 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    assert len({r.score for r in rows if r.doc_id == 1}) == 1
    unseen = [r for r in rows if r.held_out and r.doc_id is not None and r.doc_id < 160]
    assert len(unseen) > 20 and all((r.score > 0.5) == (r.doc_id % 2 == 1) for r in unseen)

    flipped = labels.withColumn("quality", F.when(held_out("doc_id"), 1 - F.col("quality")).otherwise(F.col("quality")))
    again = quality.score(documents, quality.train(documents, flipped)).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_toxicity_of_odd_rows(spark, documents, labels):
    model = toxicity.train(documents, labels)
    rows = toxicity.rate_severity(documents, model).collect()
    assert len(rows) == 165
    assert all(r.toxic == (r.doc_id is not None and r.doc_id < 160 and r.doc_id % 2 == 0) for r in rows)
    assert all(0 <= r.severity <= 3 and 0 <= r.grade <= 3 for r in rows)
    unlabelled = toxicity.train(documents, labels.limit(0))
    assert not any(r.toxic for r in toxicity.rate_severity(documents, unlabelled).collect())
    assert toxicity.rate_severity(documents.limit(0), model).count() == 0


def test_languages_of_odd_rows(spark, documents):
    rows = language_id.identify(documents).collect()
    assert len(rows) == 165
    assert {r.lang_pred for r in rows if r.doc_id in (None, 200, 201)} == {"und"}
    assert all(r.lang_pred == ("xx" if r.doc_id % 2 else "yy") for r in rows if r.held_out and r.doc_id is not None and r.doc_id < 160)
    assert language_id.identify(documents.limit(0)).count() == 0


def test_page_text_of_odd_rows(spark):
    page = "<html><body><nav><a href='/'>Home</a></nav><article><p>A long enough sentence about salt &amp; pepper.</p></article></body></html>"
    rows = [(1, "u", page, "x"), (1, "u", page, "x"), (2, None, None, None), (None, "u", "", "x"), (3, "u", "<![ ]>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = html_text.extract(pages).collect()
    text = "A long enough sentence about salt & pepper."
    assert sorted((r.page_id or 0, r.text, r.n_chars) for r in found) == [(0, "", 0), (1, text, 43), (1, text, 43), (2, "", 0), (3, "", 0)]


def test_samples_fit_in_memory(spark):
    rows = spark.createDataFrame([("a" * n, n % 2) for n in (1, 2, 3, 4, 50, 60)] + [(None, 1)], "text string, label int")
    kept = within_memory(rows, "label", chars=6).collect()
    assert sorted((r.label, len(r.text or "")) for r in kept) == [(0, 2), (0, 4), (1, 0), (1, 1), (1, 3)]


@pytest.mark.parametrize("sizes", [{None: 50, "a": 400, "b": 10, "c": 90}, {"a": 5}, {"a": 7, "b": 700, "c": 70, "d": 1, "e": 900}])
def test_each_source_comes_near_its_target(spark, sizes):
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), [3, 1, 2] * 2, strict=False))
    targets, budget, unfilled = {}, 1.5 * sum(sizes.values()), set(sizes)
    while unfilled:
        rate = budget / sum(weights[s] for s in unfilled)
        full = {s for s in unfilled if rate * weights[s] > 2 * sizes[s]}
        targets |= {s: 2.0 * sizes[s] if s in full else rate * weights[s] for s in full or unfilled}
        budget -= sum(targets[s] for s in full)
        unfilled = unfilled - full if full else set()

    rows = [(i, "w " * min(7, n - at), s) for s, n in sizes.items() for i, at in enumerate(range(0, n, 7))]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(documents, len(rows), keep=["source"]).groupBy("row.source").agg(
        F.sum("taken").alias("taken"), F.min("target").alias("target"), F.max("target").alias("most"), F.min("source_size").alias("size")).collect()
    assert {r.source: (r.size, r.target, r.most) for r in mixed} == {
        s: (n, pytest.approx(targets[s]), pytest.approx(targets[s])) for s, n in sizes.items()}
    assert all(abs(r.taken - r.target) <= 1 for r in mixed)
