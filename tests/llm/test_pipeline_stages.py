"""What each stage of the corpus pipeline does to small, made-up documents, credentials and labels."""

from __future__ import annotations

import importlib

import pytest

COLUMNS = "doc_id bigint, text string, n_chars int, removed string, text_key string, secrets string, score string, n_words string, `a b` string"
OWN = ("r", "k", "s", "mine", "many", "x")


@pytest.fixture(scope="module")
def stages():
    return dict(importlib.import_module("corpus_pipeline").STAGES)


def documents(spark, texts):
    return spark.createDataFrame([(i, t, len(t or ""), *OWN) for i, t in enumerate(texts)], COLUMNS)


def kept(stage, docs):
    done = stage(docs.sparkSession, docs, None)
    assert done.columns == docs.columns
    rows = done.collect()
    assert all(tuple(r)[3:] == OWN and r.n_chars == (None if r.text is None else len(r.text)) for r in rows)
    return {r.doc_id: r.text for r in rows}


def test_secrets_are_masked(spark, stages):
    texts = ["password = hunter22!", "nothing here", None]
    found = stages["secrets"](spark, docs := documents(spark, texts), None)
    assert found.columns == docs.columns
    assert {r.doc_id: r.text for r in found.collect()} == {0: "[secret]!", 1: "nothing here", 2: None}


def test_pieces_are_powers_of_two_and_whole(spark, stages):
    pieces = stages["packing"](spark, documents(spark, ["one two three", "", None]), None).collect()
    assert all(len(p.ids) == 4 * p.length and p.length & (p.length - 1) == 0 for p in pieces)
    assert {i: sum(p.length for p in pieces if p.doc_id == i) for i in range(3)} == {0: 4, 1: 1, 2: 1}
