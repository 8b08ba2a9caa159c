"""Tokens, packed pieces, web pages and embeddings on small tables. All texts here are made up."""

from __future__ import annotations

import itertools
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from leadlab.llm import bpe
from leadlab.llm.bpe import decoded, encoded
from leadlab.operators.components import components
from leadlab.llm.embedding_duplicates import embedding_duplicates
from leadlab.llm.main_text import Model, fitted, with_main_text
from leadlab.llm.packing import packed, piece_lengths
from leadlab.llm.tokens import tokenizer_definition
from leadlab.llm.words import text_bytes

LETTERS = "aabcdeéÉ'stdlrvm 09½Ⅳ!?.*<|>\t\n\x0b\x1c\x85 　Σσςİß中文한😀́‍"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    made = ["".join(draw.choices(LETTERS, k=draw.randint(0, 40))) for _ in range(300)]
    return [*made, None, "", "a<|endoftext|>b <|startoftext|>", "word" * 3000, "plain words " * 5000]


def test_ids_and_text_equal_the_library(spark, texts):
    library = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    library.no_truncation()
    library.no_padding()
    definition = tokenizer_definition()
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    ids = encoded(table, definition)
    for row in ids.select("doc_id", "ids", decoded("ids", definition).alias("text")).collect():
        want = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == want, texts[row.doc_id]
        assert row.text == library.decode(want, skip_special_tokens=False)
    whole = {r.doc_id: bytes(r.ids) + b"\2\0\0\0" for r in ids.collect()}
    pieces = packed(table, definition, longest=64).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces) and all(p.length & (p.length - 1) == 0 and p.length <= 64 and p.offset == 0 for p in pieces)
    for doc_id, ids in whole.items():
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert b"".join(p.ids for p in own) == ids and [p.start for p in own] == np.cumsum([0, *(p.length for p in own[:-1])]).tolist()
        assert {p.doc_tokens for p in own} == {len(ids) // 4}


def test_piece_lengths():
    assert piece_lengths(1, 8) == [1] and piece_lengths(23, 8) == [8, 8, 4, 2, 1]


def test_components_of_paths_stars_and_loops(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 130)] + [(7, 7), (None, 3), (200, 201), (201, 200), (200, 201)]
    found = {r.node: r.root for r in components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_embeddings_match_brute_force(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + draw.normal(size=16) * 0.12).tolist(), i % 30 % 3) for i in range(400)]
    rows += [(1000 + i, rows[0][1], 0) for i in range(5)] + [(2000, None, 0), (2001, [0.0] * 16, 0), (2002, [float("nan")] * 16, 0), (2003, rows[0][1], None), (2004, [None] + [1.0] * 15, 0), (2005, [1.0], 0), (None, rows[0][1], 0)]
    sound = [r for r in rows if r[0] is not None and r[0] < 2000]
    unit = np.array([r[1] for r in sound])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in sound])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    found = {r.vec_id: r for r in embedding_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"), 0.93).collect()}
    assert len(found) == len(rows)
    links = np.array([found[r[0]].n_links for r in sound])
    assert links.sum() >= 0.99 * near.sum() > 0 and (links <= near.sum(axis=1)).all()
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(2000, 2006))
    assert found[1004].component_id == found[0].component_id


def test_embeddings_with_a_large_common_part(spark):
    draw = np.random.default_rng(6)

    def unit(x):
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    common, own = unit(draw.normal(size=(1, 64))), unit(draw.normal(size=(2000, 64)))
    one = unit(0.85 * common + 0.527 * own)
    aside = draw.normal(size=one.shape)
    aside = unit(aside - (aside * one).sum(axis=1, keepdims=True) * one)
    both = np.concatenate([one, 0.932 * one + (1 - 0.932**2) ** 0.5 * aside])
    table = spark.createDataFrame([(i, x.tolist(), 0) for i, x in enumerate(both)], "vec_id bigint, embedding array<double>, label int")
    found = {r.vec_id: r.component_id for r in embedding_duplicates(table, 0.93).collect()}
    assert np.mean([found[i] == found[i + 2000] for i in range(2000)]) > 0.995
    narrow = table.limit(300).selectExpr("vec_id", "transform(embedding, (x, i) -> x + if(i = 0, 20, 0)) as embedding", "label")
    assert {r.n_links for r in embedding_duplicates(narrow, 0.93).collect()} == {299}


def test_vectors_of_every_length_are_linked(spark):
    rows = [(1, [3.0, 0.0, 4.0], 0), (2, [3.1, 0.0, 4.0], 0), (3, [3.0, 0.0, 4.0], 1), (4, [-3.0, 0.0, -4.0], 0), (5, [2.0], 0), (6, [5.0], 0), (7, [-5.0], 0), (8, [1.0] * 5, 0), (9, [1.0] * 9, 0), (10, [1.0] * 9, 0)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"), 0.93).collect()}
    assert found == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (0, 4), 5: (1, 5), 6: (1, 5), 7: (0, 7), 8: (0, 8), 9: (1, 9), 10: (1, 9)}
    assert embedding_duplicates(spark.createDataFrame([], "vec_id bigint, embedding array<double>, label int")).count() == 0


def test_main_text(spark):
    sentence = "This is a long made-up sentence of an article, with enough words in it to look like one."
    page = "<html><body><nav><a href=x>Home</a></nav>{}<footer>&copy; someone</footer></body></html>"
    marked = [page.format(f"<article><h1>Title {i}</h1><p><b>{sentence} &amp; more<br><p>Short.</article><div class=ad>{sentence}</div>") for i in range(40)]
    table = spark.createDataFrame([*enumerate(marked), (100, None), (101, ""), (102, "<p"), (103, page.format(""))], "page_id bigint, html string")
    found = {r.page_id: r.text for r in with_main_text(table).collect()}
    assert found[3] == f"Title 3\n\n{sentence} & more\n\nShort."
    assert found[100] == found[101] == found[102] == found[103] == ""
    bare = f"<div class=menu><a href=x>News</a></div><div><p>{sentence} {sentence}</p><p>{sentence}</p></div><div id=comments><p>{sentence}</p></div><script>var a = '<p>';</script>"
    assert fitted(marked).text(page.format(bare)) == f"{sentence} {sentence}\n\n{sentence}"
    article = f"<article><p>{sentence}</p></article>"
    for head in ("<head><title>Name</title><meta charset=utf-8>", "<head><title>Name</title></head>", "<head><style>p {{}}</style>"):
        assert fitted(marked).text(f"<html>{head}<body>{article}") == sentence
    icons = '<svg/><svg class="icon" /><svg class="icon"/>'
    assert fitted(marked).text(page.format(f"<article>{icons}<p>{sentence}</p><svg><text>Label</text></svg></article>")) == sentence


def test_stray_quotes_in_tags_lose_no_text():
    sentence = "This is a long made-up sentence of an article, with enough words in it to look like one."
    model = fitted([])
    for tag in ("<p title=it's>", '<p title="x"">', "<p title = 'a > b'>", '<p "">', "<p a==>"):
        assert model.text(f"<article><h1>Title</h1>{tag}{sentence}</p><p>It's {sentence}</p></article>") == f"Title\n\n{sentence}\n\nIt's {sentence}", tag


def test_beliefs_match_all_labellings_of_a_small_tree():
    model, parent = Model(), [-1, 0, 0, 1, 1, 2, 5]
    features = [("root",), ("article",), ("around",), ("text", "length 8"), ("links 4",), ("text", "sentence"), ("text",)]
    total, content = 0.0, np.zeros(len(parent))
    for labels in itertools.product((0, 1), repeat=len(parent)):
        score = sum(label * sum(model.weights.get(f, 0.0) for f in own) for label, own in zip(labels, features))
        score += sum(model.ties[features[i][0] == "text"][labels[parent[i]]][labels[i]] for i in range(1, len(parent)))
        total, content = total + np.exp(score), content + np.exp(score) * np.array(labels)
    assert np.allclose(1 / (1 + np.exp(-np.array(model.beliefs(parent, features)[0]))), content / total)


def test_an_encoders_memory_is_bounded_and_freed(monkeypatch):
    monkeypatch.setattr(bpe, "MOST_MEMORY", 1 << 20)
    draw = random.Random(8)
    with bpe.encoding(tokenizer_definition()) as (one, words):
        for _ in range(20):
            # Text without spaces: each sentence is a word of its own.
            texts = ["".join(draw.choices("中文한字語言学習", k=60)) for _ in range(300)]
            words.ids(*text_bytes(pa.array(texts)))
            assert one.memory <= 1 << 20
    assert one.memory == 0 and len(words.hashes) == 0
