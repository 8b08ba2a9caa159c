"""Visitor codes that last, and searches that skip files. Addresses and texts are made up."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from leadlab.operators.codebook import add_codes, read_codes, with_codes
from leadlab.sources.text_index import _pieces, files_with_any, update_index


def people(spark, *addresses):
    return spark.createDataFrame([(i, a) for i, a in enumerate(addresses)], "id int, email string")


def codes_of(spark, table, book):
    return {r.id: r.code for r in with_codes(table, "email", "code", book, secret="s").collect()}


def test_codes_stay_when_later_loads_bring_new_addresses(spark, tmp_path):
    book = str(tmp_path / "book")
    first = people(spark, "m@x.org", "B@x.org", None, "m@x.org", "")
    assert add_codes(first, "email", book, "s")
    before = codes_of(spark, first, book)
    assert before == {0: 2, 1: 1, 2: -1, 3: 2, 4: 0}
    assert not add_codes(first, "email", book, "s") and not add_codes(first.limit(0), "email", book, "s")
    assert add_codes(people(spark, "z@x.org", "a@x.org", "m@x.org"), "email", book, "s")
    assert codes_of(spark, first, book) == before
    assert codes_of(spark, people(spark, "a@x.org", "z@x.org", "unseen@x.org"), book) == {0: 3, 1: 4, 2: -1}
    assert sorted(r.code for r in read_codes(spark, book).collect()) == [0, 1, 2, 3, 4]


def test_no_address_is_stored(spark, tmp_path):
    add_codes(people(spark, "someone@x.org"), "email", str(tmp_path / "book"))
    for file in Path(tmp_path).rglob("*.parquet"):
        assert "x.org" not in str(pq.read_table(file).to_pylist())


def test_pieces_of_many_texts_at_once_match_brute_force():
    # Made-up texts, some too short for a piece.
    texts = ["", "ab", "abcabc", "x", "a\0\0\0", "é玲😀z😀", "", "abd", "yz"]
    pieces = _pieces(texts)
    assert len(pieces) == len(set(pieces)) and set(pieces) == {t[i:i + 3] for t in texts for i in range(len(t) - 2)}
    assert _pieces([]) == _pieces(["", "ab"]) == _pieces(["ab", "cd"]) == []


def test_searches_open_only_files_that_can_match(spark, tmp_path):
    path, index, schema = str(tmp_path / "my table"), str(tmp_path / "index"), "id int, text string"
    rows = [(i, f"common text {i} {'Rare-CODE 7' if i == 33 else ''}") for i in range(60)] + [(99, None), (98, "ab")]
    spark.createDataFrame(rows, schema).repartitionByRange(6, "id").write.parquet(path)
    assert update_index(spark, path, schema, "text", index) == 6 and update_index(spark, path, schema, "text", index) == 0

    def found(*terms):
        files = files_with_any(spark, path, index, terms)
        if not files:
            return 0, []
        hits = spark.read.schema(schema).parquet(*files).where(" or ".join(f"contains(lower(text), '{t.lower()}')" for t in terms))
        return len(files), sorted(r.id for r in hits.collect())

    assert found("rare-code 7") == (1, [33]) and found("RARE", "nowhere") == (1, [33])
    assert found("nowhere") == found() == (0, [])
    assert found("ab") == (6, [98]) and found("common")[1] == list(range(60))
    spark.createDataFrame([(200, "no such thing")], schema).coalesce(1).write.mode("append").parquet(path)
    assert found("rare") == (2, [33]) and found("such thing") == (1, [200])
    assert update_index(spark, path, schema, "text", index) == 1 and found("rare") == (1, [33])
