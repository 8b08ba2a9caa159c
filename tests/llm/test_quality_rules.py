"""The rule ledger against plain Python, and its policies. All texts here are made up."""

from __future__ import annotations

import collections
import re

from leadlab.llm.quality_rules import BASE, RULES, STRICT, ablations, ledger, passes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text: str) -> tuple[int, ...]:
    words, seen, again = WORD.findall(text), set(), 0
    for line in filter(WORD.search, text.split("\n")):
        again += line in seen
        seen.add(line)
    triples = collections.Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, x in enumerate(zip(words, words[1:], words[2:])) if triples[x] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered)


def test_policies_and_ablations_read_the_bits_alone(spark):
    bit = {rule: 1 << k for k, rule in enumerate(RULES)}
    bits = [0, 0, bit["few_words"], bit["symbols"], bit["symbols"] | bit["few_words"], bit["capitals"] | bit["symbols"]]
    table = spark.createDataFrame([(b,) for b in bits], "failures bigint")
    assert table.where(passes(BASE)).count() == 4 and table.where(passes(STRICT)).count() == 2
    found = {(r.version, r.rule): (r.failed, r.only) for r in ablations(table, [BASE, STRICT]).collect()}
    assert found["base", "few_words"] == (2, 2) and found["strict", "few_words"] == (2, 1)
    assert found["strict", "symbols"] == (3, 1) and found["strict", "capitals"] == (1, 0) and found["strict", "shouts"] == (0, 0)
    assert {(r.failed, r.only) for r in ablations(table.limit(0), [BASE]).collect()} == {(0, 0)}
