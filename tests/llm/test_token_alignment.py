"""Token groups and their support against a plain walk over both tokenizers' tokens. All texts are made up."""

from __future__ import annotations

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from leadlab.llm.bpe import byte_letters
from leadlab.llm.token_alignment import ByteLevel, Pieces, aligned, with_support
from leadlab.llm.tokens import tokenizer_file
from leadlab.session import written

LETTERS = "aabcdeéÉ'stdlrvm 09½Ⅳ!?.*<|>\t\n\x0b\x1c\x85 　Σσςİß中文한😀́‍▁"
FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def libraries():
    one = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], FILES[0])))
    one.encode_special_tokens = True
    return one, SentencePieceProcessor(model_file=str(Path(os.environ["TOKENIZER_DIR"], FILES[1])))


def ends(ids, names):
    return np.cumsum([len(names[i]) for i in ids]).tolist()


def groups_of(text, one, other, names):
    """Both sides' ids between one common end and the next."""
    a, b = one.encode(" " + text, add_special_tokens=False).ids, other.encode(text)
    if not text or any(b"".join(n[i] for i in ids) != b" " + text.encode() for ids, n in zip((a, b), names)):
        return []
    a_ends, b_ends = ends(a, names[0]), ends(b, names[1])
    found, done = [], (0, 0)
    for end in sorted({*a_ends} & {*b_ends}):
        now = a_ends.index(end) + 1, b_ends.index(end) + 1
        found.append((a[done[0] : now[0]], b[done[1] : now[1]]))
        done = now
    return found


def test_groups_links_and_support_match_a_plain_walk(spark):
    draw = random.Random(3)
    texts = ["".join(draw.choices(LETTERS, k=draw.randint(0, 50))) for _ in range(200)]
    texts += [None, "", " ", "  two  spaces ", "<|endoftext|> </s>", "plain words, repeated words " * 30, "plain words", "plain words", "x" * 3000, "antidisestablishmentarianism"]
    one, other = libraries()
    byte = {letter: b for b, letter in enumerate(byte_letters())}
    names = ([bytes(byte[x] for x in one.id_to_token(i)) for i in range(50256)],
             [bytes([int(p[3:5], 16)]) if other.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(other.id_to_piece(list(range(32000))))])
    groups = [groups_of(t or "", one, other, names) for t in texts]
    linked = [Counter((x, y) for a, b in own for x in a for y in b) for own in groups]
    support = Counter(pair for own in linked for pair in own)
    most = Counter()
    for (x, _), n in support.items():
        most[x] = max(most[x], n)
    table = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id bigint, text string, n_a string").repartition(3)
    files = tokenizer_file(FILES[0]).decode(), tokenizer_file(FILES[1])
    found = {r.doc_id: r for r in with_support(written(aligned(table, *files), "aligned"), 32000).collect()}
    assert len(found) == len(texts)
    for i, (own, pairs) in enumerate(zip(groups, linked)):
        r = found[i]
        assert r.groups == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own), texts[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), pairs.total())
        assert r.count_sum == sum(n * support[p] for p, n in pairs.items())
        assert r.n_best == sum(n for (x, y), n in pairs.items() if support[x, y] == most[x])
    assert with_support(written(aligned(table.limit(0), *files), "aligned"), 32000).count() == 0


def test_long_white_space_is_encoded_like_the_library():
    side, library = ByteLevel(tokenizer_file(FILES[0]).decode()), libraries()[0]
    texts = [blank * n + after for blank in (" ", "\n", " \n", "\xa0") for n in (999, 1000, 1001, 50_000) for after in ("", "x", " ", "1 ", "\n", "'s")]
    for text, ids in zip(texts, side.encode(texts)):
        assert ids.tolist() == library.encode(" " + text, add_special_tokens=False).ids
    assert len(Pieces(tokenizer_file(FILES[1])).bytes) == 32000
