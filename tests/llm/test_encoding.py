"""Tokens of small made-up texts against the libraries and against exhaustive search."""

import base64
import os
import random

import pytest
import regex
import tiktoken

from tillroll.llm import bpe, pretokens, token_counts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = ["'", "s", "t", "r", "e", "v", "l", " ", "  ", "\n", "\t", "1", "é", "!", "　", "😀", "a", "\x1c", "\x00"]


def made_up(count, longest=40):
    rng = random.Random(5)
    return ["", " ", "''s", "x" * 3000] + ["".join(rng.choices(PIECES, k=rng.randint(0, longest))) for _ in range(count)]


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


def test_boundaries_equal_the_pattern():
    texts = made_up(3000)
    joined, starts, ends, counts = pretokens.split_texts(texts)
    found = iter([joined[a:b] for a, b in zip(starts, ends)])
    assert [[next(found) for _ in range(n)] for n in counts] == [regex.findall(PATTERN, t) for t in texts]


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks):
    texts = [None, *made_up(200)]
    rows = [(k, t, "kept") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    decoded = bpe.decode(bpe.encode(docs.drop("ids"), ranks), ranks).collect()
    known = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert len(decoded) == len(texts)
    for row in decoded:
        assert row.ids == known.encode_ordinary(texts[row.doc_id] or "")
        assert bytes(row.decoded) == (texts[row.doc_id] or "").encode()
    assert bpe.encode(docs, ranks).columns == ["doc_id", "text", "ids", "piece_starts"]
    assert bpe.encode(docs.limit(0), ranks).count() == 0


def test_unigram_counts_equal_all_segmentations(spark):
    scores = {bytes([k]): -9.0 for k in range(256)} | {b"ab": -3.0, b"abc": -5.5, b"bc": -3.0, b"ca": -4.0}

    def best(word):
        if not word:
            return 0.0, 0
        options = [(scores[word[:k]] + best(word[k:])[0], best(word[k:])[1] - 1) for k in range(1, 4) if word[:k] in scores and k <= len(word)]
        return max(options)

    rng = random.Random(2)
    words = ["".join(rng.choices("abcd", k=rng.randint(1, 8))) for _ in range(200)]
    assert token_counts.count_tokens(words, scores, 3) == {w: -best(w.encode())[1] for w in words}
    ranks = {token: k for k, token in enumerate(scores)}
    docs = spark.createDataFrame([(1, "abc abc"), (2, None), (3, "")], "doc_id long, text string")
    counted = dict(token_counts.with_token_counts(docs, ranks).collect())
    assert counted[2] == counted[3] == 0 < counted[1]
