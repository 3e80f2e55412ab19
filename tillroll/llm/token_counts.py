"""Token counts under a unigram model, with scores shared between words that begin alike.

The tokens of a text are those of its most probable segmentation.  That is a forward pass over
each pre-token: the best score of every prefix follows from those of shorter prefixes.  The
distinct pre-tokens of a batch form a trie; visited depth first (which is their sorted order),
each shared prefix is scored once, and the number of tokens is stored where a word ends.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import bound_arrow_batches
from tillroll.llm.pretokens import in_groups, split_texts

#: Words whose counts one Python worker remembers before it starts afresh.
REMEMBERED = 2_000_000
#: Counts by vocabulary, so that later tasks of a worker find what earlier ones counted.
_KNOWN: dict[str, dict[str, int]] = {}


def unigram_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Log probabilities by Zipf's law: a token's frequency is taken as inverse to its rank, from one."""
    total = math.log(sum(1 / (rank + 1) for rank in ranks.values()))
    return {token: -math.log(rank + 1) - total for token, rank in ranks.items()}


def count_tokens(words: list[str], scores: dict[bytes, float], longest: int) -> dict[str, int]:
    """Tokens in the most probable segmentation of each word; of equal ones the one with fewest tokens.

    Every single byte must have a score.
    """
    found, before = {}, b""
    best: list[tuple[float, int]] = [(0.0, 0)]  # score and minus the number of tokens of each prefix
    for spelled, word in sorted((w.encode("utf-8", "surrogatepass"), w) for w in words):
        shared = 0
        for a, b in zip(spelled, before):
            if a != b:
                break
            shared += 1
        del best[shared + 1:]
        for end in range(shared + 1, len(spelled) + 1):
            best.append(max((best[start][0] + score, best[start][1] - 1) for start in range(max(0, end - longest), end)
                            if (score := scores.get(spelled[start:end])) is not None))
        found[word], before = -best[-1][1], spelled
    return found


def with_token_counts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """``docs`` without its text and with ``n_tokens``; null and empty texts have none."""
    bound_arrow_batches(docs.sparkSession)
    scores = docs.sparkSession.sparkContext.broadcast(unigram_scores(ranks))
    vocabulary = uuid.uuid4().hex
    rest = [c for c in docs.columns if c.lower() not in (text.lower(), "n_tokens")]
    schema = docs.select(*rest, F.lit(0).cast("long").alias("n_tokens")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        longest = max(map(len, scores.value))
        if vocabulary not in _KNOWN:
            _KNOWN.clear()
        known = _KNOWN.setdefault(vocabulary, {})
        for batch in batches:
            totals = []
            for group in in_groups([t or "" for t in batch.column(text).to_pylist()]):
                joined, starts, ends, counts = split_texts(group)
                words = [joined[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
                if len(known) > REMEMBERED:
                    known.clear()
                known.update(count_tokens(list({w for w in words if w not in known}), scores.value, longest))
                so_far = np.append(0, np.cumsum(np.fromiter(map(known.__getitem__, words), np.int64, len(words))))
                totals.append(np.diff(so_far[np.append(0, np.cumsum(counts))]))
            new = pa.array(np.concatenate(totals) if totals else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), new], schema.names)

    return docs.mapInArrow(run, schema)
