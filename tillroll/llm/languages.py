r"""Language identification of words in code-switched text by a linear-chain conditional random field.

A word's score for each language comes from its beginnings and ends (affixes), the character
pairs and triples inside it, and a lexicon of common words; learned transitions say how readily
text goes on in the same or in another language.  Forward-backward over the whole text gives
every word's probability of each language, and a text has the language of most of its words.

The model is trained on a bounded sample of labelled documents (see ``train``).  A document's
label holds for all of its words, so training sequences join passages of several documents:
otherwise no sequence would ever change its language.

Each distinct word is scored once per task.  A batch of texts is cut into equal blocks that go
through forward-backward side by side; products of transition matrices carry the state from
block to block, so the result is that of one pass over each whole text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import bound_arrow_batches, join_small, shared_table, words

#: Bits of the hashed numbers of character sequences.
FEATURE_BITS = 16
#: Words that go through forward-backward one after another; blocks of them go side by side.
BLOCK = 32
#: Bytes of texts that are labelled together (a longer text is labelled alone), and scored words that a task keeps.
BYTES_TOGETHER, MOST_KEPT = 1 << 21, 1_000_000
UNKNOWN = "und"
_NO_LETTERS = re.compile(r"[\W\d_]+")


def letters_of(word: str) -> str:
    """A word without punctuation and digits."""
    return _NO_LETTERS.sub("", word)


@dataclass(frozen=True)
class Model:
    """Weights of features and transitions; row ``2**FEATURE_BITS + k`` belongs to word ``k`` of the lexicon."""

    languages: list[str]
    lexicon: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray


def features(distinct: list[str], lexicon: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the features of all words, and to which word each belongs.

    A word counts with all its pairs and triples, ends marked, with up to four characters at
    both ends, and as a whole if the lexicon has it.
    """
    codes = np.frombuffer("".join(f"^{word}$" for word in distinct).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.array([len(word) + 2 for word in distinct])
    owner = np.repeat(np.arange(len(distinct)), sizes)
    last = np.repeat(np.cumsum(sizes), sizes) - 1
    at = np.arange(len(codes))
    is_first = at == last + 1 - np.repeat(sizes, sizes)
    known = [(lexicon[word], k) for k, word in enumerate(distinct) if word in lexicon]
    found = [np.array([number for number, _ in known], np.int64) + (1 << FEATURE_BITS)]
    owners = [np.array([k for _, k in known], np.int64)]
    mixed = codes
    for size in (2, 3, 4, 5):
        mixed = mixed[:-1] * np.uint64(1_000_003) + codes[size - 1:]
        end = at[:len(mixed)] + size - 1
        inside = end <= last[:len(mixed)]
        if size > 3:
            inside &= is_first[:len(mixed)] | (end == last[:len(mixed)])
        found.append(((mixed[inside] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
        owners.append(owner[:len(mixed)][inside])
    return np.concatenate(found), np.concatenate(owners)


def word_scores(distinct: list[str], model: Model) -> np.ndarray:
    found, owner = features(distinct, model.lexicon)
    return np.stack([np.bincount(owner, column[found], len(distinct)) for column in model.weights.T], axis=1)


def forward_backward(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label for each word, and of each pair of labels summed over all neighbours.

    ``scores`` has a row of log-weights for each word of all sequences, one after another;
    ``lengths`` are their lengths (at least one each) and ``transitions`` the log-weights from
    label to label.
    """
    labels = scores.shape[1]
    step = np.exp(transitions - transitions.max())
    own = np.exp(scores - scores.max(axis=1, keepdims=True))
    blocks = -(-lengths // BLOCK)
    first = np.cumsum(blocks) - blocks
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)

    def through(state: np.ndarray, emit: np.ndarray, moves: np.ndarray) -> Iterator[np.ndarray]:
        """What reaches each word of all blocks, and in the end what leaves the blocks."""
        for k in range(BLOCK):
            yield state
            state = ((state * emit[k][:, None]).reshape(-1, labels) @ moves).reshape(state.shape)
            if k % 8 == 7:
                state = state / state.max(axis=(1, 2), keepdims=True)
        yield state

    def reaching(place: np.ndarray, moves: np.ndarray) -> np.ndarray:
        """What reaches each word from those before it; products over whole blocks tell what reaches each block."""
        emit = np.ones((BLOCK, blocks.sum(), labels))
        block, k = np.repeat(first, lengths) + place // BLOCK, place % BLOCK
        emit[k, block] = own
        state = np.ones((blocks.sum(), 1, labels))
        if blocks.max() > 1:
            for whole in through(np.broadcast_to(np.eye(labels), (len(state), labels, labels)), emit, moves):
                pass
            for passed in range(1, blocks.max()):
                now = first[blocks > passed] + passed
                state[now] = state[now - 1] @ whole[now - 1]
                state[now] /= state[now].max(axis=2, keepdims=True)
        *found, _ = through(state, emit, moves)
        return np.stack(found)[k, block, 0]

    ahead = reaching(within, step)
    behind = reaching(np.repeat(lengths, lengths) - 1 - within, step.T)
    single = ahead * own * behind
    goes_on = np.ones(len(own), bool)
    goes_on[np.cumsum(lengths) - 1] = False
    left, right = np.flatnonzero(goes_on), np.flatnonzero(goes_on) + 1
    from_left, from_right = ahead[left] * own[left], own[right] * behind[right]
    total = ((from_left @ step) * from_right).sum(axis=1, keepdims=True)
    return single / single.sum(axis=1, keepdims=True), step * ((from_left / total).T @ from_right)


def fit(passages: list[tuple[str, list[str]]], rounds: int = 40, rate: float = 0.5, least_texts: int = 3, length: int = 64,
        decay: float = 1e-4) -> Model:
    """Train on passages (language and words) by gradient ascent on the likelihood of their labels.

    Passages follow each other in a fixed random order and are cut into sequences of ``length``
    words.  Words in ``least_texts`` passages or more form the lexicon.  Without passages the
    model knows no language.
    """
    if not passages:
        return Model([], {}, np.zeros((1 << FEATURE_BITS, 0)), np.zeros((0, 0)))
    languages = sorted({lang for lang, _ in passages})
    often = Counter(word for _, found in passages for word in set(found))
    lexicon = {word: k for k, word in enumerate(sorted(word for word, n in often.items() if n >= least_texts))}
    order = np.random.default_rng(0).permutation(len(passages))
    number = {word: k for k, word in enumerate(sorted(often))}
    text = np.array([number[word] for k in order for word in passages[k][1]])
    label = np.array([languages.index(passages[k][0]) for k in order for _ in passages[k][1]])
    lengths = np.full(-(-len(text) // length), length)
    lengths[-1] = len(text) - length * (len(lengths) - 1)
    found, owner = features(list(number), lexicon)
    truth = np.eye(len(languages))[label]
    goes_on = np.arange(1, len(text)) % length != 0
    seen_pairs = truth[:-1][goes_on].T @ truth[1:][goes_on]
    weights, transitions = np.zeros(((1 << FEATURE_BITS) + len(lexicon), len(languages))), np.zeros((len(languages),) * 2)
    squares, pair_squares = np.full(weights.shape, 1e-8), np.full(transitions.shape, 1e-8)
    for _ in range(rounds):
        model = Model(languages, lexicon, weights, transitions)
        likely, pairs = forward_backward(word_scores(list(number), model)[text], lengths, transitions)
        missed = truth - likely
        by_word = np.stack([np.bincount(text, column, len(number)) for column in missed.T], axis=1)
        slope = np.stack([np.bincount(found, column[owner], len(weights)) for column in by_word.T], axis=1) / len(text) - decay * weights
        pair_slope = (seen_pairs - pairs) / len(text)
        squares += slope ** 2
        pair_squares += pair_slope ** 2
        weights = weights + rate * slope / np.sqrt(squares)
        transitions = transitions + rate * pair_slope / np.sqrt(pair_squares)
    return Model(languages, lexicon, weights.astype(np.float32), transitions)


def train(docs: DataFrame, texts: int = 200, passages: int = 8, length: int = 16) -> Model:
    """A model from documents with ``text`` and ``lang``; rows with a null in either don't count.

    Of each language it learns from at most ``texts`` different texts, chosen by a hash, and from
    ``passages`` passages of ``length`` words in each, spread over the whole text.
    """
    labelled = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("lang", F.xxhash64("text").alias("told"), "text")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("told"))
    chosen = shared_table(labelled.select("lang", "told").distinct().withColumn("rank", rank).where(F.col("rank") <= texts).drop("rank"), "language-sample")
    found = join_small(labelled, chosen, ["lang", "told"]).dropDuplicates(["lang", "told"]).withColumn("words", words(F.lower("text")))
    starts = [F.slice("words", F.floor(F.greatest(F.size("words") - length, F.lit(0)) * (k / max(passages - 1, 1))).cast("int") + 1, length)
              for k in range(passages)]
    rows = found.select("lang", "told", F.posexplode(F.array_distinct(F.array(*starts)))).orderBy("lang", "told", "pos").collect()
    sample = [(row["lang"], [letters for letters in (letters_of(word[:100]) for word in row["col"]) if letters]) for row in rows]
    return fit([(lang, found) for lang, found in sample if found])


def _labeller(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number: dict[str, int] = {}
        scores, has_letter = np.zeros((0, len(model.languages))), np.zeros(0, bool)

        def numbered(distinct: list[str]) -> np.ndarray:
            """Numbers of words among the scored ones."""
            nonlocal scores, has_letter
            if len(number) + len(distinct) > MOST_KEPT:
                number.clear()
                scores, has_letter = scores[:0], has_letter[:0]
            new = [word for word in distinct if word not in number]
            if new:
                number.update(zip(new, range(len(number), len(number) + len(new))))
                letters = [letters_of(word) for word in new]
                scores = np.concatenate([scores, word_scores(letters, model)])
                has_letter = np.concatenate([has_letter, np.array([word != "" for word in letters])])
            return np.array([number[word] for word in distinct], np.int64)

        def shares(texts: pa.Array) -> np.ndarray:
            """Share of each language in the words of every text; zeros for a text without letters."""
            if not model.languages:
                return np.zeros((len(texts), 0))
            split = pc.utf8_split_whitespace(pc.utf8_lower(texts.fill_null("")))
            coded = split.flatten().dictionary_encode()
            word = numbered(coded.dictionary.to_pylist())[coded.indices.to_numpy()] if len(coded) else np.zeros(0, np.int64)
            text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())[has_letter[word]]
            word = word[has_letter[word]]
            told = np.zeros((len(texts), len(model.languages)))
            if len(word):
                starts = np.flatnonzero(np.diff(text, prepend=-1))
                lengths = np.diff(np.append(starts, len(text)))
                likely, _ = forward_backward(scores[word], lengths, model.transitions)
                told[text[starts]] = np.add.reduceat(likely, starts) / lengths[:, None]
            return told

        for batch in batches:
            size = np.cumsum(pc.binary_length(batch.column("text").fill_null("")).to_numpy())
            ends = np.flatnonzero(np.diff(size // BYTES_TOGETHER, append=-1)) + 1
            told = np.concatenate([shares(batch.column("text").slice(a, b - a)) for a, b in zip([0, *ends[:-1]], ends)])
            found = told.any(axis=1)
            named = np.where(found, np.array(model.languages + [UNKNOWN], object)[told.argmax(axis=1) if told.shape[1] else -1], UNKNOWN)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(named, pa.string()), pa.array(np.minimum(told.max(axis=1, initial=0.0), 1.0)),
                 pa.array(told.tolist(), pa.list_(pa.float64()))], names=["row", "lang_pred", "score", "shares"])

    return label


def identify(docs: DataFrame, model: Model, keep: list[str]) -> DataFrame:
    """``row`` with the columns ``keep`` of every document, ``lang_pred``, its share of the words ``score``, and ``shares``.

    ``docs`` has ``text``.  ``shares`` has the share of every language of the model, in its order,
    so code-switched texts show several.  A text that is null or has no letter is ``und`` with
    the score 0.  Repeated rows are judged alike.
    """
    bound_arrow_batches(docs.sparkSession)
    rows = docs.select(F.struct(*keep).alias("row"), "text")
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_labeller(model), f"row {kind}, lang_pred string, score double, shares array<double>")
