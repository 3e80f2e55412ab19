import itertools
import random

import numpy as np
import pytest

from tillroll.llm import languages

# Made-up texts from common words of three languages.
WORDS = {
    "en": "the house and with people because water through night thing where should think bridge".split(),
    "de": "das haus und mit leute weil wasser durch nacht ding wo sollte denken brücke schön".split(),
    "es": "la casa y con gente porque agua noche cosa donde debería pensar puente año mañana".split(),
}


def _text(lang, n, draw):
    return " ".join(draw.choice(WORDS[lang]) + draw.choice(["", "", ",", "."]) for _ in range(n)).capitalize()


@pytest.mark.parametrize("block", [2, 3, 32])
def test_probabilities_equal_sums_over_all_labellings(monkeypatch, block):
    monkeypatch.setattr(languages, "BLOCK", block)
    draw = np.random.default_rng(block)
    lengths = np.array([1, 5, 2, 7, 3])
    scores, transitions = draw.normal(size=(lengths.sum(), 3)), draw.normal(size=(3, 3))
    found, found_pairs = languages.forward_backward(scores, lengths, transitions)
    pairs, at = np.zeros((3, 3)), 0
    for n in lengths:
        single, own_pairs = np.zeros((n, 3)), np.zeros((3, 3))
        for labels in itertools.product(range(3), repeat=int(n)):
            steps = list(zip(labels, labels[1:]))
            weight = np.exp(sum(scores[at + k, y] for k, y in enumerate(labels)) + sum(transitions[step] for step in steps))
            single[range(n), labels] += weight
            for step in steps:
                own_pairs[step] += weight
        total = single[0].sum()
        assert np.allclose(found[at:at + n], single / total)
        pairs += own_pairs / total
        at += n
    assert np.allclose(found_pairs, pairs)


def test_unseen_texts_get_their_language(spark):
    draw = random.Random(3)
    labelled = [(_text(lang, 40, draw), lang) for lang in WORDS for _ in range(15)] + [(None, "en"), ("the", None), ("", "de")]
    model = languages.train(spark.createDataFrame(labelled * 2, "text string, lang string"))
    assert model.languages == ["de", "en", "es"]
    mixed = f"{_text('en', 60, draw)} {_text('de', 40, draw)}"
    texts = {k: _text(lang, 1 + 7 * k, draw) for k, lang in enumerate(["en", "de", "es"] * 6)}
    rows = [(k, text, k) for k, text in texts.items()] * 2
    rows += [(-1, None, 0), (-2, "", 0), (-3, "12 + 3 = 15 !", 0), (-4, mixed, 0), (-5, _text("es", 30_000, draw), 0), (None, "das haus", 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, row int")
    found = languages.identify(frame, model, ["doc_id", "row"]).collect()
    assert len(found) == len(rows)
    told = {r["row"]["doc_id"]: r for r in found}
    assert all(told[k].lang_pred == ["en", "de", "es"][k % 3] for k in texts if k > 1)
    assert [(told[k].lang_pred, told[k].score) for k in (-1, -2, -3)] == [("und", 0.0)] * 3
    assert told[-5].lang_pred == "es" and told[None].lang_pred == "de"
    assert told[-4].lang_pred == "en" and told[-4].shares == pytest.approx([0.4, 0.6, 0.0], abs=0.05)
    assert all(0 <= r.score <= 1 for r in found)
    assert languages.identify(frame.limit(0), model, ["doc_id"]).count() == 0


def test_without_labels_every_language_is_unknown(spark):
    model = languages.train(spark.createDataFrame([("some text", None)], "text string, lang string"))
    rows = languages.identify(spark.createDataFrame([("some text",)], "text string"), model, ["text"]).collect()
    assert [(r.lang_pred, r.score) for r in rows] == [("und", 0.0)]
