"""The network against numeric gradients, and on languages made up for the test."""

import numpy as np
import pytest

from pelagos.llm import language_id


def _network(seed, kinds=3):
    draw = np.random.default_rng(seed)
    net = language_id.Network(list("abc")[:kinds], language_id.Reader(4, draw), language_id.Reader(4, draw), draw.normal(size=(9, kinds)))
    for reader in (net.forward, net.backward):
        reader.inputs, reader.recurrent = reader.inputs.astype(float), reader.recurrent.astype(float)
    return net, draw


def test_gradients_equal_differences_of_the_loss():
    net, draw = _network(3)
    texts, language = draw.integers(97, 102, (5, 7)).astype(np.uint8), np.array([0, 1, 2, 1, 0])
    _, found = net.gradients(texts, language)
    for weights, gradient in zip(net.weights(), found):
        rows = range(97, 102) if len(weights) == 256 else range(len(weights))
        for at in [(i, j) for i in rows for j in range(weights.shape[1])]:
            value, losses = weights[at], []
            for step in (1e-5, -1e-5):
                weights[at] = value + step
                losses.append(net.gradients(texts, language)[0])
            weights[at] = value
            assert gradient[at] == pytest.approx((losses[0] - losses[1]) / 2e-5, abs=1e-8)


@pytest.mark.parametrize("size", [0, 1, 24, 48, 49, 511, 512, 513, 975, 976, 977, 9000])
def test_stretches_judge_every_position_once_with_context(size):
    last = 0
    for start, first, end in language_id.stretches(size):
        assert first == last < end <= start + language_id.STRETCH
        assert start == 0 or first - start >= language_id.CONTEXT
        assert end == size or start + language_id.STRETCH - end >= language_id.CONTEXT
        last = end
    assert last == size


def test_a_text_is_judged_alike_in_any_company():
    net, draw = _network(4)
    texts = [bytes(draw.integers(97, 120, n).astype(np.uint8)) for n in (3, 70, 600, 2000)]
    alone = np.vstack([net.judge([t]) for t in texts])
    assert net.judge(texts, at_once=2) == pytest.approx(alone)
    assert alone.sum(axis=1) == pytest.approx(1)
    short = np.frombuffer(texts[1].ljust(128), np.uint8)[None]
    assert alone[1] == pytest.approx(net.label(short)[:70, 0].mean(axis=0))


def test_languages_that_differ_in_word_order_alone(spark):
    # Both have the same words, equally often: one says "ka ri mo", the other "mo ri ka".
    order = {"up": ["ka", "ri", "mo"], "down": ["mo", "ri", "ka"]}
    rows = [(lang, " ".join((words * 200)[i % 3:][:20 + i])) for lang, words in order.items() for i in range(80)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    network = language_id.train(docs.filter("length(text) % 2 = 0"))
    assert all(r.lang_pred == r.lang and r.score > 0.8 for r in language_id.identify(docs, network).collect())


def test_clashing_columns_nulls_and_texts_without_letters(spark):
    rows = [(1, None, "x", 1.0, "y"), (2, "", "x", 1.0, "y"), (3, "12 !?", "x", 1.0, "y"), (4, "la la", "x", 1.0, "y"), (4, "la la", "x", 1.0, "y")]
    docs = spark.createDataFrame(rows, "`doc.id` long, Text string, _letter string, Score double, c0 string")
    network = language_id.train_network([("la la la", "one")], rounds=2)
    found = language_id.identify(docs, network, "Text")
    assert found.columns == ["doc.id", "_letter", "c0", "lang_pred", "score"]
    got = sorted(tuple(r) for r in found.collect())
    assert [r[3] for r in got] == ["und", "und", "und", "one", "one"] and [r[4] for r in got] == pytest.approx([0, 0, 0, 1, 1])
    assert found.limit(0).count() == language_id.identify(docs.limit(0), network, "Text").count() == 0
