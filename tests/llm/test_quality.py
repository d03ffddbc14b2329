"""The text classifier: its features against a plain count, its scores on texts it hasn't seen."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa

from wattline.llm import quality

TEXTS = ["", "one", "one two one two", "a a a b", "über die Straße\tund\n\nzurück ", "x" * 3000 + " end", "  ", "日本 語 日本"]


def plain_features(text):
    """How many words, pairs of neighbours and runs of characters a text has, and how many different kinds."""
    words = [w[i : i + quality.LONG] for w in re.findall(r"[^\x20\x09-\x0D]+", text) for i in range(0, len(w), quality.LONG)]
    found = Counter(words)
    found.update("again" if a == b else (a, b) for a, b in zip(words, words[1:]))
    found.update((n, f" {w} "[i : i + n]) for w in words for n in quality.RUNS for i in range(len(w) + 3 - n))
    return found


def test_features_are_counted():
    for text in TEXTS:
        buckets, counts = quality.count_features(pa.array([text]))
        expected = plain_features(text)
        assert counts.sum() == sum(expected.values()) + 1  # every text has one more
        assert len(buckets) == len(expected) + 1


def test_a_score_is_the_mean_of_the_features():
    weights = np.random.default_rng(1).normal(size=(quality.BUCKETS, 3))
    found = quality.score_texts(pa.array([*TEXTS, None]), weights)
    for text, score in zip([*TEXTS, ""], found):
        buckets, counts = quality.count_features(pa.array([text]))
        np.testing.assert_allclose(score, quality.probabilities(counts @ weights[buckets] / counts.sum()), rtol=1e-9)


def test_unseen_texts_are_told_apart(spark):
    rng = np.random.default_rng(4)
    syllables = ["ra", "to", "mi", "len", "su", "ka"]
    word = lambda: "".join(rng.choice(syllables, rng.integers(1, 4)))
    good = [" ".join(word() for _ in range(40)) for _ in range(300)]
    bad = [" ".join(word().upper() + "!!" for _ in range(40)) for _ in range(100)] + [" ".join([word()] * 40) for _ in range(100)]
    docs = [(i, t, 9.9) for i, t in enumerate(good + bad)] + [(900, None, 0.0), (901, "", 0.0), (None, "ra to", 0.0)]
    labels = [(i, int(i < 300)) for i in range(500)] + [(900, None), (None, 1), (5555, 0)]
    df = spark.createDataFrame(docs, "doc_id long, text string, score double").repartition(3)
    marks = spark.createDataFrame(labels, "doc_id long, quality int")
    model = quality.fit_classifier(df.where("doc_id % 2 = 0"), marks, "quality")
    out = {r["doc_id"]: r["score"] for r in quality.classify(df, model).collect()}
    unseen = [i for i in range(500) if i % 2]
    assert np.mean([(out[i] >= 0.5) == (i < 300) for i in unseen]) > 0.97
    assert out[900] == out[901] and all(0 <= s <= 1 for s in out.values())


def test_without_labels_or_texts(spark):
    df = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    marks = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.fit_classifier(df, marks, "quality")
    assert [r["score"] for r in quality.classify(df, model).collect()] == [0.0]
    assert quality.classify(df.limit(0), model).collect() == []
