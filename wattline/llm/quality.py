"""Text classification by averaged subword embeddings.

A text is the mean of learned vectors: one for each word, for each run of
characters inside a word and for each pair of neighbouring words, found by
hashing.  All words said twice in a row share one vector.  A softmax layer on top gives the label's probability.  Both are
trained together by stochastic gradient descent.

The mean and the layer are linear, so after training each hashed feature is
left with one number per label, and a text's score is a sum of look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.texts import find_words, hash_words, mix, row_slices, text_bytes

# Characters of a run inside a word, whose ends count as one character each.
RUNS = (2, 3, 4)
BUCKETS = 1 << 17
# Longer words are read in pieces of so many bytes.
LONG = 1024
WORDS_AT_ONCE = 1 << 16
PAIR = np.uint64(0x9E3779B97F4A7C15)


def bucket(hashes: np.ndarray) -> np.ndarray:
    """Bucket of each hash.  Bucket 0 is kept for the feature that every text has."""
    return (hashes % np.uint64(BUCKETS - 1)).astype(np.int64) + 1


def subwords(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all given words and of their runs of characters, and the word each belongs to, in rising order."""
    size = ends - starts + 2
    to = np.concatenate([[0], np.cumsum(size)])
    padded = np.full(to[-1], 32, dtype=np.uint8)  # a space on both sides of each word
    inside = np.ones(to[-1], dtype=bool)
    inside[to[:-1]] = inside[to[1:] - 1] = False
    lengths = ends - starts
    padded[inside] = data[np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())]
    # Bytes that continue a character don't start one.
    begin = np.append(np.flatnonzero((padded & 0xC0) != 0x80), to[-1])
    word = np.searchsorted(to, begin[:-1], "right") - 1
    found, of = [bucket(hash_words(padded, to[:-1] + 1, to[1:] - 1))], [np.arange(len(starts))]
    for n in RUNS:
        whole = np.flatnonzero(word[: len(word) - n + 1] == word[n - 1 :])
        found.append(bucket(hash_words(padded, begin[whole], begin[whole + n]) + np.uint64(n)))
        of.append(word[whole])
    found, of = np.concatenate(found), np.concatenate(of)
    order = np.argsort(of, kind="stable")
    return found[order], of[order]


@dataclass
class Words:
    """The words of some texts: the different ones, which one each word is, and how many come before each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    which: np.ndarray
    before: np.ndarray
    pairs: np.ndarray
    pairs_before: np.ndarray

    def runs(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Buckets of the different words and their runs, for some words at a time: the first one's number, buckets, word of each."""
        for a in range(0, len(self.starts), WORDS_AT_ONCE):
            yield a, *subwords(self.data, self.starts[a : a + WORDS_AT_ONCE], self.ends[a : a + WORDS_AT_ONCE])


def split_texts(column: pa.Array) -> Words:
    data, bounds = text_bytes(column)
    starts, ends, before = find_words(data, bounds)
    pieces = -(-(ends - starts) // LONG)
    if (pieces > 1).any():
        to = np.concatenate([[0], np.cumsum(pieces)])
        starts = np.repeat(starts, pieces) + (np.arange(to[-1]) - np.repeat(to[:-1], pieces)) * LONG
        ends, before = np.minimum(starts + LONG, np.repeat(ends, pieces)), to[before]
    hashes = hash_words(data, starts, ends)
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    order = np.argsort(first)  # hashing wants words in the order of the text
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    inner = np.ones(len(hashes), dtype=bool)  # words with another one after them in their text
    inner[before[1:][before[1:] > before[:-1]] - 1] = False
    one, other = hashes[:-1][inner[:-1]], hashes[1:][inner[:-1]]
    pairs = bucket(np.where(one == other, PAIR, mix(one * PAIR + other)))
    return Words(data, starts[first[order]], ends[first[order]], rank[which], before, pairs, np.concatenate([[0], np.cumsum(inner)])[before])


def sums_between(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Sums of the rows of `values` from each cut to the next."""
    total = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, out=total[1:])
    return total[cuts[1:]] - total[cuts[:-1]]


def count_features(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of one text (an array of length 1), and how often each occurs."""
    words = split_texts(text)
    times = np.bincount(words.which, minlength=len(words.starts))
    counts = np.bincount(words.pairs, minlength=BUCKETS).astype(np.float64)
    counts[0] = 1
    for first, found, of in words.runs():
        counts += np.bincount(found, times[first + of], minlength=BUCKETS)
    buckets = np.flatnonzero(counts)
    return buckets, counts[buckets]


def score_texts(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Probability of every class for each text.  `weights` has a row per bucket."""
    words = split_texts(column)
    sums, sizes = np.zeros((len(words.starts), weights.shape[1])), np.zeros(len(words.starts), np.int64)
    for first, found, of in words.runs():
        n = of[-1] + 1
        cuts = np.searchsorted(of, np.arange(n + 1))
        sums[first : first + n], sizes[first : first + n] = sums_between(weights[found], cuts), np.diff(cuts)
    total = weights[0] + sums_between(sums[words.which], words.before) + sums_between(weights[words.pairs], words.pairs_before)
    size = 1 + sums_between(sizes[words.which], words.before) + np.diff(words.pairs_before)
    return probabilities(total / size[:, None])


def probabilities(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def train(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, size: int, steps: int, rate: float, seed: int = 1) -> np.ndarray:
    """Learn vectors and softmax layer, one text at a time; returns their product, a number per bucket and class."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    layer = np.zeros((size, classes), dtype=np.float32)
    turns = [rng.permutation(len(texts)) for _ in range(-(-steps // len(texts)))] if texts else [[]]
    for step, i in enumerate(np.concatenate(turns)[:steps]):
        buckets, counts = texts[i]
        share = (counts / counts.sum()).astype(np.float32)
        mean = share @ vectors[buckets]
        wrong = probabilities(mean @ layer)
        wrong[labels[i]] -= 1
        wrong *= rate * (1 - step / steps)
        back = layer @ wrong
        layer -= np.outer(mean, wrong)
        vectors[buckets] -= np.outer(share, back)
    return vectors @ layer


@dataclass
class Classifier:
    """Learned labels in rising order, and each bucket's number for each of them."""

    labels: list[int]
    weights: np.ndarray


def fit_classifier(docs: DataFrame, labels: DataFrame, label: str, most_texts: int = 4000, size: int = 16, steps: int = 10_000, rate: float = 2.0,
                   doc: str = "doc_id", text: str = "text") -> Classifier:
    """Learn `label` (a whole number in `labels`, found by `doc`) from the texts of `docs`.

    At most `most_texts` labelled documents, chosen by a hash of their id,
    are learned from, in `steps` steps of one text each, so training takes as
    long on any corpus.  Their texts are reduced to counted features where they lie.  Labels that are null and
    those without a document are not used; a null text is empty.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(doc).isNotNull()).select(doc, F.col(label).cast("long").alias("_label"))
    known = known.join(docs.select(doc), doc, "left_semi").orderBy(F.xxhash64(doc), doc, "_label").limit(most_texts)
    chosen = docs.select(doc, F.col(text).alias("text")).join(F.broadcast(known), doc)  # at most `most_texts` rows

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [count_features(batch.column("text").slice(i, 1)) for i in range(len(batch))]
            packed = [pa.array([x[k].astype(kind).tobytes() for x in found], pa.binary()) for k, kind in enumerate(("<u4", "<f4"))]
            yield pa.RecordBatch.from_arrays([batch.column("label"), batch.column("turn"), *packed], ["label", "turn", "buckets", "counts"])

    rows = chosen.select(F.col("_label").alias("label"), F.xxhash64("text").alias("turn"), "text").mapInArrow(count, "label long, turn long, buckets binary, counts binary").limit(most_texts).toArrow()
    rows = rows.sort_by([("turn", "ascending"), ("label", "ascending")])
    known_labels, of = np.unique(rows.column("label").to_numpy(), return_inverse=True)
    texts = [(np.frombuffer(b, "<u4"), np.frombuffer(c, "<f4")) for b, c in zip(rows.column("buckets").to_pylist(), rows.column("counts").to_pylist())]
    return Classifier(known_labels.tolist(), train(texts, of, len(known_labels), size, steps, rate))


def classify(df: DataFrame, model: Classifier, label: int = 1, text: str = "text") -> DataFrame:
    """Add `score`, the probability (0 to 1) that a text has `label`.

    A null or empty text gets the score of a text without words.  If the
    model has never seen `label`, the score is 0; if nothing else, 1.  An
    existing column `score` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        model = shared.value
        if label not in model.labels:
            return pa.array(np.zeros(len(texts)))
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        found = [score_texts(part.column("text"), model.weights)[:, model.labels.index(label)] for part in row_slices([batch], "text", 1 << 20)]
        return pa.array(np.concatenate(found) if found else np.zeros(0))

    return df.withColumn("score", probability(text))
