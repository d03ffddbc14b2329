"""Language identification by prediction by partial matching.

Every language has a tree of byte contexts of up to `ORDER` bytes.  A byte's
probability comes from the longest context that the tree holds; a context
gives each byte it has seen its share and keeps an escape share, the number
of different bytes seen, for the bytes it has not, which follow the next
shorter context.  The statistics are frozen after fitting, so the code length
of every (context, byte) is a table entry and a text's exact code length
under each language is a sum of look-ups.  The shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.texts import row_slices, text_bytes

ORDER = 3
UNKNOWN = "und"
# Every text is read as if line breaks came before it.
LEAD = "\n" * ORDER
# Code lengths are worked out for this many contexts at a time, to save memory.
CONTEXTS_AT_ONCE = 1024


@dataclass
class ContextTrees:
    """Frozen statistics: `bits[state * symbols + symbol]` holds each language's code length.

    A state is a context; `steps[k]` leads from the state found in the last k
    bytes to the one found in the last k + 1, or to itself.
    """

    languages: list[str]
    symbol_of: np.ndarray
    symbols: int
    steps: list[np.ndarray]
    bits: np.ndarray


def labelled_texts(df: DataFrame) -> DataFrame:
    return df.where("lang IS NOT NULL AND length(text) > 0").select("lang", "text")


def count_grams(labelled: DataFrame) -> DataFrame:
    """(lang, gram, n): runs of ORDER + 1 bytes, as a number, in all labelled texts."""
    led = labelled_texts(labelled).withColumn("text", F.concat(F.lit(LEAD), "text"))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, "text"):
            names = batch.column("lang").to_pylist()
            data, bounds = text_bytes(batch.column("text"))
            codes = np.zeros(max(0, len(data) - ORDER), dtype=np.uint32)
            for k in range(ORDER + 1):
                codes = (codes << np.uint32(8)) | data[k : k + len(codes)]
            parts: dict[str, list[np.ndarray]] = {}
            for name, a, b in zip(names, bounds[:-1], bounds[1:]):
                parts.setdefault(name, []).append(codes[a : b - ORDER])
            for name, found in parts.items():
                gram, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(gram)), pa.array(gram.astype(np.int64)), pa.array(n.astype(np.int64))], ["lang", "gram", "n"]
                )

    return led.mapInArrow(grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def add_up_rare(counted: DataFrame, kept: DataFrame) -> DataFrame:
    """Counts of runs, those whose context isn't kept added up by the bytes that shorter contexts see.

    So there are no more rows than the kept contexts and single bytes have
    followers, however many different runs the texts hold.  One of the added
    runs stands for all; the trees come out the same.
    """
    context = F.shiftright("gram", 8)
    ends = kept.select((F.col("context") % 65536).alias("end")).distinct()
    marked = counted.join(F.broadcast(kept.select("context", F.lit(4).alias("whole"))), context == F.col("context"), "left")
    marked = marked.join(F.broadcast(ends.withColumn("part", F.lit(3))), context % 65536 == F.col("end"), "left")
    marked = marked.withColumn("bytes", F.coalesce("whole", "part", F.lit(2)))
    seen = F.when(F.col("bytes") == 4, F.col("gram")).when(F.col("bytes") == 3, F.col("gram") % 2**24).otherwise(F.col("gram") % 2**16)
    return marked.groupBy("lang", "bytes", seen.alias("seen")).agg(F.min("gram").alias("gram"), F.sum("n").alias("n")).select("lang", "gram", "n")


def fit_languages(labelled: DataFrame, max_contexts: int = 60_000) -> ContextTrees:
    """Learn one context tree per value of `lang` from `text`.

    Counts all labelled texts and keeps the `max_contexts` most frequent
    contexts, so the model's size does not depend on the corpus.  Rows without
    language or text are not used; without any labelled text the model knows
    no language.
    """
    counted = count_grams(labelled).persist()
    try:
        # The context is what comes before the last byte.
        kept = (
            counted.groupBy(F.shiftright("gram", 8).alias("context")).agg(F.sum("n").alias("seen")).where("seen > 1")
            .orderBy(F.desc("seen"), "context").limit(max_contexts).select("context").persist()
        )
        contexts = np.sort(kept.toArrow().column("context").to_numpy())
        names = add_up_rare(counted, kept).toArrow()
        kept.unpersist()
    finally:
        counted.unpersist()
    coded = names.column("lang").combine_chunks().dictionary_encode()
    found = coded.dictionary.to_pylist()
    languages = sorted(found)
    lang = np.array([languages.index(name) for name in found], dtype=np.int64)[coded.indices.to_numpy()]
    return build_trees(languages, lang, names.column("gram").to_numpy(), names.column("n").to_numpy(), contexts)


def build_trees(languages: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray, contexts: np.ndarray) -> ContextTrees:
    """Turn counted runs of bytes into code lengths for every kept context and symbol."""
    history = [(gram >> (8 * (k + 1))) & 255 for k in range(ORDER)]  # the byte before, the one before that, ...
    last = gram & 255
    used = np.unique(np.concatenate([last, *history])).astype(np.int64)
    symbol_of = np.zeros(256, dtype=np.int64)  # 0: a byte never seen
    symbol_of[used] = np.arange(1, len(used) + 1)
    size = len(used) + 1
    # How many byte values each symbol stands for.
    width = np.ones(size)
    width[0] = 256 - len(used)

    keep = [np.unique(symbols_code(contexts, symbol_of, k + 1, size)) for k in range(ORDER)]
    # Room for all contexts at once: the table is the model's largest part.
    bits = np.empty((1 + sum(len(codes) for codes in keep), size, len(languages)), dtype=np.float32)
    # Code lengths of the empty context, then of longer ones below them.
    shares = np.full((1, size, len(languages)), 1 / 256)
    shares = mixed_shares(shares, np.zeros(1, np.int64), np.zeros(len(gram), np.int64), symbol_of[last], lang, n, width)
    bits[:1] = -np.log2(shares)
    steps = []
    # Runs whose context is kept so far, and its place among those of its length.
    alive, place = np.arange(len(gram)), np.zeros(len(gram), dtype=np.int64)
    code = np.zeros(len(gram), dtype=np.int64)
    first, end = 0, 1
    for k in range(ORDER):
        older = symbol_of[history[k]]
        code = code + older * size**k
        kept = np.isin(code[alive], keep[k])
        alive, place = alive[kept], place[kept]
        places, place = np.unique(place * size + older[alive], return_inverse=True)
        step = np.repeat(np.arange(end, dtype=np.int32), size)
        step[first * size + places] = end + np.arange(len(places))
        steps.append(step)
        # Only the next longer contexts need the exact shares.
        below = np.empty((len(places) if k < ORDER - 1 else 0, size, len(languages)))
        in_order = np.argsort(place, kind="stable")
        for lo in range(0, len(places), CONTEXTS_AT_ONCE):
            some = places[lo : lo + CONTEXTS_AT_ONCE]
            a, b = np.searchsorted(place, [lo, lo + len(some)], sorter=in_order)
            runs = in_order[a:b]
            of = alive[runs]
            mixed = mixed_shares(shares[some // size], np.arange(len(some)), place[runs] - lo, symbol_of[last[of]], lang[of], n[of], width)
            bits[end + lo : end + lo + len(some)] = -np.log2(mixed)
            if len(below):
                below[lo : lo + len(some)] = mixed
        shares, first, end = below, end, end + len(places)
    return ContextTrees(languages, symbol_of.astype(np.uint8 if size <= 256 else np.int64), size, steps, bits[:end].reshape(end * size, len(languages)))


def symbols_code(contexts: np.ndarray, symbol_of: np.ndarray, length: int, size: int) -> np.ndarray:
    """The last `length` bytes of each context as one number over the symbols."""
    return sum(symbol_of[(contexts >> (8 * k)) & 255] * size**k for k in range(length))


def mixed_shares(shorter: np.ndarray, rows: np.ndarray, row: np.ndarray, symbol: np.ndarray, lang: np.ndarray, n: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Probabilities in each context: counted bytes get n / (all + different),
    the others share the escape part as the shorter context has it."""
    count = np.zeros((len(rows), *shorter.shape[1:]))
    np.add.at(count, (row, symbol, lang), n)
    total, different = count.sum(1, keepdims=True), (count > 0).sum(1, keepdims=True)
    unseen = np.where(count > 0, 0, shorter)
    rest = (unseen * width[None, :, None]).sum(1, keepdims=True)
    with np.errstate(divide="ignore", invalid="ignore"):
        out = np.where(count > 0, count / (total + different), unseen * (different / (total + different)) / rest)
    return np.where(total > 0, out, shorter)


def code_lengths(data: np.ndarray, bounds: np.ndarray, trees: ContextTrees, most: int = 1 << 18) -> np.ndarray:
    """Bits of every text under every language.  Texts begin with LEAD, which is not counted."""
    out = np.zeros((len(bounds) - 1, len(trees.languages)))
    for lo in range(ORDER, len(data), most):
        hi = min(len(data), lo + most)
        seen = trees.symbol_of[data[lo - ORDER : hi]].astype(np.int32)
        state = np.zeros(hi - lo, dtype=np.int32)
        for k, step in enumerate(trees.steps):
            state = step[state * trees.symbols + seen[ORDER - 1 - k : len(seen) - 1 - k]]
        bits = np.take(trees.bits, state * trees.symbols + seen[ORDER:], axis=0)
        a, b = int(np.searchsorted(bounds, lo, "right")) - 1, int(np.searchsorted(bounds, hi, "left"))
        edges = np.stack([np.clip(bounds[a:b] + ORDER, lo, hi), np.clip(bounds[a + 1 : b + 1], lo, hi)], axis=1) - lo
        full = edges[:, 0] < edges[:, 1]
        if full.any():
            # Every second sum is of the LEAD between two texts.
            ends = edges[full].ravel()
            sums = np.add.reduceat(bits, ends[:-1] if ends[-1] == hi - lo else ends, axis=0, dtype=np.float64)[::2]
            out[a:b][full] += sums
    return out


def identify_language(df: DataFrame, trees: ContextTrees, text: str = "text") -> DataFrame:
    """Add `lang_pred`, `score` (0 to 1) and `bits_per_byte` to every row of `df`.

    `lang_pred` is `und` with score 0 where the text is null or has no
    letter, or the model knows no language.  The score is the winner's
    probability if all languages were equally likely before.  On a tie the
    language first in order wins.  Columns of these names are replaced.

    The score only compares the languages with each other.  Whether a text is
    in any of them shows in `bits_per_byte`, its code length under the winner:
    the less alike, the longer.  It is null where `lang_pred` is `und`.
    """
    shared = df.sparkSession.sparkContext.broadcast(trees)

    @F.arrow_udf("struct<lang_pred:string,score:double,bits_per_byte:double>")
    def shortest(texts: pa.Array) -> pa.Array:
        trees = shared.value
        names, score = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
        rate = np.full(len(texts), np.nan)
        readable = texts.is_valid().to_numpy(zero_copy_only=False)
        if trees.languages and readable.any():
            data, bounds = text_bytes(texts)
            bits = code_lengths(data, bounds, trees)[readable]
            best = bits.argmin(1)
            names[readable] = np.array(trees.languages, dtype=object)[best]
            score[readable] = 1 / np.exp2(np.maximum(bits.min(1)[:, None] - bits, -1000)).sum(1)
            rate[readable] = bits.min(1) / (np.diff(bounds)[readable] - ORDER)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score), pa.array(rate, from_pandas=True)], ["lang_pred", "score", "bits_per_byte"])

    scored = F.when(F.col(text).rlike(r"\p{L}"), F.concat(F.lit(LEAD), F.col(text)))
    # Nondeterministic only to keep Spark from scoring every text again for each filter on the result.
    found = df.withColumn("lang_pred", shortest.asNondeterministic()(scored))
    return found.withColumns({name: F.col("lang_pred")[name] for name in ("score", "bits_per_byte", "lang_pred")})


def longest_codes(labelled: DataFrame, trees: ContextTrees, share: float = 0.99) -> dict[str, float]:
    """The bits per byte that `share` of each language's labelled texts stay below."""
    scored = identify_language(labelled_texts(labelled), trees).where("lang = lang_pred")
    return {r["lang"]: r["bits"] for r in scored.groupBy("lang").agg(F.percentile_approx("bits_per_byte", share, 10_000).alias("bits")).collect()}


def in_known_language(usual: dict[str, float], text: str = "text", margin: float = 1.5, spare_bits: int = 300) -> Column:
    """Whether a text that `identify_language` has marked is in the language found.

    Its code may be `margin` times as long as those of `longest_codes`, and
    `spare_bits` longer: a short text may hold a number or a key that is in
    no language.
    """
    limits = F.create_map(*[F.lit(x) for pair in usual.items() for x in pair]) if usual else F.lit(None).cast("map<string,double>")
    size = F.octet_length(text)
    return F.coalesce(F.col("bits_per_byte") * size <= limits[F.col("lang_pred")] * margin * size + spare_bits, F.lit(False))
