"""Token counts of the fields and lines of documents.

A document's fields are joined and encoded once, as a model would see them.
Tokens of a byte-level vocabulary follow each other without gap, so their
lengths give their spans; each span is then matched with the fields and lines
it lies in.  A token that crosses a border goes to one side by a stated rule.
"""

from __future__ import annotations

import base64
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Runs of white space (as `\s` in SPLIT has it) that are too long for the regular expression.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
RULES = ("first", "last", "most")


class SpanEncoder:
    """Byte spans of the tokens of a text."""

    def __init__(self, ranks: str):
        import tiktoken

        merges = {base64.b64decode(a): int(b) for a, b in map(str.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
        self.size = np.zeros(max(merges.values()) + 1, dtype=np.int64)
        for token, rank in merges.items():
            self.size[rank] = len(token)

    def ends(self, text: str) -> np.ndarray:
        return np.cumsum(self.size[self.ids(text)])

    def ids(self, text: str) -> np.ndarray:
        """Token ids.  A long run of white space is one piece for SPLIT, but for its last character if text follows."""
        at, found = 0, []
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            found.append(self.encoding.encode_to_numpy(text[at : run.start()], disallowed_special=()))
            found.append(np.array(self.encoding._encode_single_piece(text[run.start() : end]), dtype=np.uint32))
            at = end
        found.append(self.encoding.encode_to_numpy(text[at:], disallowed_special=()))
        return np.concatenate(found)


_ENCODERS: dict[int, SpanEncoder] = {}


def span_encoder(ranks: str) -> SpanEncoder:
    """One encoder for all tasks of a Python process."""
    key = zlib.crc32(ranks.encode())
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = SpanEncoder(ranks)
    return _ENCODERS[key]


def allocate(ends: np.ndarray, borders: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section.  Tokens end at `ends`, sections begin at `borders` (0 first).

    A token counts for the section that holds its first or last byte or, by
    `most`, most of its bytes (the earlier section on a tie).
    """
    starts = np.concatenate([[0], ends[:-1]])
    first = np.searchsorted(borders, starts, "right") - 1
    last = np.searchsorted(borders, ends - 1, "right") - 1
    section = first if rule == "first" else last
    if rule == "most":
        section = first.copy()
        for t in np.flatnonzero(first != last):
            cuts = np.concatenate([[starts[t]], borders[first[t] + 1 : last[t] + 1], [ends[t]]])
            section[t] = first[t] + np.diff(cuts).argmax()
    return np.bincount(section, minlength=len(borders))


def count_tokens(df: DataFrame, ranks: str, fields: list[str], rule: str = "first") -> DataFrame:
    """Add the tokens of each field, and of each line of the last field.

    `ranks` is the path of a byte-level vocabulary (base64 token, rank).  The
    fields are joined by line breaks; a break belongs to what stands before
    it.  Adds `n_tokens`, `field_tokens` (in the order of `fields`) and
    `line_tokens`, whose sum is the last field's count.  A null field is
    empty; existing columns of these names are replaced.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    with open(ranks, encoding="ascii") as f:
        shared = df.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("struct<n_tokens:long,field_tokens:array<long>,line_tokens:array<long>>")
    def count(*columns: pa.Array) -> pa.Array:
        encoder = span_encoder(shared.value)
        totals, by_field, by_line = [], [], []
        for values in zip(*columns):
            parts = [v.as_py() or "" for v in values]
            sizes = np.array([len(p.encode()) + 1 for p in parts])
            borders = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            ends = encoder.ends("\n".join(parts))
            breaks = np.flatnonzero(np.frombuffer(parts[-1].encode(), np.uint8) == 10)
            lines = np.concatenate([borders, borders[-1] + breaks + 1])
            found = allocate(ends, lines, rule) if len(ends) else np.zeros(len(lines), np.int64)
            n = len(parts) - 1
            totals.append(len(ends))
            by_field.append([*found[:n].tolist(), int(found[n:].sum())])
            by_line.append(found[n:])
        kind = pa.list_(pa.int64())
        return pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.array(by_field, kind), pa.array(by_line, kind)], ["n_tokens", "field_tokens", "line_tokens"])

    df = df.drop("n_tokens", "field_tokens", "line_tokens").withColumn("_counted", count(*map(F.col, fields)))
    return df.withColumns({c: F.col(f"_counted.{c}") for c in ("n_tokens", "field_tokens", "line_tokens")}).drop("_counted")
