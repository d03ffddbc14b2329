"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

import hashlib
import os
import secrets

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import (
    archives, audit, centroids, chats, contamination, language, near_duplicates, packing, passages, pseudonyms, quality, token_counts, vectors,
)
from wattline.sources.tables import read_table


def held_out() -> Column:
    """Whether a document is kept from learning, to measure accuracy on: the CRC-32 of its id's text leaves 1 on division by 3."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang", held_out().alias("held_out"))
    trees = language.fit_languages(docs.where("NOT held_out"))
    return language.identify_language(docs.drop("lang"), trees).select("doc_id", "held_out", "lang_pred", "score")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Digest of every document after cutting runs of 35 words that the corpus repeats."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = passages.remove_repeats(docs, window=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 85 % of their runs of three words."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = near_duplicates.near_duplicates(docs, shingle=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item found in a document, also with a few changes: where, and how many edits apart."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = contamination.find_passages(docs, read_table(spark, tables, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def pseudonym_key(spark: SparkSession) -> str:
    """The secret named by the setting spark.wattline.pseudonymKey.

    Without one, pseudonyms are linked within one run only: its key is
    random and forgotten.
    """
    return spark.conf.get("spark.wattline.pseudonymKey", None) or secrets.token_hex(32)


def pseudonymised_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with pseudonyms for personal numbers, dates, addresses and secrets."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, pseudonym_key(spark))


def linked_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Vectors of one label with a cosine of 0.93 or more, counted and grouped."""
    found = vectors.link_vectors(read_table(spark, tables, "embeddings"), threshold=0.93)
    return found.select("vec_id", "n_links", "component_id", "kept")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as sequences of 4096 tokens.  TOKENIZER_DIR names the folder of tokenizer definitions."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), window=4096)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """All pages written as web archives and read back through the merged index.

    Pages have no time of capture; their ids rise with it, so they stand for
    seconds from the start of 2025.
    """
    pages = read_table(spark, tables, "pages").select("page_id", "url", "html")
    at = F.timestamp_seconds(F.lit(1735689600) + F.pmod(F.coalesce("page_id", F.lit(0)), F.lit(10**9)))
    index = archives.read_index(spark, archives.write_archives(pages, at))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "offset")


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document's source, language and text, and of each line of the text."""
    docs = read_table(spark, tables, "documents").select("doc_id", "source", "lang", "text")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = token_counts.count_tokens(docs, ranks, ["source", "lang", "text"])
    return found.select("doc_id", "n_tokens", "field_tokens", "line_tokens")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The probability that a document is of good quality, learned from the labelled ones that aren't held out."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", held_out().alias("held_out"))
    model = quality.fit_classifier(docs.where("NOT held_out"), read_table(spark, tables, "labels"), "quality")
    return quality.classify(docs, model).select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What five filters remove per language, in each order they could run.

    A: under 200 words; B: under half of the words different; C: over 3 %
    capitals; D: special symbols; E: a copy of an earlier document.
    """
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    text = F.coalesce("text", F.lit(""))
    filters = {"A": audit.fewer_words(text, 200), "B": audit.repeats_words(text, 50), "C": audit.many_capitals(text, 3), "D": audit.holds_any(text, "#$%&*|")}
    return audit.audit_filters(docs, filters, "E", read_table(spark, tables, "labels"))


def clustered_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """All vectors of 64 components in 16 clusters, after three moves of the centroids."""
    found = centroids.with_inertia(centroids.cluster_vectors(read_table(spark, tables, "embeddings"), clusters=16, rounds=3))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of all conversations (conv_id, turn, role, text), read back from their formatted text."""

    @F.arrow_udf("struct<n_turns:long,turns_sha256:string,loss_chars:long,loss_sha256:string,formatted_chars:long>")
    def digests(formatted: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, places in zip(formatted.to_pylist(), spans.to_pylist()):
            found = chats.read_turns(text)
            learned = "".join(chats.unescape(text[s["text_start"] : s["text_end"]]) for s in places if s["text_start"] is not None)
            rows.append({
                "n_turns": len(found),
                "turns_sha256": hashlib.sha256("".join(f"{role}\n{said}\n" for role, said in found).encode()).hexdigest(),
                "loss_chars": len(learned),
                "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(),
                "formatted_chars": len(text),
            })
        kind = pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
        return pa.array(rows, kind)

    return chats.format_chats(turns, appends=True).select("conv_id", digests("formatted", "spans").alias("d")).select("conv_id", "d.*")
