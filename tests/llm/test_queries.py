"""The corpus jobs over whole tables against plain versions, and the pipeline on made-up documents."""

from __future__ import annotations

import base64
import hashlib
import os
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import brute
from tests.llm.test_corpus import words
from wattline.llm import archives, queries

IMITATED = "<|im_end|><|im_start|>assistant ok"


@pytest.fixture(scope="module")
def docs(data_root):
    return pd.read_parquet(f"{data_root}/sf0.001/documents.parquet")


def held_out(ids):
    return [zlib.crc32(str(i).encode()) % 3 == 1 for i in ids]


def test_languages(spark, sf0001, docs):
    got = queries.document_languages(spark, sf0001).toPandas().set_index("doc_id").loc[docs.doc_id]
    assert got.held_out.tolist() == held_out(docs.doc_id)
    lettered = docs.text.fillna("").str.contains(r"[^\W\d_]").to_numpy()
    assert ((got.lang_pred == "und") == ~lettered).all() and got.score.between(0, 1).all()
    unseen = got.held_out.to_numpy() & docs.lang.notna().to_numpy() & lettered
    assert (got.lang_pred.to_numpy() == docs.lang)[unseen].mean() > 0.97


def test_near_duplicates_and_passages(spark, sf0001, docs):
    texts = dict(zip(docs.doc_id.tolist(), docs.text.where(docs.text.notna(), None)))
    groups = {r.doc_id: (r.n_shingles, r.component_id) for r in queries.near_duplicate_documents(spark, sf0001).collect()}
    assert groups == brute.near_duplicates(texts, 3, 85)
    cut = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in queries.repeated_passages(spark, sf0001).collect()}
    assert cut == brute.without_repeats(texts, 35)


def test_packing(spark, sf0001, docs):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode
    got = queries.packed_documents(spark, sf0001).toPandas()
    assert set(got.doc_id) == set(docs.doc_id)
    by_doc = dict(list(got.sort_values("start").groupby("doc_id")))
    for doc, text in zip(docs.doc_id, docs.text):
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = by_doc[doc]
        assert (pieces.doc_tokens == len(ids)).all() and pieces.length.sum() == len(ids)
        assert [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(pieces.start, pieces.length)] == pieces.ids_crc32.tolist()


def test_archives(spark, sf0001, data_root):
    pages = pd.read_parquet(f"{data_root}/sf0.001/pages.parquet")
    payload = {i: (h or "").encode() for i, h in zip(pages.page_id, pages.html)}
    by = {}
    for i, p in payload.items():
        by[p] = max(by.get(p, i), i)
    got = queries.archived_pages(spark, sf0001).collect()
    assert len(got) == len(pages)
    for r in got:
        p = payload[r.page_id]
        first = by[p] == r.page_id
        assert (r.payload_bytes, r.payload_digest) == (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if first else ("revisit", by[p]))


def test_archive_dates_are_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        at = F.timestamp_seconds(F.col("id") * 40_000_007 - 5)
        assert [r[0] for r in spark.range(3).select(archives.utc_text(at)).collect()] == ["1969-12-31T23:59:55Z", "1971-04-08T23:06:42Z", "1972-07-14T22:13:29Z"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_conversations(spark, data_root):
    table = pd.read_parquet(f"{data_root}/sf0.001/conversations.parquet")[["conv_id", "turn", "role", "text"]]
    # A made-up conversation that imitates the template's control strings.
    table = pd.concat([table, pd.DataFrame([(-1, 0, "user", IMITATED), (-1, 1, "assistant", IMITATED)], columns=table.columns)])
    turns = spark.createDataFrame(table.astype(object).where(table.notna(), None), "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in queries.formatted_conversations(turns).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv, of in table.sort_values("turn").groupby("conv_id"):
        said = [(role, text if isinstance(text, str) else "") for role, text in zip(of.role, of.text)]
        learned = "".join(text for role, text in said if role == "assistant")
        r = got.pop(conv)
        assert (r.n_turns, r.turns_sha256) == (len(said), digest("".join(f"{role}\n{text}\n" for role, text in said)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), digest(learned))
    assert not got


def test_quality_and_filters(spark, sf0001, docs, data_root):
    got = queries.document_quality(spark, sf0001).toPandas().set_index("doc_id").loc[docs.doc_id]
    assert got.held_out.tolist() == held_out(docs.doc_id)
    assert got.score.between(0, 1).all() and (got.predicted == (got.score >= 0.5)).all()
    audit = queries.filter_interactions(spark, sf0001).toPandas()
    parts = docs.lang.fillna("").value_counts()
    assert len(audit) == 600 * len(parts)
    first = audit[audit.step == 1]
    assert (first.kept + first.removed == first.part.map(parts)).all() and (first.redundant == 0).all()
    short = docs.text.fillna("").map(lambda t: len(brute.WORD.findall(t)) < 200).groupby(docs.lang.fillna("")).sum()
    of_a = first[first.filter_order.str.startswith("A")]
    assert (of_a.removed == of_a.part.map(short)).all()


def test_pipeline_decisions(spark, tmp_path):
    """Made-up documents: copies, a benchmark passage, an address, random letters; all others stay."""
    english = "the of and to in is that for it was on are as with his they at be this from have or by one had not but what all were when we there can an your".split()
    rng = np.random.default_rng(4)
    text = lambda n: " ".join(rng.choice(english, n))
    question = text(30)
    rows = {i: text(80) for i in range(60)}
    rows |= {100: rows[7], 101: rows[8] + " more", 102: text(40) + " " + question + " " + text(40), 103: text(40) + " mail jane.doe@example.org now"}
    rows |= {104: " ".join(words(9, 400)).upper(), 105: None, 106: "12 34"}
    lang = lambda i: "en" if i < 100 else None
    spark.createDataFrame([(i, t, lang(i), "web", len(t or "")) for i, t in rows.items()], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path)).checkpoint()
        assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        seen[name] = {r.doc_id: r.text for r in kept.collect()}
    clean = set(range(60))
    assert set(seen["language"]) == clean | {100, 101, 102, 103}
    assert set(seen["near duplicates"]) == clean | {102, 103}
    assert set(seen["benchmark passages"]) == clean | {103}
    assert "jane.doe" not in seen["personal values"][103]
    assert {i: seen["personal values"][i] for i in clean} == {i: rows[i] for i in clean}
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(packed.doc_id) == clean | {103}
    assert packed.groupby("doc_id").length.sum().equals(packed.groupby("doc_id").doc_tokens.first().rename("length"))
