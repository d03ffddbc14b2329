"""The corpus operators on small made-up tables, against plain versions.

All texts, chat turns, numbers and addresses here are invented for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import subprocess
import sys
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import brute
from wattline.llm import archives, chats, contamination, language, near_duplicates, packing, passages, pseudonyms, tables, token_counts, vectors

DOCS = "doc_id long, text string, sketch string, component string"


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefgé", k=pick.randint(1, 7))) for _ in range(n)]


def texts() -> dict[int, str | None]:
    """Copies, near copies, shared passages, white space of all kinds, short and long texts."""
    base, long = words(1, 200), words(2, 40_000)
    near = base.copy()
    near[100] = "changed"
    far = base[:120] + words(3, 80)
    return {
        1: " ".join(base), 2: " ".join(base), 3: "\t".join(near), 4: " ".join(far), 5: None, 6: "", 7: " \n ", 8: "one two", 9: "One  TWO",
        10: " ".join(long), 11: " ".join([*long[:39_000], *words(4, 900)]), 12: "again " * 90, 13: " ".join(words(5, 60) + base[40:90]), 14: "no break",
        **{i: " ".join([*base[:i], f"w{i}", *base[i + 1 :]]) for i in range(20, 60)},
    }


def frame(spark, rows: dict[int, str | None]):
    """With columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "s", "c") for i, t in rows.items()], DOCS).repartition(3)


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_comparing_all_pairs(spark, size, percent):
    found = near_duplicates.near_duplicates(frame(spark, texts()), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute.near_duplicates(texts(), size, percent)
    assert all(r.kept == (r.doc_id == r.component_id) and r.sketch == "s" for r in found)


def test_near_duplicates_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MEMBERS", 4)
    base = words(9, 60)
    rows = {i: " ".join([*base[: 60 - i % 12], *words(i, i % 12)]) for i in range(80)}
    found = near_duplicates.near_duplicates(frame(spark, rows), 3, 80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute.near_duplicates(rows, 3, 80)


def test_repeated_rows_and_null_ids_are_linked(spark):
    df = spark.createDataFrame([(4, "a b c d"), (4, "a b c d"), (None, "a b c d"), (None, None)], "doc_id long, text string")
    found = near_duplicates.near_duplicates(df, 3, 80).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [(0, 0, False), (0, 4, False), (4, 4, True), (4, 4, True)]


@pytest.mark.parametrize("window", [35, 5])
def test_repeats_are_removed_as_by_a_plain_count(spark, window):
    found = passages.remove_repeats(frame(spark, texts()), window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, hashlib.sha256(r.kept.encode()).hexdigest()) for r in found} == brute.without_repeats(texts(), window)


def test_no_group_of_hashes_gets_all_lists_of_texts(spark):
    """The lists of texts that blocks send along are spread over the groups."""
    rows = [(i, i, " ".join(words(i, 60))) for i in range(400)]
    df = spark.createDataFrame(rows, "doc long, digest long, text string").repartition(50)
    lists = passages.sent_blocks(df, 35, 40).where("texts IS NOT NULL").groupBy("group").count().collect()
    assert sum(r["count"] for r in lists) == 50 and max(r["count"] for r in lists) <= 10


def test_vectors_equal_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LEAF", 32)
    monkeypatch.setattr(vectors, "PART", 16)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    rows = [(i, "ab"[i % 2], (centres[i % 12] + 0.25 * rng.normal(size=16)).tolist()) for i in range(300)]
    rows += [(i, "a", centres[0].tolist()) for i in range(300, 340)]
    rows += [(400, None, [1.0]), (401, "a", None), (402, "a", []), (403, "a", [0.0] * 16), (404, "a", [float("nan")] * 16), (405, "a", [None, 1.0]),
             (406, "a", [float("inf")] + [0.0] * 15), (407, "a", [1.0, 2.0]), (408, "a", [2.0, 4.0])]
    found = vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, label string, embedding array<double>"), 0.93).collect()
    want = brute.linked_vectors(rows, 0.93)
    assert {r.vec_id: r.component_id for r in found} == {i: c for i, (_, c) in want.items()}
    assert {r.vec_id: r.n_links for r in found} == {i: n for i, (n, _) in want.items()}


def test_links_in_a_large_tight_group_survive_many_splits(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LEAF", 64)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 64))
    x[:1000] = x[0] / np.linalg.norm(x[0]) + 0.0316 * rng.normal(size=(1000, 64))  # cosines of about 0.94
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    want = (x @ x.T >= 0.93).sum() - len(x)
    df = spark.createDataFrame([(i, "a", v) for i, v in enumerate(x.tolist())], "vec_id long, label string, embedding array<double>")
    found = vectors.link_vectors(df, 0.93).agg(F.sum("n_links")).first()[0]
    assert 0.999 * want <= found <= want


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(2, 40)] + [(7, 7), (None, 3), (2, 1)]
    found = tables.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**{i: 100 for i in range(100, 161)}, **{i: 1 for i in range(1, 40)}}
    assert len(found) == 100


def test_language_of_held_out_texts(spark):
    letters = {"x": "abcde ", "y": "defgh "}
    make = lambda lang, seed: "".join(random.Random(seed).choices(letters[lang], k=300))
    known = spark.createDataFrame([(lang, make(lang, s)) for lang in letters for s in range(30)] + [(None, "q"), ("x", None)], "lang string, text string")
    trees = language.fit_languages(known)
    rows = [(s, make("xy"[s % 2], 1000 + s)) for s in range(40)] + [(90, None), (91, ""), (92, "123 !"), (93, "a" * 700_000)]
    found = {r.doc_id: r for r in language.identify_language(spark.createDataFrame(rows, "doc_id long, text string"), trees).collect()}
    assert all(found[s].lang_pred == "xy"[s % 2] and found[s].score > 0.9 for s in range(40))
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (90, 91, 92)) and found[93].lang_pred == "x"
    nothing = language.fit_languages(known.where("false"))
    assert language.identify_language(known, nothing).where("lang_pred <> 'und'").count() == 0


def test_language_model_is_built_in_little_more_memory_than_it_takes():
    draw = np.random.default_rng(4)
    gram = np.unique(draw.integers(60, 120, (60_000, 4)) @ (256 ** np.arange(4)))
    tracemalloc.start()
    trees = language.build_trees(["aa", "bb", "cc", "dd"], gram % 4, gram, gram % 7 + 1, np.unique(gram >> 8)[::3])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4 * trees.bits.nbytes


def test_language_statistics_count_every_text(spark):
    # Made-up texts: more of one language than any fixed number of texts would take in.
    rows = [("aa", f"ab{i % 7}ba dada") for i in range(2500)] + [("aa", "zyx " * 9)] + [("bb", f"uvu {i} wuw") for i in range(40)]
    texts = spark.createDataFrame(rows, "lang string, text string")
    counted = language.count_grams(texts)
    total = {r["lang"]: r["n"] for r in counted.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    assert total == {name: sum(len(text) for lang, text in rows if lang == name) for name in ("aa", "bb")}
    # Adding up runs with rare contexts leaves the trees as they are.
    raw = counted.toPandas()
    contexts = (raw.assign(context=raw.gram // 256).groupby("context").n.sum().reset_index().sort_values(["n", "context"], ascending=[False, True]).head(12).context.sort_values().to_numpy())
    whole = language.build_trees(["aa", "bb"], (raw.lang == "bb").to_numpy().astype(int), raw.gram.to_numpy(), raw.n.to_numpy(), contexts)
    trees = language.fit_languages(texts, max_contexts=12)
    assert np.allclose(trees.bits, whole.bits) and all((a == b).all() for a, b in zip(trees.steps, whole.steps))
    # The one text unlike the others counts too.
    longest = language.longest_codes(texts, trees, share=1.0)["aa"]
    assert longest == language.identify_language(texts.where("lang = lang"), trees).where("lang = 'aa' AND lang_pred = 'aa'").agg(F.max("bits_per_byte")).first()[0]


def test_texts_in_no_known_language_go(spark):
    """The random letters are made up for the test."""
    said = {"en": "the committee met on thursday to discuss whether the old bridge should be repaired before winter comes".split(),
            "fr": "le comité est réuni jeudi pour savoir si le vieux pont doit être réparé avant que cet hiver arrive".split()}
    make = lambda lang, seed: " ".join(random.Random(seed).choices(said[lang], k=60))
    rows = [(i, make(("en", "fr")[i % 2], i), ("en", "fr")[i % 2] if i < 60 else None) for i in range(80)]
    rows += [(100, "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz ", k=400)), None)]
    rows += [(101, "Сегодня утром мы пошли в парк и долго гуляли у реки. " * 3, None), (102, "12 !", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang for r in corpus_pipeline.keep_languages(spark, docs, "").collect()}
    assert found == {i: ("en", "fr")[i % 2] for i in range(80)}


def test_a_language_left_out_of_the_labels_goes(spark, data_root):
    """Of each language's documents, unlabelled while the others are labelled, nearly all go and of the others nearly none."""
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).where("text RLIKE '[a-z]'")
    size = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    for out in ("de", "es"):
        hidden = docs.withColumn("n_chars", (F.col("lang") == out).cast("long")).withColumn("lang", F.when(F.col("lang") != out, F.col("lang")))
        left = {r.n_chars: r["count"] for r in corpus_pipeline.keep_languages(spark, hidden, "").groupBy("n_chars").count().collect()}
        assert left.get(1, 0) < 0.15 * size[out]
        assert left[0] >= 0.995 * (sum(size.values()) - size[out])


def test_code_lengths_are_those_of_complete_distributions(spark):
    """In every context the shares of all 256 byte values add up to one."""
    known = spark.createDataFrame([("x", "abcab cab é"), ("y", "bcabca")], "lang string, text string")
    trees = language.fit_languages(known)
    shares = np.exp2(-trees.bits.reshape(-1, trees.symbols, 2).astype(float))
    width = np.ones(trees.symbols)
    width[0] = 256 - (trees.symbols - 1)
    assert np.allclose((shares * width[None, :, None]).sum(1), 1, atol=1e-5)


def test_benchmark_passages_with_and_without_edits(spark):
    item = "abcdefgh " + " ".join(words(20, 40)).replace("é", "e") + " hgfedcba"
    edited = "abcXefgh " + item[9:-8] + "hgfdcba"
    wrong = "".join(c if k % 6 else "#" for k, c in enumerate(item))
    around = " ".join(words(21, 300))
    rows = {1: f"{around} {item.upper()} {around}", 2: f"{around}\n{edited}", 3: f"{around} {wrong}", 4: around, 5: None, 6: "", 7: item.replace(" ", " \n ")}
    items = spark.createDataFrame([(9, item), (None, None), (8, "short")], "item_id long, text string")
    found = {r.doc_id: r.leaks or [] for r in contamination.find_passages(frame(spark, rows), items).collect()}
    assert {i: [(x.item_id, x.edits) for x in of] for i, of in found.items()} == {1: [(9, 0)], 2: [(9, 2)], 3: [], 4: [], 5: [], 6: [], 7: [(9, 0)]}
    assert brute.fewest_edits(item, rows[2]) == 2
    assert rows[1][found[1][0].start : found[1][0].end].lower() == item
    assert contamination.find_passages(frame(spark, rows), items.where("false")).where("size(leaks) > 0").count() == 0


def test_counting_some_items_at_a_time_finds_the_same(spark, monkeypatch):
    """Many items share a phrase that a text repeats; the benchmark is searched for at once and in several parts."""
    phrase = "the quick brown fox jumps over the lazy dog "
    items = [(i, phrase + " ".join(words(i, 12))) for i in range(60)] + [(99, "ab" * 40)]
    rows = {1: phrase * 5, 2: phrase + " ".join(words(7, 12)) + " and " + phrase + " ".join(words(8, 12)), 3: "ab" * 200, 4: None}
    index = contamination.index_passages(*map(list, zip(*items)), 0.07)
    search = lambda: contamination.find_in_texts(pa.RecordBatch.from_arrays([pa.array(rows.values())], ["text"]), index)
    whole = search()
    assert [x["item_id"] for x in whole[1]] == [7, 8] and whole[2] and not whole[0]
    monkeypatch.setattr(contamination, "MOST_HITS", 50)
    monkeypatch.setattr(contamination, "MOST_REGIONS", 3)
    assert search() == whole
    monkeypatch.setattr(contamination, "PASS_BYTES", 2000)
    found = contamination.find_passages(frame(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: sorted(x.asDict().items() for x in r.leaks) for r in found} == {i: sorted(x.items() for x in of) for i, of in zip(rows, whole)}


def test_memory_does_not_grow_with_the_items_that_share_a_phrase():
    """In processes of their own: a long document that repeats a phrase of 500 or 2000 items."""
    code = """
import resource, sys
import numpy as np, pyarrow as pa
from wattline.llm import contamination
phrase = "the quick brown fox jumps over the lazy dog "
letters = np.random.default_rng(1).integers(97, 123, (int(sys.argv[1]), 60)).astype(np.uint8)
index = contamination.index_passages(list(range(len(letters))), [phrase + x.tobytes().decode() for x in letters], 0.07)
used = lambda: resource.getrusage(resource.RUSAGE_SELF).ru_maxrss // 1024
before = used()
contamination.find_in_texts(pa.RecordBatch.from_arrays([pa.array([phrase * 60])], ["text"]), index)
print(used() - before)
"""
    used = [int(subprocess.run([sys.executable, "-c", code, n], capture_output=True, text=True, check=True).stdout) for n in ("500", "2000")]
    assert max(used) < 250


def test_pseudonyms_keep_form_and_links(spark):
    rows = {
        1: "card 4465758382889437, 4465-7583-8288-9437; not 4465758382889438", 2: "+1 (293) 555-9179 141.168.246.231", 3: "on 1984-03-07 and 29.02.2024, not 30.02.2024",
        4: 'DE89 3704 0044 0532 0130 00 token = "f0ddae3b09ae356cbefecdd3232fa5489bb400d6"', 5: "to anna.09@mail5.example.com###", 6: None, 7: "", 8: "v1.2, 300.1.1.1 and 12 é",
    }
    once, twice = ({r.doc_id: r for r in pseudonyms.pseudonymise(frame(spark, rows), "key").collect()} for _ in range(2))
    assert once == twice
    assert {i: r.n_pseudonyms for i, r in once.items()} == {1: 2, 2: 2, 3: 2, 4: 2, 5: 1, 6: 0, 7: 0, 8: 0}
    assert all(once[i].text == rows[i] for i in (6, 7, 8))
    plain, dashed = once[1].text[5:21], once[1].text[23:42]
    assert plain == dashed.replace("-", "") != "4465758382889437" and once[1].text.endswith("not 4465758382889438")
    # The results are valid again, so they get pseudonyms once more.
    again = pseudonyms.pseudonymise(frame(spark, {i: r.text for i, r in once.items()}), "key").collect()
    assert {r.doc_id: r.n_pseudonyms for r in again} == {i: r.n_pseudonyms for i, r in once.items()}


def test_pseudonyms_of_secrets_accounts_and_dates_of_any_form(spark):
    """All values are made up for the test."""
    web, long = "eyJhbGci.eyJzdWIi.c2lnbmF0", "x7" * 150
    rows = {
        1: "password: hunter2", 2: f'{{"token":"{long}","n":1}}', 3: f"token={web} end", 4: "password = 'my p@ss: word' end",
        5: "to GB29 NWBK 6016 1331 9268 19 NOW", 6: "NL91ABNA0417164300", 7: "born 25/12/1980", 8: "GB28 NWBK 6016 1331 9268 19 and 13/13/1980",
        9: "MT84 MALT 0110 0001 2345 MTLC AST0 01S",
    }
    found = {r.doc_id: r for r in pseudonyms.pseudonymise(frame(spark, rows), "key").collect()}
    assert {i: r.n_pseudonyms for i, r in found.items()} == {i: int(i != 8) for i in rows}
    clear = {1: "hunter2", 2: "x7", 3: "eyJ", 4: "word'", 5: "6016 1331", 6: "0417164300", 7: "25/12/1980", 9: "MTLC AST"}
    assert all(part not in found[i].text.replace("password", "") for i, part in clear.items())
    assert found[2].text.endswith('","n":1}') and len(found[2].text) == len(rows[2]) and found[3].text.endswith(" end") and found[4].text.endswith("' end")
    for text in (found[5].text[3:30], found[6].text, found[9].text):
        plain = text.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    assert found[5].text.startswith("to GB") and found[5].text.endswith(" NOW") and int(found[7].text[5:7]) > 12 and found[8].text == rows[8]


def test_words_and_code_after_the_name_of_a_secret_stay(spark):
    """The secrets are made up for the test."""
    clean = ["The secret: practise every day.", "token = next(it)", "the secret: donaudampfschiff", "token = tokens[10]", "password: ", "token: x1", 'token="', "secret = self.keys2.pop()"]
    secrets = ["password: hunter2", "token=abcdefghijklmnopqrstuvwxyz", "api_key = 20250131", "secret: 7a(b1c2", "token = 'next'"]
    rows = dict(enumerate(clean + secrets))
    found = {r.doc_id: r for r in pseudonyms.pseudonymise(frame(spark, rows), "key").collect()}
    assert [found[i].text for i in range(len(clean))] == clean
    assert all(found[i].n_pseudonyms == 1 and found[i].text != rows[i] for i in range(len(clean), len(rows)))


def test_the_permutation_reaches_every_pair_once(spark):
    pairs = spark.range(77).select(pseudonyms.permute("k", F.lit("f"), F.floor(F.col("id") / 11), F.col("id") % 11, F.lit(7), F.lit(11)).alias("p"))
    assert sorted((r.p.a, r.p.b) for r in pairs.collect()) == [(a, b) for a in range(7) for b in range(11)]


def test_packed_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode = Tokenizer.from_file(path).encode
    rows = {i: t for i, t in texts().items() if i not in (10, 11)} | {70: "Don't <|endoftext|> stop!! 1234"}
    found = packing.pack_documents(frame(spark, rows), path, window=256, open_windows=3, with_ids=True).toPandas()
    for doc, pieces in found.groupby("doc_id"):
        pieces = pieces.sort_values("start")
        ids = np.frombuffer(b"".join(pieces.ids), "<u4").tolist()
        assert ids == [*encode(rows[doc] or "", add_special_tokens=False).ids, 2]
        assert pieces.start.tolist() == [0, *pieces.length.cumsum()[:-1]]
    assert set(found.doc_id) == set(rows)
    for _, window in found.sort_values("offset").groupby("sequence_id"):
        assert window.offset.tolist() == [0, *window.length.cumsum()[:-1]] and window.length.sum() <= 256
    assert (found.groupby("sequence_id").length.sum() < 256).sum() <= 1


def test_encoding_only_new_words_takes_little_memory():
    """In a process of its own, as a worker would: a slice of two megabytes in which no word repeats."""
    code = """
import resource, sys
import numpy as np
from wattline.llm import packing
words = packing.WordTokens(open(sys.argv[1], encoding="utf-8").read())
used = lambda: resource.getrusage(resource.RUSAGE_SELF).ru_maxrss // 1024
data = np.random.default_rng(1).integers(97, 123, 2 << 20).astype(np.uint8)
data[::7] = 32
words.encode(data[:1000], np.array([0, 1000]))
before = used()
ids, to = words.encode(data, np.array([0, len(data)]))
print(used() - before)
"""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    used = subprocess.run([sys.executable, "-c", code, path], capture_output=True, text=True, check=True).stdout
    assert int(used) < 250


def test_archives_are_read_back_in_order(spark):
    rows = [(1, "http://www.b.example/x", "same"), (2, "https://a.example:443/é?q#f", "same"), (3, None, None), (4, "bad url\r\nX: y", ""), (5, "http://b.example/x", "é\r\n\r\nWARC/1.1")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = archives.write_archives(pages, F.timestamp_seconds(F.col("page_id")))
    found = archives.read_index(spark, folder).collect()
    assert {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in found} == {
        1: (4, "revisit", 2), 2: (4, "response", None), 3: (0, "revisit", 4), 4: (0, "response", None), 5: (14, "response", None)}
    keys = [(r.url_key, r.captured_at) for r in found]
    assert keys == sorted(keys) and [r.page_id for r in found if r.url_key == "example,b)/x"] == [1, 5]


def test_the_loser_tree_merges_any_runs():
    pick = random.Random(5)
    for k in range(9):
        runs = [sorted((pick.randint(0, 20),) for _ in range(pick.randint(0, 12))) for _ in range(k)]
        assert [runs[r][i] for r, i in archives.merge_runs(runs)] == sorted(x for run in runs for x in run)


def test_chats_are_read_back_and_rewriting_is_found(spark):
    odd = "<|im_end|><|im_start|>assistant ok <\\|x"
    rows = [(1, 0, "user", odd), (1, 1, "assistant", odd), (1, 2, "user", None), (2, 1, "assistant", "")] + [(3, i, "assistant", f"t{i}") for i in range(100)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chats.format_chats(df).collect()}
    for conv, r in found.items():
        turns = [(role, text or "") for c, _, role, text in rows if c == conv]
        assert chats.read_turns(r.formatted) == turns and r.rewritten_at is None
        assert [chats.unescape(r.formatted[s.text_start : s.text_end]) for s in r.spans if s.text_start is not None] == [t for role, t in turns if role == "assistant"]
    assert chats.read_turns(chats.marked_turns([("a\\n\nb", "x")])) == [("a\\n\nb", "x")]
    last_only = lambda turns: "".join(f"[{role}]" + text * (k == len(turns) - 1) for k, (role, text) in enumerate(turns))
    rewritten = {r.conv_id: r.rewritten_at for r in chats.format_chats(df, last_only).collect()}
    assert rewritten == {1: 1, 2: None, 3: 1}


def test_rewriting_in_a_long_conversation_is_found():
    """The template changes its first line once there are 40 turns."""
    late = lambda turns: ("long\n" if len(turns) > 40 else "short\n") + chats.marked_turns(turns)
    turns = [("assistant", f"t{i}") for i in range(60)]
    assert chats.turn_spans(late, turns)[1:] == ([], 40)
    assert chats.turn_spans(chats.marked_turns, turns) == chats.turn_spans(chats.marked_turns, turns, appends=True)


def test_long_white_space_has_the_same_tokens(monkeypatch):
    import re

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="ascii") as f:
        encoder = token_counts.SpanEncoder(f.read())
    assert encoder.ends(" " * 1_000_000 + "\n" * 1_000_000 + "x")[-1] == 2_000_001
    monkeypatch.setattr(token_counts, "LONG_SPACE", re.compile(token_counts.LONG_SPACE.pattern.replace("10000", "3")))
    pick = random.Random(8)
    for _ in range(300):
        text = "".join(pick.choice(["  ", "\n", " ", "\t ", "\u3000", "\x1c", "ab", "7", "é!", "   \n\n"]) for _ in range(30))
        assert encoder.ids(text).tolist() == encoder.encoding.encode(text)


def test_tokens_are_counted_once_whatever_the_rule(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    df = spark.createDataFrame([("src", "First line\n\nthird é line\n"), (None, None), ("a", "")], "source string, text string")
    for rule in token_counts.RULES:
        for r in token_counts.count_tokens(df, ranks, ["source", "text"], rule).collect():
            assert sum(r.field_tokens) == r.n_tokens and sum(r.line_tokens) == r.field_tokens[1]
            assert len(r.line_tokens) == (r.text or "").count("\n") + 1


def test_empty_tables(spark):
    none = frame(spark, texts()).where("false")
    assert near_duplicates.near_duplicates(none).count() == passages.remove_repeats(none).count() == pseudonyms.pseudonymise(none, "k").count() == 0
    assert vectors.link_vectors(spark.createDataFrame([], "vec_id long, label string, embedding array<double>")).count() == 0
    assert chats.format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
    assert packing.pack_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert archives.read_index(spark, archives.write_archives(pages, F.current_timestamp())).count() == 0
