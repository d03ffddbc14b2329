"""The filter audit against running every order of the filters one by one."""

import re
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from wattline.llm import audit


def filters(text="text"):
    plain = F.coalesce(F.col(text), F.lit(""))
    return {"A": audit.fewer_words(plain, 5), "B": audit.repeats_words(plain, 50), "C": audit.many_capitals(plain, 3), "D": audit.holds_any(plain, "#$%&*|")}


def plain_audit(docs, labels):
    """Rows of the audit, by applying every order to the documents."""

    def failures(i, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out = {"A"} if len(words) < 5 else set()
        out |= {"B"} if 100 * len(set(words)) < 50 * len(words) else set()
        out |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 3 * len(text) else set()
        out |= {"D"} if re.search(r"[#$%&*|]", text) else set()
        return out | ({"E"} if i is not None and any(j is not None and j < i and t == text for j, t, _ in docs) else set())

    docs = [(i, t or "", p or "") for i, t, p in docs]
    failed = [(p, failures(i, t), *labels.get(i, (0, 0))) for i, t, p in docs]
    rows = {}
    for part in {p for *_, p in docs}:
        for order in permutations("ABCDE"):
            left = [d for d in failed if d[0] == part]
            gone = []
            for step, f in enumerate(order, 1):
                out = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                rows[part, "".join(order), step] = [
                    len(left), len(out), sum(f in d[1] for d in gone), sum(d[0] == part and d[1] == {f} for d in failed), sum(d[2] == 1 for d in out), sum(d[3] == 1 for d in out)
                ]
                gone += out
    for (part, order, step), row in rows.items():
        row.append(sum(r[1] for (p, o, s), r in rows.items() if p == part and o[s - 1] == order[step - 1]))
    return rows


def test_audit_equals_running_every_order(spark):
    rng = np.random.default_rng(1)
    words = ["a", "b", "Cd", "e#", "über", "fgh", "i", "jkl m", "N", "o"]
    docs = [(int(i), " ".join(rng.choice(words, rng.integers(0, 9))), str(rng.choice(["en", "de"]))) for i in rng.permutation(200)]
    docs += [(1000 + i, "the same text in a third of all rows", "en") for i in range(100)]
    docs += [(500, None, None), (501, "", ""), (-3, "", "de"), (None, "", "de"), (None, "a\x0bb\tc d\r\ne f", None), (7, "y " * 50_000, "fr")]
    docs.append(docs[3])
    labels = {i: (i % 2, i % 3) for i in range(0, 1100, 2)}
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, lang string, failed int").repartition(7)
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    out = audit.audit_filters(df, filters(), "E", marks).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in out} == plain_audit(docs, labels)
    assert len(out) == 4 * 120 * 5


def test_single_texts_are_cleared_and_copies_are_not(spark):
    digests = [int(x) for x in np.random.default_rng(2).integers(-(2**63), 2**63 - 1, 5000)]
    df = spark.createDataFrame([(d,) for d in digests + digests[:300] * 2], "digest long").repartition(5)
    found = {r[0]: r[1] for r in df.select("digest", audit.possible_copies(df)("digest")).collect()}
    assert all(found[d] for d in digests[:300])
    assert sum(found[d] for d in digests[300:]) < 500


def test_no_documents(spark):
    df = spark.createDataFrame([], "doc_id long, text string, lang string")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit.audit_filters(df, filters(), "E", marks).collect() == []
