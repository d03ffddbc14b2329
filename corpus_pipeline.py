"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, tables folder).  Its result is
written as Parquet and read again as the next one's `docs`, so a stage never
runs twice and a lost executor costs only the running stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import contamination, language, near_duplicates, packing, pseudonyms
from wattline.llm.queries import pseudonym_key
from wattline.llm.tables import stored
from wattline.sources.tables import read_table

# A predicted language less likely than this doesn't replace the given one.
CERTAIN = 0.5


def keep_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Sets `lang` as predicted, where that is clear; texts without a letter or in no known language go."""
    trees = language.fit_languages(docs)
    known = language.in_known_language(language.longest_codes(docs, trees))
    found = language.identify_language(docs, trees).where(known)
    return found.withColumn("lang", F.when(F.col("score") >= CERTAIN, F.col("lang_pred")).otherwise(F.col("lang"))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps the smallest id of every group that shares 80 % of its runs of five words.

    Repeated rows are kept once, and rows without id if nothing with an id is like them.
    """
    found = near_duplicates.near_duplicates(docs, shingle=5, percent=80)
    found = found.where("kept OR (doc_id IS NULL AND component_id IS NULL)")
    return found.dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold a benchmark passage go."""
    found = contamination.find_passages(docs, read_table(spark, tables, "benchmark"))
    return found.where("leaks IS NULL OR size(leaks) = 0").select(docs.columns)


def hide_personal_values(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Personal values become pseudonyms; `n_chars` follows the new text."""
    found = pseudonyms.pseudonymise(docs, pseudonym_key(spark))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Sequences of 4096 token ids, as pieces of documents."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), window=4096, with_ids=True)


STAGES = [
    ("language", keep_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("personal values", hide_personal_values),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table `documents`."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
