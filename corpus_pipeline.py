"""From raw documents to token ids of a clean training corpus.

Each stage gets the documents that the one before it kept. ``run`` writes every stage's result to the
session's shared folder and reads it back, so a lost executor repeats part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import byte_pairs, decontamination, jaccard_join, languages, quality
from tarmac.llm.storage import keep
from tarmac.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is below the accepted one."""
    model = quality.train(docs, read_table(spark, sf_dir, "labels"))
    return (quality.score_quality(docs, model).filter(F.col("quality_score") >= quality.ACCEPT)
            .select(docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in none of the languages that the corpus labels."""
    return languages.identify_languages(docs, languages.train(docs)).filter("lang_known").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the first by doc_id (none last), then by text hash.

    Of rows that repeat both doc_id and text one stays, but all without a doc_id whose text has no words.
    """
    key = ["unnamed", "id", "text_key"]  # a missing doc_id equals another
    named = {"unnamed": F.col("doc_id").isNull(), "id": F.coalesce(F.col("doc_id").cast("long"), F.lit(0))}
    found = keep(jaccard_join.grouped_documents(docs), "groups").withColumns(named)
    others = found.filter("NOT is_first").select(key).distinct()
    repeated = (found.filter("is_first AND (doc_id IS NOT NULL OR n_shingles > 0)")
                .groupBy(key).count().filter("count > 1").select(key))
    first = docs.withColumns(named | {"text_key": F.xxhash64("text")}).join(others, key, "left_anti")
    return (first.join(repeated, key, "left_anti")
            .unionByName(first.join(repeated, key, "left_semi").dropDuplicates(key)).select(docs.columns))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontamination.find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return found.filter(F.size("items") == 0).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    return byte_pairs.encode(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
