"""The operators applied to the tables of a folder, each to its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (byte_pairs, chat, decontamination, filter_audit, jaccard_join, languages, licences, main_text,
                        nearest, packed_ids, quality, repeats, resampling)
from tarmac.sources.tables import read_table


def _share(remainder_of: int) -> Column:
    """A number from 0 to ``remainder_of`` - 1 that depends on the doc_id only."""
    return F.crc32(F.col("doc_id").cast("string")) % remainder_of


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside passages of benchmark items, and the items found."""
    return decontamination.contamination(read_table(spark, folder, "documents"),
                                         read_table(spark, folder, "benchmark"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best inner products of every hundredth embedding with all others."""
    return nearest.top_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents declare."""
    return licences.find_notices(read_table(spark, folder, "documents"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations for training, read them back and summarise each."""
    return chat.digest_conversations(chat.format_turns(conversations))


def packed_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as packed token ids and check each as read back."""
    return packed_ids.checksums(packed_ids.write_packed(read_table(spark, folder, "documents")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs, held_out = read_table(spark, folder, "documents"), _share(4) == 2
    found = languages.identify_languages(docs.select("doc_id", "text"), languages.train(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learnt from four fifths of the labelled ones."""
    docs, held_out = read_table(spark, folder, "documents"), _share(5) == 0
    model = quality.train(docs, read_table(spark, folder, "labels").filter(~held_out))
    score = F.col("quality_score")
    return quality.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"),
        (score >= quality.ACCEPT).cast("int").alias("predicted"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode its ids again; digests of both."""
    found = byte_pairs.decode(byte_pairs.encode(read_table(spark, folder, "documents")))
    return found.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return jaccard_join.similar_documents(read_table(spark, folder, "documents"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts; the tenth drawn by it is ranked."""
    scored = resampling.score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return resampling.draw(scored).select("doc_id", "n_features", "weight", "score", "rank")


def text_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters, named A to E, remove per language in each order of applying them."""
    letters = dict(zip(filter_audit.TEXT_FILTERS, "ABCDE"))
    checked = filter_audit.check_texts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return filter_audit.audit_filters(checked.withColumnsRenamed(letters), list(letters.values())).withColumn(
        "filter_order", F.array_join("filter_order", ""))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that an earlier one holds."""
    return repeats.remove_repeats(read_table(spark, folder, "documents"), digest=True).withColumnRenamed(
        "kept", "kept_sha256")
