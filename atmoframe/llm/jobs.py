"""The text operators applied to a folder of Parquet tables; each job is a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atmoframe.llm import (
    audit, hilbert, hosts, lattice, mixing, near, overlap, packing, pages, ranking, search, secrets, token_files)
from atmoframe.workspace import join_path, new_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(folder, name + ".parquet"))


def vocabulary(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in a passage of the benchmark, and which items those are."""
    found = overlap.find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut into sequences of power-of-two length, at most 1,024 tokens."""
    packed = packing.pack(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 40 shards of equal counts along a curve through language, source and length."""
    dealt = hilbert.shard_documents(table(spark, folder, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "curve")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' token ids written as Arrow files of equal-length sequences, and read back from them."""
    files = token_files.write_files(table(spark, folder, "documents"), new_folder(spark, "token-files"),
                                    vocabulary("word_bpe_49k.json"))
    return token_files.read_documents(spark, files)


def host_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules over every text, and the verdict on each document that its text and its host give."""
    return hosts.judge(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host",
        "host_failure_rate")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to: texts with four fifths of their five-word runs in common."""
    return near.join_similar(table(spark, folder, "documents"))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every text under a word and piece model learnt from six sevenths of the documents."""
    return lattice.score_texts(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"),
                               "crc32(CAST(doc_id AS STRING)) % 7 = 2")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every text, by a ranking learnt from four fifths of the labels."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.coalesce(F.expr("crc32(CAST(doc_id AS STRING)) % 5 = 0"), F.lit(False))
    model = ranking.learn(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= ranking.CUT).cast("int"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """What looks like a credential in the documents, and whether the forest takes it for one; its text is hashed."""
    found = secrets.scan(table(spark, folder, "documents"), secrets.train(secrets.starter_findings(spark)))
    return found.select("doc_id", "start", F.length("candidate").alias("length"),
                        F.sha2("candidate", 256).alias("candidate_sha256"), "chance", "is_secret")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    return pages.extract(table(spark, folder, "pages"))


#: What makes a text fail each filter of the audit; repeats of earlier texts fail E.
AUDITED = {
    "A": "size(words) < 200",
    "B": "100 * size(array_distinct(words)) < 50 * size(words)",
    "C": "100 * regexp_count(text, '[A-Z]') > 3 * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
}


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters for short, repetitive, capital, symbol-laden and repeated texts remove in every order, by language."""
    found = audit.audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"), AUDITED, repeats="E")
    return found.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
                        "shapley", "filter")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item's terms best."""
    return search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes, with its sources at set weights."""
    return mixing.draw_mix(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("copies")).alias("taken"), "source", "copies")
