"""Ready-made queries that apply the operators of this package to a tables folder.

Each takes ``(spark, root)``, where ``root`` holds one Parquet dataset per table,
covers every row of its table and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm import bpe, captures, licences, mixing, near_dedup, neighbours, packing, ranking, substring_dedup, toxicity
from linkloom.session import run_folder
from linkloom.tables import read_table


def bpe_tokens(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """Encode every document and decode the ids again: token count and digests of ids and decoded bytes.

    ``rank_file`` defaults to the multilingual ranks in the folder that TOKENIZER_DIR names.
    A null text counts as empty.
    """
    ranks = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return bpe.encode_documents(documents, ranks, decoded="decoded").select(
        "doc_id",
        bpe.token_count(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_model(spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    """The model learned from labelled documents, without those held out for testing."""
    learned_from = read_table(spark, root, "labels").where(~held_out(F.col("doc_id")))
    sample = F.broadcast(toxicity.sample_ids(learned_from))  # at most TOXIC_TEXTS + CLEAN_TEXTS rows
    return toxicity.fit(read_table(spark, root, "documents").select("doc_id", "text").join(sample, "doc_id"))


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by checksum of the id, that training never sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity; ``held_out`` rows allow an honest test of the scores."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return toxicity_model(spark, root).score(documents).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def source_mix(spark: SparkSession, root: str, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Words taken from every document when sources are mixed to weights, at most three times each source."""
    documents = read_table(spark, root, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix(documents, weights)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The component of near-duplicates of every document, and which document of each stays."""
    return near_dedup.near_duplicates(read_table(spark, root, "documents").select("doc_id", "text"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words removed from every document because a passage of 35 words around them occurs again."""
    left = substring_dedup.remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"), spacing=False)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def page_captures(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page as a WARC record, read the archives back and list the captures in global order.

    Pages carry no capture time; a second per page id, within some 30 years, stands for it.
    """
    pages = read_table(spark, root, "pages").select(
        F.col("page_id").alias("id"), "url", F.timestamp_seconds(F.lit(1_767_225_600) + F.pmod("page_id", F.lit(10**9))).alias("captured"), F.col("html").alias("payload")
    )
    folder = run_folder(spark, "captures")
    captures.write_captures(pages, folder)
    history = captures.capture_history(captures.read_captures(spark, folder, payload=False))

    def page(record: str) -> Column:
        return F.regexp_extract(record, r"(-?\d+)>$", 1).try_cast("long")

    return history.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "url_key", "captured"
    )


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licences that every document names or quotes, and the licence sentences found in it."""
    return licences.add_licences(read_table(spark, root, "documents").select("doc_id", "text")).drop("text")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all."""
    return neighbours.nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranking.best_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def packed_sequences(spark: SparkSession, root: str, tokenizer_file: str | None = None, end: int = 2) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens.

    ``tokenizer_file`` defaults to the lower-case word vocabulary in the folder that
    TOKENIZER_DIR names; the id ``end`` follows each document. A null text counts as empty.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = packing.add_word_ids(read_table(spark, root, "documents").select("doc_id", "text"), file, end=end).drop("text")
    return packing.pack(documents).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset"
    )
