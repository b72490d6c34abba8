"""From raw documents to a mixed, tokenised training corpus, in stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is written
and read again as the next stage's ``docs``; a lost executor then costs no more
than the stage it worked on. All but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm import bpe, mixing, near_dedup, queries, substring_dedup
from linkloom.session import run_folder
from linkloom.tables import read_table

#: Weights of the sources in order of their names, starting over when they run out.
SOURCE_WEIGHTS = (5, 2, 1)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less likely toxic than not."""
    return queries.toxicity_model(spark, sf_dir).score(docs, score="__score").where("__score < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Rows are told apart by a number of their own, since ids may repeat or be null. The
    numbers are written out with the rows, so that every later read finds the same ones.
    """
    folder = run_folder(spark, "numbered")
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    groups = near_dedup.near_duplicates(rows, key="__row").select("__row", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))["__row"]
    stays = groups.join(rows.select("__row", "doc_id"), "__row").groupBy("component_id").agg(first.alias("__row"))
    return rows.join(stays, "__row", "left_semi").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long passages that occur more than once."""
    left = substring_dedup.remove_repeats(docs)
    length = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", length).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; documents without words take no part."""
    copies = mixing.mix(docs, SOURCE_WEIGHTS).groupBy(F.col("doc_id").alias("__id")).agg(F.max("copies").alias("__copies")).where("__copies > 0")
    taken = docs.join(copies, docs["doc_id"].eqNullSafe(copies["__id"]))
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(*docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as token ids, packed as little-endian unsigned 32-bit integers."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    # The ids take the place of the texts, which need not travel back from Python.
    ids = bpe.encode_documents(docs.select("doc_id", "lang", "source", "text"), ranks, ids="text").withColumnRenamed("text", "ids")
    return ids.select("doc_id", "lang", "source", bpe.token_count(F.col("ids")).alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("source_mix", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a tables folder; every stage's output stays in a new run folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
