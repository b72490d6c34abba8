"""Incremental ingestion of landed WAT files with Structured Streaming.

New files in the landing folder are picked up by a file stream and processed
exactly once: progress lives in the query's checkpoint, each micro-batch writes
its links and per-file metrics into a folder named by its batch id (overwritten
on a replay, so a restart never duplicates rows), and ``availableNow`` processes
what has landed, then stops. Only files named in the WAT listing are taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions import urls
from linkloom.operators import enrich, extract, metrics
from linkloom.operators.labels import SuffixRules
from linkloom.sources import manifest as listing
from linkloom.sources.wat import number_lines

LINK_COLUMNS = [
    "file",
    "line_no",
    "link_pos",
    "source_url",
    "target_url",
    "source_domain",
    "target_domain",
    "is_homepage",
    "subsection",
]


def _process_batch(spark: SparkSession, listed: DataFrame, suffix: SuffixRules, out: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        raw = batch.select(
            F.col("_path").alias("file"),
            F.col("_block"),
            F.monotonically_increasing_id().alias("_id"),
            F.col("value").alias("line"),
        )
        lines = number_lines(raw)
        named = lines.withColumn("file_name", urls.file_name(F.col("file"))).join(enrich.broadcast_checked(listed), "file_name")
        matched = named.filter(F.col("file").endswith(F.concat(F.lit("/"), F.col("path"))) | (F.col("file") == F.col("path")))
        wat_lines = matched.select(F.col("path").alias("file"), "line_no", "line")
        links = extract.link_features(extract.wat_external_links(wat_lines, suffix), "lenient").select(*LINK_COLUMNS)
        links.write.mode("overwrite").parquet(f"{out}/links/batch_id={batch_id}")
        written = spark.read.parquet(f"{out}/links/batch_id={batch_id}")
        files = wat_lines.select("file").distinct()
        per_file = files.join(metrics.crawl_metrics_by(enrich.conform_links(written), "file"), "file", "left")
        per_file.withColumn("links", F.coalesce(F.col("links"), F.lit(0))).write.mode("overwrite").parquet(
            f"{out}/file_metrics/batch_id={batch_id}"
        )

    return run


def ingest_available(
    spark: SparkSession,
    landing: str,
    manifest: DataFrame,
    suffix: SuffixRules,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every WAT file that has landed under ``landing`` and is not yet in the checkpoint, then stop."""
    listed = (
        listing.listed_paths(manifest, listing.WAT_LISTING)
        .select("path", urls.file_name(F.col("path")).alias("file_name"))
        .distinct()
    )
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.load(landing).select(
        "value", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block")
    )
    query = (
        stream.writeStream.foreachBatch(_process_batch(spark, listed, suffix, out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingested_links(spark: SparkSession, out: str) -> DataFrame:
    """All links appended so far by ``ingest_available``."""
    return spark.read.parquet(f"{out}/links").select(*LINK_COLUMNS)


def ingested_file_metrics(spark: SparkSession, out: str) -> DataFrame:
    """Per-file metrics rows appended so far."""
    return spark.read.parquet(f"{out}/file_metrics")
