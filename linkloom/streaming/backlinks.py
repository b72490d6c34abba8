"""The first link of each pair of labels, reported once, while stored links arrive as a stream.

A streaming aggregation keeps each pair's first link in the checkpointed state store,
with the times of the first and the latest batch that held the pair. A batch returns the
pairs it met; those whose two times are equal are new. Batch times are part of the
checkpoint, so a batch that is run again finds the same pairs, and it replaces the folder
it wrote before. Links are aggregated before they are shuffled, so a pair with very many
links costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.sinks.files import LINKS_SCHEMA, path_exists
from linkloom.streaming.counts import use_rocksdb

PAIR = ["source_domain", "target_domain"]
COLUMNS = [f.name for f in LINKS_SCHEMA]


def first_links(links: DataFrame) -> DataFrame:
    """Per pair the link with the smallest id as ``link``, and the times of its first and latest batch."""
    row = F.struct("link_id", *[c for c in COLUMNS if c != "link_id"])
    timed = links.select(*PAIR, row.alias("link"), F.current_timestamp().alias("batch_time"))
    return timed.groupBy(*PAIR).agg(F.min("link").alias("link"), F.min("batch_time").alias("first_time"), F.max("batch_time").alias("last_time"))


def report_new_backlinks(spark: SparkSession, landing: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Append the first link of every new pair among the Parquet link files under ``landing`` to ``out``, then stop."""
    use_rocksdb(spark)
    reader = spark.readStream.schema(LINKS_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def append(met: DataFrame, batch_id: int) -> None:
        new = met.where("first_time = last_time").select("link.*").select(*COLUMNS)
        new.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    stream = first_links(reader.parquet(landing)).writeStream.outputMode("update").foreachBatch(append)
    stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def reported_backlinks(spark: SparkSession, out: str) -> DataFrame:
    """All links reported so far."""
    if not path_exists(spark, out):
        return spark.createDataFrame([], LINKS_SCHEMA)
    return spark.read.schema(LINKS_SCHEMA).parquet(out).select(*COLUMNS)
