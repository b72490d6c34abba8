"""Daily inbound and outbound link counts kept current while stored links arrive as a stream.

Each link contributes one ``outbound_links_count`` row for its source label and
one ``inbound_links_count`` row for its target label on its crawl date. A
stateful streaming aggregation keeps the running count per (metric, domain,
date) in the checkpointed state store, with no watermark: a link that arrives
weeks after its crawl date still updates that date. Each micro-batch emits the
keys it changed with their *absolute* counts, and ``foreachBatch`` upserts them
into a metrics table partitioned by ``crawl_date``, rewriting only the touched
dates. Because the values are absolute, replaying a batch after a failure writes
the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkloom.operators.enrich import broadcast_checked
from linkloom.operators.maintenance import METRIC_KEY
from linkloom.operators.metrics import metric_events
from linkloom.sinks.files import LINKS_SCHEMA, path_exists

COUNT_COLUMNS = ["metric_name", "domain", "crawl_date", "metric_value"]
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session names another provider."""
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def running_counts(links: DataFrame) -> DataFrame:
    """Counts per (metric_name, domain, crawl_date); partial aggregation runs before the state update."""
    return metric_events(links).groupBy("metric_name", "domain", "crawl_date").agg(
        F.count(F.lit(1)).alias("metric_value")
    )


def _upsert_batch(spark: SparkSession, table: str):
    def run(updates: DataFrame, batch_id: int) -> None:
        changed = updates.select(*COUNT_COLUMNS)
        staged = f"{table}_staging/batch_id={batch_id}"
        changed.write.mode("overwrite").parquet(staged)
        fresh = spark.read.parquet(staged)
        dates = fresh.select("crawl_date").distinct()
        merged = fresh
        if path_exists(spark, table):
            current = spark.read.parquet(table).join(broadcast_checked(dates), "crawl_date", "left_semi")
            kept = current.join(fresh.select(*METRIC_KEY), METRIC_KEY, "left_anti").select(*COUNT_COLUMNS)
            merged = fresh.unionByName(kept)
        merged_path = f"{table}_staging/merged_batch_id={batch_id}"
        merged.write.mode("overwrite").parquet(merged_path)
        (
            spark.read.parquet(merged_path)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("crawl_date")
            .parquet(table)
        )

    return run


def keep_counts_current(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    schema: T.StructType = LINKS_SCHEMA,
) -> None:
    """Stream the Parquet link files under ``landing`` into the daily counts table, then stop.

    Uses the RocksDB state store unless the session names another provider.
    """
    use_rocksdb(spark)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    links = reader.parquet(landing)
    query = (
        running_counts(links)
        .writeStream.outputMode("update")
        .foreachBatch(_upsert_batch(spark, table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_counts(spark: SparkSession, table: str) -> DataFrame:
    """The daily counts table."""
    return spark.read.parquet(table).select(*COUNT_COLUMNS)
