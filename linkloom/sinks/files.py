"""Parquet link layouts, staged table replacement and the metrics log and snapshot.

Layouts:

* ``write_links_parquet``: one unpartitioned folder, replaced on each write;
* ``append_links_partitioned``: appended, partitioned by any columns (target label by default);
* ``write_links_bucketed``: partitioned by a stable 100-way hash of the source label;
* ``write_links_monthly``: partitioned by crawl month ``yyyy_MM``, sorted by both labels.

Partitioned writes use Spark's ``rebalance`` hint on the partition columns: with
adaptive execution, a partition value holding a third of all links is split into
tasks of the advisory partition size instead of going to one writer, and small
values are merged, so each directory receives few, well-sized files.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkloom.functions import urls
from linkloom.operators.metrics import RANKING
from linkloom.session import shared_root
from linkloom.sinks import folders

LINKS_SCHEMA = T.StructType(
    [
        T.StructField("link_id", T.LongType()),
        T.StructField("source_domain", T.StringType()),
        T.StructField("target_domain", T.StringType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("target_url", T.StringType()),
        T.StructField("crawl_date", T.DateType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("total_unique_domains", T.LongType()),
        T.StructField("homepage_ratio", T.DoubleType()),
        T.StructField("avg_subsections_per_domain", T.DoubleType()),
        T.StructField("top_domains", RANKING),
        T.StructField("top_categories", RANKING),
        T.StructField("geographic_distribution", RANKING),
        T.StructField("ad_based_ratio", T.DoubleType()),
    ]
)
RANKING_COLUMNS = ["top_domains", "top_categories", "geographic_distribution"]

def _balanced(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows grouped by ``cols`` for a partitioned write, hot values split by adaptive execution."""
    return df.hint("rebalance", *cols)


def write_links_parquet(links: DataFrame, path: str) -> None:
    """Replace the folder's content with ``links``."""
    links.write.mode("overwrite").parquet(path)


def append_links_partitioned(links: DataFrame, path: str, partition_cols: list[str] | None = None) -> None:
    """Append ``links`` to a dataset partitioned by ``partition_cols`` (default ``[target_domain]``).

    On a local or mounted file system the tasks make the folders themselves, see ``linkloom.sinks.folders``.
    """
    cols = partition_cols or ["target_domain"]
    rows = _balanced(links, cols)
    spark = links.sparkSession
    hpath, fs = _hadoop_path(spark, path)
    if fs.getUri().getScheme() != "file":
        rows.write.mode("append").partitionBy(*cols).parquet(path)
        return
    local = fs.makeQualified(hpath).toUri().getPath()
    staging = f"{local}/_temporary-{uuid.uuid4().hex[:12]}"
    fs.mkdirs(_hadoop_path(spark, staging)[0])
    try:
        files, listed = stage(folders.write_staged(rows, staging, cols), spark, "append")
        folders.publish(files, staging, local)
        _remove(spark, listed)
    finally:
        _remove(spark, f"file:{staging}")


@contextmanager
def _few_listing_tasks(spark: SparkSession):
    """List folders in a few tasks for each core, as starting one takes far longer than listing a folder."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def read_links(spark: SparkSession, path: str, schema: T.StructType = LINKS_SCHEMA, partition_cols: tuple[str, ...] = ("target_domain",)) -> DataFrame:
    """Read a link dataset back with its declared schema.

    The declared schema keeps partition values as strings: a label such as ``007``
    stays text instead of being inferred as a number. Folder names cannot tell an empty
    string from NULL; link labels are never NULL, so it comes back as an empty string.
    """
    labels = {c: F.coalesce(F.col(c), F.lit("")) for c in partition_cols if isinstance(schema[c].dataType, T.StringType)}
    with _few_listing_tasks(spark):
        stored = spark.read.schema(schema).option("parquet.page.verify-checksum.enabled", "true").parquet(path)
    return stored.withColumns(labels)


def write_links_bucketed(links: DataFrame, path: str, buckets: int = 100) -> None:
    """Four-column links partitioned by ``domain_bucket`` of the source label; empty input writes nothing."""
    out = links.select(
        "source_url",
        "target_url",
        "source_domain",
        "target_domain",
        urls.domain_bucket(F.col("source_domain"), buckets).alias("domain_bucket"),
    )
    if out.isEmpty():
        return
    _balanced(out, ["domain_bucket"]).write.mode("append").partitionBy("domain_bucket").parquet(path)


def monthly_links(links: DataFrame) -> DataFrame:
    """Dated links with ``month`` = crawl month formatted ``yyyy_MM``."""
    return links.select(
        F.date_format(F.col("crawl_date"), "yyyy_MM").alias("month"),
        "source_domain",
        "target_domain",
        "source_url",
        "target_url",
        "crawl_date",
    )


def write_links_monthly(links: DataFrame, path: str) -> None:
    """Dated links partitioned by month (any month), rows sorted by source then target label in each file."""
    m = monthly_links(links)
    (
        _balanced(m, ["month"])
        .sortWithinPartitions("month", "source_domain", "target_domain")
        .write.mode("append")
        .partitionBy("month")
        .parquet(path)
    )


def stage(df: DataFrame, spark: SparkSession, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` to a new folder under the shared root and return it read back, with the folder."""
    folder = f"{shared_root(spark)}/linkloom-staging/{name}-{uuid.uuid4().hex[:12]}"
    df.write.mode("overwrite").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder), folder


def replace_table(df: DataFrame, spark: SparkSession, path: str, partition_cols: list[str] | None = None) -> None:
    """Replace the table at ``path`` with ``df`` only after ``df`` is complete.

    ``df`` is first written to a staging folder; the target is then overwritten
    from that copy, so a failure while computing leaves the old table intact and
    ``df`` may safely be derived from the table it replaces. With
    ``partition_cols`` only the partitions present in ``df`` are replaced, whatever
    the session's overwrite mode is.
    """
    staged, folder = stage(df, spark, "replace")
    writer = staged.write.mode("overwrite")
    if partition_cols:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols)
    writer.parquet(path)
    _remove(spark, folder)


def _hadoop_path(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` exists on its file system."""
    hpath, fs = _hadoop_path(spark, folder)
    return bool(fs.exists(hpath))


def _remove(spark: SparkSession, folder: str) -> None:
    """Delete a staging folder this module created in the same run."""
    hpath, fs = _hadoop_path(spark, folder)
    fs.delete(hpath, True)


def metrics_json(doc: DataFrame) -> DataFrame:
    """The document row as one JSON object, NULL fields written as ``null``."""
    return doc.select(
        F.to_json(F.struct(*[F.col(c) for c in doc.columns]), {"ignoreNullFields": "false"}).alias("metric_value")
    )


def append_metrics_log(doc: DataFrame, path: str, metric_name: str = "crawl_metrics", created_at=None) -> DataFrame:
    """Append one log row ``metric_name, metric_value (JSON), created_at`` and return it."""
    ts = F.current_timestamp() if created_at is None else F.lit(created_at).cast("timestamp")
    row = metrics_json(doc).select(
        F.lit(metric_name).alias("metric_name"), "metric_value", ts.alias("created_at")
    )
    row.write.mode("append").parquet(path)
    return row


def snapshot_row(doc: DataFrame) -> DataFrame:
    """The document with every empty ranking replaced by NULL."""
    return doc.select(
        *[
            F.when(F.size(F.col(c)) > 0, F.col(c)).alias(c) if c in RANKING_COLUMNS else F.col(c)
            for c in doc.columns
        ]
    )


def save_metrics_snapshot(doc: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write the one-row snapshot; any format other than ``parquet`` means CSV with rankings as JSON text."""
    row = snapshot_row(doc).coalesce(1)
    if fmt == "parquet":
        row.write.mode("overwrite").parquet(path)
        return
    as_text = row.select(
        *[F.to_json(F.col(c)).alias(c) if c in RANKING_COLUMNS else F.col(c) for c in row.columns]
    )
    as_text.write.mode("overwrite").option("header", "true").csv(path)


def read_metrics_snapshot(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a snapshot back into the document row; rankings are parsed back from JSON in the CSV form."""
    if fmt == "parquet":
        return spark.read.schema(METRICS_SCHEMA).parquet(path)
    text_schema = T.StructType(
        [T.StructField(f.name, T.StringType() if f.name in RANKING_COLUMNS else f.dataType) for f in METRICS_SCHEMA]
    )
    raw = spark.read.schema(text_schema).option("header", "true").csv(path)
    return raw.select(
        *[F.from_json(F.col(c), RANKING).alias(c) if c in RANKING_COLUMNS else F.col(c) for c in raw.columns]
    )
