"""Scans over stored page snapshots.

A snapshot is one fetch of one URL: ``snapshot_id, url, fetched_at, ingested_at,
http_status, content_type, html``.  These operators pick the fetches worth
parsing and profile the ones that failed.  None of them touches the HTML text
beyond a null check, so Parquet prunes the ``html`` column wherever it is not
selected and the status filter is pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.prefix import running_max_before


def read_saved_pages(spark: SparkSession, folder: str) -> DataFrame:
    """A folder of HTML files as pages, one per file: ``snapshot_id`` (the number
    that the file is named by, else NULL), ``url`` (the file's address) and ``html``.

    A page is the file's bytes read as UTF-8: line breaks, a byte-order mark and
    outer white space stay. Spark's file scan leaves out files without a byte, though it
    lists them. So the listed files that give no row are pages with an empty text.
    They are looked for only if more files are listed than scanned."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.html").load(folder)
    pages = files.select(F.col("path").alias("url"), F.col("content").cast("string").alias("html"))
    listed = files._jdf.inputFiles()
    if len(listed) > _scanned_files(files):
        pages = pages.unionByName(_empty_pages(files, listed))
    return pages.select(F.regexp_extract("url", r"(?:^|/)([0-9]+)\.html$", 1).try_cast("bigint").alias("snapshot_id"), "url", "html")


def _scanned_files(files: DataFrame) -> int:
    """How many files a scan of ``files`` opens, by the listing that it already holds."""
    no_filter = files.sparkSession._jvm.PythonUtils.toSeq([])
    folders = files._jdf.queryExecution().analyzed().relation().location().listFiles(no_filter, no_filter)
    return sum(folders.apply(i).files().size() for i in range(folders.size()))


def _empty_pages(files: DataFrame, listed) -> DataFrame:
    """``url`` and an empty ``html`` for each of the ``listed`` files that gives no row."""
    spark, jvm = files.sparkSession, files.sparkSession._jvm
    listed = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(listed)
    names = DataFrame(spark._jsparkSession.createDataset(listed, jvm.org.apache.spark.sql.Encoders.STRING()).toDF(), spark)
    # listed names are URL-encoded, but with a plain "+", and those on a local disk begin with "file:///"
    name = F.url_decode(F.replace(F.regexp_replace("value", "^file:/+", "file:/"), F.lit("+"), F.lit("%2B")))
    empty = names.select(name.alias("url")).join(files.select(F.col("path").alias("url")), "url", "left_anti")
    return empty.withColumn("html", F.lit(""))


def usable(snapshots: DataFrame) -> DataFrame:
    """Snapshots fetched with status 200 that carry a body."""
    return snapshots.where((F.col("http_status") == 200) & F.col("html").isNotNull())


def scan_pages(snapshots: DataFrame) -> DataFrame:
    """Parsable snapshots with the columns later steps need; copies stay separate."""
    return usable(snapshots).select("snapshot_id", "url", "fetched_at", "html")


def newest_first_key(*extra) -> F.Column:
    """Ordering struct: the greatest value is the newest snapshot."""
    return F.struct(F.col("fetched_at"), F.col("snapshot_id"), *extra)


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per URL: its newest usable snapshot (by fetched_at, then snapshot_id).

    A plain grouped ``max`` of a struct: partial aggregation keeps one row per
    URL and task before the shuffle, so a URL fetched very often costs no more
    than one fetched once.
    """
    newest = F.max(newest_first_key())
    return (
        usable(snapshots)
        .groupBy("url")
        .agg(newest.alias("k"), F.count(F.lit(1)).alias("n_snapshots"))
        .select("url", F.col("k.snapshot_id").alias("snapshot_id"), F.col("k.fetched_at").alias("fetched_at"), "n_snapshots")
    )


def fetch_failures(snapshots: DataFrame) -> DataFrame:
    """Per URL with a failed fetch: counts and the look of the last failure."""
    failed = ~((F.col("http_status") == 200) & F.col("html").isNotNull())
    failed = F.coalesce(failed, F.lit(True))
    last = F.max_by(F.col("http_status"), F.when(failed, newest_first_key()))
    return (
        snapshots.groupBy("url")
        .agg(
            F.count_if(failed).alias("n_failures"),
            F.count(F.lit(1)).alias("n_fetches"),
            F.max(F.when(failed, F.col("fetched_at"))).alias("last_failure_at"),
            last.alias("last_status"),
        )
        .where(F.col("n_failures") > 0)
    )


def late_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots ingested after a newer snapshot of the same URL had arrived.

    ``newest_before`` is the greatest ``fetched_at`` among snapshots of the URL
    ingested strictly earlier; the snapshot is late when that exceeds its own.
    The running maximum runs over a global sort by URL and ingestion time (see
    :func:`tablewright.operators.prefix.running_max_before`), so a URL fetched
    very often is spread over many tasks.
    """
    s = snapshots.select("snapshot_id", "url", "fetched_at", "ingested_at")
    return (
        running_max_before(s, "url", "ingested_at", "fetched_at", "newest_before")
        .where(F.col("newest_before") > F.col("fetched_at"))
        .select("snapshot_id", "url", "fetched_at", "ingested_at", "newest_before")
    )
