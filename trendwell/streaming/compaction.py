"""Merge the small files that ingest leaves in the stored summaries.

Every micro-batch appends a run of its own to the days it touches.  Once a day is over, its newest rows
are written again as a single run that sorts after those it merges and before later ones.
Readers take each batch's newest run, so a merge takes effect day by day as its file appears,
and a stop at any moment loses or doubles nothing; a later micro-batch still replaces the batches
it touches.  A list of merged days then spares readers the files of merged runs.  These stay in
place until the owner of the storage removes them (``replaced_files``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwell.session import fresh_folder
from trendwell.sources.stored import read_if_stored, set_aside, write_partitioned
from trendwell.sources.tables import read_messages
from trendwell.sources.topic import Topic
from trendwell.streaming import ingest
from trendwell.streaming.ingest import PARTITIONS, ROW_COLUMNS, IngestFolders

MERGED = "-merged"
REPORT_SCHEMA = "summary string, batch_date date, batches bigint, row_count bigint, occurrences bigint, files_before bigint, files_after bigint"


def _files(rows: DataFrame, name: str) -> DataFrame:
    """Data files of each summary and day that a reader opens."""
    return rows.groupBy("summary", "batch_date").agg(F.countDistinct("_metadata.file_path").alias(name))


def _merge(spark: SparkSession, folders: IngestFolders, files: DataFrame) -> None:
    """Write the days of ``files`` that have more than one file again as one."""
    stored = ingest.read_current(spark, folders)
    days = files.where("files_before > 1").select("summary", "batch_date")
    if stored is None or days.isEmpty():
        return
    stored = stored.join(F.broadcast(days), ["summary", "batch_date"], "left_semi")
    newest = stored.groupBy("summary", "batch_date").agg(F.concat(F.max("run"), F.lit(MERGED)).alias("run"))
    rows = ingest.newest_runs(stored).select(*ROW_COLUMNS, "batch_date").join(newest, ["summary", "batch_date"])
    # one file for each summary and day: caps bound the rows of a batch, and so of a day
    write_partitioned(rows.repartition("summary", "batch_date").sortWithinPartitions("summary", "batch_date", "batch_ts"), folders.summaries, PARTITIONS)
    done = read_if_stored(spark, folders.summaries)
    if done is not None:
        merged = done.where(F.col("run").endswith(MERGED)).select(*PARTITIONS).distinct()
        set_aside(merged, "merged").coalesce(1).write.mode("append").parquet(folders.merges)


def compact(spark: SparkSession, consumers: list[IngestFolders]) -> DataFrame:
    """Merge all closed days of the consumers' summaries; no stored row changes.

    A day is closed once any of the summaries holds a later one.  Returns one row for each summary and closed day:
    ``batches``, ``row_count``, ``occurrences`` (the summed totals; null for author samples) and the data
    files to read before and after.
    """
    stored = {f: t for f in consumers if (t := ingest.read_current(spark, f)) is not None}
    if not stored:
        return spark.createDataFrame([], REPORT_SCHEMA)
    last = max(t.agg(F.max("batch_date")).first()[0] for t in stored.values())
    reports = []
    for folders, table in stored.items():
        before = set_aside(_files(table.where(F.col("batch_date") < last), "files_before"), "files-before")
        _merge(spark, folders, before)
        current = ingest.read_current(spark, folders).where(F.col("batch_date") < last)
        rows = ingest.newest_runs(current).groupBy("summary", "batch_date").agg(
            F.countDistinct("batch_ts").alias("batches"), F.count(F.lit(1)).alias("row_count"), F.sum("total").alias("occurrences")
        )
        reports.append(rows.join(before, ["summary", "batch_date"]).join(_files(current, "files_after"), ["summary", "batch_date"]))
    return reduce(DataFrame.unionByName, reports)


def replaced_files(spark: SparkSession, folders: IngestFolders) -> DataFrame:
    """``path`` of every summary file that merged runs have replaced; no reader needs them."""
    stored = read_if_stored(spark, folders.summaries)
    if stored is None:
        return spark.createDataFrame([], "path string")
    return stored.where(f"NOT ({ingest.current_runs(spark, folders)})").select(F.col("_metadata.file_path").alias("path")).distinct()


def compact_summary_tables(spark: SparkSession, root: str, appends: int = 3, work_dir: str | None = None) -> DataFrame:
    """Ingest both topics of the log in ``root`` in several appends, then merge the files of all closed days."""
    work = work_dir or fresh_folder(spark, "compaction")
    log = read_messages(spark, root)
    arrived = F.unix_micros("arrival_ts")
    shares = [i / appends for i in range(1, appends)]
    edges = log.agg(F.percentile_approx(arrived, shares)).first()[0] if shares else None
    part = sum((F.coalesce(arrived > edge, F.lit(False)).cast("int") for edge in edges or []), F.lit(0))
    trends, people = IngestFolders(f"{work}/trends"), IngestFolders(f"{work}/people")
    for i in range(appends):
        # every task lands a file of its own, and both consumers take what is new
        log.where(part == i).write.mode("append").parquet(f"{work}/log")
        ingest.ingest_trend(spark, Topic("trends_in", path=f"{work}/log"), trends)
        ingest.ingest_people(spark, Topic("people_in", path=f"{work}/log"), people)
    return compact(spark, [trends, people])
