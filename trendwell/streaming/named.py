"""Stored summaries under lasting names, for anyone's plain SQL.

Each name is a view of the newest run of every batch.  Publishing another consumer folder, for example
after all summaries were made anew, switches a name in a single step; until then it
shows the old folder alone.  Names last as long as the session's catalog: with a metastore, for every session.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwell.session import fresh_folder
from trendwell.sources.tables import table_path
from trendwell.sources.topic import Topic
from trendwell.streaming import ingest
from trendwell.streaming.ingest import IngestFolders

DATABASE = "trend_summaries"
#: View name, summary, name of its term column, and whether it holds totals.
TABLES = [("hashtag", "hashtag", "hashtag", True), ("keywords", "keyword", "keywords", True),
          ("users", "author", "screenname", False), ("keywordsspecific", "watch", "keyword", True)]


def name_runs(spark: SparkSession, name: str, folders: IngestFolders) -> None:
    """Let ``name`` (with its database) show all current runs of a consumer's summaries, with the columns as stored."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    if ingest.read_current(spark, folders) is None:
        source = f"SELECT {', '.join(f'CAST(NULL AS {kind}) AS {column}' for column, kind in ingest.STORED_TYPES.items())} WHERE false"
    else:
        source = f"SELECT * FROM parquet.`{folders.summaries}` WHERE {ingest.current_runs(spark, folders)}"
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {source}")


def publish(spark: SparkSession, trends: IngestFolders, people: IngestFolders, database: str = DATABASE) -> None:
    """Name the four summaries ``hashtag``, ``keywords``, ``users`` and ``keywordsspecific`` in ``database``.

    Call it once the folders hold a complete run, and again after files were merged.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, summary, term, has_total in TABLES:
        folders = trends if summary in ("hashtag", "keyword") else people
        columns = f"term AS {term}, batch_ts AS hora" + (", total" if has_total else "")
        if ingest.read_current(spark, folders) is None:
            spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT CAST(NULL AS string) AS {term}, CAST(NULL AS timestamp) AS hora"
                      + (", CAST(NULL AS bigint) AS total" if has_total else "") + " WHERE false")
            continue
        stored = f"parquet.`{folders.summaries}` WHERE summary = '{summary}' AND {ingest.current_runs(spark, folders)}"
        newest = f"SELECT batch_ts AS b, max(run) AS r FROM {stored} GROUP BY batch_ts"
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT {columns} FROM (SELECT * FROM {stored}) LEFT SEMI JOIN ({newest}) ON batch_ts = b AND run = r")


def summary_sql_tables(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Store and publish all summaries of the log in ``root``, store them anew, switch to the new run, and read them by name."""
    work, log = work_dir or fresh_folder(spark, "named"), table_path(root, "stream_messages")
    for run in ("first", "second"):
        trends, people = IngestFolders(f"{work}/{run}/trends"), IngestFolders(f"{work}/{run}/people")
        ingest.ingest_trend(spark, Topic("trends_in", path=log), trends)
        ingest.ingest_people(spark, Topic("people_in", path=log), people)
        publish(spark, trends, people)
    parts = []
    for name, _, term, has_total in TABLES:
        rows = spark.table(f"{DATABASE}.{name}").groupBy(F.lit(name).alias("table_name"), F.col(term).alias("term"), "hora")
        parts.append(rows.agg(F.count(F.lit(1)).alias("row_count"), (F.sum("total") if has_total else F.lit(None).cast("bigint")).alias("total")))
    return reduce(DataFrame.unionByName, parts)
