"""Stored summary tables: Parquet datasets partitioned by the batch's UTC date.

Writes use dynamic partition overwrite, so re-running a job for the same
batches replaces exactly the partitions it produced and leaves every other
partition as it was; a repeated write is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from trendwell.functions.timecols import utc_date
from trendwell.session import fresh_folder, work_root


def with_batch_date(df: DataFrame, ts: str = "batch_ts") -> DataFrame:
    """Add ``batch_date``, the UTC date of ``ts``."""
    return df.withColumn("batch_date", utc_date(F.col(ts)))


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str] | tuple[str, ...] = ("batch_date",)) -> None:
    """Write ``df`` under ``path``, replacing only the partitions present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def replace_partitions(rows: DataFrame, path: str, partition_cols: list[str], touched: list[Row]) -> None:
    """Write ``rows`` over their partitions; those of ``touched`` that get no rows stay as empty ones.

    ``rows`` must not depend on the files they replace: set them aside first.
    """
    write_partitioned(rows, path, partition_cols)
    for partition in set(touched) - set(rows.select(*partition_cols).distinct().collect()):
        folder = "/".join(f"{c}={partition[c]}" for c in partition_cols)
        write_table(rows.where(F.lit(False)).drop(*partition_cols), f"{path}/{folder}")


def read_if_stored(spark: SparkSession, path: str, table: str | None = None) -> DataFrame | None:
    """The stored table at ``path``, or None before its first write.

    ``path`` may be a pattern for some partition folders of ``table``; their names give columns, too.
    """
    reader = spark.read if table is None else spark.read.option("basePath", table)
    try:
        return reader.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def write_summary(df: DataFrame, path: str, ts: str = "batch_ts") -> None:
    """Write a per-batch summary partitioned by ``batch_date`` (added when missing)."""
    if "batch_date" not in df.columns:
        df = with_batch_date(df, ts)
    write_partitioned(df, path, ["batch_date"])


def write_table(df: DataFrame, path: str) -> None:
    """Replace a whole unpartitioned table."""
    df.write.mode("overwrite").parquet(path)


def set_aside(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the shared work folder and read back, so that it no longer depends on what it came from."""
    folder = fresh_folder(df.sparkSession, name)
    write_table(df, folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def replace_batches(spark: SparkSession, path: str, new_rows: DataFrame, keys: tuple[str, ...] = ("batch_ts",)) -> None:
    """Upsert whole batches into the stored table at ``path``, partitioned by ``batch_date``.

    Every batch (rows sharing ``keys``) present in ``new_rows`` replaces the
    stored rows of that batch; all other stored batches stay as they are.
    Only the dates holding new batches are rewritten.  The merged rows are
    checkpointed to the session's checkpoint folder first, since the job reads
    the partitions it overwrites.
    """
    work_root(spark)
    new_rows = new_rows if "batch_date" in new_rows.columns else with_batch_date(new_rows)
    stored = read_if_stored(spark, path)
    if stored is None:
        write_partitioned(new_rows, path, ["batch_date"])
        return
    dates = new_rows.select("batch_date").distinct()
    touched = stored.join(dates, "batch_date", "left_semi")
    kept = touched.join(new_rows.select(*keys).distinct(), list(keys), "left_anti")
    merged = new_rows.unionByName(kept.select(*new_rows.columns)).checkpoint()
    write_partitioned(merged, path, ["batch_date"])


def read_summary(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A stored table, with partition columns read from its folder names."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
