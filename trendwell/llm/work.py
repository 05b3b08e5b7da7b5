"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwell.session import fresh_folder


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later steps then read the rows instead of computing them again, and a
    lost executor costs only its running tasks.
    """
    folder = fresh_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_table(spark, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark a staged table for broadcasting if it has at most ``max_rows`` rows; otherwise Spark plans the join."""
    return F.broadcast(df) if df.count() <= max_rows else df


def runs_by_length(batch: pa.RecordBatch, column: str, chars: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts have about ``chars`` characters together, to bound memory."""
    done = np.cumsum([len(x or "") for x in batch.column(column).to_pylist()]) // chars
    cuts = [0, *(np.flatnonzero(np.diff(done)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def list_column(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow column of arrays."""
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    flat = np.concatenate(rows) if rows else np.empty(0, dtype=np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat).cast(kind))
