"""Restartable streaming sinks built from micro-batches.

A stateful streaming query in update mode emits, per micro-batch, the rows
whose state changed. ``write_batch`` commits each micro-batch's rows to a
``CommitLog`` under its batch id: a batch replayed after a failure is already
committed and is skipped, and a write that died before its commit is never
read. The query's checkpoint guarantees every input file is processed once.
``read_changes`` reads all committed batches back, and a job's current view is
an aggregate over them. Running values that only grow go through
``merge_latest_batch`` instead, into a self-compacting ``LatestTable``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from graincheck.sources.files import file_versions, refuse_changed
from graincheck.sources.store import CommitLog, LatestTable


def stream_source_path(data_dir: str, name: str) -> str:
    """Path a file stream reads for one extract under ``data_dir``.

    A file stream source lists a folder. The bracket glob matches exactly
    ``<name>.parquet``, so the same path works whether the extract is a folder
    of arriving files or a single file.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


#: Files a micro-batch takes at most, so that a long backlog is worked off in steps.
FILES_PER_BATCH = 1000


def read_files(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    """An extract as a stream of files, ``FILES_PER_BATCH`` at a time."""
    files = spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH)
    return files.parquet(stream_source_path(data_dir, name))


def write_batch(batch: DataFrame, location: str, batch_id: int) -> None:
    """Commit one micro-batch's rows under ``location``; a replayed batch is skipped."""
    CommitLog(batch.sparkSession, location).append(str(batch_id), batch)


def read_changes(spark: SparkSession, location: str, schema: str | StructType) -> DataFrame:
    """All committed micro-batch rows with their ``batch_id``; empty before the first."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    rows = CommitLog(spark, location).rows(schema)
    return rows.withColumn("batch_id", F.col("batch").cast("long")).drop("batch")


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started here keep their state in RocksDB, off the JVM heap, unless the session names a store.

    Exact de-duplication keeps one state entry per id seen, which outgrows an
    executor's heap on large streams. A stream records its store in its
    checkpoint, so a restart keeps the store it started with. The session's settings are left as they were.
    """
    unset = spark.conf.get(STATE_STORE, None) is None
    if unset:
        spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        if unset:
            spark.conf.unset(STATE_STORE)


def merge_latest_batch(batch: DataFrame, location: str, batch_id: int, keys: list[str], order) -> None:
    """Merge one micro-batch of running values into a ``LatestTable`` keyed on ``keys``.

    Fits update-mode output whose values only grow (running counts, the
    newest version so far): the current view keeps the latest value per key,
    and the table compacts itself, so reading it stays bounded however long
    the stream runs. A replayed batch is skipped.
    """
    LatestTable(batch.sparkSession, location, batch.schema, keys, order).merge(str(batch_id), batch)


def read_latest(spark: SparkSession, location: str, schema: str | StructType, keys: list[str], order) -> DataFrame:
    """The current view of a table written with ``merge_latest_batch``."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return LatestTable(spark, location, schema, keys, order).current()


def run_available(writer: DataStreamWriter, checkpoint: str, extract: str) -> None:
    """Process everything available now, then stop; rerunning resumes from ``checkpoint``.

    ``extract`` is the file or folder that the stream reads. A file stream never reads a name twice, so a file
    that was changed after it was read would be missed without a word; this raises an error instead.
    """
    spark = SparkSession.active()
    log = CommitLog(spark, f"{checkpoint}_files")
    known, present = log.covered(), file_versions(spark, extract)
    refuse_changed(present, known)
    with rocksdb_state(spark):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    new = sorted(present.keys() - known)
    if new:
        # The log holds no rows, only the names of the files read.
        log.append(f"files-{uuid.uuid4().hex}", spark.createDataFrame([], "path string"), known_new=True, covers=new)
