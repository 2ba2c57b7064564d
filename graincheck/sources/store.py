"""Where jobs write their tables, and how.

Jobs write under a *workspace*: a folder on storage that every executor can
reach. Unless a job is given one, the workspace is the shared folder the
cluster names in ``spark.checkpoint.dir``, or else lies in the warehouse, never in
a temporary folder.

Nothing is ever overwritten or deleted. A table is a ``CommitLog``: every write
goes to a fresh attempt folder, and only a row appended to the log's commit
table makes it visible. A job that dies halfway leaves an attempt nobody reads,
and the previous version stays current; a replayed batch is recognised by its
id and skipped. ``publish`` replaces a table's contents this way, ``stage`` writes a
version that can be tested before readers see it, and ``LatestTable`` appends new
versions and merges them on read.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException


def shared_root(spark: SparkSession) -> str:
    """The shared folder for jobs: ``spark.checkpoint.dir``, else one in the session's warehouse.

    Both are the same in every session of a job, so a restarted job finds its
    tables, checkpoints and stream state again.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_jobs"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root.rstrip('/')}/checkpoints")
    return root.rstrip("/")


def workspace(spark: SparkSession, data_dir: str, root: str | None = None) -> str:
    """A stable workspace folder for jobs over the extracts in ``data_dir``.

    The same inputs map to the same folder, so a rerun publishes a new version
    of the same tables; different inputs never share one.
    """
    if root is not None:
        return root.rstrip("/")
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/graincheck/{digest}"


COMMITS_SCHEMA = "batch string, attempt string, seq long, covers array<string>"
TOKEN_LENGTH = 24


def _token(batch: str) -> str:
    """A folder-safe name for a batch id: a prefix of its SHA-1 in hex."""
    return hashlib.sha1(batch.encode("utf-8")).hexdigest()[:TOKEN_LENGTH]


class CommitLog:
    """Batches of rows under ``location``, visible once committed.

    ``<location>/data/batch=<token>/attempt=<uuid>`` holds one write attempt,
    where the token is a hash of the batch id, so any id is a safe folder name;
    ``<location>/_commits`` is a Parquet table of ``(batch, attempt, seq, covers)``
    rows. The first committed attempt of a batch is the batch; later attempts
    of a committed batch are never made. ``covers`` names the batches whose rows
    a batch holds in merged form; readers leave those out.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def _commit_table(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMITS_SCHEMA).parquet(f"{self.location}/_commits")
        except AnalysisException:
            return None

    def commits(self) -> list[tuple[str, str, int]]:
        """Committed ``(batch, attempt, seq)`` in commit order, one per batch."""
        table = self._commit_table()
        if table is None:
            return []
        # The commit table holds one small row per committed batch.
        rows = sorted(table.collect(), key=lambda r: r["seq"])
        first: dict[str, tuple[str, str, int]] = {}
        for r in rows:
            first.setdefault(r["batch"], (r["batch"], r["attempt"], r["seq"]))
        return sorted(first.values(), key=lambda c: c[2])

    def live(self) -> list[str]:
        """Ids of the committed batches that no other batch covers."""
        table = self._commit_table()
        return [] if table is None else [r["batch"] for r in self._uncovered(table).select("batch").distinct().collect()]

    def covered(self) -> set[str]:
        """Everything that committed batches cover: other batches, and files taken in."""
        table = self._commit_table()
        return set() if table is None else {r[0] for r in table.select(F.explode("covers")).distinct().collect()}

    @staticmethod
    def _uncovered(commits: DataFrame) -> DataFrame:
        return commits.join(commits.select(F.explode("covers").alias("batch")), "batch", "left_anti")

    def append(self, batch: str, df: DataFrame, known_new: bool = False, covers: Sequence[str] = ()) -> str | None:
        """Write ``df`` as ``batch`` and commit it; return its attempt, or None when already committed.

        ``known_new`` skips the check for an earlier commit of ``batch``, for
        callers that just made the id up or have checked it themselves. ``df`` takes
        the place of the batches that ``covers`` names.
        """
        if not known_new and any(b == batch for b, _, _ in self.commits()):
            return None
        attempt = self.write(batch, df)
        self.commit(batch, attempt, covers)
        return attempt

    def write(self, batch: str, df: DataFrame) -> str:
        """Write ``df`` as an attempt at ``batch`` that no reader sees yet; return the attempt."""
        attempt = uuid.uuid4().hex
        df.write.mode("errorifexists").parquet(self.folder(batch, attempt))
        return attempt

    def commit(self, batch: str, attempt: str, covers: Sequence[str] = ()) -> None:
        """Make a written attempt visible, in place of the batches that ``covers`` names."""
        # One writer per log: the clock orders its commits.
        seq = time.time_ns()
        self.spark.createDataFrame([(batch, attempt, seq, list(covers))], COMMITS_SCHEMA).write.mode("append").parquet(
            f"{self.location}/_commits")

    def folder(self, batch: str, attempt: str) -> str:
        return f"{self.location}/data/batch={_token(batch)}/attempt={attempt}"

    def batch(self, batch: str, attempt: str, schema: StructType) -> DataFrame:
        """The rows of one committed batch."""
        return self.spark.read.schema(schema).parquet(self.folder(batch, attempt))

    def rows(self, schema: StructType) -> DataFrame:
        """Rows of every committed batch that no other covers, with their ``batch`` id; empty before the first."""
        full = StructType(list(schema.fields) + [StructField("batch", StringType()),
                                                  StructField("attempt", StringType())])
        table = self._commit_table()
        if table is None:
            return self.spark.createDataFrame([], schema).withColumn("batch", F.lit(None).cast("string"))
        data = self.spark.read.schema(full).option("basePath", f"{self.location}/data").parquet(
            f"{self.location}/data")
        first = self._uncovered(table).groupBy("batch").agg(F.min_by("attempt", "seq").alias("attempt"))
        # Folders carry the batch's token; the commit table carries its id.
        committed = first.select(F.substring(F.sha1(F.col("batch")), 1, TOKEN_LENGTH).alias("__token"),
                                 "attempt", "batch")
        return (
            data.withColumnRenamed("batch", "__token")
            .join(committed, ["__token", "attempt"], "inner")
            .select(*[f.name for f in schema.fields], "batch")
        )


@dataclass(frozen=True)
class StagedBuild:
    """A new version of a table, written but not yet seen by its readers.

    ``table`` reads it as written. ``publish`` makes it the current version; a build that is never
    published stays aside, and readers keep the version before it.
    """

    log: CommitLog
    batch: str
    attempt: str
    table: DataFrame

    @property
    def path(self) -> str:
        """The folder that holds the build's files."""
        return self.log.folder(self.batch, self.attempt)

    def publish(self, name: str | None = None) -> DataFrame:
        """Make the build current and return it; with ``name``, also readable as a table of that name."""
        self.log.commit(self.batch, self.attempt)
        if name is not None:
            name_table(self.log.spark, name, self.path)
        return self.table


def stage(df: DataFrame, location: str) -> StagedBuild:
    """Write ``df`` as the next version of the table at ``location`` without publishing it."""
    log = CommitLog(df.sparkSession, location)
    batch = f"publish-{uuid.uuid4().hex}"
    attempt = log.write(batch, df)
    return StagedBuild(log, batch, attempt, log.batch(batch, attempt, df.schema))


def name_table(spark: SparkSession, name: str, path: str) -> None:
    """Let ``spark.table(name)`` and SQL read the Parquet files at ``path``.

    The name is a view in the session's catalog, so every session that shares the catalog finds it.
    Naming another version replaces the view in one step. A temporary view of that name is dropped,
    since it would hide the new one.
    """
    spark.catalog.dropTempView(name)
    quoted = path.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{quoted}`")


def publish(df: DataFrame, location: str, name: str | None = None) -> DataFrame:
    """Replace the table at ``location`` with ``df`` and return it as written.

    The new contents become a new committed version; earlier versions stay on
    storage, untouched, and a failed write leaves the previous version current.
    ``name`` makes the new version readable under that name (see ``name_table``).
    """
    return stage(df, location).publish(name)


def read_published(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """The current version of a table written with ``publish``."""
    log = CommitLog(spark, location)
    commits = log.commits()
    if not commits:
        return spark.createDataFrame([], schema)
    batch, attempt, _ = commits[-1]
    return log.batch(batch, attempt, schema)


class LatestTable:
    """A current-state table keyed on ``keys``, merged on read.

    ``merge`` appends a batch as it comes, so a merge costs the size of the
    batch, not of the table; a batch id already committed is skipped.
    ``current`` keeps, per key (NULL a key of its own), the first row in
    ``order`` (a column name sorted newest first, or ``Column`` sort orders)
    among the compacted base and the batches it does not cover. An
    older version therefore never replaces a newer one, and the result does
    not depend on how rows were split into batches or their order. Every
    ``compact_every`` merges the current state is written as the new base,
    which keeps reads proportional to the table plus the batches since. A base
    names the batches it covers, so one committed meanwhile is still read.
    """

    COMPACTED = "compacted-"

    def __init__(self, spark: SparkSession, location: str, schema: StructType, keys: list[str],
                 order, compact_every: int | None = 32):
        self.spark = spark
        self.log = CommitLog(spark, location)
        self.schema = schema
        self.keys = list(keys)
        self.order = [F.col(order).desc_nulls_last()] if isinstance(order, str) else list(order)
        self.compact_every = compact_every

    def merge(self, batch_id: str, rows: DataFrame, covers: Sequence[str] = ()) -> bool:
        """Append ``rows`` as batch ``batch_id``; False when it was already merged.

        ``covers`` may name what the batch takes in, such as its files (``graincheck.sources.files``).
        """
        if batch_id.startswith(self.COMPACTED):
            raise ValueError(f"batch ids starting with {self.COMPACTED!r} are reserved")
        commits = self.log.commits()
        if any(b == batch_id for b, _, _ in commits):
            return False
        self.log.append(batch_id, rows.select(*[f.name for f in self.schema.fields]), known_new=True, covers=covers)
        if self.compact_every and len(commits) + 1 >= self.compact_every:
            if sum(not b.startswith(self.COMPACTED) for b in self.log.live()) >= self.compact_every:
                self.compact()
        return True

    def current(self) -> DataFrame:
        """One row per key: the first in ``order`` among the rows merged so far."""
        from graincheck.operators.repair import keep_first

        rows = self.log.rows(self.schema).drop("batch")
        return keep_first(rows, self.keys, self.order)

    def compact(self) -> DataFrame:
        """Write the current state as the new base and return it."""
        batch = f"{self.COMPACTED}{uuid.uuid4().hex}"
        # Listed before the rows are read: the base may hold more than it covers, never less.
        covered = self.log.live()
        attempt = self.log.append(batch, self.current(), known_new=True, covers=covered)
        return self.log.batch(batch, attempt, self.schema)


class TallyTable(LatestTable):
    """A table of running totals: one row per ``keys``, kept by adding up signed changes.

    A batch holds changes: ``sums`` are added and may be negative, ``maxes`` only rise. A key whose first
    sum is zero is gone. Like any ``LatestTable`` it is merged on read and compacts itself.
    """

    def __init__(self, spark: SparkSession, location: str, schema: StructType, keys: list[str],
                 sums: list[str], maxes: list[str], compact_every: int | None = 32):
        super().__init__(spark, location, schema, keys, keys[0], compact_every)
        self.sums, self.maxes = list(sums), list(maxes)

    def current(self) -> DataFrame:
        """One row per key that is there: its sums and maxima over all changes merged so far."""
        totals = self.log.rows(self.schema).groupBy(*self.keys).agg(
            *(F.sum(c).alias(c) for c in self.sums), *(F.max(c).alias(c) for c in self.maxes))
        return totals.where(F.col(self.sums[0]) != 0)
