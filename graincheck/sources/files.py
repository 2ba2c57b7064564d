"""Which files of an extract a job has already taken in.

File streams remember files by name and never look at one again. Desks also export a whole extract anew
under its old name, so these helpers tell files apart by path, size and modification time.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def _digest(text: str) -> str:
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:20]


def file_versions(spark: SparkSession, path: str) -> dict[str, str]:
    """Files at ``path`` (a file or a folder) by an id: ``file-``, a hash of the path, and one of size and time.

    Only listed, not opened; one short entry per file.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    try:
        rows = found.select("path", F.concat_ws("|", "length", F.unix_micros("modificationTime")).alias("version")).collect()
    except AnalysisException:
        return {}
    return {f"file-{_digest(r['path'])}-{_digest(r['version'])}": r["path"] for r in rows}


def refuse_changed(present: dict[str, str], known: set[str]) -> None:
    """Raise an error if a file of ``present`` is among ``known`` ids in another version.

    For jobs that add up what they read: rows taken in once can't be told from those of the changed file.
    """
    paths = {version.rpartition("-")[0] for version in known if version.startswith("file-")}
    changed = sorted(path for version, path in present.items() if version not in known and version.rpartition("-")[0] in paths)
    if changed:
        raise ValueError(f"files changed after they had been read; export them under new names: {changed[:5]}")


def unseen_rows(
    spark: SparkSession, path: str, schema: StructType, known: set[str], changed_too: bool = True
) -> tuple[DataFrame, list[str]]:
    """Rows of the files at ``path`` whose ids are not ``known``, and those ids.

    Commit the rows with ``covers`` set to the ids and take ``known`` from ``CommitLog.covered``: rows and ids
    then become visible together, so a run that dies takes in the same files again, and one that
    succeeds never does. Unless ``changed_too``, a known file in a new version is an error.
    """
    present = file_versions(spark, path)
    if not changed_too:
        refuse_changed(present, known)
    new = {version: file for version, file in present.items() if version not in known}
    if not new:
        return spark.createDataFrame([], schema), []
    return spark.read.schema(schema).parquet(*sorted(new.values())), sorted(new)
