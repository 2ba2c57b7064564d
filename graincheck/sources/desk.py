"""The support desk's raw extracts: declared schemas and readers.

Every table is read with its declared schema rather than an inferred one, so a
file with a drifted column fails at read time instead of flowing on silently.
Ids are text except ``case_history.history_id`` and ``users.customer_id``;
dates named ``created_date`` are ISO text as the desk exports them; the other
time columns are UTC timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ACCOUNTS = _schema(
    ("account_id", StringType()),
    ("account_name", StringType()),
    ("industry", StringType()),
    ("segment", StringType()),
    ("billing_country", StringType()),
    ("created_date", StringType()),
)

CONTACTS = _schema(
    ("contact_id", StringType()),
    ("account_id", StringType()),
    ("contact_name", StringType()),
    ("email", StringType()),
    ("created_date", StringType()),
)

CASES = _schema(
    ("case_id", StringType()),
    ("account_id", StringType()),
    ("contact_id", StringType()),
    ("subject", StringType()),
    ("priority", StringType()),
    ("status", StringType()),
    ("origin", StringType()),
    ("created_date", StringType()),
    ("last_modified", TimestampType()),
)

CASE_COMMENTS = _schema(
    ("comment_id", StringType()),
    ("case_id", StringType()),
    ("comment_body", StringType()),
    ("created_date", StringType()),
    ("is_public", BooleanType()),
    ("loaded_at", TimestampType()),
)

CASE_HISTORY = _schema(
    ("history_id", LongType()),
    ("case_id", StringType()),
    ("field", StringType()),
    ("old_value", StringType()),
    ("new_value", StringType()),
    ("changed_at", TimestampType()),
)

USERS = _schema(
    ("customer_id", LongType()),
    ("name", StringType()),
    ("email", StringType()),
    ("created_at", TimestampType()),
)

SCHEMAS: dict[str, StructType] = {
    "accounts": ACCOUNTS,
    "contacts": CONTACTS,
    "cases": CASES,
    "case_comments": CASE_COMMENTS,
    "case_history": CASE_HISTORY,
    "users": USERS,
}

# The id column that should identify one row of each raw table.
ID_COLUMNS: dict[str, str] = {
    "accounts": "account_id",
    "contacts": "contact_id",
    "cases": "case_id",
    "case_comments": "comment_id",
    "case_history": "history_id",
    "users": "customer_id",
}


def table_path(data_dir: str, name: str) -> str:
    """Location of one extract under ``data_dir``: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw extract with its declared schema."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown desk table {name!r}; known: {sorted(SCHEMAS)}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Desk:
    """The six extracts under one folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
