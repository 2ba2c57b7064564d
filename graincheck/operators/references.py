"""Finding join paths: which columns hold another table's ids, and what a join on them does."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graincheck.operators._kernel import N, group_counts
from graincheck.operators.profile import compact_text


def find_references(tables: Mapping[str, DataFrame], ids: Mapping[str, str]) -> DataFrame:
    """Every column that shares a value with another table's id column, and the rows a join gives.

    ``ids`` names the id column of each table that may be referred to. A column qualifies if it
    belongs to another table and has the id's type; values match exactly, NULL never does. One row per
    pair: ``child_table``, ``child_column``, ``parent_table``, ``parent_column``; ``matched_rows`` and
    ``orphan_rows`` (child rows with a value that occurs, or doesn't occur, in the id column);
    ``rows_from_child`` and ``rows_from_parent`` (rows of a left join from either side).

    Instead of one join per pair, the values of all columns are counted in one long table. A second
    grouping brings the columns that hold a value together: at most one row for each column, whatever
    the size of the tables, so that no value is too frequent for a task.
    """
    kinds = {dict(tables[name].dtypes)[column] for name, column in ids.items()}
    columns = [
        (name, column, kind, ids.get(name) == column)
        for name, table in tables.items() for column, kind in table.dtypes if kind in kinds
    ]
    number = {(name, column): n for n, (name, column, _, _) in enumerate(columns)}
    long = reduce(DataFrame.unionAll, (
        table.select(F.inline(F.array(*(
            F.struct(F.lit(number[name, column]).alias("column"), F.lit(kind).alias("kind"),
                     compact_text(table[column]).alias("value"))
            for at, column, kind, _ in columns if at == name
        ))))
        for name, table in tables.items() if any(at == name for at, _, _, _ in columns)
    ))
    counts = group_counts(long, ["kind", "value", "column"])
    spark = long.sparkSession
    names = spark.createDataFrame(
        [(number[name, column], name, column, is_id) for name, column, _, is_id in columns],
        "column int, table_name string, column_name string, is_id boolean",
    )
    totals = F.broadcast(counts.groupBy("column").agg(  # one row per column
        F.sum(N).alias("rows"), F.sum(F.when(F.col("value").isNotNull(), F.col(N))).alias("filled")
    ).join(names, "column"))

    marked = counts.where(F.col("value").isNotNull()).join(F.broadcast(names), "column")
    here = F.collect_list(F.struct("column", "table_name", "is_id", F.col(N).alias("n")))
    held = marked.groupBy("kind", "value").agg(here.alias("here"), F.bool_or("is_id").alias("any_id"))
    held = held.where(F.col("any_id") & (F.size("here") > 1))
    pairs = (
        held.select("here", F.explode(F.filter("here", lambda c: c["is_id"])).alias("parent"))
        .select("parent", F.explode("here").alias("child"))
        .where(F.col("child.table_name") != F.col("parent.table_name"))
        .groupBy(F.col("child.column").alias("child"), F.col("parent.column").alias("parent"))
        .agg(F.sum("child.n").alias("matched"), F.sum("parent.n").alias("parents"),
             F.sum(F.col("child.n") * F.col("parent.n")).alias("joined"))
    )
    child, parent = totals.alias("c"), totals.alias("p")
    return pairs.join(child, F.col("child") == F.col("c.column")).join(parent, F.col("parent") == F.col("p.column")).select(
        F.col("c.table_name").alias("child_table"), F.col("c.column_name").alias("child_column"),
        F.col("p.table_name").alias("parent_table"), F.col("p.column_name").alias("parent_column"),
        F.col("matched").alias("matched_rows"), (F.col("c.filled") - F.col("matched")).alias("orphan_rows"),
        (F.col("c.rows") - F.col("matched") + F.col("joined")).alias("rows_from_child"),
        (F.col("p.rows") - F.col("parents") + F.col("joined")).alias("rows_from_parent"),
    )
