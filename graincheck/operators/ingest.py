"""Loading raw extracts into tables: validation, quarantine, de-duplication and merges.

* ``split_valid`` separates rows that pass validation from those that fail it,
  each failure labelled with the first rule it breaks;
* ``merge_latest`` merges new versions into a current-state table keyed on a
  key, the newest version winning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graincheck.operators.repair import keep_first


def split_valid(df: DataFrame, rules: Sequence[tuple[str, Column]], reason: str = "reason"
                ) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)``: rows passing every rule, and the others with ``reason``.

    ``rules`` are ``(reason, predicate)`` pairs in priority order; a row fails
    a rule when its predicate is not true (NULL fails). ``rejected`` carries the
    input columns and the reason of the first rule the row breaks. Both frames
    are lazy; each is computed from one scan of ``df``.
    """
    if not rules:
        raise ValueError("no validation rules")
    passes = [F.coalesce(pred, F.lit(False)) for _, pred in rules]
    all_pass = passes[0]
    for p in passes[1:]:
        all_pass = all_pass & p
    first_failure = None
    for (name, _), p in reversed(list(zip(rules, passes))):
        first_failure = F.when(~p, F.lit(name)) if first_failure is None else F.when(~p, F.lit(name)).otherwise(
            first_failure)
    valid = df.where(all_pass)
    rejected = df.where(~all_pass).withColumn(reason, first_failure)
    return valid, rejected


def merge_latest(current: DataFrame, updates: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Current state after merging ``updates``: one row per key, the newest ``version``.

    New keys are inserted; an existing key is replaced only by a strictly newer
    version (rows tied on key and version are expected to be identical, so
    either is the same row). Merging the same updates again changes nothing,
    and the result does not depend on how updates are split into batches or
    ordered.
    """
    combined = current.unionByName(updates.select(*current.columns))
    return keep_first(combined, list(keys), [F.col(version).desc_nulls_last()])
