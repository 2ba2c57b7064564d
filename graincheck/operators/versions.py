"""Versioned parents: which version of a row was valid when something happened.

A table that keeps every version of a row multiplies whatever is joined to it. Turned into
periods that follow each other without gaps, exactly one version fits each moment.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graincheck.operators._kernel import check_columns
from graincheck.operators.repair import join_children, keep_first


def version_periods(versions: DataFrame, key: str, time: str) -> DataFrame:
    """``versions`` with ``valid_from`` (its ``time``) and ``valid_to``, the time of the next version.

    One row per distinct ``key`` and ``time``; rows equal in both count as copies. The newest version
    has no ``valid_to``. A period includes its start and excludes its end.
    """
    check_columns(versions, [key, time], reserved=["valid_from", "valid_to"])
    rest = [F.col(c).asc_nulls_last() for c in versions.columns if c not in (key, time)]
    once = keep_first(versions, [key, time], rest or [time])
    following = Window.partitionBy(key).orderBy(F.col(time).asc_nulls_first())
    return once.withColumn("valid_from", F.col(time)).withColumn("valid_to", F.lead(time).over(following))


def attach_version(
    events: DataFrame, versions: DataFrame, key: str, at: str, time: str, columns: Mapping[str, str]
) -> DataFrame:
    """Each event with columns of the one version of its parent that was valid ``at`` its time.

    Versions match on ``key``, non-NULL and equal; the one taken is the latest not later than ``at``, or
    the first if all are later or ``at`` is NULL. ``columns`` maps columns of ``versions`` to their
    names in the result; they are NULL for an event without a parent. Events are never multiplied or lost.

    The periods are joined like any parent, on the key with the period as a condition, so a key with
    very many events can be split over tasks; its versions are few, and copied to each.
    """
    periods = version_periods(versions, key, time)
    first = F.row_number().over(Window.partitionBy(key).orderBy(F.col(time).asc_nulls_first())) == 1
    periods = periods.where(F.col(key).isNotNull()).select(
        F.col(key).alias("__grain_key"), *(F.col(c).alias(name) for c, name in columns.items()),
        # The first version also covers the time before it.
        F.when(~first, F.col("valid_from")).alias("__grain_from"), F.col("valid_to").alias("__grain_to"),
    )
    moments = events.withColumns({"__grain_at": F.col(at), "__grain_event_key": F.col(key)})
    matched = join_children(
        periods, moments, ("__grain_key", "__grain_event_key"), [*events.columns, "__grain_at"], split_hot_keys="auto"
    ).where(
        (F.col("__grain_from").isNull() | F.coalesce(F.col("__grain_at") >= F.col("__grain_from"), F.lit(False)))
        & (F.col("__grain_to").isNull() | F.coalesce(F.col("__grain_at") < F.col("__grain_to"), F.lit(True)))
    )
    known = versions.select(F.col(key).alias("__grain_key")).distinct()
    alone = events.join(known, events[key] == known["__grain_key"], "left_anti")
    kinds = dict(periods.dtypes)
    order = [*events.columns, *columns.values()]
    return matched.select(order).unionByName(
        alone.select("*", *(F.lit(None).cast(kinds[name]).alias(name) for name in columns.values())).select(order))
