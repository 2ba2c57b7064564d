"""Discovering a table's grain: the minimal column sets that identify a row.

A column set is a *grain* of a table when its distinct combinations (NULL a
value) are as many as the table's distinct rows. ``minimal_grains`` finds every
grain of up to ``max_width`` columns of which no proper subset is a grain.

Four exact rules keep the work small:

* supersets of single-column grains are skipped;
* a set whose columns' distinct counts multiply to fewer than the rows cannot be
  a grain;
* one collision proves that a set is no grain, and most sets collide within the first
  ``SAMPLE_ROWS`` rows, so only those that don't are counted over the whole table;
* two rows that collide on a set also collide on each of its columns. So sets
  containing the most selective column that is not a grain by itself (the
  *anchor*) are checked only on the rows whose anchor value is shared with
  another row; for a nearly unique column that is a small fraction of the table.

After the single columns, all wider candidates take two grouping-sets jobs:
one for the sets with the anchor, over the colliding rows, and one for the
others, over all rows. Minimality is then decided from the counts.
"""

from __future__ import annotations

from itertools import combinations
from math import prod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Rows in which wider sets are first looked at.
SAMPLE_ROWS = 20_000


def _distinct_counts(rows: DataFrame, sets: list[tuple[str, ...]]) -> tuple[dict[tuple[str, ...], int], int]:
    """Distinct combinations of each column set (NULL a value) and the row count, in one job.

    All sets are counted with grouping sets over one scan; the row count is
    the sum of the group sizes of any one set.
    """
    if not sets:
        return {}, rows.count()
    columns = sorted({c for s in sets for c in s}, key=rows.columns.index)
    grouped = rows.groupingSets([[F.col(c) for c in s] for s in sets], *[F.col(c) for c in columns]).agg(
        F.grouping_id().alias("__grain_gid"), F.count(F.lit(1)).alias("__grain_rows"))
    counts = grouped.groupBy("__grain_gid").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("__grain_rows").alias("rows"))
    # grouping_id sets bit (len - 1 - i) for every column i *not* in the set.
    width = len(columns)
    by_gid = {}
    for s in sets:
        gid = 0
        for i, c in enumerate(columns):
            if c not in s:
                gid |= 1 << (width - 1 - i)
        by_gid[gid] = s
    # One small row per candidate set comes back; with no rows, none does.
    result = counts.collect()
    found = {by_gid[r["__grain_gid"]]: r["groups"] for r in result}
    total = int(result[0]["rows"]) if result else 0
    return {s: found.get(s, 0) for s in sets}, total


def _colliding_rows(rows: DataFrame, anchor: str) -> DataFrame:
    """Rows whose ``anchor`` value (NULL a value) is shared with another row."""
    shared = rows.groupBy(anchor).agg(F.count(F.lit(1)).alias("__grain_n")).where(F.col("__grain_n") > 1)
    return rows.join(shared.select(F.col(anchor).alias("__grain_anchor")),
                     rows[anchor].eqNullSafe(F.col("__grain_anchor")), "left_semi")


def minimal_grains(df: DataFrame, max_width: int = 3, columns: list[str] | None = None
                   ) -> list[tuple[str, ...]]:
    """Minimal column sets of up to ``max_width`` columns identifying a distinct row of ``df``.

    Sets are returned in the table's column order, narrowest first. ``df``
    should be checkpointed or written by the caller, since it is read up to three
    times: once for single columns, then once for the wider sets with the
    anchor (over its colliding rows only) and once for the others, as far as
    any of these are left after a look at the first rows.
    """
    columns = list(columns or df.columns)
    rows = df.select(*columns).distinct()
    singles, n = _distinct_counts(rows, [(c,) for c in columns])
    grains: list[tuple[str, ...]] = [s for s in singles if singles[s] == n]
    selectivity = {c: singles[(c,)] for c in columns}
    non_grains = [c for c in columns if (c,) not in grains]
    anchor = max(non_grains, key=lambda c: selectivity[c]) if non_grains else None
    anchored, others = [], []
    for width in range(2, max_width + 1):
        for combo in combinations(columns, width):
            if any(set(g) <= set(combo) for g in grains):
                continue
            if prod(selectivity[c] for c in combo) < n:
                continue
            (anchored if anchor in combo else others).append(combo)
    if anchored or others:
        counts, total = _distinct_counts(df.select(*columns).limit(SAMPLE_ROWS).distinct(), anchored + others)
        anchored, others = ([s for s in sets if counts[s] == total] for sets in (anchored, others))
    unique = set()
    if anchored:
        counts, total = _distinct_counts(_colliding_rows(rows, anchor), anchored)
        unique.update(s for s in anchored if counts[s] == total)
    if others:
        counts, total = _distinct_counts(rows, others)
        unique.update(s for s in others if counts[s] == total)
    # Every width is counted at once; a set is minimal when no narrower grain is inside it.
    for width in range(2, max_width + 1):
        found = [s for s in unique if len(s) == width and not any(set(g) <= set(s) for g in grains)]
        grains.extend(sorted(found, key=lambda s: [columns.index(c) for c in s]))
    return grains
