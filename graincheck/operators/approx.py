"""Approximate and sampled measurements of fanout.

For tables where an exact pass is too costly, these trade a bounded error for
less work: HyperLogLog distinct counts, a Greenwald-Khanna quantile sketch,
exact heavy keys from one grouped count, and a key-consistent sample for
the rows-per-key ratio.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graincheck.functions import safe_ratio
from graincheck.operators._kernel import as_keys, check_columns


def approx_distinct(df: DataFrame, columns: Sequence[str], lg_k: int = 14) -> DataFrame:
    """One row: exact ``total_rows`` and ``approx_distinct_<column>`` per column.

    Apache DataSketches HLL sketches with ``2 ** lg_k`` buckets: lg_k 14 gives
    a relative standard error near 0.8%, so a 5% bound holds by a wide margin.
    NULLs are not counted. One pass; only the per-partition sketches move.
    """
    check_columns(df, list(columns))
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k)).cast("double").alias(f"approx_distinct_{c}")
          for c in columns],
    )


def heavy_hitters(df: DataFrame, keys: str | Sequence[str], min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their row counts.

    One grouped count, folded before its shuffle, gives both the keys' counts and
    the total, so the counts are exact at every size. At most ``1 / min_share``
    keys qualify. Output: keys, ``est_rows`` (as double), ordered largest first.
    """
    keys = as_keys(keys)
    check_columns(df, keys)
    _check_share(min_share)
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__grain_n"))
    total = counted.agg(F.sum("__grain_n").alias("__grain_t"))
    return (
        counted.crossJoin(F.broadcast(total))
        .where(F.col("__grain_n") >= F.col("__grain_t") * F.lit(min_share))
        .select(*keys, F.col("__grain_n").cast("double").alias("est_rows"))
        .orderBy(F.col("est_rows").desc())
    )


def sampled_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    min_share: float = 0.001,
    sample_rows: int = 1_000_000,
    seed: int = 23,
) -> DataFrame:
    """Keys that look hot in a sample, with their estimated row counts (``est_rows``).

    Keys with at least ``min_share`` of the sampled rows qualify, so there are
    at most ``1 / min_share`` of them: a proven bound that makes the result safe
    to broadcast. The counts are scaled up from the sample; use them to size
    work, not to report. NULL keys are left out, since they never join.
    """
    keys = as_keys(keys)
    check_columns(df, keys)
    _check_share(min_share)
    present = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        present = present & F.col(k).isNotNull()
    keyed = df.select(*keys).where(present)
    # Sizing the sample needs only the row count, which a scan answers from
    # its metadata; NULL keys in it merely make the sample a little smaller.
    total = df.count()
    if total == 0:
        return keyed.select(*keys, F.lit(0.0).alias("est_rows")).limit(0)
    fraction = min(1.0, sample_rows / total)
    sample = keyed.sample(fraction=fraction, seed=seed) if fraction < 1.0 else keyed
    counts = sample.groupBy(*keys).agg(F.count(F.lit(1)).alias("__grain_n"))
    sampled_total = max(1, int(total * fraction))
    return counts.where(F.col("__grain_n") >= F.lit(min_share * sampled_total)).select(
        *keys, (F.col("__grain_n") / F.lit(fraction)).alias("est_rows"))


def approx_quantiles(df: DataFrame, column: str, probabilities: Sequence[float], names: Sequence[str],
                     accuracy: int = 10_000) -> DataFrame:
    """One row: approximate quantiles of ``column`` and its exact maximum (``max_<column>``).

    ``percentile_approx`` merges per-partition sketches; the rank error is at
    most ``n / accuracy``.
    """
    check_columns(df, [column])
    if len(probabilities) != len(names) or not all(0.0 <= p <= 1.0 for p in probabilities):
        raise ValueError("give one name per probability, each probability in [0, 1]")
    q = F.percentile_approx(F.col(column), list(probabilities), accuracy)
    summary = df.agg(q.alias("__grain_q"), F.max(column).alias(f"max_{column}"))
    return summary.select(
        *[F.col("__grain_q")[i].cast("double").alias(name) for i, name in enumerate(names)],
        f"max_{column}",
    )


def key_sample(column: Column, fraction: float, seed: int = 42) -> Column:
    """True for a pseudo-random ``fraction`` of key values, the same for every row of a key.

    Hashing the key (NULL included) rather than drawing per row keeps all rows
    of a sampled key together, which is what a per-key ratio needs.
    """
    _check_fraction(fraction)
    buckets = 1 << 20
    return F.pmod(F.xxhash64(column, F.lit(seed)), F.lit(buckets)) < F.lit(int(fraction * buckets))


def sampled_key_ratio(df: DataFrame, key: str, fraction: float, weight: str | None = None) -> DataFrame:
    """Rows-per-key ratio estimated from a key-consistent sample of ``df``.

    One row: ``sample_fraction``, ``sampled_keys``, ``sampled_rows``,
    ``estimated_ratio`` (sampled rows per sampled key) and the scaled-up
    ``estimated_rows`` and ``estimated_keys``. Filter the inputs with
    ``key_sample`` before an expensive join to avoid the full pass; this
    function applies it again, which is harmless.
    """
    check_columns(df, [key] + ([weight] if weight else []))
    rows = F.count(F.lit(1)) if weight is None else F.sum(F.col(weight).cast("long"))
    per_key = df.where(key_sample(F.col(key), fraction)).groupBy(key).agg(rows.alias("__grain_n"))
    summary = per_key.agg(
        F.count(F.lit(1)).alias("sampled_keys"),
        F.coalesce(F.sum("__grain_n"), F.lit(0)).cast("long").alias("sampled_rows"),
    )
    return summary.select(
        F.lit(float(fraction)).alias("sample_fraction"),
        "sampled_keys",
        "sampled_rows",
        safe_ratio(F.col("sampled_rows"), F.col("sampled_keys")).alias("estimated_ratio"),
        (F.col("sampled_rows") / F.lit(float(fraction))).alias("estimated_rows"),
        (F.col("sampled_keys") / F.lit(float(fraction))).alias("estimated_keys"),
    )


def _check_share(share: float) -> None:
    if not 0.0 < share <= 1.0:
        raise ValueError(f"a share must be in (0, 1], got {share}")


def _check_fraction(fraction: float) -> None:
    if not 0.0 < fraction <= 1.0:
        raise ValueError(f"a sample fraction must be in (0, 1], got {fraction}")
