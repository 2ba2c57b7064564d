"""graincheck: find, explain and repair join fanout in Spark DataFrames.

The operators are re-exported here; the desk's models and jobs live in
``graincheck.plans`` and its streaming jobs in ``graincheck.streaming``.
"""

from graincheck.operators.approx import approx_distinct, approx_quantiles, heavy_hitters, sampled_key_ratio
from graincheck.operators.bags import bag_left_join, forecast_rows, to_bag
from graincheck.operators.checks import (
    check_against_base,
    check_base_count,
    check_join_growth,
    check_key_ratio,
    check_not_null,
    check_row_growth,
)
from graincheck.operators.grain import minimal_grains
from graincheck.operators.ingest import merge_latest, split_valid
from graincheck.sources.store import CommitLog, LatestTable, StagedBuild, publish, read_published, stage
from graincheck.operators.profile import (
    child_count_distribution,
    describe_columns,
    id_profile,
    key_profile,
    oversized_groups,
    profile_with_examples,
    row_counts,
    top_duplicate_ids,
    top_duplicate_keys,
)
from graincheck.operators.references import find_references
from graincheck.operators.repair import (
    Link,
    attach_children,
    join_chain,
    join_children,
    keep_first,
    pad_childless,
    rollup_children,
)
from graincheck.operators.suite import (
    Check,
    SuiteEntry,
    growth_details,
    growth_suite,
    growth_summary,
    key_ratio_check,
    not_null_check,
    profile_tables,
    publish_if_passing,
    run_checks,
    write_and_profile,
)
from graincheck.operators.versions import attach_version, version_periods

__all__ = [
    "Check", "CommitLog", "LatestTable", "Link", "StagedBuild", "SuiteEntry", "approx_distinct", "approx_quantiles",
    "attach_children", "attach_version", "bag_left_join", "check_against_base", "check_base_count", "check_join_growth",
    "check_key_ratio", "check_not_null", "check_row_growth", "child_count_distribution", "describe_columns",
    "find_references", "forecast_rows", "growth_details", "growth_suite", "growth_summary", "heavy_hitters",
    "id_profile", "join_chain", "join_children", "keep_first", "key_profile", "key_ratio_check", "merge_latest", "minimal_grains", "not_null_check",
    "oversized_groups", "pad_childless", "profile_tables", "profile_with_examples", "publish", "publish_if_passing",
    "read_published", "rollup_children", "row_counts", "run_checks", "sampled_key_ratio", "split_valid", "stage",
    "to_bag", "top_duplicate_ids", "top_duplicate_keys", "version_periods", "write_and_profile",
]
