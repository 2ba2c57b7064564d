"""Every job with expected-result SQL, compared with DuckDB over the same extracts.

The SQL states each result from its plain definition (join first, count
after), so these tests also check the rewrites the jobs use: bags instead of
expanded joins, children aggregated before the join, inner-plus-anti joins.
"""

from __future__ import annotations

import os

import pytest

from graincheck.plans import assertions, builds, estimates, incremental, ingest, models, reports
from graincheck.streaming import jobs as streaming_jobs
from tests.oracle import DESK_TABLES, assert_same

CASES = [
    (reports.analyze_fanout_all_models, reports.ANALYZE_FANOUT_ALL_MODELS_SQL),
    (builds.post_hook_profile_account_cases, builds.POST_HOOK_PROFILE_ACCOUNT_CASES_SQL),
    (reports.fanout_suite_summary, reports.FANOUT_SUITE_SUMMARY_SQL),
    (reports.fanout_suite_details, reports.FANOUT_SUITE_DETAILS_SQL),
    (reports.case_comment_distribution, reports.CASE_COMMENT_DISTRIBUTION_SQL),
    (reports.simple_fanout_detector_account_cases, reports.SIMPLE_FANOUT_DETECTOR_ACCOUNT_CASES_SQL),
    (reports.top_duplicated_case_ids, reports.TOP_DUPLICATED_CASE_IDS_SQL),
    (reports.top_duplicate_account_case_groups, reports.TOP_DUPLICATE_ACCOUNT_CASE_GROUPS_SQL),
    (reports.analyze_case_fanout_comments, reports.ANALYZE_CASE_FANOUT_COMMENTS_SQL),
    (assertions.no_fanout_account_cases, assertions.NO_FANOUT_ACCOUNT_CASES_SQL),
    (assertions.labelled_growth_check_comments, assertions.LABELLED_GROWTH_CHECK_COMMENTS_SQL),
    (estimates.discover_case_grain, estimates.DISCOVER_CASE_GRAIN_SQL),
    (reports.case_activity_rollup, reports.CASE_ACTIVITY_ROLLUP_SQL),
    (reports.chasm_trap_profile, reports.CHASM_TRAP_PROFILE_SQL),
    (reports.account_comment_rollup, reports.ACCOUNT_COMMENT_ROLLUP_SQL),
    (reports.duplicate_parent_fanout_impact, reports.DUPLICATE_PARENT_FANOUT_IMPACT_SQL),
    (builds.account_cases_with_history_fix, models.ACCOUNT_CASES_WITH_HISTORY_FIX_SQL),
    (assertions.orphan_cases, assertions.ORPHAN_CASES_SQL),
    (ingest.ingest_case_comments_clean, ingest.INGEST_CASE_COMMENTS_CLEAN_SQL),
    (ingest.quarantine_case_comments, ingest.QUARANTINE_CASE_COMMENTS_SQL),
    (assertions.orphan_case_comments, assertions.ORPHAN_CASE_COMMENTS_SQL),
    (ingest.upsert_cases_current, ingest.UPSERT_CASES_CURRENT_SQL),
    (ingest.snapshot_case_versions, ingest.SNAPSHOT_CASE_VERSIONS_SQL),
    (ingest.ingest_accounts_dedup, ingest.INGEST_ACCOUNTS_DEDUP_SQL),
    (ingest.dedupe_comment_redeliveries, ingest.DEDUPE_COMMENT_REDELIVERIES_SQL),
    (incremental.incremental_account_case_comments, models.ACCOUNT_CASE_COMMENTS_SQL),
    (incremental.incremental_account_cases_with_fix, models.ACCOUNT_CASES_WITH_FIX_SQL),
    (streaming_jobs.stream_comment_counts_per_case, streaming_jobs.STREAM_COMMENT_COUNTS_PER_CASE_SQL),
    (streaming_jobs.stream_key_profile_comments, streaming_jobs.STREAM_KEY_PROFILE_COMMENTS_SQL),
    (streaming_jobs.stream_daily_comment_volume, streaming_jobs.STREAM_DAILY_COMMENT_VOLUME_SQL),
    (builds.build_account_cases, models.ACCOUNT_CASES_SQL),
    (builds.build_account_case_comments, models.ACCOUNT_CASE_COMMENTS_SQL),
    (builds.build_account_cases_with_fix, models.ACCOUNT_CASES_WITH_FIX_SQL),
    (builds.build_and_test_models, builds.BUILD_AND_TEST_MODELS_SQL),
    (assertions.detect_fanout_account_case_comments, assertions.DETECT_FANOUT_ACCOUNT_CASE_COMMENTS_SQL),
    (assertions.no_case_fanout_on_models, assertions.NO_CASE_FANOUT_ON_MODELS_SQL),
    (builds.log_row_count_around_model, builds.LOG_ROW_COUNT_AROUND_MODEL_SQL),
    (assertions.key_ratio_check_comment_id, assertions.KEY_RATIO_CHECK_COMMENT_ID_SQL),
    (assertions.key_ratio_check_case_versions, assertions.KEY_RATIO_CHECK_CASE_VERSIONS_SQL),
    (assertions.not_null_comment_case_id, assertions.NOT_NULL_COMMENT_CASE_ID_SQL),
    (assertions.not_null_account_cases_case_id, assertions.NOT_NULL_ACCOUNT_CASES_CASE_ID_SQL),
    (reports.comment_id_profile, reports.COMMENT_ID_PROFILE_SQL),
    (reports.top_duplicate_comment_ids, reports.TOP_DUPLICATE_COMMENT_IDS_SQL),
    (reports.case_key_profile, reports.CASE_KEY_PROFILE_SQL),
    (reports.top_duplicate_case_keys, reports.TOP_DUPLICATE_CASE_KEYS_SQL),
    (reports.oversized_cases_by_comments, reports.OVERSIZED_CASES_BY_COMMENTS_SQL),
    (reports.history_per_case_distribution, reports.HISTORY_PER_CASE_DISTRIBUTION_SQL),
    (builds.raw_row_counts, builds.RAW_ROW_COUNTS_SQL),
    (reports.profile_raw_tables, reports.PROFILE_RAW_TABLES_SQL),
    (reports.write_and_profile_comments, reports.WRITE_AND_PROFILE_COMMENTS_SQL),
    (reports.growth_suite_join_steps, reports.GROWTH_SUITE_JOIN_STEPS_SQL),
    (assertions.run_declared_checks_raw, assertions.RUN_DECLARED_CHECKS_RAW_SQL),
    (builds.account_contacts, models.ACCOUNT_CONTACTS_SQL),
    (builds.contact_rollup_per_account, models.CONTACT_ROLLUP_PER_ACCOUNT_SQL),
    (builds.account_case_history, models.ACCOUNT_CASE_HISTORY_SQL),
    (reports.daily_load_repeat_profile, reports.DAILY_LOAD_REPEAT_PROFILE_SQL),
    (reports.join_growth_by_level, reports.JOIN_GROWTH_BY_LEVEL_SQL),
    (reports.history_fanout_profile, reports.HISTORY_FANOUT_PROFILE_SQL),
    (reports.join_step_fanout_details, reports.JOIN_STEP_FANOUT_DETAILS_SQL),
    (reports.comment_orphan_rate_by_load_date, reports.COMMENT_ORPHAN_RATE_BY_LOAD_DATE_SQL),
    (reports.account_contacts_key_profile, reports.ACCOUNT_CONTACTS_KEY_PROFILE_SQL),
    (reports.padding_rows_by_level, reports.PADDING_ROWS_BY_LEVEL_SQL),
]

# Results whose row order is part of the answer.
ORDERED = {
    reports.top_duplicated_case_ids, reports.top_duplicate_account_case_groups, reports.top_duplicate_comment_ids,
    reports.top_duplicate_case_keys, reports.analyze_case_fanout_comments, reports.oversized_cases_by_comments,
    reports.case_comment_distribution, reports.history_per_case_distribution, builds.raw_row_counts,
    reports.profile_raw_tables, reports.growth_suite_join_steps, assertions.run_declared_checks_raw,
    builds.build_and_test_models, reports.fanout_suite_summary,
}


@pytest.fixture(scope="module")
def empty_desk(data_root, scratch):
    """The six extracts with their columns and no rows."""
    import tempfile

    import pyarrow.parquet as pq

    folder = tempfile.mkdtemp(prefix="empty-", dir=scratch)
    for name in DESK_TABLES:
        table = pq.read_table(f"{data_root}/sf0.001/{name}.parquet")
        pq.write_table(table.slice(0, 0), f"{folder}/{name}.parquet")
    return folder


def _data_dirs(root: str, empty: str) -> list[str]:
    dirs = [f"{root}/sf0.01", empty]
    if os.path.isdir(f"{root}/odd"):
        dirs.append(f"{root}/odd")
    return dirs


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_expected_sql(spark, data_root, empty_desk, job, sql):
    for data_dir in _data_dirs(data_root, empty_desk):
        assert_same(job(spark, data_dir), data_dir, sql, ordered=job in ORDERED)
