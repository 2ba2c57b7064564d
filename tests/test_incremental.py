"""Loads that arrive in pieces: streams over arriving files, merges, restarts."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from graincheck.operators.ingest import merge_latest
from graincheck.sources.store import CommitLog, LatestTable, _token, publish
from graincheck.plans import builds, incremental, ingest, models
from graincheck.sources.desk import CASES, Desk
from graincheck.streaming import jobs as streaming_jobs

OTHER_TABLES = ["accounts", "contacts", "cases", "case_history", "users"]


def _split_by_time(table, column, cuts):
    """Pieces of an Arrow table by ``column`` falling before each cut, in order."""
    pieces, lower = [], None
    for cut in list(cuts) + [None]:
        mask = None
        if lower is not None:
            mask = pc.greater_equal(table[column], lower)
        if cut is not None:
            upper = pc.less(table[column], cut)
            mask = upper if mask is None else pc.and_(mask, upper)
        pieces.append(table.filter(mask) if mask is not None else table)
        lower = cut
    return pieces


@pytest.fixture()
def arriving_desk(data_root, tmp_folder):
    """A desk folder whose comments arrive as three files, one per run.

    Returns the folder and a function that makes the next file arrive.
    """
    src = f"{data_root}/sf0.01"
    for name in OTHER_TABLES:
        pq.write_table(pq.read_table(f"{src}/{name}.parquet"), f"{tmp_folder}/{name}.parquet")
    comments = pq.read_table(f"{src}/case_comments.parquet")
    import datetime as dt

    cuts = [dt.datetime(2023, 9, 1, tzinfo=dt.timezone.utc), dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)]
    pieces = _split_by_time(comments, "loaded_at", cuts)
    folder = f"{tmp_folder}/case_comments.parquet"
    os.makedirs(folder)
    state = {"next": 0}

    def arrive():
        i = state["next"]
        pq.write_table(pieces[i], f"{folder}/part-{i}.parquet")
        state["next"] += 1

    return tmp_folder, arrive


def test_incremental_model_equals_full_build(spark, arriving_desk, tmp_folder):
    desk, arrive = arriving_desk
    warehouse = f"{tmp_folder}/wh"
    arrive()
    first = incremental.incremental_account_case_comments(spark, desk, warehouse).count()
    arrive()
    arrive()
    result = incremental.incremental_account_case_comments(spark, desk, warehouse)
    d = Desk(spark, desk)
    full = models.account_case_comments(d.accounts, d.cases, d.case_comments)
    assert first < result.count()
    assert Counter(map(tuple, result.collect())) == Counter(map(tuple, full.collect()))
    # A rerun with nothing new applies nothing twice.
    again = incremental.incremental_account_case_comments(spark, desk, warehouse)
    assert again.count() == full.count()


@pytest.mark.parametrize("job,brute", [
    (streaming_jobs.stream_comment_counts_per_case,
     lambda c: c.where(F.col("comment_id").isNotNull()).groupBy("case_id").agg(
         F.count_distinct("comment_id").alias("comment_count"))),
    (streaming_jobs.stream_daily_comment_volume,
     lambda c: c.groupBy("created_date").agg(F.count_distinct("comment_id").alias("comments"))),
    (streaming_jobs.stream_case_comments_dedup,
     lambda c: c.select("comment_id").distinct()),
])
def test_streams_resume_without_double_counting(spark, arriving_desk, tmp_folder, job, brute):
    desk, arrive = arriving_desk
    warehouse = f"{tmp_folder}/wh"
    arrive()
    job(spark, desk, warehouse).collect()
    arrive()
    arrive()
    job(spark, desk, warehouse).collect()
    result = job(spark, desk, warehouse)
    expected = brute(Desk(spark, desk).case_comments)
    if job is streaming_jobs.stream_case_comments_dedup:
        assert result.count() == expected.count()
        assert result.select("comment_id").distinct().count() == result.count()
    else:
        assert Counter(map(tuple, result.collect())) == Counter(map(tuple, expected.collect()))


def test_stream_key_profile_resumes(spark, arriving_desk, tmp_folder):
    desk, arrive = arriving_desk
    warehouse = f"{tmp_folder}/wh"
    arrive()
    streaming_jobs.stream_key_profile_comments(spark, desk, warehouse).collect()
    arrive()
    arrive()
    streaming_jobs.stream_key_profile_comments(spark, desk, warehouse).collect()
    (row,) = streaming_jobs.stream_key_profile_comments(spark, desk, warehouse).collect()
    comments = Desk(spark, desk).case_comments
    assert row["total_rows"] == comments.count()
    assert row["distinct_ids"] == comments.select("comment_id").distinct().count()


def test_batch_checks_one_row_per_batch(spark, arriving_desk, tmp_folder):
    desk, arrive = arriving_desk
    warehouse = f"{tmp_folder}/wh"
    for _ in range(3):
        arrive()
        out = streaming_jobs.stream_comments_batch_checks(spark, desk, warehouse).collect()
    assert sorted(r["batch_id"] for r in out) == [0, 1, 2]
    assert sum(r["row_count"] for r in out) == Desk(spark, desk).case_comments.count()


def test_upsert_batches_in_any_order(spark, data_root, tmp_folder):
    cases = Desk(spark, f"{data_root}/sf0.01").cases
    years = [cases.where(F.year("last_modified") == y) for y in (2023, 2024, 2025)]
    expected = sorted(merge_latest(spark.createDataFrame([], CASES), cases, ["case_id"], "last_modified")
                      .collect())
    for order in ([0, 1, 2], [2, 0, 1]):
        table = LatestTable(spark, f"{tmp_folder}/target-{order[0]}", CASES, ["case_id"], "last_modified")
        for i in order:
            assert table.merge(f"year-{i}", years[i])
        assert sorted(table.current().collect()) == expected
        # Re-running an applied batch changes nothing.
        assert not table.merge("year-1", years[1])
        assert len(table.log.commits()) == 3
        assert sorted(table.current().collect()) == expected


def test_upsert_survives_a_stop(spark, data_root, tmp_folder):
    cases = Desk(spark, f"{data_root}/sf0.01").cases
    location = f"{tmp_folder}/target"
    table = LatestTable(spark, location, CASES, ["case_id"], "last_modified")
    table.merge("first", cases.where(F.year("last_modified") == 2023))
    # A stop after writing the next batch but before committing it leaves
    # an attempt folder that is not part of the table.
    cases.limit(3).write.parquet(f"{location}/data/batch={_token('rest')}/attempt=stopped")
    assert len(table.log.commits()) == 1
    assert table.current().count() == cases.where(F.year("last_modified") == 2023).select("case_id").distinct().count()
    table.merge("rest", cases)
    expected = merge_latest(spark.createDataFrame([], CASES), cases, ["case_id"], "last_modified")
    assert sorted(table.current().collect()) == sorted(expected.collect())


def test_ingest_rerun_is_stable(spark, data_root, tmp_folder):
    data_dir = f"{data_root}/sf0.01"
    first = sorted(ingest.ingest_case_comments_clean(spark, data_dir, tmp_folder).collect())
    second = sorted(ingest.ingest_case_comments_clean(spark, data_dir, tmp_folder).collect())
    assert first == second
    quarantine = ingest.quarantine_case_comments(spark, data_dir, tmp_folder)
    assert quarantine.count() > 0
    assert set(quarantine.columns) - set(ingest.read_table(spark, data_dir, "case_comments").columns) == {"reason"}


def test_quarantine_writes_no_clean_table(spark, data_root, tmp_folder):
    ingest.quarantine_case_comments(spark, f"{data_root}/sf0.001", tmp_folder)
    assert os.listdir(tmp_folder) == ["case_comments_quarantine"]


def test_built_models_are_read_by_name(spark, data_root, tmp_folder):
    for size in ("sf0.001", "sf0.01"):
        built = builds.build_account_cases(spark, f"{data_root}/{size}", f"{tmp_folder}/{size}")
        assert spark.table("account_cases").count() == built.count()


def test_validation_rules(spark, tmp_folder):
    # Made-up comment rows: one per validation outcome.
    rows = [
        ("c1", "k1", "ok", "2023-01-05"),
        ("c2", None, "no case", "2023-01-05"),
        ("c3", "k1", "impossible day", "2023-02-30"),
        ("c4", "k1", "wrong layout", "2023/01/05"),
        ("c5", "k1", "padded", " 2023-01-05"),
        ("c6", "k1", "no date", None),
        ("c7", None, "both", "junk"),
    ]
    raw = spark.createDataFrame(rows, "comment_id string, case_id string, comment_body string, "
                                      "created_date string").withColumn("is_public", F.lit(True)).withColumn(
        "loaded_at", F.current_timestamp())
    clean, quarantine = ingest.load_comments(raw, f"{tmp_folder}/clean", f"{tmp_folder}/quarantine")
    assert [r["comment_id"] for r in clean.collect()] == ["c1"]
    reasons = {r["comment_id"]: r["reason"] for r in quarantine.collect()}
    assert reasons == {"c2": "missing_case_id", "c3": "bad_created_date", "c4": "bad_created_date",
                       "c5": "bad_created_date", "c6": "bad_created_date", "c7": "missing_case_id"}


def test_bogus_future_date_drops_nothing_later(spark, data_root, tmp_folder):
    import datetime as dt

    import pyarrow as pa

    src = f"{data_root}/sf0.001"
    for name in OTHER_TABLES:
        pq.write_table(pq.read_table(f"{src}/{name}.parquet"), f"{tmp_folder}/{name}.parquet")
    folder = f"{tmp_folder}/case_comments.parquet"
    os.makedirs(folder)
    schema = pq.read_table(f"{src}/case_comments.parquet").schema
    utc = dt.timezone.utc

    def load(i, rows):
        # Made-up comment rows; the first carries an impossible written date.
        table = pa.Table.from_pylist(
            [dict(comment_id=c, case_id="k", comment_body="b", created_date=d, is_public=True, loaded_at=t)
             for c, d, t in rows], schema=schema)
        pq.write_table(table, f"{folder}/part-{i}.parquet")

    load(0, [("c1", "2999-01-01", dt.datetime(2024, 1, 1, tzinfo=utc))])
    streaming_jobs.stream_daily_comment_volume(spark, tmp_folder, f"{tmp_folder}/wh").collect()
    load(1, [("c2", "2024-01-02", dt.datetime(2024, 1, 3, tzinfo=utc)),
             ("c1", "2999-01-01", dt.datetime(2024, 2, 1, tzinfo=utc))])
    out = streaming_jobs.stream_daily_comment_volume(spark, tmp_folder, f"{tmp_folder}/wh").collect()
    assert sorted(tuple(r) for r in out) == [("2024-01-02", 1), ("2999-01-01", 1)]


def test_publish_replaces_without_deleting(spark, tmp_folder):
    location = f"{tmp_folder}/table"
    first = publish(spark.range(3), location)
    assert first.count() == 3
    second = publish(spark.range(5), location)
    assert second.count() == 5
    log = CommitLog(spark, location)
    assert len(log.commits()) == 2
    # The first version is still on storage, untouched.
    batch, attempt, _ = log.commits()[0]
    assert log.batch(batch, attempt, first.schema).count() == 3


def test_commit_log_skips_replayed_batches(spark, tmp_folder):
    log = CommitLog(spark, f"{tmp_folder}/log")
    assert log.append("0", spark.range(2)) is not None
    assert log.append("0", spark.range(7)) is None
    assert log.append("1", spark.range(1)) is not None
    from pyspark.sql.types import LongType, StructField, StructType

    rows = log.rows(StructType([StructField("id", LongType())]))
    assert sorted((r["batch"], r["id"]) for r in rows.collect()) == [("0", 0), ("0", 1), ("1", 0)]


def test_commit_log_ignores_a_crashed_attempt(spark, tmp_folder):
    from pyspark.sql.types import LongType, StructField, StructType

    location = f"{tmp_folder}/log"
    log = CommitLog(spark, location)
    log.append("0", spark.range(2))
    # A replay of batch 1 that died after writing its rows but before committing them.
    spark.range(100, 105).write.parquet(f"{location}/data/batch={_token('1')}/attempt=crashed")
    assert log.append("1", spark.range(10, 13)) is not None
    rows = log.rows(StructType([StructField("id", LongType())]))
    assert sorted(r["id"] for r in rows.collect()) == [0, 1, 10, 11, 12]


def test_latest_table_merges_on_read(spark, data_root, tmp_folder):
    cases = Desk(spark, f"{data_root}/sf0.01").cases
    years = [cases.where(F.year("last_modified") == y) for y in (2023, 2024, 2025)]
    expected = Counter(map(tuple, merge_latest(spark.createDataFrame([], CASES), cases, ["case_id"],
                                               "last_modified").collect()))
    table = LatestTable(spark, f"{tmp_folder}/latest", CASES, ["case_id"], "last_modified")
    assert table.merge("2025", years[2]) is True
    assert table.merge("2023", years[0]) is True
    base = table.compact()
    assert base.count() == table.current().count()
    assert table.merge("2024", years[1]) is True
    assert table.merge("2023", years[0]) is False
    assert Counter(map(tuple, table.current().collect())) == expected
    # A second compaction changes nothing the readers see.
    table.compact()
    assert Counter(map(tuple, table.current().collect())) == expected


def test_compaction_keeps_a_batch_committed_meanwhile(spark, tmp_folder, monkeypatch):
    table = LatestTable(spark, f"{tmp_folder}/race", spark.range(0).schema, ["id"], "id", compact_every=None)
    table.merge("a", spark.range(3))
    read = table.current

    def read_then_merge():
        rows = read()
        table.merge("b", spark.range(3, 5))
        return rows

    monkeypatch.setattr(table, "current", read_then_merge)
    table.compact()
    assert sorted(r["id"] for r in read().collect()) == [0, 1, 2, 3, 4]


def test_latest_table_compacts_itself(spark, tmp_folder):
    schema = StructType([StructField("k", StringType()), StructField("v", LongType())])
    table = LatestTable(spark, f"{tmp_folder}/auto", schema, ["k"], "v", compact_every=2)
    for i, rows in enumerate([[("a", 1), (None, 5)], [("a", 3), ("b", 1)], [("a", 2), ("b", 4)]]):
        table.merge(str(i), spark.createDataFrame(rows, schema))
    assert any(b.startswith(LatestTable.COMPACTED) for b, _, _ in table.log.commits())
    assert sorted(map(tuple, table.current().collect()), key=repr) == sorted(
        [("a", 3), ("b", 4), (None, 5)], key=repr)
