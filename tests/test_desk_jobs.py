"""Jobs compared with plain Python over the same extracts, the small ones and the odd copy."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import timezone
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from graincheck.operators.bags import forecast_rows
from graincheck.operators.repair import Link, join_chain
from graincheck.plans import builds, causes, history, mart, orders, reports
from graincheck.sources.desk import ID_COLUMNS, Desk
from graincheck.sources.store import read_published


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def desk(request, data_root):
    folder = f"{data_root}/{request.param}"
    if not os.path.isdir(folder):
        pytest.skip("no such extracts")
    return folder


def rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def by(table: list[dict], key: str) -> dict:
    found = defaultdict(list)
    for row in table:
        found[row[key]].append(row)
    return found


def utc(moment):
    """Spark returns times in the local zone without naming it; the tests run in UTC."""
    return moment.astimezone(timezone.utc).replace(tzinfo=None) if moment is not None and moment.tzinfo else moment


def plain(found) -> Counter:
    return Counter(tuple(utc(v) if hasattr(v, "tzinfo") else v for v in row) for row in found)


def newest(versions: list[dict]) -> dict:
    return max(versions, key=lambda r: r["last_modified"])


def joined_comment_models(folder: str) -> dict[str, list[dict]]:
    """The three account models, joined row by row."""
    cases, comments = by(rows(folder, "cases"), "account_id"), by(rows(folder, "case_comments"), "case_id")
    account_columns, case_columns = ["account_id", "account_name", "industry", "segment"], ["case_id", "subject", "priority", "status"]
    first, second = [], []
    for account in rows(folder, "accounts"):
        own = {c: account[c] for c in account_columns}
        for case in cases.get(account["account_id"], [{}]) if account["account_id"] is not None else [{}]:
            base = own | {c: case.get(c) for c in case_columns}
            first.append(base | {"created_date": case.get("created_date")})
            base["case_created_date"] = case.get("created_date")
            for comment in comments.get(base["case_id"], [{}]) if base["case_id"] is not None else [{}]:
                second.append(base | {"comment_id": comment.get("comment_id"), "comment_body": comment.get("comment_body"),
                                      "comment_created_date": comment.get("created_date")})
    groups = defaultdict(list)
    for row in second:
        groups[tuple(row[c] for c in [*account_columns, *case_columns, "case_created_date"])].append(row)
    third = [
        dict(zip([*account_columns, *case_columns, "case_created_date"], key))
        | {"comment_count": sum(r["comment_id"] is not None for r in group),
           "latest_comment_date": max((r["comment_created_date"] for r in group if r["comment_created_date"]), default=None)}
        for key, group in groups.items()
    ]
    return {"account_cases": first, "account_case_comments": second, "account_cases_with_fix": third}


def test_case_mart(spark, desk, tmp_folder):
    accounts, contacts = by(rows(desk, "accounts"), "account_id"), by(rows(desk, "contacts"), "contact_id")
    comments, changes = by(rows(desk, "case_comments"), "case_id"), by(rows(desk, "case_history"), "case_id")
    want = Counter()
    for case_id, versions in by(rows(desk, "cases"), "case_id").items():
        case = newest(versions)
        account = accounts[case["account_id"]][0] if case["account_id"] in accounts else {}
        contact = contacts[case["contact_id"]][0] if case["contact_id"] in contacts else {}
        said, changed = comments.get(case_id, []), changes.get(case_id, [])
        want[(
            case_id, case["account_id"], account.get("account_name"), account.get("industry"), account.get("segment"),
            case["contact_id"], contact.get("contact_name"), contact.get("email"), *(
                utc(case[c]) if c == "last_modified" else case[c] for c in mart.CASE_COLUMNS),
            len({r["comment_id"] for r in said}), len({r["history_id"] for r in changed}),
            max((r["created_date"] for r in said), default=None), max((utc(r["changed_at"]) for r in changed), default=None),
        )] += 1
    for _ in range(2):  # a rerun replaces the rows
        assert plain(mart.publish_case_mart(spark, desk, tmp_folder).collect()) == want
    assert plain(spark.table("case_mart").collect()) == want


def test_a_failing_mart_leaves_the_one_before(spark, data_root, tmp_folder):
    good = mart.publish_case_mart(spark, f"{data_root}/sf0.001", tmp_folder)
    before = plain(good.collect())
    broken = good.limit(5).withColumn("case_id", F.lit(None).cast("string"))
    results = mart.publish_if_passing(broken, f"{tmp_folder}/case_mart", mart.mart_checks, "case_mart")
    assert {r["check_name"]: r["passed"] for r in results.collect()} == {"not_null:case_id": False, "key_ratio:case_id": False}
    assert plain(spark.table("case_mart").collect()) == before
    assert plain(read_published(spark, f"{tmp_folder}/case_mart", good.schema).collect()) == before


def test_comments_as_of_case_version(spark, desk):
    cases = by(rows(desk, "cases"), "case_id")
    want = Counter()
    for comment_id, deliveries in by(rows(desk, "case_comments"), "comment_id").items():
        comment = min(deliveries, key=lambda r: r["loaded_at"])
        case, versions = {}, cases.get(comment["case_id"], []) if comment["case_id"] is not None else []
        if versions:
            known = [v for v in versions if v["last_modified"] <= comment["loaded_at"]]
            case = newest(known) if known else min(versions, key=lambda r: r["last_modified"])
        want[(comment_id, comment["case_id"], comment["created_date"], utc(comment["loaded_at"]), *(
            utc(case.get(c)) if c == "last_modified" else case.get(c) for c in history.CASE_AT_DELIVERY))] += 1
    assert plain(history.comments_as_of_case_version(spark, desk).collect()) == want


def test_model_fanout_over_time(spark, desk):
    comments = rows(desk, "case_comments")
    copies = Counter(r["case_id"] for r in joined_comment_models(desk)["account_cases"])
    want = []
    for month in sorted({f"{utc(r['loaded_at']):%Y-%m}" for r in comments}):
        loaded = Counter(r["case_id"] for r in comments if f"{utc(r['loaded_at']):%Y-%m}" <= month)
        total = sum(n * max(1, loaded[case] if case is not None else 1) for case, n in copies.items())
        want.append((month, total, len(copies), total / len(copies), total / len(copies) > 1.001))
    assert [tuple(r) for r in history.model_fanout_over_time(spark, desk).orderBy("load_month").collect()] == want


def test_map_join_relationships(spark, desk):
    tables = {name: rows(desk, name) for name in ID_COLUMNS}
    values = {(name, column): Counter(r[column] for r in table) for name, table in tables.items() for column in table[0]}
    want = Counter()
    for parent, id_column in ID_COLUMNS.items():
        ids = values[parent, id_column]
        for (child, column), held in values.items():
            shared = [v for v in held if v is not None and v in ids and type(v) is type(next(x for x in ids if x is not None))]
            if child != parent and shared:
                matched, joined = sum(held[v] for v in shared), sum(held[v] * ids[v] for v in shared)
                want[(child, column, parent, id_column, matched, held.total() - held[None] - matched,
                      held.total() - matched + joined, ids.total() - sum(ids[v] for v in shared) + joined)] += 1
    assert plain(reports.map_join_relationships(spark, desk).collect()) == want
    assert len(want) == 5


def test_overstated_order_totals(spark, desk):
    lines, segments = Counter(r["l_orderkey"] for r in rows(desk, "lineitem")), {r["c_custkey"]: r["c_mktsegment"] for r in rows(desk, "customer")}
    want = defaultdict(lambda: [0, 0, Decimal(0), Decimal(0)])
    for order in rows(desk, "orders"):
        n, price = lines[order["o_orderkey"]] or 1, Decimal(str(order["o_totalprice"] or 0))
        total = want[segments.get(order["o_custkey"])]
        total[:] = [total[0] + 1, total[1] + n, total[2] + price, total[3] + n * price]
    found = {r["c_mktsegment"]: tuple(r)[1:] for r in orders.overstated_order_totals(spark, desk).collect()}
    assert found == {k: (a, b, float(c), float(d), float(d) / float(c) if c else 0) for k, (a, b, c, d) in want.items()}


def test_describe_models_by_name(spark, desk, tmp_folder):
    want = Counter(
        (model, n, column, "bigint" if column == "comment_count" else "string", len(table),
         sum(r[column] is None for r in table), len({r[column] for r in table} - {None}))
        for model, table in joined_comment_models(desk).items() for n, column in enumerate(table[0], 1)
    )
    assert plain(builds.describe_models_by_name(spark, desk, tmp_folder).collect()) == want


def test_fanout_profile_with_examples(spark, desk):
    want = Counter()
    for model, table in joined_comment_models(desk).items():
        counts = Counter(r["case_id"] for r in table)
        ratio = len(table) / len(counts)
        profile = (model, len(table), len(counts), ratio)
        if ratio <= 1.001:
            want[(*profile, None, False, None, None, None)] += 1
            continue
        extra = Decimal(100 * (len(table) - len(counts))) / len(counts)
        percent = float(extra.quantize(Decimal("0.01"), ROUND_HALF_UP))
        repeated = sorted(((-n, key is None, (key or "").encode(), key) for key, n in counts.items() if n > 1))
        for rank, (n, _, _, key) in enumerate(repeated[:5], 1):
            want[(*profile, percent, True, rank, key, -n)] += 1
    assert plain(reports.fanout_profile_with_examples(spark, desk).collect()) == want


def test_guarded_model_builds(spark, desk, tmp_folder):
    tables = {name: rows(desk, name) for name in ("accounts", "cases", "contacts")}
    per_case = [Counter(r["case_id"] for r in rows(desk, name)) for name in ("case_comments", "case_history")]
    contacts = Counter(r["account_id"] for r in tables["contacts"])
    joined = [r["case_id"] for r in joined_comment_models(desk)["account_cases"]]

    def fanned(keys, *counts) -> int:
        """Rows of a left join of ``keys`` to children with these counts per key."""
        total = 0
        for key in keys:
            n = 1
            for count in counts:
                n *= max(1, count[key]) if key is not None else 1
            total += n
        return total

    account_ids = [r["account_id"] for r in tables["accounts"]]
    forecasts = {
        "account_contacts": (len(account_ids), fanned(account_ids, contacts)),
        "account_cases": (len(account_ids), len(joined)),
        "account_case_comments": (len(joined), fanned(joined, per_case[0])),
        "account_case_history": (len(joined), fanned(joined, per_case[1])),
        "case_comments_history": (len(tables["cases"]), fanned([r["case_id"] for r in tables["cases"]], *per_case)),
    }
    for limit in (10.0, 3.0):
        want = Counter(
            (model, base, n, n / base, "built" if n / base <= limit else "refused", n if n / base <= limit else None)
            for model, (base, n) in forecasts.items()
        )
        assert plain(builds.guarded_model_builds(spark, desk, tmp_folder, limit).collect()) == want
        assert {"built", "refused"} == {key[4] for key in want}


def test_row_forecast_equals_the_join_at_each_level(spark, data_root):
    desk = Desk(spark, f"{data_root}/sf0.001")
    links = [
        Link(desk.cases, "account_id", "account_id", {"case_id": "case", "contact_id": "who"}),
        Link(desk.case_comments, "case", "case_id", ["comment_id"]),
        Link(desk.contacts, "who", "contact_id", ["email"]),
        Link(desk.case_history, "case", "case_id", ["field"]),
        Link(desk.contacts, "account_id", "account_id", {"contact_name": "colleague"}),
    ]
    found = forecast_rows(desk.accounts, links)
    assert [r["row_count"] for r in found.orderBy("level").collect()] == [
        join_chain(desk.accounts, links[:n]).count() for n in range(len(links) + 1)]


def test_allocated_order_totals(spark, desk):
    lines, prices = by(rows(desk, "lineitem"), "l_orderkey"), {}
    want = defaultdict(lambda: [0, set(), 0.0, 0.0])
    for order in rows(desk, "orders"):
        key, price = order["o_orderkey"], order["o_totalprice"] or 0
        prices[key] = price
        own = lines.get(key, [{"l_suppkey": None}])
        for line in own:
            total = want[line["l_suppkey"]]
            total[:] = [total[0] + 1, total[1] | {key}, total[2] + price, total[3] + price / len(own)]
    found = orders.allocated_order_totals(spark, desk).collect()
    assert {r["l_suppkey"]: (r["joined_rows"], r["order_count"]) for r in found} == {k: (v[0], len(v[1])) for k, v in want.items()}
    for row in found:
        assert (row["joined_total"], row["allocated_total"]) == pytest.approx(tuple(want[row["l_suppkey"]][2:]))
    assert sum(r["allocated_total"] for r in found) == pytest.approx(sum(prices.values()))


def test_lost_and_multiplied_rows(spark, desk):
    tables = {name: rows(desk, name) for name in ("accounts", "cases", "case_comments")}
    uses = {name: Counter() for name in tables}
    cases, comments = defaultdict(list), defaultdict(list)
    for n, case in enumerate(tables["cases"]):
        cases[case["account_id"]].append(n)
    for n, comment in enumerate(tables["case_comments"]):
        comments[comment["case_id"]].append(n)
    total = 0
    for a, account in enumerate(tables["accounts"]):
        for c in cases.get(account["account_id"], [None]) if account["account_id"] is not None else [None]:
            case_id = None if c is None else tables["cases"][c]["case_id"]
            for m in comments.get(case_id, [None]) if case_id is not None else [None]:
                total += 1
                uses["accounts"][a] += 1
                uses["cases"][c] += 1
                uses["case_comments"][m] += 1
    want = Counter()
    for name, table in tables.items():
        counts = [uses[name][n] for n in range(len(table))]
        want[(name, len(table), counts.count(0), counts.count(1), sum(c > 1 for c in counts), sum(counts))] += 1
    assert plain(causes.lost_and_multiplied_rows(spark, desk).collect()) == want
    assert ("accounts", total) in {(key[0], key[5]) for key in want}


def test_explain_duplicate_keys(spark, desk):
    tables = {name: (rows(desk, name), key) for name, key in ID_COLUMNS.items()}
    tables["account_case_comments"] = joined_comment_models(desk)["account_case_comments"], "case_id"
    want = Counter()
    for name, (table, key) in tables.items():
        repeated = [group for group in by(table, key).values() if len(group) > 1]
        for column in table[0].keys() - {key}:
            want[(name, column, len(repeated), sum(len({r[column] for r in group}) > 1 for group in repeated))] += 1
    assert plain(causes.explain_duplicate_keys(spark, desk).collect()) == want


def test_case_timeline(spark, desk):
    known = {r["case_id"] for r in rows(desk, "cases")} - {None}
    events = defaultdict(list)
    for comment_id, deliveries in by(rows(desk, "case_comments"), "comment_id").items():
        first = min(deliveries, key=lambda r: r["loaded_at"])
        events[first["case_id"]].append((utc(first["loaded_at"]), "comment", comment_id, first["comment_body"], None, None, None))
    for history_id, (change, *_) in by(rows(desk, "case_history"), "history_id").items():
        events[change["case_id"]].append(
            (utc(change["changed_at"]), "change", str(history_id), None, change["field"], change["old_value"], change["new_value"]))
    want = Counter(
        (case_id, n, *event) for case_id, own in events.items() if case_id in known
        for n, event in enumerate(sorted(own, key=lambda e: (e[0], e[1], e[2].encode())), 1)
    )
    assert plain(history.case_timeline(spark, desk).collect()) == want
