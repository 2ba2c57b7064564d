"""The generic operators on a second schema: customers, orders and line items.

Here keys are longs and times are timestamps without a zone. Line items are
not unique on (order, line number), and only a filtered set of orders is
joined, so customers without one are padded. Each result is checked against
DuckDB running the plain definition.
"""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from graincheck.operators.checks import check_key_ratio
from graincheck.operators.profile import (
    child_count_distribution,
    id_profile,
    key_profile,
    oversized_groups,
    top_duplicate_keys,
)
from graincheck.operators.repair import attach_children, keep_first, rollup_children
from tests.oracle import norm_rows


@pytest.fixture(scope="module")
def star(spark, data_root):
    d = f"{data_root}/sf0.01"
    read = {t: spark.read.parquet(f"{d}/{t}.parquet") for t in ("customer", "orders", "lineitem")}
    urgent = read["orders"].where(F.col("o_orderpriority") == "1-URGENT")
    cu = attach_children(read["customer"].select("c_custkey", "c_name"), urgent, ("c_custkey", "o_custkey"),
                         ["o_orderkey", "o_orderdate"])
    cul = attach_children(cu, read["lineitem"], ("o_orderkey", "l_orderkey"), ["l_linenumber", "l_shipdate"])
    con = duckdb.connect()
    for t in ("customer", "orders", "lineitem"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    con.execute("""CREATE VIEW cu AS SELECT c.c_custkey, c.c_name, o.o_orderkey, o.o_orderdate
                   FROM customer c LEFT JOIN (SELECT * FROM orders WHERE o_orderpriority = '1-URGENT') o
                   ON c.c_custkey = o.o_custkey""")
    con.execute("""CREATE VIEW cul AS SELECT cu.*, l.l_linenumber, l.l_shipdate
                   FROM cu LEFT JOIN lineitem l ON cu.o_orderkey = l.l_orderkey""")
    return {**read, "cu": cu, "cul": cul, "db": con}


def sql(star, text):
    return norm_rows(star["db"].execute(text).fetchall())


def test_key_ratio_on_non_unique_line_keys(star):
    (row,) = check_key_ratio(star["lineitem"], ["l_orderkey", "l_linenumber"], 1.05).collect()
    want = sql(star, """SELECT count(*), (SELECT count(*) FROM (SELECT DISTINCT l_orderkey, l_linenumber
                        FROM lineitem)) FROM lineitem""")[0]
    assert (row["row_count"], row["unique_combinations"]) == want
    assert row["fanout_ratio"] == pytest.approx(want[0] / want[1])


def test_profiles_of_padded_joins(star):
    idp = id_profile(star["cu"], "o_orderkey").first()
    assert (idp["total_rows"], idp["distinct_ids"]) == sql(
        star, "SELECT count(*), count(DISTINCT o_orderkey) FROM cu")[0]
    kp = key_profile(star["cul"], ["o_orderkey"]).first()
    rows, groups = sql(star, "SELECT count(*), (SELECT count(*) FROM (SELECT DISTINCT o_orderkey FROM cul)) FROM cul")[0]
    assert (kp["total_rows"], kp["distinct_groups"]) == (rows, groups)
    assert kp["fanout_pct"] == ((20000 * (rows - groups) + groups) // (2 * groups)) / 100


def test_drill_downs(star):
    tops = [tuple(r) for r in top_duplicate_keys(star["lineitem"], ["l_orderkey", "l_linenumber"]).collect()]
    want = sql(star, """SELECT l_orderkey, l_linenumber, count(*) FROM lineitem GROUP BY ALL HAVING count(*) > 1
                        ORDER BY 3 DESC, 1, 2 LIMIT 5""")
    assert norm_rows(tops) == want
    groups = oversized_groups(star["lineitem"], ["l_orderkey"], threshold=10).collect()
    assert len(groups) == sql(star, "SELECT count(*) FROM (SELECT l_orderkey FROM lineitem GROUP BY 1 "
                                    "HAVING count(*) > 10)")[0][0]


def test_line_count_histogram(star):
    rows = child_count_distribution(star["orders"], star["lineitem"], ("o_orderkey", "l_orderkey"),
                                    ["o_orderkey"], "l_linenumber").collect()
    want = sql(star, """WITH per AS (SELECT o.o_orderkey, count(l.l_linenumber) AS n FROM orders o
                        LEFT JOIN lineitem l ON o.o_orderkey = l.l_orderkey GROUP BY 1),
                        t AS (SELECT count(*) AS g FROM per)
                        SELECT n, count(*), ((20000 * count(*) + any_value(t.g)) // (2 * any_value(t.g)))::DOUBLE / 100
                        FROM per, t GROUP BY n ORDER BY n""")
    assert norm_rows(rows) == want
    assert rows[0]["child_count"] == 0


def test_newest_order_per_customer(star):
    kept = keep_first(star["orders"], ["o_custkey"], [F.col("o_orderdate").desc(), F.col("o_orderkey")])
    got = sorted((r["o_custkey"], r["o_orderkey"]) for r in kept.collect())
    want = sorted(sql(star, """SELECT o_custkey, o_orderkey FROM (SELECT *, row_number() OVER (PARTITION BY
                               o_custkey ORDER BY o_orderdate DESC, o_orderkey) AS rn FROM orders) WHERE rn = 1"""))
    assert got == want


def test_rollup_of_lines_per_padded_order(star):
    fixed = rollup_children(star["cu"], star["lineitem"], ("o_orderkey", "l_orderkey"),
                            ["c_custkey", "c_name", "o_orderkey", "o_orderdate"],
                            counts={"lines": "l_linenumber"}, maxes={"last_ship": "l_shipdate"})
    want = sql(star, """SELECT c_custkey, c_name, o_orderkey, o_orderdate, count(l_linenumber),
                        max(l_shipdate) FROM cul GROUP BY ALL""")
    assert sorted(norm_rows(fixed.collect()), key=repr) == sorted(want, key=repr)
