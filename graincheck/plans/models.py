"""The support desk's models, expressed with the generic operators.

* ``account_cases``: every account with each of its cases (accounts without a
  case padded); the grain is one row per (account row, case row).
* ``account_case_comments``: one level further, to comments; known to fan out.
* ``account_cases_with_fix``: the same join with comments rolled up to a count
  and a latest date, so comments never multiply rows.
* ``no_duplicates``: one user row per customer, the newest version.
* ``account_contacts``, ``account_case_history`` and the rollups beside them
  apply the same patterns to the desk's other children.

Every function takes DataFrames and returns a lazy DataFrame; the jobs in
``graincheck.plans.builds`` read the extracts and write the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graincheck.operators.bags import bag_left_join, to_bag
from graincheck.operators.repair import (
    Link,
    attach_children,
    join_chain,
    join_children,
    keep_first,
    pad_childless,
    rollup_children,
)

ACCOUNT_COLUMNS = ["account_id", "account_name", "industry", "segment"]
CASE_COLUMNS = ["case_id", "subject", "priority", "status"]
ACCOUNT_CASE_GRAIN = ACCOUNT_COLUMNS + CASE_COLUMNS + ["case_created_date"]


def _accounts(accounts: DataFrame) -> DataFrame:
    return accounts.select(*ACCOUNT_COLUMNS)


def account_cases(accounts: DataFrame, cases: DataFrame) -> DataFrame:
    """Accounts to cases, left-joined on ``account_id``.

    Columns: the four account columns, then ``case_id``, ``subject``,
    ``priority``, ``status``, ``created_date`` of the case. Cases whose account
    is NULL or unknown do not appear; repeated rows on either side multiply.
    """
    return attach_children(
        _accounts(accounts), cases, "account_id", CASE_COLUMNS + ["created_date"]
    )


def _account_cases_renamed(accounts: DataFrame, cases: DataFrame) -> DataFrame:
    # account_cases with the case's date renamed, ready for a second level.
    return attach_children(
        _accounts(accounts),
        cases,
        "account_id",
        {**{c: c for c in CASE_COLUMNS}, "created_date": "case_created_date"},
    )


COMMENT_COLUMNS = {"comment_id": "comment_id", "comment_body": "comment_body",
                   "created_date": "comment_created_date"}


def account_case_comments(accounts: DataFrame, cases: DataFrame, comments: DataFrame) -> DataFrame:
    """Accounts to cases to comments, padded at both levels.

    Columns: ``ACCOUNT_CASE_GRAIN``, then ``comment_id``, ``comment_body`` and
    ``comment_created_date``. One row per comment row of each matched case row
    of each account row.
    """
    return join_chain(
        _accounts(accounts),
        [
            Link(cases, "account_id", "account_id",
                 {**{c: c for c in CASE_COLUMNS}, "created_date": "case_created_date"}),
            # One long-running case can hold a large share of all comments.
            Link(comments, "case_id", "case_id", COMMENT_COLUMNS, split_hot_keys="auto"),
        ],
    )


def account_cases_for_comments(accounts: DataFrame, cases: DataFrame) -> DataFrame:
    """``account_cases`` with ``ACCOUNT_CASE_GRAIN`` columns: the parent side of comments."""
    return _account_cases_renamed(accounts, cases)


def attach_comments(parents: DataFrame, comments: DataFrame, padded: bool = True) -> DataFrame:
    """Comments joined to ``account_cases_for_comments`` rows; ``padded`` keeps cases without one."""
    if padded:
        return attach_children(parents, comments, "case_id", COMMENT_COLUMNS, split_hot_keys="auto")
    return join_children(parents, comments, "case_id", COMMENT_COLUMNS)


def parents_from_account_cases(account_cases_table: DataFrame) -> DataFrame:
    """A built ``account_cases`` table as the parent side of the comment models."""
    return account_cases_table.withColumnRenamed("created_date", "case_created_date")


def fix_comments(parents: DataFrame, comments: DataFrame) -> DataFrame:
    """``account_cases_with_fix`` from ``account_cases_for_comments`` rows and the comments."""
    return rollup_children(
        parents,
        comments,
        "case_id",
        ACCOUNT_CASE_GRAIN,
        counts={"comment_count": "comment_id"},
        maxes={"latest_comment_date": "created_date"},
    )


def account_cases_with_fix(accounts: DataFrame, cases: DataFrame, comments: DataFrame) -> DataFrame:
    """``ACCOUNT_CASE_GRAIN`` with ``comment_count`` and ``latest_comment_date``.

    Equals grouping ``account_case_comments`` by the account and case columns
    (NULL equal to NULL) and counting non-NULL comment ids; comments are rolled
    up per case before the join instead.
    """
    return fix_comments(_account_cases_renamed(accounts, cases), comments)


def no_duplicates(users: DataFrame) -> DataFrame:
    """One row per ``customer_id``: the version with the newest ``created_at``.

    A NULL ``created_at`` ranks below every timestamp. Among tied versions one
    survives, with name and email from that same row.
    """
    latest = keep_first(users, ["customer_id"], [F.col("created_at").desc_nulls_last()])
    return latest.select("customer_id", "name", "email")


def account_contacts(accounts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Accounts to contacts, accounts without contacts padded."""
    return attach_children(
        _accounts(accounts),
        contacts,
        "account_id",
        {"contact_id": "contact_id", "contact_name": "contact_name", "email": "email",
         "created_date": "contact_created_date"},
    )


def contact_rollup_per_account(accounts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Account columns with ``contact_count`` and ``latest_contact_date``, one row per group."""
    return rollup_children(
        _accounts(accounts),
        contacts,
        "account_id",
        ACCOUNT_COLUMNS,
        counts={"contact_count": "contact_id"},
        maxes={"latest_contact_date": "created_date"},
    )


def account_case_history(accounts: DataFrame, cases: DataFrame, history: DataFrame) -> DataFrame:
    """Accounts to cases to field changes, padded at both levels."""
    return join_chain(
        _accounts(accounts),
        [
            Link(cases, "account_id", "account_id",
                 {**{c: c for c in CASE_COLUMNS}, "created_date": "case_created_date"}),
            Link(history, "case_id", "case_id", HISTORY_COLUMNS, split_hot_keys="auto"),
        ],
    )


HISTORY_COLUMNS = ["history_id", "field", "old_value", "new_value", "changed_at"]


def case_comments_history(cases: DataFrame, comments: DataFrame, history: DataFrame) -> DataFrame:
    """Case rows with every comment and every field change, which multiply each other.

    Count its rows with ``forecast_rows`` before building it: a busy case can make it too large to store.
    """
    return join_chain(cases, [
        Link(comments, "case_id", "case_id", COMMENT_COLUMNS, split_hot_keys="auto"),
        Link(history, "case_id", "case_id", HISTORY_COLUMNS, split_hot_keys="auto"),
    ])


def account_cases_with_history_fix(accounts: DataFrame, cases: DataFrame, history: DataFrame) -> DataFrame:
    """``ACCOUNT_CASE_GRAIN`` with ``change_count`` and ``latest_change_at``."""
    return rollup_children(
        _account_cases_renamed(accounts, cases),
        history,
        "case_id",
        ACCOUNT_CASE_GRAIN,
        counts={"change_count": "history_id"},
        maxes={"latest_change_at": "changed_at"},
    )


# Count-only views of the models. A bag holds one row per distinct combination
# of the listed columns with the number of model rows it stands for, computed
# from per-key counts of each input: the expansion is never materialized, so a
# case holding a third of all comments is one row here.


def account_cases_bag(accounts: DataFrame, cases: DataFrame) -> DataFrame:
    """``account_id``, ``case_id``, ``weight``: rows of ``account_cases`` per pair."""
    return bag_left_join(
        to_bag(accounts, ["account_id"]),
        to_bag(cases, ["account_id", "case_id"]).withColumnRenamed("account_id", "__case_account"),
        ("account_id", "__case_account"),
    )


def account_case_comments_bag(accounts: DataFrame, cases: DataFrame, comments: DataFrame) -> DataFrame:
    """``account_id``, ``case_id``, ``weight``: rows of ``account_case_comments`` per pair."""
    return bag_left_join(
        account_cases_bag(accounts, cases),
        to_bag(comments, ["case_id"]).withColumnRenamed("case_id", "__comment_case"),
        ("case_id", "__comment_case"),
    )


def account_case_history_bag(accounts: DataFrame, cases: DataFrame, history: DataFrame) -> DataFrame:
    """``account_id``, ``case_id``, ``weight``: rows of ``account_case_history`` per pair."""
    return bag_left_join(
        account_cases_bag(accounts, cases),
        to_bag(history, ["case_id"]).withColumnRenamed("case_id", "__history_case"),
        ("case_id", "__history_case"),
    )


def account_contacts_bag(accounts: DataFrame, contacts: DataFrame) -> DataFrame:
    """``account_id``, ``contact_id``, ``weight``: rows of ``account_contacts`` per pair."""
    return bag_left_join(
        to_bag(accounts, ["account_id"]),
        to_bag(contacts, ["account_id", "contact_id"]).withColumnRenamed("account_id", "__contact_account"),
        ("account_id", "__contact_account"),
    )


# Expected-result SQL for the models, written from their plain definitions (join
# first); the tests run it in DuckDB over the same extracts.

ACCOUNT_CASES_SQL = """
SELECT a.account_id, a.account_name, a.industry, a.segment,
       c.case_id, c.subject, c.priority, c.status, c.created_date
FROM accounts a
LEFT JOIN cases c ON a.account_id = c.account_id
"""

ACCOUNT_CASE_COMMENTS_SQL = """
SELECT a.account_id, a.account_name, a.industry, a.segment,
       c.case_id, c.subject, c.priority, c.status, c.created_date AS case_created_date,
       cc.comment_id, cc.comment_body, cc.created_date AS comment_created_date
FROM accounts a
LEFT JOIN cases c ON a.account_id = c.account_id
LEFT JOIN case_comments cc ON c.case_id = cc.case_id
"""

ACCOUNT_CASES_WITH_FIX_SQL = """
SELECT a.account_id, a.account_name, a.industry, a.segment,
       c.case_id, c.subject, c.priority, c.status, c.created_date AS case_created_date,
       count(cc.comment_id) AS comment_count,
       max(cc.created_date) AS latest_comment_date
FROM accounts a
LEFT JOIN cases c ON a.account_id = c.account_id
LEFT JOIN case_comments cc ON c.case_id = cc.case_id
GROUP BY ALL
"""

NO_DUPLICATES_SQL = """
SELECT customer_id, name, email
FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC NULLS LAST) AS rn
  FROM users
) WHERE rn = 1
"""

ACCOUNT_CONTACTS_SQL = """
SELECT a.account_id, a.account_name, a.industry, a.segment,
       ct.contact_id, ct.contact_name, ct.email, ct.created_date AS contact_created_date
FROM accounts a
LEFT JOIN contacts ct ON a.account_id = ct.account_id
"""

CONTACT_ROLLUP_PER_ACCOUNT_SQL = """
SELECT a.account_id, a.account_name, a.industry, a.segment,
       count(ct.contact_id) AS contact_count,
       max(ct.created_date) AS latest_contact_date
FROM accounts a
LEFT JOIN contacts ct ON a.account_id = ct.account_id
GROUP BY ALL
"""

ACCOUNT_CASE_HISTORY_SQL = """
SELECT a.account_id, a.account_name, a.industry, a.segment,
       c.case_id, c.subject, c.priority, c.status, c.created_date AS case_created_date,
       h.history_id, h.field, h.old_value, h.new_value, h.changed_at
FROM accounts a
LEFT JOIN cases c ON a.account_id = c.account_id
LEFT JOIN case_history h ON c.case_id = h.case_id
"""

ACCOUNT_CASES_WITH_HISTORY_FIX_SQL = """
SELECT a.account_id, a.account_name, a.industry, a.segment,
       c.case_id, c.subject, c.priority, c.status, c.created_date AS case_created_date,
       count(h.history_id) AS change_count,
       max(h.changed_at) AS latest_change_at
FROM accounts a
LEFT JOIN cases c ON a.account_id = c.account_id
LEFT JOIN case_history h ON c.case_id = h.case_id
GROUP BY ALL
"""
