"""Column expressions shared by the operators.

Everything here builds a JVM-side ``Column`` so that it stays inside whole-stage
code generation; nothing runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "safe_ratio",
    "percent_half_up",
    "key_json",
    "is_iso_date",
    "utc_date",
]


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, and 0.0 when the denominator is 0.

    Both sides are widened to double (never float, whose 24-bit mantissa makes
    16,777,217 / 16,777,216 exactly 1.0). ``try_divide`` keeps ANSI mode from
    raising on a zero divisor, and ``coalesce`` turns the resulting NULL, or a
    NULL from an aggregate over no rows, into 0.0.
    """
    return F.coalesce(
        F.try_divide(numerator.cast("double"), denominator.cast("double")),
        F.lit(0.0),
    )


def percent_half_up(part: Column, total: Column) -> Column:
    """``part * 100 / total`` rounded half up to two places, exactly.

    Computed in integers as ``(20000 * part + total) div (2 * total) / 100`` so
    that no engine-specific decimal or binary rounding leaks into the result.
    Both arguments must be non-negative integral columns. NULL when ``total``
    is 0.
    """
    part, total = part.cast("decimal(30,0)"), total.cast("decimal(30,0)")  # counts of a join can pass 64 bits here
    numerator = part * F.lit(20000) + total
    denominator = total * F.lit(2)
    quotient = F.when(denominator != 0, _floor_div(numerator, denominator))
    return quotient.cast("double") / F.lit(100.0)


def _floor_div(numerator: Column, denominator: Column) -> Column:
    # SQL's integral ``div``: exact, with no detour through double.
    return F.call_function("div", numerator, denominator)


def key_json(columns: list[str]) -> Column:
    """Compact JSON object of ``columns`` in the given order, NULL written as null."""
    return F.to_json(
        F.struct(*[F.col(c) for c in columns]),
        {"ignoreNullFields": "false"},
    )


def is_iso_date(text: Column) -> Column:
    """True when ``text`` is a real calendar date written exactly as YYYY-MM-DD.

    The pattern rejects other layouts and padding; the round trip through
    ``try_to_date`` rejects impossible days such as 2023-02-30. NULL text gives
    False, never NULL.
    """
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    return F.coalesce(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
        & parsed.isNotNull()
        & (F.date_format(parsed, "yyyy-MM-dd") == text),
        F.lit(False),
    )


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
