"""Column expressions shared by the models.

Each function takes and returns ``Column`` objects built from Spark's own
functions, so every expression stays inside whole-stage code generation.
Single built-in calls (``to_date``, ``coalesce``, ``replace``,
``date_trunc``, ``date_format``, ``date_sub``) are used directly at the call
sites rather than wrapped here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exact money type of the trip warehouse.
MONEY = "decimal(38,9)"

# Text hashed in place of a NULL part of a surrogate key.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"

# Payment type codes and their labels; any other code, or NULL, is 'EMPTY'.
PAYMENT_TYPE_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
UNLABELLED_PAYMENT = "EMPTY"


def utc_key_text(ts: Column) -> Column:
    """A timestamp as key text: ``yyyy-MM-dd HH:mm:ss+00`` in UTC."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), F.lit("+00"))


def surrogate_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts as text joined by ``-``.

    A NULL part hashes as a fixed token instead of vanishing, so keys that
    differ only in which part is NULL stay different.
    """
    texts = [F.coalesce(p.cast("string"), F.lit(NULL_KEY_PART)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))


def trip_id(vendor: Column, pickup: Column) -> Column:
    """Stable trip id: hash of vendor and UTC pickup time."""
    return surrogate_key(vendor, utc_key_text(pickup))


def payment_type_label(code: Column) -> Column:
    """Label of a payment type code; ``EMPTY`` for anything else or NULL."""
    label = None
    for value, text in PAYMENT_TYPE_LABELS.items():
        label = (F.when(code == value, text) if label is None
                 else label.when(code == value, text))
    return label.otherwise(UNLABELLED_PAYMENT)


def to_money(amount: Column) -> Column:
    """A raw double amount as exact money, rounded half up to 9 places.

    NULL stays NULL. NaN, infinities and overflow fail the job, since as NULL
    they would silently drop out of every sum.
    """
    unfit = F.raise_error(F.concat(F.lit("amount does not fit money: "), amount.cast("string")))
    return F.coalesce(amount.try_cast(MONEY), F.when(amount.isNotNull(), unfit.cast(MONEY)))


def round_half_away_int(value: Column) -> Column:
    """A fractional number as a whole number, halves rounded away from zero.

    Text that is not a whole number becomes NULL.
    """
    return F.round(value, 0).try_cast("long")


def safe_cast_int(value: Column) -> Column:
    """Integer, or NULL when the value does not convert."""
    return value.try_cast("long")


def year_month_label(ts: Column) -> Column:
    """``2020-04``: year and month of a UTC time."""
    return F.date_format(ts, "yyyy-MM")


def year_quarter_label(ts: Column) -> Column:
    """``2020-1``: year and quarter of a UTC time."""
    return F.concat_ws("-", F.year(ts).cast("string"), F.quarter(ts).cast("string"))


def duration_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``; negative when end is earlier."""
    return F.timestamp_diff("SECOND", start, end)


def duration_hours(start: Column, end: Column) -> Column:
    """Fractional hours from ``start`` to ``end``, exact to the microsecond."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(3_600_000_000.0)


def minute_boundaries(start: Column, end: Column) -> Column:
    """Minute boundaries crossed between two times: 10:00:59 to 10:01:01 is 1."""
    return F.timestamp_diff(
        "MINUTE", F.date_trunc("minute", start), F.date_trunc("minute", end)
    )


def percent_change(current: Column, previous: Column, places: int = 2) -> Column:
    """``100 * (current - previous) / previous``, rounded half up, as a double.

    NULL when the base is NULL or zero.
    """
    base = F.abs(previous)
    scaled = F.lit(100 * 10**places) * F.abs(current - previous)
    # Whole-number division of decimals is exact, so the one rounding is the last step.
    size = F.call_function("div", F.lit(2) * scaled + base, F.nullif(F.lit(2) * base, F.lit(0)))
    sign = F.signum((current - previous).cast("double")) * F.signum(previous.cast("double"))
    return sign * size / F.lit(float(10**places))


def cents_to_dollars(cents: Column, places: int = 2) -> Column:
    """Whole cents as a dollar amount with ``places`` decimals.

    The division is exact in decimal arithmetic; rounding is half away from
    zero, so two places keep every cent.
    """
    dollars = cents.cast("decimal(38,0)") / F.lit(100)
    return F.round(dollars, places).cast(f"decimal(16,{places})")


def exact_cast(name: str, found: T.DataType, wanted: T.DataType) -> Column:
    """Column ``name`` in another type; a value that has no equal there fails the job."""
    value = F.col(f"`{name}`")
    if found == wanted:
        return value
    typed = value.try_cast(wanted)
    equal = typed.isNotNull() if isinstance(found, T.StringType) else typed.try_cast(found).eqNullSafe(value)
    unfit = F.raise_error(F.concat(F.lit(f"{name} doesn't fit {wanted.simpleString()}: "), value.cast("string")))
    return F.when(value.isNull() | equal, typed).otherwise(unfit.cast(wanted))
