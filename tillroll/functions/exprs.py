"""Column expressions for the platform's business rules.

Everything here builds JVM-side Spark expressions; nothing runs in Python per
row. Money stays ``decimal(18,2)`` and every rounding that the reports need is
done half-to-even in whole units, so results do not depend on partitioning.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.schemas import MONEY

# Placeholders the platform stores or shows for missing customer details.
WALKIN_EMAIL = "walkin@example.com"
WALKIN_NAME = "Walk-in Customer"
NOT_AVAILABLE = "N/A"
VALUED_CUSTOMER = "Valued Customer"
ONLINE_LABEL = "Online"
STOREFRONT_LABEL = "Storefront"

# Default report time used when a caller gives none.
DEFAULT_AS_OF = "2025-12-31 12:00:00"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends."""
    return F.btrim(col(c), F.lit(" \t\n\x0b\f\r"))


def norm(c: Column | str) -> Column:
    """Lower-case after stripping outer white space; the key for e-mails and names."""
    return F.lower(strip_ws(c))


def is_empty(c: Column | str) -> Column:
    """NULL or the empty string (a value that reads as false)."""
    c = col(c)
    return c.isNull() | (c == F.lit(""))


def is_blank(c: Column | str) -> Column:
    """NULL, or nothing left after stripping white space."""
    c = col(c)
    return c.isNull() | (strip_ws(c) == F.lit(""))


def or_default(c: Column | str, default: str) -> Column:
    """The value, or ``default`` when it is NULL or empty."""
    c = col(c)
    return F.when(is_empty(c), F.lit(default)).otherwise(c)


def money(c: Column | str) -> Column:
    return col(c).cast(MONEY)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def cents(c: Column | str) -> Column:
    """A money amount as a whole number of cents."""
    return (col(c) * F.lit(100)).cast("bigint")


def from_units(units: Column, places: int, dtype: str) -> Column:
    """Whole units of 10^-places back to a decimal of type ``dtype``."""
    return (units.cast("decimal(38,0)") / F.lit(10**places)).cast(dtype)


def div_half_even(num: Column, den: Column) -> Column:
    """Integer quotient of two whole numbers rounded half to even; NULL when den is 0."""
    a, b = F.abs(num), F.abs(den)
    # (a - a % b) is a multiple of b, so the decimal quotient is a whole number;
    # a double quotient would lose exactness above 2^53.
    q = ((a - a % b).cast("decimal(38,0)") / b.cast("decimal(38,0)")).cast("bigint")
    r = a % b
    up = (r * 2 > b) | ((r * 2 == b) & (q % 2 == 1))
    mag = q + F.when(up, 1).otherwise(0)
    sign = F.when((num < 0) != (den < 0), -1).otherwise(1)
    return F.when(den == 0, F.lit(None)).otherwise(mag * sign)


def ratio_half_even(num: Column, den: Column, places: int, dtype: str) -> Column:
    """num / den rounded half to even to ``places`` decimals, for whole-number inputs."""
    scaled = num.cast("bigint") * F.lit(10**places)
    return from_units(div_half_even(scaled, den.cast("bigint")), places, dtype)


def money_div_half_even(amount: Column, den: Column) -> Column:
    """A money amount divided by a whole number, half-even to cents."""
    return from_units(div_half_even(cents(amount), den.cast("bigint")), 2, "decimal(18,2)")


def ts_literal(value: str | datetime | date) -> Column:
    """A zone-free timestamp literal (``timestamp_ntz``)."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.to_timestamp_ntz(F.lit(value))


def as_of_date(as_of: str | datetime) -> Column:
    return F.to_date(ts_literal(as_of))


def email_key(c: Column | str = "customer_email") -> Column:
    """Customer key by e-mail: trimmed, lower-cased; NULL for a NULL or empty e-mail."""
    c = col(c)
    return F.when(is_empty(c), F.lit(None).cast("string")).otherwise(norm(c))


def guest_key(email: Column | str = "customer_email", sale_id: Column | str = "id") -> Column:
    """Customer key where each sale without an e-mail is its own guest."""
    email = col(email)
    return F.when(is_empty(email), F.concat(F.lit("guest-"), col(sale_id).cast("string"))).otherwise(
        norm(email)
    )


def pooled_key(email: Column | str = "customer_email") -> Column:
    """Customer key where every sale without an e-mail is the walk-in customer."""
    return norm(or_default(email, WALKIN_EMAIL))


def campaign_verdict(status: Column, start: Column, end: Column, at: Column) -> Column:
    """Validity of a campaign at time ``at``: stopped, not_started, expired or valid.

    Only the exact status 'stopped' blocks; NULL bounds are open and both
    bounds are inclusive.
    """
    return (
        F.when(status.eqNullSafe("stopped"), F.lit("stopped"))
        .when(at < start, F.lit("not_started"))
        .when(at > end, F.lit("expired"))
        .otherwise(F.lit("valid"))
    )


def apply_discount(total: Column, discount_type: Column, value: Column) -> Column:
    """Invoice total after a coupon, half-even to cents.

    'percentage' scales the total by (1 - v/100) with no floor; 'amount'
    subtracts v but never goes below 0; anything else leaves the total.
    """
    total_c = cents(total)
    pct_units = (value * F.lit(100)).cast("bigint")
    pct = div_half_even(total_c * (F.lit(10000) - pct_units), F.lit(10000))
    amt = F.greatest(total_c - cents(value), F.lit(0))
    out = (
        F.when(value.isNull(), total_c)
        .when(discount_type == "percentage", pct)
        .when(discount_type == "amount", amt)
        .otherwise(total_c)
    )
    return from_units(out, 2, "decimal(18,2)")


def in_scope(merchants: DataFrame) -> DataFrame:
    """Merchants whose reports are produced: status is anything but exactly 'pending'."""
    return merchants.filter(~F.col("status").eqNullSafe("pending")).withColumnRenamed("id", "user_id")


def scoped(df: DataFrame, merchants: DataFrame, key: str = "user_id") -> DataFrame:
    """Rows of in-scope merchants only."""
    scope = in_scope(merchants).select(F.col("user_id").alias(key))
    return df.join(scope, on=key, how="left_semi")

