"""Which merchants and stores a report covers.

Reports cover every merchant whose status is anything but exactly
'pending'. A report can further be narrowed to named merchants and to one
store; the store filter narrows invoices (and through them their lines) and
reviews, never the product catalogue used for costs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exprs import in_scope
from tillroll.sources.tables import Tables


def tenant_scope(t: Tables) -> DataFrame:
    """Merchants whose reports are produced: status is anything but exactly 'pending'."""
    return in_scope(t.merchants).select("user_id", "status")


def narrow(t: Tables, user_ids=None, location_id: int | None = None) -> Tables:
    """The tables of in-scope merchants, optionally only ``user_ids`` and one store.

    The store filter narrows invoices (and through them their lines) and
    reviews, never the product catalogue used for costs.
    """
    merchants = t.merchants.filter(~F.col("status").eqNullSafe("pending"))
    if user_ids is not None:
        merchants = merchants.filter(F.col("id").isin(list(user_ids)))
    keep = merchants.select(F.col("id").alias("user_id"))
    owned = {
        name: getattr(t, name).join(keep, "user_id", "left_semi")
        for name in ("stores", "products", "invoices", "store_reviews", "campaigns", "staff", "expenses")
    }
    if location_id is not None:
        owned["invoices"] = owned["invoices"].filter(F.col("location_id") == location_id)
        owned["store_reviews"] = owned["store_reviews"].filter(F.col("location_id") == location_id)
    sales = owned["invoices"].select(F.col("id").alias("sale_id"))
    camps = owned["campaigns"].select(F.col("id").alias("campaign_id"))
    return t.replace(
        merchants=merchants,
        invoice_lines=t.invoice_lines.join(sales, "sale_id", "left_semi"),
        campaign_invitees=t.campaign_invitees.join(camps, "campaign_id", "left_semi"),
        **owned,
    )
