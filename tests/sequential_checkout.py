"""A plain sequential model of checkout, one request at a time, for tests.

It follows the written rules literally: requests in (ts, request_id) order,
each judged at its ts, stock shared by both channels.
"""

from __future__ import annotations

import re
from decimal import ROUND_HALF_EVEN, Decimal

import duckdb


def _strip(s):
    return re.sub(r"^\s+|\s+$", "", s)


def _empty(s):
    return s is None or s == ""


def load(root: str) -> dict:
    con = duckdb.connect()
    out = {}
    for name in ["checkout_requests", "products", "stores", "campaigns", "campaign_invitees"]:
        out[name] = con.execute(f"SELECT * FROM read_parquet('{root}/{name}.parquet')").fetchall()
        out[name + "_cols"] = [d[0] for d in con.description]
    return out


def _rows(data, name):
    cols = data[name + "_cols"]
    return [dict(zip(cols, r)) for r in data[name]]


def _verdict(c, ts):
    if c["status"] == "stopped":
        return "stopped"
    if c["start_date"] is not None and ts < c["start_date"]:
        return "not_started"
    if c["end_date"] is not None and ts > c["end_date"]:
        return "expired"
    return "valid"


def _discount(total: Decimal, dtype, value) -> Decimal:
    if value is not None and dtype == "percentage":
        total = total * (Decimal(1) - Decimal(value) / Decimal(100))
    elif value is not None and dtype == "amount":
        total = max(Decimal(0), total - Decimal(value))
    return total.quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)


def run(data: dict, order: str = "time") -> dict:
    """Verdicts per request; ``order`` is "time" for (ts, request_id) or
    "arrival" for ascending request_id."""
    products = {p["id"]: p for p in _rows(data, "products")}
    stores = {s["id"]: s for s in _rows(data, "stores")}
    campaigns = sorted(_rows(data, "campaigns"), key=lambda c: c["id"])
    by_id = {c["id"]: c for c in campaigns}
    invited = {(i["campaign_id"], i["customer_email"]) for i in _rows(data, "campaign_invitees")}
    seen, requests = set(), []
    for r in _rows(data, "checkout_requests"):
        if r["request_id"] not in seen:
            seen.add(r["request_id"])
            requests.append(r)
    if order == "time":
        requests.sort(key=lambda r: (r["ts"], r["request_id"]))
    else:
        requests.sort(key=lambda r: r["request_id"])
    left = {pid: (p["stock"] or 0) for pid, p in products.items()}
    out = {}
    for r in requests:
        ts = r["ts"]
        reason, camp = None, None
        if r["channel"] == "till":
            merchant = r["user_id"]
            items = r["items"]
            lines = [(i["product_id"], i["quantity"]) for i in (items or [])]
            if not lines:
                reason = "empty"
            elif any(q is None or q < 1 for _, q in lines):
                reason = "bad_quantity"
            elif not _empty(r["promo_code"]):
                matches = [c for c in campaigns if c["user_id"] == merchant and c["coupon_code"] == r["promo_code"]]
                if not matches:
                    reason = "promo_not_found"
                else:
                    camp = matches[0]
                    v = _verdict(camp, ts)
                    if v != "valid":
                        reason = "promo_" + v
            if reason is None:
                s = stores.get(r["location_id"])
                if s is None or s["user_id"] != merchant:
                    reason = "bad_store"
        else:
            if r["items"] is None:
                lines = [(r["product_id"], 1 if r["quantity"] is None else r["quantity"])]
            else:
                lines = [(i["product_id"], i["quantity"]) for i in r["items"]]
            if r["campaign_id"] is None or r["location_id"] is None or _empty(r["customer_email"]):
                reason = "missing_fields"
            elif r["campaign_id"] not in by_id:
                reason = "campaign_not_found"
            else:
                camp = by_id[r["campaign_id"]]
                merchant = camp["user_id"]
                v = _verdict(camp, ts)
                if v != "valid":
                    reason = "promo_" + v
                elif (camp["id"], _strip(r["customer_email"]).lower()) not in invited:
                    reason = "not_invited"
                elif not lines:
                    reason = "empty"
                elif any(q is not None and q < 1 for _, q in lines):
                    reason = "bad_quantity"
        if reason is None:
            for pid, _ in lines:
                p = products.get(pid)
                if p is None or p["user_id"] != merchant:
                    reason = "unknown_product"
                    break
                if r["location_id"] is None or p["location_id"] != r["location_id"]:
                    reason = "wrong_store"
                    break
        amount = None
        if reason is None:
            need = {}
            for pid, q in lines:
                need[pid] = need.get(pid, 0) + q
            if any(q > left[pid] for pid, q in need.items()):
                reason = "no_stock"
            else:
                for pid, q in need.items():
                    left[pid] -= q
                total = sum((Decimal(products[pid]["price"] or 0) * q for pid, q in lines), Decimal(0))
                amount = _discount(total, camp["discount_type"] if camp else None, camp["discount_value"] if camp else None)
        out[r["request_id"]] = (r["channel"], reason or "accepted", amount)
    return out


def allocate_only(data: dict) -> dict:
    """Carts of both channels against stock only, store and merchant ignored."""
    products = {p["id"]: p for p in _rows(data, "products")}
    seen, carts = set(), []
    for r in _rows(data, "checkout_requests"):
        if r["request_id"] in seen:
            continue
        seen.add(r["request_id"])
        if r["items"] is None:
            lines = [(r["product_id"], 1 if r["quantity"] is None else r["quantity"])]
        else:
            lines = [(i["product_id"], i["quantity"]) for i in r["items"]]
        if not lines or any(pid not in products or q is None or q < 1 for pid, q in lines):
            continue
        carts.append((r["ts"], r["request_id"], lines))
    carts.sort(key=lambda c: (c[0], c[1]))
    left = {pid: (p["stock"] or 0) for pid, p in products.items()}
    out = {}
    for _, rid, lines in carts:
        need = {}
        for pid, q in lines:
            need[pid] = need.get(pid, 0) + q
        ok = all(q <= left[pid] for pid, q in need.items())
        if ok:
            for pid, q in need.items():
                left[pid] -= q
        out[rid] = ok
    return out, left
