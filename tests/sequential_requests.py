"""Back-office requests carried out one at a time on tables held as lists of dicts."""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq

from tillroll.operators.maintenance import ALL_MODULES, ANSWERED_MODULES
from tillroll.sources.schemas import BASE_TABLES

ID_COLUMN = {"stores": "store_id", "products": "product_id", "staff": "staff_id", "expenses": "expense_id",
             "store_reviews": "review_id", "campaigns": "campaign_id"}
FORM = {
    "stores": ["name", "address", "phone", "email", "manager"],
    "products": ["location_id", "name", "sku", "stock", "price", "buying_price"],
    "staff": ["name", "role", "salary", "email", "phone", "status"],
    "expenses": ["category", "amount", "description"],
    "store_reviews": ["customer_name", "rating", "comment", "status"],
    "campaigns": ["status"],
}


def strip(text):
    return None if text is None else re.sub(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$", "", text)


def key(text):
    return None if text is None else strip(text).lower()


class Shop:
    """The ten tables by id, and why requests were refused."""

    def __init__(self, root):
        self.tables = {}
        for name in BASE_TABLES:
            self.tables[name] = {r["id"]: r for r in pq.read_table(f"{root}/{name}.parquet").to_pylist()}
        feed = pq.read_table(f"{root}/back_office_requests.parquet").to_pylist()
        self.feed = sorted({r["request_id"]: r for r in feed}.values(), key=lambda r: (r["ts"], r["request_id"]))
        self.refused = {}

    def of_kind(self, kind):
        return [r for r in self.feed if r["kind"] == kind]

    def run(self, kind):
        for request in self.of_kind(kind):
            reason = getattr(self, kind)(request)
            if reason:
                self.refused[request["request_id"]] = reason

    def add(self, table, row):
        new_id = max(self.tables[table], default=0) + 1
        columns = next(iter(self.tables[table].values()), {})
        self.tables[table][new_id] = {c: row.get(c) for c in columns} | {"id": new_id}

    def delete_row(self, table, row_id):
        del self.tables[table][row_id]
        lines, invoices = self.tables["invoice_lines"], self.tables["invoices"]
        if table == "products":
            for i in [i for i, r in lines.items() if r["product_id"] == row_id]:
                del lines[i]
        if table == "stores":
            for i in [i for i, r in self.tables["products"].items() if r["location_id"] == row_id]:
                del self.tables["products"][i]
            gone = {i for i, r in invoices.items() if r["location_id"] == row_id}
            for i in gone:
                del invoices[i]
            for i in [i for i, r in lines.items() if r["sale_id"] in gone]:
                del lines[i]

    def row_change(self, r):
        table, action = r["table_name"], r["action"]
        allowed = {"campaigns": ["update"], "store_reviews": ["update", "resolve", "delete"]}
        if table not in ID_COLUMN or action not in allowed.get(table, ["insert", "update", "delete"]):
            return "action"
        row = None
        if action != "insert":
            row = self.tables[table].get(r[ID_COLUMN[table]])
            if row is None or row["user_id"] != r["user_id"]:
                return "row"
        if action == "delete":
            return self.delete_row(table, row["id"])
        if action == "resolve":
            row["status"] = r["status"] or "Resolved"
            return None
        given = {c: r[c] for c in FORM[table]}
        for c in ("name", "role", "category"):
            if table in ("stores", "staff", "expenses") and c in given:
                given[c] = strip(given[c])
        partial = table in ("stores", "store_reviews") and action == "update"
        for c in ("name", "role", "category", "customer_name"):
            if c in given and not strip(given[c]) and not (partial and given[c] is None):
                return "blank"
        if any((given.get(c) or 0) < 0 for c in ("stock", "price", "buying_price", "salary", "amount")):
            return "negative"
        if given.get("rating") is not None and not 1 <= given["rating"] <= 5:
            return "rating"
        if table == "campaigns" and given["status"] not in ("active", "stopped"):
            return "status"
        if table == "products":
            store = self.tables["stores"].get(given["location_id"])
            if store is None or store["user_id"] != r["user_id"]:
                return "store"
        if action == "insert":
            if table == "stores":
                given = {c: v if v is not None else "" for c, v in given.items()}
            if table == "staff":
                given["status"] = given["status"] if given["status"] is not None else "Active"
            self.add(table, given | {"user_id": r["user_id"], "created_at": r["ts"], "date": r["ts"]})
        else:
            kept = {"staff": ["status"]}.get(table, given if partial else [])
            row.update({c: v for c, v in given.items() if v is not None or c not in kept})
        return None

    def review(self, r):
        name = strip(r["customer_name"])
        if r["user_id"] not in self.tables["merchants"] or not name or r["rating"] not in range(1, 6):
            return "entry"
        if not hasattr(self, "buyers"):
            self.buyers = {}
            for i in sorted(self.tables["invoices"]):
                sale = self.tables["invoices"][i]
                self.buyers.setdefault((sale["user_id"], key(sale["customer_name"])), sale)
        sale = self.buyers.get((r["user_id"], name.lower()))
        if sale is None:
            return "purchase"
        new = {"rating": r["rating"], "comment": r["comment"], "created_at": r["ts"], "status": "New"}
        store = r["location_id"] or sale["location_id"]
        found = [i for i, v in self.tables["store_reviews"].items()
                 if v["user_id"] == r["user_id"] and key(v["customer_name"]) == name.lower()]
        if found:
            self.tables["store_reviews"][min(found)].update(new | ({} if store is None else {"location_id": store}))
        else:
            self.add("store_reviews", new | {"user_id": r["user_id"], "customer_name": name, "location_id": store})
        return None

    def sale_edit(self, r):
        sale, store = self.tables["invoices"].get(r["sale_id"]), self.tables["stores"].get(r["location_id"])
        if sale is None or sale["user_id"] != r["user_id"]:
            return "sale"
        if r["location_id"] is not None:
            if store is None or store["user_id"] != r["user_id"]:
                return "store"
            sale.update(location_id=store["id"], location=store["name"])
        sale.update({c: r[c] for c in ("customer_name", "customer_email", "customer_phone") if r[c] is not None})
        return None

    def customer(self, user_id, email):
        return [] if not strip(email) else [
            s for s in self.tables["invoices"].values() if s["user_id"] == user_id and key(s["customer_email"]) == key(email)
        ]

    def customer_edit(self, r):
        sales = self.customer(r["user_id"], r["old_email"])
        for sale in sales:
            sale.update({f"customer_{c}": r[c] for c in ("name", "email", "phone", "address") if r[c] is not None})
        return None if sales else "customer"

    def erase(self, r):
        sales = {s["id"]: s for s in self.customer(r["user_id"], r["customer_email"])}
        for i, line in [*self.tables["invoice_lines"].items()]:
            if line["sale_id"] in sales:
                product = self.tables["products"].get(line["product_id"])
                if product and product["user_id"] == r["user_id"]:
                    product["stock"] = (product["stock"] or 0) + (line["quantity"] or 0)
                del self.tables["invoice_lines"][i]
        for i in sales:
            del self.tables["invoices"][i]
        return None if sales else "customer"

    def delete(self, r):
        table = "products" if r["store_id"] is None else "stores"
        row = self.tables[table].get(r[ID_COLUMN[table]])
        if row is None or row["user_id"] != r["user_id"]:
            return "row"
        return self.delete_row(table, row["id"])

    def flags(self):
        """Each merchant's modules after all answers and switches."""
        on = {(m, name): True for m in self.tables["merchants"] for name in ALL_MODULES}
        for r in self.feed:
            if r["user_id"] not in self.tables["merchants"]:
                continue
            if r["kind"] == "onboarding":
                answers = json.loads(r["answers_json"])
                for name in ALL_MODULES:
                    on[r["user_id"], name] = name not in ANSWERED_MODULES or answers.get(name) == "yes"
            elif r["kind"] == "toggle" and r["module_name"] in ALL_MODULES and r["module_name"] not in ("Overview", "Settings"):
                on[r["user_id"], r["module_name"]] = bool(r["is_active"])
        return on
