"""Maintenance jobs: laws on the sample tables and rules on small hand-built
rows. E-mails and names are made up for the test."""

from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import bundle
from tests.compare import spark_rows
from tillroll.operators import changes, maintenance
from tillroll.plans import jobs
from tillroll.sources.schemas import ALL_TABLES, BASE_TABLES
from tillroll.sources.snapshot import new_attempt, published_path
from tillroll.sources.tables import SchemaMismatch, frames, load_tables, read_table

D = Decimal


def test_prune_twice_removes_nothing_more(spark, odd_dir):
    once = maintenance.prune_orphans(load_tables(spark, odd_dir))
    twice = maintenance.prune_orphans(frames(spark, once))
    for name in BASE_TABLES:
        assert once[name].count() == twice[name].count(), name


def test_purge_twice_removes_nothing_more(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    once = maintenance.purge_merchants(t, maintenance.rejected_merchants(t.merchants))
    t1 = frames(spark, once)
    twice = maintenance.purge_merchants(t1, maintenance.rejected_merchants(t1.merchants))
    for name in BASE_TABLES:
        assert once[name].count() == twice[name].count(), name


def test_purge_removes_owned_rows_only(spark):
    t = bundle(
        spark,
        merchants=[dict(id=1, status="rejected"), dict(id=2, status="Rejected"), dict(id=3, status=None)],
        products=[dict(id=1, user_id=1, location_id=1, name="a"), dict(id=2, user_id=3, location_id=3, name="b")],
        invoices=[dict(id=1, user_id=1, amount=1), dict(id=2, user_id=3, amount=1)],
        invoice_lines=[dict(id=1, sale_id=1, product_id=2, amount=1, item_name="b"),
                       dict(id=2, sale_id=2, product_id=1, amount=1, item_name="a")],
        campaigns=[dict(id=1, user_id=1, name="c", segment="s", channel="c", message_body="m")],
        campaign_invitees=[dict(id=1, campaign_id=1, customer_email="x"), dict(id=2, campaign_id=9, customer_email="y", sale_id=1)],
    )
    out = maintenance.purge_merchants(t, maintenance.rejected_merchants(t.merchants))
    ids = {n: sorted(r.id for r in out[n].collect()) for n in ["merchants", "products", "invoices", "invoice_lines", "campaign_invitees"]}
    assert ids == {"merchants": [2, 3], "products": [2], "invoices": [2], "invoice_lines": [2], "campaign_invitees": [2]}


def test_validation_partitions_each_table(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    valid, refused = maintenance.validate_records(t)
    counts = {r.table_name: r["count"] for r in refused.groupBy("table_name").count().collect()}
    for name in maintenance.VALIDATED_TABLES:
        assert valid[name].count() + counts.get(name, 0) == getattr(t, name).count(), name


def test_void_returns_stock_to_surviving_products(spark):
    t = bundle(
        spark,
        products=[dict(id=1, user_id=1, location_id=1, name="a", stock=None), dict(id=2, user_id=2, location_id=2, name="b", stock=4)],
        invoices=[dict(id=10, user_id=1, amount=-5), dict(id=11, user_id=1, amount=5)],
        invoice_lines=[dict(id=1, sale_id=10, product_id=1, quantity=3, amount=1, item_name="a"),
                       dict(id=2, sale_id=10, product_id=1, quantity=None, amount=1, item_name="a"),
                       dict(id=3, sale_id=10, product_id=2, quantity=2, amount=1, item_name="b"),
                       dict(id=4, sale_id=11, product_id=1, quantity=9, amount=1, item_name="a")],
    )
    out = maintenance.void_sales(t, t.invoices.filter(F.col("amount") < 0).select("id"))
    assert [(r.product_id, r.stock_before, r.returned, r.stock_after) for r in out["restock"].collect()] == [(1, 0, 3, 3)]
    assert [r.id for r in out["invoices"].collect()] == [11]
    assert [r.id for r in out["invoice_lines"].collect()] == [4]
    assert {r.id: r.stock for r in out["products"].collect()} == {1: 3, 2: 4}


def test_snapshot_rerun_is_stable_and_schema_is_enforced(spark, sf_small, tmp_path):
    first = spark_rows(jobs.load_snapshot_job(spark, sf_small))
    second = spark_rows(jobs.load_snapshot_job(spark, sf_small))
    assert first == second
    folder = published_path(spark, jobs.job_folder(spark, "snapshots", sf_small))
    assert spark.read.parquet(f"{folder}/checkout_requests.parquet").count() == \
        spark.read.parquet(f"{sf_small}/checkout_requests.parquet").select("request_id").distinct().count()
    bad = tmp_path / "bad"
    bad.mkdir()
    pq.write_table(pa.table({"id": pa.array([1], pa.int32()), "email": ["x"]}), bad / "merchants.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(bad), "merchants", strict=True)


def test_one_deviating_part_file_fails_the_load(spark, sf_small, tmp_path):
    rows = pq.read_table(f"{sf_small}/stores.parquet")
    parts = {"fine": rows, "narrow": rows.set_column(0, "id", rows["id"].cast(pa.int32())), "lacking": rows.drop(["manager"])}
    for deviating in ("narrow", "lacking", None):
        folder = tmp_path / f"{deviating}" / "stores.parquet"
        folder.mkdir(parents=True)
        for number, part in enumerate(["fine", "fine", deviating or "fine", "fine"]):
            pq.write_table(parts[part], folder / f"part {number}.parquet")
        if deviating:
            with pytest.raises(SchemaMismatch, match="part 2"):
                read_table(spark, str(folder.parent), "stores", strict=True)
        else:
            assert read_table(spark, str(folder.parent), "stores", strict=True).count() == 4 * rows.num_rows


def test_snapshot_resumes_after_a_stop_midway(spark, sf_small):
    folder = jobs.job_folder(spark, "snapshots", sf_small)
    if published_path(spark, folder) is None:
        stopped = new_attempt(folder)
        spark.read.parquet(f"{sf_small}/merchants.parquet").write.parquet(f"{stopped}/merchants.parquet")
    report = {r.table_name: (r.rows_read, r.rows_written) for r in jobs.load_snapshot_job(spark, sf_small).collect()}
    assert report["merchants"][0] == report["merchants"][1]
    done = published_path(spark, folder)
    assert spark.read.parquet(f"{done}/merchants.parquet").count() == report["merchants"][0]


def _change(cid, op, uid, rid, **cols):
    return dict(change_id=cid, op=op, user_id=uid, id=rid, **cols)


def test_row_changes_follow_table_rules(spark):
    t = bundle(
        spark,
        stores=[dict(id=1, user_id=1, name="Main", phone="111"), dict(id=2, user_id=2, name="Other")],
        staff=[dict(id=5, user_id=1, name="S", role="r", salary=10, phone="222", status="Active")],
    )
    store_feed = spark.createDataFrame(
        [_change(1, "update", 1, 1, name="Main St", address=None, phone=None, email=None, manager=None),
         _change(2, "update", 1, 2, name="Mine", address=None, phone=None, email=None, manager=None),
         _change(3, "insert", 1, None, name="New", address=None, phone=None, email=None, manager=None),
         _change(4, "delete", 1, 1, name=None, address=None, phone=None, email=None, manager=None),
         _change(5, "update", 1, 1, name="Late", address=None, phone=None, email=None, manager=None),
         _change(6, "update", 1, 77, name="Ghost", address=None, phone=None, email=None, manager=None)],
        "change_id long, op string, user_id long, id long, name string, address string, phone string, email string, manager string",
    )
    stores, refused = changes.apply_changes(t, "stores", store_feed)
    assert {r.id: (r.name, r.phone) for r in stores.collect()} == {2: ("Other", None), 3: ("New", "")}
    assert {r.change_id: r.reason for r in refused.collect()} == {2: "foreign_id", 5: "deleted", 6: "unknown_id"}
    staff_feed = spark.createDataFrame(
        [_change(1, "update", 1, 5, name="Sue", role="r", salary=D("12.00"), email=None, phone=None, status=None)],
        "change_id long, op string, user_id long, id long, name string, role string, salary decimal(18,2), email string, phone string, status string",
    )
    staff, _ = changes.apply_changes(t, "staff", staff_feed)
    r = staff.collect()[0]
    assert (r.name, r.salary, r.phone, r.status) == ("Sue", D("12.00"), None, "Active")


def test_customer_rewrite_matches_whole_address_case_insensitively(spark):
    t = bundle(spark, invoices=[dict(id=1, user_id=1, amount=1, customer_email="A_B@x.test ", customer_name="old"),
                                dict(id=2, user_id=1, amount=1, customer_email="axb@x.test", customer_name="keep"),
                                dict(id=3, user_id=2, amount=1, customer_email="a_b@x.test", customer_name="other shop")])
    edits = spark.createDataFrame([(1, 1, "a_b@x.test", "New Name", None, None, "1 Road")],
                                  "edit_id long, user_id long, old_email string, name string, email string, phone string, address string")
    got = {r.id: (r.customer_name, r.customer_address) for r in maintenance.rewrite_customers(t, edits).collect()}
    assert got == {1: ("New Name", "1 Road"), 2: ("keep", None), 3: ("other shop", None)}


def test_amend_sales_checks_store_owner(spark):
    t = bundle(spark, stores=[dict(id=1, user_id=1, name="Mine"), dict(id=2, user_id=2, name="Theirs")],
               invoices=[dict(id=1, user_id=1, amount=1, location_id=None, location=None, customer_phone="9")])
    edits = spark.createDataFrame([(1, 1, 1, None, "n@x.test", None, 1), (2, 1, 1, "Nia", None, None, 2)],
                                  "edit_id long, user_id long, sale_id long, customer_name string, customer_email string, customer_phone string, location_id long")
    invoices, refused = maintenance.amend_sales(t, edits)
    r = invoices.collect()[0]
    assert (r.customer_email, r.customer_name, r.customer_phone, r.location_id, r.location) == ("n@x.test", None, "9", 1, "Mine")
    assert [x.reason for x in refused.collect()] == ["bad_store"]


def test_module_flags(spark):
    merchants = bundle(spark, merchants=[dict(id=1, email="a", business_name="a", industry="i"),
                                         dict(id=2, email="b", business_name="b", industry="i")]).merchants
    answers = spark.createDataFrame([(1, '{"Analytics": "yes", "Sales": "Yes"}')], "user_id long, answers_json string")
    toggles = spark.createDataFrame([(1, 1, "Sales", True), (2, 1, "Overview", False), (3, 2, "CRM", None), (4, 7, "CRM", True)],
                                    "toggle_id long, user_id long, module_name string, is_active boolean")
    flags, refused = maintenance.module_flags(merchants, answers, toggles)
    got = {(r.user_id, r.module_name): r.is_active for r in flags.collect()}
    assert len(got) == 20
    assert (got[(1, "Analytics")], got[(1, "Sales")], got[(1, "CRM")], got[(1, "Inbox")], got[(1, "Overview")]) == (
        True, True, False, True, True)
    assert got[(2, "CRM")] is False and got[(2, "Reviews")] is True
    assert sorted(r.reason for r in refused.collect()) == ["always_on", "unknown_merchant"]


def test_legacy_extract_gets_new_columns_and_tables(spark, sf_small):
    t = load_tables(spark, sf_small)
    old = {n: getattr(t, n) for n in BASE_TABLES if n not in ("staff", "expenses")}
    old["campaigns"] = old["campaigns"].drop("status", "start_date", "end_date")
    tables, report = maintenance.conform_legacy_extract(spark, old)
    assert tables["staff"].count() == 0 and tables["expenses"].count() == 0
    assert tables["campaigns"].filter(F.col("status") != "active").count() == 0
    assert dict((n, cols) for n, cols, _ in report)["campaigns"] == ["start_date", "end_date", "status"]


def test_store_and_product_deletes_cascade(spark):
    t = bundle(
        spark,
        stores=[dict(id=1, user_id=1, name="a"), dict(id=2, user_id=1, name="b")],
        products=[dict(id=10, user_id=1, location_id=1, name="p"), dict(id=20, user_id=1, location_id=2, name="q")],
        invoices=[dict(id=100, user_id=1, location_id=1, amount=5), dict(id=200, user_id=1, location_id=2, amount=7)],
        invoice_lines=[dict(id=1, sale_id=100, product_id=10, amount=5, item_name="p"),
                       dict(id=2, sale_id=200, product_id=20, amount=7, item_name="q"),
                       dict(id=3, sale_id=200, product_id=10, amount=7, item_name="p")],
    )
    cols = "change_id long, op string, user_id long, id long, name string, address string, phone string, email string, manager string"
    stores = spark.createDataFrame([(1, "delete", 1, 1, None, None, None, None, None), (2, "delete", 2, 2, None, None, None, None, None)], cols)
    pcols = ("change_id long, op string, user_id long, id long, location_id long, name string, sku string, stock int, "
             "price decimal(18,2), buying_price decimal(18,2)")
    products = spark.createDataFrame([(1, "delete", 1, 20, None, None, None, None, None, None)], pcols)
    tables, refused = changes.apply_all_changes(t, {"stores": stores, "products": products})
    assert [r.id for r in tables["stores"].collect()] == [2]
    assert tables["products"].count() == 0
    assert [r.id for r in tables["invoices"].collect()] == [200]
    assert [r.id for r in tables["invoice_lines"].collect()] == [3]
    assert [(r.table_name, r.reason) for r in refused.collect()] == [("stores", "foreign_id")]


def test_merchant_email_rules(spark):
    emails = {1: "a@b.c", 2: "a@b", 3: "@b.c", 4: "a@@b.c", 5: "a b@c.d", 6: " ok@x.y ", 7: "Dup@x.y", 8: "dup@x.y ", 9: "  "}
    t = bundle(spark, merchants=[dict(id=i, email=e, business_name="n", industry="i") for i, e in emails.items()])
    _, refused = maintenance.validate_records(t)
    got = {r.id: list(r.reasons) for r in refused.collect()}
    assert got == {2: ["bad_email"], 3: ["bad_email"], 4: ["bad_email"], 5: ["bad_email"],
                   7: ["dup_email"], 8: ["dup_email"], 9: ["blank_email"]}


def test_refused_delete_does_not_block_later_updates(spark):
    t = bundle(spark, stores=[dict(id=1, user_id=1, name="Main")])
    cols = "change_id long, op string, user_id long, id long, name string, address string, phone string, email string, manager string"
    feed = spark.createDataFrame([(1, "delete", 2, 1, None, None, None, None, None),
                                  (2, "update", 1, 1, "Renamed", None, None, None, None)], cols)
    stores, refused = changes.apply_changes(t, "stores", feed)
    assert [r.name for r in stores.collect()] == ["Renamed"]
    assert [(r.change_id, r.reason) for r in refused.collect()] == [(1, "foreign_id")]


def test_changed_part_file_is_computed_again(spark, sf_small, tmp_path):
    for name in ALL_TABLES:
        (tmp_path / f"{name}.parquet").mkdir()
        pq.write_table(pq.read_table(f"{sf_small}/{name}.parquet"), tmp_path / f"{name}.parquet" / "part-0.parquet")
    part = tmp_path / "merchants.parquet" / "part-0.parquet"
    first = jobs.job_folder(spark, "snapshots", str(tmp_path))
    assert jobs.job_folder(spark, "snapshots", str(tmp_path)) == first
    part.write_bytes(part.read_bytes())  # as long as before, in the same folder
    assert jobs.job_folder(spark, "snapshots", str(tmp_path)) != first


def test_parameters_and_rules_are_part_of_a_published_result(spark, sf_small, monkeypatch):
    first = jobs.job_folder(spark, "snapshots", sf_small)
    assert jobs.job_folder(spark, "snapshots", sf_small, store=1) != first
    monkeypatch.setattr(jobs, "RULES_VERSION", jobs.RULES_VERSION + 1)
    assert jobs.job_folder(spark, "snapshots", sf_small) != first
