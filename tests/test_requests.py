"""Back-office requests as batch jobs, compared with carrying them out one at a time."""

import pyarrow.parquet as pq
import pytest

from tests.compare import spark_rows
from tests.sequential_requests import Shop
from tillroll.plans import back_office
from tillroll.plans.jobs import job_folder
from tillroll.session import shared_dir
from tillroll.sources.schemas import BASE_TABLES
from tillroll.sources.snapshot import exists, list_names, published_path
from tillroll.sources.tables import load_tables, table_path

FEED = "back_office_requests"


@pytest.fixture(params=["sf_small", "odd_dir"])
def root(request):
    return request.getfixturevalue(request.param)


def assert_tables(spark, folder, shop, names):
    for name in names:
        got = {r.id: r.asDict() for r in spark.read.parquet(table_path(folder, name)).collect()}
        want = shop.tables[name]
        assert got.keys() == want.keys(), name
        differ = [(got[i], want[i]) for i in want if got[i] != want[i]]
        assert not differ, (name, len(differ), differ[:2])


def refused(spark, folder, table="refused_requests"):
    return {r.request_id for r in spark.read.parquet(table_path(folder, table)).where("reason is not null").collect()}


@pytest.mark.parametrize("kind", back_office.KINDS)
def test_each_kind_equals_one_request_at_a_time(spark, root, kind):
    folder = back_office.carry_out(spark, root, kind)
    shop = Shop(root)
    shop.run(kind)
    changed = [n for n in BASE_TABLES if exists(spark, table_path(folder, n))]
    assert_tables(spark, folder, shop, changed)
    assert refused(spark, folder) == shop.refused.keys()


def test_all_kinds_in_one_run_and_a_second_run_on_the_result(spark, root):
    counts = {r.table_name: (r.rows_before, r.rows_after) for r in back_office.apply_waiting_requests_job(spark, root).collect()}
    shop = Shop(root)
    before = {name: len(rows) for name, rows in shop.tables.items()}
    for kind in back_office.KINDS:
        shop.run(kind)
    assert counts == {name: (before[name], len(shop.tables[name])) for name in BASE_TABLES}
    feed_id = back_office.snapshot_id(spark, root, [FEED])
    folder = published_path(spark, job_folder(spark, "waiting-requests", root, BASE_TABLES, feed=feed_id))
    assert_tables(spark, folder, shop, BASE_TABLES)
    assert refused(spark, folder, "handled_requests") == shop.refused.keys()
    again = back_office.apply_waiting_requests_job(spark, folder, feed=root).collect()
    assert all(r.rows_before == r.rows_after == len(shop.tables[r.table_name]) for r in again)
    second = published_path(spark, job_folder(spark, "waiting-requests", folder, BASE_TABLES, feed=feed_id))
    assert_tables(spark, second, shop, BASE_TABLES)


def test_module_flags_follow_the_last_answers(spark, root):
    flags = back_office.module_flags_job(spark, root).collect()
    assert {(r.user_id, r.module_name): r.is_active for r in flags} == Shop(root).flags()
    assert len(flags) == 10 * len(Shop(root).tables["merchants"])


def test_nothing_is_published_when_a_run_stops_midway(spark, sf_small, monkeypatch):
    def stop(t, requests):
        raise RuntimeError("stopped")

    monkeypatch.setitem(back_office.KINDS, "delete", stop)
    feed_id = back_office.snapshot_id(spark, sf_small, [FEED])
    monkeypatch.setattr(back_office, "job_folder", lambda spark, job, *a, **k: job_folder(spark, f"stopped-{job}", *a, **k))
    with pytest.raises(RuntimeError):
        back_office.apply_waiting_requests_job(spark, sf_small)
    assert published_path(spark, job_folder(spark, "stopped-waiting-requests", sf_small, BASE_TABLES, feed=feed_id)) is None


def test_empty_feed_changes_nothing(spark, sf_small, tmp_path):
    pq.write_table(pq.read_table(f"{sf_small}/{FEED}.parquet").slice(0, 0), tmp_path / f"{FEED}.parquet")
    counts = back_office.apply_waiting_requests_job(spark, sf_small, feed=str(tmp_path))
    assert all(before == after for _, before, after in spark_rows(counts))


def test_invoice_lines_are_not_written_between_the_kinds(spark, sf_small):
    t = load_tables(spark, sf_small)
    steps = f"{shared_dir(spark)}/waiting-requests-steps"
    before = set(list_names(spark, steps))
    back_office.carry_out_all(spark, t, getattr(t, FEED))
    (run,) = set(list_names(spark, steps)) - before
    written = {kind: list_names(spark, f"{steps}/{run}/{kind}") for kind in back_office.KINDS}
    assert all("handled.parquet" in names and "invoice_lines.parquet" not in names for names in written.values())
