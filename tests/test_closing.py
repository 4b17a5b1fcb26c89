"""Closing the day equals its three steps, one after the other."""

import pyarrow.parquet as pq

from tests.compare import spark_rows
from tests.sequential_requests import Shop
from tests.test_requests import FEED, assert_tables, refused
from tillroll.operators import campaigns, checkout, finance
from tillroll.plans import back_office, closing
from tillroll.sources.schemas import BASE_TABLES
from tillroll.sources.snapshot import overlay, write_tables
from tillroll.sources.tables import load_tables


def test_day_is_closed_once_in_three_steps(spark, odd_dir, tmp_path):
    t = load_tables(spark, odd_dir)
    t = overlay(t, checkout.book_checkout(t, *checkout.judge_checkout(t)))
    t = t.replace(campaign_invitees=campaigns.apply_promo_visits(t)[0])
    write_tables({name: getattr(t, name) for name in BASE_TABLES}, str(tmp_path))
    pq.write_table(pq.read_table(f"{odd_dir}/{FEED}.parquet"), tmp_path / f"{FEED}.parquet")
    shop = Shop(str(tmp_path))
    for kind in back_office.KINDS:
        shop.run(kind)

    figures = spark_rows(closing.daily_close_job(spark, odd_dir))
    folder = closing.close_day(spark, odd_dir, odd_dir)
    assert_tables(spark, folder, shop, BASE_TABLES)
    assert refused(spark, folder, "handled_requests") == shop.refused.keys()
    assert len(figures) == finance.overview_kpis(t).count()
    for name, handled in closing.HANDLED.items():
        given = set(pq.read_table(f"{odd_dir}/{name}.parquet", columns=["request_id"])["request_id"].to_pylist())
        dealt_with = [r.request_id for r in spark.read.parquet(f"{folder}/{handled}.parquet").collect()]
        assert len(dealt_with) == len(set(dealt_with)) and given >= set(dealt_with)

    # The same requests delivered again to the closed tables change nothing.
    again = closing.close_day(spark, folder, odd_dir)
    assert again != folder
    assert_tables(spark, again, shop, BASE_TABLES)
    assert spark_rows(closing.daily_close_job(spark, folder, feed=odd_dir)) == figures
