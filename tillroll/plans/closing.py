"""The end of the day: everything that waits is booked in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import campaigns, checkout, finance
from tillroll.plans.back_office import FEED, KINDS, carry_out_all
from tillroll.plans.jobs import job_folder, publish_once, read_tables_at, snapshot_id
from tillroll.session import run_dir
from tillroll.sources.schemas import BASE_TABLES
from tillroll.sources.snapshot import exists, overlay, settled_all_in
from tillroll.sources.tables import load_tables, table_path

#: Each feed with the table that lists the requests of it that a snapshot has dealt with.
HANDLED = {"checkout_requests": "handled_checkouts", "promo_visits": "handled_visits", FEED: "handled_requests"}


def close_day(spark: SparkSession, root: str, feed: str) -> str:
    """Publish all ten tables after the requests under ``feed``; the snapshot's folder.

    Checkouts come first, then coupon visits, then back-office requests, each on the
    tables that the step before left. The snapshot also lists the requests dealt with,
    with the reason if refused; where ``root`` is such a snapshot, they are left out.
    """
    folder = job_folder(spark, "daily-close", root, BASE_TABLES, feed=snapshot_id(spark, feed, [*HANDLED]))

    def build() -> dict[str, DataFrame]:
        t, feeds = load_tables(spark, root), load_tables(spark, feed)
        before = {
            name: spark.read.parquet(table_path(root, name))
            for name in HANDLED.values() if exists(spark, table_path(root, name))
        }

        def waiting(name: str) -> DataFrame:
            requests, done = campaigns.distinct_requests(getattr(feeds, name)), before.get(HANDLED[name])
            return requests if done is None else requests.join(done, "request_id", "left_anti")

        steps = run_dir(spark, "daily-close-steps")
        carts = waiting("checkout_requests")
        judged, lines, remaining = checkout.judge_checkout(t, requests=carts)
        booked = settled_all_in(spark, f"{steps}/checkout")(checkout.book_checkout(t, judged, lines, remaining))
        t = overlay(t, booked)
        visits = waiting("promo_visits")
        invitees, refused = campaigns.apply_promo_visits(t.replace(promo_visits=visits))
        clicked = settled_all_in(spark, f"{steps}/visits")({"campaign_invitees": invitees, "refused": refused})
        t = t.replace(campaign_invitees=clicked["campaign_invitees"])
        t, requests = carry_out_all(spark, t, waiting(FEED).where(F.col("kind").isin(*KINDS)))
        handled = {
            "handled_checkouts": _with_reason(carts, booked["refused"]),
            "handled_visits": _with_reason(visits, clicked["refused"]),
            "handled_requests": requests,
        }
        for name, done in before.items():
            handled[name] = done.unionByName(handled[name])
        return {**{name: getattr(t, name) for name in BASE_TABLES}, **handled}

    return publish_once(spark, folder, build)


def _with_reason(requests: DataFrame, refused: DataFrame) -> DataFrame:
    return requests.select("request_id").join(refused.select("request_id", "reason"), "request_id", "left")


def daily_close_job(spark: SparkSession, root: str, feed: str | None = None) -> DataFrame:
    """Book everything that waits, publish the new tables, and report each merchant's key figures.

    ``feed`` is the folder of the requests, if they don't lie with the tables.
    """
    folder = close_day(spark, root, feed or root)
    closed = load_tables(spark, root).replace(**read_tables_at(spark, folder, BASE_TABLES))
    return finance.overview_kpis(closed).drop("business_name", "industry", "email")
