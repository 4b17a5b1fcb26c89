"""Results do not depend on the session's time zone or ANSI mode."""

import pytest

from tests.compare import assert_same, duck
from tillroll.operators import sql_statements
from tillroll.plans import jobs, reports, streams
from tillroll.streaming import sql_statements as stream_sql_statements

NAMES = ["daily_trend", "monthly_expense_trend", "customer_segments", "campaign_status_board", "validate_promos",
         "sales_ledger", "apply_promo_visits", "stream_daily_revenue", "overview_kpis"]


def _runner(name):
    for module, suffix in ((reports, "_report"), (jobs, "_job"), (streams, "_job")):
        if hasattr(module, name + suffix):
            return getattr(module, name + suffix)
    raise KeyError(name)


@pytest.mark.parametrize("name", NAMES)
def test_same_result_in_another_time_zone_without_ansi(spark, sf_small, name):
    statements = {**sql_statements(), **stream_sql_statements()}
    saved = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")}
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        assert_same(_runner(name)(spark, sf_small), duck(sf_small), statements[name])
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
