"""Results do not depend on how many partitions the shuffles use."""

import pytest

from tests.compare import spark_rows
from tillroll.plans import reports

NAMES = ["overview_kpis", "customer_profiles", "sales_ledger", "top_products", "crm_backlog", "merchant_directory",
         "customer_directory", "leading_products"]


@pytest.mark.parametrize("name", NAMES)
def test_same_result_with_1_and_13_partitions(spark, odd_dir, name):
    run = getattr(reports, f"{name}_report")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(run(spark, odd_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = spark_rows(run(spark, odd_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
