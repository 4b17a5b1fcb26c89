"""Session helpers: shared folder and settings sized for the input."""

from tillroll.session import run_dir, scale_settings, shared_dir


def test_scale_settings_bound_partitions():
    small, huge = scale_settings(1 << 30), scale_settings(100 << 40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert huge["spark.sql.shuffle.partitions"] == "65536"
    assert huge["spark.sql.files.maxPartitionBytes"] == str(256 << 20)
    assert huge["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_run_folders_live_under_the_shared_folder(spark):
    root = shared_dir(spark)
    assert run_dir(spark, "job", "x") == f"{root}/job/x"
    assert run_dir(spark, "job") != run_dir(spark, "job")
