from pyspark.sql import functions as F

from tillroll.llm.id_filter import mark_listed


def test_listed_ids_pass_and_nearly_all_others_do_not(spark):
    rows = spark.range(-5_000, 5_000).withColumnRenamed("id", "doc_id")
    ids = rows.where("doc_id % 7 = 0")
    marked = mark_listed(rows, F.col("doc_id"), ids)
    assert marked.columns == ["doc_id", "listed"] and marked.count() == 10_000
    got = {r.doc_id for r in marked.where("listed").collect()}
    want = {r.doc_id for r in ids.collect()}
    assert want <= got and len(got - want) < 10


def test_nothing_is_listed_without_ids(spark):
    rows = spark.range(10).withColumnRenamed("id", "doc_id").withColumn("doc_id", F.expr("nullif(doc_id, 3)"))
    assert not mark_listed(rows, F.col("doc_id"), rows.limit(0)).where("listed").count()
    assert mark_listed(rows, F.col("doc_id"), rows.where("doc_id > 4")).where("listed").count() == 5
