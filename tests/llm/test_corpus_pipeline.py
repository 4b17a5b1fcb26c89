"""The corpus pipeline on small made-up documents."""

from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.rows import sentence
from tillroll.session import shared_dir

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, lines=6, words=15):
    return "\n".join(sentence(words, seed=f"{seed}y{i}").capitalize() for i in range(lines))


@pytest.fixture
def folder(spark, tmp_path):
    near = prose(1).replace("w1y2x3", "other").replace("w1y4x5", "changed")
    texts = {
        1: prose(1), 2: prose(1), 3: near, 4: prose(4), 5: prose(4) + "\n" + prose(5, 8), 6: "Too short.", 7: None, 8: "",
        9: prose(9), 10: prose(10) + "\nHome | About | Contact",
    }
    rows = [(i, t, "en", None, None if t is None else len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    items = [("q1", prose(9).split("\n")[2]), ("q2", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_copies_leave_no_stumps_and_counts_follow_the_texts(spark, folder):
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    # 2 and 3 are copies, 6 to 8 too short, 9 holds a benchmark item; 5 loses the lines that 4 has.
    assert got.keys() == {1, 4, 5, 10}
    assert (got[1].text, got[4].text, got[5].text) == (prose(1), prose(4), prose(5, 8))
    assert all(r.n_chars == len(r.text) and r.decodes and r.n_tokens > 0 for r in got.values())


def test_every_stage_takes_an_empty_table(spark, folder):
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_all_but_the_last_stage_keep_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns


@pytest.fixture
def many_partitions(spark):
    """Settings for tables far larger than those of the test."""
    wanted = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("stage", [corpus_pipeline.lines, corpus_pipeline.near_duplicates])
def test_few_documents_make_few_files(spark, folder, many_partitions, stage):
    def written():
        return {p for p in Path(shared_dir(spark).removeprefix("file:")).rglob("rdd-*/part-*")}

    before = written()
    stage(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder).count()
    tables = {}
    for file in written() - before:
        tables[file.parent] = tables.get(file.parent, 0) + 1
    assert tables
    assert max(tables.values()) <= spark.sparkContext.defaultParallelism
