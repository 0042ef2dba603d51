from datetime import date
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from chartloom import TableStore, configure
from chartloom.sources.layout import partition_by_date
from chartloom.sources.scratch import get_checkpoint_dir
from chartloom.sources.store import Output
from tests.support.tables import read_output_table
from tests.support.task_log import logged_tasks


def ids(spark, output_dir, table_name="numbers") -> list[int]:
    return sorted(row["id"] for row in read_output_table(spark, output_dir, table_name))


def test_failed_commit_leaves_tables_unchanged(spark, out):
    store = TableStore(spark, out)
    store.replace("numbers", spark.range(2))
    with pytest.raises(Exception, match="on purpose"), store.commit("second") as commit:
        commit.replace("numbers", spark.range(5))
        commit.replace(
            "broken", spark.range(1).selectExpr("int(raise_error('on purpose')) AS id")
        )
    reopened = TableStore(spark, out)
    assert (ids(spark, out), reopened.names(), reopened.applied("second")) == (
        [0, 1],
        ["numbers"],
        False,
    )


def test_earlier_versions_stay_readable(spark, out):
    store = TableStore(spark, out)
    for batch_df in (spark.range(2), spark.range(5, 6)):
        with store.commit() as commit:
            commit.append("numbers", batch_df)
    assert ids(spark, out) == [0, 1, 5]
    store.replace("numbers", spark.range(0))
    assert ids(spark, out) == []
    assert TableStore(spark, out, version=1).read("numbers").count() == 2


def test_reads_selected_date_partitions_across_commits(spark, out):
    store = TableStore(spark, out)
    days = [date(2025, 1, day) for day in (1, 2, 3)]
    for batch_df in (spark.range(0), spark.range(6), spark.range(6, 7)):
        dated_df = batch_df.selectExpr("id", "make_date(2025, 1, 1 + id % 3) AS day")
        with store.commit() as commit:
            commit.append("numbers", Output(dated_df, ["day"]))
        store.replace("other", batch_df)
        assert store.read("numbers").columns == ["id", "day"]
    assert ids(spark, out) == list(range(7))
    assert sorted(TableStore(spark, out).read("numbers", days[:1]).collect()) == [
        (n, days[0]) for n in (0, 3, 6)
    ]


def test_commit_file_size_does_not_grow_with_history(spark, out):
    for batch in range(9):
        store = TableStore(spark, out)
        assert store.version == batch
        with store.commit(progress={"job": "count", "batch": batch}) as commit:
            commit.append("numbers", spark.range(batch, batch + 1, numPartitions=1))
    _, *later_commit_files = sorted(Path(out, "_commits").glob("0*.json"))
    assert (
        ids(spark, out) == list(range(9))
        and len({file.stat().st_size for file in later_commit_files}) == 1
    )


def test_uncommitted_writes_are_not_visible_to_other_readers(spark, out):
    with TableStore(spark, out).commit() as commit:
        commit.replace("numbers", spark.range(3))
        commit.replace("doubled", commit.written("numbers").selectExpr("2 * id AS id"))
        assert TableStore(spark, out).names() == []
    assert ids(spark, out, "doubled") == [0, 2, 4]


def test_concurrent_writer_is_rejected(spark, out):
    first_writer = TableStore(spark, out)
    second_writer = TableStore(spark, out)
    first_writer.replace("numbers", spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace("numbers", spark.range(9))
    assert ids(spark, out) == [0]


def test_cluster_requires_configured_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))


@pytest.mark.parametrize(
    ("grain", "first"),
    [("day", "2025-03-09"), ("month", "2025-03-01"), ("year", "2025-01-01")],
)
def test_date_partition_name_and_value_match_grain(spark, grain, first):
    output = partition_by_date(
        spark.sql("SELECT TIMESTAMP '2025-03-09 23:59:59' AS at"), "at", grain, []
    )
    assert (
        output.partition_by == [f"partition_{grain}"]
        and str(output.rows.first()[-1]) == first
    )


def test_monthly_partition_files_have_disjoint_ranges_despite_patient_skew(
    spark, tmp_path, out
):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", 24)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    readings_df = session.range(60_000).selectExpr(
        "IF(id % 3 = 0, 'p500', concat('p', id % 997)) AS patient_id",
        "'pulse' AS code",
        "timestamp_seconds(id * 84) AS at",
    )
    stored_df = TableStore(session, out).replace(
        "readings",
        partition_by_date(readings_df, "at", "month", ["patient_id", "code"]),
    )
    for partition_dir in Path(out).glob("readings/*/partition_month=*"):
        rows_per_file = [
            [tuple(row.values()) for row in pq.ParquetFile(file).read().to_pylist()]
            for file in partition_dir.glob("p*")
        ]
        assert len(rows_per_file) > 10 and all(
            rows == sorted(rows) and len(rows) < 6000 for rows in rows_per_file
        )
        assert all(
            prev_rows[-1] < next_rows[0]
            for prev_rows, next_rows in pairwise(sorted(rows_per_file))
        )
    with logged_tasks(session, tmp_path / "log") as log:
        assert len(stored_df.where("patient_id = 'p77'").collect()) == 41
    assert log.scanned < 10_000
