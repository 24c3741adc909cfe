"""Tests for table storage, change logs and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from leafline.storage.reports import LENIENT
from leafline.storage.scratch import materialize, create_scratch_folder
from leafline.storage.table import Table
from tests.compare import collect_sorted_rows
from tests.stops import stopped_before_publishing


@pytest.fixture
def rows(spark):
    return lambda *values: spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(repr, values))} AS t(id, part, value)"
    )


@pytest.fixture
def table(spark, tmp_path, rows):
    table = Table(spark, tmp_path / "table", partition_by=["part"], rebalance=True)
    table.overwrite(
        rows((1, 1, "a"), (2, 1, "b"), (3, 2, "c"), (4, -3, "d")), {"load": 1}
    )
    return table


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path).read()


def test_reading_corrupt_file_raises_checksum_error(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.overwrite(spark.range(0, 1000, 1, 1).selectExpr("xxhash64(id) AS value"))
    (file,) = tmp_path.rglob("*.parquet*")
    # Flip one bit in the column data to simulate corruption.
    content = bytearray(file.read_bytes())
    content[
        pq.read_metadata(file).row_group(0).column(0).total_compressed_size // 2
    ] ^= 1
    file.write_bytes(content)
    with pytest.raises(Exception, match="checksum"):
        table.read().collect()


def test_merge_rewrites_only_affected_partitions_and_drops_empty_ones(table, rows):
    unaffected_files = table.read({(-3,)}).inputFiles()
    table.merge(
        rows((2, 1, "B"), (5, 4, "e")),
        ["id"],
        replacing=rows((2, 1, ""), (5, 4, ""), (3, 2, "")),
    )
    assert collect_sorted_rows(table.read()) == [
        (1, 1, "a"),
        (2, 1, "B"),
        (4, -3, "d"),
        (5, 4, "e"),
    ]
    assert table.partitions() == {(1,), (-3,), (4,)}
    assert table.read({(-3,)}).inputFiles() == unaffected_files


def test_partition_expression_is_not_exposed_as_column(spark, tmp_path, rows):
    table = Table(spark, tmp_path, partition_by=["part", "id DIV 10 AS decade"])
    table.overwrite(rows((1, 1, "a"), (11, 1, "b")))
    unaffected_files = table.read({(1, 0)}).inputFiles()
    table.merge(rows((11, 1, "B"), (21, 1, "c")), ["id"])
    assert collect_sorted_rows(Table(spark, tmp_path).read()) == [
        (1, 1, "a"),
        (11, 1, "B"),
        (21, 1, "c"),
    ]
    assert table.partitions() == {(1, 0), (1, 1), (1, 2)}
    assert table.read({(1, 0)}).inputFiles() == unaffected_files


def test_uncommitted_write_is_invisible_and_reader_keeps_snapshot(spark, table, rows):
    snapshot_df = table.read()
    original_rows = collect_sorted_rows(snapshot_df)
    with stopped_before_publishing("table"):
        table.append(rows((9, 1, "x")), {"load": 2})
    assert collect_sorted_rows(
        Table(spark, table.path).read()
    ) == original_rows and table.has({"load": 1})
    Table(spark, table.path).overwrite(rows((7, 7, "y")))
    assert collect_sorted_rows(table.read()) == [
        (7, 7, "y")
    ] and table.partitions() == {(7,)}
    assert collect_sorted_rows(snapshot_df) == original_rows


def test_compaction_retains_old_files_and_lists_unused_folders(table, rows):
    table.append(rows((5, 1, "e")))
    old_files = set(Path(table.path).rglob("*.parquet"))
    original_rows = collect_sorted_rows(table.read())
    table.compact()
    assert collect_sorted_rows(table.read()) == original_rows and table.stamps == {
        "load": 1
    }
    assert {
        file
        for folder in table.unused_folders()
        for file in Path(folder).glob("*.parquet")
    } == old_files


def test_direct_parquet_read_fails_instead_of_returning_stale_rows(spark, table):
    table.compact()
    with pytest.raises(Exception, match="(?i)parquet"):
        spark.read.parquet(table.path).count()


def test_accumulate_compacts_periodically_to_limit_folder_count(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr("leafline.storage.table.FAN_IN", 3)
    table, folder_counts = Table(spark, tmp_path), []
    for row_id in range(10):
        table.accumulate(rows((row_id, 0, "a")))
        folder_counts.append(
            len({Path(file).parent for file in table.read().inputFiles()})
        )
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert collect_sorted_rows(table.read(), "id") == [
        (row_id,) for row_id in range(10)
    ]


def test_rejects_schema_mismatch_and_non_integer_partition_column(
    spark, table, rows, tmp_path
):
    with pytest.raises(ValueError, match="holds"):
        table.append(rows((1, 1, 2.5)))
    with pytest.raises(TypeError, match="integers"):
        Table(spark, tmp_path / "other", partition_by=["value"]).overwrite(
            rows((1, 1, "a/b"))
        )


def test_problem_report_logs_total_count_and_first_examples(spark, caplog):
    report_df = LENIENT.problems(
        "bad_things", spark.range(25).selectExpr("id", "'odd' AS status")
    )
    assert report_df.count() == 25
    assert (
        "25 bad things: 0 (odd), 1 (odd)" in caplog.text
        and "9 (odd), ..." in caplog.text
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


def test_local_session_creates_checkpoint_dir_when_unset(spark):
    checkpoint_dirs = [None]
    mock_context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
        _jvm=spark.sparkContext._jvm,
        _jsc=spark.sparkContext._jsc,
    )
    scratch_dir = Path(
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=mock_context), "step"
        )
    )
    assert scratch_dir.is_dir() and str(scratch_dir.parent) == checkpoint_dirs[-1]


def test_cluster_session_requires_checkpoint_dir():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=mock_context), "step"
        )
