"""Tests for session utilities: work directories, bounded collection, concurrency and partitioning."""

from types import SimpleNamespace

import pytest

from tablescout import session
from tablescout.session import (
    limit_batch_size,
    collect_bounded,
    run_concurrently,
    get_shared_dir,
    repartition_if_small,
    new_work_dir,
)
from tests.support import get_executed_plan


def make_session_without_checkpoint_dir(master):
    return SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_work_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = new_work_dir(spark, "job")
    second_dir = new_work_dir(spark, "job")
    assert first_dir != second_dir
    assert first_dir.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert get_shared_dir(make_session_without_checkpoint_dir("local[2]"))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_session_without_checkpoint_dir("yarn"))


def test_collect_bounded_returns_none_when_limit_is_exceeded(spark):
    assert collect_bounded(spark.range(5), 5).num_rows == 5
    assert collect_bounded(spark.range(6), 5) is None


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_limit_batch_size_only_lowers_sizes_and_restores_them_on_exit(spark, configure):
    parquet_key = "spark.sql.parquet.columnarReaderBatchSize"
    arrow_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    configure({arrow_key: "10"})
    with pytest.raises(KeyboardInterrupt), limit_batch_size(spark, 50):
        assert (spark.conf.get(parquet_key), spark.conf.get(arrow_key)) == ("50", "10")
        raise KeyboardInterrupt
    assert (spark.conf.get(parquet_key, None), spark.conf.get(arrow_key)) == (
        None,
        "10",
    )


@pytest.mark.parametrize("n_files", [1, 4])
def test_unless_split_skips_repartition_when_input_has_a_file_per_core(
    spark, tmp_path, monkeypatch, n_files
):
    monkeypatch.setattr(session, "_BYTES_WORTH_A_TASK", 1)
    spark.range(8, numPartitions=n_files).write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    assert "Exchange" in get_executed_plan(repartition_if_small(df, "id"))
    assert (
        "Exchange"
        in get_executed_plan(repartition_if_small(df, "id", unless_split=True))
    ) == (n_files == 1)
