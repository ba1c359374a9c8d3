"""Jobs must return the same rows when every Python task fails once after producing its output."""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor

from pyspark import TaskContext

from tests.comparing import assert_same_rows
from tramline.llm import queries
from tramline.session import get_session

JOBS = [
    queries.stored_token_ids,
    queries.packed_pieces,
    queries.near_duplicates,
    queries.without_repeated_passages,
    queries.benchmark_leaks,
]


def run_with_losses(data_dir, marks):
    """Run the jobs, failing the first attempt of every `mapInArrow` task.

    Must run in a separate process because the retry setting applies to the whole session.
    """
    spark = get_session("local[4, 2]", {"spark.sql.shuffle.partitions": "4"})
    spark.sparkContext.setLogLevel("OFF")
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def map_with_failures(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if not (task := TaskContext.get()).attemptNumber():
                (marks / str(task.taskAttemptId())).touch()
                raise ConnectionError("a made-up loss")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    dataframe_cls.mapInArrow = map_with_failures
    with spark:
        return [list(map(tuple, job(spark, data_dir).collect())) for job in JOBS]


def test_task_retries_do_not_change_results(spark, small_data, tmp_path):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        future = pool.submit(run_with_losses, small_data, tmp_path)
        expected = [job(spark, small_data) for job in JOBS]
    for expected_df, retried_rows in zip(expected, future.result(), strict=True):
        assert_same_rows(expected_df, retried_rows)
    assert len(list(tmp_path.iterdir())) > len(JOBS)
