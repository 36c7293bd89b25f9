"""Test that multi-stage jobs return the same result when executors lose their shuffle output."""

import threading

import pytest

from gustline.llm import jobs
from tests.support import assert_same_table
from tests.test_lost_executors import lose_executor_data


@pytest.mark.parametrize(
    "job", [jobs.suffix_dedup, jobs.substring_dedup, jobs.near_duplicates]
)
def test_result_is_unchanged_after_shuffle_output_loss(
    spark, tiny_dir, job, monkeypatch
):
    monkeypatch.setattr("tests.test_lost_executors.SECONDS_BETWEEN_LOSSES", 0.3)
    expected = job(spark, tiny_dir).toArrow()
    stop_event = threading.Event()
    fault_injector = threading.Thread(
        target=lose_executor_data, args=(spark, stop_event)
    )
    fault_injector.start()
    try:
        assert_same_table(job(spark, tiny_dir), expected)
    finally:
        stop_event.set()
        fault_injector.join()
