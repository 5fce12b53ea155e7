"""Tests that job results are unchanged when shuffle output is lost, as on executor failure."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from pointsmith.jobs import JOBS
from pointsmith.statements import get_job_statement
from tests.comparison import assert_matches_sql


@contextmanager
def losing_shuffle_output(spark, times: int, pause: float) -> Iterator[None]:
    """Simulate losing this host's shuffle output every `pause` seconds, up to `times` times."""
    spark_context, finished = spark._jsc.sc(), Event()
    host = spark_context.env().blockManager().blockManagerId().host()

    def simulate_worker_loss() -> None:
        for _ in range(times):
            if not finished.wait(pause):
                spark_context.dagScheduler().workerRemoved(
                    "worker", host, "simulated loss"
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(simulate_worker_loss)
        try:
            yield
        finally:
            finished.set()
        future.result()


@pytest.mark.parametrize(
    "name",
    [
        "customer_profile",
        "points_fifo_allocation",
        "refused_redemptions",
        "linked_account_rings",
        "merge_transaction_changes",
        "stream_sessions",
    ],
)
def test_job_matches_sql_after_shuffle_output_loss(spark, as_if_large, awkward, name):
    with losing_shuffle_output(spark, times=3, pause=0.7):
        assert_matches_sql(
            JOBS[name](spark, awkward), awkward, get_job_statement(JOBS[name])
        )
