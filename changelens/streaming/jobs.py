"""Starting streaming jobs, and keeping several of them running.

A job ends with the input that is present, or goes on looking for more until it is
stopped.  :func:`supervise` keeps a set of running jobs alive: one that fails is
started again from its checkpoint, and a request from outside stops all of them
between two micro-batches.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ..session import unique_name
from . import keyed_table

log = logging.getLogger(__name__)


def start(writer: DataStreamWriter, checkpoint: str, name: str, every: str | None = None) -> StreamingQuery:
    """Start a query that ends with the input present now, or looks for more ``every`` so often."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).queryName(unique_name(name)).start()


def run_to_end(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()


def stop_between_batches(query: StreamingQuery, patience: float = 600) -> None:
    """Stop a query once it has finished the micro-batch at hand.

    A batch that outlasts ``patience`` (seconds) is stopped in the middle; the next
    start does it again.
    """
    until = time.monotonic() + patience
    while query.isActive and query.status["isTriggerActive"] and time.monotonic() < until:
        time.sleep(0.05)
    query.stop()


def newest_finished(spark: SparkSession, checkpoint: str) -> int | None:
    """The newest micro-batch that a job has finished, by its checkpoint; None before the first one."""
    return max((int(n) for n in keyed_table.folders(spark, f"{checkpoint}/commits") if n.isdigit()), default=None)


def stop_requested(spark: SparkSession, path: str) -> Callable[[], bool]:
    """Whether someone has made the file or folder ``path`` in the shared storage."""
    return lambda: keyed_table.exists(spark, path)


def supervise(jobs: dict[str, Callable[[], StreamingQuery]], stop: Callable[[], bool],
              pause: float = 0.5, most_failures: int = 5) -> dict[str, int]:
    """Keep all ``jobs`` (name -> function that starts it) running until ``stop()`` is true.

    A job that fails starts again from its checkpoint.  If one fails more than
    ``most_failures`` times without finishing a micro-batch in between, all are stopped
    and its error is raised.  Returns how often each job was started again.
    """
    running = {name: begin() for name, begin in jobs.items()}
    again, in_a_row = dict.fromkeys(jobs, 0), dict.fromkeys(jobs, 0)
    try:
        while not stop():
            for name, query in running.items():
                error = query.exception()
                if query.isActive or error is None:
                    continue
                in_a_row[name] = 1 if query.lastProgress else in_a_row[name] + 1
                if in_a_row[name] > most_failures:
                    raise error
                log.warning("job %s failed and starts again: %s", name, error)
                again[name] += 1
                running[name] = jobs[name]()
            time.sleep(pause)
    finally:
        for query in running.values():
            stop_between_batches(query)
    return again
