"""A streaming quality gate that accepts whole batches and stops at the first failing one."""

from __future__ import annotations

import logging
from collections.abc import Callable

from changeweir.errors import ChecksFailedError
from changeweir.jobs.admission import QualityGate
from changeweir.sources.batch_feed import BatchFeed
from changeweir.streaming.runner import (
    Batch,
    RunningStream,
    Source,
    StreamOptions,
    start_stream,
)

log = logging.getLogger(__name__)


def start_gate(
    source: Source, gate: QualityGate, options: StreamOptions, environment: str
) -> RunningStream:
    """Start validating ``source`` with ``gate``, using one checkpoint per ``environment``.

    A failing batch is neither written nor committed, so it is reprocessed on restart.
    """

    def process_batch(batch: Batch) -> None:
        gate.admit(batch.rows, batch.batch_id, batch.load_id)

    return start_stream(
        source, process_batch, options.under(environment), keep_batch=True
    )


def run_gate_with_resends(
    feed: BatchFeed,
    gate: QualityGate,
    options: StreamOptions,
    environment: str,
    request_resend: Callable[[int], bool],
) -> list[ChecksFailedError]:
    """Run the quality gate, restarting it whenever the producer resends a failed batch.

    ``request_resend(batch_id)`` returns whether a replacement was delivered to ``feed``. The run
    ends when the feed is exhausted, or when a batch has no replacement or fails twice. Returns the
    errors that stopped the stream.
    """
    failures: list[ChecksFailedError] = []
    while True:
        try:
            start_gate(feed, gate, options, environment).wait()
            return failures
        except ChecksFailedError as error:
            log.error("The stream has stopped: %s", error)
            failed_twice = bool(failures) and failures[-1].batch_id == error.batch_id
            failures.append(error)
            if failed_twice or not request_resend(error.batch_id):
                return failures
