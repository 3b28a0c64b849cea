"""Resumable multi-stage jobs in which each stage writes its own output."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from tillstar.sources.journal import Journal

log = logging.getLogger(__name__)


def run_stages(
    spark: SparkSession, base_dir: str, stages: Mapping[str, Callable[[], object]]
) -> list[str]:
    """Run stages in order and return the names of those that ran.

    An error stops the job, and the next call resumes at the stage that failed. After a complete run,
    the next call starts from the first stage again.
    """
    journal = Journal(spark, f"{base_dir}/stages")
    completed = journal.latest().get("finished", [])
    pending = [name for name in stages if name not in completed]
    if not pending:
        completed, pending = [], list(stages)
    for name in pending:
        log.info("stage %s of %s", name, base_dir)
        stages[name]()
        completed = [*completed, name]
        journal.record({"finished": completed})
    return pending
