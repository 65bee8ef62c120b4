"""Fault injection helpers for failing a job mid-run."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, spark_partition_id

from reelyard.paths import LakePath


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Add a filter that makes Spark tasks fail when ``df`` is evaluated."""
    return df.filter(assert_true(spark_partition_id() < 0, "task failed").isNull())


@contextmanager
def stopped_at_rename(number: int) -> Iterator[None]:
    """Make the ``number``-th rename fail. Jobs commit changes to the lake only through renames."""
    original_move_to = LakePath.move_to
    call_counter = count(1)

    def move_or_fail(source: LakePath, target: LakePath) -> None:
        if next(call_counter) == number:
            raise OSError("stopped on purpose")
        original_move_to(source, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(LakePath, "move_to", move_or_fail)
        yield


def run_with_rename_failure(job: Callable[[], object], at_rename: int) -> bool:
    """Run ``job`` with a failure injected at rename number ``at_rename``, and return whether it was triggered."""
    try:
        with stopped_at_rename(at_rename):
            job()
    except Exception as error:
        if "stopped on purpose" not in str(error):
            raise
        return True
    return False
