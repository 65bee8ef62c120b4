"""A persistent log that lets batch jobs deduplicate redelivered feed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelyard.lake import Lake
from reelyard.operators.feeds import deduplicate_messages
from reelyard.sinks.tables import LOAD_NO, AppendTable


class MessageLog:
    """Append-only log of distinct messages, each tagged with the number of the batch it first arrived in.

    The log is bucketed by ``update_id``, so deduplicating a batch against it never shuffles the log.
    """

    def __init__(self, lake: Lake, name: str, columns: str, buckets: int | None = None):
        self._table = AppendTable(
            lake, name, columns, bucket_by=["update_id"], buckets=buckets
        )

    def record(self, batch: DataFrame) -> int:
        """Commit the batch's new messages and return its batch number."""
        batch_no = self._table.loads.latest() + 1
        self._table.append(
            deduplicate_messages(batch).join(
                self._table.read(), "update_id", "left_anti"
            ),
            batch_no,
        )
        return batch_no

    def since(self, batch_no: int) -> DataFrame:
        """Return the messages logged after batch ``batch_no``."""
        return self._table.read().filter(col(LOAD_NO) > batch_no).drop(LOAD_NO)
