"""Deduplication of messages from an at-least-once queue."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from wardlight.sources.parquet import BatchTable
from wardlight.streaming.queries import Trigger, start_query
from wardlight.workspace import caching


@dataclass(frozen=True)
class MessageDeduplicator:
    """Writes the first delivery of each message to a table. The stream must arrive in ``received_at`` order.

    ``dropDuplicates`` would keep an arbitrary delivery within a batch. Instead, the state store holds the minimum
    ``(received_at, receipt_id)`` per message ID, without the body. State never expires, since a redelivery can arrive
    at any time. A delivery is written only if its receipt matches the one in state, which excludes redeliveries.
    """

    messages: DataFrame
    folder: str

    def start(self, trigger: Trigger = None) -> StreamingQuery:
        """Start or resume the job."""
        first_receipt = F.min(struct("received_at", "receipt_id"))["receipt_id"].alias(
            "first_receipt"
        )
        first_receipts = (
            self.messages.groupBy("message_id")
            .agg(first_receipt)
            .select("first_receipt")
        )
        messages_and_receipts = self.messages.unionByName(
            first_receipts, allowMissingColumns=True
        )
        writer = messages_and_receipts.writeStream.outputMode("update").foreachBatch(
            self._write_firsts
        )
        return start_query(
            self.messages.sparkSession, writer, f"{self.folder}/progress", trigger
        )

    def read(self) -> DataFrame:
        """Return one row per message ID."""
        return self._table.read().drop("batch_id")

    def _write_firsts(self, messages_and_receipts: DataFrame, batch_id: int) -> None:
        with caching() as cache:
            messages_and_receipts = cache(messages_and_receipts)
            first_receipts = messages_and_receipts.select(
                col("first_receipt").alias("receipt_id")
            )
            self._table.write(
                messages_and_receipts.join(first_receipts, "receipt_id", "left_semi"),
                batch_id,
            )

    @property
    def _table(self) -> BatchTable:
        return BatchTable(
            self.messages.sparkSession, f"{self.folder}/messages", self.messages.schema
        )
