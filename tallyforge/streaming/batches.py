"""Exactly-once micro-batch writes from a stream to the warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyforge.sources.warehouse import Warehouse


def drain(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    apply_batch: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> None:
    """Process all available input in micro-batches, then stop. The next call resumes from the checkpoint.

    `apply_batch(batch_df, label)` must end by appending to `table` with that label. Spark replays any batch
    not yet committed to the checkpoint, and the label shows whether it was already written to the table. The
    checkpoint is stored in the table's directory, so the two are moved or restored together.
    """

    def apply_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch{batch_id}"
        if warehouse.has_label(table, label):
            # Force evaluation: a stateful query commits its state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            apply_batch(batch_df, label)

    writer = (
        stream_df.writeStream.foreachBatch(apply_idempotently)
        .outputMode(output_mode)
        .trigger(availableNow=True)
    )
    writer.option(
        "checkpointLocation", f"{warehouse.folder}/{table}/progress"
    ).start().awaitTermination()
