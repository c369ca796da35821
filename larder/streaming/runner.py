"""Helper for starting streaming queries that write to the warehouse through ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from larder.sources.warehouse import Warehouse


def start_stream(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that runs every ``trigger_interval`` (e.g. '5 minutes'), or once over all available files.

    The checkpoint is stored in the warehouse, next to the tables it tracks, so a restarted stream resumes
    where it stopped. Spark then replays the unfinished micro-batch, so ``process_batch`` must be idempotent.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", (warehouse.location / "_streams" / name).uri())
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )
