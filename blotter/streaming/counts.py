"""Live crime counts per day and per borough over an append stream of crime rows.

The aggregation state holds one count per day (or per borough), a size set
by the calendar and the borough values, not by the rows.  No watermark is
used: a row for an old day may arrive at any time and is still counted.
Each trigger writes the whole current result, a few thousand rows at most,
as a new snapshot partition of the output table (see ``read_latest_batch``);
a replayed trigger rewrites its own snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.dates import with_day
from blotter.streaming.sinks import write_batch


def _snapshot(path: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)
    return handle


def _start(agg: DataFrame, handler, checkpoint: str, available_now: bool, processing_time: str | None,
           name: str | None) -> StreamingQuery:
    writer = (agg.writeStream.outputMode("complete").foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def running_daily_counts_stream(crimes: DataFrame, output_path: str, checkpoint: str,
                                available_now: bool = False, processing_time: str | None = None,
                                name: str | None = None) -> StreamingQuery:
    """Keep ``date, n`` (crimes per day) current in ``output_path``; read it with ``read_latest_batch``."""
    counts = (with_day(crimes).where(F.col("day").isNotNull())
              .groupBy(F.col("day").alias("date")).agg(F.count(F.lit(1)).alias("n")))
    return _start(counts, _snapshot(output_path), checkpoint, available_now, processing_time, name)


def mark_top(totals: DataFrame) -> DataFrame:
    """Add ``is_top``: true for the non-NULL borough with the largest n, smallest on ties.

    Runs on the current totals, one row per borough value.
    """
    order = Window.orderBy(F.col("borough").isNull(), F.desc("n"), F.asc("borough"))
    return (totals.withColumn("r", F.row_number().over(order))
            .select("borough", "n", ((F.col("r") == 1) & F.col("borough").isNotNull()).alias("is_top")))


def borough_totals_stream(crimes: DataFrame, output_path: str, checkpoint: str,
                          available_now: bool = False, processing_time: str | None = None,
                          name: str | None = None) -> StreamingQuery:
    """Keep ``borough, n, is_top`` current in ``output_path``; read it with ``read_latest_batch``."""
    totals = crimes.groupBy("borough").agg(F.count(F.lit(1)).alias("n"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(mark_top(batch), output_path, batch_id)

    return _start(totals, handle, checkpoint, available_now, processing_time, name)
