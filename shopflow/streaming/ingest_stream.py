"""Stage 1 as a stream: one export file per micro-batch, cleaned, appended and folded into metrics.

The stream reads typed raw event files (Parquet) with ``maxFilesPerTrigger=1``.
Each micro-batch is handled by ``foreachBatch``: it cleans the rows, writes
them to the clean table with dynamic partition overwrite on ``source`` and
micro-batch, and folds them into the metrics state under the same keys, so
that a source may arrive in any number of files.  Both writes
replace rather than append, so a micro-batch that is replayed after a crash
(Spark re-runs the last uncommitted batch with the same files) leaves the
same data; the checkpoint's offset and commit logs make sure no file is
skipped or taken twice.  Progress and state live in shared storage, so the
stream can be stopped and restarted at any point.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopflow.operators.clean import clean_events
from shopflow.schema import RAW_EVENT_SCHEMA
from shopflow.sources.metrics_store import write_metrics_document
from shopflow.sources.parquet_store import read_clean_batch, read_clean_events, write_clean_events
from shopflow.streaming.deliveries import start_deliveries
from shopflow.streaming.incremental import finish_state, fold_batch


@dataclass
class StreamLayout:
    root: str
    clean: str = field(init=False)
    state: str = field(init=False)
    checkpoint: str = field(init=False)
    metrics: str = field(init=False)

    def __post_init__(self) -> None:
        base = self.root.rstrip("/")
        self.clean = f"{base}/clean_events"
        self.state = f"{base}/metrics_state"
        self.checkpoint = f"{base}/_stream_checkpoint"
        self.metrics = f"{base}/metrics"


def _process_batch(layout: StreamLayout, source_col: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        write_clean_events(clean_events(batch, source_col=source_col), layout.clean, batch=str(batch_id))
        # Each event is cleaned once: the metrics take the rows as they were written.
        fold_batch(read_clean_batch(batch.sparkSession, layout.clean, str(batch_id)), layout.state, batch=str(batch_id))

    return process


def start_streaming_ingest(
    spark: SparkSession,
    input_dir: str,
    out_root: str,
    available_now: bool = True,
    files_per_trigger: int = 1,
    source_col: str = "source_file",
) -> StreamingQuery:
    """Start (or resume) the streaming ingest of the raw event files in ``input_dir``."""
    layout = StreamLayout(out_root)
    stream = (
        spark.readStream.schema(RAW_EVENT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(input_dir)
    )
    writer = stream.writeStream.foreachBatch(_process_batch(layout, source_col)).option(
        "checkpointLocation", layout.checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def start_delivered_ingest(spark: SparkSession, notices: str, out_root: str, available_now: bool = True) -> StreamingQuery:
    """Start (or resume) the ingest of announced exports, one per micro-batch.

    The events of an export often lie together in a few places of their table,
    which few tasks read. They are dealt out by time first, so that all tasks
    share the cleaning, writing and counting.
    """
    layout = StreamLayout(out_root)
    process = _process_batch(layout, "source_file")

    def handle(events: DataFrame, source: str, number: int) -> None:
        process(events.repartition("event_time"), number)

    return start_deliveries(spark, notices, layout.checkpoint, handle, available_now=available_now)


def finish_streaming_ingest(spark: SparkSession, out_root: str) -> DataFrame:
    """Finish the metrics state into the metrics document, write it and return it."""
    layout = StreamLayout(out_root)
    doc = finish_state(spark, layout.state)
    write_metrics_document(doc, layout.metrics)
    return doc


def run_streaming_ingest(spark: SparkSession, input_dir: str, out_root: str, source_col: str = "source_file") -> DataFrame:
    """Take every available file, then finish the metrics; returns the written clean table."""
    query = start_streaming_ingest(spark, input_dir, out_root, source_col=source_col)
    query.awaitTermination()
    finish_streaming_ingest(spark, out_root)
    return read_clean_events(spark, StreamLayout(out_root).clean)
