"""Taking delivered exports one at a time, however many files they have.

Each delivery is announced by a small notice that names its export and the table
it is in. The stream reads the notices, one per micro-batch, and each
micro-batch reads the events of its export. The stream's checkpoint makes sure
that no delivery is skipped or taken twice; one that was interrupted is handled
again under the same number, so its outputs must replace themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.schema import NAMED_EXPORTS

NOTICE = "source string, table string"

#: Takes the raw events of a delivery, the name of its export and its number.
Handler = Callable[[DataFrame, str, int], None]


def delivery_order(sources: list[str]) -> list[str]:
    """The named monthly exports by month, then all others by name."""
    return [s for s in NAMED_EXPORTS if s in sources] + sorted(set(sources) - set(NAMED_EXPORTS), key=str.encode)


def announce(spark: SparkSession, notices: str, source: str, table: str) -> None:
    """Tell the stream that reads ``notices`` that the events of ``source`` are in the Parquet ``table``."""
    spark.createDataFrame([(source, table)], NOTICE).coalesce(1).write.mode("append").json(notices)


def start_deliveries(
    spark: SparkSession, notices: str, checkpoint: str, handle: Handler, source_column: str = "source_file", available_now: bool = True
) -> StreamingQuery:
    """Start (or resume) handling the announced deliveries; without ``available_now``, also those announced later."""

    def process(batch: DataFrame, number: int) -> None:
        for notice in batch.collect():
            events = spark.read.parquet(notice["table"]).where(F.col(source_column) == notice["source"])
            handle(events, notice["source"], number)

    stream = spark.readStream.schema(NOTICE).option("maxFilesPerTrigger", 1).json(notices)
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def take_deliveries(spark: SparkSession, notices: str, checkpoint: str, handle: Handler, source_column: str = "source_file") -> None:
    """Handle every announced delivery that was not handled before, in the order of their notices."""
    start_deliveries(spark, notices, checkpoint, handle, source_column).awaitTermination()


def write_version(df: DataFrame, path: str, number: int) -> None:
    """Store what a table is after delivery ``number``; what it was before the last one is replaced."""
    df.write.mode("overwrite").parquet(f"{path}/{number % 2}")


def read_version(spark: SparkSession, path: str, number: int, schema: str) -> DataFrame:
    """What a table is after delivery ``number``; before the first one it is empty."""
    return spark.read.schema(schema).parquet(f"{path}/{number % 2}") if number >= 0 else spark.createDataFrame([], schema)
