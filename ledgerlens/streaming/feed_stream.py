"""Structured Streaming over the raw trade feed.

The feed arrives as files of text rows. Three streaming jobs read it:

* :func:`start_feed_ingest` loads every arrival into an append-only store
  (accepted or quarantined with a reason). Each micro-batch overwrites only its
  own ``batch_id`` partition, so a batch replayed after a restart replaces its
  earlier attempt instead of adding to it; the stream's checkpoint records
  which files each batch took. Corrections are upserts by trade id: the
  current trades are the latest accepted arrival per id
  (:func:`ledgerlens.plans.feed.stored_trades`). Nothing is dropped as late.
* :func:`start_daily_volume` writes, per micro-batch, the latest arrival of each
  trade in it. The current daily volume sums the latest version of every trade.
* :func:`start_large_trade_alerts` is stateless: every arrival with a volume or
  contract size below 0 or above 99,999,999 becomes an alert row in a file
  sink, which writes each batch exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.numbers import out_of_range, parse_decimal_text
from ledgerlens.functions.text import clean_symbol
from ledgerlens.plans.feed import _arrivals, parse_feed
from ledgerlens.sources.shared import read_store

DAY = "dt_report"


def read_feed_stream(spark: SparkSession, source: str, schema, files_per_batch: int = 1) -> DataFrame:
    """The feed folder as a stream of rows, a bounded number of files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def _write_batch(df: DataFrame, path: str, batch_id: int, partitions: list[str]) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", *partitions)
        .parquet(path)
    )


def _store_batch(batch: DataFrame, store: str, batch_id: int) -> DataFrame:
    arrivals = _arrivals(parse_feed(batch))
    _write_batch(arrivals, store, batch_id, ["status"])
    return arrivals


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_feed_ingest(
    spark: SparkSession,
    source: str,
    schema,
    store: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Load feed files as they arrive into the append-only store at ``store``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _store_batch(batch, store, batch_id)

    return _start(read_feed_stream(spark, source, schema, files_per_batch), handle, checkpoint, available_now)


# A trade's latest arrival in one micro-batch, and what it adds to its day.
VERSION_COLUMNS = (
    "trade_id long, received_at timestamp_ntz, file_name string, line_no int, counted boolean, dt_report date, "
    "login_hash string, server_hash string, symbol string, volume double"
)


def _latest(rows: DataFrame) -> DataFrame:
    """One row per trade id: its latest arrival."""
    names = [name for name in rows.columns if name != "trade_id"]
    arrival = F.struct("received_at", "file_name", "line_no")
    return rows.groupBy("trade_id").agg(F.max_by(F.struct(*names), arrival).alias("v")).select("trade_id", "v.*")


def versions(feed: DataFrame) -> DataFrame:
    """Good feed rows as trade versions: arrival order and their contribution to daily volume.

    A version counts when its volume is not NULL and not 0 (NaN counts), its
    contract size is not NULL and it has a close time.
    """
    good = parse_feed(feed).where(F.col("reason").isNull())
    volume = F.col("volume")
    counted = (
        volume.isNotNull() & (volume != 0) & F.col("contractsize").isNotNull() & F.col("close_time").isNotNull()
    )
    return good.select(
        "trade_id",
        "received_at",
        "file_name",
        "line_no",
        counted.alias("counted"),
        F.to_date("close_time").alias(DAY),
        "login_hash",
        "server_hash",
        clean_symbol(F.col("symbol")).alias("symbol"),
        "volume",
    )


def start_daily_volume(
    spark: SparkSession,
    source: str,
    schema,
    store: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep daily valid volume per account and comma-free symbol current as feed files arrive.

    Each micro-batch writes the latest arrival of every trade it holds, so its cost does not
    grow with the history. :func:`current_daily_volume` sums the latest version of each trade;
    nothing is ever subtracted, so small volumes survive the correction of huge ones. A replayed
    batch overwrites its own partition.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(_latest(versions(batch)), store, batch_id, [])

    return _start(read_feed_stream(spark, source, schema, files_per_batch), handle, checkpoint, available_now)


def current_daily_volume(spark: SparkSession, store: str) -> DataFrame:
    """Daily trade count and valid volume per account and comma-free symbol, from the stored versions."""
    current = _latest(read_store(spark, store, VERSION_COLUMNS)).where("counted")
    return current.groupBy(DAY, "login_hash", "server_hash", "symbol").agg(
        F.count("*").alias("trade_count"), F.sum("volume").alias("daily_volume"))


def large_trade_alerts(feed: DataFrame) -> DataFrame:
    """One alert per feed row and column whose parsed volume or contract size is out of range."""
    checks = [
        F.when(out_of_range(F.nanvl(parse_decimal_text(F.col(c)), F.lit(None).cast("double"))),
               F.struct(F.lit(c).alias("column_name"), parse_decimal_text(F.col(c)).alias("value")))
        for c in ("volume", "contractsize")
    ]
    return feed.select(
        "file_name", "line_no", "trade_id", "received_at", F.explode(F.array_compact(F.array(*checks))).alias("a")
    ).select("file_name", "line_no", "trade_id", "a.column_name", "a.value", "received_at")


def start_large_trade_alerts(
    spark: SparkSession,
    source: str,
    schema,
    sink: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Write an alert row for each arriving out-of-range value to a Parquet file sink, exactly once."""
    alerts = large_trade_alerts(read_feed_stream(spark, source, schema, files_per_batch))
    writer = (
        alerts.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
