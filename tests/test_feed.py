"""Feed parsing, quarantine, batch loading and the streaming jobs (rows are made up for the tests)."""

import datetime as dt
import os
import tempfile
from ledgerlens.streaming import feed_stream

FEED_SCHEMA = (
    "file_name string, line_no int, trade_id string, login_hash string, server_hash string, symbol string, "
    "volume string, contractsize string, open_time string, close_time string, received_at timestamp_ntz"
)


def row(file, line, tid, volume="1.5", cs="100000", open_="2020-06-01 09:00:00", close="2020-06-01 10:00:00",
        received="2020-06-01 10:05:00", login="A", symbol="EURUSD"):
    return (file, line, tid, login, "S1", symbol, volume, cs, open_, close, dt.datetime.fromisoformat(received))


BATCH_1 = [
    row("f1", 2, "1"),
    row("f1", 3, "2", volume="0,25"),
    row("f1", 4, "3", cs="abc"),
    row("f1", 5, None),
    row("f1", 6, "x7"),
    row("f1", 7, "4", open_="junk"),
    row("f1", 8, "5", close="01/06/2020 10:00"),
    row("f1", 9, "6", volume="NaN", close="2020-06-02T10:00:00.123"),
    row("f1", 10, "7", volume=None, cs=None),
    row("f1", 11, "8", volume="", close="2020-06-01 10:00:00"),
    row("f1", 12, "9", open_="2020-06-01", symbol="USD,CHF"),
]
BATCH_2 = [
    # A correction of trade 1 (doubled volume) and a late trade 10.
    row("f2", 2, "1", volume="3.0", received="2020-06-01 12:00:00"),
    row("f2", 3, "10", volume="-2", close="2020-05-20 10:00:00", received="2020-06-01 12:00:00"),
    row("f2", 4, "11", volume="150000000", received="2020-06-01 12:00:00"),
]


def _write_files(spark, folder, batches):
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _schema(spark):
    return spark.createDataFrame([], FEED_SCHEMA).schema


def test_stream_daily_volume_applies_corrections(spark):
    base = tempfile.mkdtemp(prefix="run-")
    source, daily, ckpt = (os.path.join(base, n) for n in ("source", "daily", "ckpt"))
    _write_files(spark, source, [BATCH_1])
    feed_stream.start_daily_volume(spark, source, _schema(spark), daily, ckpt).awaitTermination()
    # A restart over the same files changes nothing.
    feed_stream.start_daily_volume(spark, source, _schema(spark), daily, ckpt).awaitTermination()
    before = {(r.dt_report, r.symbol): (r.trade_count, r.daily_volume)
              for r in feed_stream.current_daily_volume(spark, daily).collect()}
    assert before[(dt.date(2020, 6, 1), "EURUSD")] == (1, 1.5)
    _write_files(spark, source, [BATCH_2])
    feed_stream.start_daily_volume(spark, source, _schema(spark), daily, ckpt).awaitTermination()
    after = {(r.dt_report, r.symbol): (r.trade_count, r.daily_volume)
             for r in feed_stream.current_daily_volume(spark, daily).collect()}
    assert after[(dt.date(2020, 6, 1), "EURUSD")] == (2, 3.0 + 150000000.0)
    assert after[(dt.date(2020, 5, 20), "EURUSD")] == (1, -2.0)
    nan_day = after[(dt.date(2020, 6, 2), "EURUSD")]
    assert nan_day[0] == 1 and nan_day[1] != nan_day[1]


def test_stream_alerts_once_per_arrival(spark):
    base = tempfile.mkdtemp(prefix="run-")
    source, sink, ckpt = (os.path.join(base, n) for n in ("source", "sink", "ckpt"))
    _write_files(spark, source, [BATCH_1, BATCH_2])
    feed_stream.start_large_trade_alerts(spark, source, _schema(spark), sink, ckpt).awaitTermination()
    feed_stream.start_large_trade_alerts(spark, source, _schema(spark), sink, ckpt).awaitTermination()
    alerts = sorted((r.file_name, r.line_no, r.column_name, r.value) for r in spark.read.parquet(sink).collect())
    assert alerts == [("f2", 3, "volume", -2.0), ("f2", 4, "volume", 150000000.0)]


def test_small_volume_survives_a_huge_correction(spark, tmp_path):
    source, store = str(tmp_path / "feed"), str(tmp_path / "versions")
    huge = row("f1", 3, "2", volume="1" + "0" * 17)
    _write_files(spark, source, [[row("f1", 2, "1", volume="0.25"), huge]])
    _write_files(spark, source, [[row("f2", 2, "2", volume="1.0", received="2020-06-01 12:00:00")]])
    feed_stream.start_daily_volume(spark, source, _schema(spark), store, str(tmp_path / "ckpt")).awaitTermination()
    assert [r.daily_volume for r in feed_stream.current_daily_volume(spark, store).collect()] == [1.25]
