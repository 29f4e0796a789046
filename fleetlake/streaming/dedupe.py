"""Streaming removal of re-delivered records, and the streaming weather-traffic join.

De-duplication keeps, per record id, the first row in arrival order in the query's
state store (the RocksDB provider suits large id sets), so the copy kept never
depends on how rows were split into tasks or micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.weather import WEATHER_READINGS
from fleetlake.session import join_path
from fleetlake.streaming.sources import POSITION


def first_arrivals(stream: DataFrame, position: str = POSITION) -> DataFrame:
    """Per non-null id: ``_first``, its first row in arrival order, and ``_touched``, the
    time of the latest micro-batch that brought the id. Run in update mode.

    Arrival order is (micro-batch time, ``position``): ``current_timestamp()`` is the
    micro-batch's time in a streaming query and grows from batch to batch, and
    ``position`` orders rows within a batch whatever split they came in. A later
    re-delivery has a larger key and never replaces the first."""
    columns = [c for c in stream.columns if c != position]
    arrival = F.struct(F.col("_batch"), F.col(position).alias("_pos"))
    return (stream.where(F.col("id").isNotNull())
            .withColumn("_batch", F.current_timestamp())
            .groupBy("id")
            .agg(F.min(F.struct(arrival.alias("_arrival"), *[F.col(c) for c in columns])).alias("_first"),
                 F.max("_batch").alias("_touched")))


def new_arrivals(batch: DataFrame, columns: list[str]) -> DataFrame:
    """From one update-mode micro-batch of ``first_arrivals``: the ids first seen in it,
    as their first rows. An id emitted again later has an older first batch time."""
    return (batch.where(F.col("_first._arrival._batch") == F.col("_touched"))
            .select(*[F.col(f"_first.{c}").alias(c) for c in columns]))


def start_first_arrivals(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Append each id's first row once to ``out`` (one folder per micro-batch, overwritten
    when a batch is re-run)."""
    columns = [c for c in stream.columns if c != POSITION]

    def write(batch: DataFrame, batch_id: int) -> None:
        new_arrivals(batch, columns).write.mode("overwrite").parquet(join_path(out, f"batch={batch_id}"))

    writer = (first_arrivals(stream).writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def weather_traffic_stream_join(weather: DataFrame, traffic: DataFrame,
                                lateness: str = "3 days") -> DataFrame:
    """Inner join of two streams on device and exact event time, each pair emitted once.

    Both sides carry a watermark on their event time and the time is part of the join
    key, so Spark evicts a side's buffered rows once the other side's watermark has
    passed them: each side keeps ``lateness`` of event time."""
    keyed = F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull()
    w = (weather.where(keyed).withWatermark("timestamp", lateness)
         .select(F.col("deviceId").alias("w_device"), F.col("id").alias("weather_id"),
                 F.col("location").alias("weather_location"), F.col("timestamp").alias("w_time"),
                 *WEATHER_READINGS))
    t = (traffic.where(keyed).withWatermark("timestamp", lateness)
         .select(F.col("deviceId").alias("t_device"), F.col("timestamp").alias("t_time"),
                 F.col("id").alias("traffic_id"), F.col("location").alias("traffic_location"),
                 "cameraId", "snapshot"))
    joined = w.join(t, (F.col("w_device") == F.col("t_device")) & (F.col("w_time") == F.col("t_time")))
    return joined.select(F.col("w_device").alias("deviceId"), "weather_id", "weather_location",
                         F.col("w_time").alias("timestamp"), *WEATHER_READINGS,
                         "traffic_id", "traffic_location", "cameraId", "snapshot")
