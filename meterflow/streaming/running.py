"""Which meters are running without a break right now, followed on the uplink stream.

Only readings after a meter's last low one can belong to flow that still runs, and no later message
can undo a low reading. So each batch keeps its readings from each meter's last low one onward, in a
log that grows by one folder per batch, and judges anew only the meters that it names. A late message
of any age may still lengthen, join or split what the log holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import DEFAULT_KEYS, UPLINK_TIES
from meterflow.functions.series import join_on
from meterflow.operators import readings as rd
from meterflow.operators.ordered import FLOW_THRESHOLD, flow_period_summaries
from meterflow.session import checkpoint_root, new_run_folder, stored
from meterflow.sources.tables import table_path
from meterflow.streaming.readings import uplink_stream

K = list(DEFAULT_KEYS)
_RUNNING = ["since", "latest", "readings", "volume"]


def _from_last_low(readings: DataFrame) -> DataFrame:
    """Each series' readings from its last low one onward, with ``is_low`` (all of them where none is low)."""
    is_low, place = F.col("volume_m3") <= FLOW_THRESHOLD, F.struct("timestamp", *UPLINK_TIES)
    lows = readings.where(is_low).groupBy(*K).agg(F.max(place).alias("__low"))
    ended = join_on(readings, lows, K, "left").where(F.col("__low").isNull() | (place >= F.col("__low")))
    return ended.withColumn("is_low", is_low).drop("__low")


def running_flow(readings: DataFrame) -> DataFrame:
    """The period of continuous flow that each series' last reading belongs to, if it does."""
    flowing = stored(_from_last_low(readings).where("not is_low").drop("is_low"))
    newest = flowing.groupBy(*K).agg(F.max("timestamp").alias("__newest"))
    periods = join_on(flow_period_summaries(flowing, K, UPLINK_TIES), newest, K)
    # no reading here is low, so only the last run reaches the newest hour
    return periods.where(F.col("end_time") == F.col("__newest")).select(
        *K, F.col("start_time").alias("since"), F.col("end_time").alias("latest"),
        F.col("duration_hours").alias("readings"), F.col("total_volume").alias("volume"),
    )


def follow_running_leaks(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> None:
    """Take in every uplink file not yet seen and refresh the list after each batch, then stop.

    A batch writes only folders named after it, so one that is replayed after a failure replaces its
    own output. Run it again with the same ``folder`` to go on from where it stopped.
    """
    columns = [*K, "timestamp", *UPLINK_TIES, "volume_m3"]

    def refresh(batch: DataFrame, batch_id: int) -> None:
        readings = stored(rd.hourly_readings(batch).select(*columns))
        _from_last_low(readings).drop("is_low").write.mode("overwrite").parquet(f"{folder}/log/batch={batch_id}")
        named = stored(readings.select(*K).distinct())
        log = batch.sparkSession.read.parquet(f"{folder}/log").where(F.col("batch") <= batch_id).select(*columns)
        changed = join_on(named, running_flow(join_on(log, named, K)), K, "left")
        changed.write.mode("overwrite").parquet(f"{folder}/changes/batch={batch_id}")

    stream = uplink_stream(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(refresh).option("checkpointLocation", f"{folder}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()


def running_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The current list: what the last batch that named a meter found, where its water still runs."""
    changes = spark.read.parquet(f"{folder}/changes")
    latest = changes.groupBy(*K).agg(F.max_by(F.struct(*_RUNNING), "batch").alias("now"))
    return latest.where("now.readings is not null").select(*K, "now.*")


def stream_running_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the uplink table as a stream and return the meters whose water still runs, since when and how much."""
    checkpoint_root(spark)
    folder = new_run_folder(spark, "running_leaks")
    follow_running_leaks(spark, table_path(data_dir, "uplinks"), folder)
    return running_leaks(spark, folder)
