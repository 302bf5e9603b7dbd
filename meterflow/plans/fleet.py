"""Whole-table analyses: every meter over all of its readings.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the meter tables
as Parquet, and returns a lazy DataFrame with the report's columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import DEFAULT_KEYS, UPLINK_TIES
from meterflow.functions.series import join_on, series_list
from meterflow.operators import baseline as bl
from meterflow.operators import daily as dl
from meterflow.operators import density as db
from meterflow.operators import features as ft
from meterflow.operators import flow as fl
from meterflow.operators import forest as fo
from meterflow.operators import indicators as ind
from meterflow.operators import night as nt
from meterflow.operators import ordered as od
from meterflow.operators import profiles as pr
from meterflow.operators import readings as rd
from meterflow.operators import risk as rk
from meterflow.operators import stats as st
from meterflow.session import new_run_folder, stored
from meterflow.sources import read_uplinks
from meterflow.sources.tables import lookback_start

K = list(DEFAULT_KEYS)


def decoded_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly readings decoded from all uplinks (lazy; decoding needs no shuffle)."""
    return rd.hourly_readings(read_uplinks(spark, data_dir))


def fleet_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings table every detector reads: decoded once and written as Parquet for the job.

    Each branch then scans only the columns it uses. Jobs that read the readings in one
    pass (a single aggregate) decode them directly instead; storing pays off only when
    several branches read them.
    """
    return _written(spark, decoded_readings(spark, data_dir), "readings")


def _written(spark: SparkSession, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder of this run and return the stored table."""
    path = new_run_folder(spark, name)
    if partition_by:
        # Adaptive execution sizes the write tasks: small dates merge, a hot date splits.
        df = df.hint("rebalance", partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return spark.read.parquet(path).select(*df.columns)


def hourly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every uplink and store the readings table, partitioned by date."""
    return _written(spark, decoded_readings(spark, data_dir), "readings", partition_by="date")


def ordered_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readings as one numbered log in time order, for replay, paging and export."""
    log = od.numbered_log(decoded_readings(spark, data_dir), ["timestamp", *UPLINK_TIES])
    return log.select("position", "uplink_id", "pos", "device_name", "timestamp", "volume_m3")


def register_decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the register entries that cannot be decoded, with the reason."""
    return _written(spark, rd.register_decode_rejects(read_uplinks(spark, data_dir)), "decode_rejects")


def uplink_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.uplink_quality(read_uplinks(spark, data_dir))


def duplicate_register_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.duplicate_register_hours(decoded_readings(spark, data_dir), K)


def detector_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.detector_eligibility(decoded_readings(spark, data_dir), K)


def night_flow_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return nt.night_flow_readings(decoded_readings(spark, data_dir)).select(
        "uplink_id", "pos", "device_name", "timestamp", "volume_m3", "hour", "date"
    )


def overall_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.overall_stats(decoded_readings(spark, data_dir), K)


def consumption_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.consumption_stats(decoded_readings(spark, data_dir), K)


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.zscore_outliers(fleet_readings(spark, data_dir), K).select(
        "uplink_id", "pos", "device_name", "timestamp", "volume_m3", "hour", "z_score"
    )


def series_with_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.series_with_outliers(fleet_readings(spark, data_dir), K).select(
        "uplink_id", "pos", "device_name", "timestamp", "volume_m3", "is_outlier"
    )


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.iqr_fences(decoded_readings(spark, data_dir), K)


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.approx_iqr_fences(decoded_readings(spark, data_dir), K)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.iqr_outliers(fleet_readings(spark, data_dir), K).select(
        "uplink_id", "pos", "device_name", "timestamp", "volume_m3", "hour"
    )


def night_day_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return nt.night_day_ratio(decoded_readings(spark, data_dir), K)


def period_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return nt.period_means(decoded_readings(spark, data_dir), K)


def nightly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return nt.nightly_totals(decoded_readings(spark, data_dir), K)


def high_consumption_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    return nt.high_consumption_nights(decoded_readings(spark, data_dir), K)


def hourly_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return bl.hourly_baseline(fleet_readings(spark, data_dir), K)


def approx_hourly_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return bl.approx_hourly_baseline(fleet_readings(spark, data_dir), K).select(
        "device_name", "hour", "readings", "baseline_median", "baseline_mean", "baseline_std"
    )


def readings_with_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return bl.readings_with_baseline(fleet_readings(spark, data_dir), K).select(
        "uplink_id", "pos", "device_name", "timestamp", "volume_m3", "hour",
        "baseline_median", "baseline_mean", "baseline_std", "deviation", "deviation_percent",
    )


def baseline_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    return bl.baseline_deviations(fleet_readings(spark, data_dir), K).select(
        "uplink_id", "pos", "device_name", "timestamp", "volume_m3", "hour", "deviation", "deviation_percent"
    )


def deviation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return bl.deviation_summary(fleet_readings(spark, data_dir), K)


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return dl.daily_stats(decoded_readings(spark, data_dir), K)


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return dl.daily_totals(decoded_readings(spark, data_dir), K)


def high_consumption_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return dl.high_consumption_days(fleet_readings(spark, data_dir), K).select(
        "device_name", "date", "daily_total", "hour_count", "threshold"
    )


def reading_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return od.reading_deltas(fleet_readings(spark, data_dir), K, UPLINK_TIES).select(
        "uplink_id", "pos", "device_name", "timestamp", "volume_m3", "time_diff_hours", "volume_diff"
    )


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return od.rolling_stats(fleet_readings(spark, data_dir), K, UPLINK_TIES).select(
        "uplink_id", "pos", "device_name", "timestamp", "volume_m3",
        F.col("rolling_mean").alias("rolling_mean_6h"), F.col("rolling_std").alias("rolling_std_6h"),
    )


def rolling_spikes(spark: SparkSession, data_dir: str, window: int = od.ROLLING_WINDOW, sigmas: float = od.SPIKE_SIGMAS) -> DataFrame:
    return od.rolling_spikes(fleet_readings(spark, data_dir), K, UPLINK_TIES, window, sigmas).select(
        "uplink_id", "pos", "device_name", "timestamp", "volume_m3", "rolling_mean", "rolling_std"
    )


def flow_period_members(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["uplink_id", "pos", "device_name", "timestamp", "volume_m3"]
    return od.flow_period_members(fleet_readings(spark, data_dir), K, UPLINK_TIES, columns=columns)


def flow_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.flow_periods(fleet_readings(spark, data_dir), K, UPLINK_TIES)


def flow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.flow_totals(fleet_readings(spark, data_dir), K, UPLINK_TIES)


VERDICT_COLUMNS = [
    "readings", "zscore_outliers", "night_ratio", "night_leak_events",
    "flow_periods", "flow_volume", "risk_score", "is_leaking",
]


def fleet_leak_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak verdict of every meter over all its readings."""
    return rk.leak_verdict(fleet_readings(spark, data_dir), K, UPLINK_TIES).select("device_name", *VERDICT_COLUMNS)


def fleet_risk_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = rk.verdict_inputs(fleet_readings(spark, data_dir), K, UPLINK_TIES)
    return rk.risk_assessment(inputs, K).select("device_name", "report_score", "risk_level", "advice", "reasons")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ft.standardize_features(fleet_readings(spark, data_dir), K).select(
        "uplink_id", "pos", "device_name", "volume_z", "hour_z", "weekday_z"
    )


def isolation_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return fo.isolation_scores(fleet_readings(spark, data_dir), K).select(
        "uplink_id", "pos", "device_name", "anomaly_score", "is_anomaly"
    )


def new_week_anomalies(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Score the newest week's readings with models fitted on earlier ones and stored, so that a new leak can't pass for normal."""
    readings = fleet_readings(spark, data_dir)
    newest = read_uplinks(spark, data_dir).agg(F.max("message_date")).first()[0]
    start = F.lit(lookback_start(newest, days) if newest else None).cast("timestamp")
    models = _written(spark, fo.fit_models(readings.where(F.col("message_date") < start), K), "anomaly_models")
    return fo.score_with_models(readings.where(F.col("message_date") >= start), models, K).select(
        "uplink_id", "pos", "device_name", "timestamp", "volume_m3", "anomaly_score", "is_anomaly"
    )


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return fo.anomaly_summary(fo.isolation_scores(fleet_readings(spark, data_dir), K), K)


def dbscan_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return db.dbscan_labels(fleet_readings(spark, data_dir), K, UPLINK_TIES).select(
        "uplink_id", "pos", "device_name", "cluster_label", "is_core"
    )


def dbscan_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    return db.dbscan_noise(db.dbscan_labels(fleet_readings(spark, data_dir), K, UPLINK_TIES)).select(
        "uplink_id", "pos", "device_name", "timestamp", "volume_m3", "hour", "day_of_week"
    )


def dbscan_small_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = db.dbscan_labels(fleet_readings(spark, data_dir), K, UPLINK_TIES)
    return db.dbscan_small_clusters(labels, K).select(
        "uplink_id", "pos", "device_name", "timestamp", "volume_m3", "cluster_label", "cluster_size"
    )


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return db.cluster_summary(db.dbscan_labels(fleet_readings(spark, data_dir), K, UPLINK_TIES), K)


INDICATOR_COLUMNS = ["device_name", "timestamp", "volume_m3", "hour", "day_of_week", "date", "source", "z_score", "anomaly_score"]


def indicators_of(readings: DataFrame, keys=K, ties=UPLINK_TIES) -> DataFrame:
    """Leak indicator rows of ``readings`` with all three detectors."""
    return ind.leak_indicators(readings, fo.isolation_scores(readings, keys), keys, ties)


def leak_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators_of(fleet_readings(spark, data_dir)).select(
        "uplink_id", "pos", *INDICATOR_COLUMNS
    )


def flagged_share(spark: SparkSession, data_dir: str) -> DataFrame:
    r = fleet_readings(spark, data_dir)
    return ind.flagged_share(r, indicators_of(r), K)


def top_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.top_events(indicators_of(fleet_readings(spark, data_dir)), K, UPLINK_TIES).select(
        "device_name", F.col("rank").cast("int").alias("rank"), "timestamp", "volume_m3", "hour"
    )


def detector_details_of(readings: DataFrame, keys=K, ties=UPLINK_TIES) -> DataFrame:
    """Per series: each detector's count and status, null for a detector skipped on a short series."""
    verdict = rk.leak_verdict(readings, keys, ties)
    elig = rd.detector_eligibility(readings, keys)
    anomalies = join_on(
        elig.select(*keys, "forest_eligible"),
        fo.isolation_scores(readings, keys).groupBy(*keys).agg(F.count_if("is_anomaly").alias("anomalies_count")),
        keys, "left",
    )
    deviations = join_on(
        elig.select(*keys, "baseline_eligible"),
        bl.baseline_deviations(readings, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("deviations_count")),
        keys, "left",
    )
    spikes = od.rolling_spikes(readings, keys, ties).groupBy(*keys).agg(F.count(F.lit(1)).alias("spikes_count"))
    noise = join_on(
        elig.select(*keys, "dbscan_eligible"),
        db.dbscan_noise(db.dbscan_labels(readings, keys, ties)).groupBy(*keys).agg(F.count(F.lit(1)).alias("noise_points")),
        keys, "left",
    )
    return rk.detector_details(verdict, anomalies, deviations, spikes, noise, keys)


def detector_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return detector_details_of(fleet_readings(spark, data_dir))


def votes_of(readings: DataFrame, keys=K, ties=UPLINK_TIES) -> DataFrame:
    """Every reading with each detector's flag and ``votes``, the number of detectors that flag it.

    A flag is null where its detector skips the series for too few readings. Detectors name the
    readings they flag by ``uplink_id`` and ``pos``; these are gathered first and joined once.
    """
    flagged = {
        "statistical": st.zscore_outliers(readings, keys),
        "nighttime": nt.night_flow_readings(readings),
        "continuous_flow": od.flow_period_members(readings, keys, ties, columns=["uplink_id", "pos"]),
        "isolation_forest": fo.isolation_scores(readings, keys).where("is_anomaly"),
        "baseline": bl.baseline_deviations(readings, keys),
        "pattern": od.rolling_spikes(readings, keys, ties),
        "dbscan": db.dbscan_noise(db.dbscan_labels(readings, keys, ties)),
    }
    needs = {"isolation_forest": "forest_eligible", "dbscan": "dbscan_eligible", "baseline": "baseline_eligible"}
    named = [rows.select("uplink_id", "pos", F.lit(name).alias("detector")) for name, rows in flagged.items()]
    found = reduce(DataFrame.union, named).groupBy("uplink_id", "pos").agg(F.collect_set("detector").alias("detectors"))
    rows = join_on(readings, rd.detector_eligibility(readings, keys).drop("readings"), keys).join(found, ["uplink_id", "pos"], "left")
    hit = {name: F.coalesce(F.array_contains("detectors", name), F.lit(False)) for name in flagged}
    flags = [(F.when(F.col(needs[name]), flag) if name in needs else flag).alias(name) for name, flag in hit.items()]
    return rows.select("uplink_id", "pos", *keys, "timestamp", "volume_m3", *flags, F.coalesce(F.size("detectors"), F.lit(0)).alias("votes"))


def detector_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with the verdict of each of the seven detectors on it, to find events that several agree on."""
    return votes_of(fleet_readings(spark, data_dir))


def detector_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    r = fleet_readings(spark, data_dir)
    counts = {
        "zscore_outliers": st.zscore_outliers(r, K),
        "iqr_outliers": st.iqr_outliers(r, K),
        "night_leak_events": nt.night_flow_readings(r),
        "high_nights": nt.high_consumption_nights(r, K),
        "spikes": od.rolling_spikes(r.select(*K, "timestamp", *UPLINK_TIES, "volume_m3"), K, UPLINK_TIES),
        "high_days": dl.high_consumption_days(r, K),
    }
    out = series_list(r, K).select(*K)
    for name, frame in counts.items():
        out = join_on(out, frame.groupBy(*K).agg(F.count(F.lit(1)).alias(name)), K, "left")
    return out.select(*K, *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in counts])


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.hour_of_day_profile(fleet_readings(spark, data_dir), K).select(
        "device_name", "hour", "avg_volume", "readings", "p75", "above_p75"
    )


def volume_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.volume_histogram(fleet_readings(spark, data_dir), K)


def hourly_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.hourly_box_stats(fleet_readings(spark, data_dir), K)


def analyze(readings: DataFrame, keys=K, ties=UPLINK_TIES) -> dict[str, DataFrame]:
    """All detectors and reports over one readings table, as named lazy DataFrames.

    The readings are stored once and every result reads that copy. Fails when
    the readings are empty, since there is nothing to analyse.
    """
    if readings.isEmpty():
        raise ValueError("no readings decoded: nothing to analyse")
    r = stored(readings)
    forest_scores = fo.isolation_scores(r, keys)
    labels = db.dbscan_labels(r, keys, ties)
    inputs = rk.verdict_inputs(r, keys, ties)
    indicators = ind.leak_indicators(r, forest_scores, keys, ties)
    return {
        "readings": r,
        "consumption_stats": st.consumption_stats(r, keys),
        "zscore_outliers": st.zscore_outliers(r, keys),
        "iqr_fences": st.iqr_fences(r, keys),
        "iqr_outliers": st.iqr_outliers(r, keys),
        "night_day_ratio": nt.night_day_ratio(r, keys),
        "night_flow_readings": nt.night_flow_readings(r),
        "high_consumption_nights": nt.high_consumption_nights(r, keys),
        "flow_periods": fl.flow_periods(r, keys, ties),
        "isolation_forest_scores": forest_scores,
        "anomaly_summary": fo.anomaly_summary(forest_scores, keys),
        "baseline_deviations": bl.baseline_deviations(r, keys),
        "deviation_summary": bl.deviation_summary(r, keys),
        "rolling_spikes": od.rolling_spikes(r, keys, ties),
        "high_consumption_days": dl.high_consumption_days(r, keys),
        "dbscan_labels": labels,
        "cluster_summary": db.cluster_summary(labels, keys),
        "leak_indicators": indicators,
        "flagged_share": ind.flagged_share(r, indicators, keys),
        "top_events": ind.top_events(indicators, keys, ties),
        "overall_stats": st.overall_stats(r, keys),
        "verdict": rk.score_verdict(inputs, keys),
        "risk_assessment": rk.risk_assessment(inputs, keys),
        "detector_details": detector_details_of(r, keys, ties),
    }
