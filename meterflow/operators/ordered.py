"""Operators that follow each series in time order: deltas, rolling windows, flow runs.

A plain ``Window.partitionBy(series).orderBy(time)`` puts a whole series in one task, and one
meter may hold a third of all rows, or even report them all for the same hour. These operators
are prefix scans over even parts instead:

1. the readings are sorted by series, time and ties over the whole cluster and dealt to tasks in
   even ranges, so a hot series covers many parts and a small one shares its part with others;
2. each part is windowed by itself;
3. one record per series and part says what the part hands on to the next: its last reading, its
   last few volumes, or how many flow runs began in it.

The result equals a sequential scan of each series; tests check that.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow import DEFAULT_KEYS, UPLINK_TIES
from meterflow.functions.series import keep_where
from meterflow.functions.thresholds import exceeds
from meterflow.session import stored

# Flow runs are found in Python workers; shipping this module's code with them means executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FLOW_THRESHOLD = 0.005
"""m3 per hour above which a reading counts as flowing (five litres)."""
FLOW_MAX_GAP_HOURS = 2
FLOW_MIN_READINGS = 3
ROLLING_WINDOW = 6
SPIKE_SIGMAS = 3.0
PART_ROWS = 1 << 16
"""Most readings of a series that are windowed together; a power of two."""


def _plain(readings: DataFrame, keys: Sequence[str]) -> bool:
    """Whether the series have a single key that is never null and can be compared as it is."""
    return len(keys) == 1 and not readings.schema[keys[0]].nullable


def _with_series(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The readings with their key columns as one value, which is equal to itself where a key is null."""
    return readings.withColumn("__series", F.col(keys[0]) if _plain(readings, keys) else F.struct(*keys))


def in_parts(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """The rows sorted over the whole cluster, with ``__place``: its upper bits number the part, the lower 33 the row in it.

    They are stored, as a range sort computed twice may cut its parts elsewhere.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ranged.withColumn("__place", F.monotonically_increasing_id()).select(*rows.columns, "__place"))


def part_of(place: Column) -> Column:
    """The part that holds a place of ``in_parts``."""
    return F.shiftright(place, 33)


def numbered_log(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """The rows in order, with their ``position`` 0, 1, 2, ... over the whole table.

    Only the parts' row counts meet in one task.
    """
    placed = in_parts(rows, order).withColumn("__part", part_of(F.col("__place")))
    sizes = placed.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = F.sum("__n").over(Window.orderBy("__part")) - F.col("__n")
    starts = sizes.select("__part", (before - F.shiftleft("__part", 33)).alias("__shift"))
    numbered = placed.join(F.broadcast(starts), "__part")
    return numbered.orderBy(*order).select((F.col("__place") + F.col("__shift")).alias("position"), *rows.columns)


def _series_parts(readings: DataFrame, keys: Sequence[str], ties: Sequence[str]) -> DataFrame:
    """The readings with ``__series``, the ``__part`` they lie in and their ``__place`` in the order of all readings.

    These parts are cut to at most ``PART_ROWS`` rows, so a task holds no more of a series at once,
    however long it is and however few tasks sort the readings.
    """
    placed = in_parts(_with_series(readings, keys), ["__series", "timestamp", *ties])
    return placed.withColumn("__part", F.shiftright("__place", PART_ROWS.bit_length() - 1))


# What parts hand on has a record for every series: too many to broadcast, whatever the size estimate says.
_PART = ["__series", "__part"]


def _in_part() -> Window:
    return Window.partitionBy(*_PART).orderBy("__place")


def _across_parts() -> Window:
    return Window.partitionBy("__series").orderBy("__part")


def _hours_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3.6e9)


def reading_deltas(
    readings: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, ties: Sequence[str] = UPLINK_TIES
) -> DataFrame:
    """Hours and volume change since the previous reading of the series (null for the first)."""
    parts = _series_parts(readings, keys, ties)
    reading = F.struct("timestamp", "volume_m3")
    last = parts.groupBy(*_PART).agg(F.max_by(reading, "__place").alias("__last"))
    handed = last.select(*_PART, F.lag("__last").over(_across_parts()).alias("__handed"))
    # only a part's first reading has none before it in the part
    before = F.coalesce("__before", "__handed")
    return parts.withColumn("__before", F.lag(reading).over(_in_part())).join(handed.hint("merge"), _PART).select(
        *readings.columns,
        _hours_between(F.col("timestamp"), before["timestamp"]).alias("time_diff_hours"),
        (F.col("volume_m3") - before["volume_m3"]).alias("volume_diff"),
    )


def _last_n(values: Column, n: Column | int) -> Column:
    """The last ``n`` elements of an array (all of it if shorter)."""
    n = F.lit(n) if isinstance(n, int) else n
    return F.slice(values, F.greatest(F.size(values) - n + 1, F.lit(1)), n)


def rolling_windows(
    readings: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    ties: Sequence[str] = UPLINK_TIES,
    window: int = ROLLING_WINDOW,
    include_current: bool = True,
) -> DataFrame:
    """Each reading with ``__frame``: the volumes of the last ``window`` readings.

    These end with the reading itself or, without ``include_current``, with the one before it.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    back = window - 1 if include_current else window
    parts = _series_parts(readings, keys, ties)
    w = _in_part()
    rows = parts.withColumn("__in", F.collect_list("volume_m3").over(w.rowsBetween(-back, 0 if include_current else -1)))
    place = F.struct("__place", "volume_m3")
    latest = parts.withColumn("__left", F.row_number().over(Window.partitionBy(*_PART).orderBy(F.desc("__place"))))
    tails = latest.where(F.col("__left") <= back).groupBy(*_PART).agg(
        F.transform(F.array_sort(F.collect_list(place)), lambda x: x["volume_m3"]).alias("__tail")
    )
    handed = tails.select(
        *_PART, _last_n(F.flatten(F.collect_list("__tail").over(_across_parts().rowsBetween(-max(back, 1), -1))), back).alias("__handed")
    )
    missing = F.lit(window) - F.size("__in")
    frame = F.when((missing > 0) & F.col("__handed").isNotNull(), F.concat(_last_n(F.col("__handed"), missing), F.col("__in")))
    joined = rows.join(handed.hint("merge"), _PART, "left").withColumn("__frame", F.coalesce(frame, F.col("__in")))
    return joined.select(*readings.columns, "__frame")


def _frame_mean(frame: Column) -> Column:
    return F.try_divide(F.aggregate(frame, F.lit(0.0), lambda acc, x: acc + x), F.size(frame))


def _frame_std(frame: Column, mean: Column) -> Column:
    squares = F.aggregate(frame, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    return F.when(F.size(frame) > 1, F.sqrt(squares / (F.size(frame) - 1)))


def rolling_stats(
    readings: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    ties: Sequence[str] = UPLINK_TIES,
    window: int = ROLLING_WINDOW,
    include_current: bool = True,
) -> DataFrame:
    """Mean and sample std of each reading and the ``window - 1`` before it or, without ``include_current``, of the ``window`` before it."""
    framed = rolling_windows(readings, keys, ties, window, include_current)
    mean = _frame_mean(F.col("__frame"))
    return (
        framed.withColumn("rolling_mean", mean)
        .withColumn("rolling_std", _frame_std(F.col("__frame"), F.col("rolling_mean")))
        .drop("__frame")
    )


def rolling_spikes(
    readings: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    ties: Sequence[str] = UPLINK_TIES,
    window: int = ROLLING_WINDOW,
    sigmas: float = SPIKE_SIGMAS,
    include_current: bool = True,
) -> DataFrame:
    """Readings above ``rolling mean + sigmas * rolling std``.

    With the current reading in its own window of six, no value can be more than about 2.04
    sample deviations above the mean, so the default never fires. A window of 12 can, and so
    can any window without ``include_current``.
    """
    stats = rolling_stats(readings, keys, ties, window, include_current)
    bound = F.col("rolling_mean") + F.lit(sigmas) * F.col("rolling_std")
    return keep_where(stats, F.col("rolling_std").isNotNull() & exceeds(F.col("volume_m3"), bound))


def _piece_totals(at: pa.Array, volume: np.ndarray, high: np.ndarray, starts: np.ndarray) -> pa.StructArray:
    """What is known of each piece that begins at ``starts``: its flowing readings, and its first and last reading of any kind."""
    places, ends = np.arange(high.size), np.append(starts[1:], high.size) - 1
    n = np.add.reduceat(high.astype(np.int64), starts)
    none = n == 0
    begin, end = np.minimum.reduceat(np.where(high, places, high.size), starts), np.maximum.reduceat(np.where(high, places, -1), starts)
    totals = {
        "__n": pa.array(n),
        "__sum": pa.array(np.bincount(np.repeat(np.arange(starts.size), ends - starts + 1), np.where(high, volume, 0.0)), mask=none),
        "__max": pa.array(np.maximum.reduceat(np.where(high, volume, -np.inf), starts), mask=none),
        "__start": at.take(pa.array(begin, mask=none)), "__end": at.take(pa.array(end, mask=none)),
    }
    for name, place in {"__first": starts, "__last": ends}.items():
        totals[name] = pa.StructArray.from_arrays([at.take(pa.array(place)), pa.array(high[place])], ["timestamp", "high"])
    return pa.StructArray.from_arrays(list(totals.values()), list(totals))


_READING = T.StructType().add("timestamp", "timestamp").add("high", "boolean")
_TOTALS = (
    T.StructType().add("__n", "long").add("__sum", "double").add("__max", "double").add("__start", "timestamp").add("__end", "timestamp")
    .add("__first", _READING).add("__last", _READING)
)


def _in_pieces(
    rows: DataFrame, order: Sequence[str], threshold: float, max_gap_hours: float, keep: Sequence[str], returned: str
) -> DataFrame:
    """The rows with the ``__piece`` of a flow run they lie in, found while they pass in order, right after their sort.

    Only the next row's predecessor is looked at, so the sorted rows need no second shuffle. Whether the
    first reading of a series in a part begins a run is known only from the part before; it never does here.
    A piece lies whole in one part, so its last row carries its ``__totals``; rows that are not ``returned``
    are stored only where they do.
    """
    most = PART_ROWS

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 33
        for whole in batches:
            for first in range(0, len(whole), most):
                batch = whole.slice(first, most)
                series = batch.column("__series")
                changes = np.zeros(len(batch), bool)
                changes[0] = True
                for key in series.flatten() if pa.types.is_struct(series.type) else [series]:
                    now, before = key.slice(1), key.slice(0, len(key) - 1)
                    either_null = pc.xor(now.is_null(), before.is_null())
                    changes[1:] |= pc.or_(pc.fill_null(pc.not_equal(now, before), False), either_null).to_numpy(zero_copy_only=False)
                volume = batch.column("volume_m3")
                high = pc.fill_null(pc.greater(volume, threshold), False).to_numpy(zero_copy_only=False)
                at = batch.column("timestamp").cast(pa.int64()).to_numpy(zero_copy_only=False)
                goes_on = np.zeros(len(batch), bool)
                goes_on[1:] = high[:-1] & (np.diff(at) / 3.6e9 <= max_gap_hours)
                begun = np.cumsum(high & ~goes_on & ~changes)
                piece = begun - np.maximum.accumulate(np.where(changes, begun, 0))
                starts = np.flatnonzero(changes | (np.diff(begun, prepend=0) > 0))
                last = np.zeros(len(batch), bool)
                last[np.append(starts[1:], len(batch)) - 1] = True
                totals = _piece_totals(batch.column("timestamp"), pc.fill_null(volume, 0.0).to_numpy(zero_copy_only=False), high, starts)
                carried = totals.take(pa.array(np.cumsum(last) - last, mask=~last))
                added = [pa.array(np.full(len(batch), part)), pa.array(high), pa.array(piece), carried]
                out = pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *added], [*keep, "__part", "__high", "__piece", "__totals"])
                yield out if returned == "all" else out.filter(pa.array(last | high if returned == "flowing" else last))
                part += 1

    added = T.StructType().add("__part", "long").add("__high", "boolean").add("__piece", "long").add("__totals", _TOTALS)
    needed = rows.select(*dict.fromkeys([*order, "volume_m3", *keep]))
    ranged = needed.repartitionByRange(*order).sortWithinPartitions(*order).select(*dict.fromkeys(["__series", "timestamp", "volume_m3", *keep]))
    return stored(ranged.mapInArrow(cut, T.StructType([rows.schema[c] for c in keep] + added.fields)))


def flow_pieces(
    readings: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    ties: Sequence[str] = UPLINK_TIES,
    threshold: float = FLOW_THRESHOLD,
    max_gap_hours: float = FLOW_MAX_GAP_HOURS,
    keep: Sequence[str] = ("__series", "timestamp", "volume_m3"),
    returned: str = "all",
    short_series: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Readings tagged with their piece of a flow run, and the pieces with the number of their run.

    A run begins at a high reading that doesn't continue the one before it, and reaches to the
    next run; the low readings in it count for nothing. Parts cut runs into pieces: a part's
    piece 0 belongs to a run that began in an earlier part. The readings have the columns in
    ``keep``; those ``returned`` are ``all``, at least the ``flowing`` ones, or ``none`` that can be relied on.
    With ``short_series`` each series fits a task, and the pieces come dealt by series.
    """

    def begins(now: Column, before: Column) -> Column:
        soon = _hours_between(now["timestamp"], before["timestamp"]) <= max_gap_hours
        return (now["high"] & ~F.coalesce(before["high"] & soon, F.lit(False))).cast("int")

    rows = _in_pieces(_with_series(readings, keys), ["__series", "timestamp", *ties], threshold, max_gap_hours, keep, returned)
    pieces = rows.where("__totals is not null").select(*_PART, "__piece", "__totals.*")
    if short_series:
        in_order = Window.partitionBy("__series").orderBy("__part", "__piece")
        begun = F.when(F.col("__piece") > 0, 1).otherwise(begins(F.col("__first"), F.lag("__last").over(in_order)))
        dealt = pieces.repartition("__series").withColumn("__begins", begun)
        return rows.drop("__totals"), dealt.withColumn("__run", F.sum("__begins").over(in_order)).drop("__begins")
    ends = pieces.groupBy(*_PART).agg(
        F.max("__piece").alias("__begun"), F.min_by("__first", "__piece").alias("__first"), F.max_by("__last", "__piece").alias("__last")
    )
    wt = _across_parts()
    opened = ends.withColumn("__opens", begins(F.col("__first"), F.lag("__last").over(wt)))
    runs_before = F.sum(F.col("__opens") + F.col("__begun")).over(wt.rowsBetween(Window.unboundedPreceding, 0)) - F.col("__begun")
    numbered = pieces.join(opened.select(*_PART, runs_before.alias("__runs")), _PART)
    return rows.drop("__totals"), numbered.withColumn("__run", F.col("__runs") + F.col("__piece")).drop("__runs")


def _long_runs(pieces: DataFrame, min_readings: int) -> DataFrame:
    """The runs that are periods, with their totals."""
    runs = pieces.groupBy("__series", "__run").agg(
        F.min("__start").alias("start_time"),
        F.max("__end").alias("end_time"),
        F.sum("__n").alias("duration_hours"),
        F.sum("__sum").alias("total_volume"),
        F.max("__max").alias("max_volume"),
    )
    return runs.where(F.col("duration_hours") >= min_readings)


def _numbered(periods: DataFrame) -> DataFrame:
    """Periods with ``period_id`` 1, 2, ... in time order per series; those that start together are counted as one record."""
    starts = periods.groupBy("__series", "start_time").agg(F.count(F.lit(1)).alias("__together"))
    order = Window.partitionBy("__series").orderBy("start_time")
    before = starts.select("__series", "start_time", (F.sum("__together").over(order) - F.col("__together")).alias("__before"))
    place = F.row_number().over(Window.partitionBy("__series", "start_time").orderBy("__run"))
    placed = periods.withColumn("__place", place).join(before, ["__series", "start_time"])
    return placed.withColumn("period_id", (F.col("__before") + F.col("__place")).cast("int")).drop("__before", "__place")


def flow_run_totals(
    readings: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    ties: Sequence[str] = UPLINK_TIES,
    threshold: float = FLOW_THRESHOLD,
    max_gap_hours: float = FLOW_MAX_GAP_HOURS,
    min_readings: int = FLOW_MIN_READINGS,
) -> DataFrame:
    """One row per period with its ``duration_hours`` (readings) and ``total_volume``, for totals that need no numbering."""
    _, pieces = flow_pieces(readings, keys, ties, threshold, max_gap_hours, keep=["__series"], returned="none")
    return _long_runs(pieces, min_readings).select(*_keys_of_series(readings, keys), "duration_hours", "total_volume")


def _keys_of_series(readings: DataFrame, keys: Sequence[str]) -> list[Column]:
    return [(F.col("__series") if _plain(readings, keys) else F.col("__series").getField(k)).alias(k) for k in keys]


def flow_period_summaries(
    readings: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    ties: Sequence[str] = UPLINK_TIES,
    threshold: float = FLOW_THRESHOLD,
    max_gap_hours: float = FLOW_MAX_GAP_HOURS,
    min_readings: int = FLOW_MIN_READINGS,
) -> DataFrame:
    """One row per period: ``period_id``, start, end, readings, volume and peak, from pieces alone."""
    _, pieces = flow_pieces(readings, keys, ties, threshold, max_gap_hours, keep=["__series"], returned="none")
    return _numbered(_long_runs(pieces, min_readings)).select(
        *_keys_of_series(readings, keys),
        "period_id",
        "start_time",
        "end_time",
        F.col("duration_hours").cast("bigint").alias("duration_hours"),
        "total_volume",
        (F.col("total_volume") / F.col("duration_hours")).alias("avg_volume_per_hour"),
        "max_volume",
    )


def flow_period_members(
    readings: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    ties: Sequence[str] = UPLINK_TIES,
    threshold: float = FLOW_THRESHOLD,
    max_gap_hours: float = FLOW_MAX_GAP_HOURS,
    min_readings: int = FLOW_MIN_READINGS,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Readings in periods of continuous flow, with ``period_id`` 1, 2, ... per series.

    A run is a maximal sequence of readings above ``threshold`` each at most
    ``max_gap_hours`` after the previous; a low reading or a longer gap ends it.
    Runs of at least ``min_readings`` readings are periods, an open one included.
    Member rows are found by joining back on their piece. They have the ``columns`` named, or all;
    only these are sorted and stored.
    """
    columns = list(columns or readings.columns)
    keep = ["__series", *(c for c in columns if c not in keys)]
    rows, pieces = flow_pieces(readings, keys, ties, threshold, max_gap_hours, keep, returned="flowing")
    periods = _numbered(_long_runs(pieces, min_readings)).select("__series", "__run", "period_id")
    placed = pieces.join(periods, ["__series", "__run"]).select(*_PART, "__piece", "period_id")
    named = dict(zip(keys, _keys_of_series(readings, keys)))
    return rows.where("__high").join(placed, [*_PART, "__piece"]).select(*(named.get(c, F.col(c)) for c in columns), "period_id")
