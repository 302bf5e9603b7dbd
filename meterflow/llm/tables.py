"""Small helpers that the operators share: ids, checkpoints, grouped batches, components."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.session import checkpoint_root


def saved(frame: DataFrame) -> DataFrame:
    """The frame computed once and kept in the cluster's shared checkpoint folder."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def frugal(step: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """The step, giving memory that it no longer uses back to the machine when its input ends: worker processes live on."""

    def run(batches: Iterator) -> Iterator:
        yield from step(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    return run


def free_names(frame: DataFrame, *wanted: str) -> list[str]:
    """Names for helper columns that no column of the frame has, whatever the case of its letters."""
    taken = {c.lower() for c in frame.columns}
    tail = next(t for k in range(len(taken) + 1) if not {w + (t := f"__{k}") for w in wanted} & taken)
    return [w + tail for w in wanted]


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """One table for each run of rows with equal keys; the rows must arrive sorted by them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        change = None
        for key in keys:
            column = batch.column(key)
            differs = pc.not_equal(column.slice(1), column.slice(0, len(column) - 1))
            change = differs if change is None else pc.or_(change, differs)
        cuts = [0, *(i + 1 for i, x in enumerate(change.to_pylist()) if x), len(batch)]
        if held and any(held[-1].column(k)[-1] != batch.column(k)[0] for k in keys):
            yield pa.Table.from_batches(held)
            held = []
        for i in range(len(cuts) - 1):
            held.append(batch.slice(cuts[i], cuts[i + 1] - cuts[i]))
            if i < len(cuts) - 2:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def components(links: DataFrame) -> DataFrame:
    """Connected components of the pairs (a, b): one row (node, component) for each linked node.

    The component is the smallest node reachable. Labels spread over the links and then jump
    to their own label's label, so long chains take few rounds; all rounds are joins.
    """
    both = saved(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("component")))
    while True:
        spread = (
            both.join(labels, both.b == labels.node)
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("component"))
        )
        near = (
            spread.select("node", "component", F.lit(None).cast("long").alias("before"))
            .union(labels.select("node", "component", F.col("component").alias("before")))
            .groupBy("node")
            .agg(F.min("component").alias("component"), F.max("before").alias("before"))
        )
        target = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        new = saved(near.join(target, "component", "left").select(
            "node", F.coalesce(F.least("next", "component"), "component").alias("component"), "before"
        ))
        if new.where("component < before").isEmpty():
            return new.select("node", "component")
        labels = new.select("node", "component")
