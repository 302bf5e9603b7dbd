"""Session settings and the shared folders jobs write to."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "meterflow.output.dir"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "meterflow",
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A session with the settings every job assumes: UTC clock, AQE with skew handling, no UI.

    ``checkpoint_dir`` names a folder that all executors share; it may be left out where the
    cluster's own configuration sets ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.master(master)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = (
        builder
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_shared_with: set[str] = set()


def share_package(spark: SparkSession) -> None:
    """Send this package to the executors, once for each application.

    Functions that run in Python workers import it there; clusters need no installed copy.
    """
    context = spark.sparkContext
    if context.applicationId not in _shared_with:
        package = Path(__file__).resolve().parent
        archive = f"{tempfile.mkdtemp(prefix='meterflow-package-')}/{package.name}_package"
        context.addPyFile(shutil.make_archive(archive, "zip", package.parent, package.name))
        _shared_with.add(context.applicationId)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs never invent a machine-local folder: if the setting is missing they fail,
    so a cluster must name a folder every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints and outputs")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared checkpoint folder and cut its lineage.

    The detectors read the readings several times (series statistics, joins
    back, run detection); reading a stored copy is far cheaper than scanning
    and decoding the uplinks again for each branch, and a lost executor only
    costs a re-read of the stored files.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def output_root(spark: SparkSession) -> str:
    """Folder for tables and reports: ``meterflow.output.dir`` or a subfolder of the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark) + "/meterflow-output"


def new_run_folder(spark: SparkSession, name: str, label: str | None = None) -> str:
    """A fresh folder name for one run of a job; nothing is ever overwritten or removed."""
    stamp = label or datetime.now(timezone.utc).strftime("%Y%m%d_%H%M%S")
    return f"{output_root(spark)}/{name}/{stamp}-{uuid.uuid4().hex[:8]}"
