"""Session settings and shared storage locations.

Outputs that jobs write (prediction CSVs, saved models, ingested tables,
streaming checkpoints) go under a folder that every executor can reach. The
library takes that folder from the session's ``spark.checkpoint.dir``. Only a
local session that lacks the setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "ridecount", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the toolkit relies on."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.legacy.javaCharsets", "true")
        .config("spark.sql.legacy.codingErrorAction", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    enable_legacy_charsets(spark)
    return spark


def enable_legacy_charsets(spark: SparkSession) -> None:
    """Allow ``decode`` with Windows code pages and replace undecodable bytes.

    Spark 4 only accepts a short list of charsets in ``decode`` unless the
    legacy switch is on, and raises on malformed input unless undecodable bytes
    may become U+FFFD. Both stay on: a lazy plan is resolved at its action.
    """
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    spark.conf.set("spark.sql.legacy.codingErrorAction", "true")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the session is local, a new local folder is
    made and registered; a cluster session without it is an error, since a
    machine-local folder is not visible to the executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="ridecount-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared root for one run."""
    return f"{shared_root(spark)}/ridecount-out/{name}-{uuid.uuid4().hex[:12]}"


def remove_output(spark: SparkSession, folder: str) -> None:
    """Remove intermediate tables that the same run wrote under its own ``new_output_dir`` and needs no more."""
    if f"{shared_root(spark)}/ridecount-out/" not in folder:
        raise ValueError(f"{folder} was not made by this library")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
