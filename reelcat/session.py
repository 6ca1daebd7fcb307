"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that keep the shuffles of these jobs healthy at any scale: adaptive
# execution re-plans joins from runtime sizes, coalesces small partitions to
# the advisory size (rather than to the core count) and splits skewed ones
# (one film can hold a large share of all comments).  Arrow batches handed to
# the page parsers are capped by bytes as well as rows, since one batch holds
# whole HTML pages.  Checkpoint files (written by the distributed row
# numbering) are removed once nothing refers to them.  On a large cluster
# also set spark.sql.shuffle.partitions well above the total core count
# (adaptive execution merges what turns out small).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "reelcat", **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write snapshots and cut lineage there.  When the setting is absent on
    a local session a private temporary folder is used and registered as the
    checkpoint folder; on a cluster the setting is required, because a
    machine-local folder would not be visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running reelcat jobs")
        root = tempfile.mkdtemp(prefix="reelcat-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one snapshot of table ``name``.

    Snapshots are never overwritten in place: a reader of the previous
    snapshot is never disturbed, and a failed write leaves nothing behind
    that a reader would pick up.
    """
    return f"{work_root(spark)}/reelcat/{name}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Jobs that run Python in tasks (page parsing) call this; it zips the
    package and registers it with ``addPyFile``, which Spark distributes to
    every executor.  When the package is already importable everywhere (an
    installed wheel), setting ``reelcat.shipPackage=false`` skips it."""
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or spark.conf.get("reelcat.shipPackage", "true") == "false":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    fd, archive = tempfile.mkstemp(prefix="reelcat-code-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
