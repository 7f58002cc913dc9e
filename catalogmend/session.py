"""Spark session settings and the shared folder where jobs keep their outputs.

Jobs write every intermediate result they reuse (rename plan, work lists, catalog
snapshots) under the cluster's shared checkpoint folder, named by the session's
``spark.checkpoint.dir``. Written tables cut lineage, so a lost executor only
recomputes the stage that was running, and every output is read back from one copy.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans joins from measured
# shuffle sizes (so a broadcast only ever happens for a side whose size was measured),
# splits skewed join partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    # Streams keep every key they have emitted (no watermark, so nothing is dropped for
    # lateness); RocksDB holds that state on local disk instead of executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "catalogmend",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or get a session with the recommended settings.

    On a cluster leave ``master`` unset and let spark-submit choose it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of the cluster, as named by ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode, a fresh folder is made and set
    as the checkpoint folder; on a cluster an unset folder is an error, since a
    machine-local folder would not be seen by the other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="catalogmend-")
    sc.setCheckpointDir(local)
    # The checkpoint folder gets a random sub-folder; the run areas live beside it.
    return local


class RunArea:
    """A fresh folder for the outputs of one job run, under the shared folder.

    Each named output gets its own sub-folder; a name is handed out once, so an
    output is never written over an earlier one.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self._used: set[str] = set()

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> RunArea:
        return cls(f"{shared_dir(spark)}/catalogmend/{label}-{uuid.uuid4().hex[:12]}")

    def path(self, name: str) -> str:
        if name in self._used:
            raise ValueError(f"output {name!r} was already written in this run")
        self._used.add(name)
        return f"{self.root}/{name}"

    def child(self, name: str) -> RunArea:
        return RunArea(self.path(name))

    def local_path(self) -> str:
        """The root as a local file-system path, when it is one."""
        root = self.root
        if root.startswith("file:"):
            root = root[len("file:") :]
            while root.startswith("//"):
                root = root[1:]
        return os.path.abspath(root)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    On a cluster, ship the package with ``spark-submit --py-files`` or install it on
    the executors. In local mode, when the package's folder is not on the workers'
    ``PYTHONPATH``, it is zipped once per session under the shared folder and added
    with ``addPyFile``, so jobs also run from a plain interpreter.
    """
    sc = spark.sparkContext
    if getattr(sc, "_catalogmend_shipped", False) or not _is_local(spark):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    on_path = [os.path.abspath(p) for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    if parent not in on_path:
        folder = f"{RunArea.fresh(spark, 'code').local_path()}"
        os.makedirs(folder)
        archive = os.path.join(folder, "catalogmend.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for root, _dirs, names in os.walk(package_dir):
                for name in names:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(root, name)
                        zf.write(full, os.path.relpath(full, parent))
        sc.addPyFile(archive)
    sc._catalogmend_shipped = True


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return it read from there.

    Used for a small result that several branches of one plan read (such as the
    candidates, which both select the blobs to read and receive the headers), so
    the large scans behind it run once. It also cuts the lineage: a lost executor
    re-reads the written rows instead of recomputing them.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
