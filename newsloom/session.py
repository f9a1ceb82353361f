"""Session helpers and the job workspace.

Jobs that persist something (token tables, fitted models, the scored
catalogue, ingest sinks) write it under a workspace folder.  The folder comes
from the session: ``spark.newsloom.store`` when set, else the SQL warehouse
folder, so on a cluster it lands on the shared file system the cluster is
configured with.  Each input folder gets its own namespace, so the stores of
two data sets never mix.  Tables and models have versions: a writer fills a new
folder, which becomes the current one when it is complete.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

STORE_CONF = "spark.newsloom.store"

# Bumped whenever a stored table or model changes shape or meaning, so stale
# artefacts from an older layout are never read back.
STORE_LAYOUT = "v4"


def build_session(app_name: str = "newsloom", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """A session with the settings every job here assumes (UTC, AQE, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def store_root(spark: SparkSession) -> str:
    """Root folder for everything the jobs persist."""
    root = spark.conf.get(STORE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/") + "/newsloom"


class Workspace:
    """Named tables and models stored for one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        norm = os.path.abspath(_strip_scheme(data_dir)) if "://" not in data_dir else data_dir
        tag = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(norm.rstrip("/")) or "data")
        digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
        self.root = f"{store_root(spark)}/{STORE_LAYOUT}/{tag}-{digest}"
        ensure_checkpoint_dir(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """Folders of the complete versions of ``name``, oldest first."""
        fs, folder = _file_system(self.spark, self.path(name))
        if not fs.exists(folder):
            return []
        names = sorted(status.getPath().getName() for status in fs.listStatus(folder))
        return [f"{self.path(name)}/{v}" for v in names
                if v.startswith("v") and path_exists(self.spark, f"{self.path(name)}/{v}/_SUCCESS")]

    def current(self, name: str) -> str | None:
        """Folder of the newest complete version of table or model ``name``."""
        return next(reversed(self.versions(name)), None)

    def next_version(self, name: str) -> str:
        """An unused folder for the next version; it counts once it holds a ``_SUCCESS`` file."""
        last = self.current(name)
        number = int(last.rsplit("/v", 1)[1].split("-")[0]) + 1 if last else 1
        return f"{self.path(name)}/v{number:08d}-{uuid.uuid4().hex[:8]}"

    def mark(self, folder: str, name: str = "_SUCCESS") -> None:
        """Put an empty file into ``folder``."""
        fs, path = _file_system(self.spark, f"{folder}/{name}")
        fs.create(path, True).close()

    def names(self, below: str = "") -> list[str]:
        """All tables, models and streams that have a complete version."""
        if below and self.exists(below):
            return [below]
        fs, folder = _file_system(self.spark, f"{self.root}/{below}" if below else self.root)
        if not fs.exists(folder):
            return []
        return [name for status in fs.listStatus(folder) if status.isDirectory()
                for name in self.names(f"{below}/{status.getPath().getName()}".lstrip("/"))]

    def stream_root(self, name: str, restart: bool = False) -> str:
        """Where stream ``name`` keeps its tables and checkpoint; a new folder if it is to start anew."""
        root = None if restart else self.current(name)
        if root is None:
            root = self.next_version(name)
            self.mark(root)
        return root

    def exists(self, name: str) -> bool:
        """True when some version of ``name`` was written to its end."""
        return self.current(name) is not None

    def extended(self, name: str, source: DataFrame, keys: list[str], build, state: str | None = None) -> DataFrame:
        """Table ``name``, after adding ``build(rows)`` for the ``source`` rows whose keys it lacks.

        ``state`` tells one state of the source from another (see ``table_state``).
        A table that was brought up to date with the same state is not compared again.
        """
        current = self.current(name)
        if current and state and path_exists(self.spark, f"{current}/_state-{state}"):
            return self.read(name)
        if current is None:
            self.write(build(source), name)
        else:
            missing = source.join(self.read(name).select(*keys), keys, "left_anti").checkpoint(eager=True)
            if not missing.isEmpty():
                self.write(build(spread_for_cpu(missing)), name, mode="append")
        if state:
            self.mark(self.current(name), f"_state-{state}")
        return self.read(name)

    def kept(self, name: str, build, state: str) -> DataFrame:
        """Table ``name`` as it was stored for ``state``, or else ``build()``, stored now."""
        current = self.current(name)
        if not (current and path_exists(self.spark, f"{current}/_state-{state}")):
            self.write(build(), name)
            self.mark(self.current(name), f"_state-{state}")
        return self.read(name)

    def write(self, df: DataFrame, name: str, mode: str = "overwrite",
              partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as a Parquet table and return the stored table.

        Overwriting fills a new version, which readers see once it is complete.
        Results that still read the version before keep it: no version is ever
        deleted here.  Appending adds to the current version.
        """
        current = self.current(name) if mode == "append" else None
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(current or self.next_version(name))
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.current(name))


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path for it."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def table_state(spark: SparkSession, *paths: str) -> str:
    """A digest that changes when files of the tables at ``paths`` are added, removed or replaced."""
    facts = []
    for path in paths:
        fs, hpath = _file_system(spark, path)
        total = fs.getContentSummary(hpath)
        facts.append((path, total.getLength(), total.getFileCount(), fs.getFileStatus(hpath).getModificationTime()))
    return hashlib.sha1(repr(facts).encode()).hexdigest()[:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system Spark writes to."""
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder named by ``spark.checkpoint.dir``.

    The cluster's setting is used as is, and a cluster must have one.  Only a
    local session without it takes a folder under the workspace root instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
    target = configured or f"{store_root(spark)}/checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def even_partitions(df: DataFrame) -> int:
    """As many partitions as ``df`` has, rounded up to fill every core to the end.

    10 equal tasks take 8 cores as long as 16 do.  Meant for scans and
    checkpointed frames: counting the partitions of a plan with shuffles
    would run those shuffles.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return cores * max(1, -(-df.rdd.getNumPartitions() // cores))


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """``df`` dealt evenly over every core before CPU-heavy per-row work.

    The number of partitions doesn't tell how rows are spread: a large file is
    cut into many splits, but a row group is read whole by one of them, so a
    million rows can sit in one task beside empty ones.  Rows are therefore always
    dealt round-robin, into ``even_partitions`` of them.
    """
    return df.repartition(even_partitions(df))
