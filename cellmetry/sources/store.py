"""Parquet datasets replaced atomically through commit markers.

Plain ``overwrite`` deletes a directory before writing it again, so a
failed write leaves nothing and readers can see partial output. A
:class:`DatasetStore` instead writes each new version of a dataset to its
own directory and only then adds a commit marker naming it. Readers resolve
the newest committed version, so a dataset is always either its complete
previous version or its complete new one, and a failure mid-write leaves
the previous version in place. Markers are tiny files written once and
never changed, which object stores and HDFS both create atomically. A marker
lists the directories that make up its version, so appending writes only the new
rows. One job at a time may write a dataset.

Old versions are left in place; pruning them is a retention decision for
the operator of the store.
"""

from __future__ import annotations

import uuid
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"
REPLACED, REPLACEMENTS = "replaced_runs", 8


class DatasetStore:
    """Versioned Parquet datasets under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """Committed versions of a dataset, oldest first."""
        p = self._Path(f"{self._dir(name)}/{COMMITS}")
        if not self._fs.exists(p):
            return []
        names = [s.getPath().getName() for s in self._fs.listStatus(p)]
        return sorted(n for n in names if not n.startswith("."))

    def current(self, name: str) -> str | None:
        v = self.versions(name)
        return f"{self._dir(name)}/{v[-1]}" if v else None

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def current_tag(self, name: str) -> str | None:
        """Tag of the newest committed version (see :meth:`write`)."""
        v = self.versions(name)
        parts = v[-1].split("-", 2) if v else []
        return parts[2] if len(parts) == 3 else None

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None, tag: str | None = None) -> str:
        """Write a complete new version, then commit it; returns its path.

        ``tag`` (letters and digits) is recorded in the version name, so a
        caller can tell which job produced the current version.
        """
        version = self.next_version(name, tag)
        path = f"{self._dir(name)}/{version}"
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.commit(name, version)
        return path

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add rows to a dataset (a new one, if need be) with a single commit; returns them read back.

        Stored files stay as they are, and a stop before the commit leaves the dataset as it was.
        """
        version, stored = self.next_version(name), self.parts(name)
        path = f"{self._dir(name)}/{version}"
        df.write.mode("errorifexists").parquet(path)
        self.commit(name, version, [*stored, version])
        return self.spark.read.parquet(path)

    def replace_runs(self, name: str, rows: DataFrame, runs: DataFrame | None = None, tag: str | None = None) -> None:
        """Put ``rows`` in place of all that is stored of ``runs``, or of everything if None, with a single commit.

        Rows are written as they lie, without a shuffle. Those stored before stay where
        they are: the new version also names a list of the runs (a frame with ``run_uuid``) that it
        replaces, and readers leave out their older rows. After ``REPLACEMENTS`` such
        versions, the next one holds all current rows anew.
        """
        version, stored = self.next_version(name, tag), [] if runs is None else self.parts(name)
        if sum(part.endswith(REPLACED) for part in stored) >= REPLACEMENTS:
            rows, stored = _without(self.read(name), runs).unionByName(rows), []
        path = f"{self._dir(name)}/{version}"
        # Neighbours in time are alike, so rows in order take much less room.
        order = [c for c in ("run_uuid", "ts", "robot_id", "field") if c in rows.columns]
        rows.sortWithinPartitions(*order).write.option("compression", "zstd").parquet(f"{path}/rows")
        if stored:
            runs.select("run_uuid").distinct().write.parquet(f"{path}/{REPLACED}")
            stored = [*stored, f"{version}/{REPLACED}"]
        self.commit(name, version, [*stored, f"{version}/rows"])

    def folders(self, path: str) -> list[str]:
        """Names of the directories in a directory of the store."""
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self._Path(f"{self.root}/{path}")) if s.isDirectory())

    def parts(self, name: str) -> list[str]:
        """Directories that make up the newest committed version, oldest first."""
        done = self.versions(name)
        if not done:
            return []
        marker = self._fs.open(self._Path(f"{self._dir(name)}/{COMMITS}/{done[-1]}"))
        try:
            return bytes(marker.readAllBytes()).decode().splitlines()
        finally:
            marker.close()

    def next_version(self, name: str, tag: str | None = None) -> str:
        """A name for the version to write next; it sorts after all committed ones."""
        done = self.versions(name)
        seq = int(done[-1].split("-")[0]) + 1 if done else 1
        return f"{seq:012d}-{uuid.uuid4().hex[:12]}" + (f"-{tag}" if tag else "")

    def create(self, name: str, schema) -> None:
        """Commit an empty version with ``schema`` unless the dataset exists."""
        if not self.exists(name):
            self.write(name, self.spark.createDataFrame([], schema))

    def commit(self, name: str, version: str, parts: list[str] | None = None) -> None:
        """Make a version current by writing its marker; it consists of ``parts``, or of its own directory."""
        d = self._Path(f"{self._dir(name)}/{COMMITS}")
        self._fs.mkdirs(d)
        tmp = self._Path(d, f".{version}.tmp")
        out = self._fs.create(tmp, True)
        out.write(bytearray("\n".join(parts or [version]).encode()))
        out.close()
        if not self._fs.rename(tmp, self._Path(d, version)):
            raise OSError(f"could not commit {name} version {version}")

    def read(self, name: str, columns: list[str] | None = None, schema=None) -> DataFrame:
        """The newest committed version, whole or projected."""
        parts = self.parts(name)
        if not parts:
            raise FileNotFoundError(f"dataset {name!r} has no committed version under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = None
        for replaced, some in groupby(parts, lambda part: part.endswith(REPLACED)):
            paths = [f"{self._dir(name)}/{part}" for part in some]
            if replaced:
                df = _without(df, self.spark.read.parquet(*paths))
            else:
                df = reader.parquet(*paths) if df is None else df.unionByName(reader.parquet(*paths))
        return df.select(*columns) if columns else df


def _without(df: DataFrame, runs: DataFrame) -> DataFrame:
    """The rows of all runs but the given ones."""
    return df.join(runs.select("run_uuid").distinct(), "run_uuid", "left_anti").select(*df.columns)


def shared_folder(spark: SparkSession) -> str:
    """The folder that driver and executors share: ``spark.checkpoint.dir`` or the context's checkpoint directory.

    A local session without one takes the SQL warehouse. On a cluster that may be
    a disk that only one machine sees, so there it is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh directory for a job's outputs in the shared folder."""
    return f"{shared_folder(spark)}/cellmetry/{purpose}-{uuid.uuid4().hex[:16]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable, shared directory."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_folder(spark)}/cellmetry-checkpoints")
    return spark.sparkContext.getCheckpointDir()


def is_inside(child: str, parent: str) -> bool:
    """True when path ``child`` lies in (or is) directory ``parent``."""
    def norm(p: str) -> str:
        p = p.rstrip("/")
        return p[len("file:"):] if p.startswith("file:") else p

    c, p = norm(child), norm(parent)
    return c == p or c.startswith(p + "/")
