"""Versioned tables for exactly-once incremental jobs.

A streaming query's ``foreachBatch`` handler writes every table it changes as a new version
folder named by the micro-batch id. Spark replays an unfinished batch with the same id after
a restart, so a replay overwrites the same folders and nothing is lost or counted twice.
Readers take the newest version whose write finished (it has a ``_SUCCESS`` marker).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


class VersionedTable:
    """A Parquet table stored as ``<root>/v=<version>`` folders."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:012d}"

    def versions(self) -> list[int]:
        fs, root, jvm = _fs(self.spark, self.root)
        if not fs.exists(root):
            return []
        out = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(
                    st.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def latest_version(self, before: int | None = None) -> int | None:
        vs = [v for v in self.versions() if before is None or v < before]
        return vs[-1] if vs else None

    def read(self, version: int | None = None, before: int | None = None) -> DataFrame | None:
        v = self.latest_version(before) if version is None else version
        return None if v is None else self.spark.read.parquet(self.path(v))

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self.path(version))


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Data files directly under ``folder`` (hidden and marker files left out)."""
    fs, root, _ = _fs(spark, folder)
    if not fs.exists(root):
        return []
    return sorted(str(st.getPath()) for st in fs.listStatus(root)
                  if st.isFile() and not st.getPath().getName().startswith(("_", ".")))
