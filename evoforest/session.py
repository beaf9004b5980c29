"""Session helpers: table loading, shared folders for checkpoints and outputs.

Jobs never pick a machine-local folder when several machines work together. Checkpoints go to the folder the
session names in ``spark.checkpoint.dir``; written tables go to ``spark.evoforest.outputDir``
or, when that is unset, to a subfolder of the checkpoint folder. Only a local-mode session
without either setting gets a fresh folder under the system temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.evoforest.outputDir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set only when a local session lacks one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not conf:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; a job on several machines needs a shared checkpoint folder"
            )
        conf = tempfile.mkdtemp(prefix="evoforest-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def output_root(spark: SparkSession) -> str:
    """Shared root folder under which jobs write their tables."""
    conf = spark.conf.get(OUTPUT_DIR_CONF, None)
    if conf:
        return conf
    conf = os.path.join(checkpoint_dir(spark), "evoforest-output")
    spark.conf.set(OUTPUT_DIR_CONF, conf)
    return conf


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never used folder for one run of one job."""
    return os.path.join(output_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the session uses."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def write_mode(spark: SparkSession, path: str, overwrite: bool) -> str:
    """Refuse an existing target unless overwrite was asked for."""
    if not overwrite and path_exists(spark, path):
        raise FileExistsError(f"{path} already exists; pass overwrite=True to replace it")
    return "overwrite" if overwrite else "errorifexists"
