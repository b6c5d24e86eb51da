"""Where jobs write intermediate tables and products.

Jobs never use a machine-local temporary folder: scratch output goes under
the shared folder the cluster names in spark.checkpoint.dir.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster it must be set (spark.checkpoint.dir); only a local-mode
    session, whose one machine is the whole cluster, gets a fresh folder of
    its own when none is set.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "set spark.checkpoint.dir (a folder all executors share) or pass an output path"
        )
    return base.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/seastate/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at path, in whatever store it names."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


GROUP_TYPES = {"device_id": "bigint", "version_group": "int", "seq": "bigint", "record": "bigint"}


def with_group_types(df):
    """Casts group columns read back from folder names to their types
    (partition discovery would infer int for a device id)."""
    return df.select(*[df[c].cast(GROUP_TYPES[c]).alias(c) if c in GROUP_TYPES else df[c] for c in df.columns])


def folder_writer(df, partition_by):
    """A writer of df into one folder per value of partition_by.

    The rows of a folder are brought together first, a large folder's in several
    tasks: otherwise every task adds a file to every folder, and the number of
    files grows with the square of the table.
    """
    return df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)


def write_and_read(df, path: str, partition_by=()):
    """Writes df as Parquet and returns the stored table with df's schema."""
    w = folder_writer(df, partition_by) if partition_by else df.write
    w.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
