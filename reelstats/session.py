"""Session helpers: the shared checkpoint folder and run folders in it.

Jobs that cut lineage, stage data or keep streaming progress write below
the folder named by ``spark.checkpoint.dir`` (or the context's checkpoint
directory). On a cluster that must be a shared file system; the library
only falls back to a private local folder when Spark runs in local mode
and nothing is configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on a shared file system")
        configured = tempfile.mkdtemp(prefix="reelstats-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path below the checkpoint folder for one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint folder and read it back.

    The returned DataFrame's lineage starts at the written files, so later
    plans stay short and a lost executor never forces a recomputation of
    ``df``. Unlike ``DataFrame.checkpoint`` this runs one job, not two.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class StagedTables:
    """Tables that one run stages below the checkpoint folder and removes again.

    ``write`` stages a DataFrame like ``reliable_checkpoint``; ``drop``
    removes the files behind a DataFrame that this object staged, once
    nothing reads them any more. Other folders are never touched.
    """

    def __init__(self, purpose: str):
        self._purpose = purpose
        self._paths: dict[int, tuple[DataFrame, str]] = {}

    def write(self, df: DataFrame) -> DataFrame:
        path = run_folder(df.sparkSession, self._purpose)
        df.write.parquet(path)
        staged = df.sparkSession.read.schema(df.schema).parquet(path)
        self._paths[id(staged)] = staged, path
        return staged

    def drop(self, staged: DataFrame) -> None:
        _, path = self._paths.pop(id(staged))
        remove_folder(staged.sparkSession, path)

    def drop_all(self) -> None:
        """Remove everything that is still staged."""
        for staged, _ in list(self._paths.values()):
            self.drop(staged)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job made itself in this run."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly in ``path`` (empty if it does not exist)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file at ``path`` (overwriting it)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def cluster_settings(
    input_bytes: int, cores: int, target_partition_bytes: int = 256 << 20, max_shuffle_partitions: int = 100_000
) -> dict[str, str]:
    """Spark settings sized for an input of ``input_bytes`` on ``cores`` cores.

    Scan splits and shuffle partitions aim at ``target_partition_bytes``
    each (so a task's data fits executor memory and spills rarely), with at
    least three tasks per core. Shuffles usually carry a fraction of the
    input (pruned columns, partial aggregates), so their partition count is
    capped at ``max_shuffle_partitions``; adaptive execution coalesces small
    shuffle partitions and splits skewed ones at run time. Pass the result to
    ``SparkSession.builder.config(map=...)`` when building a session; the
    library never changes a running session's settings.
    """
    partitions = min(max_shuffle_partitions, max(3 * cores, -(-input_bytes // target_partition_bytes)))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 << 20),
    }
