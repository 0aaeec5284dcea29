"""Named result tables under a shared folder.

Results live under the folder the session names in ``spark.checkpoint.dir``,
a location every executor can reach.  ``save_result`` and
``load_result`` replace pickled Python objects: bounds, splits and scores are
stored as Parquet tables by name.  ``upsert_latest`` merges a batch into a
date-partitioned table so that the latest version of each key wins, replacing
only the partitions the batch touches.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The shared folder for result tables, intermediate tables and stream checkpoints.

    On a cluster the session must name one, because executors don't see each
    other's disks.  A session in one process may go without: it then gets a
    temporary folder of its own.
    """
    sc = spark.sparkContext
    root = (
        spark.conf.get("panelspark.result.dir", None)
        or spark.conf.get("spark.checkpoint.dir", None)
        or sc.getConf().get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    )
    if not root:
        if not re.fullmatch(r"local(\[[^\[\]]*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="panelspark-")
        spark.conf.set("panelspark.result.dir", root)
    return root.rstrip("/") + "/panelspark"


def written(df: DataFrame) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    Later jobs start from the files, so a lost executor costs no recomputation
    and nothing is computed twice.  Each call makes a new table under
    ``intermediate/``; like checkpoints, these can be deleted once the results
    that read them have been stored.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/intermediate/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialised(df: DataFrame) -> DataFrame:
    """Persist a small result and compute it now, so its inputs can be released."""
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    cached.count()
    return cached


def job_root(spark: SparkSession, source_dir: str, job: str) -> str:
    """Result folder of one job run over one source folder.

    The source folder's path is hashed into the name, so jobs over different
    inputs never share tables or stream checkpoints.
    """
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/{job}/{tag}"


def fresh_root(spark: SparkSession, source_dir: str, job: str) -> str:
    """A new result folder for a job run that must start from nothing."""
    return f"{job_root(spark, source_dir, job)}/run-{uuid.uuid4().hex[:12]}"


def save_result(
    df: DataFrame, name: str, root: str, partition_by: list[str] | None = None, cluster_by: list[str] | None = None
) -> str:
    """Store ``df`` as the table ``name`` under ``root``, replacing an earlier one.

    A partitioned table is first range-partitioned on the partition columns
    (then ``cluster_by``), so each task writes one or a few partition folders
    and a partition holding many rows is still split across tasks.
    """
    path = f"{root.rstrip('/')}/{name}"
    if partition_by:
        df = df.repartitionByRange(*partition_by, *(cluster_by or []))
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def load_result(spark: SparkSession, name: str, root: str, schema=None) -> DataFrame:
    """Read a table stored by ``save_result``; with ``schema``, columns come in its order."""
    return read_at(spark, f"{root.rstrip('/')}/{name}", schema)


def read_at(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read the table stored at ``path``; with ``schema``, columns come in its order."""
    if schema is None:
        return spark.read.parquet(path)
    df = spark.read.schema(schema).parquet(path)
    return df.select(*schema.fieldNames())


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def _delete_own(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep, per key, the row that is greatest by ``order`` and then by every other column.

    ``max`` over a struct is an ordinary aggregate, so Spark combines rows map-side
    before the shuffle: a key holding a large share of all rows is reduced in every
    task first, and no group is ever gathered whole.  If the keys are all columns,
    that leaves the distinct rows.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    if not order + rest:
        return df.distinct()
    packed = F.struct(*[F.col(f"`{c}`") for c in order + rest]).alias("_v")
    out = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(F.max(packed).alias("_v"))
    return out.select(*keys, *[F.col("_v")[c].alias(c) for c in order + rest]).select(*df.columns)


def upsert_latest(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    keys: list[str],
    order: list[str],
    partition_col: str,
    schema,
    token: str,
) -> None:
    """Merge ``batch`` into the table at ``path``; per key the greatest ``order`` wins.

    Only partitions of ``partition_col`` that the batch touches are rewritten.
    The merged partitions are first written to a staging folder of this call,
    named after ``token``, and then replace those of the table.  A call that
    stops in between leaves its staging folder; the next call, with whatever
    batch, first completes that replacement and then merges its own rows.
    Replaying a batch changes nothing, because the merge keeps the latest row
    per key.
    """
    pending = f"{path.rstrip('/')}_staging"
    for staging in _unapplied(spark, pending):
        _replace_partitions(spark, staging, path, keys, partition_col, schema)
        mark(spark, f"{staging}/{_APPLIED}")
    rows = batch.select(*schema.fieldNames())
    if not path_exists(spark, path):
        # A first batch goes straight to the table: replaying it after a stop merges
        # into whatever part was written, which holds only rows of this batch.
        merged = latest_per_key(rows, keys, order)
        merged.repartitionByRange(partition_col, *keys).write.mode("overwrite").partitionBy(partition_col).parquet(path)
        return
    touched = rows.select(partition_col).distinct()
    current = read_at(spark, path, schema).join(touched, partition_col, "left_semi")
    merged = latest_per_key(current.unionByName(rows), keys, order)
    staging = f"{pending}/{token}-{uuid.uuid4().hex[:12]}"
    merged.repartitionByRange(partition_col, *keys).write.partitionBy(partition_col).parquet(staging)
    _replace_partitions(spark, staging, path, keys, partition_col, schema)
    mark(spark, f"{staging}/{_APPLIED}")
    _delete_own(spark, staging)


_APPLIED = "_APPLIED"  # marks a staging folder whose partitions are in the table


def _unapplied(spark: SparkSession, pending: str) -> list[str]:
    """Complete staging folders that haven't replaced their partitions yet."""
    if not path_exists(spark, pending):
        return []
    fs, folder = _fs(spark, pending)
    found = [str(status.getPath()) for status in fs.listStatus(folder)]
    return sorted(f for f in found if path_exists(spark, f"{f}/_SUCCESS") and not path_exists(spark, f"{f}/{_APPLIED}"))


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file that says a step is complete."""
    fs, jpath = _fs(spark, path)
    fs.create(jpath, True).close()


def _replace_partitions(spark: SparkSession, staging: str, path: str, keys: list[str], partition_col: str, schema) -> None:
    (
        read_at(spark, staging, schema)
        .repartitionByRange(partition_col, *keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
