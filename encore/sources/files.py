"""Small file-system steps on Hadoop paths: listing, markers and commit-by-rename.

Writers in this package write into a fresh staging folder and then rename it
into place, which is atomic on HDFS and local file systems. Nothing here
deletes data.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system and path object for ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return fs.exists(p)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist), sorted."""
    fs, p = hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of everything in ``path`` (empty when it does not exist), sorted."""
    fs, p = hadoop_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = hadoop_path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst`` in one step; raises ``FileExistsError`` when ``dst`` exists."""
    fs, s = hadoop_path(spark, src)
    _, d = hadoop_path(spark, dst)
    fs.mkdirs(d.getParent())
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    hadoop = jvm.org.apache.hadoop.fs
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    how = getattr(hadoop, "Options$Rename")
    options = gateway.new_array(how, 1)
    options[0] = how.NONE
    try:
        context.rename(fs.makeQualified(s), fs.makeQualified(d), options)
    except Py4JJavaError as error:
        if fs.exists(d):
            raise FileExistsError(f"already exists: {dst}") from error
        raise


def touch(spark: SparkSession, path: str) -> None:
    fs, p = hadoop_path(spark, path)
    fs.create(p, True).close()


def write_once(df: DataFrame, final_path: str, staging_root: str, partition_by: str | None = None) -> bool:
    """Write ``df`` as parquet to ``final_path`` unless a committed copy is already there.

    The rows go to a fresh folder under ``staging_root`` first and are renamed
    into place, so ``final_path`` holds either nothing or the complete write.
    Returns True when this call committed the folder.
    """
    spark = df.sparkSession
    if exists(spark, final_path):
        return False
    staging = f"{staging_root.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging, partitionBy=partition_by)
    try:
        rename(spark, staging, final_path)
    except FileExistsError:
        return False
    return True
