"""Session-level helpers: the folder all executors share, and tables written there once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """Folder for intermediate tables on storage that the whole cluster shares.

    The session's ``spark.checkpoint.dir`` (or the checkpoint folder set on its
    context) if there is one, else a folder inside the SQL warehouse, which a
    cluster shares as well.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (folder or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_intermediate").rstrip("/")


def write_once(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` to a new folder in the shared folder and return the written copy.

    Used where several passes read one expensive result: it is computed once,
    later plans start at the files (so a lost executor costs no recomputation),
    and each pass reads only the columns it needs.
    """
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHARED: dict[tuple, DataFrame] = {}


def input_signature(spark: SparkSession, path: str) -> tuple:
    """(bytes, files, modification time) of a file or folder, read through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    return summary.getLength(), summary.getFileCount(), fs.getFileStatus(hpath).getModificationTime()


def shared_result(spark: SparkSession, name: str, source: str, build) -> DataFrame:
    """One written copy of ``build()`` per session, input version and name.

    Several reports derive from the same expensive table (the cleaned survey);
    the first one writes it and the others read that copy. A changed input
    (size, file count or modification time) builds anew.
    """
    key = (spark.sparkContext.applicationId, id(spark), name, source, input_signature(spark, source))
    if key not in _SHARED:
        _SHARED[key] = write_once(build(), name)
    return _SHARED[key]
