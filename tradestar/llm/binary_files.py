"""Write rows of bytes as binary files with Spark's own writer, and read such files back.

Spark's text writer puts a string's bytes on storage as they are, so binary
formats get its commit protocol: any store Spark can write, no partial files
after a lost executor or a repeated task. A separator follows each row, and a
format has to make it part of itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestar.session import ensure_checkpoint_dir


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new path under the cluster's shared folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def write_rows(rows: DataFrame, path: str, separator: str) -> None:
    """Write the binary column ``value``, one file per partition, each row followed by the separator."""
    rows.select(F.col("value").cast("string")).write.option("lineSep", separator).text(path)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Whole files as (path, content); a file must fit in a task's memory."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`scratch_path` named in this run."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
