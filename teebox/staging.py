"""Intermediate tables written once to the shared work folder and read back.

A staged table cuts lineage, survives lost executors, and gives the planner the
true size of a side, so that it broadcasts that side only when it is small.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from teebox.session import shared_folder


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder below ``spark.checkpoint.dir``; what is written there goes when the application ends."""
    path = f"{shared_folder(spark)}/staged/{name}-{uuid4().hex}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and return it read back."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
