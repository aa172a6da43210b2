"""Reading the corpus, keeping intermediate tables on shared storage, running Python in tasks."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import tillcast
from tillcast.session import work_dir


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_package(spark: SparkSession) -> None:
    """Give the executors this package, once per application, as ``spark-submit --py-files`` would."""
    context = spark.sparkContext
    if not any(f.endswith("/tillcast.zip") for f in context.listFiles):
        home = os.path.dirname(os.path.dirname(os.path.abspath(tillcast.__file__)))
        archive = os.path.join(tempfile.mkdtemp(prefix="tillcast-"), "tillcast")
        context.addPyFile(shutil.make_archive(archive, "zip", home, "tillcast"))


def columns_ddl(df: DataFrame, names: list[str]) -> str:
    return ", ".join(f"`{n}` {df.schema[n].dataType.simpleString()}" for n in names)


def map_arrow(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str) -> DataFrame:
    """``df.mapInArrow`` whose function may use this package."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)
