"""Readers for the order, request and holiday tables, with declared schemas.

Production reads never infer a schema: the declared one is checked against
the files, so a changed export fails loudly instead of shifting features.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER_LINES_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType(), False),
    T.StructField("ORDERNUMBER", T.LongType(), False),
    T.StructField("QUANTITYORDERED", T.IntegerType()),
    T.StructField("PRICEEACH", T.DoubleType()),
    T.StructField("ORDERLINENUMBER", T.IntegerType(), False),
    T.StructField("SALES", T.DoubleType()),
    T.StructField("ORDERDATE", T.StringType()),
    T.StructField("STATUS", T.StringType()),
    T.StructField("QTR_ID", T.IntegerType()),
    T.StructField("MONTH_ID", T.IntegerType()),
    T.StructField("YEAR_ID", T.IntegerType()),
    T.StructField("PRODUCTLINE", T.StringType()),
    T.StructField("MSRP", T.IntegerType()),
    T.StructField("PRODUCTCODE", T.StringType()),
    T.StructField("CUSTOMERNAME", T.StringType()),
    T.StructField("PHONE", T.StringType()),
    T.StructField("ADDRESSLINE1", T.StringType()),
    T.StructField("ADDRESSLINE2", T.StringType()),
    T.StructField("CITY", T.StringType()),
    T.StructField("STATE", T.StringType()),
    T.StructField("POSTALCODE", T.StringType()),
    T.StructField("COUNTRY", T.StringType()),
    T.StructField("TERRITORY", T.StringType()),
    T.StructField("CONTACTLASTNAME", T.StringType()),
    T.StructField("CONTACTFIRSTNAME", T.StringType()),
    T.StructField("DEALSIZE", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType(), False),
])

REQUEST_LOG_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("sent_at", T.TimestampNTZType(), False),
    T.StructField("channel", T.StringType()),
    T.StructField("payload", T.StringType()),
])

HOLIDAY_CALENDAR_SCHEMA = T.StructType([
    T.StructField("holiday_id", T.LongType(), False),
    T.StructField("holiday_date", T.DateType(), False),
    T.StructField("holiday_name", T.StringType()),
    T.StructField("market", T.StringType(), False),
])

CSV_EXPORTS_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("line", T.BinaryType(), False),
])

SCHEMAS = {
    "order_lines": ORDER_LINES_SCHEMA,
    "request_log": REQUEST_LOG_SCHEMA,
    "holiday_calendar": HOLIDAY_CALENDAR_SCHEMA,
    "csv_exports": CSV_EXPORTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """A streaming read of a table's parquet files in ``data_dir``.

    A table stored as a folder of part files is watched for new parts. Else the
    data folder is watched for files of the table (``name.parquet`` and
    ``name*.parquet`` files added later).
    """
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if _is_folder(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}*.parquet").load(data_dir)


def _is_folder(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(files.exists(place) and files.getFileStatus(place).isDirectory())


class SchemaChanged(ValueError):
    """A stored table lacks a declared column or has it with another type."""


def check_schema(stored: T.StructType, declared: T.StructType, name: str) -> None:
    have = {f.name: f.dataType.simpleString() for f in stored.fields}
    wrong = [f"{f.name} is {have.get(f.name, 'missing')}, not {f.dataType.simpleString()}" for f in declared.fields
             if have.get(f.name) != f.dataType.simpleString()]
    if wrong:
        raise SchemaChanged(f"{name}: {'; '.join(wrong)}")


def table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """Changes when a file of the table is added, removed or rewritten."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    found = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(place, True)
    files = []
    while found.hasNext():
        file = found.next()
        files.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(files)).encode()).hexdigest()[:16]


def read_table(spark: SparkSession, data_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read one parquet table: with ``declared`` its declared columns, else all that are stored.

    Raises SchemaChanged when a declared column is missing or has another type.
    Whether a column may hold nulls isn't checked.
    """
    table = spark.read.parquet(table_path(data_dir, name))
    if declared and name in SCHEMAS:
        check_schema(table.schema, SCHEMAS[name], name)
        return table.select(*[f"`{c}`" for c in SCHEMAS[name].names])
    return table


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_log")


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holiday_calendar")


def csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_exports")
