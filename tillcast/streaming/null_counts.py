"""Missing-value counts per load day and column, kept current as lines stream in.

The stream is aggregated per calendar day of ``loaded_at`` (one summary row
per day with a missing count for every column, combined map-side), and each
micro-batch writes the days it changed into a table partitioned by day,
replacing only those days. The query's checkpoint holds the file progress and
the per-day totals, so after a restart a replayed batch rewrites the same days
with the same totals: no line is counted twice or lost. Lateness is measured
by load time, so a line loaded long after its order date still counts on its
load day, and no watermark drops anything.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.functions.numeric import is_missing
from tillcast.session import folder_name, work_dir
from tillcast.sources.tables import stream_table


def day_summary(stream: DataFrame, schema: T.StructType, load_time: str = "loaded_at") -> DataFrame:
    aggs = [F.count_if(is_missing(F.col(f"`{f.name}`"), f.dataType)).alias(f"_m{i}")
            for i, f in enumerate(schema.fields)]
    return (stream.groupBy(F.to_date(F.col(load_time)).alias("load_date"))
            .agg(F.count(F.lit(1)).alias("rows"), *aggs))


def unpivot_days(days: DataFrame, schema: T.StructType) -> DataFrame:
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m{i}").cast("long").alias("null_count"))
               for i, f in enumerate(schema.fields)]
    return days.select("load_date", "rows", F.inline(F.array(*entries))).select(
        "load_date", "column_name", "rows", "null_count")


def start_null_counts(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Start counting the streamed lines into the day table at ``table``."""
    schema = stream.schema
    summary = day_summary(stream, schema)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        (unpivot_days(batch, schema).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("load_date").parquet(table))

    writer = (summary.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_counts(spark: SparkSession, table: str) -> DataFrame:
    schema = "column_name string, rows bigint, null_count bigint, load_date date"
    return spark.read.schema(schema).parquet(table).select("load_date", "column_name", "rows", "null_count")


def null_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream over the order lines until caught up; return the day table."""
    base = os.path.join(work_dir(spark), "streams", "null_counts", folder_name(data_dir))
    table = os.path.join(base, "table")
    query = start_null_counts(stream_table(spark, data_dir, "order_lines"), table, os.path.join(base, "checkpoint"))
    query.awaitTermination()
    return read_counts(spark, table)
