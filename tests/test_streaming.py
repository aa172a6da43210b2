import os
import shutil
import tempfile

import duckdb

from tillcast.sources.tables import stream_table
from tillcast.streaming.null_counts import read_counts, start_null_counts


def test_null_counts_stream_survives_restart(spark, tiny_dir):
    scratch = tempfile.mkdtemp(prefix="run-")
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    shutil.copy(os.path.join(tiny_dir, "order_lines.parquet"), os.path.join(src, "order_lines.parquet"))
    start_null_counts(stream_table(spark, src, "order_lines"), table, ckpt).awaitTermination()
    first = sorted(map(tuple, read_counts(spark, table).collect()))
    # A second file of the same lines arrives; the restarted query adds it once.
    shutil.copy(os.path.join(tiny_dir, "order_lines.parquet"), os.path.join(src, "order_lines_2.parquet"))
    start_null_counts(stream_table(spark, src, "order_lines"), table, ckpt).awaitTermination()
    start_null_counts(stream_table(spark, src, "order_lines"), table, ckpt).awaitTermination()
    second = {(r[0], r[1]): (r[2], r[3]) for r in read_counts(spark, table).collect()}
    assert {(r[0], r[1]): (2 * r[2], 2 * r[3]) for r in first} == second
    con = duckdb.connect()
    want = con.execute(
        f"SELECT CAST(loaded_at AS DATE), count(*), count(*) FILTER (WHERE SALES IS NULL OR isnan(SALES)) "
        f"FROM '{os.path.join(tiny_dir, 'order_lines.parquet')}' GROUP BY 1").fetchall()
    assert {(d, n, m) for d, n, m in want} == {(r[0], r[2], r[3]) for r in first if r[1] == "SALES"}
