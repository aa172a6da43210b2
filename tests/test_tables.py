import os

import pytest
from pyspark.sql import functions as F

from tillcast.modeling import trees
from tillcast.operators.splits import chronological_split
from tillcast.plans import preparation, reporting
from tillcast.session import folder_name
from tillcast.sources.tables import SchemaChanged, order_lines, table_version
from tillcast.streaming import null_counts


@pytest.fixture
def lines(spark, tiny_dir):
    return order_lines(spark, tiny_dir)


def test_profile_reports_every_stored_column(spark, lines, tmp_path):
    lines.withColumn("extra", F.lit(None).cast("int")).write.parquet(f"{tmp_path}/order_lines.parquet")
    assert reporting.table_shape(spark, str(tmp_path)).first().n_columns == 28
    for report in (reporting.schema_report, reporting.null_counts, reporting.data_profile):
        assert "extra" in {r.column_name for r in report(spark, str(tmp_path)).collect()}
    assert "extra" not in order_lines(spark, str(tmp_path)).columns


def test_changed_schema_stops_reading(spark, lines, tmp_path):
    lines.drop("MSRP").withColumn("QTR_ID", F.col("QTR_ID").cast("string")).write.parquet(f"{tmp_path}/order_lines.parquet")
    with pytest.raises(SchemaChanged, match="QTR_ID is string, not int; MSRP is missing"):
        order_lines(spark, str(tmp_path))


def test_version_follows_the_files(spark, lines, tmp_path):
    path = f"{tmp_path}/order_lines.parquet"
    lines.write.parquet(path)
    first = table_version(spark, str(tmp_path), "order_lines")
    assert table_version(spark, str(tmp_path), "order_lines") == first
    lines.limit(10).write.mode("append").parquet(path)
    assert table_version(spark, str(tmp_path), "order_lines") != first


def test_null_count_stream_reads_part_files_and_keeps_folders_apart(spark, lines, tmp_path):
    totals = []
    for parent, rows in (("a", lines), ("b", lines.limit(100))):
        folder = f"{tmp_path}/{parent}/same"
        rows.repartition(3).write.parquet(f"{folder}/order_lines.parquet")
        counts = null_counts.null_counts_stream(spark, folder)
        totals.append(counts.where("column_name = 'row_id'").agg(F.sum("rows")).first()[0])
    assert totals == [lines.count(), 100]
    assert folder_name(f"{tmp_path}/a/same") != folder_name(f"{tmp_path}/b/same")


def test_parsed_exports_can_be_written(spark, small_dir, tmp_path):
    out = f"{tmp_path}/out"
    preparation.parse_csv_exports(spark, small_dir).write.parquet(out)
    assert {r.parse_status for r in spark.read.parquet(out).select("parse_status").distinct().collect()} == {"ok", "rejected"}


def test_date_split_sorts_only_what_it_needs(spark, tiny_dir):
    plan = preparation.chronological_split(spark, tiny_dir)
    assert set(plan.columns) == {"row_id", "order_ts", "is_test"}
    rows = plan.orderBy("order_ts", "row_id").collect()
    assert [r.is_test for r in rows] == sorted(r.is_test for r in rows)


def test_interrupted_search_reuses_finished_fits(spark, tmp_path, monkeypatch):
    rows = [(i, i % 2, float(i % 7), [float(i % 7)]) for i in range(60)]
    frame = spark.createDataFrame(rows, "row_id long, part int, label double, features array<float>")

    def search(rows):
        return trees.cross_validate(trees.bin_rows(rows, ["x"], None), [trees.Candidate(2, 2, 0.1)], 2,
                                    log=os.path.join(tmp_path, "log"))

    first = search(frame)
    with monkeypatch.context() as patch:
        patch.setattr(trees, "_fit", lambda *a, **k: pytest.fail("fitted again"))
        assert search(frame) == first
    assert search(frame.withColumn("label", F.col("label") * 2)) != first
