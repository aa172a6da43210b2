import os

from pyspark.sql import functions as F

from tillcast.operators import splits


def test_holdout_split_is_stable_and_complete(spark, small_dir):
    df = spark.read.parquet(os.path.join(small_dir, "order_lines.parquet"))
    a = splits.holdout_split(df).select("row_id", "is_test")
    b = splits.holdout_split(df.repartition(13).orderBy(F.rand(3))).select("row_id", "is_test")
    assert sorted(a.collect()) == sorted(b.collect())
    labelled = splits.labelled(df).count()
    assert a.count() == labelled == a.select("row_id").distinct().count()
    share = a.filter("is_test").count() / labelled
    assert abs(share - 0.2) < 0.01


def test_folds_are_balanced_and_independent_of_holdout(spark, small_dir):
    df = spark.read.parquet(os.path.join(small_dir, "order_lines.parquet"))
    both = splits.cv_folds(splits.holdout_split(df))
    train = both.filter(~F.col("is_test"))
    n = train.count()
    shares = {r.fold: r["count"] / n for r in train.groupBy("fold").count().collect()}
    assert sorted(shares) == [0, 1, 2, 3, 4]
    assert all(abs(s - 0.2) < 0.015 for s in shares.values())
    test_folds = {r.fold: r["count"] for r in both.filter("is_test").groupBy("fold").count().collect()}
    total = sum(test_folds.values())
    assert all(abs(c / total - 0.2) < 0.04 for c in test_folds.values())


def test_chronological_split_takes_the_latest_fifth(spark, odd_dir):
    from tillcast.operators.features import with_order_ts
    df = with_order_ts(spark.read.parquet(os.path.join(odd_dir, "order_lines.parquet")))
    out = splits.chronological_split(df, partitions=5)
    n = out.count()
    n_test = out.filter("is_test").count()
    assert n_test == -(-n * 2 // 10)
    latest_train = out.filter(~F.col("is_test")).agg(F.max("order_ts")).first()[0]
    earliest_test = out.filter("is_test").agg(F.min("order_ts")).first()[0]
    assert earliest_test >= latest_train
