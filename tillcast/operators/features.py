"""The feature table: calendar, sales history and customer statistics per line.

What the features mean:

* calendar parts come from the parsed order time; the weekend and holiday
  flags are 0 (not missing) for an unreadable date;
* history features read each customer's lines sorted by order time (missing
  last), with ``row_id`` breaking ties; sizes count rows, not days;
* lags are 0 when there is no earlier line; the rolling standard deviation is
  missing for a customer's first line; growth is ``x / x[n lines back] - 1``
  on forward-filled sales and missing when the base is 0;
* customer statistics use all of the customer's lines;
* a line without a customer keeps its calendar features and zero lags, the
  other history and customer features stay missing.

These features include the current line's sales (the rolling values and the
growth), and customer statistics see all lines; they describe a line rather
than forecast it. ``leak_free_features`` builds the forecasting variant.

Every step is distributed even when one customer holds a large share of the
lines; see ``tillcast.operators.ordered``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.functions.dates import calendar_columns, parse_order_ts
from tillcast.functions.numeric import nan_to_null
from tillcast.operators.ordered import (HALO, POS, SEG, carried_last_value, global_positions,
                                        with_segments)
from tillcast.spec import SalesSpec

_VALUE = "_value"


def with_order_ts(df: DataFrame, spec: SalesSpec = SalesSpec()) -> DataFrame:
    """Add the parsed order time as ``order_ts``."""
    return df.withColumn(spec.order_ts, parse_order_ts(F.col(spec.date_text)))


def with_calendar(df: DataFrame, spec: SalesSpec = SalesSpec()) -> DataFrame:
    """Add the seven calendar features of ``order_ts``."""
    cols = calendar_columns(F.col(spec.order_ts), spec.holidays)
    return df.withColumns(cols)


def _narrow(df: DataFrame, spec: SalesSpec, with_time: bool = True) -> DataFrame:
    cols = [spec.row_id, spec.key, *([spec.order_ts] if with_time else [])]
    return (df.filter(F.col(spec.key).isNotNull())
            .select(*cols, nan_to_null(F.col(spec.value)).alias(_VALUE)))


def customer_stats(df: DataFrame, spec: SalesSpec = SalesSpec(), partitions: int | None = None) -> DataFrame:
    """Per customer: mean, exact median, max, min and sample std of sales.

    Mean, extremes and std are combined map-side, so a large customer costs
    nothing extra. The exact median is read off a global sort by (customer,
    sales): the customer's middle positions are looked up by position, so no
    task buffers a whole customer. Missing and NaN sales are skipped; lines
    without a customer are left out.
    """
    names = spec.customer_columns
    narrow = _narrow(df, spec, with_time=False)
    simple = narrow.groupBy(spec.key).agg(
        F.avg(_VALUE).alias(names[0]),
        F.max(_VALUE).alias(names[2]),
        F.min(_VALUE).alias(names[3]),
        F.stddev_samp(_VALUE).alias(names[4]),
    )
    valued = narrow.filter(F.col(_VALUE).isNotNull()).select(spec.key, _VALUE, spec.row_id)
    ordered = global_positions(valued, [spec.key, _VALUE, spec.row_id], partitions)
    spans = ordered.groupBy(spec.key).agg(F.min(POS).alias("_start"), F.count(F.lit(1)).alias("_n"))
    middle = spans.select(spec.key, F.explode(F.array_distinct(F.array(
        F.col("_start") + F.floor((F.col("_n") - 1) / 2),
        F.col("_start") + F.floor(F.col("_n") / 2)))).alias(POS))
    median = (ordered.select(POS, _VALUE).join(middle, POS)
              .groupBy(spec.key).agg(F.avg(_VALUE).alias(names[1])))
    return simple.join(median, spec.key, "left").select(spec.key, *names)


def history_features(df: DataFrame, spec: SalesSpec = SalesSpec(), stats: DataFrame | None = None,
                     partitions: int | None = None, exclude_current: bool = False) -> DataFrame:
    """The lines that have a customer, with lag, rolling and growth features.

    ``df`` needs row id, customer, ``order_ts`` and sales. All its columns travel
    with the lines, which saves joining them again. With ``stats``,
    its customer columns are attached too. With ``exclude_current`` the
    rolling frames and the growth end at the previous line, so no feature
    reads the line's own sales (the forecasting variant); lags read earlier
    lines in both variants.
    """
    keyed = df.filter(F.col(spec.key).isNotNull()).withColumn(_VALUE, nan_to_null(F.col(spec.value)))
    order = [F.col(spec.key), F.col(spec.order_ts).asc_nulls_last(), F.col(spec.row_id)]
    positioned = global_positions(keyed, order, partitions)
    shift = 1 if exclude_current else 0
    lookback = spec.lookback + shift
    segmented, size = with_segments(positioned, lookback, spec.segment_rows)

    carry = carried_last_value(positioned, spec.key, _VALUE, lookback, size)
    if stats is not None:
        carry = carry.join(stats, spec.key, "left")
    rows = segmented.join(carry, [spec.key, SEG], "left")

    w = Window.partitionBy(SEG, spec.key).orderBy(POS)
    upto = w.rowsBetween(Window.unboundedPreceding, -shift)
    value = F.col(_VALUE)
    if spec.fill_forward:
        filled = F.coalesce(F.last(_VALUE, ignorenulls=True).over(upto), F.col("_carry"))
    else:
        filled = F.lag(_VALUE, shift).over(w) if shift else value
    rows = rows.withColumn("_filled", filled)

    out = {}
    for n, name in zip(spec.lags, spec.lag_columns):
        # A lag reads an earlier line only, so it is the same in both variants.
        out[name] = F.coalesce(F.lag(value, n).over(w), F.lit(0.0))
    mean_name, std_name = spec.history_columns[len(spec.lags):len(spec.lags) + 2]
    out[mean_name] = F.avg(value).over(w.rowsBetween(-(spec.mean_window - 1) - shift, -shift))
    out[std_name] = F.stddev_samp(value).over(w.rowsBetween(-(spec.std_window - 1) - shift, -shift))
    for n in spec.growth_periods:
        base = F.lag("_filled", n).over(w)
        out[f"sales_{n}day_growth"] = F.try_divide(F.col("_filled"), base) - F.lit(1.0)
    keep = [*[f"`{c}`" for c in df.columns], *spec.history_columns]
    if stats is not None:
        keep += spec.customer_columns
    return rows.withColumns(out).filter(~F.col(HALO)).select(*keep)


def _with_features(dated: DataFrame, spec: SalesSpec, stats: DataFrame, partitions: int | None,
                   columns: Sequence[str] | None, exclude_current: bool = False) -> DataFrame:
    """Every line of ``dated`` with all features, and with those of its own columns that ``columns`` names (default: all).

    Numbers and times travel with the lines while they are put in order. Texts would
    make that costly, so they are joined afterwards, if any are wanted.
    """
    needed = {spec.row_id, spec.value, spec.order_ts}
    own = [f for f in dated.schema.fields if f.name not in spec.derived_columns]
    kept = [f for f in own if columns is None or f.name in columns or f.name in needed]
    fixed = (T.NumericType, T.BooleanType, T.DatetimeType)
    late = [f"`{f.name}`" for f in kept if not isinstance(f.dataType, fixed) and f.name != spec.key]
    lines = dated.select(spec.key, *[f"`{f.name}`" for f in kept if isinstance(f.dataType, fixed)])
    history = history_features(lines, spec, stats, partitions, exclude_current)
    table = history.unionByName(lines.filter(F.col(spec.key).isNull()), allowMissingColumns=True)
    if late:
        table = table.join(dated.select(spec.row_id, *late), spec.row_id, "left")
    lag_fill = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in spec.lag_columns}
    return with_calendar(table, spec).withColumns(lag_fill).select(
        *[f"`{f.name}`" for f in kept], *spec.derived_columns)


def feature_table(df: DataFrame, spec: SalesSpec = SalesSpec(), partitions: int | None = None,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Every input line with ``order_ts`` and the 19 derived features.

    Keeps every line, including those without a customer, sales or date. Of the
    input's columns, only the row id, the sales and those in ``columns`` are kept
    if it is given, which takes less time.
    """
    dated = with_order_ts(df, spec)
    return _with_features(dated, spec, customer_stats(df, spec, partitions), partitions, columns)


def leak_free_features(df: DataFrame, spec: SalesSpec = SalesSpec(), train_ids: DataFrame | None = None,
                       partitions: int | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """Forecasting variant of the feature table.

    History frames end at the previous line of the customer, and customer
    statistics come only from the lines listed in ``train_ids`` (a one-column
    frame of row ids; all lines when omitted). So no feature of a test line reads
    its own or later sales, and holdout errors measure forecasting skill. The
    statistics of a training line do include that line.
    """
    dated = with_order_ts(df, spec)
    stat_rows = df if train_ids is None else df.join(train_ids.select(spec.row_id), spec.row_id, "left_semi")
    stats = customer_stats(stat_rows, spec, partitions)
    return _with_features(dated, spec, stats, partitions, columns, exclude_current=True)


def previous_value(df: DataFrame, spec: SalesSpec = SalesSpec(), partitions: int | None = None) -> DataFrame:
    """Each line's customer's previous sales value (NULL for a first line).

    Lines are ordered as for the history features; the previous line is the
    one a position earlier, looked up with a join on the unique position.
    Columns: row_id, prev_value.
    """
    narrow = _narrow(df, spec)
    order = [F.col(spec.key), F.col(spec.order_ts).asc_nulls_last(), F.col(spec.row_id)]
    positioned = global_positions(narrow, order, partitions)
    before = positioned.select((F.col(POS) + 1).alias(POS), F.col(spec.key).alias("_prev_key"),
                               F.col(_VALUE).alias("_prev"))
    return (positioned.join(before, POS, "left")
            .select(spec.row_id, F.when(F.col("_prev_key") == F.col(spec.key), F.col("_prev")).alias("prev_value")))
