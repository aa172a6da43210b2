"""Raw spreadsheet export lines to typed order rows.

The export table holds one row per physical line of each file (bytes, file
name, line number). Lines are turned into order rows entirely with built-in
expressions, so files of any size are split across tasks like any rows:

* bytes that are valid UTF-8 are read as UTF-8, anything else as Latin-1
  (the two agree on plain ASCII, and Latin-1 text with accents is almost
  never valid UTF-8); a trailing carriage return is dropped;
* each file's first line is its header and empty lines are skipped;
* a line whose quotes do not close, or whose field count (commas outside
  quotes, plus one) differs from the header's, is rejected with a reason;
* fields are split with CSV quoting (``"`` quotes, doubled inside), the
  missing-value tokens become NULL, and values are cast to the order-line
  types (a value that does not cast becomes NULL).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.sources.tables import ORDER_LINES_SCHEMA

# Text that stands for a missing value in the exports.
MISSING_TOKENS: tuple[str, ...] = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
                                   "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

# Columns of an export file, in file order.
EXPORT_COLUMNS: tuple[str, ...] = tuple(f.name for f in ORDER_LINES_SCHEMA.fields
                                        if f.name not in ("row_id", "loaded_at"))

_QUOTED = r'"([^"]|"")*"'


def decode_line(line: Column) -> Column:
    as_utf8 = line.cast("string")
    text = F.when(F.is_valid_utf8(as_utf8), as_utf8).otherwise(F.decode(line, "ISO-8859-1"))
    return F.regexp_replace(text, "\r$", "")


def field_count(text: Column) -> Column:
    return F.size(F.split(F.regexp_replace(text, _QUOTED, ""), ",", -1))


def parse_export_lines(lines: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS,
                       missing: Sequence[str] = MISSING_TOKENS, literal: Sequence[str] = ("TERRITORY",),
                       types: T.StructType = ORDER_LINES_SCHEMA) -> DataFrame:
    """Parse export lines into typed rows.

    ``literal`` names columns whose text is never a missing token (only an
    empty field is missing there): in TERRITORY, ``NA`` is North America.
    Columns: line_id, file_name, line_no, parse_status (ok or rejected), reason
    (bad_quote or field_count), then the typed order columns (NULL when
    rejected).
    """
    text = decode_line(F.col("line"))
    body = (lines.select("line_id", "file_name", "line_no", text.alias("_text"))
            .filter((F.col("line_no") > 1) & (F.col("_text") != "")))
    unclosed = F.regexp_replace(F.col("_text"), _QUOTED, "").contains('"')
    reason = (F.when(unclosed, F.lit("bad_quote"))
              .when(field_count(F.col("_text")) != len(columns), F.lit("field_count")))
    schema = ", ".join(f"`_c{i}` STRING" for i in range(len(columns)))
    fields = F.from_csv(F.col("_text"), schema, {"quote": '"', "escape": '"', "mode": "PERMISSIVE",
                                                 "nullValue": "\u0000", "emptyValue": ""})
    split = body.select("line_id", "file_name", "line_no", reason.alias("reason"),
                        *[fields[f"_c{i}"].alias(name) for i, name in enumerate(columns)])
    typed = [F.when(F.col("reason").isNull(), c).alias(name)
             for c, name in zip(typed_columns(columns, missing, literal, types), columns)]
    return split.select("line_id", "file_name", "line_no",
                        F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("rejected"))
                        .alias("parse_status"),
                        "reason", *typed)


def typed_columns(columns: Sequence[str], missing: Sequence[str] = MISSING_TOKENS,
                  literal: Sequence[str] = ("TERRITORY",), types: T.StructType = ORDER_LINES_SCHEMA) -> list[Column]:
    """Text columns to typed columns: missing tokens to NULL, then a safe cast."""
    kinds = {f.name: f.dataType for f in types.fields}
    out = []
    for name in columns:
        raw_col = F.col(f"`{name}`")
        value = F.when(raw_col != "", raw_col) if name in literal else F.when(~raw_col.isin(*missing), raw_col)
        target = kinds.get(name, T.StringType())
        out.append((value if isinstance(target, T.StringType) else value.try_cast(target)).alias(name))
    return out


def read_sales_csv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1",
                   missing: Sequence[str] = MISSING_TOKENS, literal: Sequence[str] = ("TERRITORY",),
                   types: T.StructType = ORDER_LINES_SCHEMA, line_breaks: bool = False) -> DataFrame:
    """Read CSV files with a header into typed columns.

    ``line_breaks`` allows them inside quoted fields; each file is then read by
    one task.

    Every column is first read as text, and the missing-value tokens become
    NULL before any typing, so one ``NA`` cannot turn a numeric column into
    text. Columns named in ``types`` are cast to their type; any other column
    becomes bigint or double when all its remaining values read as such (one
    aggregation pass decides), else stays text. Malformed lines are kept with
    NULLs (permissive mode).
    """
    header = spark.read.option("header", True).option("encoding", encoding).option("multiLine", line_breaks).csv(path).columns
    schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
    raw = (spark.read.schema(schema).option("header", True).option("encoding", encoding)
           .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE")
           .option("multiLine", line_breaks).option("nullValue", "\u0000").option("emptyValue", "").csv(path))
    known = {f.name for f in types.fields}
    unknown = [c for c in header if c not in known and c not in literal]
    inferred = list(types.fields)
    if unknown:
        checks = []
        for c in unknown:
            v = F.when(~F.col(f"`{c}`").isin(*missing), F.col(f"`{c}`"))
            checks += [F.count_if(v.isNotNull() & v.try_cast("bigint").isNull()).alias(f"{c}\u0001long"),
                       F.count_if(v.isNotNull() & v.try_cast("double").isNull()).alias(f"{c}\u0001double"),
                       F.count(v).alias(f"{c}\u0001n")]
        row = raw.agg(*checks).first().asDict()
        for c in unknown:
            if row[f"{c}\u0001n"] and row[f"{c}\u0001long"] == 0:
                inferred.append(T.StructField(c, T.LongType()))
            elif row[f"{c}\u0001n"] and row[f"{c}\u0001double"] == 0:
                inferred.append(T.StructField(c, T.DoubleType()))
    return raw.select(*typed_columns(header, missing, literal, T.StructType(inferred)))
