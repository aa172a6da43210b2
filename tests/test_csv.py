import os

import pandas as pd
import pytest

import brute_csv as bc
from tillcast.sources.csv_exports import EXPORT_COLUMNS, parse_export_lines


def _lines(spark, raw):
    rows = [(i + 1, "made_up.csv", i + 1, bytearray(b)) for i, b in enumerate(raw)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line binary")


def test_latin1_quotes_and_tokens(spark):
    # Made-up export: a header, quoted fields with commas and doubled quotes,
    # Latin-1 accents, missing-value tokens, a carriage return and broken lines.
    header = ",".join(EXPORT_COLUMNS).encode()
    def line(name, sales, territory, qty):
        vals = ["1", qty, "2.5", "1", sales, "2/4/2003 0:00", "Shipped", "1", "2", "2003", "Cars", "90", "P1",
                name, "1", "a", "", "c", "", "1", "X", territory, "L", "F", "Small"]
        return ",".join(vals).encode("latin-1")
    raw = [header,
           line('"Café Nord, Ltd"', "120.5", "NA", "3"),
           line('"The ""Blue"" Shop"', "NA", "EMEA", "4"),
           line("Müller AG", "80", "", "5") + b"\r",
           b"",
           line("Short", "1", "EMEA", "1").rsplit(b",", 1)[0],
           line('"Open quote', "1", "EMEA", "1")]
    got = {r.line_no: r for r in parse_export_lines(_lines(spark, raw)).collect()}
    assert sorted(got) == [2, 3, 4, 6, 7]
    assert got[2].CUSTOMERNAME == "Café Nord, Ltd" and got[2].SALES == 120.5 and got[2].TERRITORY == "NA"
    assert got[3].CUSTOMERNAME == 'The "Blue" Shop' and got[3].SALES is None
    assert got[4].CUSTOMERNAME == "Müller AG" and got[4].TERRITORY is None and got[4].DEALSIZE == "Small"
    assert got[4].QUANTITYORDERED == 5 and got[2].ADDRESSLINE2 is None
    assert (got[6].reason, got[7].reason) == ("field_count", "bad_quote")
    assert got[6].CUSTOMERNAME is None


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_exports_match_python_csv(spark, tiny_dir, odd_dir, folder):
    path = os.path.join(tiny_dir if folder == "tiny" else odd_dir, "csv_exports.parquet")
    got = {r.line_id: r for r in parse_export_lines(spark.read.parquet(path)).collect()}
    want = {r.line_id: bc.parse(r.line, len(EXPORT_COLUMNS)) for r in pd.read_parquet(path).itertuples()
            if r.line_no > 1 and bc.decode(r.line) != ""}
    assert got.keys() == want.keys()
    for k, (reason, fields) in want.items():
        assert got[k].reason == reason
        if fields:
            assert got[k].CUSTOMERNAME == (None if fields[13] in bc.MISSING else fields[13])
            assert got[k].TERRITORY == (fields[21] or None)


def test_read_sales_csv_file(spark, tmp_path):
    from tillcast.sources.csv_exports import read_sales_csv
    # Made-up file, written as Latin-1 bytes.
    text = ('ORDERDATE,CUSTOMERNAME,SALES,TERRITORY,QUANTITY\n'
            '2/4/2003 0:00,"Café Nord, Ltd",120.5,NA,3\n'
            '12/25/2003 0:00,"The ""Blue"" Shop",NA,EMEA,4\n'
            '7/4/2004 0:00,Müller AG,80,,5\n')
    path = tmp_path / "sales.csv"
    path.write_bytes(text.encode("latin-1"))
    df = read_sales_csv(spark, str(path))
    rows = df.collect()
    assert df.columns == ["ORDERDATE", "CUSTOMERNAME", "SALES", "TERRITORY", "QUANTITY"]
    assert dict(df.dtypes)["SALES"] == "double" and dict(df.dtypes)["QUANTITY"] == "bigint"
    assert [r.CUSTOMERNAME for r in rows] == ["Café Nord, Ltd", 'The "Blue" Shop', "Müller AG"]
    assert [r.SALES for r in rows] == [120.5, None, 80.0]
    assert [r.TERRITORY for r in rows] == ["NA", "EMEA", None]
