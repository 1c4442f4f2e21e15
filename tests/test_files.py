"""One dirty sales file, written in every accepted format, loads to the same lines."""

from __future__ import annotations

import json
import os
import tempfile
import zipfile
from xml.sax.saxutils import escape

import pytest

from salescope.plans.uploads import load_sales_folder_job
from salescope.sources import files

# made-up store export for the test, with bad rows of every kind
HEADER = [" Customer ID ", "StockCode", "InvoiceDate", "Quantity", "Price", "Cost", "Category"]
ROWS = [
    ["1", "P1", "2024-01-05 10:00:00", "2", "10,5", "6", "A"],
    ["1", "SVC-FLAT", "2024-01-06 00:00:00", "1", "100", "90", "A"],
    ["2", "P3", "2024-01-07 00:00:00", "3", "4", "5", ""],
    ["3", "P1", "2024-01-07 00:00:00", "-1", "10", "6", "A"],
    ["3", "P2", "not a date", "1", "10", "6", "B"],
    ["", "P2", "2024-01-08 00:00:00", "1", "10", "6", "B"],
    ["4", "P2", "2024-01-08 00:00:00", "1", "0", "6", "B"],
    ["4", "P2", "2024-01-08 00:00:00", "1", "8", "", "B"],
    ["4", "P3", "2024-01-08 00:00:00", "1", "1.234,50", "5", "B"],
]
EXPECTED = {(1, "P1", 21.0, 9.0), (1, "SVC-FLAT", 100.0, 25.0), (2, "P3", 12.0, -3.0)}


def _csv(sep: str) -> str:
    def cell(v):
        return f'"{v}"' if sep in v else v
    return "\n".join(sep.join(cell(v) for v in r) for r in [HEADER] + ROWS) + "\n"


def _records():
    return [dict(zip(HEADER, r)) for r in ROWS]


def _xlsx(path: str):
    rows = [HEADER] + ROWS
    cols = "ABCDEFG"
    sheet = "".join(f'<row r="{i}">' + "".join(
        f'<c r="{cols[j]}{i}" t="inlineStr"><is><t>{escape(v)}</t></is></c>' for j, v in enumerate(r) if v != "")
        + "</row>" for i, r in enumerate(rows, 1))
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{sheet}</sheetData></worksheet>")


@pytest.mark.parametrize("kind", ["semicolon.csv", "comma.csv", "lines.json", "array.json", "book.xlsx"])
def test_every_format_loads_the_same_lines(spark, kind):
    folder = tempfile.mkdtemp(prefix="uploads-", dir="/tmp")
    path = os.path.join(folder, kind)
    if kind == "semicolon.csv":
        open(path, "w").write(_csv(";"))
    elif kind == "comma.csv":
        open(path, "w").write(_csv(",").replace("10,5", "10.5"))
    elif kind == "lines.json":
        open(path, "w").write("\n".join(json.dumps(r) for r in _records()) + "\n")
    elif kind == "array.json":
        open(path, "w").write(json.dumps(_records()))
    else:
        _xlsx(path)
    loaded, rejected = files.load_sales_files(spark, files.list_files(spark, folder))
    got = {(r.customer_id, r.stock_code, r.revenue, r.net_profit) for r in loaded.collect()}
    if kind == "comma.csv":
        # with decimal points the 1.234,50 price stays unreadable and 10.5 reads as before
        assert got == EXPECTED
    else:
        assert got == EXPECTED
    assert loaded.count() + rejected.count() == len(ROWS)


def test_whole_files_are_listed_as_rejected(spark):
    folder = tempfile.mkdtemp(prefix="uploads-", dir="/tmp")
    for name, content in {"7.pdf": b"%PDF-1.4 made-up", "8.xlsx": b"no workbook", "9.csv": b"", "10": b"x", "11.json": b""}.items():
        open(os.path.join(folder, name), "wb").write(content)
    loaded, rejected = files.load_sales_files(spark, files.list_files(spark, folder))
    assert loaded.count() == 0
    got = {(r.file_id, r.row_no, r.reason) for r in rejected.collect()}
    assert {(7, None, "unsupported_format"), (8, None, "unreadable_file")} <= got and len(got) == 3


def test_large_file_is_read_in_splits(spark):
    folder = tempfile.mkdtemp(prefix="uploads-", dir="/tmp")
    text = "Customer ID,StockCode,Date,Quantity,Price\r\n" + "".join(f"{i},P{'x' * (i % 50)},2024-01-05,{i % 7},1\r\n" for i in range(1, 3001))
    for name in ("5.csv", "6 [ö]{a}.csv"):
        open(os.path.join(folder, name), "w", newline="").write("\ufeff" * (name == "5.csv") + text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        catalogue, records, _ = files.read_files(spark, files.list_files(spark, folder))
        assert catalogue.count() == 2 and records.rdd.getNumPartitions() > 4
        assert records.count() == 6000 and records.filter("split(line, ',')[0] != row_no").isEmpty()
        loaded, _ = files.load_sales_files(spark, files.list_files(spark, folder))
        assert loaded.count() == 2 * sum(i % 7 > 0 for i in range(1, 3001))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_second_run_loads_only_new_files(spark):
    folder, out = (tempfile.mkdtemp(prefix="uploads-", dir="/tmp") for _ in range(2))
    assert load_sales_folder_job(spark, folder, out).count() == 0
    open(os.path.join(folder, "1.csv"), "w").write(_csv(";"))
    assert load_sales_folder_job(spark, folder, out).count() == len(EXPECTED)
    assert load_sales_folder_job(spark, folder, out).count() == len(EXPECTED)
    # what a run wrote that broke off before it was listed does not count
    spark.read.parquet(f"{out}/sales").drop("run").write.parquet(f"{out}/sales/run=rbroken")
    open(os.path.join(folder, "2.csv"), "w").write(_csv(";"))
    got = load_sales_folder_job(spark, folder, out)
    assert sorted(r.file_id for r in got.collect()) == [1] * len(EXPECTED) + [2] * len(EXPECTED)


@pytest.mark.parametrize("text, expected", [
    ("[]", []), (" [ ]", []), ("[1, \"a,]b\"]", ["1", '"a,]b"']), ('[{"a": [1, {"b": 2}]},{"c": "\\\\"}]', ['{"a": [1, {"b": 2}]}', '{"c": "\\\\"}']),
    ('[\n {"a":\n "\\"}"},\n {"b": 1}\n]\n', ['{"a":\n "\\"}"}', '{"b": 1}']), ('[{"a": 1}, {"b": [2', ['{"a": 1}', '{"b": [2']),
    ("[1,,2]", ["1", "", "2"])])
def test_elements_of_json_arrays(text, expected):
    assert list(files.array_elements(iter(text.split("\n")))) == expected
