"""Spreadsheet workbooks (.xlsx) as all-text sales lines.

Spark has no Excel source. Workbooks are read as whole binary files, one file
per row, and each is parsed inside the task with the standard library (an
.xlsx file is a zip of XML parts): the first sheet, its first row as the
header, every later row as text values. A sheet has at most 1,048,576 rows, so a
workbook fits in a task. A cell that makes no sense is given as it is written, or
left empty; a file that is no workbook is listed with the error.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import zlib
from collections.abc import Iterator
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.joins import broadcast_if_small
from salescope.functions.session import scratch_path

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"([A-Z]+)(\d+)")

_M = f"{{{_NS['m']}}}"
_UNREADABLE = (zipfile.BadZipFile, zlib.error, ET.ParseError, EOFError, LookupError, ValueError, NotImplementedError, RuntimeError)


def _column_index(letters: str) -> int:
    idx = 0
    for ch in letters:
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = book.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    raise ValueError("first sheet not found")


# Number formats that show a date or time and are known by number alone.
_DATE_FORMATS = {*range(14, 23), *range(45, 48)}
_LITERAL = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]')


def _date_styles(z: zipfile.ZipFile) -> set[str]:
    """Numbers of the cell styles that show a number as a date or time."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    styles = ET.fromstring(z.read("xl/styles.xml"))
    dates = {str(n) for n in _DATE_FORMATS}
    for own in styles.findall("m:numFmts/m:numFmt", _NS):
        if re.search("[ymdhs]", _LITERAL.sub("", own.get("formatCode", "")).lower()):
            dates.add(own.get("numFmtId"))
    return {str(i) for i, style in enumerate(styles.findall("m:cellXfs/m:xf", _NS)) if style.get("numFmtId") in dates}


def _date_text(number: str, since_1904: bool) -> str:
    """A day count as ISO text, without a time at midnight; a number that is no date stays as written."""
    start = dt.datetime(1904, 1, 1) if since_1904 else dt.datetime(1899, 12, 30)
    try:
        moment = start + dt.timedelta(seconds=round(float(number) * 86400))
    except (ValueError, OverflowError):
        return number
    return moment.isoformat(sep=" ")[:10 if moment.time() == dt.time() else 19]


def _cell_text(cell, shared: list[str], dates: set[str], since_1904: bool) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{_M}t"))
    value = cell.findtext(f"{_M}v")
    if kind == "s":
        known = value is not None and value.strip().isdecimal() and int(value) < len(shared)
        return shared[int(value)] if known else None
    if kind == "b":
        return "true" if value == "1" else "false"
    if kind in (None, "n") and value and cell.get("s") in dates:
        return _date_text(value, since_1904)
    return value


def _elements(part, tag: str) -> Iterator[ET.Element]:
    """Every complete element of a part, dropped again once it has been used."""
    for _, element in ET.iterparse(part):
        if element.tag == f"{_M}{tag}":
            yield element
            element.clear()


def workbook_rows(content: bytes) -> list[list[str | None]]:
    """Rows of the first sheet as lists of cell texts (missing cells are None)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            with z.open("xl/sharedStrings.xml") as part:
                shared = ["".join(t.text or "" for t in si.iter(f"{_M}t")) for si in _elements(part, "si")]
        dates = _date_styles(z)
        settings = ET.fromstring(z.read("xl/workbook.xml")).find("m:workbookPr", _NS)
        since_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        rows = []
        with z.open(_first_sheet_path(z)) as part:
            for row in _elements(part, "row"):
                cells: dict[int, str | None] = {}
                for c in row.findall(f"{_M}c"):
                    m = _REF.match(c.get("r", ""))
                    cells[_column_index(m.group(1)) if m else len(cells)] = _cell_text(c, shared, dates, since_1904)
                rows.append([cells.get(i) for i in range(max(cells) + 1 if cells else 0)])
    return rows


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                rows = workbook_rows(bytes(content))
            except _UNREADABLE as error:
                yield pd.DataFrame({"path": [path], "row_no": [None], "cells": [None], "error": [f"{type(error).__name__}: {error}"]})
                continue
            width = len(rows[0]) if rows else 0
            for start in range(0, len(rows), 10_000):
                part = [r[:width] + [None] * (width - len(r)) for r in rows[start:start + 10_000]]
                yield pd.DataFrame({"path": path, "row_no": range(start, start + len(part)), "cells": part, "error": None})


def sheet_rows(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Rows of workbooks: ``path``, ``row_no`` (0 is the header), ``cells`` as wide as the header, and ``error``.

    A file that can't be read has one row with an ``error`` and a null ``row_no``.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.[xX][lL][sS][xX]")
             .option("recursiveFileLookup", "true").load(paths).select("path", "content"))
    return files.mapInPandas(_parse, "path string, row_no int, cells array<string>, error string")


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """All-text lines of every workbook under ``path`` (a folder or glob of .xlsx files).

    One row per data row: the file path, its row number from 1 (after the header)
    and a map from header name to cell text; of columns with the same name the last
    counts. A file that is no workbook gives one row with only ``path`` and ``error``.
    """
    rows = sheet_rows(spark, path)
    target = scratch_path(spark, "workbooks")
    rows.write.parquet(target)
    rows = spark.read.parquet(target)
    heads = rows.filter("row_no = 0").select("path", F.transform("cells", lambda c: F.coalesce(c, F.lit(""))).alias("names"))
    last = F.filter(F.arrays_zip("names", "cells"), lambda c, i: F.array_position(F.slice("names", i + 2, F.size("names")), c["names"]) == 0)
    return (rows.filter("row_no is null or row_no > 0").join(broadcast_if_small(heads), "path", "left")
            .select("path", "row_no", F.map_from_entries(last).alias("values"), "error"))


def workbook_sales_lines(lines: DataFrame) -> DataFrame:
    """Workbook lines with their header names listed, for mapping to sales fields."""
    return lines.withColumn("headers", F.map_keys("values"))
