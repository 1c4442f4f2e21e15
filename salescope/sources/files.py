"""Folders of raw sales files (.csv, .json, .xlsx) as a list of files and their records.

Every file becomes a row like those of a catalogue of uploads (id, name, format,
csv header) and every record a line, so the header mapping, typing, validation
and quarantine of ``salescope.sources.uploads`` apply. Text files are read line by
line in splits, so one large file is shared by many tasks; a record's number comes
from the number of lines in the splits before its own. A JSON file holds one
object per line or one array. Workbooks are rewritten as quoted csv lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.functions.joins import broadcast_if_small
from salescope.functions.session import scratch_path
from salescope.sources import uploads
from salescope.sources.workbooks import sheet_rows

TEXT_FORMATS = ("csv", "json")
_STRUCTURE = re.compile(r'["\\{}\[\],]')
_GLOB = re.compile(r"([*?\[\]{}\\])")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_id``, ``path``, ``file_format`` and ``uploaded_at`` of every file under ``path``; contents are not read.

    A file named with a number has that id, any other a hash of its path.
    """
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            .select(F.coalesce(F.regexp_extract(name, r"^([0-9]+)\.[^.]*$", 1).try_cast("bigint"), F.xxhash64("path")).alias("file_id"),
                    "path", F.lower(F.regexp_extract(name, r"\.([^.]+)$", 1)).alias("file_format"),
                    F.col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"), F.col("_metadata.file_path").alias("url")))


def _paths(files: DataFrame, *formats: str) -> list[str]:
    """Paths of the files of some formats, to be read as they are spelled; the file reader lists them on the driver as well."""
    return [_GLOB.sub(r"\\\1", r.path) for r in files.filter(F.col("file_format").isin(*formats)).select("path").collect()]


def _numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``url``, ``place`` (from 0) and ``line`` of every line; splits of one file may be read by different tasks."""
    target = scratch_path(spark, "lines")
    (spark.read.option("lineSep", "\n").text(paths)
     .select(F.col("_metadata.file_path").alias("url"), F.col("_metadata.file_block_start").alias("start"),
             F.monotonically_increasing_id().alias("id"), F.regexp_replace("value", "\r$", "").alias("line")).write.parquet(target))
    lines = spark.read.parquet(target)
    before = Window.partitionBy("url").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.groupBy("url", "start").agg(F.min("id").alias("first"), F.count("*").alias("n"))
              .select("url", "start", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    return (lines.join(broadcast_if_small(splits), ["url", "start"])
            .select("url", (F.col("id") + F.col("shift")).alias("place"), "line"))


def array_elements(lines: Iterator[str]) -> Iterator[str]:
    """Texts of the elements of a JSON array whose text comes in lines; a cut-off last one is given as far as it goes."""
    depth, quoted, parts = 0, False, []
    for line in lines:
        start = at = 0
        while found := _STRUCTURE.search(line, at):
            sign, at = found.group(), found.end()
            if quoted:
                if sign == "\\":
                    at += 1
                quoted = sign != '"'
                continue
            if sign == '"':
                quoted = True
            elif sign in "{[":
                depth += 1
                if depth == 1:
                    start, parts = at, []
            elif sign in "}]" or (sign == "," and depth == 1):
                if depth == 1:
                    text = "".join([*parts, line[start:at - 1]]).strip()
                    if text or sign == ",":
                        yield text
                    start, parts = at, []
                depth -= sign != ","
        parts += line[start:], "\n"
    rest = "".join(parts).strip()
    if depth and rest:
        yield rest


def _array_records(lines: DataFrame) -> DataFrame:
    """Records of JSON files that hold one array: a file's lines pass through one task in order, one element at a time."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        done = []
        for file_id, group in groupby(rows, key=lambda row: row[0]):
            for place, element in enumerate(array_elements(row[1] for row in group)):
                done.append((file_id, place, element))
                if len(done) == 10_000:
                    yield batch_of(done)
                    done = []
        if done:
            yield batch_of(done)

    def batch_of(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["file_id", "place", "line"])

    return (lines.repartition("file_id").sortWithinPartitions("file_id", "place").select("file_id", "line")
            .mapInArrow(split, "file_id bigint, place bigint, line string"))


def read_files(spark: SparkSession, files: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Catalogue rows, records and unreadable files among ``files`` (as ``list_files`` gives them).

    Records are numbered from 1 in the order of the file. A csv file without a
    first line has no header, so none of its records fits it.
    """
    catalogue = files.select("file_id", F.col("path").alias("file_name"), "file_format", F.lit(None).cast("string").alias("header"), "uploaded_at")
    csv, json, books = (catalogue.filter(F.col("file_format") == f) for f in ("csv", "json", "xlsx"))
    found = [catalogue.filter(~F.col("file_format").isin("csv", "json", "xlsx")), json]
    records = [spark.createDataFrame([], "file_id bigint, row_no int, line string")]
    unreadable = spark.createDataFrame([], "file_id bigint, reason string")
    texts = _paths(files, *TEXT_FORMATS)
    if texts:
        lines = (_numbered_lines(spark, texts).join(broadcast_if_small(files.select("url", "file_id", "file_format")), "url"))
        heads = lines.filter("place = 0").select("file_id", "file_format", F.regexp_replace("line", "^\ufeff", "").alias("header"))
        found.append(csv.drop("header").join(heads.filter("file_format = 'csv' and header != ''").select("file_id", "header"), "file_id", "left"))
        arrays = heads.filter((F.col("file_format") == "json") & F.ltrim("header").startswith("[")).select("file_id")
        objects = lines.filter("file_format = 'json'")
        records += [lines.filter("file_format = 'csv' and place > 0").select("file_id", F.col("place").cast("int").alias("row_no"), "line"),
                    objects.join(broadcast_if_small(arrays), "file_id", "left_anti").unionByName(
                        _array_records(objects.join(broadcast_if_small(arrays), "file_id", "left_semi")), allowMissingColumns=True)
                    .select("file_id", (F.col("place") + 1).cast("int").alias("row_no"), "line")]
    workbooks = _paths(files, "xlsx")
    if workbooks:
        target = scratch_path(spark, "workbooks")
        quoted = F.transform("cells", lambda c: F.concat(F.lit('"'), F.replace(F.coalesce(c, F.lit("")), F.lit('"'), F.lit('""')), F.lit('"')))
        (sheet_rows(spark, workbooks).join(broadcast_if_small(files.select("path", "file_id")), "path")
         .select("file_id", "row_no", "error", F.array_join(quoted, ";").alias("line")).write.parquet(target))
        rows = spark.read.parquet(target)
        heads = rows.filter("row_no = 0").select("file_id", F.col("line").alias("header"))
        found.append(books.drop("header").join(heads, "file_id", "left").withColumn("file_format", F.lit("csv")))
        records.append(rows.filter("row_no > 0").select("file_id", "row_no", "line"))
        unreadable = rows.filter("error is not null").select("file_id", F.lit("unreadable_file").alias("reason"))
    every, lines = found[0], records[0]
    for more in found[1:]:
        every = every.unionByName(more)
    for more in records[1:]:
        lines = lines.unionByName(more)
    return every, lines, unreadable


def load_sales_files(spark: SparkSession, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sales lines of ``files`` that pass all checks, and what was rejected with the reason.

    A rejected record has its number in the file; a whole file that is unreadable
    or of an unknown format is listed once, with a null ``row_no``.
    """
    catalogue, records, unreadable = read_files(spark, files)
    classified = uploads.classify_upload_rows(catalogue, records)
    whole = (catalogue.filter(~F.col("file_format").isin(*uploads.SUPPORTED_FORMATS))
             .select("file_id", F.lit("unsupported_format").alias("reason")).unionByName(unreadable)
             .select("file_id", F.lit(None).cast("int").alias("row_no"), "reason"))
    return uploads.loaded_sales(classified), uploads.upload_rejects(classified).unionByName(whole)
