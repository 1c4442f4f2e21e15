"""Uploaded sales files: header mapping, line parsing, typing, validation and quarantine.

Stores upload csv and JSON Lines files with free-form, Turkish or English
headers. The files are catalogued in ``upload_files`` (one row per file, with
the csv header line) and their data lines in ``upload_rows``. Every line is
classified exactly once: it either loads as a sales line or is quarantined
with the first reason it fails, so loaded and rejected lines partition the
input.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from salescope.functions.joins import broadcast_if_small
from salescope.functions.sales import DEFAULT_MARGIN, FLAT_MARGIN_CODE, is_flat_margin
from salescope.functions.session import checkpoint_dir

SUPPORTED_FORMATS = ("csv", "json")

# Accepted header names per standard field, in priority order (compared after
# trimming and lower-casing); the first listed alias wins when a file has two.
FIELD_ALIASES = [
    ("customer_id", ["musteriid", "müşteri id", "customer id"]),
    ("stock_code", ["urunkodu", "ürün kodu", "stockcode", "product id"]),
    ("ts", ["tarih", "siparis tarihi", "date", "invoicedate"]),
    ("quantity", ["miktar", "quantity"]),
    ("unit_price", ["birimfiyat", "fiyat", "price", "unitprice"]),
    ("unit_cost", ["maliyet", "purchase cost", "cost", "purchasecost"]),
    ("category", ["kategori", "category"]),
    ("customer_name", ["musteriadi"]),
]
FIELDS = [f for f, _ in FIELD_ALIASES]
REQUIRED_FIELDS = ["customer_id", "stock_code", "ts", "quantity", "unit_price"]

# Accepted timestamp layouts, tried in order.
TS_FORMATS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd HH:mm", "yyyy-MM-dd", "dd.MM.yyyy HH:mm", "dd.MM.yyyy"]

_INTEGER_RE = r"^[+-]?[0-9]+$"
_DECIMAL_RE = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def csv_separator(header: Column) -> Column:
    """';' when the header line contains one, else ','."""
    return F.when(F.instr(header, ";") > 0, F.lit(";")).otherwise(F.lit(","))


_QUOTED = r'"((?:[^"]++|"")*+)"'


def split_csv_line(line: Column, sep: Column) -> Column:
    """Fields of a csv line, read from left to right.

    A field that starts with a double quote runs to its closing quote and may hold
    separators; its enclosing quotes go and a doubled quote inside stands for one.
    Quotes elsewhere, or without a closing one, are ordinary characters. Nothing
    is trimmed.
    """
    def fields(s: str) -> Column:
        return F.regexp_extract_all(F.concat(F.lit(s), line), F.lit(f"{s}((?:{_QUOTED})?+[^{s}]*)"), F.lit(1))

    def unquote(f: Column) -> Column:
        whole = rf"(?s)^{_QUOTED}(.*)$"
        return F.when(f.rlike(whole), F.concat(F.replace(F.regexp_extract(f, whole, 1), F.lit('""'), F.lit('"')),
                                               F.regexp_extract(f, whole, 2))).otherwise(f)

    return F.transform(F.when(sep == ";", fields(";")).otherwise(fields(",")), unquote)


class _Number(str):
    """A number as written."""


def _json_text(value) -> str:
    """A nested value as JSON, with its numbers as they were written."""
    if isinstance(value, _Number):
        return value
    if isinstance(value, list):
        return f"[{', '.join(map(_json_text, value))}]"
    if isinstance(value, dict):
        return f"{{{', '.join(f'{json.dumps(k, ensure_ascii=False)}: {_json_text(v)}' for k, v in value.items())}}}"
    return json.dumps(value, ensure_ascii=False)


def _json_object(line: str | None) -> dict | None:
    if line is None:
        return None

    def reject_constant(_name):
        raise ValueError("not JSON")

    try:
        obj = json.loads(line, parse_float=_Number, parse_int=_Number, parse_constant=reject_constant)
    except (ValueError, RecursionError):
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for k, v in obj.items():
        if v is None or isinstance(v, str):
            out[k] = v
        else:
            out[k] = _json_text(v)
    return out


@F.pandas_udf(MapType(StringType(), StringType()))
def parse_json_object(lines: pd.Series) -> pd.Series:
    """Top-level key -> value text of a line holding exactly one JSON object, else null.

    Strings are unescaped, numbers keep the text they were written with,
    booleans become 'true' / 'false' and JSON null stays null.
    """
    return pd.Series([_json_object(x) for x in lines])


def _with_format(rows: DataFrame, files: DataFrame) -> DataFrame:
    meta = files.select("file_id", "file_format", "header")
    return rows.join(broadcast_if_small(meta), "file_id", "left")


def parse_csv_uploads(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Fields of every line of every csv file, and whether their count matches the header."""
    csv_files = files.filter(F.col("file_format") == "csv")
    lines = _with_format(rows, csv_files).filter(F.col("file_format") == "csv")
    sep = csv_separator(F.col("header"))
    return lines.select(
        "file_id", "row_no", split_csv_line(F.col("line"), sep).alias("fields"),
        F.coalesce(F.size(split_csv_line(F.col("line"), sep)) == F.size(split_csv_line(F.col("header"), sep)),
                   F.lit(False)).alias("matches_header"))


def parse_json_uploads(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Key-value text of every line of every JSON Lines file (null when not one complete object)."""
    json_files = files.filter(F.col("file_format") == "json")
    lines = _with_format(rows, json_files).filter(F.col("file_format") == "json")
    parsed = lines.select("file_id", "row_no", parse_json_object(F.col("line")).alias("values"))
    return parsed.select("file_id", "row_no", F.col("values").isNotNull().alias("is_object"), "values")


def _alias_table(spark) -> DataFrame:
    rows = [(alias, field, rank) for field, aliases in FIELD_ALIASES for rank, alias in enumerate(aliases)]
    return spark.createDataFrame(rows, "alias string, field string, alias_rank int")


def normalize_upload_headers(files: DataFrame, rows: DataFrame, parsed_json: DataFrame | None = None) -> DataFrame:
    """Map every raw column name of every csv or json file to a standard field (or null).

    ``parsed_json`` (the output of ``parse_json_uploads``) may be passed in when
    it is already computed, so JSON lines are parsed only once.
    """
    csv_names = (files.filter(F.col("file_format") == "csv")
                 .select("file_id", F.posexplode(split_csv_line(F.col("header"), csv_separator(F.col("header"))))
                         .alias("pos", "raw_name")))
    parsed = parsed_json if parsed_json is not None else parse_json_uploads(files, rows)
    json_names = (parsed.filter("is_object")
                  .select("file_id", F.explode(F.map_keys("values")).alias("raw_name"))
                  .distinct().withColumn("pos", F.lit(None).cast("int")))
    names = (csv_names.unionByName(json_names)
             .groupBy("file_id", "raw_name").agg(F.min("pos").alias("pos")))
    names = names.withColumn("name", F.lower(F.trim(F.col("raw_name"))))
    aliases = F.broadcast(_alias_table(files.sparkSession))
    matched = names.join(aliases, names["name"] == aliases["alias"], "left").drop("alias")
    w = Window.partitionBy("file_id", "field").orderBy(
        F.col("alias_rank").asc(), F.col("pos").asc_nulls_last(), F.col("raw_name").asc())
    keep = F.when(F.col("field").isNotNull() & (F.row_number().over(w) == 1), F.col("field"))
    return matched.select("file_id", "raw_name", "name", keep.alias("field"), "pos")


def _field_layout(headers: DataFrame) -> DataFrame:
    """One row per file: position (csv) and raw key (json) of every standard field."""
    mapped = headers.filter(F.col("field").isNotNull())
    aggs = []
    for f in FIELDS:
        aggs.append(F.max(F.when(F.col("field") == f, F.col("pos"))).alias(f"_pos_{f}"))
        aggs.append(F.max(F.when(F.col("field") == f, F.col("raw_name"))).alias(f"_key_{f}"))
    return mapped.groupBy("file_id").agg(*aggs, F.bool_or(F.col("field") == "unit_cost").alias("has_cost"))


def _text(c: Column) -> Column:
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def _number(c: Column) -> Column:
    s = F.trim(F.replace(c, F.lit(","), F.lit(".")))
    return F.when(s.rlike(_DECIMAL_RE), s.cast("double"))


def _integer(c: Column) -> Column:
    s = F.trim(c)
    return F.when(s.rlike(_INTEGER_RE), s.try_cast("bigint"))


def _timestamp(c: Column) -> Column:
    s = F.trim(c)
    return F.coalesce(*[F.try_to_timestamp(s, F.lit(f)) for f in TS_FORMATS]).cast("timestamp_ntz")


def _typed(raw: DataFrame) -> DataFrame:
    """Typed sales fields from raw text columns ``_raw_<field>``."""
    return raw.select(
        "file_id", "row_no",
        _integer(F.col("_raw_customer_id")).alias("customer_id"),
        _text(F.col("_raw_customer_name")).alias("customer_name"),
        _text(F.col("_raw_stock_code")).alias("stock_code"),
        _text(F.col("_raw_category")).alias("category"),
        _timestamp(F.col("_raw_ts")).alias("ts"),
        _number(F.col("_raw_quantity")).alias("quantity"),
        _number(F.col("_raw_unit_price")).alias("unit_price"),
        _number(F.col("_raw_unit_cost")).alias("unit_cost"),
        F.coalesce(F.col("has_cost"), F.lit(False)).alias("has_cost"),
        "_parsed")


def classify_upload_rows(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Every upload line with its typed fields and ``reason`` (null when it loads).

    Reasons, first failing check wins: unsupported_format, unparseable,
    missing_required, bad_quantity, bad_price, bad_cost.
    """
    # JSON lines go through Python once: the parsed maps feed both the header
    # mapping and the field values
    checkpoint_dir(files.sparkSession)
    parsed_json = parse_json_uploads(files, rows).checkpoint(eager=True)
    layout = broadcast_if_small(_field_layout(normalize_upload_headers(files, rows, parsed_json)))
    csv = parse_csv_uploads(files, rows).join(layout, "file_id", "left")
    csv_raw = csv.select(
        "file_id", "row_no", "has_cost", F.coalesce("matches_header", F.lit(False)).alias("_parsed"),
        *[F.when(F.col("matches_header"), F.try_element_at(F.col("fields"), (F.col(f"_pos_{f}") + 1).cast("int")))
          .alias(f"_raw_{f}") for f in FIELDS])
    js = parsed_json.join(layout, "file_id", "left")
    json_raw = js.select(
        "file_id", "row_no", "has_cost", F.col("is_object").alias("_parsed"),
        *[F.try_element_at(F.col("values"), F.col(f"_key_{f}")).alias(f"_raw_{f}") for f in FIELDS])
    typed = _typed(csv_raw.unionByName(json_raw))
    missing = None
    for f in REQUIRED_FIELDS:
        c = F.col(f).isNull()
        missing = c if missing is None else missing | c
    reason = (F.when(~F.col("_parsed"), F.lit("unparseable"))
              .when(missing, F.lit("missing_required"))
              .when(F.col("quantity") <= 0, F.lit("bad_quantity"))
              .when(F.col("unit_price") <= 0, F.lit("bad_price"))
              .when(F.col("has_cost") & (F.col("unit_cost").isNull() | (F.col("unit_cost") <= 0)), F.lit("bad_cost")))
    typed = typed.withColumn("reason", reason).drop("_parsed")
    others = (_with_format(rows, files)
              .filter(~F.coalesce(F.col("file_format").isin(*SUPPORTED_FORMATS), F.lit(False)))
              .select("file_id", "row_no", F.lit("unsupported_format").alias("reason")))
    return typed.unionByName(others, allowMissingColumns=True)


COERCED_COLUMNS = ["file_id", "row_no", "customer_id", "customer_name", "stock_code", "category", "ts",
                   "quantity", "unit_price", "unit_cost", "has_cost"]


def coerce_upload_fields(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Typed fields of every parsed upload line (csv lines matching their header,
    complete JSON objects); failed parses are null."""
    classified = classify_upload_rows(files, rows)
    return classified.filter(F.col("reason").isNull() | ~F.col("reason").isin("unparseable", "unsupported_format")
                             ).select(*COERCED_COLUMNS)


LOADED_COLUMNS = ["file_id", "row_no", "customer_id", "customer_name", "stock_code", "category", "ts",
                  "quantity", "unit_price", "unit_cost", "revenue", "net_profit"]


def loaded_sales(classified: DataFrame, margin: float = DEFAULT_MARGIN,
                 flat_codes: tuple[str, ...] = (FLAT_MARGIN_CODE,)) -> DataFrame:
    """Lines that pass, with revenue and net profit (flat margin without a cost field)."""
    ok = classified.filter(F.col("reason").isNull())
    revenue = F.col("quantity") * F.col("unit_price")
    flat = (~F.col("has_cost")) | is_flat_margin(flat_codes=flat_codes)
    return (ok.withColumn("revenue", revenue)
            .withColumn("net_profit", F.when(flat, F.lit(margin) * F.col("revenue"))
                        .otherwise(F.col("revenue") - F.col("quantity") * F.col("unit_cost")))
            .select(*LOADED_COLUMNS))


def duplicate_files(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Files with the same format, header and lines as an earlier one: ``file_id``, ``original_id`` and ``lines``.

    The original is the file uploaded first, of equal times the one with the
    smallest id; files without lines are left out. A file's digest is a sum over its
    numbered lines, so tasks can share a large file. Files with equal digests are
    compared line by line with their original; should one differ after all, it is
    grouped again with others like it.
    """
    def digest(salt: int) -> Column:
        return F.sum(F.xxhash64(F.lit(salt), "row_no", "line").cast("decimal(38,0)")).alias(f"_digest{salt}")

    spark = files.sparkSession
    checkpoint_dir(spark)
    like = ["file_format", "header", "lines", "_digest1", "_digest2"]
    left = (rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"), digest(1), digest(2))
            .join(files.select("file_id", "file_format", "header", "uploaded_at"), "file_id")).checkpoint()
    found = None
    while True:
        original = F.min_by("file_id", F.struct("uploaded_at", "file_id")).over(Window.partitionBy(*like))
        copies = left.withColumn("original_id", original).filter("file_id != original_id")
        pairs = copies.select("file_id", "original_id")
        equal = (rows.join(broadcast_if_small(pairs), "file_id")
                 .join(rows.select(F.col("file_id").alias("original_id"), "row_no", F.col("line").alias("_other")), ["original_id", "row_no"])
                 .filter(F.col("line") == F.col("_other")).groupBy("file_id").agg(F.count(F.lit(1)).alias("_equal")))
        checked = copies.join(equal, "file_id", "left").withColumn("_same", F.coalesce(F.col("_equal") == F.col("lines"), F.lit(False))).checkpoint()
        same = checked.filter("_same").select("file_id", "original_id", "lines")
        found = same if found is None else found.unionByName(same)
        left = checked.filter("not _same").select(*left.columns)
        if left.isEmpty():
            return found


def upload_rejects(classified: DataFrame) -> DataFrame:
    """Every line that does not load, with the first reason it fails."""
    return classified.filter(F.col("reason").isNotNull()).select("file_id", "row_no", "reason")
