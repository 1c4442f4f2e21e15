"""Upload parsing, typing and loading against a plain-Python version of the same rules."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re

import pandas as pd
import pytest

from salescope.plans import uploads as jobs
from salescope.sources import uploads
from salescope.sources.uploads import FIELD_ALIASES, _json_object
from tests.conftest import assert_frame_matches

ALIAS_RANK = {a: (f, i) for f, aliases in FIELD_ALIASES for i, a in enumerate(aliases)}


def _tables(base):
    files = pd.read_parquet(os.path.join(base, "upload_files.parquet"))
    rows = pd.read_parquet(os.path.join(base, "upload_rows.parquet"))
    return files, rows


def _split(text, sep):
    if text is None:
        return []
    return next(csv.reader(io.StringIO(text), delimiter=sep, quotechar='"', doublequote=True))


def _sep(header):
    return ";" if header is not None and ";" in header else ","


def brute_force(base):
    files, rows = _tables(base)
    fmt = dict(zip(files.file_id, files.file_format))
    header = dict(zip(files.file_id, files.header))
    parsed, names = {}, {}
    for r in rows.itertuples():
        f = fmt.get(r.file_id)
        if f == "csv":
            fields = _split(r.line, _sep(header[r.file_id])) if r.line else [""]
            parsed[(r.file_id, r.row_no)] = ("csv", fields, len(fields) == len(_split(header[r.file_id], _sep(header[r.file_id]))))
        elif f == "json":
            obj = _json_object(r.line)
            parsed[(r.file_id, r.row_no)] = ("json", obj, obj is not None)
            if obj is not None:
                for k in obj:
                    names.setdefault(r.file_id, {}).setdefault(k, None)
    for fid, f in fmt.items():
        if f == "csv":
            for pos, k in enumerate(_split(header[fid], _sep(header[fid]))):
                names.setdefault(fid, {}).setdefault(k, pos)
    mapping = []
    for fid, raw in names.items():
        best = {}
        for k, pos in raw.items():
            name = k.strip(" ").lower()
            if name in ALIAS_RANK:
                field, rank = ALIAS_RANK[name]
                key = (rank, pos if pos is not None else 10**9, k)
                if field not in best or key < best[field][0]:
                    best[field] = (key, k)
        winners = {v[1]: f for f, v in best.items()}
        for k in raw:
            mapping.append((fid, k, k.strip(" ").lower(), winners.get(k)))
    return files, rows, parsed, pd.DataFrame(mapping, columns=["file_id", "raw_name", "name", "field"])


def _num(s):
    if s is None:
        return None
    s = s.replace(",", ".").strip(" ")
    return float(s) if re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", s) else None


def _int(s):
    if s is None:
        return None
    s = s.strip(" ")
    if re.fullmatch(r"[+-]?[0-9]+", s) and -2**63 <= int(s) < 2**63:
        return int(s)
    return None


def _ts(s):
    if s is None:
        return None
    s = s.strip(" ")
    for f in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d", "%d.%m.%Y %H:%M", "%d.%m.%Y"):
        try:
            if not re.fullmatch(r"[0-9.: -]+", s):
                return None
            d = dt.datetime.strptime(s, f)
            # strptime accepts unpadded numbers; the layouts require two digits
            if d.strftime(f) == s:
                return d
        except ValueError:
            continue
    return None


def expected_load(base):
    files, rows, parsed, mapping = brute_force(base)
    fmt = dict(zip(files.file_id, files.file_format))
    layout = {}
    for m in mapping.dropna(subset=["field"]).itertuples():
        layout.setdefault(m.file_id, {})[m.field] = m.raw_name
    header = dict(zip(files.file_id, files.header))
    loaded, rejected, coerced = [], [], []
    for r in rows.itertuples():
        key = (r.file_id, r.row_no)
        if fmt.get(r.file_id) not in ("csv", "json"):
            rejected.append((*key, "unsupported_format"))
            continue
        kind, payload, ok = parsed[key]
        if not ok:
            rejected.append((*key, "unparseable"))
            continue
        lay = layout.get(r.file_id, {})
        if kind == "csv":
            pos = {k: i for i, k in enumerate(_split(header[r.file_id], _sep(header[r.file_id])))}
            raw = {f: payload[pos[k]] for f, k in lay.items()}
        else:
            raw = {f: payload.get(k) for f, k in lay.items()}
        text = {f: (raw.get(f) if raw.get(f) != "" else None) for f in ("stock_code", "category", "customer_name")}
        rec = dict(customer_id=_int(raw.get("customer_id")), customer_name=text["customer_name"],
                   stock_code=text["stock_code"], category=text["category"], ts=_ts(raw.get("ts")),
                   quantity=_num(raw.get("quantity")), unit_price=_num(raw.get("unit_price")),
                   unit_cost=_num(raw.get("unit_cost")), has_cost="unit_cost" in lay)
        coerced.append((*key, *rec.values()))
        if any(rec[f] is None for f in ("customer_id", "stock_code", "ts", "quantity", "unit_price")):
            rejected.append((*key, "missing_required"))
        elif rec["quantity"] <= 0:
            rejected.append((*key, "bad_quantity"))
        elif rec["unit_price"] <= 0:
            rejected.append((*key, "bad_price"))
        elif rec["has_cost"] and (rec["unit_cost"] is None or rec["unit_cost"] <= 0):
            rejected.append((*key, "bad_cost"))
        else:
            revenue = rec["quantity"] * rec["unit_price"]
            flat = (not rec["has_cost"]) or rec["stock_code"].strip(" ").upper() == "SVC-FLAT"
            profit = 0.25 * revenue if flat else revenue - rec["quantity"] * rec["unit_cost"]
            loaded.append((*key, rec["customer_id"], rec["customer_name"], rec["stock_code"], rec["category"],
                           rec["ts"], rec["quantity"], rec["unit_price"], rec["unit_cost"], revenue, profit))
    cols = ["file_id", "row_no", "customer_id", "customer_name", "stock_code", "category", "ts",
            "quantity", "unit_price", "unit_cost"]
    return (pd.DataFrame(loaded, columns=cols + ["revenue", "net_profit"]),
            pd.DataFrame(rejected, columns=["file_id", "row_no", "reason"]),
            pd.DataFrame(coerced, columns=cols + ["has_cost"]), mapping)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    base = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return base, expected_load(base)


def test_headers(spark, case):
    base, (_l, _r, _c, mapping) = case
    assert_frame_matches(jobs.normalize_upload_headers_job(spark, base).toPandas(), mapping)


def test_csv_fields(spark, case):
    base, _ = case
    files, rows, parsed, _m = brute_force(base)
    exp = pd.DataFrame([(k[0], k[1], v[1], v[2]) for k, v in parsed.items() if v[0] == "csv"],
                       columns=["file_id", "row_no", "fields", "matches_header"])
    assert_frame_matches(jobs.parse_csv_uploads_job(spark, base).toPandas(), exp)


def test_json_values(spark, case):
    base, _ = case
    files, rows, parsed, _m = brute_force(base)
    exp = pd.DataFrame([(k[0], k[1], v[2], v[1]) for k, v in parsed.items() if v[0] == "json"],
                       columns=["file_id", "row_no", "is_object", "values"])
    got = jobs.parse_json_uploads_job(spark, base).toPandas()
    got["values"] = got["values"].map(lambda m: dict(m) if m is not None else None)
    assert_frame_matches(got, exp)


def test_coerced_fields(spark, case):
    base, (_l, _r, coerced, _m) = case
    assert_frame_matches(jobs.coerce_upload_fields_job(spark, base).toPandas(), coerced)


def test_load_and_rejects_partition_the_rows(spark, case):
    base, (loaded, rejected, _c, _m) = case
    got_loaded = jobs.sales_file_load_job(spark, base).toPandas()
    got_rejected = jobs.upload_rejects_job(spark, base).toPandas()
    assert_frame_matches(got_loaded, loaded)
    assert_frame_matches(got_rejected, rejected)
    rows = pd.read_parquet(os.path.join(base, "upload_rows.parquet"))
    keys = set(zip(got_loaded.file_id, got_loaded.row_no)) | set(zip(got_rejected.file_id, got_rejected.row_no))
    assert len(got_loaded) + len(got_rejected) == len(rows)
    assert keys == set(zip(rows.file_id, rows.row_no))


def test_quoted_csv_fields(spark):
    # made-up store upload for the test
    files = spark.createDataFrame([(1, "a.csv", "csv", 'Customer ID;"Stock;Code";Price', dt.datetime(2024, 1, 1))],
                                  "file_id long, file_name string, file_format string, header string, uploaded_at timestamp_ntz")
    rows = spark.createDataFrame([(1, 1, '7;"P""1;x";"1,5"'), (1, 2, "7;P2")], "file_id long, row_no int, line string")
    from salescope.sources.uploads import parse_csv_uploads
    got = {r.row_no: (list(r.fields), r.matches_header) for r in parse_csv_uploads(files, rows).collect()}
    assert got == {1: (["7", 'P"1;x', "1,5"], True), 2: (["7", "P2"], False)}


def test_quotes_inside_fields_and_nested_numbers(spark):
    lines = {1: ('7;5" pipe;3', ["7", '5" pipe', "3"]), 2: ('"a;""b""";;"open;x', ['a;"b"', "", '"open', "x"]), 3: ("", [""]),
             4: ('"' + "x;" * 50_000 + '";2', ["x;" * 50_000, "2"]), 5: ('"a"b;c"d"', ["ab", 'c"d"'])}
    files = spark.createDataFrame([(1, "csv", "a;b;c"), (2, "json", None)], "file_id long, file_format string, header string")
    rows = spark.createDataFrame([(1, n, line) for n, (line, _) in lines.items()] + [
        (2, 1, '{"a": [1, 2.50, {"b": 1e5, "c": "1.0"}], "d": 1.10, "e": null, "f": [true, null]}')], "file_id long, row_no int, line string")
    got = {r.row_no: r.fields for r in uploads.parse_csv_uploads(files, rows).collect()}
    assert got == {n: fields for n, (_, fields) in lines.items()}
    values = uploads.parse_json_uploads(files, rows).first()["values"]
    assert values == {"a": '[1, 2.50, {"b": 1e5, "c": "1.0"}]', "d": "1.10", "e": None, "f": "[true, null]"}
