"""Streaming loads survive a stop and restart without lost or doubled rows."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from salescope.functions.sales import clean_sales
from salescope.streaming.sales_streams import clean_sales_stream, monthly_sales_stream

SCHEMA = ("invoice_no string, line_no int, customer_id long, customer_name string, country string, "
          "stock_code string, description string, category string, ts timestamp_ntz, quantity int, "
          "unit_price decimal(12,2), unit_cost decimal(12,2), loaded_at timestamp_ntz")


def _batch(spark, start: int, late: bool = False):
    # made-up invoice lines for the test, with a repeated line and an invalid one
    rows = []
    for i in range(start, start + 5):
        ts = dt.datetime(2024, 1 if late else 3, 1 + i % 20, 10)
        rows.append((f"INV{i}", 1, 100 + i % 3, "x", "TR", "P1", "d", "Home", ts, 2, Decimal("5.00"),
                     Decimal("3.00"), dt.datetime(2024, 4, 1)))
    rows.append(rows[0])
    rows.append(("BAD", 1, None, "x", "TR", "P1", "d", "Home", dt.datetime(2024, 3, 1), 1, Decimal("1.00"),
                 Decimal("1.00"), dt.datetime(2024, 4, 1)))
    return spark.createDataFrame(rows, SCHEMA)


def test_restart_adds_no_copies(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    first, second = _batch(spark, 0), _batch(spark, 10, late=True)
    first.write.parquet(f"{root}/landing/a")
    schema = first.schema
    clean_sales_stream(spark, f"{root}/landing/*", schema, f"{root}/out", f"{root}/ckpt")
    clean_sales_stream(spark, f"{root}/landing/*", schema, f"{root}/out", f"{root}/ckpt")
    second.write.parquet(f"{root}/landing/b")
    got = clean_sales_stream(spark, f"{root}/landing/*", schema, f"{root}/out", f"{root}/ckpt")
    want = clean_sales(first.unionByName(second))
    assert got.count() == want.count() == 12
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_monthly_totals_take_late_lines(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    first, second = _batch(spark, 0), _batch(spark, 10, late=True)
    first.write.parquet(f"{root}/landing/a")
    m1 = monthly_sales_stream(spark, f"{root}/landing/*", first.schema, f"{root}/state", f"{root}/ckpt")
    assert {r.month.month for r in m1.collect()} == {3}
    second.write.parquet(f"{root}/landing/b")
    m2 = monthly_sales_stream(spark, f"{root}/landing/*", first.schema, f"{root}/state", f"{root}/ckpt")
    got = {r.month.month: (r.lines, float(r.revenue), r.customers) for r in m2.collect()}
    want = (clean_sales(first.unionByName(second)).groupBy(F.month("ts").alias("m"))
            .agg(F.count(F.lit(1)), F.sum("revenue"), F.countDistinct("customer_id")).collect())
    assert got == {r[0]: (r[1], float(r[2]), r[3]) for r in want}


def test_first_batch_may_hold_no_valid_line(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    lines = _batch(spark, 0)
    lines.filter("customer_id is null").write.parquet(f"{root}/landing/a")
    empty = monthly_sales_stream(spark, f"{root}/landing/*", lines.schema, f"{root}/state", f"{root}/ckpt")
    assert empty.count() == 0
    lines.write.parquet(f"{root}/landing/b")
    full = monthly_sales_stream(spark, f"{root}/landing/*", lines.schema, f"{root}/state", f"{root}/ckpt")
    assert [(r.month.month, r.lines) for r in full.collect()] == [(3, 6)]
