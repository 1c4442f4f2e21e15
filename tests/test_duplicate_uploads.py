"""Files uploaded twice, in small made-up uploads, also when digests collide."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salescope.functions.session import read_table
from salescope.plans import uploads as jobs
from salescope.sources import uploads

# id: (format, header, upload day, lines)
FILES = {1: ("csv", "a;b", 5, ["1;2", "3;4"]), 2: ("csv", "a;b", 3, ["1;2", "3;4"]), 3: ("csv", "a;b", 9, ["1;2", "3;4"]),
         4: ("csv", "a;b", 1, ["3;4", "1;2"]), 5: ("csv", "a;b", 1, ["1;2", "3;4 "]), 6: ("csv", "A;b", 1, ["1;2", "3;4"]),
         7: ("json", None, 4, ["{}"]), 8: ("json", None, 4, ["{}"]), 9: ("json", "", 4, ["{}"]), 10: ("csv", "a;b", 1, []), 11: ("csv", "a;b", 1, []),
         12: ("csv", "a;b", 2, ["3;4", "1;2"]), 13: ("csv", "a;b", 1, ["1;2"])}


@pytest.mark.parametrize("collide", [False, True])
def test_copies_point_to_the_first_upload(spark, monkeypatch, collide):
    if collide:
        monkeypatch.setattr(uploads.F, "xxhash64", lambda *columns: F.lit(1))
    files = spark.createDataFrame([(i, f"f{i}", f, h, dt.datetime(2024, 1, d)) for i, (f, h, d, _) in FILES.items()],
                                  "file_id bigint, file_name string, file_format string, header string, uploaded_at timestamp_ntz")
    rows = spark.createDataFrame([(i, n, line) for i, f in FILES.items() for n, line in enumerate(f[3], 1)], "file_id bigint, row_no int, line string")
    got = {tuple(r) for r in uploads.duplicate_files(files, rows).select("file_id", "original_id", "lines").collect()}
    assert got == {(1, 2, 2), (3, 2, 2), (8, 7, 1), (12, 4, 2)}


def test_repeated_revenue_and_quarantine_add_up(spark, sf01):
    again = {r.file_id: r for r in jobs.duplicate_uploads_job(spark, sf01).collect()}
    loaded = jobs.sales_file_load_job(spark, sf01).groupBy("file_id").agg(F.sum("revenue").alias("r")).toPandas().set_index("file_id").r
    assert again and all(r.repeated_revenue == pytest.approx(loaded.get(i, 0)) == pytest.approx(loaded.get(r.original_id, 0)) for i, r in again.items())
    summary = jobs.upload_quarantine_summary_job(spark, sf01).toPandas()
    rejects = jobs.upload_rejects_job(spark, sf01).groupBy("file_id", "reason").count().toPandas()
    assert len(summary) == len(rejects) and summary.rejected.sum() == rejects["count"].sum()
    sizes = read_table(spark, sf01, "upload_rows").groupBy("file_id").count().toPandas().set_index("file_id")["count"]
    assert (summary.set_index("file_id").file_lines == sizes.reindex(summary.file_id)).all()
    assert (summary.groupby("file_id").rejected.sum() <= sizes.reindex(sorted(summary.file_id.unique()))).all()
