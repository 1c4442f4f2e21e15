"""Load jobs for uploaded sales files (tables ``upload_files`` and ``upload_rows``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.joins import broadcast_if_small
from salescope.functions.session import output_root, read_table, scratch_path, write_table
from salescope.sources import files, uploads


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "upload_files"), read_table(spark, base_dir, "upload_rows")


def normalize_upload_headers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    files, rows = _inputs(spark, base_dir)
    return uploads.normalize_upload_headers(files, rows).drop("pos")


def parse_csv_uploads_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return uploads.parse_csv_uploads(*_inputs(spark, base_dir))


def parse_json_uploads_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return uploads.parse_json_uploads(*_inputs(spark, base_dir))


def coerce_upload_fields_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return uploads.coerce_upload_fields(*_inputs(spark, base_dir))


def upload_rejects_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return uploads.upload_rejects(uploads.classify_upload_rows(*_inputs(spark, base_dir)))


def upload_quarantine_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected lines per file and reason, next to the number of lines the file has."""
    files, rows = _inputs(spark, base_dir)
    rejected = (uploads.upload_rejects(uploads.classify_upload_rows(files, rows)).groupBy("file_id", "reason")
                .agg(F.count(F.lit(1)).alias("rejected")))
    sizes = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("file_lines"))
    return (rejected.join(files.select("file_id", "file_name"), "file_id").join(sizes, "file_id")
            .select("file_id", "file_name", "reason", "rejected", "file_lines"))


def sales_file_load_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole load: classify every line once, write the clean sales and the quarantine
    (a rerun replaces both), and return the loaded lines."""
    root = out_dir or f"{output_root(spark)}/uploads"
    classified = write_table(uploads.classify_upload_rows(*_inputs(spark, base_dir)), f"{root}/_classified")
    write_table(uploads.upload_rejects(classified), f"{root}/rejects")
    return write_table(uploads.loaded_sales(classified), f"{root}/sales")


def duplicate_uploads_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files that were uploaded again under a new id, and the revenue that they count twice."""
    catalogue, rows = _inputs(spark, base_dir)
    again = uploads.duplicate_files(catalogue, rows)
    ids = broadcast_if_small(again.select("file_id"))
    loaded = uploads.loaded_sales(uploads.classify_upload_rows(catalogue.join(ids, "file_id", "left_semi"), rows.join(ids, "file_id", "left_semi")))
    revenue = loaded.groupBy("file_id").agg(F.sum("revenue").alias("repeated_revenue"))
    return (again.join(revenue, "file_id", "left")
            .select("file_id", "original_id", "lines", F.coalesce("repeated_revenue", F.lit(0.0)).alias("repeated_revenue")))


def load_sales_folder_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load the files of a folder that were not loaded before; returns all sales loaded so far.

    Under ``out_dir``, ``sales`` and ``rejects`` hold one part per run, and ``loads``
    lists the loaded files with their run. A run counts only once it is listed, which
    is its last step, so what a broken-off run has written is neither returned nor
    missed: its files load again next time. A file is known by its path.
    """
    root = (out_dir or f"{output_root(spark)}/folder").rstrip("/")
    loads_schema = "file_id bigint, path string, run string"

    def loads() -> DataFrame:
        return spark.read.schema(loads_schema).parquet(f"{root}/loads")

    spark.createDataFrame([], loads_schema).write.mode("append").parquet(f"{root}/loads")  # so that there is a list to read
    found = files.list_files(spark, folder).join(loads().select("path"), "path", "left_anti")
    run = f"r{uuid.uuid4().hex}"
    fresh = write_table(found, scratch_path(spark, "new-files"))
    if loads().isEmpty() or not fresh.isEmpty():
        sales, rejects = files.load_sales_files(spark, fresh)
        sales.write.parquet(f"{root}/sales/run={run}")
        rejects.write.parquet(f"{root}/rejects/run={run}")
        fresh.select("file_id", "path", F.lit(run).alias("run")).write.mode("append").parquet(f"{root}/loads")
    listed = broadcast_if_small(loads().select("run").distinct())
    return spark.read.parquet(f"{root}/sales").join(listed, "run", "left_semi").drop("run")
