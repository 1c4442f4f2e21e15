"""Continuous loads with Structured Streaming.

* ``clean_sales_stream``: invoice lines arriving as Parquet files are validated
  and appended to the clean sales table. The file sink and its checkpoint make
  the append exactly-once across stops and restarts.
* ``monthly_sales_stream``: running monthly totals. Each micro-batch writes its
  (month, customer) partial sums under its own batch id, replacing a replayed
  batch's earlier output, and then rebuilds the months it touched. Late lines
  simply add partials to their month, so nothing is dropped for lateness.
* ``incremental_upload_load``: the catalogue of uploaded files arrives as a
  stream; each batch loads its files' lines exactly once (a loaded-file table is
  kept across restarts) and quarantines the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salescope.functions.sales import MONEY, PROFIT, clean_sales
from salescope.sources import uploads


def _run(writer, trigger_once: bool = True) -> None:
    query = writer.trigger(availableNow=True).start() if trigger_once else writer.start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def clean_sales_stream(spark: SparkSession, landing_dir: str, schema: StructType, out_dir: str,
                       checkpoint: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Process every invoice-line file now in ``landing_dir`` and return the sales table.

    Call it again after more files land (or after a stop): the checkpoint
    resumes from the last committed file, adding no extra copies.
    """
    lines = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
             .parquet(landing_dir))
    writer = (clean_sales(lines).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out_dir))
    _run(writer)
    return spark.read.parquet(out_dir)


def _partials(batch: DataFrame) -> DataFrame:
    return clean_sales(batch).groupBy(F.trunc("ts", "month").alias("month"), "customer_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("net_profit").alias("net_profit"),
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("long").alias("units"))


def monthly_totals(partials: DataFrame) -> DataFrame:
    """Monthly revenue, profit, lines, units and distinct customers from the partial sums."""
    per_customer = partials.groupBy("month", "customer_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("net_profit").alias("net_profit"),
        F.sum("lines").alias("lines"), F.sum("units").alias("units"))
    return per_customer.groupBy("month").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("net_profit").cast(PROFIT).alias("net_profit"),
        F.sum("lines").cast("long").alias("lines"), F.sum("units").cast("long").alias("units"),
        F.count(F.lit(1)).alias("customers"))


def monthly_sales_stream(spark: SparkSession, landing_dir: str, schema: StructType, state_dir: str,
                         checkpoint: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Process the files now in ``landing_dir`` and return the monthly totals table."""
    partial_path = f"{state_dir}/partials"
    totals_path = f"{state_dir}/totals"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        parts = _partials(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
        (parts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month", "batch_id").parquet(partial_path))
        touched = parts.select("month").distinct()
        all_parts = spark.read.schema(parts.schema).parquet(partial_path)  # a batch without valid lines writes no file
        fresh = monthly_totals(all_parts.join(touched, "month", "left_semi"))
        (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month").parquet(totals_path))

    lines = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
             .parquet(landing_dir))
    _run(lines.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint))
    empty = monthly_totals(_partials(spark.createDataFrame([], schema)).withColumn("batch_id", F.lit(0).cast("long")))
    totals = spark.read.schema(empty.schema).parquet(totals_path)
    return totals.select(F.col("month").cast("date").alias("month"), "revenue", "net_profit", "lines", "units",
                         "customers")


def incremental_upload_load(spark: SparkSession, files_landing: str, files_schema: StructType, rows: DataFrame,
                            state_dir: str, checkpoint: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Load every uploaded file catalogued in ``files_landing`` exactly once; return the sales table.

    ``rows`` is the table of uploaded file lines. Each micro-batch skips file ids
    loaded by earlier batches, classifies the lines of its new files once, and
    writes loaded lines, rejects and the loaded file ids under its batch id.
    """
    sales_path, rejects_path, done_path = f"{state_dir}/sales", f"{state_dir}/rejects", f"{state_dir}/loaded_files"

    def load(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        files = batch.dropDuplicates(["file_id"])
        try:
            earlier = spark.read.parquet(done_path).filter(F.col("batch_id") != batch_id).select("file_id")
            files = files.join(earlier, "file_id", "left_anti")
        except Exception as exc:  # the loaded-file table does not exist before the first batch
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
        files = files.cache()
        batch_rows = rows.join(files.select("file_id"), "file_id", "left_semi")
        classified = uploads.classify_upload_rows(files, batch_rows).cache()
        tag = F.lit(batch_id).cast("long")

        def put(df: DataFrame, path: str) -> None:
            (df.withColumn("batch_id", tag).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))

        put(uploads.loaded_sales(classified), sales_path)
        put(uploads.upload_rejects(classified), rejects_path)
        put(files.select("file_id"), done_path)
        classified.unpersist()
        files.unpersist()

    catalogue = (spark.readStream.schema(files_schema).option("maxFilesPerTrigger", max_files_per_trigger)
                 .parquet(files_landing))
    _run(catalogue.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint))
    nothing = uploads.classify_upload_rows(spark.createDataFrame([], files_schema), rows.limit(0))
    sales = uploads.loaded_sales(nothing).withColumn("batch_id", F.lit(0).cast("long"))
    return spark.read.schema(sales.schema).parquet(sales_path).drop("batch_id")
