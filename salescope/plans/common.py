"""Inputs shared by the jobs: the clean sales table and the customer profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.functions.sales import clean_sales
from salescope.functions.session import read_table
from salescope.operators.scoring import customer_profiles


def sales_from(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid invoice lines of the ``invoice_lines`` table with revenue and profit."""
    return clean_sales(read_table(spark, base_dir, "invoice_lines"))


def profiles_from(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer profiles over the valid invoice lines."""
    return customer_profiles(sales_from(spark, base_dir))
