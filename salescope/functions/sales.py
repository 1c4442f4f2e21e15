"""Column rules for valid sales lines, revenue and profit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"
PROFIT = "decimal(38,4)"

# Product code whose profit is a flat share of revenue instead of price minus cost.
FLAT_MARGIN_CODE = "SVC-FLAT"
# Share of revenue booked as profit for the flat-margin product and for
# sales files that carry no cost column.
DEFAULT_MARGIN = 0.25


def is_valid_line(cost_required: bool = True) -> Column:
    """True for a sales line that can be analysed.

    Required fields present, quantity and price positive; when costs are
    known, the cost must be present and positive too.
    """
    cond = (
        F.col("customer_id").isNotNull()
        & F.col("stock_code").isNotNull()
        & F.col("ts").isNotNull()
        & F.col("quantity").isNotNull()
        & F.col("unit_price").isNotNull()
        & (F.col("quantity") > 0)
        & (F.col("unit_price") > 0)
    )
    if cost_required:
        cond = cond & F.col("unit_cost").isNotNull() & (F.col("unit_cost") > 0)
    return cond


def is_flat_margin(code_col: str = "stock_code", flat_codes: tuple[str, ...] = (FLAT_MARGIN_CODE,)) -> Column:
    """True for products whose profit is a flat share of revenue (case and outer spaces ignored)."""
    return F.upper(F.trim(F.col(code_col))).isin(list(flat_codes))


def revenue_expr() -> Column:
    return (F.col("quantity") * F.col("unit_price")).cast(MONEY)


def net_profit_expr(margin: float = DEFAULT_MARGIN, flat_codes: tuple[str, ...] = (FLAT_MARGIN_CODE,)) -> Column:
    """revenue - quantity * cost, or margin * revenue for flat-margin products."""
    revenue = F.col("quantity") * F.col("unit_price")
    by_cost = revenue - F.col("quantity") * F.col("unit_cost")
    flat = F.lit(margin).cast("decimal(4,2)") * revenue
    return F.when(is_flat_margin(flat_codes=flat_codes), flat).otherwise(by_cost).cast(PROFIT)


def clean_sales(invoice_lines: DataFrame, margin: float = DEFAULT_MARGIN,
                flat_codes: tuple[str, ...] = (FLAT_MARGIN_CODE,)) -> DataFrame:
    """Valid invoice lines with ``revenue`` and ``net_profit`` added.

    Repeated lines stay repeated. Returns, zero prices, guest sales and lines
    without a positive cost are dropped. Codes and categories are kept as stored.
    The filter sits directly on the scan so Parquet pushdown applies.
    """
    return (invoice_lines
            .filter(is_valid_line())
            .withColumns({"revenue": revenue_expr(),
                          "net_profit": net_profit_expr(margin, flat_codes)}))
