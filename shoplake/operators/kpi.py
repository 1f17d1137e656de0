"""Several measures side by side under one set of groupings.

Each measure belongs to one fact and can only be sliced by the columns that
fact relates to: dates slice every fact, customers (country, segment) and
products (category, brand) slice sales, channel slices sales. A measure is
aggregated over the grouping columns its fact supports; for the others it
holds its total, so net sales by category subtracts all refunds from every
category. Facts are aggregated separately and only the results are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.star import Star
from shoplake.operators.views import calendar_join, with_calendar

DATE_COLUMNS = ["full_date", "year", "quarter", "month", "week_of_year"]
SLICERS = {
    "sales": set(DATE_COLUMNS) | {"channel", "country", "segment", "category", "brand"},
    "payments": set(DATE_COLUMNS),
    "returns": set(DATE_COLUMNS),
}

# measure name -> (fact, aggregate); counts of nothing are blank
MEASURES: dict[str, tuple[str, str]] = {
    "total_sales": ("sales", "sum(sales_amount)"),
    "total_orders": ("sales", "nullif(count(distinct order_id), 0)"),
    "total_units": ("sales", "sum(quantity)"),
    "aov": ("sales", "try_divide(cast(sum(sales_amount) as double), count(distinct order_id))"),
    "payments_amount": ("payments", "sum(amount)"),
    "payment_failed_count": ("payments", "nullif(count_if(payment_status = 'Failed'), 0)"),
    "payment_success_count": ("payments", "nullif(count_if(payment_status = 'Success'), 0)"),
    "payment_success_rate": ("payments", "try_divide(cast(count_if(payment_status = 'Success') as double), count(1))"),
    "failed_amount": ("payments", "sum(if(payment_status = 'Failed', amount, null))"),
    "avg_payment_amount": ("payments", "avg(cast(amount as double))"),
    "return_count": ("returns", "nullif(count(1), 0)"),
    "refund_amount": ("returns", "sum(refund_amount)"),
    "avg_refund": ("returns", "avg(cast(refund_amount as double))"),
}
# Measures over several facts, worked out from those above once they stand side by side.
COMBINED: dict[str, tuple[list[str], str]] = {
    "net_sales": (["total_sales", "refund_amount"],
                  "if(total_sales is null and refund_amount is null, null, "
                  "cast(coalesce(total_sales, 0) - coalesce(refund_amount, 0) as decimal(29,2)))"),
    "refund_pct_of_sales": (["refund_amount", "total_sales"], "try_divide(cast(refund_amount as double), total_sales)"),
    "return_rate": (["return_count", "total_orders"], "try_divide(cast(return_count as double), total_orders)"),
    "refund_per_order": (["refund_amount", "total_orders"], "try_divide(cast(refund_amount as double), total_orders)"),
}


def _fact(star: Star, name: str, by: list[str]) -> DataFrame:
    """The fact with the dimension columns ``by`` needs (only those it relates to)."""
    if name == "sales":
        df = star.fact_sales
        if {"country", "segment"} & set(by):
            df = df.join(star.dim_customer.select("customer_id", "country", "segment"), "customer_id", "left")
        if {"category", "brand"} & set(by):
            df = df.join(star.dim_product.select("product_id", "category", "brand"), "product_id", "left")
    else:
        df = star.fact_payments if name == "payments" else star.fact_returns
    if set(DATE_COLUMNS) & set(by):
        df = with_calendar(df) if name == "sales" else calendar_join(df, star.dim_date)
    return df


def kpi_table(star: Star, measures: list[str], by: list[str],
              filters: dict[str, list] | None = None) -> DataFrame:
    """One row per combination of ``by`` values seen in any fact, one column per measure.

    ``filters`` maps a column to its allowed values (a slicer). Like a
    grouping, a slicer only restricts the facts related to its column, so a
    channel slicer leaves refunds and payments whole.
    """
    filters = filters or {}
    groups: dict[str, list[str]] = {}
    for m in dict.fromkeys(x for m in measures for x in COMBINED.get(m, ([m],))[0]):
        groups.setdefault(MEASURES[m][0], []).append(m)
    result = None
    for fact, names in groups.items():
        keys = [c for c in by if c in SLICERS[fact]]
        slicers = {c: v for c, v in filters.items() if c in SLICERS[fact]}
        rows = _fact(star, fact, keys + [c for c in slicers if c not in keys])
        for column, values in slicers.items():
            rows = rows.filter(F.col(column).isin(list(values)))
        agg = rows.groupBy(*keys).agg(*[F.expr(MEASURES[n][1]).alias(n) for n in names])
        if result is None:
            result, result_keys = agg, keys
        elif keys == result_keys:
            result = (result.join(agg, keys, "full_outer") if keys
                      else _join_one(result, agg))
        elif set(keys) <= set(result_keys):
            # a coarser fact repeats its value on every finer row, and keeps the groups that only it has
            result = result.join(agg, keys, "full_outer") if keys else _join_one(result, agg)
        else:
            result = agg.join(result, result_keys, "full_outer") if result_keys else _join_one(agg, result)
            result_keys = keys
    return result.select(*[c for c in by if c in result.columns],
                         *[F.expr(COMBINED[m][1]).alias(m) if m in COMBINED else m for m in measures])


def _join_one(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach a one-row aggregate to every row (broadcast, bounded to one row)."""
    return (df.withColumn("_one", F.lit(1))
            .join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one", "left").drop("_one"))
