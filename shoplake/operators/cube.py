"""Monthly sales for every combination of slicers, with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import date_from_key, safe_div
from shoplake.operators.star import Star

SLICERS = ["channel", "country", "segment", "category"]
MEASURES = ["total_sales", "total_orders", "total_units", "aov", "repeat_customers", "sales_prior_year"]


def order_categories(star: Star) -> DataFrame:
    """Sales and units per order and product category, with the month and the order's own slicers.

    Customers and products that their dimension lacks have null attributes; no line is dropped.
    """
    lines = (star.fact_sales.join(star.dim_product.select("product_id", "category"), "product_id", "left")
             .groupBy("order_id", "category")
             .agg(F.first("date_key").alias("date_key"), F.first("customer_id").alias("customer_id"),
                  F.first("channel").alias("channel"), F.sum("sales_amount").cast("decimal(28,2)").alias("sales"),
                  F.sum("quantity").alias("units")))
    return (lines.join(star.dim_customer.select("customer_id", "country", "segment"), "customer_id", "left")
            .select(F.trunc(date_from_key("date_key"), "month").alias("month"), "order_id", "customer_id", *SLICERS,
                    "sales", "units"))


def sales_cube(orders: DataFrame) -> DataFrame:
    """All 16 subsets of the slicers from the rows of :func:`order_categories`.

    Orders are counted without gathering their ids: every order is first one
    row, or one per category where that is a slicer, and then part of one row
    per customer. Only these few rows are copied for the subsets, and a customer
    whose row counts two orders or more is a repeat customer of the slice.
    """
    totals = [F.sum("sales").alias("sales"), F.sum("units").alias("units")]
    place = ["month", "customer_id", "country", "segment"]
    whole = orders.groupBy(*place, "channel", "order_id").agg(*totals)
    cube = None
    for rows, extra in ((whole, []), (whole, ["channel"]), (orders, ["category"]), (orders, ["channel", "category"])):
        each = rows.groupBy(*place, *extra).agg(F.count(F.lit(1)).alias("orders"), *totals)
        sets = [["month", *extra, *more] for more in ([], ["country"], ["segment"], ["country", "segment"])]
        used = [s for s in SLICERS if s in extra or s in place]
        names = F.concat_ws(",", *[F.when(F.grouping(s) == 0, F.lit(s)) for s in used])
        part = each.groupingSets([[F.col(c) for c in s] for s in sets], "month", *used).agg(
            names.alias("sliced_by"), F.sum("sales").cast("decimal(28,2)").alias("total_sales"),
            F.sum("orders").alias("total_orders"), F.sum("units").alias("total_units"),
            F.count_if(F.col("orders") > 1).alias("repeat_customers"))
        part = part.select("month", "sliced_by", *[F.col(s) if s in used else F.lit(None).cast("string").alias(s) for s in SLICERS],
                           "total_sales", "total_orders", "total_units", "repeat_customers")
        cube = part if cube is None else cube.unionByName(part)
    return cube


def with_prior_year(cube: DataFrame) -> DataFrame:
    """Add the average order value and the sales of the same slice twelve months earlier."""
    slice_ = ["month", "sliced_by", *SLICERS]
    measures = [c for c in cube.columns if c not in slice_]
    now = cube.select(*slice_, F.struct(*measures).alias("now"), F.lit(None).cast("decimal(28,2)").alias("prior"))
    later = cube.select(F.add_months("month", 12).alias("month"), *slice_[1:], F.lit(None).cast(now.schema["now"].dataType).alias("now"),
                        F.col("total_sales").alias("prior"))
    # grouping takes nulls as equal, which a join would not
    both = now.unionByName(later).groupBy(*slice_).agg(F.max("now").alias("now"), F.max("prior").alias("sales_prior_year"))
    return (both.filter("now IS NOT NULL").select(*slice_, "now.*", "sales_prior_year")
            .withColumn("aov", safe_div(F.col("total_sales"), F.col("total_orders"))).select(*slice_, *MEASURES))
