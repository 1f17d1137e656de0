"""Lazy composition of the layers for one run over a folder of extracts.

Properties build DataFrame plans only; nothing runs until a job acts on a
result, so a job that needs the sales fact never computes payments.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import history, silver, star
from shoplake.operators.star import Star
from shoplake.session import DEFAULT_RUN_TS, as_utc, use_utc
from shoplake.sources.extracts import EXTRACT_KEYS, read_table
from shoplake.sources.lake import Lake

DEFAULT_TODAY = date(2027, 1, 1)


class Run:
    """One run of the batch layers over the extracts in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str,
                 run_ts: datetime | str | None = None, today: date = DEFAULT_TODAY,
                 sources: dict[str, DataFrame] | None = None):
        use_utc(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.run_ts = as_utc(run_ts, DEFAULT_RUN_TS)
        self.today = today
        self.sources = sources or {}
        self.lake: Lake | None = None

    @classmethod
    def collected(cls, spark: SparkSession, data_dir: str, run_ts: datetime | str | None = None,
                  today: date = DEFAULT_TODAY) -> "Run":
        """A run over all states that the lake has taken in so far and those of the extracts.

        Extracts may hold only what is new. Jobs that replace a stored table
        start from here, so that they never lose what earlier loads brought.
        """
        run = cls(spark, data_dir, run_ts, today)
        run.lake = Lake.for_source(spark, data_dir)
        for table in EXTRACT_KEYS:
            if run.lake.has_current("bronze", table):
                new = run.extract(table)
                run.sources[table] = new.unionByName(run.lake.read_current("bronze", table).select(*new.columns))
        return run

    def extract(self, name: str) -> DataFrame:
        """An input table: a given frame (for example bronze) or the landed extract."""
        if name in self.sources:
            return self.sources[name]
        return read_table(self.spark, self.data_dir, name)

    # -- silver -----------------------------------------------------------
    @cached_property
    def silver_inventory(self) -> DataFrame:
        return silver.silver_inventory(self.extract("inventory"), self.run_ts)

    @cached_property
    def silver_orders(self) -> DataFrame:
        return silver.silver_orders(self.extract("shop_orders"), self.run_ts)

    @cached_property
    def silver_order_items(self) -> DataFrame:
        return silver.silver_order_items(self.extract("order_items"), self.run_ts)

    @cached_property
    def silver_payments(self) -> DataFrame:
        return silver.silver_payments(self.extract("payments"), self.run_ts)

    @cached_property
    def silver_returns(self) -> DataFrame:
        return silver.silver_returns(self.extract("product_returns"), self.run_ts)

    @cached_property
    def silver_customers(self) -> DataFrame:
        return silver.silver_customers(self.extract("customers"), self.run_ts)

    @cached_property
    def customer_history(self) -> DataFrame:
        states = history.customer_states(self.extract("customers"))
        if self.lake and self.lake.has_current("silver", "customer_states"):
            states = states.unionByName(self.lake.read_current("silver", "customer_states"))
        return history.versions_from_states(states)

    def clean(self, name: str) -> DataFrame:
        """The clean rows of a silver table."""
        keyed = {"orders": (silver.silver_orders, "shop_orders"),
                 "order_items": (silver.silver_order_items, "order_items"),
                 "returns": (silver.silver_returns, "product_returns")}
        if name in keyed:
            build, extract = keyed[name]
            return silver.clean_rows(build(self.extract(extract), self.run_ts, keep_null_keys=False))
        return silver.clean_rows(getattr(self, f"silver_{name}"))

    # -- gold ---------------------------------------------------------------
    @cached_property
    def fact_sales(self) -> DataFrame:
        return star.fact_sales(self.clean("orders"), self.clean("order_items"))

    @cached_property
    def fact_payments(self) -> DataFrame:
        return star.fact_payments(self.clean("payments"))

    @cached_property
    def fact_returns(self) -> DataFrame:
        return star.fact_returns(self.clean("returns"), self.clean("order_items"))

    @cached_property
    def dim_product(self) -> DataFrame:
        return star.dim_product(self.clean("inventory"))

    @cached_property
    def dim_customer(self) -> DataFrame:
        if self.lake:
            return star.dim_customer(history.customers_current(self.customer_history))
        return star.dim_customer(history.current_versions(self.extract("customers")))

    @cached_property
    def dim_date(self) -> DataFrame:
        """Calendar over the sales fact's date span."""
        return star.dim_date(self.fact_sales, self.today)

    @property
    def star(self) -> Star:
        """The star schema of this run. The run exposes the six tables as lazy
        attributes itself, so a job only builds the tables it touches."""
        return self  # same attributes as Star
