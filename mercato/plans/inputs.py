"""Lazy access to the raw exports under a folder and the star tables built from them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import star
from mercato.sources.raw import read_raw_table


class Marketplace:
    """Raw exports under ``root`` (``<root>/<name>.parquet``) and the star tables over
    them. Every attribute is a lazy DataFrame built on first use, so a job reads only the
    tables (and, through column pruning, the columns) it needs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._raw: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_raw_table(self.spark, self.root, name)
        return self._raw[name]

    def raw_tables(self, names) -> dict[str, DataFrame]:
        return {n: self.raw(n) for n in names}

    @cached_property
    def dim_seller(self) -> DataFrame:
        return star.dim_seller(self.raw("merchants"))

    @cached_property
    def dim_customer(self) -> DataFrame:
        return star.dim_customer(self.raw("shoppers"))

    @cached_property
    def dim_product(self) -> DataFrame:
        return star.dim_product(self.raw("products"), self.raw("category_names"))

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.raw("order_headers"))

    @cached_property
    def fact_orders(self) -> DataFrame:
        return star.fact_orders(self.raw("order_headers"))

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return star.fact_order_items(self.raw("order_lines"), self.fact_orders)

    @cached_property
    def fact_reviews(self) -> DataFrame:
        return star.fact_reviews(self.raw("order_reviews"))

    @cached_property
    def fact_payments(self) -> DataFrame:
        return star.fact_payments(self.raw("order_payments"))

    def star_tables(self) -> dict[str, DataFrame]:
        return {
            "dim_seller": self.dim_seller,
            "dim_product": self.dim_product,
            "dim_customer": self.dim_customer,
            "dim_date": self.dim_date,
            "fact_orders": self.fact_orders,
            "fact_order_items": self.fact_order_items,
            "fact_reviews": self.fact_reviews,
            "fact_payments": self.fact_payments,
        }

    @cached_property
    def seller_kpis(self) -> DataFrame:
        from mercato.operators.kpis import seller_kpis

        return seller_kpis(self.fact_order_items, self.dim_seller, self.fact_reviews)
