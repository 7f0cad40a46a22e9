"""Named shop warehouse queries over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.config import configure, run_folder
from meterline.plans import shop
from meterline.sources.raw import read_table
from meterline.sources.tables import materialize


def _customers(spark: SparkSession, folder: str) -> DataFrame:
    return shop.stage_customers(read_table(spark, folder, "shop_customers"))


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return shop.stage_orders(read_table(spark, folder, "shop_orders"))


def _payments(spark: SparkSession, folder: str) -> DataFrame:
    return shop.stage_payments(read_table(spark, folder, "shop_payments"))


def _order_fact(spark: SparkSession, folder: str) -> DataFrame:
    return shop.order_fact(_orders(spark, folder), _payments(spark, folder))


def stage_shop_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Staged shop customers."""
    configure(spark)
    return _customers(spark, folder)


def stage_shop_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Staged shop orders."""
    configure(spark)
    return _orders(spark, folder)


def stage_shop_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Staged shop payments in dollars."""
    configure(spark)
    return _payments(spark, folder)


def payment_amount_dollars(spark: SparkSession, folder: str) -> DataFrame:
    """Payment cents and dollars rounded to two places."""
    configure(spark)
    return shop.payment_amount_dollars(read_table(spark, folder, "shop_payments"))


def order_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The order fact, written as a table."""
    configure(spark)
    return materialize(_order_fact(spark, folder), f"{run_folder(spark, 'order_fact')}/fct_orders")


def customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension, written as a table."""
    configure(spark)
    dim = shop.customer_dimension(_customers(spark, folder), _orders(spark, folder), _order_fact(spark, folder))
    return materialize(dim, f"{run_folder(spark, 'customer_dimension')}/dim_customers")


def shop_source_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Failure counts of the shop's declared checks."""
    configure(spark)
    return shop.shop_source_checks(
        read_table(spark, folder, "shop_customers"),
        read_table(spark, folder, "shop_orders"),
        read_table(spark, folder, "shop_payments"),
    )
