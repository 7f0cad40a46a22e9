"""The shop warehouse: staged customers, orders and payments, and two marts.

The order fact aggregates payments per order before joining, so the join
sees one payment row per order however many payments there were. The
customer dimension aggregates orders and order amounts per customer before
its two left joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.columns import cents_to_dollars
from meterline.operators.checks import (
    CheckReport,
    failing_group_total,
    failing_relationships,
    failing_unique,
)

# Order statuses the shop declares.
ORDER_STATUSES = ("completed", "shipped", "returned", "return_pending", "placed")

# Payment status that counts towards an order's amount.
SUCCESS = "success"

SHOP_MONEY = "decimal(38,2)"


def stage_customers(raw: DataFrame) -> DataFrame:
    """Customers with ``id`` as ``customer_id`` and both names as given."""
    return raw.select(F.col("id").alias("customer_id"), "first_name", "last_name")


def stage_orders(raw: DataFrame) -> DataFrame:
    """Orders with ids renamed; date and status as given."""
    return raw.select(
        F.col("id").alias("order_id"),
        F.col("user_id").alias("customer_id"),
        "order_date",
        "status",
    )


def stage_payments(raw: DataFrame) -> DataFrame:
    """Payments with columns renamed and cents turned into exact dollars."""
    return raw.select(
        F.col("id").alias("payment_id"),
        F.col("orderid").alias("order_id"),
        F.col("paymentmethod").alias("payment_method"),
        "status",
        (F.col("amount").cast("decimal(38,0)") / F.lit(100)).cast(SHOP_MONEY).alias("amount"),
        F.col("created").alias("created_at"),
    )


def payment_amount_dollars(raw: DataFrame, places: int = 2) -> DataFrame:
    """Each payment's cents and its dollars rounded to ``places`` decimals."""
    return raw.select(
        F.col("id").alias("payment_id"),
        F.col("amount").alias("cents"),
        cents_to_dollars(F.col("amount"), places).alias("dollars"),
    )


def order_fact(orders: DataFrame, payments: DataFrame, keep_order_id: bool = False) -> DataFrame:
    """Every staged order row with the sum of its successful payments.

    ``order_id`` comes from the payment side, so it is NULL for an order with
    no payment at all; ``keep_order_id`` takes the order's own id instead.
    The amount is 0 when no payment succeeded.
    """
    totals = payments.groupBy(F.col("order_id").alias("paid_order_id")).agg(
        F.sum(F.when(F.col("status") == SUCCESS, F.col("amount"))).alias("paid")
    )
    joined = orders.join(totals, orders["order_id"] == totals["paid_order_id"], "left")
    order_id = orders["order_id"] if keep_order_id else totals["paid_order_id"]
    return joined.select(
        orders["customer_id"],
        order_id.alias("order_id"),
        orders["order_date"],
        F.coalesce(F.col("paid"), F.lit(0).cast(SHOP_MONEY)).cast(SHOP_MONEY).alias("amount"),
    )


def customer_dimension(customers: DataFrame, orders: DataFrame, orders_fact: DataFrame) -> DataFrame:
    """Every customer with order dates, order count and lifetime value.

    The count is 0 and the lifetime value NULL for a customer with no order.
    """
    per_customer = orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("most_recent_order_date"),
        F.count("order_id").alias("number_of_orders"),
    )
    value = orders_fact.groupBy("customer_id").agg(
        F.sum("amount").cast(SHOP_MONEY).alias("lifetime_value")
    )
    return (
        customers.join(per_customer, "customer_id", "left")
        .join(value, "customer_id", "left")
        .select(
            "customer_id",
            "first_name",
            "last_name",
            "first_order_date",
            "most_recent_order_date",
            F.coalesce(F.col("number_of_orders"), F.lit(0).cast("long")).alias("number_of_orders"),
            "lifetime_value",
        )
    )


def shop_source_checks(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """The shop's declared source and data checks, every one an error when it fails."""
    report = CheckReport()
    report.row_check("customers_id_not_null", customers, F.col("id").isNull())
    report.frame_check("customers_id_unique", failing_unique(customers, "id"))
    report.row_check("orders_id_not_null", orders, F.col("id").isNull())
    report.frame_check("orders_id_unique", failing_unique(orders, "id"))
    report.frame_check(
        "orders_customer_exists", failing_relationships(orders, "user_id", customers, "id")
    )
    report.distinct_check(
        "orders_status_accepted", orders, "status", ~F.col("status").isin(list(ORDER_STATUSES))
    )
    report.row_check(
        "payments_not_before_2018", payments, F.col("created") < F.lit("2018-01-01").cast("date")
    )
    report.frame_check(
        "order_payment_total_not_negative", failing_group_total(payments, "orderid", "amount")
    )
    return report.report()
