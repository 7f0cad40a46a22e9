"""Shop staging, marts and checks against their reference SQL."""

from __future__ import annotations

import pytest

from meterline.jobs import shop as jobs
from meterline.plans import shop_sql as sql
from tests.compare import assert_same_rows

CASES = [
    ("stage_shop_customers", sql.STAGED_SHOP_CUSTOMERS_SQL),
    ("stage_shop_orders", sql.STAGED_SHOP_ORDERS_SQL),
    ("stage_shop_payments", sql.STAGED_SHOP_PAYMENTS_SQL),
    ("payment_amount_dollars", sql.PAYMENT_AMOUNT_DOLLARS_SQL),
    ("order_fact", sql.ORDER_FACT_SQL),
    ("customer_dimension", sql.CUSTOMER_DIMENSION_SQL),
    ("shop_source_checks", sql.SHOP_SOURCE_CHECKS_SQL),
]


@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, medium, duck_medium, name, reference):
    assert_same_rows(getattr(jobs, name)(spark, medium), duck_medium, reference)


@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, duck_odd, name, reference):
    assert_same_rows(getattr(jobs, name)(spark, odd), duck_odd, reference)
