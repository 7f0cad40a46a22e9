"""Reference SQL for the shop models, in DuckDB's dialect, over the raw shop tables."""

from __future__ import annotations

STAGED_SHOP_CUSTOMERS_SQL = """SELECT id AS customer_id, first_name, last_name FROM shop_customers"""

STAGED_SHOP_ORDERS_SQL = """SELECT id AS order_id, user_id AS customer_id, order_date, status FROM shop_orders"""

STAGED_SHOP_PAYMENTS_SQL = """SELECT id AS payment_id, orderid AS order_id, paymentmethod AS payment_method, status,
       CAST(CAST(amount AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS amount, created AS created_at
FROM shop_payments"""

PAYMENT_AMOUNT_DOLLARS_SQL = """SELECT id AS payment_id, amount AS cents,
       CAST(round(CAST(amount AS DECIMAL(38,2)) / 100, 2) AS DECIMAL(16,2)) AS dollars
FROM shop_payments"""

_ORDER_FACT_CTE = f"""orders AS ({STAGED_SHOP_ORDERS_SQL}),
payments AS ({STAGED_SHOP_PAYMENTS_SQL}),
order_payments AS (
    SELECT order_id, sum(CASE WHEN status = 'success' THEN amount END) AS total_amount
    FROM payments GROUP BY order_id),
order_fact AS (
    SELECT o.customer_id, p.order_id, o.order_date, COALESCE(p.total_amount, 0) AS amount
    FROM orders o LEFT JOIN order_payments p ON o.order_id = p.order_id)"""

ORDER_FACT_SQL = f"""WITH {_ORDER_FACT_CTE}
SELECT customer_id, order_id, order_date, CAST(amount AS DECIMAL(38,2)) AS amount FROM order_fact"""

CUSTOMER_DIMENSION_SQL = f"""WITH {_ORDER_FACT_CTE},
customers AS ({STAGED_SHOP_CUSTOMERS_SQL}),
customer_orders AS (
    SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS most_recent_order_date,
           count(order_id) AS number_of_orders
    FROM orders GROUP BY customer_id),
customer_payments AS (
    SELECT customer_id, sum(amount) AS lifetime_value FROM order_fact GROUP BY customer_id)
SELECT c.customer_id, c.first_name, c.last_name, co.first_order_date, co.most_recent_order_date,
       COALESCE(co.number_of_orders, 0) AS number_of_orders,
       CAST(cp.lifetime_value AS DECIMAL(38,2)) AS lifetime_value
FROM customers c
LEFT JOIN customer_orders co USING (customer_id)
LEFT JOIN customer_payments cp USING (customer_id)"""

SHOP_SOURCE_CHECKS_SQL = """WITH counts AS (
    SELECT 'customers_id_not_null' AS check_name, (SELECT count(*) FROM shop_customers WHERE id IS NULL) AS failures
    UNION ALL SELECT 'customers_id_unique',
        (SELECT count(*) FROM (SELECT id FROM shop_customers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
    UNION ALL SELECT 'orders_id_not_null', (SELECT count(*) FROM shop_orders WHERE id IS NULL)
    UNION ALL SELECT 'orders_id_unique',
        (SELECT count(*) FROM (SELECT id FROM shop_orders WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
    UNION ALL SELECT 'orders_customer_exists',
        (SELECT count(*) FROM shop_orders o WHERE o.user_id IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.id = o.user_id))
    UNION ALL SELECT 'orders_status_accepted',
        (SELECT count(DISTINCT status) FROM shop_orders WHERE status IS NOT NULL
           AND status NOT IN ('completed', 'shipped', 'returned', 'return_pending', 'placed'))
    UNION ALL SELECT 'payments_not_before_2018', (SELECT count(*) FROM shop_payments WHERE created < DATE '2018-01-01')
    UNION ALL SELECT 'order_payment_total_not_negative',
        (SELECT count(*) FROM (SELECT orderid FROM shop_payments GROUP BY orderid HAVING sum(amount) < 0)))
SELECT check_name, CAST(failures AS BIGINT) AS failures, 'error' AS severity,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'error' END AS status
FROM counts"""
