"""Receivables over time: monthly closings, collection speed, settlement of prepayments,
shared costs and unbilled contract months.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named
like the tables; the test suite compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import billing
from tessera.operators import receivables as ops
from tessera.plans import records
from tessera.plans.billing import ADVANCE_BALANCES_SQL, NEWEST_LINES_SQL
from tessera.sources.tables import Tables


def month_close(spark: SparkSession, base: str) -> DataFrame:
    """Opening arrears, billed, received and closing arrears of every project and month."""
    t = Tables(spark, base)
    return ops.month_close(t.order_line, t.order_payment)


def collection_curve(spark: SparkSession, base: str) -> DataFrame:
    """How much of each project's month was collected by how many months after it fell due."""
    t = Tables(spark, base)
    return ops.collection_curve(t.order_line, t.order_payment)


def settle_prepayments(spark: SparkSession, base: str) -> DataFrame:
    """What customers' prepayments pay of their open lines, oldest month first."""
    t = Tables(spark, base)
    balances = billing.advance_balances(t.advance_line, t.order_line, t.user_order)
    return ops.settle_prepayments(balances, t.order_line, t.user_order)


def share_public_costs(spark: SparkSession, base: str) -> DataFrame:
    """Each planned house's share of what its building's public areas cost per month."""
    t = Tables(spark, base)
    return ops.share_public_costs(t.order_line, t.user_order, records.space_dim(spark, base))


def unbilled_contract_months(spark: SparkSession, base: str) -> DataFrame:
    """Stretches of months in which a contract ran without being billed."""
    t = Tables(spark, base)
    return ops.unbilled_contract_months(t.contract_line, t.order_line, t.user_order)


# --- DuckDB statements of the same results -------------------------------------------

_LINES = f"l AS (SELECT *, CAST(receivable_month AS DATE) AS due FROM ({NEWEST_LINES_SQL}) WHERE state_c_f <> 'CANCELLED')"

MONTH_CLOSE_SQL = f"""
WITH {_LINES},
moves AS (SELECT shop_id, due AS m, total_amount AS billed, 0 AS received FROM l
          UNION ALL
          SELECT l.shop_id, p.month, 0, p.amount FROM order_payment p
          JOIN l ON l.id = p.order_line_id AND l.tenant_id = p.tenant_id),
months AS (SELECT shop_id, CAST(unnest(generate_series(min(m), (SELECT max(m) FROM moves), INTERVAL 1 MONTH)) AS DATE) AS m
           FROM moves GROUP BY shop_id)
SELECT c.shop_id AS project_id, CAST(c.m AS VARCHAR) AS month,
       CAST(coalesce(sum(billed - received) FILTER (WHERE v.m < c.m), 0) AS DECIMAL(18,2)) AS opening,
       CAST(coalesce(sum(billed) FILTER (WHERE v.m = c.m), 0) AS DECIMAL(18,2)) AS billed,
       CAST(coalesce(sum(received) FILTER (WHERE v.m = c.m), 0) AS DECIMAL(18,2)) AS received,
       CAST(sum(billed - received) AS DECIMAL(18,2)) AS closing
FROM months c JOIN moves v ON v.shop_id = c.shop_id AND v.m <= c.m
GROUP BY c.shop_id, c.m
"""

COLLECTION_CURVE_SQL = f"""
WITH {_LINES},
billed AS (SELECT shop_id, receivable_month, sum(total_amount) AS billed FROM l GROUP BY ALL),
paid AS (SELECT l.shop_id, l.receivable_month, datediff('month', l.due, p.month) AS k, p.amount
         FROM order_payment p JOIN l ON l.id = p.order_line_id AND l.tenant_id = p.tenant_id),
points AS (SELECT shop_id, receivable_month, k FROM paid UNION SELECT shop_id, receivable_month, 0 FROM billed)
SELECT b.shop_id AS project_id, b.receivable_month, CAST(c.k AS INTEGER) AS months_after, CAST(b.billed AS DECIMAL(18,2)) AS billed,
       CAST(coalesce(sum(p.amount) FILTER (WHERE p.k = c.k), 0) AS DECIMAL(18,2)) AS received,
       CAST(coalesce(sum(p.amount), 0) AS DECIMAL(18,2)) AS collected,
       CASE WHEN b.billed <> 0 THEN CAST(coalesce(sum(p.amount), 0) AS DOUBLE) / CAST(b.billed AS DOUBLE) END AS rate
FROM points c JOIN billed b USING (shop_id, receivable_month)
LEFT JOIN paid p ON p.shop_id = c.shop_id AND p.receivable_month = c.receivable_month AND p.k <= c.k
GROUP BY b.shop_id, b.receivable_month, c.k, b.billed
"""

SETTLE_PREPAYMENTS_SQL = f"""
WITH {_LINES},
funds AS (SELECT tenant_id, customer_id, balance FROM ({ADVANCE_BALANCES_SQL}) WHERE balance > 0 AND customer_id IS NOT NULL),
due AS (SELECT l.id, l.tenant_id, f.customer_id, l.receivable_month, l.balance_amount, f.balance,
               sum(l.balance_amount) OVER (PARTITION BY l.tenant_id, f.customer_id ORDER BY l.receivable_month, l.id) AS upto
        FROM l JOIN user_order u ON u.order_id = l.order_id AND u.tenant_id = l.tenant_id
        JOIN funds f ON f.tenant_id = u.tenant_id AND f.customer_id = u.user_id WHERE l.balance_amount > 0)
SELECT id AS order_line_id, tenant_id, customer_id, receivable_month,
       CAST(least(balance_amount, balance - upto + balance_amount) AS DECIMAL(18,2)) AS applied,
       CAST(greatest(0, upto - balance) AS DECIMAL(18,2)) AS still_open,
       CAST(greatest(0, balance - upto) AS DECIMAL(18,2)) AS funds_left
FROM due WHERE balance - upto + balance_amount > 0
"""

SHARE_PUBLIC_COSTS_SQL = f"""
WITH space AS ({records.SPACE_DIM_SQL}), {_LINES},
area AS (SELECT source_id, arg_min(building_id, id) AS building_id FROM space WHERE type = 'PUBLICAREA' GROUP BY source_id),
cost AS (SELECT a.building_id, l.receivable_month, CAST(sum(l.total_amount) AS DECIMAL(18,2)) AS cost
         FROM l JOIN user_order u ON u.order_id = l.order_id AND u.tenant_id = l.tenant_id AND u.charge_object_type = 'PUBLICAREA'
         LEFT JOIN area a ON a.source_id = u.charge_object_id GROUP BY ALL HAVING sum(l.total_amount) <> 0),
part AS (SELECT c.*, s.id AS space_id, CAST(abs(c.cost) * 100 AS HUGEINT) AS cents, CAST(s.build_area * 100 AS HUGEINT) AS size,
                sum(CAST(s.build_area * 100 AS HUGEINT)) OVER (PARTITION BY c.building_id, c.receivable_month) AS total
         FROM cost c LEFT JOIN space s ON s.building_id = c.building_id AND s.type = 'PLANHOUSE' AND s.delete_flag = 0 AND s.build_area > 0),
cut AS (SELECT *, CAST(cents * size // total AS HUGEINT) AS whole, CAST(cents * size % total AS HUGEINT) AS rest FROM part),
share AS (SELECT *, whole + CASE WHEN row_number() OVER (PARTITION BY building_id, receivable_month ORDER BY rest DESC, space_id)
                 <= cents - sum(whole) OVER (PARTITION BY building_id, receivable_month) THEN 1 ELSE 0 END AS own FROM cut)
SELECT building_id, receivable_month, space_id, cost,
       CASE WHEN space_id IS NULL THEN cost ELSE CAST(CAST(own AS DECIMAL(18,2)) / 100 * sign(cost) AS DECIMAL(18,2)) END AS share
FROM share
"""

UNBILLED_CONTRACT_MONTHS_SQL = f"""
WITH {_LINES},
months AS (SELECT unnest(generate_series(min(CAST(receivable_month AS DATE)), max(CAST(receivable_month AS DATE)), INTERVAL 1 MONTH)) AS m
           FROM order_line),
gap AS (SELECT DISTINCT c.contract_id, m FROM contract_line c
        JOIN months ON c.start_date < m + INTERVAL 1 MONTH AND coalesce(c.end_date, DATE '9999-12-31') >= m
        WHERE c.delete_flag = 0 AND c.start_date <= coalesce(c.end_date, DATE '9999-12-31')
          AND NOT EXISTS (SELECT 1 FROM l JOIN user_order u ON u.order_id = l.order_id AND u.tenant_id = l.tenant_id
                          WHERE u.charge_object_type = 'CONTRACT' AND u.charge_object_id = c.contract_id
                            AND l.due = m AND l.total_amount > 0)),
run AS (SELECT *, m - to_months(CAST(row_number() OVER (PARTITION BY contract_id ORDER BY m) AS INTEGER)) AS r FROM gap)
SELECT contract_id, strftime(min(m), '%Y-%m-%d') AS from_month, strftime(max(m), '%Y-%m-%d') AS to_month,
       CAST(count(*) AS INTEGER) AS n_months
FROM run GROUP BY contract_id, r
"""
