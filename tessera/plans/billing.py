"""Billing jobs over the synced order, payment and contract tables.

Each job reads the tables it needs from ``base`` (``<base>/<table>.parquet``)
and returns its result.  The ``*_SQL`` constants state the same results in
DuckDB SQL over views named like the tables; the test suite compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.functions.codes import trim_decimal
from tessera.operators import billing as ops
from tessera.sources.tables import Tables


def latest_line_version(spark: SparkSession, base: str) -> DataFrame:
    """Newest non-zero version of each order line per tenant."""
    t = Tables(spark, base)
    return ops.newest_line_versions(t.order_line, nonzero_only=True).select(
        "id", "tenant_id", "order_id", "shop_id", "product_id", "state_c_f", "total_amount", "pay_amount",
        "balance_amount", "version_time",
    )


def latest_bank_contract(spark: SparkSession, base: str) -> DataFrame:
    """Newest bank collection contract per project, customer and charged object."""
    t = Tables(spark, base)
    return ops.latest_bank_contracts(t.bank_contract).select(
        "project_id", "customer_id", "charge_object_id", "id", "bank_account", "create_time"
    )


def line_object_codes(spark: SparkSession, base: str) -> DataFrame:
    """Charged-object type and id, customer code and business object code per line."""
    t = Tables(spark, base)
    return ops.line_object_codes(t.order_line, t.user_order)


def product_price_text(spark: SparkSession, base: str) -> DataFrame:
    """Product prices as text without trailing fractional zeros."""
    t = Tables(spark, base)
    return t.product.select("id", "price", trim_decimal("price").alias("price_text"))


def payment_serial_remap(spark: SparkSession, base: str) -> DataFrame:
    """Booked serial and receivable month of every payment."""
    t = Tables(spark, base)
    return ops.payment_serial_remap(t.order_payment, t.order_line)


def receipt_lists(spark: SparkSession, base: str) -> DataFrame:
    """Receipt numbers and dates per payment serial, receivable month and product."""
    return ops.receipt_lists(Tables(spark, base).receipt_detail)


def contract_terms(spark: SparkSession, base: str) -> DataFrame:
    """Largest contracted area and price per contract, receivable and term."""
    return ops.contract_terms(Tables(spark, base).contract_line)


def advance_matches(spark: SparkSession, base: str) -> DataFrame:
    """Payments matched to advance usage lines."""
    t = Tables(spark, base)
    return ops.advance_matches(t.order_payment, t.advance_line)


def monthly_project_receipts(spark: SparkSession, base: str) -> DataFrame:
    """What each project received per payment month, in the nine payment measures."""
    t = Tables(spark, base)
    return ops.monthly_project_receipts(t.order_payment, t.order_line, t.advance_line).select(
        "month", "project_id", "actual_amount", "actual_cur_amount", "deduct_amount", "advance_amount",
        "advance_amount2", "real_charge", "red_amount", "penal_amount", "refund_amount",
    )


def late_payments(spark: SparkSession, base: str) -> DataFrame:
    """Payments filed under a month other than their pay-time month."""
    return ops.late_payments(Tables(spark, base).order_payment)


def payment_channel_mix(spark: SparkSession, base: str) -> DataFrame:
    """Payment count, amount and share per project, month, channel and pay way."""
    return ops.payment_channel_mix(Tables(spark, base).order_payment)


def order_line_checks(spark: SparkSession, base: str) -> DataFrame:
    """Data-quality report on the synced order lines, per project."""
    return ops.order_line_checks(Tables(spark, base).order_line)


def payment_orphans(spark: SparkSession, base: str) -> DataFrame:
    """Payments the payment detail cannot book, with the first reason."""
    t = Tables(spark, base)
    return ops.payment_orphans(t.order_payment, t.order_line)


def daily_indicators(spark: SparkSession, base: str) -> DataFrame:
    """Billed, paid, arrears and received amounts per day, tenant and project."""
    t = Tables(spark, base)
    return ops.daily_indicators(t.order_line, t.order_payment)


def customer_statement(spark: SparkSession, base: str) -> DataFrame:
    """Billed, paid, outstanding and received amounts per customer and month."""
    t = Tables(spark, base)
    return ops.customer_statement(t.order_line, t.user_order, t.order_payment)


def arrears_aging(spark: SparkSession, base: str) -> DataFrame:
    """Outstanding arrears per project by months overdue, as of the latest receivable month."""
    return ops.arrears_aging(Tables(spark, base).order_line)


def advance_balances(spark: SparkSession, base: str) -> DataFrame:
    """Prepayments per customer: paid in, used and left."""
    t = Tables(spark, base)
    return ops.advance_balances(t.advance_line, t.order_line, t.user_order)


def bank_collection_list(spark: SparkSession, base: str) -> DataFrame:
    """Open arrears per bank collection contract and account, for withholding."""
    t = Tables(spark, base)
    return ops.bank_collection_list(t.order_line, t.user_order, t.bank_contract)


def payment_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Order lines whose recorded paid amount and received payments disagree."""
    t = Tables(spark, base)
    return ops.payment_reconciliation(t.order_line, t.order_payment)


# --- DuckDB statements of the same results -------------------------------------------

_NEWEST_LINES = """
  SELECT * FROM (
    SELECT *, coalesce(update_time, create_time) AS version_time,
           row_number() OVER (PARTITION BY id, tenant_id
             ORDER BY coalesce(update_time, create_time) DESC NULLS LAST, pay_amount DESC NULLS LAST,
                      state_c_f DESC NULLS LAST, balance_amount DESC NULLS LAST, order_id, shop_id,
                      receivable_month, total_amount DESC NULLS LAST, product_id, type, business_code, charge_object_code,
                      receivable_id, relation_order_id) AS rn
    FROM order_line {where}) WHERE rn = 1
"""
_NONZERO = "WHERE coalesce(total_amount <> 0, false) OR coalesce(pay_amount <> 0, false) OR coalesce(balance_amount <> 0, false)"
NEWEST_NONZERO_LINES_SQL = _NEWEST_LINES.format(where=_NONZERO)
NEWEST_LINES_SQL = _NEWEST_LINES.format(where="")

LATEST_LINE_VERSION_SQL = f"""
SELECT id, tenant_id, order_id, shop_id, product_id, state_c_f, total_amount, pay_amount, balance_amount, version_time
FROM ({NEWEST_NONZERO_LINES_SQL})
"""

LATEST_BANK_CONTRACT_SQL = """
SELECT project_id, customer_id, charge_object_id, id, bank_account, create_time FROM (
  SELECT *, row_number() OVER (PARTITION BY project_id, customer_id, charge_object_id
                               ORDER BY create_time DESC, id DESC) AS rn
  FROM bank_contract) WHERE rn = 1
"""

LINE_OBJECT_CODES_SQL = """
SELECT l.id, l.order_id, l.charge_object_code,
       CASE WHEN l.charge_object_code IS NULL THEN NULL
            WHEN strpos(l.charge_object_code, '|') = 0 THEN l.charge_object_code
            ELSE substr(l.charge_object_code, 1, strpos(l.charge_object_code, '|') - 1) END AS object_type,
       CASE WHEN regexp_full_match(substr(l.charge_object_code, strpos(l.charge_object_code, '|') + 1), '[0-9]+')
                 AND strpos(l.charge_object_code, '|') > 0
            THEN try_cast(substr(l.charge_object_code, strpos(l.charge_object_code, '|') + 1) AS BIGINT) END AS object_id,
       u.user_type || '|' || CAST(u.user_id AS VARCHAR) AS customer_code,
       CASE WHEN l.charge_object_code LIKE '%CONTRACT%' THEN 'CONTRACT|' || u.contract_no
            ELSE l.charge_object_code END AS object_code
FROM (SELECT DISTINCT id, order_id, tenant_id, charge_object_code FROM order_line) l
LEFT JOIN user_order u ON l.order_id = u.order_id AND l.tenant_id = u.tenant_id
"""

PRODUCT_PRICE_TEXT_SQL = """
SELECT id, price,
       CASE WHEN price IS NULL THEN NULL
            ELSE rtrim(rtrim(CAST(price AS VARCHAR), '0'), '.') END AS price_text
FROM product
"""

PAYMENT_SERIAL_REMAP_SQL = f"""
SELECT p.id, p.serial_no,
       CASE WHEN starts_with(p.source_serial_no, '14') THEN p.source_serial_no ELSE p.serial_no END AS booked_serial,
       CASE WHEN starts_with(p.serial_no, '14') THEN strftime(date_trunc('month', p.pay_time), '%Y-%m-%d')
            ELSE l.receivable_month END AS booked_month
FROM order_payment p
LEFT JOIN ({NEWEST_LINES_SQL}) l ON p.order_line_id = l.id AND p.tenant_id = l.tenant_id
"""

RECEIPT_LISTS_SQL = """
SELECT serial_no, receivable_month, product_id,
       coalesce(string_agg(receipt_no, ',' ORDER BY create_time, receipt_no), '') AS receipt_nos,
       coalesce(string_agg(strftime(create_time, '%Y-%m-%d'), ',' ORDER BY create_time, receipt_no), '') AS receipt_dates,
       substr(coalesce(string_agg(strftime(create_time, '%Y-%m-%d'), ',' ORDER BY create_time, receipt_no), ''), 1, 10)
         AS first_receipt_date
FROM (SELECT DISTINCT serial_no, receivable_month, product_id, receipt_no, create_time FROM receipt_detail)
GROUP BY ALL
"""

CONTRACT_TERMS_SQL = """
SELECT contract_id, receivable_id, start_date, end_date,
       max(contract_item_area) AS contract_item_area, max(contract_item_price) AS contract_item_price
FROM contract_line
WHERE delete_flag = 0 AND receivable_id IS NOT NULL AND receivable_id <> 0
GROUP BY ALL
"""

_DISTINCT_ADVANCES = """(SELECT DISTINCT advance_id, order_line_id, tenant_id, product_id, amount,
                                current_month_real_charge FROM advance_line)"""

ADVANCE_MATCHES_SQL = f"""
SELECT p.id AS payment_id, a.advance_id, a.product_id, p.amount, a.amount AS advance_amount,
       a.current_month_real_charge
FROM order_payment p JOIN {_DISTINCT_ADVANCES} a
  ON p.order_line_id = a.order_line_id AND p.tenant_id = a.tenant_id AND p.amount = abs(a.amount)
"""

_BOOKED = "(100101, 100201, 200101, 200201, 100301, 100401, 100402, 100403)"

MONTHLY_PROJECT_RECEIPTS_SQL = f"""
SELECT p.month, p.project_id,
  CAST(sum(CASE WHEN l.type <> 'REFUND' AND p.pay_way <> 'DEDUCT-ADVANCE' THEN p.amount ELSE 0 END) AS DECIMAL(18,2)) AS actual_amount,
  CAST(sum(CASE WHEN l.type NOT IN ('PENAL','ADVANCE','REFUND') THEN p.amount ELSE 0 END) AS DECIMAL(18,2)) AS actual_cur_amount,
  CAST(sum(CASE WHEN p.pay_way = 'DEDUCT-ADVANCE' THEN p.amount ELSE 0 END) AS DECIMAL(18,2)) AS deduct_amount,
  CAST(sum(CASE WHEN l.type = 'ADVANCE' AND NOT starts_with(p.serial_no, '14') THEN p.amount ELSE 0 END) AS DECIMAL(18,2)) AS advance_amount,
  CAST(sum(CASE WHEN NOT starts_with(p.serial_no, '14') THEN coalesce(a.amount, 0) ELSE 0 END) AS DECIMAL(18,2)) AS advance_amount2,
  CAST(sum(coalesce(a.current_month_real_charge, 0)) AS DECIMAL(18,2)) AS real_charge,
  CAST(sum(CASE WHEN l.type = 'REDHEDGE' THEN p.amount ELSE 0 END) AS DECIMAL(18,2)) AS red_amount,
  CAST(sum(CASE WHEN l.type = 'PENAL' THEN p.amount ELSE 0 END) AS DECIMAL(18,2)) AS penal_amount,
  CAST(sum(CASE WHEN l.type = 'REFUND' THEN p.amount ELSE 0 END) AS DECIMAL(18,2)) AS refund_amount
FROM order_payment p
JOIN ({NEWEST_NONZERO_LINES_SQL}) l ON p.order_line_id = l.id AND p.tenant_id = l.tenant_id
LEFT JOIN {_DISTINCT_ADVANCES} a
  ON p.order_line_id = a.order_line_id AND p.tenant_id = a.tenant_id AND p.amount = abs(a.amount)
WHERE l.state_c_f <> 'CANCELLED' AND l.business_code IN {_BOOKED}
  AND p.pay_channel IS NOT NULL AND p.pay_channel <> 'TEMP_TO_ADVANCE'
GROUP BY p.month, p.project_id
"""

LATE_PAYMENTS_SQL = """
SELECT id, month, pay_time,
       CAST((year(month) * 12 + month(month)) - (year(pay_time) * 12 + month(pay_time)) AS INTEGER) AS months_late
FROM order_payment
WHERE month <> CAST(date_trunc('month', pay_time) AS DATE)
"""

PAYMENT_CHANNEL_MIX_SQL = """
SELECT project_id, month, pay_channel, pay_way, n, amount,
       CASE WHEN sum(amount) OVER (PARTITION BY project_id, month) <> 0
            THEN CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY project_id, month) AS DOUBLE) END AS share
FROM (SELECT project_id, month, pay_channel, pay_way, count(*) AS n, CAST(sum(amount) AS DECIMAL(18,2)) AS amount
      FROM order_payment GROUP BY ALL)
"""

ORDER_LINE_CHECKS_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM order_line GROUP BY ALL),
per_line AS (
  SELECT shop_id, id, tenant_id, sum(n) AS rows, count(*) AS versions,
         sum(CASE WHEN charge_object_code IS NULL OR NOT regexp_full_match(charge_object_code, '.+\\|[0-9]+')
                  THEN n ELSE 0 END) AS bad_codes,
         sum(CASE WHEN business_code IS NULL THEN n ELSE 0 END) AS null_business_codes,
         sum(CASE WHEN balance_amount IS NULL OR total_amount - pay_amount <> balance_amount THEN n ELSE 0 END) AS mismatches
  FROM d GROUP BY shop_id, id, tenant_id)
SELECT shop_id, CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(rows) - sum(versions) AS BIGINT) AS exact_repeats,
       CAST(count(*) FILTER (WHERE versions > 1) AS BIGINT) AS multi_version_lines,
       CAST(sum(bad_codes) AS BIGINT) AS bad_codes, CAST(sum(null_business_codes) AS BIGINT) AS null_business_codes,
       CAST(sum(mismatches) AS BIGINT) AS mismatches
FROM per_line GROUP BY shop_id
"""

PAYMENT_ORPHANS_SQL = f"""
SELECT * FROM (
  SELECT p.id, p.month, p.order_line_id, p.amount,
         CASE WHEN l.id IS NULL THEN 'no_line'
              WHEN l.state_c_f = 'CANCELLED' THEN 'cancelled'
              WHEN p.pay_channel IS NULL OR p.pay_channel = 'TEMP_TO_ADVANCE' THEN 'channel'
              WHEN l.business_code IS NULL OR l.business_code NOT IN {_BOOKED} THEN 'business_code' END AS reason
  FROM order_payment p
  LEFT JOIN ({NEWEST_NONZERO_LINES_SQL}) l ON p.order_line_id = l.id AND p.tenant_id = l.tenant_id)
WHERE reason IS NOT NULL
"""

DAILY_INDICATORS_SQL = f"""
WITH b AS (
  SELECT CAST(create_time AS DATE) AS day, tenant_id, shop_id AS project_id,
         sum(total_amount) AS billed, sum(pay_amount) AS paid, sum(balance_amount) AS arrears
  FROM ({NEWEST_LINES_SQL}) WHERE state_c_f <> 'CANCELLED' GROUP BY ALL),
r AS (SELECT CAST(pay_time AS DATE) AS day, tenant_id, project_id, sum(amount) AS received
      FROM order_payment GROUP BY ALL)
SELECT coalesce(b.day, r.day) AS day, coalesce(b.tenant_id, r.tenant_id) AS tenant_id,
       coalesce(b.project_id, r.project_id) AS project_id,
       CAST(coalesce(b.billed, 0) AS DECIMAL(18,2)) AS billed_amount,
       CAST(coalesce(b.paid, 0) AS DECIMAL(18,2)) AS paid_amount,
       CAST(coalesce(b.arrears, 0) AS DECIMAL(18,2)) AS arrears_amount,
       CAST(coalesce(r.received, 0) AS DECIMAL(18,2)) AS received_amount,
       CASE WHEN coalesce(b.billed, 0) <> 0 THEN CAST(coalesce(b.paid, 0) AS DOUBLE) / CAST(b.billed AS DOUBLE) END AS paid_ratio
FROM b FULL OUTER JOIN r
  ON b.day IS NOT DISTINCT FROM r.day AND b.tenant_id IS NOT DISTINCT FROM r.tenant_id
 AND b.project_id IS NOT DISTINCT FROM r.project_id
"""

CUSTOMER_STATEMENT_SQL = f"""
WITH lines AS (SELECT l.*, u.user_id AS customer_id FROM ({NEWEST_LINES_SQL}) l
               LEFT JOIN user_order u ON l.order_id = u.order_id AND l.tenant_id = u.tenant_id
               WHERE l.state_c_f <> 'CANCELLED'),
b AS (SELECT customer_id, receivable_month AS month, sum(total_amount) AS billed, sum(pay_amount) AS paid,
             sum(balance_amount) AS outstanding FROM lines GROUP BY ALL),
owners AS (SELECT DISTINCT o.id AS order_line_id, o.tenant_id, u.user_id AS customer_id
           FROM order_line o JOIN user_order u ON o.order_id = u.order_id AND o.tenant_id = u.tenant_id),
c AS (SELECT w.customer_id, strftime(p.month, '%Y-%m-%d') AS month, sum(p.amount) AS received
      FROM order_payment p JOIN owners w ON p.order_line_id = w.order_line_id AND p.tenant_id = w.tenant_id
      GROUP BY ALL)
SELECT coalesce(b.customer_id, c.customer_id) AS customer_id, coalesce(b.month, c.month) AS month,
       CAST(coalesce(b.billed, 0) AS DECIMAL(18,2)) AS billed, CAST(coalesce(b.paid, 0) AS DECIMAL(18,2)) AS paid,
       CAST(coalesce(b.outstanding, 0) AS DECIMAL(18,2)) AS outstanding,
       CAST(coalesce(c.received, 0) AS DECIMAL(18,2)) AS received
FROM b FULL OUTER JOIN c ON b.customer_id IS NOT DISTINCT FROM c.customer_id AND b.month IS NOT DISTINCT FROM c.month
"""

ADVANCE_BALANCES_SQL = """
WITH a AS (SELECT DISTINCT advance_id, order_line_id, tenant_id, amount FROM advance_line),
l AS (SELECT id, tenant_id, min(order_id) AS order_id FROM order_line GROUP BY ALL),
j AS (SELECT a.*, u.user_id AS customer_id FROM a
      LEFT JOIN l ON a.order_line_id = l.id AND a.tenant_id = l.tenant_id
      LEFT JOIN user_order u ON l.order_id = u.order_id AND l.tenant_id = u.tenant_id)
SELECT tenant_id, customer_id, count(DISTINCT advance_id) AS n_advances,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(18,2)) AS paid_in,
       CAST(coalesce(-sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(18,2)) AS used,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS balance
FROM j GROUP BY ALL
"""

BANK_COLLECTION_LIST_SQL = f"""
WITH b AS (SELECT * FROM bank_contract
           QUALIFY row_number() OVER (PARTITION BY project_id, customer_id, charge_object_id
                                      ORDER BY create_time DESC, id DESC) = 1)
SELECT b.id AS contract_id, b.project_id, b.customer_id, b.charge_object_id, b.bank_account,
       count(*) FILTER (WHERE l.balance_amount <> 0) AS n_lines,
       min(l.receivable_month) FILTER (WHERE l.balance_amount <> 0) AS first_month,
       CAST(sum(l.balance_amount) AS DECIMAL(18,2)) AS amount
FROM ({NEWEST_LINES_SQL}) l
JOIN user_order u ON l.order_id = u.order_id AND l.tenant_id = u.tenant_id
JOIN b ON b.project_id = l.shop_id AND b.customer_id = u.user_id AND b.charge_object_id = u.charge_object_id
WHERE l.state_c_f <> 'CANCELLED' AND b.bank_account IS NOT NULL
GROUP BY ALL HAVING sum(l.balance_amount) > 0
"""

PAYMENT_RECONCILIATION_SQL = f"""
SELECT l.id AS order_line_id, l.tenant_id, l.shop_id AS project_id, l.state_c_f AS state, l.pay_amount,
       CAST(coalesce(sum(p.amount), 0) AS DECIMAL(18,2)) AS received_amount,
       CAST(l.pay_amount - coalesce(sum(p.amount), 0) AS DECIMAL(18,2)) AS difference,
       count(p.id) AS n_payments, max(p.pay_time) AS last_pay_time
FROM ({NEWEST_LINES_SQL}) l
LEFT JOIN order_payment p ON p.order_line_id = l.id AND p.tenant_id = l.tenant_id
GROUP BY l.id, l.tenant_id, l.shop_id, l.state_c_f, l.pay_amount
HAVING l.pay_amount <> coalesce(sum(p.amount), 0)
"""

ARREARS_AGING_SQL = f"""
WITH l AS (SELECT *, CAST(try_strptime(receivable_month, '%Y-%m-%d') AS DATE) AS m FROM ({NEWEST_LINES_SQL})
           WHERE state_c_f <> 'CANCELLED' AND balance_amount > 0),
a AS (SELECT *, (year(r) * 12 + month(r)) - (year(m) * 12 + month(m)) AS age
      FROM l, (SELECT max(m) AS r FROM l WHERE m IS NOT NULL) WHERE m IS NOT NULL)
SELECT shop_id AS project_id,
       CASE WHEN age <= 0 THEN 'current' WHEN age <= 3 THEN '1-3' WHEN age <= 6 THEN '4-6'
            WHEN age <= 12 THEN '7-12' ELSE 'over_12' END AS bucket,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(balance_amount) AS DECIMAL(18,2)) AS arrears
FROM a GROUP BY ALL
"""
