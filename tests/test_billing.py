"""Billing jobs against their DuckDB statements, on regular and odd data."""

from __future__ import annotations

import pytest

from tessera.plans import billing as b
from tests.oracle import assert_same

CASES = [
    (b.latest_line_version, b.LATEST_LINE_VERSION_SQL),
    (b.latest_bank_contract, b.LATEST_BANK_CONTRACT_SQL),
    (b.line_object_codes, b.LINE_OBJECT_CODES_SQL),
    (b.product_price_text, b.PRODUCT_PRICE_TEXT_SQL),
    (b.payment_serial_remap, b.PAYMENT_SERIAL_REMAP_SQL),
    (b.receipt_lists, b.RECEIPT_LISTS_SQL),
    (b.contract_terms, b.CONTRACT_TERMS_SQL),
    (b.advance_matches, b.ADVANCE_MATCHES_SQL),
    (b.monthly_project_receipts, b.MONTHLY_PROJECT_RECEIPTS_SQL),
    (b.late_payments, b.LATE_PAYMENTS_SQL),
    (b.payment_channel_mix, b.PAYMENT_CHANNEL_MIX_SQL),
    (b.order_line_checks, b.ORDER_LINE_CHECKS_SQL),
    (b.payment_orphans, b.PAYMENT_ORPHANS_SQL),
    (b.daily_indicators, b.DAILY_INDICATORS_SQL),
    (b.customer_statement, b.CUSTOMER_STATEMENT_SQL),
    (b.arrears_aging, b.ARREARS_AGING_SQL),
    (b.advance_balances, b.ADVANCE_BALANCES_SQL),
    (b.bank_collection_list, b.BANK_COLLECTION_LIST_SQL),
    (b.payment_reconciliation, b.PAYMENT_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, job, sql):
    assert_same(job(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_price_text_cases(spark):
    from pyspark.sql import functions as F

    from tessera.functions.codes import trim_decimal

    df = spark.createDataFrame([("100.500000",), ("100.000000",), ("0",), ("0.010000",), (None,)], "p string")
    got = [r[0] for r in df.select(trim_decimal(F.col("p").cast("decimal(18,6)"))).collect()]
    assert got == ["100.5", "100", "0", "0.01", None]


def test_object_code_parts(spark):
    from tessera.functions.codes import object_id, object_type

    df = spark.createDataFrame(
        [("PLANHOUSE|123",), ("CONTRACT|",), ("NOSEP",), ("A|12x",), (None,), ("A|99999999999999999999",)], "c string"
    )
    got = [(r[0], r[1]) for r in df.select(object_type("c"), object_id("c")).collect()]
    assert got == [("PLANHOUSE", 123), ("CONTRACT", None), ("NOSEP", None), ("A", None), (None, None), ("A", None)]


def test_arrears_aging_buckets(spark):
    import datetime as dt

    from tessera.operators.billing import arrears_aging

    # Order lines made up for the test: one line per age, plus a cancelled and a settled one.
    rows = [(i, 1, 1, None, 10, 1, "X|1", m, "NORMAL", 100101, state, "100.00", "0.00", bal, None, dt.datetime(2024, 1, 1),
             None) for i, m, state, bal in [
        (1, "2024-06-01", "UNPAID", "5.00"), (2, "2024-04-01", "UNPAID", "5.00"), (3, "2024-01-01", "UNPAID", "5.00"),
        (4, "2023-08-01", "UNPAID", "5.00"), (5, "2022-06-01", "UNPAID", "5.00"), (6, "2024-05-01", "CANCELLED", "5.00"),
        (7, "2024-05-01", "PAID", "0.00")]]
    schema = ("id bigint, tenant_id bigint, order_id bigint, relation_order_id bigint, shop_id bigint, product_id bigint, "
              "charge_object_code string, receivable_month string, type string, business_code int, state_c_f string, "
              "total_amount string, pay_amount string, balance_amount string, receivable_id bigint, "
              "create_time timestamp_ntz, update_time timestamp_ntz")
    from pyspark.sql import functions as F

    df = spark.createDataFrame(rows, schema)
    for c in ("total_amount", "pay_amount", "balance_amount"):
        df = df.withColumn(c, F.col(c).cast("decimal(18,2)"))
    got = {r.bucket: r.lines for r in arrears_aging(df, dt.date(2024, 6, 1)).collect()}
    assert got == {"current": 1, "1-3": 1, "4-6": 1, "7-12": 1, "over_12": 1}
