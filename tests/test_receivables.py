"""Receivables over time against their DuckDB statements, and the sums that must hold."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tessera.operators import receivables as ops
from tessera.plans import receivables as r
from tests.oracle import assert_same

CASES = [
    (r.month_close, r.MONTH_CLOSE_SQL),
    (r.collection_curve, r.COLLECTION_CURVE_SQL),
    (r.settle_prepayments, r.SETTLE_PREPAYMENTS_SQL),
    (r.share_public_costs, r.SHARE_PUBLIC_COSTS_SQL),
    (r.unbilled_contract_months, r.UNBILLED_CONTRACT_MONTHS_SQL),
]


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    result = job(spark, base).persist()
    assert result.count() > 0
    assert_same(result, base, sql)
    result.unpersist()


def made_up_lines(spark, rows):
    """Order lines made up for the test: (id, order, month, total, balance, state)."""
    now = dt.datetime(2024, 1, 1)
    full = [(i, 1, o, None, 5, 1, None, m, "A", 1, s, Decimal(t), Decimal(0), Decimal(b), None, now, None) for i, o, m, t, b, s in rows]
    return spark.createDataFrame(full, """id long, tenant_id long, order_id long, relation_order_id long, shop_id long, product_id long,
        charge_object_code string, receivable_month string, type string, business_code int, state_c_f string,
        total_amount decimal(18,2), pay_amount decimal(18,2), balance_amount decimal(18,2), receivable_id long,
        create_time timestamp, update_time timestamp""")


def test_cents_left_over_go_to_the_largest_parts_cut_off(spark):
    lines = made_up_lines(spark, [(1, 1, "2024-01-01", "1.00", "0", "OPEN"), (2, 1, "2024-02-01", "-0.05", "0", "OPEN"),
                                  (3, 2, "2024-01-01", "9.99", "0", "OPEN"), (4, 1, "2024-03-01", "7", "0", "CANCELLED")])
    orders = spark.createDataFrame([(1, 1, 70, "PUBLICAREA"), (2, 1, 71, "PUBLICAREA")],
                                   "order_id long, tenant_id long, charge_object_id long, charge_object_type string")
    spaces = spark.createDataFrame(
        [(1, 70, 9, "PUBLICAREA", Decimal(5), 0), *[(i, 0, 9, "PLANHOUSE", Decimal(10), 0) for i in (2, 3, 4)],
         (5, 0, 9, "PLANHOUSE", Decimal(10), 1), (6, 0, 9, "PLANHOUSE", None, 0)],
        "id long, source_id long, building_id long, type string, build_area decimal(18,2), delete_flag int")
    got = {(x.receivable_month[:7], x.space_id): str(x.share) for x in ops.share_public_costs(lines, orders, spaces).collect()}
    assert got == {("2024-01", 2): "0.34", ("2024-01", 3): "0.33", ("2024-01", 4): "0.33", ("2024-02", 2): "-0.02",
                   ("2024-02", 3): "-0.02", ("2024-02", 4): "-0.01", ("2024-01", None): "9.99"}


def test_prepayments_pay_the_oldest_month_first(spark):
    lines = made_up_lines(spark, [(3, 1, "2024-01-01", "5", "5", "OPEN"), (1, 1, "2024-02-01", "4", "4", "OPEN"),
                                  (2, 1, "2024-02-01", "4", "4", "OPEN"), (4, 1, "2024-03-01", "4", "4", "OPEN")])
    orders = spark.createDataFrame([(1, 1, 8)], "order_id long, tenant_id long, user_id long")
    balances = spark.createDataFrame([(1, 8, Decimal(11)), (1, None, Decimal(50))], "tenant_id long, customer_id long, balance decimal(18,2)")
    got = sorted((x.order_line_id, int(x.applied), int(x.still_open), int(x.funds_left))
                 for x in ops.settle_prepayments(balances, lines, orders).collect())
    assert got == [(1, 4, 0, 2), (2, 2, 2, 0), (3, 5, 0, 6)]
