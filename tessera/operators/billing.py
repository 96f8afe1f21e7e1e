"""Billing operators over order lines, payments, advances, receipts and contracts.

Every function takes DataFrames and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import codes
from tessera.operators.relational import full_outer_by_keys, latest_per_key, ordered_join, sum_when

LINE_KEYS = ("id", "tenant_id")


def version_time() -> F.Column:
    """Time of an order line version: update time, else create time."""
    return F.coalesce(F.col("update_time"), F.col("create_time"))


def _line_order():
    return [
        version_time().desc_nulls_last(),
        F.col("pay_amount").desc_nulls_last(),
        F.col("state_c_f").desc_nulls_last(),
        F.col("balance_amount").desc_nulls_last(),
        F.col("order_id").asc_nulls_last(),
        F.col("shop_id").asc_nulls_last(),
        F.col("receivable_month").asc_nulls_last(),
        F.col("total_amount").desc_nulls_last(),
        # Remaining columns only make the choice deterministic.
        F.col("product_id").asc_nulls_last(),
        F.col("type").asc_nulls_last(),
        F.col("business_code").asc_nulls_last(),
        F.col("charge_object_code").asc_nulls_last(),
        F.col("receivable_id").asc_nulls_last(),
        F.col("relation_order_id").asc_nulls_last(),
    ]


def newest_line_versions(order_line: DataFrame, nonzero_only: bool) -> DataFrame:
    """Newest version per (id, tenant_id): latest update-or-create time, then larger
    paid amount, then state in descending text order.  With ``nonzero_only``
    versions whose three amounts are all zero or NULL are ignored first."""
    lines = order_line
    if nonzero_only:
        lines = lines.where(codes.any_nonzero("total_amount", "pay_amount", "balance_amount"))
    return latest_per_key(lines, LINE_KEYS, _line_order()).withColumn("version_time", version_time())


def latest_bank_contracts(bank_contract: DataFrame) -> DataFrame:
    """Newest bank collection contract per (project, customer, object); ties to the larger id."""
    return latest_per_key(
        bank_contract,
        ["project_id", "customer_id", "charge_object_id"],
        [F.col("create_time").desc_nulls_last(), F.col("id").desc_nulls_last()],
    )


def line_object_codes(order_line: DataFrame, user_order: DataFrame) -> DataFrame:
    lines = order_line.select("id", "order_id", "tenant_id", "charge_object_code").distinct()
    orders = user_order.select("order_id", "tenant_id", "user_type", "user_id", "contract_no")
    j = lines.join(orders, ["order_id", "tenant_id"], "left")
    return j.select(
        "id", "order_id", "charge_object_code",
        codes.object_type("charge_object_code").alias("object_type"),
        codes.object_id("charge_object_code").alias("object_id"),
        codes.customer_code("user_type", "user_id").alias("customer_code"),
        codes.business_object_code("charge_object_code", "contract_no").alias("object_code"),
    )


def receipt_lists(receipt_detail: DataFrame) -> DataFrame:
    """Receipt numbers and dates per (serial, receivable month, product), in time order."""
    r = receipt_detail.select("serial_no", "receivable_month", "product_id", "receipt_no", "create_time").distinct()
    order = [F.col("create_time"), F.col("receipt_no")]
    agg = r.groupBy("serial_no", "receivable_month", "product_id").agg(
        ordered_join(F.col("receipt_no"), order).alias("receipt_nos"),
        ordered_join(F.date_format("create_time", "yyyy-MM-dd"), order).alias("receipt_dates"),
    )
    return agg.withColumn("first_receipt_date", F.substring("receipt_dates", 1, 10))


def contract_terms(contract_line: DataFrame) -> DataFrame:
    """Largest area and price per contract, receivable and term over live lines."""
    live = contract_line.where(
        (F.col("delete_flag") == 0) & F.col("receivable_id").isNotNull() & (F.col("receivable_id") != 0)
    )
    return live.groupBy("contract_id", "receivable_id", "start_date", "end_date").agg(
        F.max("contract_item_area").alias("contract_item_area"),
        F.max("contract_item_price").alias("contract_item_price"),
    )


def distinct_advances(advance_line: DataFrame) -> DataFrame:
    return advance_line.select(
        "advance_id", "order_line_id", "tenant_id", "product_id", "amount", "current_month_real_charge"
    ).distinct()


def match_advances(payments: DataFrame, advances: DataFrame, how: str = "left") -> DataFrame:
    """Payments joined to distinct advance lines on line, tenant and |advance amount|.

    Each match repeats the payment, so an advance listed under two products
    books the payment twice, as the source system does."""
    a = advances.select(
        F.col("advance_id"), F.col("order_line_id").alias("_a_line"), F.col("tenant_id").alias("_a_tenant"),
        F.col("product_id").alias("advance_product_id"), F.col("amount").alias("advance_amount"),
        F.col("current_month_real_charge"),
    )
    cond = (
        (payments["order_line_id"] == a["_a_line"])
        & (payments["tenant_id"] == a["_a_tenant"])
        & (payments["amount"] == F.abs(a["advance_amount"]))
    )
    return payments.join(a, cond, how).drop("_a_line", "_a_tenant")


def advance_matches(order_payment: DataFrame, advance_line: DataFrame) -> DataFrame:
    p = order_payment.select(F.col("id").alias("payment_id"), "order_line_id", "tenant_id", "amount")
    m = match_advances(p, distinct_advances(advance_line), "inner")
    return m.select(
        "payment_id", "advance_id", F.col("advance_product_id").alias("product_id"), "amount",
        "advance_amount", "current_month_real_charge",
    )


def bookable(state: str, business_code: str) -> F.Column:
    """Payments the detail books: live line, booked business code, real channel."""
    return (
        (F.col(state) != "CANCELLED")
        & F.col(business_code).isin(*codes.BOOKED_BUSINESS_CODES)
        & F.col("pay_channel").isNotNull()
        & (F.col("pay_channel") != codes.ADVANCE_TRANSFER_CHANNEL)
    )


def payment_measures(line_type: str = "type", state: str = "state_c_f") -> list:
    """The nine payment measures (each adds 0 when its test is false or NULL)."""
    t, pay_way, amount = F.col(line_type), F.col("pay_way"), F.col("amount")
    live = F.col(state) != "CANCELLED"
    own_serial = ~codes.starts_with("serial_no", codes.SELF_BOOKED_SERIAL_PREFIX)
    return [
        sum_when(live & (t != "REFUND") & (pay_way != "DEDUCT-ADVANCE"), amount, "actual_amount"),
        sum_when(live & ~t.isin("PENAL", "ADVANCE", "REFUND"), amount, "actual_cur_amount"),
        sum_when(live & (pay_way == "DEDUCT-ADVANCE"), amount, "deduct_amount"),
        sum_when(live & (t == "ADVANCE") & own_serial, amount, "advance_amount"),
        sum_when(live & own_serial, F.coalesce(F.col("advance_amount"), F.lit(0)), "advance_amount2"),
        sum_when(live, F.coalesce(F.col("current_month_real_charge"), F.lit(0)), "real_charge"),
        sum_when(live & (t == "REDHEDGE"), amount, "red_amount"),
        sum_when(live & (t == "PENAL"), amount, "penal_amount"),
        sum_when(live & (t == "REFUND"), amount, "refund_amount"),
    ]


def monthly_project_receipts(order_payment: DataFrame, order_line: DataFrame, advance_line: DataFrame) -> DataFrame:
    lines = newest_line_versions(order_line, nonzero_only=True).select(
        F.col("id").alias("order_line_id"), "tenant_id", "type", "state_c_f", "business_code"
    )
    pay = order_payment.select("month", "project_id", "order_line_id", "tenant_id", "serial_no", "pay_way",
                               "pay_channel", "amount")
    booked = pay.join(lines, ["order_line_id", "tenant_id"], "inner").where(
        bookable("state_c_f", "business_code")
    )
    with_adv = match_advances(booked, distinct_advances(advance_line), "left")
    return with_adv.groupBy("month", "project_id").agg(*payment_measures())


def payment_serial_remap(order_payment: DataFrame, order_line: DataFrame) -> DataFrame:
    lines = newest_line_versions(order_line, nonzero_only=False).select(
        F.col("id").alias("order_line_id"), "tenant_id", "receivable_month"
    )
    p = order_payment.select("id", "order_line_id", "tenant_id", "serial_no", "source_serial_no", "pay_time")
    j = p.join(lines, ["order_line_id", "tenant_id"], "left")
    return j.select(
        "id", "serial_no",
        codes.booked_serial("serial_no", "source_serial_no").alias("booked_serial"),
        codes.booked_month("serial_no", "pay_time", "receivable_month").alias("booked_month"),
    )


def late_payments(order_payment: DataFrame) -> DataFrame:
    pay_month = F.trunc(F.to_date("pay_time"), "month")
    late = order_payment.where(F.col("month") != pay_month)
    months = (F.year("month") * 12 + F.month("month")) - (F.year(pay_month) * 12 + F.month(pay_month))
    return late.select("id", "month", "pay_time", months.cast("int").alias("months_late"))


def payment_channel_mix(order_payment: DataFrame) -> DataFrame:
    g = order_payment.groupBy("project_id", "month", "pay_channel", "pay_way").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").cast("decimal(18,2)").alias("amount")
    )
    total = F.sum("amount").over(Window.partitionBy("project_id", "month"))
    share = F.when(total != 0, F.col("amount").cast("double") / total.cast("double"))
    return g.withColumn("share", share)


def order_line_checks(order_line: DataFrame) -> DataFrame:
    """Data-quality counts per project over all synced order-line rows.

    Rows are hash-partitioned once by (shop, line, tenant); the distinct-row
    and per-line counts then reuse that partitioning without another shuffle.
    """
    cols = order_line.columns
    by_line = order_line.repartition("shop_id", "id", "tenant_id")
    distinct_rows = by_line.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    bad_code = F.col("charge_object_code").isNull() | ~F.col("charge_object_code").rlike(r"^.+\|[0-9]+$")
    mismatch = F.col("balance_amount").isNull() | (
        (F.col("total_amount") - F.col("pay_amount")) != F.col("balance_amount")
    )
    per_line = distinct_rows.groupBy("shop_id", "id", "tenant_id").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.sum(F.when(bad_code, F.col("_n")).otherwise(0)).alias("bad_codes"),
        F.sum(F.when(F.col("business_code").isNull(), F.col("_n")).otherwise(0)).alias("null_business_codes"),
        F.sum(F.when(mismatch, F.col("_n")).otherwise(0)).alias("mismatches"),
    )
    return per_line.groupBy("shop_id").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        (F.sum("rows") - F.sum("versions")).cast("bigint").alias("exact_repeats"),
        F.count_if(F.col("versions") > 1).cast("bigint").alias("multi_version_lines"),
        F.sum("bad_codes").cast("bigint").alias("bad_codes"),
        F.sum("null_business_codes").cast("bigint").alias("null_business_codes"),
        F.sum("mismatches").cast("bigint").alias("mismatches"),
    )


def payment_orphans(order_payment: DataFrame, order_line: DataFrame) -> DataFrame:
    lines = newest_line_versions(order_line, nonzero_only=True).select(
        F.col("id").alias("order_line_id"), "tenant_id", "state_c_f", "business_code", F.lit(True).alias("_has")
    )
    p = order_payment.select("id", "month", "order_line_id", "tenant_id", "amount", "pay_channel")
    j = p.join(lines, ["order_line_id", "tenant_id"], "left")
    reason = (
        F.when(F.col("_has").isNull(), "no_line")
        .when(F.col("state_c_f") == "CANCELLED", "cancelled")
        .when(F.col("pay_channel").isNull() | (F.col("pay_channel") == codes.ADVANCE_TRANSFER_CHANNEL), "channel")
        .when(F.col("business_code").isNull() | ~F.col("business_code").isin(*codes.BOOKED_BUSINESS_CODES),
              "business_code")
    )
    return j.select("id", "month", "order_line_id", "amount", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def daily_indicators(order_line: DataFrame, order_payment: DataFrame) -> DataFrame:
    lines = newest_line_versions(order_line, nonzero_only=False).where(F.col("state_c_f") != "CANCELLED")
    billed = lines.groupBy(
        F.to_date("create_time").alias("day"), "tenant_id", F.col("shop_id").alias("project_id")
    ).agg(
        F.sum("total_amount").alias("billed_amount"),
        F.sum("pay_amount").alias("paid_amount"),
        F.sum("balance_amount").alias("arrears_amount"),
    )
    received = order_payment.groupBy(F.to_date("pay_time").alias("day"), "tenant_id", "project_id").agg(
        F.sum("amount").alias("received_amount")
    )
    j = full_outer_by_keys(billed, received, ["day", "tenant_id", "project_id"])
    z = F.lit(0)
    billed_c = F.coalesce(F.col("billed_amount"), z)
    paid_c = F.coalesce(F.col("paid_amount"), z)
    return j.select(
        "day", "tenant_id", "project_id",
        billed_c.cast("decimal(18,2)").alias("billed_amount"),
        paid_c.cast("decimal(18,2)").alias("paid_amount"),
        F.coalesce(F.col("arrears_amount"), z).cast("decimal(18,2)").alias("arrears_amount"),
        F.coalesce(F.col("received_amount"), z).cast("decimal(18,2)").alias("received_amount"),
        F.when(billed_c != 0, paid_c.cast("double") / billed_c.cast("double")).alias("paid_ratio"),
    )


def customer_statement(order_line: DataFrame, user_order: DataFrame, order_payment: DataFrame) -> DataFrame:
    orders = user_order.select("order_id", "tenant_id", F.col("user_id").alias("customer_id"))
    lines = newest_line_versions(order_line, nonzero_only=False).where(F.col("state_c_f") != "CANCELLED")
    billed = (
        lines.join(orders, ["order_id", "tenant_id"], "left")
        .groupBy("customer_id", F.col("receivable_month").alias("month"))
        .agg(F.sum("total_amount").alias("billed"), F.sum("pay_amount").alias("paid"),
             F.sum("balance_amount").alias("outstanding"))
    )
    owners = (
        order_line.select(F.col("id").alias("order_line_id"), "tenant_id", "order_id").distinct()
        .join(orders, ["order_id", "tenant_id"], "inner")
        .select("order_line_id", "tenant_id", "customer_id").distinct()
    )
    cash = (
        order_payment.select("order_line_id", "tenant_id", "month", "amount")
        .join(owners, ["order_line_id", "tenant_id"], "inner")
        .groupBy("customer_id", F.date_format("month", "yyyy-MM-dd").alias("month"))
        .agg(F.sum("amount").alias("received"))
    )
    j = full_outer_by_keys(billed, cash, ["customer_id", "month"])
    z = F.lit(0)
    return j.select(
        "customer_id", "month",
        *[F.coalesce(F.col(c), z).cast("decimal(18,2)").alias(c) for c in ("billed", "paid", "outstanding", "received")],
    )


def advance_balances(advance_line: DataFrame, order_line: DataFrame, user_order: DataFrame) -> DataFrame:
    """What each customer holds in prepayments: paid in, used and left.

    An advance counts once, however many products list it.  Its customer is the
    one of its order line's order (the smallest order id when versions of the
    line disagree); advances without one are summed under a NULL customer."""
    advances = advance_line.select("advance_id", "order_line_id", "tenant_id", "amount").distinct()
    orders = order_line.groupBy(F.col("id").alias("order_line_id"), "tenant_id").agg(F.min("order_id").alias("order_id"))
    owners = orders.join(
        user_order.select("order_id", "tenant_id", F.col("user_id").alias("customer_id")), ["order_id", "tenant_id"]
    ).drop("order_id")
    amount = F.col("amount")
    g = advances.join(owners, ["order_line_id", "tenant_id"], "left").groupBy("tenant_id", "customer_id").agg(
        F.count_distinct("advance_id").alias("n_advances"),
        sum_when(amount > 0, amount, "paid_in"),
        sum_when(amount < 0, -amount, "used"),
    )
    return g.withColumn("balance", (F.col("paid_in") - F.col("used")).cast("decimal(18,2)"))


def bank_collection_list(order_line: DataFrame, user_order: DataFrame, bank_contract: DataFrame) -> DataFrame:
    """Open arrears per bank collection contract, for the bank to withhold.

    Only the newest contract of a project, customer and object collects; when
    it has no bank account, its arrears are left out.  Balances are summed per
    object before they meet the contracts."""
    lines = newest_line_versions(order_line, nonzero_only=False).where(F.col("state_c_f") != "CANCELLED")
    orders = user_order.select("order_id", "tenant_id", F.col("user_id").alias("customer_id"), "charge_object_id")
    open_line = F.col("balance_amount") != 0
    due = lines.join(orders, ["order_id", "tenant_id"]).groupBy(
        F.col("shop_id").alias("project_id"), "customer_id", "charge_object_id"
    ).agg(
        F.count_if(open_line).alias("n_lines"),
        F.min(F.when(open_line, F.col("receivable_month"))).alias("first_month"),
        F.sum("balance_amount").cast("decimal(18,2)").alias("amount"),
    ).where(F.col("amount") > 0)
    contracts = latest_bank_contracts(bank_contract).where(F.col("bank_account").isNotNull()).select(
        F.col("id").alias("contract_id"), "project_id", "customer_id", "charge_object_id", "bank_account")
    return due.join(contracts, ["project_id", "customer_id", "charge_object_id"]).select(
        "contract_id", "project_id", "customer_id", "charge_object_id", "bank_account", "n_lines", "first_month",
        "amount")


def payment_reconciliation(order_line: DataFrame, order_payment: DataFrame) -> DataFrame:
    """Order lines whose recorded paid amount differs from the payments received for them."""
    lines = newest_line_versions(order_line, nonzero_only=False).select(
        F.col("id").alias("order_line_id"), "tenant_id", F.col("shop_id").alias("project_id"),
        F.col("state_c_f").alias("state"), "pay_amount")
    received = order_payment.groupBy("order_line_id", "tenant_id").agg(
        F.sum("amount").alias("_received"), F.count(F.lit(1)).alias("_n"), F.max("pay_time").alias("last_pay_time"))
    j = lines.join(received, ["order_line_id", "tenant_id"], "left").select(
        "order_line_id", "tenant_id", "project_id", "state", "pay_amount",
        F.coalesce(F.col("_received"), F.lit(0)).cast("decimal(18,2)").alias("received_amount"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_payments"), "last_pay_time")
    difference = (F.col("pay_amount") - F.col("received_amount")).cast("decimal(18,2)")
    return j.withColumn("difference", difference).where(F.col("difference") != 0).select(
        "order_line_id", "tenant_id", "project_id", "state", "pay_amount", "received_amount", "difference",
        "n_payments", "last_pay_time")


# Age buckets of outstanding arrears, in months after the receivable month.
AGING_BUCKETS = (("current", None, 0), ("1-3", 1, 3), ("4-6", 4, 6), ("7-12", 7, 12), ("over_12", 13, None))


def arrears_aging(order_line: DataFrame, as_of=None) -> DataFrame:
    """Outstanding arrears per project and age bucket.

    Lines are the newest version per (id, tenant), not cancelled, with a
    positive balance.  Age is the number of whole months from the receivable
    month to ``as_of`` (a month-start date; by default the latest receivable
    month among those lines, found by a scalar subquery)."""
    lines = newest_line_versions(order_line, nonzero_only=False).where(
        (F.col("state_c_f") != "CANCELLED") & (F.col("balance_amount") > 0))
    month = F.to_date(F.try_to_timestamp(F.col("receivable_month"), F.lit("yyyy-MM-dd")))
    lines = lines.withColumn("_m", month).where(F.col("_m").isNotNull())
    ref = F.lit(as_of) if as_of is not None else lines.select(F.max("_m")).scalar()
    age = (F.year(ref) * 12 + F.month(ref)) - (F.year("_m") * 12 + F.month("_m"))
    bucket = None
    for name, lo, hi in AGING_BUCKETS:
        cond = (age >= lo if lo is not None else F.lit(True)) & (age <= hi if hi is not None else F.lit(True))
        bucket = F.when(cond, name) if bucket is None else bucket.when(cond, name)
    return lines.groupBy(F.col("shop_id").alias("project_id"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"), F.sum("balance_amount").cast("decimal(18,2)").alias("arrears"))
