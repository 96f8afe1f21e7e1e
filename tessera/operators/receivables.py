"""What is billed and received over time: closings, collection, settlement, shared costs and gaps.

All of it starts from the newest version of each order line that isn't cancelled,
so repeated and superseded rows change nothing.  Months are dates of their first day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.billing import newest_line_versions

MONEY = "decimal(18,2)"
UP_TO_HERE = (Window.unboundedPreceding, Window.currentRow)


def counted_lines(order_line: DataFrame) -> DataFrame:
    """Newest version of each line, cancelled ones left out, with its month as a date."""
    lines = newest_line_versions(order_line, nonzero_only=False).where("state_c_f <> 'CANCELLED'")
    return lines.withColumn("due", F.to_date("receivable_month"))


def _received(lines: DataFrame, order_payment: DataFrame) -> DataFrame:
    """Payments of ``lines`` with the line's project and month; those of one line and month are summed first."""
    paid = order_payment.groupBy("order_line_id", "tenant_id", F.trunc("month", "month").alias("paid_in")).agg(
        F.sum("amount").alias("amount"))
    return paid.join(lines.select(F.col("id").alias("order_line_id"), "tenant_id", "shop_id", "receivable_month", "due"),
                     ["order_line_id", "tenant_id"])


def month_close(order_line: DataFrame, order_payment: DataFrame) -> DataFrame:
    """Opening arrears, billed, received and closing arrears of each project and month, without gaps."""
    lines = counted_lines(order_line)
    none = F.lit(0).cast(MONEY)
    moves = lines.select("shop_id", F.col("due").alias("month"), F.col("total_amount").alias("billed"), none.alias("received"))
    moves = moves.unionByName(_received(lines, order_payment).select(
        "shop_id", F.col("paid_in").alias("month"), none.alias("billed"), F.col("amount").alias("received")))
    moved = moves.groupBy("shop_id", "month").agg(F.sum("billed").alias("billed"), F.sum("received").alias("received"))
    last = moved.select(F.max("month")).scalar()
    calendar = moved.groupBy("shop_id").agg(F.min("month").alias("_first")).select(
        "shop_id", F.explode(F.sequence("_first", last, F.expr("interval 1 month"))).alias("month"))
    all_months = calendar.join(moved, ["shop_id", "month"], "left").fillna(0, ["billed", "received"])
    closing = F.sum(F.col("billed") - F.col("received")).over(Window.partitionBy("shop_id").orderBy("month").rowsBetween(*UP_TO_HERE))
    return all_months.withColumn("closing", closing).select(
        F.col("shop_id").alias("project_id"), F.col("month").cast("string").alias("month"),
        (F.col("closing") - F.col("billed") + F.col("received")).cast(MONEY).alias("opening"),
        *[F.col(c).cast(MONEY).alias(c) for c in ("billed", "received", "closing")])


def collection_curve(order_line: DataFrame, order_payment: DataFrame) -> DataFrame:
    """Collected share of each project's receivable month, by months since it fell due."""
    lines = counted_lines(order_line)
    cohort = ["shop_id", "receivable_month"]
    billed = lines.groupBy(*cohort).agg(F.sum("total_amount").alias("billed"))
    after = (F.year("paid_in") - F.year("due")) * 12 + F.month("paid_in") - F.month("due")
    paid = _received(lines, order_payment).select(*cohort, after.cast("int").alias("months_after"), "amount")
    due_month = billed.select(*cohort, F.lit(0).alias("months_after"), F.lit(0).cast(MONEY).alias("amount"))
    received = paid.unionByName(due_month).groupBy(*cohort, "months_after").agg(F.sum("amount").alias("received"))
    collected = F.sum("received").over(Window.partitionBy(*cohort).orderBy("months_after").rowsBetween(*UP_TO_HERE))
    return received.withColumn("collected", collected).join(billed, cohort).select(
        F.col("shop_id").alias("project_id"), "receivable_month", "months_after",
        *[F.col(c).cast(MONEY).alias(c) for c in ("billed", "received", "collected")],
        F.when(F.col("billed") != 0, F.col("collected").cast("double") / F.col("billed").cast("double")).alias("rate"))


def settle_prepayments(balances: DataFrame, order_line: DataFrame, user_order: DataFrame) -> DataFrame:
    """Pay open lines from their customers' prepayments (``advance_balances``), oldest month first.

    Arrears are summed by month before single lines are looked at, so a
    customer with very many lines is settled month by month in separate tasks,
    and months beyond the funds drop out early."""
    customer = ["tenant_id", "customer_id"]
    funds = balances.where("balance > 0 AND customer_id IS NOT NULL").select(*customer, F.col("balance").alias("funds"))
    owners = user_order.select("order_id", "tenant_id", F.col("user_id").alias("customer_id"))
    due = counted_lines(order_line).where("balance_amount > 0").join(owners, ["order_id", "tenant_id"]).select(
        F.col("id").alias("order_line_id"), *customer, "receivable_month", "balance_amount")
    months = due.groupBy(*customer, "receivable_month").agg(F.sum("balance_amount").alias("_due"))
    earlier = Window.partitionBy(*customer).orderBy("receivable_month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.join(funds, customer).withColumn(
        "_left", F.col("funds") - F.coalesce(F.sum("_due").over(earlier), F.lit(0))).where("_left > 0")
    before = Window.partitionBy(*customer, "receivable_month").orderBy("order_line_id").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("_left") - F.coalesce(F.sum("balance_amount").over(before), F.lit(0))
    paid = due.join(months.drop("_due", "funds"), [*customer, "receivable_month"]).withColumn("_left", left).where("_left > 0")
    applied = F.least(F.col("balance_amount").cast("decimal(38,2)"), F.col("_left").cast("decimal(38,2)"))
    return paid.withColumn("applied", applied).select(
        "order_line_id", *customer, "receivable_month", F.col("applied").cast(MONEY).alias("applied"),
        (F.col("balance_amount") - F.col("applied")).cast(MONEY).alias("still_open"),
        (F.col("_left") - F.col("applied")).cast(MONEY).alias("funds_left"))


def _cents(amount: str) -> Column:
    return (F.col(amount) * 100).cast("decimal(18,0)")


def share_public_costs(order_line: DataFrame, user_order: DataFrame, spaces: DataFrame) -> DataFrame:
    """Costs of public areas shared among their building's planned houses by built area.

    Shares are worked out in whole cents; those left over by rounding down go to
    the largest parts cut off, so that the shares add up to the cost."""
    areas = spaces.where("type = 'PUBLICAREA'").groupBy(F.col("source_id").alias("charge_object_id")).agg(
        F.min_by("building_id", "id").alias("building_id"))
    orders = user_order.where("charge_object_type = 'PUBLICAREA'").select("order_id", "tenant_id", "charge_object_id")
    costs = counted_lines(order_line).join(orders, ["order_id", "tenant_id"]).join(areas, "charge_object_id", "left").groupBy(
        "building_id", "receivable_month").agg(F.sum("total_amount").cast(MONEY).alias("cost")).where("cost <> 0")
    houses = spaces.where("type = 'PLANHOUSE' AND delete_flag = 0 AND build_area > 0 AND building_id IS NOT NULL").select(
        "building_id", F.col("id").alias("space_id"), _cents("build_area").alias("_area"))
    total = houses.groupBy("building_id").agg(F.sum("_area").cast("decimal(19,0)").alias("_total"))
    parts = costs.join(houses.join(total, "building_id"), "building_id", "left").withColumn(
        "_part", F.abs(_cents("cost")) * F.col("_area"))
    parts = parts.withColumn("_whole", F.expr("_part div _total")).withColumn("_cut", F.col("_part") % F.col("_total"))
    building = Window.partitionBy("building_id", "receivable_month")
    over = F.abs(_cents("cost")) - F.sum("_whole").over(building)
    extra = F.row_number().over(building.orderBy(F.col("_cut").desc(), "space_id")) <= over
    cents = (F.col("_whole") + extra.cast("int")) * F.signum("cost").cast("int")
    share = F.when(F.col("space_id").isNull(), F.col("cost")).otherwise((cents.cast("decimal(18,0)") / 100).cast(MONEY))
    return parts.select("building_id", "receivable_month", "space_id", "cost", share.cast(MONEY).alias("share"))


def unbilled_contract_months(contract_line: DataFrame, order_line: DataFrame, user_order: DataFrame) -> DataFrame:
    """Stretches of months in which a contract ran but nothing was billed for it.

    Only months between the first and last receivable month of any line are examined."""
    first = order_line.select(F.to_date(F.min("receivable_month"))).scalar()
    last = order_line.select(F.last_day(F.to_date(F.max("receivable_month")))).scalar()
    ran = contract_line.where("delete_flag = 0 AND (end_date IS NULL OR start_date <= end_date)").select(
        "contract_id", F.greatest("start_date", first).alias("a"), F.least("end_date", last).alias("b")).where("a <= b")
    months = F.sequence(F.trunc("a", "month"), F.trunc("b", "month"), F.expr("interval 1 month"))
    ran = ran.select("contract_id", F.explode(months).alias("month")).distinct()
    orders = user_order.where("charge_object_type = 'CONTRACT'").select(
        "order_id", "tenant_id", F.col("charge_object_id").alias("contract_id"))
    billed = counted_lines(order_line).where("total_amount > 0").join(orders, ["order_id", "tenant_id"]).select(
        "contract_id", F.col("due").alias("month"))
    gaps = ran.join(billed, ["contract_id", "month"], "left_anti")
    # Months in a row keep the same distance from their row number.
    place = F.row_number().over(Window.partitionBy("contract_id").orderBy("month"))
    return gaps.withColumn("_run", F.year("month") * 12 + F.month("month") - place).groupBy("contract_id", "_run").agg(
        F.min("month").cast("string").alias("from_month"), F.max("month").cast("string").alias("to_month"),
        F.count(F.lit(1)).cast("int").alias("n_months")).drop("_run")
