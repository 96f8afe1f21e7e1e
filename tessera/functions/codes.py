"""Billing codes: charged-object codes, customer codes, prices and serials."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Business codes whose payments are booked in the payment detail.
BOOKED_BUSINESS_CODES = (100101, 100201, 200101, 200201, 100301, 100401, 100402, 100403)
# Payment channel that moves money into an advance instead of paying a line.
ADVANCE_TRANSFER_CHANNEL = "TEMP_TO_ADVANCE"
# Serial prefix of payments booked to their own payment month.
SELF_BOOKED_SERIAL_PREFIX = "14"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def object_type(code) -> Column:
    """Text before the first ``|`` of a ``TYPE|id`` code; the whole code without one."""
    return F.substring_index(_col(code), "|", 1)


def object_id(code) -> Column:
    """Text after the first ``|`` as bigint; NULL when absent, empty or not all digits."""
    c = _col(code)
    pos = F.instr(c, "|")
    rest = F.when(pos > 0, c.substr(pos + 1, F.length(c)))
    return F.when(rest.rlike("^[0-9]+$"), rest.try_cast("bigint"))


def customer_code(user_type, user_id) -> Column:
    """``user_type|user_id``; NULL when either part is NULL."""
    return F.concat(_col(user_type), F.lit("|"), _col(user_id).cast("string"))


def business_object_code(code, contract_no) -> Column:
    """Contract lines are coded by contract number, others keep their code."""
    c = _col(code)
    return F.when(c.contains("CONTRACT"), F.concat(F.lit("CONTRACT|"), _col(contract_no))).otherwise(c)


def trim_decimal(value) -> Column:
    """Decimal in plain notation without trailing fractional zeros (100.500 -> 100.5)."""
    text = _col(value).cast("string")
    no_zeros = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(no_zeros, r"\.$", "")


def starts_with(c, prefix: str) -> Column:
    """NULL-safe prefix test: NULL text is treated as not starting with it."""
    return F.coalesce(_col(c).startswith(prefix), F.lit(False))


def booked_serial(serial_no, source_serial_no) -> Column:
    """A source serial starting with 14 replaces the payment serial."""
    return F.when(starts_with(source_serial_no, SELF_BOOKED_SERIAL_PREFIX), _col(source_serial_no)).otherwise(
        _col(serial_no)
    )


def month_text(ts) -> Column:
    """``yyyy-MM-01`` of a timestamp or date."""
    return F.date_format(F.trunc(F.to_date(_col(ts)), "month"), "yyyy-MM-dd")


def booked_month(serial_no, pay_time, receivable_month) -> Column:
    """Serials starting with 14 book to their payment month, others to the line's month."""
    return F.when(starts_with(serial_no, SELF_BOOKED_SERIAL_PREFIX), month_text(pay_time)).otherwise(
        _col(receivable_month)
    )


def any_nonzero(*cols) -> Column:
    """At least one amount is non-zero; NULL counts as not non-zero."""
    cond = None
    for c in cols:
        term = F.coalesce(_col(c) != 0, F.lit(False))
        cond = term if cond is None else (cond | term)
    return cond
