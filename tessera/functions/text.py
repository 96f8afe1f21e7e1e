"""Text helpers and the run calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

WS = r"\p{IsWhite_Space}"


def sanitize_text(text: Column, mode: str = "lines") -> Column:
    """``lines``: line breaks to commas, then trimmed; ``spaces``: white-space runs to one
    space; ``commas``: ASCII commas to full-width commas."""
    if mode == "lines":
        return F.regexp_replace(F.regexp_replace(text, r"\r\n|\r|\n", ","), rf"^{WS}+|{WS}+$", "")
    if mode == "spaces":
        return F.regexp_replace(text, rf"{WS}+", " ")
    if mode == "commas":
        return F.translate(text, ",", "，")
    raise ValueError(mode)


def strip_code_fence(text: Column) -> Column:
    """Remove a surrounding Markdown code fence (with an optional language word)."""
    return F.regexp_replace(text, r"(?s)^\s*```\w*\s*\n?(.*?)\n?\s*```\s*$", "$1")


def json_fields(text: Column) -> Column:
    """Top-level fields of a JSON object (optionally fenced) as ``map<string,string>``."""
    return F.from_json(strip_code_fence(text), "map<string,string>")


def run_calendar(as_of: dt.date) -> dict[str, Column]:
    """Date parameters of a daily run for ``as_of``: yesterday, its month start and year,
    ``pYYYYMM`` partition name, the month starts one and three months back, and a load label."""
    d = F.lit(as_of)
    y = F.date_sub(d, 1)
    m = F.trunc(y, "month")
    return {
        "yesterday": y,
        "month_start": m,
        "year": F.year(y),
        "partition": F.concat(F.lit("p"), F.date_format(y, "yyyyMM")),
        "month_back_1": F.add_months(m, -1),
        "month_back_3": F.add_months(m, -3),
        "label": F.concat(F.lit("load_"), F.date_format(y, "yyyyMMdd")),
    }
