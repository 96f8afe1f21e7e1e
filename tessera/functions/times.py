"""Time text normalisation shared by the change-record load and the chat export.

Accepted forms, all turned into a zone-less wall-clock timestamp:

- epoch milliseconds (a digit run), shown in a given zone (default Asia/Shanghai);
- ``yyyy-MM-dd HH:mm:ss`` that is a real date and time, kept as written;
- Java ``Date.toString`` text ``EEE MMM dd HH:mm:ss CST yyyy``, kept as written.

Everything else (empty, impossible dates such as 30 February) gives NULL.  The
result never depends on the session time zone or ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "Asia/Shanghai"
TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"

WS = r"\p{IsWhite_Space}"
# Month abbreviations of Java's Date.toString, in calendar order.
MONTH_ABBREVIATIONS = "JanFebMarAprMayJunJulAugSepOctNovDec"
_PLAIN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
_JAVA = (
    r"^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    r"([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) CST ([0-9]{4})\z"
)
# Epoch milliseconds of 0001-01-01 and of the end of 9999-12-31.
_MIN_MS = -62135596800000
_MAX_MS = 253402300799999


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), rf"^{WS}+|{WS}+$", "")


def _wall_clock(y, mo, d, h, mi, s) -> Column:
    ok = (h.cast("int") < 24) & (mi.cast("int") < 60) & (s.cast("int") < 60)
    return F.when(
        ok,
        F.try_make_timestamp_ntz(y.cast("int"), mo.cast("int"), d.cast("int"), h.cast("int"), mi.cast("int"),
                                 s.cast("decimal(8,6)")),
    )


def epoch_millis_to_wall(ms, zone: str = DEFAULT_ZONE) -> Column:
    """Epoch milliseconds (bigint) to the wall clock of ``zone``."""
    m = _col(ms)
    in_range = (m >= F.lit(_MIN_MS)) & (m <= F.lit(_MAX_MS))
    utc = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(
        secs=(m.cast("decimal(18,0)") / F.lit(1000)).cast("decimal(18,6)")
    )
    return F.when(in_range, F.convert_timezone(F.lit("UTC"), F.lit(zone), utc))


def parse_time(text, zone: str = DEFAULT_ZONE, epoch_pattern: str = r"^[+-]?[0-9]{1,15}\z",
               trim: bool = True) -> Column:
    """Parse one of the accepted time forms into a zone-less timestamp, else NULL."""
    t = strip_ws(text) if trim else _col(text)
    epoch = epoch_millis_to_wall(F.when(t.rlike(epoch_pattern), t.try_cast("bigint")), zone)
    mon = F.regexp_extract(t, _JAVA, 1)
    mon_num = ((F.instr(F.lit(MONTH_ABBREVIATIONS), mon) - 1) / 3 + 1).cast("int").cast("string")
    java = _wall_clock(
        F.regexp_extract(t, _JAVA, 6), mon_num, F.regexp_extract(t, _JAVA, 2),
        F.regexp_extract(t, _JAVA, 3), F.regexp_extract(t, _JAVA, 4), F.regexp_extract(t, _JAVA, 5),
    )
    return (
        F.when(t.rlike(epoch_pattern), epoch)
        .when(t.rlike(_PLAIN), t.try_cast("timestamp_ntz"))
        .when(t.rlike(_JAVA), java)
    )


def normalize_time(text, zone: str = DEFAULT_ZONE, epoch_pattern: str = r"^[+-]?[0-9]{1,15}\z",
                   trim: bool = True) -> Column:
    """Accepted time text as ``yyyy-MM-dd HH:mm:ss``; NULL when not accepted."""
    return F.substring(parse_time(text, zone, epoch_pattern, trim).cast("string"), 1, len(TEXT_FORMAT))


def shift_hours(ts, hours: int = 8) -> Column:
    """Add whole hours after dropping fractional seconds."""
    return F.date_trunc("second", _col(ts)) + F.make_dt_interval(hours=F.lit(hours))
