"""Mixed-format date text to zone-less timestamps, and timestamps back to text.

Each supported format is a regular expression that must match the whole text,
plus the order of its fields. Matching text is turned into a timestamp with
``try_make_timestamp_ntz``, so impossible dates such as 31/02/2020 give null
instead of an error, and no session time zone or daylight-saving gap can
shift a value. Month names are English and case-sensitive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

_MONTH_ALTERNATION = "|".join(MONTH_NAMES)

# Format name -> (whole-text pattern, meaning of each captured group).
# "yy" is a two-digit year in 2000-2099; "MMMM" an English month name.
FORMATS: dict[str, tuple[str, tuple[str, ...]]] = {
    "d MMMM yyyy": (rf"^(\d{{1,2}}) ({_MONTH_ALTERNATION}) (\d{{4}})\z", ("d", "MMMM", "yyyy")),
    "d/M/yyyy": (r"^(\d{1,2})/(\d{1,2})/(\d{4})\z", ("d", "M", "yyyy")),
    "M/d/yyyy": (r"^(\d{1,2})/(\d{1,2})/(\d{4})\z", ("M", "d", "yyyy")),
    "yyyy-MM-dd": (r"^(\d{4})-(\d{2})-(\d{2})\z", ("yyyy", "M", "d")),
    "yyyy-MM-dd HH:mm:ss": (r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z",
                            ("yyyy", "M", "d", "H", "m", "s")),
    "yy/MM/dd": (r"^(\d{2})/(\d{2})/(\d{2})\z", ("yy", "M", "d")),
    "dd/MM/yy": (r"^(\d{2})/(\d{2})/(\d{2})\z", ("d", "M", "yy")),
}

# Publication dates from CSV sources: day first.
DAY_FIRST = ("d MMMM yyyy", "d/M/yyyy", "yyyy-MM-dd")
# Publication dates from JSON sources: month first.
MONTH_FIRST = ("M/d/yyyy", "yyyy-MM-dd", "d MMMM yyyy")
# Sales times: two-digit-year dates as the fact table's tool inferred them, or full timestamps.
SALE_TIMES = ("yy/MM/dd", "yyyy-MM-dd HH:mm:ss")

ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS"
LABEL = "yyyy-MM-dd HH:mm:ss"
DAY_LABEL = "yyyy-MM-dd"


def publication_formats(dayfirst: bool = True) -> tuple[str, ...]:
    """The formats tried for a publication date, in order."""
    return DAY_FIRST if dayfirst else MONTH_FIRST


def parse_format(text: Column, name: str) -> Column:
    """Parse text that matches one named format whole; null otherwise."""
    pattern, fields = FORMATS[name]
    parts: dict[str, Column] = {}
    for index, field in enumerate(fields, start=1):
        group = F.regexp_extract(text, pattern, index)
        if field == "MMMM":
            parts["M"] = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), group).cast("int")
        elif field == "yy":
            parts["yyyy"] = group.try_cast("int") + F.lit(2000)
        else:
            parts[field] = group.try_cast("int")
    zero = F.lit(0)
    stamp = F.try_make_timestamp_ntz(
        parts["yyyy"], parts["M"], parts["d"],
        parts.get("H", zero), parts.get("m", zero), parts.get("s", zero),
    )
    return F.when(text.rlike(pattern), stamp)


def parse_dates(text: Column, formats: Sequence[str] = DAY_FIRST) -> Column:
    """The first format that parses the whole text wins; nothing trimmed; else null."""
    return F.coalesce(*[parse_format(text, name) for name in formats])


def iso_millis(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSS``, as JSON output carries dates."""
    return F.date_format(ts, ISO_MILLIS)


def label(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss``: a text label that can share a column with 'Other'."""
    return F.date_format(ts, LABEL)


def day_label(day: Column) -> Column:
    """``yyyy-MM-dd`` for a date."""
    return F.date_format(day, DAY_LABEL)
