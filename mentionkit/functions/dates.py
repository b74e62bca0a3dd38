"""Date parsing for the document feeds, the sales lines and batch file names.

Each accepted format is a (shape, year, builder) triple. The shape, a regular
expression, fixes the layout and digit counts (a four-digit year, one or two
digits for day and month); with a four-digit year, "year of at least 1" means
the year text is not 0000, which is checked on the text. The builder
rearranges the parts into ISO text and casts it with ``try_cast``, which
rejects dates that do not exist (31/02/2020) and is much cheaper than a
pattern-based parser. The first format whose shape matches and which gives a
real date wins; anything else is NULL, so dirty values never abort a scan.
Each value is parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mentionkit.functions import _col
from mentionkit.functions.text import squeeze_space

# English month names, in calendar order (matched case-insensitively).
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)


def _iso(year, month, day) -> Column:
    return F.concat(year, F.lit("-"), month, F.lit("-"), day).try_cast("date")


def _part(text: Column, sep: str, index: int) -> Column:
    return F.try_element_at(F.split(text, sep), F.lit(index))


def _day_first(text: Column) -> Column:
    """d/M/yyyy"""
    return _iso(_part(text, "/", 3), _part(text, "/", 2), _part(text, "/", 1))


def _iso_text(text: Column) -> Column:
    """yyyy-M-d"""
    return text.try_cast("date")


def _day_month_name(text: Column) -> Column:
    """d MMMM yyyy, full English month name in any case."""
    months = F.create_map(*[x for i, name in enumerate(MONTH_NAMES, 1) for x in (F.lit(name), F.lit(str(i)))])
    month = F.try_element_at(months, F.lower(_part(text, " ", 2)))
    return _iso(_part(text, " ", 3), month, _part(text, " ", 1))


def _sale(text: Column) -> Column:
    """dd-MM-yyyy"""
    return _iso(F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2))


DAY_FIRST = (r"^\d{1,2}/\d{1,2}/\d{4}$", lambda t: _part(t, "/", 3), _day_first)
ISO = (r"^\d{4}-\d{1,2}-\d{1,2}$", lambda t: F.substring(t, 1, 4), _iso_text)
DAY_MONTH_NAME = (r"^\d{1,2} [A-Za-z]+ \d{4}$", lambda t: _part(t, " ", 3), _day_month_name)
SALE = (r"^\d{2}-\d{2}-\d{4}$", lambda t: F.substring(t, 7, 4), _sale)

# Publications accept day-first and ISO dates; trials also accept full English month names.
PUBLICATION_FORMATS = (DAY_FIRST, ISO)
TRIAL_FORMATS = (DAY_FIRST, ISO, DAY_MONTH_NAME)


def parse_date(c, formats, *, squeeze: bool = True) -> Column:
    """Parse text with the first matching format; NULL when none gives a real date."""
    text = squeeze_space(c) if squeeze else _col(c)
    candidates = [
        F.when(text.rlike(shape) & (year(text) != "0000"), build(text)) for shape, year, build in formats
    ]
    return candidates[0] if len(candidates) == 1 else F.coalesce(*candidates)


def publication_date(c) -> Column:
    return parse_date(c, PUBLICATION_FORMATS)


def trial_date(c) -> Column:
    return parse_date(c, TRIAL_FORMATS)


def sale_date(c) -> Column:
    """The dd-MM-yyyy sale date as a date; NULL when missing or malformed."""
    return parse_date(c, (SALE,), squeeze=False)


def strict_sale_date(c) -> Column:
    """Like :func:`sale_date`, but a non-NULL value that does not parse fails the query."""
    raw = _col(c)
    message = F.concat(F.lit("malformed sale date: "), raw)
    return F.when(raw.isNotNull(), F.coalesce(sale_date(raw), F.raise_error(message)))


def file_month(c) -> Column:
    """First day of the month named by a batch file's ``_YYYY_MM`` part."""
    raw = _col(c)
    year = F.regexp_extract(raw, r"_(\d{4})_(\d{2})", 1)
    month = F.regexp_extract(raw, r"_(\d{4})_(\d{2})", 2)
    return _iso(year, month, F.lit("01"))


def month_start(c) -> Column:
    return F.trunc(_col(c), "month")
