"""Text normalisation and date parsing shared by the cleaning jobs and the analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every white-space character: ASCII white space plus the Unicode separators
# (no-break space, thin spaces, ideographic space and so on).
WHITE_SPACE = r"[\s\p{Z}]"

# The four raw date layouts of the feeds, tried in this order.
DATE_FORMATS = ("M/d/yy", "yyyy-MM-dd", "M/d/yyyy", "dd-MMM-yyyy")


def region_key(region: Column) -> Column:
    """Region upper-cased with every white-space character removed; NULL stays NULL.

    ``' NA'``, ``'Na '`` and ``'NA'`` all become ``NA``, which is a real region and never
    a missing marker.
    """
    return F.upper(F.regexp_replace(region, WHITE_SPACE, ""))


def name_key(name: Column) -> Column:
    """Lookup key of a product spelling: trimmed, lower-cased, inner runs of space collapsed."""
    collapsed = F.regexp_replace(name, WHITE_SPACE + "+", " ")
    return F.lower(F.trim(collapsed))


def trim_space(text: Column) -> Column:
    """Text without leading or trailing white space of any kind (tabs, no-break spaces...)."""
    return F.regexp_replace(text, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def code_key(code: Column) -> Column:
    """Country code trimmed of surrounding white space and upper-cased."""
    return F.upper(trim_space(code))


def parse_date(text: Column, max_year: int | None = None) -> Column:
    """Read text in any of the four feed layouts as a date.

    NULL, blank, impossible (``2/30/25``) and unreadable values give NULL, never a guess.
    ``M/d/yy`` means 20yy; with ``max_year``, a two-digit year that lands after it moves back
    a century.
    """
    trimmed = trim_space(text)
    parsed = [F.try_to_timestamp(trimmed, F.lit(fmt)).cast("date") for fmt in DATE_FORMATS]
    short_year = parsed[0]
    if max_year is not None:
        short_year = F.when(F.year(short_year) > max_year,
                            F.add_months(short_year, -1200)).otherwise(short_year)
    return F.coalesce(short_year, *parsed[1:])
