"""Column functions for the text of scraped listings.

All are native Spark expressions (regular expressions, ``split``, ``when``), so they run
inside whole-stage code generation over whole tables instead of row by row in Python.
"""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark import config

MONEY_PATTERN = r"\$\d*,?\d*,*\d+"
NUMBER_PATTERN = r"\d*,?\d*,*\d+\.*\d*"
POSTAL_PATTERN = r"[A-Za-z]\d[A-Za-z][ -]?\d[A-Za-z]\d"
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$"


def strip_ws(c: Column) -> Column:
    """Trim every kind of whitespace (``trim`` alone leaves tabs)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def collapse_ws(c: Column) -> Column:
    """Runs of whitespace become one space, and the ends are trimmed."""
    return strip_ws(F.regexp_replace(c, r"\s+", " "))


def _first_match(c: Column, pattern: str) -> Column:
    return F.regexp_substr(c, F.lit(pattern))


def parse_money(c: Column) -> Column:
    """First dollar amount as whole dollars: '$1,000,000.50' gives 1000000."""
    return (F.translate(_first_match(c, MONEY_PATTERN), "$,", "")).try_cast("long")


def parse_number(c: Column) -> Column:
    """First number without thousands separators: 'Parcel Size 1.5 acres' gives 1.5."""
    return (F.translate(_first_match(c, NUMBER_PATTERN), ",", "")).try_cast("double")


def as_timestamp(c: Column) -> Column:
    """A strictly formatted 'yyyy-MM-dd HH:mm:ss[.ffffff]' value as a timestamp, else NULL."""
    return F.when(c.rlike(TIMESTAMP_PATTERN), (c).try_cast("timestamp"))


def yes_no(value: Column) -> Column:
    """'Yes' and 'No' as booleans; anything else is NULL."""
    return F.when(value == "Yes", True).when(value == "No", False)


def normalise_postal(raw: Column) -> Column:
    """A matched postal code upper-cased in the 'A1A 1A1' form."""
    letters = F.upper(F.regexp_replace(raw, r"[ -]", ""))
    return F.when(raw.isNotNull(), F.concat(F.substring(letters, 1, 3), F.lit(" "), F.substring(letters, 4, 3)))


def title_postal(title: Column) -> Column:
    """The postal code of a listing title, canonicalised, or NULL."""
    return normalise_postal(_first_match(title, POSTAL_PATTERN))


def title_address(title: Column) -> Column:
    """The title without its postal code and the comma before it, trimmed."""
    raw = _first_match(title, POSTAL_PATTERN)
    pos = F.call_function("instr", title, raw)
    before = F.regexp_replace(F.substring(title, F.lit(1), pos - 1), r",?\s*$", "")
    after = F.call_function("substr", title, pos + F.length(raw))
    return strip_ws(F.when(raw.isNull(), title).otherwise(F.concat(before, after)))


def unit_of(address: Column) -> Column:
    """Digits of a leading 'Unit N ' or 'N-' of an address."""
    return F.coalesce(
        F.regexp_substr(address, F.lit(r"(?<=^Unit )[0-9]+(?= )")),
        F.regexp_substr(address, F.lit(r"^[0-9]+(?=-)")),
    )


def without_unit(address: Column) -> Column:
    """The address without a leading 'Unit N ' or 'N-'."""
    return F.regexp_replace(address, r"^(Unit [0-9]+ |[0-9]+-)", "")


def street_of(address: Column) -> Column:
    """The part of an address before the first ', '."""
    return F.split(address, ", ", 2).getItem(0)


def city_of(address: Column) -> Column:
    """The part of an address after the first ', ', or NULL."""
    return F.get(F.split(address, ", ", 2), 1)


def clean_url(url: Column) -> Column:
    """The listing URL without the print-preview switch."""
    return F.replace(url, F.lit("&print=1"), F.lit(""))


def repair_price(price: Column) -> Column:
    """Prices typed in hundreds (below 10,000) are scaled up by 100."""
    return F.when(price < 10000, price * 100).otherwise(price)


def make_update_id(ts: Column, mls_no: Column) -> Column:
    """Epoch second of the observation times 100000 plus the last five digits of the listing number."""
    return F.unix_seconds(ts) * F.lit(100000) + F.pmod(mls_no, F.lit(100000))


def geocode_query(address: Column) -> Column:
    """The search text of an address: unit, lot and sale-banner noise removed, province appended."""
    q = F.regexp_replace(address, r"^Unit [0-9]+ ", "")
    q = F.regexp_replace(q, r"^[0-9]+-", "")
    q = F.regexp_replace(q, r"^Lot ", "")
    q = F.regexp_replace(q, r", Nova Scotia - For Sale \$[0-9]+,[0-9]+", "")
    q = F.regexp_replace(q, r"[/<>]", "")
    return F.when(q.contains("NS, Canada"), q).otherwise(F.concat(q, F.lit(", NS, Canada")))


def route_url(url: Column) -> Column:
    """How a URL is fetched: 'printable' sheet, 'detail' page, or 'unsupported'."""
    return (
        F.when(url.contains("cutsheet"), "printable")
        .when(url.contains("property"), "detail")
        .otherwise("unsupported")
    )


def word_tokens(text: Column) -> Column:
    """Lower-cased maximal runs of letters, digits and apostrophes."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{N}'’]+)"), 1)


def word_count(text: Column) -> Column:
    """Number of maximal non-whitespace runs."""
    return F.regexp_count(text, F.lit(r"\S+")).cast("int")
