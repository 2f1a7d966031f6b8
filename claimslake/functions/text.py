"""Text rules: phone standardisation, email domains and missing-value words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker returned for an address without a usable domain.
INVALID_EMAIL = "Invalid Email"

# Words that stand for a missing value once trimmed and lowercased.
MISSING_WORDS = ("null", "n/a", "na", "?")

# Exact tokens (no trimming, case kept) counted as missing cells.
MISSING_TOKENS = ("", "na", "n/a", "N/A", "NA", "?")

# The domain is the first run of word characters (Unicode letters, digits, underscore),
# dots and hyphens directly after an "@".
_DOMAIN_PATTERN = r"@([\p{L}\p{N}_.\-]+)"

# White space trimmed from both ends of a cell: ASCII spaces, tabs and line breaks, the
# information separators, next line, and the Unicode space separators.
WHITE_SPACE = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def standardize_phone(col: Column | str, country_code: str = "+91", area_code: str = "022") -> Column:
    """Rewrite a phone text into the slash-separated standard form.

    Five rewrites, each over all non-overlapping matches from left to right:

    1. delete parentheses, hyphens and white space;
    2. delete every country code (``+91``);
    3. turn commas into ``/``;
    4. where 11 digits are followed by a character other than ``/``, put ``/`` between;
    5. where exactly 8 digits sit between two slashes, prefix them with the area code.

    NULL stays NULL.
    """
    phone = F.col(col) if isinstance(col, str) else col
    escaped_country = "".join("\\" + ch if not ch.isalnum() else ch for ch in country_code)
    phone = F.regexp_replace(phone, r"[()\-\s]", "")
    phone = F.regexp_replace(phone, escaped_country, "")
    phone = F.regexp_replace(phone, ",", "/")
    phone = F.regexp_replace(phone, r"(\d{11})([^/])", "$1/$2")
    return F.regexp_replace(phone, r"/(\d{8})/", f"/{area_code}$1/")


def email_domain(col: Column | str) -> Column:
    """Domain of an email address, or ``Invalid Email`` when there is none.

    Case is kept. A NULL address has no domain.
    """
    email = F.col(col) if isinstance(col, str) else col
    domain = F.regexp_extract(email, _DOMAIN_PATTERN, 1)
    return F.when(email.isNull() | (domain == ""), F.lit(INVALID_EMAIL)).otherwise(domain)


def strip_edges(col: Column) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def is_missing_word(col: Column) -> Column:
    """True when the cell's text, stripped and lowercased, is a missing-value word.

    A real NULL gives NULL (it is not a word).
    """
    return F.lower(strip_edges(col.cast("string"))).isin(*MISSING_WORDS)


def is_missing_token(col: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """True when the cell is NULL or its text equals one of ``tokens`` exactly."""
    return col.isNull() | col.cast("string").isin(*tokens)
