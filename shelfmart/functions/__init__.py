"""Column-level helpers: every function returns a JVM-side Spark Column."""

from shelfmart.functions.dates import fiscal_quarter, fiscal_year, parse_purchase_day
from shelfmart.functions.money import margin_percent, to_cents
from shelfmart.functions.text import is_placeholder, strip_unicode_space, title_key

__all__ = [
    "fiscal_quarter", "fiscal_year", "parse_purchase_day", "margin_percent", "to_cents",
    "is_placeholder", "strip_unicode_space", "title_key",
]
