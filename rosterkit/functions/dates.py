"""Date expressions: padded ISO text, open-ended sentinels and status labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.trim(_col(c), F.lit(" \t"))


def parse_iso_date(stripped: Column | str) -> Column:
    """Parse text that must be exactly ``YYYY-MM-DD`` and a real calendar day."""
    s = _col(stripped)
    return F.when(s.rlike(_ISO_DATE), s.try_cast("date"))


def parse_padded_date(c: Column | str) -> Column:
    """Parse ISO ``YYYY-MM-DD`` text wrapped in spaces or tabs.

    Returns NULL for NULL input and for text that is not a valid calendar date
    in exactly that layout (empty text, ``n/a``, month 13, ``MM/DD/YYYY``).
    """
    return parse_iso_date(strip_blanks(c))


def open_ended(c: Column | str, threshold: str) -> Column:
    """NULL for dates on or after ``threshold`` (sentinels meaning "still open")."""
    c = _col(c)
    return F.when(c < F.lit(threshold).cast("date"), c)


def status_label(end_col: Column | str, current: str = "Current", past: str = "Past") -> Column:
    """``current`` when the end date is NULL, otherwise ``past``."""
    return F.when(_col(end_col).isNull(), F.lit(current)).otherwise(F.lit(past))
