"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it: tab, line feed, vertical
# tab, form feed, carriage return, the information separators 0x1C-0x1F,
# space, next line, no-break space, ogham space mark, the spaces 0x2000-0x200A,
# line and paragraph separators, narrow no-break space, medium mathematical
# space and ideographic space.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs, line breaks, Unicode).

    A character-set trim (btrim), not a regular expression: it runs once per
    row in every report, so it has to be cheap.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(WHITESPACE))


def clean_device(c: Column | str) -> Column:
    """Device label with edge white space removed, lower-cased; inner spaces kept."""
    return F.lower(strip_ws(c))


def normalize_name_expr(c: Column | str) -> Column:
    """Normalised column name of a raw header, as a Column expression.

    Edge white space removed, lower-cased, each ' ', '-' and '/' turned into
    '_', parentheses deleted.  Runs of '_' and other characters stay.
    """
    col = F.col(c) if isinstance(c, str) else c
    name = F.lower(strip_ws(col))
    name = F.translate(name, " -/", "___")
    return F.translate(name, "()", "")


def normalize_name(header: str) -> str:
    """Python twin of normalize_name_expr, for names known on the driver."""
    name = str(header).strip().lower()
    for ch in (" ", "-", "/"):
        name = name.replace(ch, "_")
    return name.replace("(", "").replace(")", "")
