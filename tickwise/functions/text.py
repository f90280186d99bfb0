"""Text cleaning expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing whitespace: blanks, tabs, line breaks and other
# control whitespace. Spark's ``trim`` removes only the blank character.
_EDGE_WHITESPACE = r"^[\s ]+|[\s ]+$"


def strip_whitespace(col: Column) -> Column:
    """Remove blanks, tabs and line breaks at both ends of a text value."""
    return F.regexp_replace(col, _EDGE_WHITESPACE, "")


def blank_to_null(col: Column) -> Column:
    """Map the empty string to NULL; everything else is kept as is."""
    return F.nullif(col, F.lit(""))


def is_blank(col: Column) -> Column:
    """True when the value is NULL or holds only whitespace."""
    return col.isNull() | (strip_whitespace(col) == "")


def strip_tags(col: Column) -> Column:
    """Drop markup tags and decode the few entities that feeds use."""
    text = F.regexp_replace(col, r"<[^>]*>", "")
    text = F.regexp_replace(text, "&nbsp;", " ")
    text = F.regexp_replace(text, "&lt;", "<")
    text = F.regexp_replace(text, "&gt;", ">")
    text = F.regexp_replace(text, "&quot;", '"')
    text = F.regexp_replace(text, "&#39;", "'")
    return F.regexp_replace(text, "&amp;", "&")
