"""Hash keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text hashed in place of a NULL key part. Keys already stored downstream were
# built with this exact placeholder, so it must not change.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column) -> Column:
    """Lower-case hex MD5 of the parts joined by '-', NULL parts replaced by a placeholder."""
    parts = [F.coalesce(c.cast("string"), F.lit(NULL_KEY_PART)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def text_md5(col: Column) -> Column:
    """Lower-case hex MD5 of a text value (NULL stays NULL)."""
    return F.md5(col)
