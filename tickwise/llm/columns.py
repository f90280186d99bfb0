"""Names for columns that an operator adds for a while beside columns it doesn't know."""

from pyspark.sql import DataFrame


def free_name(table: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``table`` has it in any case."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name
