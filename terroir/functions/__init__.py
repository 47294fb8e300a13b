"""Column expressions shared by the jobs. None of them depends on the session's time zone or ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Return a Column given a column or its name, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value
