"""Column expressions built from native Spark functions, all of which run in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing existing Columns through unchanged."""
    return col(column) if isinstance(column, str) else column
