"""Column-expression builders: date and id parsing, text keys, amounts.

All of them return native Spark expressions, so they run inside whole-stage
code generation and never call back into Python.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c
