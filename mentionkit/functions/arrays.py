"""Array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pairs(items: Column, a: str, b: str) -> Column:
    """All pairs of an array's entries in their order, as structs with the fields ``a`` and ``b``."""

    def with_later(item: Column, place: Column) -> Column:
        return F.transform(F.slice(items, place + 2, F.size(items)), lambda later: F.struct(item.alias(a), later.alias(b)))

    return F.flatten(F.transform(items, with_later))
