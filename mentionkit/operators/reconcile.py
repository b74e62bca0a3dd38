"""Keyed comparison of a report against an independent recomputation.

Both sides are reduced to one numeric value per key, NULL read as 0, and
full-outer joined on the key with NULL-safe equality. Only disagreeing keys are
returned, labelled 'missing' (expected but absent from the report), 'extra'
(reported but absent from the expected side) or 'changed'.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reconcile(
    expected: DataFrame,
    actual: DataFrame,
    keys: Sequence[str],
    *,
    value: str = "value",
    absent_as_zero: bool = False,
) -> DataFrame:
    """Compare ``expected`` and ``actual`` (each: keys + ``value``) and return the differences.

    Output columns: the keys, expected, actual, status.

    * ``absent_as_zero=False``: an absent side is NULL; a key only in the report
      is an 'extra' difference only if its value is non-zero.
    * ``absent_as_zero=True``: an absent side counts as 0, so a key is reported
      only when the two values differ; status still says which side was absent.
    """
    # Both sides may come from the same tables, so each gets an alias to keep its columns apart.
    e = expected.select(*keys, F.coalesce(F.col(value), F.lit(0)).alias("__e"), F.lit(True).alias("__in_e")).alias("e")
    a = actual.select(*keys, F.coalesce(F.col(value), F.lit(0)).alias("__a"), F.lit(True).alias("__in_a")).alias("a")
    cond: Column | None = None
    for k in keys:
        c = F.col(f"e.{k}").eqNullSafe(F.col(f"a.{k}"))
        cond = c if cond is None else cond & c
    joined = e.join(a, cond, "full_outer")
    key_cols = [F.coalesce(F.col(f"e.{k}"), F.col(f"a.{k}")).alias(k) for k in keys]
    in_e, in_a = F.col("__in_e").isNotNull(), F.col("__in_a").isNotNull()
    ev, av = F.col("__e"), F.col("__a")
    if absent_as_zero:
        ev_out, av_out = F.coalesce(ev, F.lit(0)), F.coalesce(av, F.lit(0))
    else:
        ev_out, av_out = ev, av
    status = F.when(in_e & ~in_a, "missing").when(~in_e & in_a, "extra").otherwise("changed")
    differs = F.coalesce(ev, F.lit(0)) != F.coalesce(av, F.lit(0))
    if absent_as_zero:
        keep = differs
    else:
        keep = (in_e & ~in_a) | (in_e & in_a & differs) | (~in_e & in_a & (av != 0))
    return joined.where(keep).select(*key_cols, ev_out.alias("expected"), av_out.alias("actual"), status.alias("status"))
