"""Publication id checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mentionkit.functions import _col
from mentionkit.functions.text import strip_space

_SIGNED_DECIMAL = r"^[+-]?[0-9]+$"


def int32_id(c) -> Column:
    """The id text, stripped, as a signed 32-bit integer; NULL when missing or invalid.

    Leading zeros and one sign are accepted; '7.0', '1_0', '' and values outside
    the 32-bit range are not.
    """
    text = strip_space(c)
    return F.when(text.rlike(_SIGNED_DECIMAL), text.try_cast("int"))


def checked_int32_id(c) -> Column:
    """Like :func:`int32_id`, but an invalid or NULL id fails the query."""
    raw = _col(c)
    message = F.concat(F.lit("invalid publication id: "), F.coalesce(raw, F.lit("NULL")))
    return F.coalesce(int32_id(raw), F.raise_error(message))
