"""Routing of read-API request paths, as Column expressions.

Routes: ``/movies/<id>`` (a movie card) and ``/stats/ten/<best|worst>/<metric>`` (a top
ten). Paths match whole and case-sensitively; a segment never contains '/'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CARD_PATH = r"^/movies/([^/]+)\z"
BOARD_PATH = r"^/stats/ten/(best|worst)/([^/]+)\z"
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
METRICS = ("score", "views")
INT32_MIN, INT32_MAX = -2147483648, 2147483647


def int32_of(segment: Column) -> Column:
    """The segment as a 32-bit integer when it is an optional sign then ASCII digits
    (leading zeros allowed) within range; else NULL."""
    sign = F.when(segment.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(F.regexp_replace(segment, r"^[+-]", ""), r"^0+(?=[0-9])", "")
    value = F.when(F.length(digits) <= 11,
                   F.concat(sign, digits).cast("long"))
    return F.when(segment.rlike(SIGNED_DIGITS)
                  & value.between(INT32_MIN, INT32_MAX), value.cast("int"))
