"""Money-band parsing: a label such as ``$501 - $1,500`` becomes (min, max)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starling.functions.text import strip_edges

# Lower bound given to every open-ended "OVER ..." band, whatever amount it names.
OVER_BAND_MIN = 1500.0

_INTEGER_PIECE = r"^[+-]?[0-9]+\z"


def parse_money_range(c: Column | str, over_value: float = OVER_BAND_MIN, strict: bool = False) -> Column:
    """Parse a money band into ``struct<min: double, max: double>``.

    The text is stripped of edge white space and upper-cased, then the first rule wins:

    * null -> (null, null)
    * contains ``OVER`` anywhere -> (over_value, null)
    * contains both ``$`` and ``-`` -> split on `` - ``, remove ``$`` and ``,``; when
      there are at least two pieces and every piece is an integer, the first two
      pieces; otherwise (null, null), or an error when ``strict``
    * anything else -> (null, null)
    """
    raw = F.col(c) if isinstance(c, str) else c
    v = F.upper(strip_edges(raw))
    pieces = F.transform(F.split(v, " - ", -1), lambda p: strip_edges(F.translate(p, "$,", "")))
    all_integers = F.forall(pieces, lambda p: p.rlike(_INTEGER_PIECE))
    well_formed = (F.size(pieces) >= 2) & all_integers

    def amount(i: int) -> Column:
        return F.get(pieces, i).try_cast("double")

    null_pair = F.struct(F.lit(None).cast("double").alias("min"), F.lit(None).cast("double").alias("max"))
    if strict:
        malformed = F.raise_error(F.concat(F.lit("malformed money range: "), raw)).cast("struct<min:double,max:double>")
    else:
        malformed = null_pair
    ranged = F.when(well_formed, F.struct(amount(0).alias("min"), amount(1).alias("max"))).otherwise(malformed)
    return (
        F.when(raw.isNull(), null_pair)
        .when(v.contains("OVER"), F.struct(F.lit(float(over_value)).alias("min"), F.lit(None).cast("double").alias("max")))
        .when(v.contains("$") & v.contains("-"), ranged)
        .otherwise(null_pair)
    )
