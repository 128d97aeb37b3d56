"""Wide rows in few bytes, for steps that move or sort whole rows.

Most columns of a record table hold a few values over and over. ``Packing`` lists the frequent values of each column and
writes their places in these lists, one byte each, into a few numbers. Any other value travels as it is, so every table
comes back exactly, and one without frequent values just isn't made smaller. Packed rows are
equal when the rows are (null equals null), so they can be grouped, joined and made distinct before they are unpacked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# At most so many values of a column get a place; they include all that fill more than one row in so many.
MOST_VALUES = 250
OTHER, NULL = 0, 255
# Places in one number: with seven, it stays positive.
PLACES = 7
CODED_TYPES = (T.StringType, T.DoubleType, T.FloatType, T.IntegerType, T.ShortType)


def frequent_values(df: DataFrame, columns) -> dict[str, list]:
    """Up to ``MOST_VALUES`` values of each column, from one pass over ``df``: all values, if there are no more."""
    if not columns:
        return {}
    found = df.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(columns)]).freqItems([f"c{i}" for i in range(len(columns))], 1 / MOST_VALUES).first()
    # Adding 0 turns -0.0, which equals 0.0, into it.
    return {c: [v + 0 if isinstance(v, float) else v for v in values[:MOST_VALUES] if v is not None and v == v] for c, values in zip(columns, found, strict=True)}


class Packing:
    """A packed form for the rows of ``df``, but for the columns ``plain``, which stay as they are."""

    def __init__(self, df: DataFrame, plain=()):
        self.schema = df.schema
        values = frequent_values(df, [f.name for f in df.schema if isinstance(f.dataType, CODED_TYPES) and f.name not in plain])
        self.values = {c: F.lit(v).cast(T.ArrayType(df.schema[c].dataType)) for c, v in values.items() if v}
        self.coded = list(self.values)
        self.numbers = [f"__packed_{i}" for i in range(-(-len(self.coded) // PLACES))]
        #: The columns of packed rows that stand for the coded ones.
        self.columns = [*self.numbers, "__others"] if self.coded else []

    def pack(self, df: DataFrame) -> DataFrame:
        """``df``, which has the coded columns among others, with ``columns`` in their place."""
        if not self.coded:
            return df
        places = {c: F.coalesce(F.array_position(v, F.col(c)), F.lit(NULL)) for c, v in self.values.items()}
        placed = df.withColumns({f"__place_{i}": places[c] for i, c in enumerate(self.coded)})
        place = [F.col(f"__place_{i}") for i in range(len(self.coded))]
        numbers = [reduce(Column.bitwiseOR, [F.shiftleft(p, 8 * i) for i, p in enumerate(place[at:at + PLACES])]).alias(name)
                   for name, at in zip(self.numbers, range(0, len(place), PLACES), strict=True)]
        others = F.when(reduce(Column.__or__, [p == OTHER for p in place]), F.struct(*[F.when(p == OTHER, F.col(c)).alias(c) for p, c in zip(place, self.coded, strict=True)]))
        return placed.select(*[c for c in df.columns if c not in self.values], *numbers, others.alias("__others"))

    def value(self, column: str) -> Column:
        """The value of a column in packed rows."""
        if column not in self.values:
            return F.col(column)
        at = self.coded.index(column)
        place = F.shiftright(self.numbers[at // PLACES], 8 * (at % PLACES)).bitwiseAND(F.lit(255)).cast("int")
        return F.when(place == OTHER, F.col("__others")[column]).when(place != NULL, F.get(self.values[column], place - 1)).alias(column)

    def unpack(self, df: DataFrame) -> DataFrame:
        """The columns of the original rows, in their order, then any others of ``df``."""
        return df.select(*[self.value(f.name) for f in self.schema], *[c for c in df.columns if c not in self.columns and c not in self.schema.names])
