"""File layout that serves lookups by several columns at once.

Sorting by one column helps only lookups by that column: in files sorted by
channel, one person's messages are everywhere. Rows are therefore placed along
a space-filling curve (Z-order). Each column's values are cut into up to 256
ranges of equally many rows, the bits of the range numbers are interleaved, and
rows are range-partitioned by the result. Every file then covers a small part
of each column, so Parquet's minimum and maximum skip most files for any of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BITS = 8  # 256 ranges per column
PREFIX_BYTES = 7  # of a text; as many as a signed 64-bit number holds


def _rank_value(df: DataFrame, column: str) -> F.Column:
    """A number that orders values as Parquet does; texts that share their first bytes are equal."""
    c = F.col(column)
    kind = df.schema[column].dataType
    if isinstance(kind, T.StringType):
        digits = F.rpad(F.hex(F.substring(c.cast("binary"), 1, PREFIX_BYTES)), 2 * PREFIX_BYTES, "0")
        return F.conv(digits, 16, 10).cast("long")
    if isinstance(kind, T.TimestampType):
        return F.unix_micros(c)
    return c.cast("long")


def _range_number(value: F.Column, bounds: list[int]) -> F.Column:
    """How many of the sorted ``bounds`` lie below ``value``, by binary search; 0 for null."""
    sorted_bounds = F.expr(f"CAST(array({', '.join(map(str, bounds))}) AS array<bigint>)")
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(BITS))])
    return F.aggregate(steps, F.lit(0), lambda below, step: F.when(
        F.get(sorted_bounds, below + step - 1) < value, below + step).otherwise(below))


def with_curve_position(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``df`` with ``_place``, each row's place on the curve through ``columns``.

    Range bounds come from one aggregate over the whole table and are 255
    numbers per column, however large the table is.
    """
    if not 0 < len(columns) * BITS < 64:
        raise ValueError("between one and seven columns can be clustered")
    shares = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    found = df.select(*[_rank_value(df, c).alias(c) for c in columns]) \
        .agg(*[F.percentile_approx(c, shares).alias(c) for c in columns]).first()
    # Range numbers are columns of their own, so each is searched once and not for every bit.
    numbers = {f"_range{i}": _range_number(_rank_value(df, c), found[c] or []).cast("long") for i, c in enumerate(columns)}
    place = F.lit(0).cast("long")
    for i, number in enumerate(numbers):
        for bit in range(BITS):
            place = place.bitwiseOR(F.shiftleft(F.shiftright(number, bit).bitwiseAND(1),
                                                bit * len(columns) + len(columns) - 1 - i))
    return df.withColumns(numbers).withColumn("_place", place).drop(*numbers)


def clustered(df: DataFrame, columns: tuple[str, ...], files: int | None = None) -> DataFrame:
    """The same rows, partitioned so that each file written covers little of every column.

    One value that most rows share (a company-wide channel) is divided among
    files by the other columns. Without ``files``, adaptive execution
    chooses their number from the data's size.
    """
    placed = with_curve_position(df, columns)
    keys = ["_place", *columns]
    ranged = placed.repartitionByRange(files, *keys) if files else placed.repartitionByRange(*keys)
    return ranged.drop("_place")
