"""Fingerprints of texts that can be added, subtracted and compared.

Each paragraph is hashed in parts of up to eight words. The bits of a part's two
64-bit hashes make a vector of 126 zeros and ones, and a text's fingerprint is the
sum of its parts' vectors modulo 2^20. So the order of paragraphs doesn't matter, and
a paragraph is inserted or deleted by adding or subtracting its own fingerprint.
The difference of two fingerprints is that of the parts which only one text has;
the spread of its numbers grows with their count, which gives the likeness.

Three numbers of 20 bits lie in each 64-bit element, with a free bit above each
for carries. The first element counts paragraphs. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.operators.windows import once

#: Up to eight words with the space after each; a word over 32 characters counts as several. Blank lines have no parts.
PART = r"(?:[^ \n]{1,32}+ ?+| ){1,8}+\n?+"
_FIELD, _BITS = 21, 20
_ONES = sum(1 << _FIELD * i for i in range(3))
_VALUES = _ONES * ((1 << _BITS) - 1)
_NUMBERS = 2 * 3 * _FIELD


def _sum(hashes: Column, shift: int) -> Column:
    """Sums bits `shift`, `shift` + 21 and `shift` + 42 of all hashes, side by side."""
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: (
        total + F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(_ONES))).bitwiseAND(F.lit(_VALUES)))


def with_fingerprint(texts: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Adds the fingerprint (array of longs) of a text column.

    Equal texts have equal fingerprints, and so have texts with the same paragraphs
    in another order. A null text counts as an empty one. The whole text is read,
    however long; nothing is shuffled.
    """
    lines = F.concat(F.coalesce(F.col(text).cast("string"), F.lit("")), F.lit("\n"))
    parts = once(texts, (F.length(lines) - F.length(F.replace(lines, F.lit("\n")))).cast("long").alias("_paragraphs"),
                 F.regexp_extract_all(lines, F.lit(PART), F.lit(0)).alias("_parts"))
    hashed = once(parts, F.transform("_parts", lambda p: F.xxhash64(p, F.lit(0))).alias("_hash0"),
                  F.transform("_parts", lambda p: F.xxhash64(p, F.lit(1))).alias("_hash1"))
    sums = [_sum(F.col(f"_hash{i}"), shift) for i in range(2) for shift in range(_FIELD)]
    return once(hashed, F.array(F.col("_paragraphs").bitwiseAND(F.lit((1 << _BITS) - 1)), *sums).alias(name)).select(*texts.columns, name)


def combined(a: Column, b: Column) -> Column:
    """Fingerprint of the paragraphs of both texts."""
    return F.zip_with(a, b, lambda x, y: (x + y).bitwiseAND(F.lit(_VALUES)))


def without(a: Column, b: Column) -> Column:
    """Fingerprint of the first text after the paragraphs of the second are deleted from it."""
    return F.zip_with(a, b, lambda x, y: (x + F.lit(_ONES << _BITS) - y).bitwiseAND(F.lit(_VALUES)))


def _spread(fingerprint: Column) -> Column:
    """Sum of squared distances of the numbers from their mean: about a quarter of 126 for each part."""
    half = 1 << _BITS - 1
    number = lambda x, i: F.pmod(F.shiftright(x, _FIELD * i) + half, F.lit(1 << _BITS)).cast("double") - half
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("squares"))
    sums = F.aggregate(F.slice(fingerprint, 2, 2 * _FIELD), start, lambda t, x: F.struct(
        (t["sum"] + number(x, 0) + number(x, 1) + number(x, 2)).alias("sum"),
        (t["squares"] + number(x, 0) * number(x, 0) + number(x, 1) * number(x, 1) + number(x, 2) * number(x, 2)).alias("squares")),
        lambda t: t["squares"] - t["sum"] * t["sum"] / _NUMBERS)
    return sums


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of parts that two texts have in common, 0 to 1; 1 if their fingerprints are equal.

    The standard error is about 0.09 for texts with nothing in common, and falls as they get alike.
    """
    apart = _spread(without(a, b)) / F.nullif(_spread(a) + _spread(b), F.lit(0.0))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), 1 - F.coalesce(apart, F.lit(1.0))))


def as_text(fingerprint: Column) -> Column:
    """The fingerprint in hex digits."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), ""))
