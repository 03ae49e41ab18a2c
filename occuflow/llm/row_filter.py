"""Join a few keys to rows with long texts, without shuffling the other rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of the bit table; its 1,048,576 words at most are copied to every executor, whatever the number of keys.
BITS = 1 << 26


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column has it."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def _bit(key: Column) -> tuple[Column, Column]:
    """The word of the bit table that a key belongs to, and its bit there."""
    place = F.pmod(F.xxhash64(key), F.lit(BITS))
    return F.floor(place / 64), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))


def split_by_keys(rows: DataFrame, key_column: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that certainly have none of the ``keys`` (one column), and the rest, which has to be joined.

    Null keys are in the first part. With very many keys more rows than
    necessary are in the second.
    """
    word, bit = _bit(F.col(keys.columns[0]))
    table = keys.where(F.col(keys.columns[0]).isNotNull()).groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    word, bit = _bit(rows[key_column])
    marked = rows.join(F.broadcast(table), rows[key_column].isNotNull() & (word == table["word"]), "left")
    may_match = F.coalesce(table["bits"].bitwiseAND(bit) != 0, F.lit(False))
    own = [rows[c] for c in rows.columns]
    return marked.where(~may_match).select(*own), marked.where(may_match).select(*own)
