"""Shared text helpers: the two word definitions, ASCII lower-casing and written intermediate tables."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketpairs.workspace import new_work_folder

SPACE_CHARS = " \t\n\x0b\x0c\r"
SPACES = r"[\x20\x09-\x0D]+"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def whole(text: str | Column) -> Column:
    """The text, or an empty one where it is null."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """`text` with A-Z in lower case and every other character unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """The words of a text that are separated by spaces, tabs or line ends, as an array."""
    trimmed = F.btrim(text, F.lit(SPACE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with `value` computed once per row however often `body` uses it."""
    return F.transform(F.array(value), body)[0]


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written as a Parquet table to the shared checkpoint folder and read back.

    It is computed once, survives lost executors, and its size is known to the
    planner, which then broadcasts it only when it is small enough.
    """
    path = new_work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows of a few numbers each that every executor can hold.
BROADCAST_ROWS = 2_000_000


def if_small(keys: DataFrame) -> DataFrame:
    """Stored `keys`, marked for broadcasting where they are at most `BROADCAST_ROWS`; a larger table is shuffled."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys
