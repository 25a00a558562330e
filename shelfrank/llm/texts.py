"""Reading whole texts in tasks, a bounded stretch at a time."""

import re
from collections.abc import Callable, Iterator
from typing import AnyStr

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

WORD = r"[^\x20\x09-\x0D]+"
# ASCII white space after a character that is not white space.
WORD_ENDS = {str: re.compile(r"(?<=\S)[\t-\r ]"), bytes: re.compile(rb"(?<=\S)\s")}
TEXT_CHUNK_LENGTH = 1 << 16
SLICE_BYTES = 8 << 20


def text_or_empty(text: Column | str = "text") -> Column:
    """The text, with null taken as empty."""
    return coalesce(text, lit(""))


def utf8(text: Column | str = "text") -> Column:
    """The bytes of the text; none for null."""
    return text_or_empty(text).cast("binary")


def to_valid_utf8(text: Column | str = "text") -> Column:
    """The text as Python can read it: null is empty, and bytes that are not UTF-8 become U+FFFD."""
    return make_valid_utf8(text_or_empty(text))


def word_count(text: Column | str = "text") -> Column:
    """The number of runs of characters other than ASCII white space; 0 for null."""
    return regexp_count(text_or_empty(text), lit(WORD)).cast("long")


def map_texts(
    function: Callable[[AnyStr], object], text: Column, result_type: str
) -> Column:
    """Apply ``function`` to every value of a column without nulls.

    Texts travel in Arrow batches, and only one at a time becomes a Python object. Each task gets one copy of
    ``function``, so what it remembers lasts for that task.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([function(value.as_py()) for value in texts], arrow_type)

    apply.__name__ = function.__name__
    return arrow_udf(apply, spark_type)(text)


def iter_text_chunks(text: AnyStr, length: int = TEXT_CHUNK_LENGTH) -> Iterator[AnyStr]:
    """All of a text in consecutive parts, each cut at the first end of a word after ``length`` characters."""
    start = 0
    while start < len(text):
        word_end = WORD_ENDS[type(text)].search(text, start + length)
        end = word_end.start() if word_end else len(text)
        yield text[start:end]
        start = end


def iter_byte_slices(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """All texts of an array in consecutive slices, each of at most ``n_bytes`` besides its first text."""
    slice_numbers = np.cumsum(pc.binary_length(texts).to_numpy()) // n_bytes
    _, starts, lengths = np.unique(slice_numbers, return_index=True, return_counts=True)
    return map(texts.slice, starts, lengths)
