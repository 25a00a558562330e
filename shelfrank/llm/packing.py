"""Pack tokenised documents into fixed-length training sequences.

Only the histogram of piece lengths, which has at most ``window`` rows, is collected to the driver. The packing patterns
chosen from it become a lookup table of *runs*, which maps each piece's row number (ordered by length) to its sequence
and offset.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    struct,
    substring,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelfrank.llm.packing_patterns import Pattern, choose_patterns
from shelfrank.llm.sharing import broadcast_with_code
from shelfrank.llm.texts import to_valid_utf8, map_texts
from shelfrank.llm.tokenizing import (
    ID_BYTES,
    ID_TYPE,
    Encoder,
    ids_to_bytes,
    load_tokenizer,
)
from shelfrank.operators.ranking import with_global_row_number
from shelfrank.scratch import materialize, create_summary_df

WINDOW = 4096
MAX_PADDING = 0.02
PIECES_SCHEMA = (
    "doc_row long, doc_id long, start long, length long, doc_tokens long, ids binary"
)
PIECES_PER_BATCH = 1024


class PieceRun(NamedTuple):
    """Placement of the equal-length pieces with row numbers ``first`` to ``last`` in the concatenated sequences.

    Starting at ``position``, pieces are placed in groups of ``side_by_side``, one group every ``stride`` tokens.
    """

    length: int
    first: int
    last: int
    position: int
    side_by_side: int
    stride: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = WINDOW,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id``, and assign every token to exactly one sequence.

    Documents are split every ``window`` tokens. A piece is split further only if its pattern's padding fraction would
    exceed ``max_padding``; a value of 1 disables these extra splits.

    A null or empty text produces only ``end_id``. Null and duplicate doc_ids are packed normally and distinguished by
    ``doc_row``. Equal-length pieces are placed in doc_id order. Other columns are ignored. Empty input returns an empty
    result.

    Returns:
        One row per piece: ``doc_row``, ``doc_id``, ``start`` within the document, ``length``, the document's
        ``doc_tokens``, ``ids`` as little-endian unsigned 32-bit integers, ``sequence_id``, and ``offset`` within the
        sequence. Sequence ids and offsets start at 0 and leave no gaps.
    """
    if window < 1 or not 0 <= end_id <= np.iinfo(ID_TYPE).max:
        raise ValueError(
            "window must be at least 1, and end_id an unsigned 32-bit number"
        )
    tokenizer = load_tokenizer(tokenizer_path)
    # Store and shuffle token ids in the smallest dtype that fits the vocabulary, usually two bytes.
    storage_dtype = np.min_scalar_type(
        max(end_id, *tokenizer.get_vocab().values())
    ).newbyteorder("<")
    pieces = _materialize_pieces(
        docs, Encoder(tokenizer), end_id, window, storage_dtype
    )
    histogram = dict(pieces.groupBy("length").count().collect())
    runs = plan_layout(
        choose_patterns(histogram, window), histogram, window, max_padding
    )
    positioned = pieces.join(_assign_positions(pieces, runs), ["doc_row", "start"])
    return _split_at_sequence_boundaries(
        positioned, window, storage_dtype.itemsize
    ).withColumn("ids", _widen_ids(storage_dtype))


def assemble_sequences(
    pieces: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Aggregate :func:`pack_documents` output into one row per sequence, with padded ``ids`` and piece ``lengths``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_ids = rpad(ids, window * ID_BYTES, lit(ids_to_bytes([pad_id])))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), col("pieces.length").alias("lengths")
    )


def plan_layout(
    patterns: Sequence[Pattern],
    histogram: Mapping[int, int],
    window: int,
    max_padding: float,
) -> list[PieceRun]:
    """Convert packing patterns into piece runs.

    Patterns within ``max_padding`` get dedicated sequences. The rest follow unpadded and may cross sequence boundaries.
    """

    def exceeds_max_padding(pattern: Pattern) -> bool:
        return pattern.tokens < (1 - max_padding) * window

    lengths = sorted(histogram)
    next_row_number = dict(
        zip(lengths, accumulate((histogram[length] for length in lengths), initial=1))
    )
    runs, pattern_start = [], 0
    for pattern in sorted(patterns, key=exceeds_max_padding):
        position = pattern_start
        stride = pattern.tokens if exceeds_max_padding(pattern) else window
        for length, group_size in pattern.pieces.items():
            first = next_row_number[length]
            next_row_number[length] += group_size * pattern.repeats
            runs.append(
                PieceRun(
                    length,
                    first,
                    next_row_number[length] - 1,
                    position,
                    group_size,
                    stride,
                )
            )
            position += group_size * length
        pattern_start += stride * pattern.repeats
    return runs


def _materialize_pieces(
    docs: DataFrame, encoder: Encoder, end_id: int, window: int, storage_dtype: np.dtype
) -> DataFrame:
    """Tokenise once and materialise pieces of at most ``window`` tokens, so length-only steps can skip reading ids."""
    piece_type = to_arrow_type(StructType.fromDDL(PIECES_SCHEMA))
    # The encoder is as large as the tokenizer file. Broadcast it so workers reuse it, and its word cache, across tasks.
    broadcast_encoder = broadcast_with_code(docs.sparkSession, encoder)

    def split_into_pieces(batch: pa.RecordBatch) -> Iterator[tuple]:
        encoded = (
            np.frombuffer(ids + ids_to_bytes([end_id]), ID_TYPE)
            for ids in broadcast_encoder.value.encode(batch["text"])
        )
        for doc_row, doc_id, ids in zip(
            batch["doc_row"].to_pylist(), batch["doc_id"].to_pylist(), encoded
        ):
            for start in range(0, len(ids), window):
                piece_ids = ids[start : start + window]
                yield doc_row, doc_id, start, len(piece_ids), len(
                    ids
                ), piece_ids.astype(storage_dtype).tobytes()

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(map(split_into_pieces, batches))
        while batch_rows := list(islice(rows, PIECES_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, piece_type))

    texts = docs.select(
        monotonically_increasing_id().alias("doc_row"),
        col("doc_id").cast("long").alias("doc_id"),
        to_valid_utf8().alias("text"),
    )
    return materialize(texts.mapInArrow(tokenize_partition, PIECES_SCHEMA))


def _widen_ids(storage_dtype: np.dtype) -> Column:
    """Upcast the stored ``ids`` to 32-bit integers."""

    def widen(ids: bytes) -> bytes:
        return np.frombuffer(ids, storage_dtype).astype(ID_TYPE).tobytes()

    return map_texts(widen, col("ids"), "binary")


def _assign_positions(pieces: DataFrame, runs: Sequence[PieceRun]) -> DataFrame:
    """Return (doc_row, start, position) for each piece. Row numbering stays parallel even when lengths are skewed."""
    order_cols = ["length", "doc_id", "doc_row", "start"]
    numbered = with_global_row_number(pieces.select(*order_cols), order_cols, "number")
    # Each pattern exhausts a fitted combination or nearly all pieces of one length, so the window size bounds the run count.
    runs_df = create_summary_df(
        pieces.sparkSession,
        runs,
        ", ".join(f"{name} long" for name in PieceRun._fields),
    )
    joined = numbered.join(broadcast(runs_df), "length").where(
        "number BETWEEN first AND last"
    )
    position_sql = "position + ((number - first) DIV side_by_side) * stride + ((number - first) % side_by_side) * length"
    return joined.select("doc_row", "start", expr(position_sql).alias("position"))


def _split_at_sequence_boundaries(
    pieces: DataFrame, window: int, bytes_per_id: int
) -> DataFrame:
    """Convert global positions to sequence ids and offsets, splitting any piece that crosses a sequence boundary."""
    sequence_ids = expr(
        f"sequence(position DIV {window}, (position + length - 1) DIV {window})"
    )
    position = col("position")
    sequence_start = col("sequence_id") * window
    slice_start = greatest(position, sequence_start)
    offset_in_piece = slice_start - position
    length = least(position + col("length"), sequence_start + window) - slice_start
    return pieces.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_row",
        "doc_id",
        (col("start") + offset_in_piece).alias("start"),
        length.alias("length"),
        "doc_tokens",
        substring(
            "ids",
            (offset_in_piece * bytes_per_id + 1).cast("int"),
            (length * bytes_per_id).cast("int"),
        ).alias("ids"),
        "sequence_id",
        (slice_start - sequence_start).alias("offset"),
    )
