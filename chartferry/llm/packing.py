"""Pack documents into training sequences for a fixed context window, with little padding.

The pipeline has three steps: :func:`chunk_documents`, :func:`pack_pieces` and
:func:`assemble_sequences`. A document is split into multiple chunks (pieces) only if it exceeds the
window. Token ids are stored in a single binary value as little-endian uint32, the layout that a
data loader memory-maps.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartferry.llm.batches import map_rows, named
from chartferry.llm.documents import temp_column_name
from chartferry.llm.packing_plan import plan_sequences
from chartferry.llm.word_ids import ID_TYPE, WordEncoder
from chartferry.operators.running import number_rows
from chartferry.sources.folders import materialize, scratch_scope
from chartferry.sources.tables import create_literal_table

WINDOW = 4096
END_ID = 2

_RUN_SCHEMA = """
    length long, first_sequence long, copies long, offset long, solved boolean,
    first_rank long, end_rank long"""


def chunk_documents(
    docs: DataFrame,
    encoder: WordEncoder,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    window: int = WINDOW,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split it into chunks of at most ``window`` tokens.

    Requires no shuffle. A null or empty text yields one chunk containing only ``end_id``. Long
    texts are never truncated. Null document ids are kept, and each duplicate row gets its own
    chunks.

    Returns:
        One row per chunk: the document id, ``start`` (the token offset within the document),
        ``length``, ``doc_tokens`` and ``ids``.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def encode_and_chunk(texts: pa.Array) -> list:
        token_ids, doc_offsets = broadcast_encoder.value.encode(texts)
        token_ids = np.insert(token_ids, doc_offsets[1:], end_id)
        doc_lengths = np.diff(doc_offsets) + 1
        chunk_offsets = np.append(0, np.cumsum(-(-doc_lengths // window)))
        chunk_lengths = np.full(chunk_offsets[-1], window)
        chunk_lengths[chunk_offsets[1:] - 1] = (doc_lengths - 1) % window + 1
        byte_offsets = np.append(0, np.cumsum(chunk_lengths)) * ID_TYPE.itemsize
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(chunk_lengths), buffers
        ).cast(pa.binary())
        return [
            doc_lengths,
            pa.ListArray.from_arrays(pa.array(chunk_offsets, pa.int32()), chunks),
        ]

    texts_df = docs.select(named(doc_id).alias("id"), named(text).alias("text"))
    encoded_df = map_rows(
        texts_df,
        ["text"],
        encode_and_chunk,
        "doc_tokens long, pieces array<binary>",
        ["id"],
    )
    return encoded_df.select(
        "id", "doc_tokens", F.posexplode("pieces").alias("number", "ids")
    ).select(
        F.col("id").alias(doc_id),
        (F.col("number").cast("long") * window).alias("start"),
        (F.length("ids") / ID_TYPE.itemsize).cast("long").alias("length"),
        "doc_tokens",
        "ids",
    )


def pack_pieces(
    chunks_df: DataFrame, *, doc_id: str = "doc_id", window: int = WINDOW
) -> DataFrame:
    """Assign each chunk to an offset in a sequence of at most ``window`` tokens.

    Only the length histogram is collected, and only the resulting packing plan is broadcast; both
    are bounded by the window size. Chunks are ranked with a single range-partitioned sort, which
    spreads skewed lengths across tasks, and the rank determines each chunk's slot. Chunks of equal
    length are ordered by a hash of id and start, so that adjacent documents do not stay together.
    Each duplicate row gets its own slot.

    Args:
        chunks_df: Chunks with the document id, ``start`` and ``length``. Other columns are passed
            through; omit ``ids`` if only the layout is needed.

    Returns:
        The chunks with ``sequence_id`` (zero-based), ``offset`` in the sequence (zero-based, with
        no gaps) and ``solved``, which is false for leftover chunks that were packed greedily.

    Raises:
        ValueError: If a length is null, or not between 1 and ``window``.
    """
    rank_col = temp_column_name()
    hash_col = temp_column_name()
    run_col = temp_column_name()
    length = F.col("length")
    with scratch_scope() as store_result:
        hashed_df = materialize(
            chunks_df.withColumn(hash_col, F.xxhash64(named(doc_id), "start")), "pieces"
        )
        by_length = hashed_df.groupBy(F.when(length.between(1, window), length))
        histogram = dict(by_length.count().collect())
        if None in histogram:
            raise ValueError(
                f"{histogram[None]} pieces do not have a length from 1 to {window}"
            )
        ranked_df = number_rows(
            hashed_df, ["length", hash_col], rank_col, store=store_result
        )

    runs = sorted(plan_sequences(histogram, window))
    rank_bounds = list(
        accumulate((run.sequences * run.copies for run in runs), initial=1)
    )
    records = [
        {**run._asdict(), "first_rank": first_rank, "end_rank": end_rank}
        for run, first_rank, end_rank in zip(runs, rank_bounds, rank_bounds[1:])
    ]
    plan_df = create_literal_table(chunks_df.sparkSession, records, _RUN_SCHEMA).select(
        F.struct("*").alias(run_col)
    )

    placement = F.col(run_col)
    index_in_run = F.col(rank_col) - placement["first_rank"]
    join_condition = (
        (length == placement["length"])
        & (index_in_run >= 0)
        & (F.col(rank_col) < placement["end_rank"])
    )
    placement_cols = {
        "sequence_id": placement["first_sequence"]
        + F.call_function("div", index_in_run, placement["copies"]),
        "offset": placement["offset"] + index_in_run % placement["copies"] * length,
        "solved": placement["solved"],
    }
    return (
        ranked_df.join(F.broadcast(plan_df), join_condition)
        .withColumns(placement_cols)
        .drop(rank_col, hash_col, run_col)
    )


def assemble_sequences(
    packed_df: DataFrame,
    *,
    doc_id: str = "doc_id",
    window: int = WINDOW,
    pad_id: int = 0,
) -> DataFrame:
    """Concatenate each sequence's chunks and pad to ``window``, unless its length is a power of 2.

    Returns:
        ``sequence_id``, ``n_tokens`` before padding, ``ids`` and ``pieces``, which lists each
        chunk's ``offset``, ``length``, document id and ``start`` in order, for attention masks.
    """
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        F.collect_list(F.struct("offset", "length", named(doc_id), "start")).alias(
            "pieces"
        ),
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        window - F.col("n_tokens")
    )
    pad_hex = F.lit(np.array(pad_id, ID_TYPE).tobytes().hex())
    padded_ids = F.concat("ids", F.unhex(F.repeat(pad_hex, pad_length.cast("int"))))
    return sequences_df.withColumns(
        {"ids": padded_ids, "pieces": F.sort_array("pieces")}
    )
