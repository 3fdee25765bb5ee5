"""Represent documents as sets of word shingles, with prefix-filter signatures of the rarest ones.

Given a global ordering of shingles, if two sets share at least ``a`` shingles, the first two of
those are among the first ``size - a + 2`` of each set. That many of a set's rarest shingles form
its signature: sets whose signatures share fewer than two shingles cannot be similar.

Document frequencies are counted over all distinct texts without shuffling a row per shingle. Texts
are partitioned into blocks, and the hash range is split into the same number of buckets. Each block
sends each bucket one packed row of local counts, and receives the totals in the same order. With
very many blocks, counts are pre-aggregated by intermediate relays to keep the rows densely packed.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartferry.llm.batches import to_list_array, ship_library
from chartferry.sources.folders import materialize_with_metrics

BLOCK_BYTES = 4 << 20
MAX_TASKS = 100_000
"""Above this many blocks, each task processes several, to keep Spark's task count manageable."""
MAX_FAN_OUT = 1 << 15
"""Above this many buckets, packed rows are so small that two-stage aggregation is cheaper."""
SKETCH_WORDS = 4
PADDING = 0
"""Sentinel that ends a signature longer than its set, treated as the last shingle of every set."""

_PROFILE_SCHEMA = """
    fingerprint binary, size long, commonness double,
    shared array<long>, signature array<long>, sketch array<long>
"""
_COUNTS_SCHEMA = "bucket long, sender long, keys binary, counts binary"
_LEVELS_SCHEMA = "sender long, bucket long, levels binary"
_BYTES_PER_ROW = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EMPTY_ARRAY = np.empty(0, np.int64)


class DistinctTexts(NamedTuple):
    """A table's deduplicated texts, partitioned into blocks of up to about ``BLOCK_BYTES``.

    Attributes:
        members: The ``id`` of every row, and the 128-bit ``digest`` of its text.
        texts: ``block``, ``digest``, the smallest ``id`` with that text, and the ``text`` as bytes.
    """

    members: DataFrame
    texts: DataFrame
    block_count: int


def hash_shingles(text: bytes | None, words: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of the distinct shingles of ``words`` words in UTF-8 text.

    ASCII letters are lowercased, and the text is tokenized on ASCII whitespace. A text with fewer
    words produces a single shingle containing all of them.
    """
    tokens = text.lower().split() if text else []
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    shingles = hashes
    for offset in range(1, min(words, len(tokens))):
        shingles = shingles[:-1] * _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(29)
        shingles += hashes[offset:]
    shingles.sort()
    return shingles[_flag_run_starts(shingles)]


def deduplicate_texts(docs: DataFrame, doc_id: Column, text: str) -> DistinctTexts:
    """Remove exact duplicates in the same shuffle that partitions the texts into blocks.

    Duplicate groups large enough to cause skew are deduplicated before that shuffle. Each exceeds
    ``1 / MAX_TASKS`` of the total bytes, which bounds the broadcast list of hot keys.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        by_text = df.groupBy("block", "digest")
        return by_text.agg(F.min("id").alias("id"), F.first("text").alias("text"))

    digest = F.struct(
        F.xxhash64("text").alias("high"), F.xxhash64(F.lit(1), "text").alias("low")
    )
    rows = docs.select(doc_id.alias("id"), F.col(text).cast("binary").alias("text"))
    rows = rows.withColumn("digest", digest)
    row_bytes = F.coalesce(F.length("text"), F.lit(0)).cast("long") + _BYTES_PER_ROW
    metrics = {"bytes": F.coalesce(F.sum("weight"), F.lit(0))}
    row_sizes = rows.select("id", "digest", row_bytes.alias("weight"))
    members, total = materialize_with_metrics(row_sizes, "members", metrics)
    dup_sizes = members.groupBy("digest").agg(
        (F.sum("weight") - F.max("weight")).alias("weight")
    )
    is_hot = F.col("weight") > max(BLOCK_BYTES // 16, total["bytes"] // MAX_TASKS)
    hot_keys, saved = materialize_with_metrics(
        dup_sizes.where(is_hot), "heavy-texts", metrics
    )

    block_count = (total["bytes"] - saved["bytes"]) // BLOCK_BYTES + 1
    rows = rows.withColumn("block", F.pmod("digest.high", F.lit(block_count)))
    if saved["bytes"]:
        hot_keys = F.broadcast(hot_keys.select("digest"))
        non_skewed = rows.join(hot_keys, "digest", "left_anti")
        rows = non_skewed.unionByName(
            deduplicate(rows.join(hot_keys, "digest", "left_semi"))
        )
    partitioned = rows.repartition(min(block_count, MAX_TASKS), "block")
    return DistinctTexts(members.drop("weight"), deduplicate(partitioned), block_count)


def profile_sets(distinct: DistinctTexts, words: int, threshold: Fraction) -> DataFrame:
    """Compute a profile of each text's shingle set.

    Returns:
        ``digest`` and ``id``; the set's 128-bit ``fingerprint`` and ``size``; and four columns that
        are empty or 0 if too many shingles are unique to the text for it to meet ``threshold`` with
        any other. They are ``shared``, the shingles that also occur in another text; ``signature``,
        the signature's shared shingles, rarest first; ``commonness``, the mean frequency level of
        the full signature; and ``sketch``, a bitmap in which each shared shingle flips one bit.
    """
    ship_library(distinct.texts.sparkSession)
    blocks = distinct.texts.groupBy("block")
    two_stage = distinct.block_count > MAX_FAN_OUT
    fan_out = isqrt(distinct.block_count - 1) + 1 if two_stage else distinct.block_count

    def shingle_texts(texts: pa.Table) -> list[np.ndarray]:
        return [hash_shingles(text, words) for text in texts["text"].to_pylist()]

    def count_shingles(texts: pa.Table) -> pa.Table:
        value_counts = np.unique(
            np.concatenate(shingle_texts(texts)), return_counts=True
        )
        key_type = np.uint64 if two_stage else np.uint32
        return _pack_counts(*value_counts, texts["block"][0].as_py(), fan_out, key_type)

    def profile_texts(texts: pa.Table, packed_levels: pa.Table) -> pa.Table:
        profiles = _profile_block(
            shingle_texts(texts), _unpack_levels(packed_levels), threshold
        )
        return profiles.add_column(0, "id", texts["id"]).add_column(
            0, "digest", texts["digest"]
        )

    counts = blocks.applyInArrow(count_shingles, _COUNTS_SCHEMA)
    levels = (
        _compute_frequency_levels_two_stage(counts, fan_out)
        if two_stage
        else _compute_frequency_levels(counts)
    )
    key_fields = [distinct.texts.schema[name] for name in ("digest", "id")]
    schema = StructType([*key_fields, *StructType.fromDDL(_PROFILE_SCHEMA)])
    return blocks.cogroup(levels.groupBy("sender")).applyInArrow(profile_texts, schema)


def _compute_frequency_levels(counts: DataFrame) -> DataFrame:
    """Return log-scaled document frequencies per packed row; a shingle in one text has level 0."""

    def compute_levels(bucket: pa.Table) -> pa.Table:
        _, inverse, totals = _sum_counts_by_key(bucket, np.uint32)
        return _pack_levels(
            bucket, np.ceil(4 * np.log2(totals)).astype(np.uint8)[inverse], np.uint32
        )

    return counts.groupBy("bucket").applyInArrow(compute_levels, _LEVELS_SCHEMA)


def _compute_frequency_levels_two_stage(counts: DataFrame, fan_out: int) -> DataFrame:
    """Run :func:`_compute_frequency_levels` with pre-aggregation, for up to ``fan_out**2`` senders.

    The input has ``fan_out`` coarse buckets. Each relay sums one coarse bucket's counts from
    ``fan_out`` senders, about one block of data, forwards the sums to ``fan_out`` fine buckets, and
    returns the resulting levels to the senders.
    """

    def pre_aggregate(rows: pa.Table) -> pa.Table:
        hashes, _, totals = _sum_counts_by_key(rows, np.uint64)
        return _pack_counts(
            hashes, totals, rows["relay"][0].as_py(), fan_out**2, np.uint32
        )

    def scatter_levels(rows: pa.Table, packed_levels: pa.Table) -> pa.Table:
        _, inverse, _ = _sum_counts_by_key(rows, np.uint64)
        return _pack_levels(rows, _unpack_levels(packed_levels)[inverse], np.uint64)

    relay_id = F.col("sender") - F.col("sender") % fan_out + F.col("bucket")
    by_relay = counts.withColumn("relay", relay_id).groupBy("relay")
    levels = _compute_frequency_levels(
        by_relay.applyInArrow(pre_aggregate, _COUNTS_SCHEMA)
    )
    return by_relay.cogroup(levels.groupBy("sender")).applyInArrow(
        scatter_levels, _LEVELS_SCHEMA
    )


def _pack_counts(
    hashes: np.ndarray,
    counts: np.ndarray,
    sender: int,
    bucket_count: int,
    key_type: type,
) -> pa.Table:
    """Pack sorted hashes and their counts into one row per bucket.

    A hash's upper 32 bits determine the bucket, so the final stage needs only the lower 32 as its
    key. Shingles that collide on both bucket and key are counted together, which can only
    overestimate their frequency, and does so consistently across blocks.
    """
    buckets = (hashes >> np.uint64(32)) * np.uint64(bucket_count) >> np.uint64(32)
    starts = np.flatnonzero(_flag_run_starts(buckets))
    return pa.table(
        {
            "bucket": buckets[starts].astype(np.int64),
            "sender": np.full(len(starts), sender, np.int64),
            "keys": _pack(hashes.astype(key_type), starts),
            "counts": _pack(
                counts.clip(max=np.iinfo(np.uint16).max).astype(np.uint16), starts
            ),
        }
    )


def _sum_counts_by_key(
    counts: pa.Table, key_type: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys of packed rows, the inverse indices, and the total count per key."""
    keys, inverse = np.unique(_unpack(counts["keys"], key_type), return_inverse=True)
    return (
        keys,
        inverse,
        np.bincount(inverse, weights=_unpack(counts["counts"], np.uint16)),
    )


def _pack_levels(counts: pa.Table, levels: np.ndarray, key_type: type) -> pa.Table:
    """Pack one level per entry, matching the row layout of ``counts``."""
    lengths = [
        len(keys) // np.dtype(key_type).itemsize for keys in counts["keys"].to_pylist()
    ]
    packed = _pack(levels, np.cumsum([0, *lengths[:-1]]))
    return counts.select(["sender", "bucket"]).append_column("levels", packed)


def _unpack_levels(packed_levels: pa.Table) -> np.ndarray:
    return _unpack(packed_levels.sort_by("bucket")["levels"], np.uint8)


def _profile_block(
    sets: list[np.ndarray], levels: np.ndarray, threshold: Fraction
) -> pa.Table:
    """Profile a block's sets, given the frequency levels of its distinct shingles in hash order."""
    _, inverse = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    levels_by_set = np.split(levels[inverse], sizes.cumsum()[:-1])
    profiles = [_profile_set(*pair, threshold) for pair in zip(sets, levels_by_set)]
    mean_levels, shared, signatures, sketches = zip(*profiles)
    return pa.table(
        {
            "fingerprint": [
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
            ],
            "size": sizes,
            "commonness": np.array(mean_levels),
            "shared": to_list_array(shared),
            "signature": to_list_array(signatures),
            "sketch": to_list_array(sketches),
        }
    )


def _profile_set(
    shingles: np.ndarray, levels: np.ndarray, threshold: Fraction
) -> tuple:
    singleton_count = len(levels) - np.count_nonzero(levels)
    max_unmatched = len(levels) - ceil(threshold * len(levels))
    if singleton_count > max_unmatched or not len(levels):
        return 0.0, _EMPTY_ARRAY, _EMPTY_ARRAY, _EMPTY_ARRAY
    order = np.argsort(levels, kind="stable")
    shared = shingles[order[singleton_count:]].view(np.int64)
    signature = np.append(shared, PADDING)[: max_unmatched + 2 - singleton_count]
    bit_flips = np.bincount(shared % (64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS)
    sketch = np.packbits(bit_flips & 1).view(np.int64)
    return levels[order[: max_unmatched + 2]].mean(), shared, signature, sketch


def _flag_run_starts(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def _pack(values: np.ndarray, starts: np.ndarray) -> pa.BinaryArray:
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _unpack(packed: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), kind)
