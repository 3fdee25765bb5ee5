import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import pyarrow.parquet as pq
import pytest

from chartferry.llm import jobs
from chartferry.llm.shards import plan_shards, write_shards
from tests.llm.support import make_documents_df, read_table_rows
from tests.support import to_multiset, make_df, rows_of, session_settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def assert_shard_layout(rows, shard_count):
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    sizes = [row.size for row in rows]
    assert [row.byte_offset for row in rows] == list(accumulate(sizes[:-1], initial=0))
    mean_shard_size = sum(sizes) / shard_count
    for shard in range(shard_count):
        shard_rows = [row for row in rows if row.shard == shard]
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - mean_shard_size) <= max(sizes)


def test_distinct_texts_are_sharded_by_cumulative_size_in_id_order(spark):
    rng = Random(0)
    rows = [(i, f"{i}" + "é" * rng.randrange(300)) for i in range(500)]
    sizes = [len(text.encode()) + 1 for _, text in rows]
    expected, rows_per_shard = [], Counter()
    for (doc_id, text), size, end_offset in zip(rows, sizes, accumulate(sizes)):
        shard = (2 * end_offset - size) * 7 // (2 * sum(sizes))
        expected.append(
            (
                doc_id,
                size,
                zlib.crc32(text.encode()),
                shard,
                rows_per_shard[shard],
                end_offset - size,
            )
        )
        rows_per_shard[shard] += 1
    with session_settings(spark, NO_COALESCE_CONF):
        assert to_multiset(
            plan_shards(make_documents_df(spark, rows[::-1]), 7).drop("document")
        ) == to_multiset(expected)


@pytest.mark.parametrize("copies", ["cut", "whole"])
def test_small_and_large_duplicate_groups_are_sharded_consistently(
    spark, large, copies
):
    rows = [(n, "hot text" if n % 3 == 0 else f"text {n % 500}") for n in range(3000)]
    ids_by_text = defaultdict(list)
    expected = []
    group_offset = 0
    for doc_id, text in rows:
        ids_by_text[text].append(doc_id)
    total_size = sum(len(text) + 1 for _, text in rows)
    for text, ids in ids_by_text.items():
        size = len(text) + 1
        for index, doc_id in enumerate(ids):
            doubled_midpoint = 2 * group_offset + size * (
                len(ids) if copies == "whole" else 2 * index + 1
            )
            expected.append(
                (
                    doc_id,
                    doubled_midpoint * 8 // (2 * total_size),
                    group_offset + index * size,
                )
            )
        group_offset += size * len(ids)
    with session_settings(spark, NO_COALESCE_CONF):
        plan_df = plan_shards(make_documents_df(spark, rows), 8, copies=copies)
    assert to_multiset(plan_df.select("doc_id", "shard", "byte_offset")) == to_multiset(
        expected
    )


def test_large_duplicate_group_is_distributed_across_partitions_and_shards(spark):
    with session_settings(spark, NO_COALESCE_CONF):
        plan_df = plan_shards(make_documents_df(spark, [(None, "same")] * 800), 8)
    assert_shard_layout(plan_df.collect(), 8)
    assert len(plan_df.inputFiles()) > 1


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(None, "z"), (1, None), (2, ""), (3, "x" * 2_000_000), (4, "é"), (4, "é")]
    docs_df = make_df(
        spark, "doc_id long, text string, size string, shard string", rows
    )
    plan_df = (
        plan_shards(docs_df, 4)
        .orderBy("byte_offset")
        .select("doc_id", "size", "shard", "slot")
    )
    assert rows_of(plan_df) == [
        (1, 1, 0, 0),
        (2, 1, 0, 1),
        (3, 2_000_001, 1, 0),
        (4, 3, 3, 0),
        (4, 3, 3, 1),
        (None, 2, 3, 2),
    ]
    assert plan_shards(make_documents_df(spark, []), 4).count() == 0


def test_shards_are_written_as_ordered_files(spark, tmp_path):
    rows = [(doc_id, f"text {doc_id}") for doc_id in [*range(10, 49), 48]]
    write_shards(make_documents_df(spark, rows[::-1]), str(tmp_path / "shards"), 4)
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    shard_tables = [pq.read_table(file, columns=["doc_id", "text"]) for file in files]
    assert list(map(rows_of, shard_tables)) == [
        rows[start : start + 10] for start in range(0, 40, 10)
    ]


def test_job_assigns_every_document_to_a_shard(spark, corpus_dir):
    plan_rows = jobs.document_shards(spark, corpus_dir).collect()
    assert_shard_layout(plan_rows, 16)
    assert {(row.law, row.grown_shard) for row in plan_rows} == {("bytes", None)}
    docs = read_table_rows(corpus_dir, "documents")
    encoded_docs = [(row["doc_id"], row["text"].encode()) for row in docs]
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content))
        for doc_id, content in encoded_docs
    ]
    assert to_multiset([row[:3] for row in plan_rows]) == to_multiset(expected)
