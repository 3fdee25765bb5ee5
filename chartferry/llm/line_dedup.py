"""Removing runs of lines that the corpus has already shown, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartferry.llm.documents import (
    document_key,
    temp_column_name,
    join_document_results,
)
from chartferry.operators.joins import join_aggregated
from chartferry.operators.semi_joins import BloomFilter
from chartferry.sources.folders import materialize, materialize_with_metrics

_WINDOW_HASH = ["hash_a", "hash_b"]
_SHINGLE_WORDS = 5


def remove_repeated_lines(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    window: int = 3,
    near_copy: float | None = None,
) -> DataFrame:
    """Remove every line that lies in a later occurrence of ``window`` consecutive lines.

    Windows overlap, so a repeated passage of any greater length goes whole. Occurrences are ordered
    by id and then by position, also within one document; null ids come last, and texts that share
    an id are ordered by their hash. The first occurrence of every distinct line stays.

    Lines end at a line feed and are compared without surrounding white space. Windows skip blank
    lines, which go only if they lie inside a removed window. Texts with fewer lines than a window,
    and so null and empty ones, are unchanged. Rows with the same id and text are one document and
    each get its result. The work for a text is proportional to its length.

    Args:
        near_copy: A document loses all its lines if its five-word shingles are at least this
            similar to those of the earlier document that has most of its windows. Otherwise just
            its changed lines would stay, as a scrap that no search for near copies could recognise.

    Returns:
        Every row with its text rewritten, ``n_lines`` before that and ``n_removed_lines``.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    key = document_key(doc_id, text)
    windows = materialize(_hash_line_windows(docs, key, text, window), "line-windows")
    place = F.struct("document", "span")
    by_window = windows.groupBy(*_WINDOW_HASH)
    firsts = by_window.agg(F.min(place).alias("first"), F.count("*").alias("n"))
    repeated = join_aggregated(windows, firsts.where("n > 1"), _WINDOW_HASH, "inner")
    later = repeated.where(place != F.col("first")).groupBy("document")
    removed = F.sort_array(F.collect_set("span")).alias("spans")
    if near_copy is None:
        covered = later.agg(removed)
    else:
        other = F.when(
            F.col("first.document") != F.col("document"), F.xxhash64("first.document")
        )
        covered = later.agg(
            removed, F.mode(other, deterministic=True).alias("original")
        )
        texts = docs.select(F.xxhash64(key).alias("key"), F.col(text).alias("text"))
        covered = _extend_near_duplicate_spans(covered, texts, near_copy)

    lines = temp_column_name()
    spans = temp_column_name()
    split = F.when(F.col(text) != "", F.split(text, "\n")).otherwise(F.array())
    marked = join_document_results(
        docs, key, covered, lambda found: {lines: split, spans: found["spans"]}
    )
    kept = temp_column_name()
    rewritten = marked.withColumn(
        kept, _lines_outside_spans(F.col(lines), F.col(spans))
    ).withColumns(
        {
            text: F.coalesce(F.array_join(kept, "\n"), text),
            "n_lines": F.array_size(lines),
            "n_removed_lines": F.coalesce(
                F.array_size(lines) - F.array_size(kept), F.lit(0)
            ),
        }
    )
    return rewritten.drop(lines, spans, kept)


def _hash_line_windows(docs: DataFrame, key: Column, text: str, size: int) -> DataFrame:
    """Each window's ``document``, 128-bit hash and ``span`` of line numbers, the stop exclusive."""

    def numbered(line: Column, number: Column) -> Column:
        content = F.btrim(line, F.lit(" \t\r\f\v"))
        return F.struct(number.alias("number"), content.alias("content"))

    def window_at(first: Column) -> Column:
        lines = [F.col("lines")[first + offset] for offset in range(size)]
        contents = [line["content"] for line in lines]
        span = F.struct(
            lines[0]["number"].alias("start"), (lines[-1]["number"] + 1).alias("stop")
        )
        hashes = [
            F.xxhash64(F.lit(name), *contents).alias(name) for name in _WINDOW_HASH
        ]
        return F.struct(*hashes, span.alias("span"))

    filled = F.filter(
        F.transform(F.split(text, "\n"), numbered), lambda line: line.content != ""
    )
    last_start = F.size("lines") - size
    starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start))
    split = docs.select(key.alias("document"), filled.alias("lines"))
    return split.select("document", F.inline(F.transform(starts, window_at)))


def _extend_near_duplicate_spans(
    covered: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Stretch ``spans`` over the whole of each document that is similar to its ``original``.

    A Bloom filter keeps the texts of all documents that are in no such pair out of the shuffles.
    """
    covered = covered.withColumn("copy", F.xxhash64("document"))
    covered, found = materialize_with_metrics(
        covered, "covered-lines", {"pairs": F.count("original")}
    )
    pairs = covered.select("copy", "original").dropna()
    members = pairs.select(F.explode(F.array("copy", "original")).alias("key"))
    texts = BloomFilter.of(members, "key", 2 * found["pairs"]).sift(texts, "key")
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\S+"), 0)
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("words") - _SHINGLE_WORDS, F.lit(0))
    )
    shingles = F.transform(
        starts,
        lambda at: F.xxhash64(*(F.get("words", at + i) for i in range(_SHINGLE_WORDS))),
    )
    sets = texts.withColumn("words", words).select(
        "key",
        F.array_distinct(shingles).alias("set"),
        F.size(F.split("text", "\n")).alias("lines"),
    )
    sets = materialize(sets.distinct(), "paired-shingles")

    compared = pairs.join(sets.toDF("copy", "own", "lines"), "copy")
    compared = compared.join(
        sets.selectExpr("key AS original", "set AS other"), "original"
    )
    common = F.size(F.array_intersect("own", "other"))
    is_similar = (1 + threshold) * common >= threshold * (
        F.size("own") + F.size("other")
    ) - 1e-9
    everything = F.expr("array(struct(0 AS start, lines AS stop))").alias("everything")
    judged = covered.join(
        compared.where(is_similar).select("copy", everything), "copy", "left"
    )
    return judged.select("document", F.coalesce("everything", "spans").alias("spans"))


def _lines_outside_spans(lines: Column, spans: Column) -> Column:
    """The lines outside spans whose starts and stops ascend; null without spans.

    These are the gaps between each span's stop and the next one's start. Spans that overlap or
    touch leave no gap, which merges them.
    """
    gap_starts = F.concat(F.array(F.lit(0)), spans["stop"])
    gap_stops = F.concat(spans["start"], F.array(F.size(lines)))

    def gap(start: Column, stop: Column) -> Column:
        numbers = F.when(start < stop, F.sequence(start, stop - 1)).otherwise(F.array())
        return F.transform(numbers, lambda number: lines[number])

    return F.flatten(F.zip_with(gap_starts, gap_stops, gap))
