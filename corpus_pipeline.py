"""Five-stage pipeline that cleans raw documents and encodes them as token IDs.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUT_FOLDER

Each stage takes a SparkSession, the previous stage's output and the corpus folder. All but the
last return their input columns, passing extra columns through unchanged regardless of name.
Empty input produces empty output. Nulls outside ``text`` never determine whether a document is
kept. Each text is processed in full as a single row, regardless of length.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.llm.batches import named
from chartferry.llm.bpe import Tokenizer, encode_texts
from chartferry.llm.decontamination import flag_contamination
from chartferry.llm.jaccard import drop_near_duplicates
from chartferry.llm.jobs import read_corpus_table, token_digests
from chartferry.llm.language import fit_language_model, identify_languages
from chartferry.llm.line_dedup import remove_repeated_lines
from chartferry.sources.folders import Folder, output_folder, scratch_scope, write_table

NEAR_DUPLICATE_THRESHOLD = 0.8

_DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: Folder
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    Duplicate rows are kept or dropped together. If no document has a ``lang``, all texts containing
    a letter are kept. Long texts are classified without truncation.
    """
    classified = identify_languages(
        _rename_extra_columns(docs), fit_language_model(docs)
    )
    return _restore_columns(docs, classified.where("NOT rejected"))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: Folder
) -> DataFrame:
    """Remove previously seen passages of three or more lines, and update ``n_chars``.

    A document is dropped if this leaves only whitespace, or if it is a near-duplicate of the one
    whose lines it repeats, since the next stage could not match the remaining fragment. Null, empty
    and short texts are unchanged, long texts are scanned in full, and duplicate rows are treated
    identically.
    """
    deduplicated = remove_repeated_lines(
        _rename_extra_columns(docs), near_copy=NEAR_DUPLICATE_THRESHOLD
    )
    is_modified = F.col("n_removed_lines") > 0
    filtered_docs = deduplicated.where(~is_modified | F.col("text").rlike(r"\S"))
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    return _restore_columns(docs, filtered_docs.withColumn("n_chars", n_chars))


def keep_one_per_near_copy_group(
    spark: SparkSession, docs: DataFrame, sf_dir: Folder
) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (five-word shingles, Jaccard threshold 0.8).

    Texts with no words never match other documents and are kept. Duplicate rows are reduced to one.
    Long texts are compared on all their shingles.
    """
    return drop_near_duplicates(docs, words=5, threshold=NEAR_DUPLICATE_THRESHOLD)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: Folder
) -> DataFrame:
    """Drop documents that contain an item from the corpus folder's ``benchmark`` table.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. Long texts are
    scanned in full.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return _restore_columns(
        docs,
        flag_contamination(_rename_extra_columns(docs), benchmark).where(
            "NOT contaminated"
        ),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: Folder) -> DataFrame:
    """Encode every row and check the round trip. Null or empty text produces no token IDs.

    Long texts are encoded without truncation, and duplicate rows are each encoded.

    Returns:
        ``doc_id``, ``lang``, ``source``, ``token_ids``, ``n_tokens``, the digests ``ids_sha256``
        and ``decoded_sha256``, and ``round_trip``: whether the IDs decode to the original text.
    """
    tokenizer = Tokenizer.load()
    passthrough_columns = ["doc_id", "lang", "source"]
    hashed_docs = docs.withColumn(
        "text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256)
    )
    encoded = encode_texts(
        hashed_docs, tokenizer, decode=True, keep=[*passthrough_columns, "text_sha256"]
    )
    round_trip = (F.sha2("decoded", 256) == F.col("text_sha256")).alias("round_trip")
    return encoded.select(
        *passthrough_columns, "token_ids", *token_digests(), round_trip
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_passages),
    ("near_duplicates", keep_one_per_near_copy_group),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(
    spark: SparkSession, sf_dir: Folder, out_dir: Folder | None = None
) -> DataFrame:
    """Run all stages on the corpus folder's ``documents`` table and return the final output.

    Args:
        out_dir: Output folder. Each stage overwrites a Parquet table named after the stage.
            Defaults to a new folder under ``spark.checkpoint.dir``.
    """
    folder = output_folder(spark, out_dir, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs


def _rename_extra_columns(docs: DataFrame) -> DataFrame:
    """Rename extra columns to avoid collisions with operator output columns."""
    indexed_columns = enumerate(docs.columns)
    return docs.toDF(
        *(name if name in _DOCUMENT_COLUMNS else f"_{i}" for i, name in indexed_columns)
    )


def _restore_columns(docs: DataFrame, result: DataFrame) -> DataFrame:
    """Select only the columns of ``docs`` from ``result``, undoing ``_rename_extra_columns``."""
    return result.select(*map(named, _rename_extra_columns(docs).columns)).toDF(
        *docs.columns
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean and tokenize a corpus.")
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    arguments = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), arguments.corpus, arguments.output)
