"""Batch jobs that run the corpus operators over full tables.

Each job takes a Spark session and a folder containing ``documents``, ``embeddings``, ``pages``,
``conversations`` or ``benchmark`` as ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.llm.bpe import Tokenizer, encode_texts
from chartferry.llm.decontamination import flag_contamination
from chartferry.llm.jaccard import group_near_duplicates
from chartferry.llm.language import fit_language_model, identify_languages
from chartferry.llm.line_dedup import remove_repeated_lines
from chartferry.llm.merkle import build_manifest
from chartferry.llm.packing import (
    WINDOW,
    assemble_sequences,
    chunk_documents,
    pack_pieces,
)
from chartferry.llm.pages.extraction import extract_main_text, fit_block_labeller
from chartferry.llm.preferences import format_preferences
from chartferry.llm.prefix_trie import build_prefix_trie
from chartferry.llm.search import quantize, top_inner_products
from chartferry.llm.shards import plan_shards
from chartferry.llm.token_counts import count_section_tokens
from chartferry.llm.word_ids import WordEncoder
from chartferry.sources.folders import Folder
from chartferry.sources.tables import table_path


def read_corpus_table(spark: SparkSession, folder: Folder, table: str) -> DataFrame:
    """Read all columns of a corpus table from Parquet."""
    return spark.read.parquet(table_path(folder, table))


def document_languages(spark: SparkSession, folder: Folder) -> DataFrame:
    """Predict every document's language, holding a quarter out of training to measure accuracy.

    Returns:
        ``doc_id``, ``held_out``, ``lang_pred``, ``score`` and ``rejected``.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    docs = read_corpus_table(spark, folder, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    model = fit_language_model(docs.where("NOT held_out"))
    return identify_languages(docs, model, keep=["doc_id", "held_out"]).drop(
        "length_class"
    )


def nearest_embeddings(
    spark: SparkSession,
    folder: Folder,
    *,
    k: int = 10,
    query_step: int = 100,
    scale: int = 1024,
) -> DataFrame:
    """Find the top ``k`` other vectors for each vector whose id is divisible by ``query_step``.

    Components are multiplied by ``scale`` and rounded down, which makes every score exact.

    Returns:
        ``query_id``, ``rank``, ``vec_id`` and ``score``, the inner product.
    """
    embeddings = read_corpus_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize("embedding", scale).alias("embedding")
    )
    return top_inner_products(
        vectors.where(F.col("vec_id") % query_step == 0), vectors, k
    )


def paragraph_token_counts(
    spark: SparkSession, folder: Folder, *, rank_file: Folder | None = None
) -> DataFrame:
    """Count tokens per document and per paragraph.

    Returns:
        ``doc_id``, ``n_tokens`` and ``sections``, as returned by ``count_section_tokens``.
    """
    docs = read_corpus_table(spark, folder, "documents")
    return count_section_tokens(docs, Tokenizer.load(rank_file), keep=["doc_id"])


def near_copy_components(
    spark: SparkSession, folder: Folder, *, words: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Group near-duplicate documents by the Jaccard similarity of their word shingles.

    Returns:
        ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in the group.
    """
    docs = read_corpus_table(spark, folder, "documents")
    return group_near_duplicates(docs, words=words, threshold=threshold)


def token_round_trip(
    spark: SparkSession, folder: Folder, *, rank_file: Folder | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests for auditing both steps.

    Returns:
        ``doc_id`` and the columns of :func:`token_digests`.
    """
    docs = read_corpus_table(spark, folder, "documents")
    decoded = encode_texts(
        docs, Tokenizer.load(rank_file), decode=True, keep=["doc_id"]
    )
    return decoded.select("doc_id", *token_digests())


def token_digests() -> list[Column]:
    """Return ``n_tokens`` and the SHA-256 digests of ``token_ids`` and ``decoded``.

    Token ids are serialized as space-separated decimals before hashing.
    """
    serialized_ids = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def preference_examples(
    spark: SparkSession,
    folder: Folder,
    *,
    chosen: str = "conversations",
    rejected: str = "rejected_conversations",
    rank_file: Folder | None = None,
) -> DataFrame:
    """Join two conversation tables by id into examples with one prompt and two masked completions.

    Returns:
        The columns of ``format_pairs``.
    """
    conversation_dfs = (
        read_corpus_table(spark, folder, table) for table in (chosen, rejected)
    )
    return format_preferences(*conversation_dfs, Tokenizer.load(rank_file))


def page_main_texts(spark: SparkSession, folder: Folder) -> DataFrame:
    """Extract the main text of every web page.

    Returns:
        ``page_id``, ``url``, ``text``, ``n_chars``, ``n_blocks`` and ``n_kept_blocks``.
    """
    pages = read_corpus_table(spark, folder, "pages")
    texts = extract_main_text(pages, fit_block_labeller(pages), keep=["page_id", "url"])
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_blocks", "n_kept_blocks")


def document_shards(
    spark: SparkSession, folder: Folder, *, shard_count: int = 16, copies: str = "cut"
) -> DataFrame:
    """Build a manifest that assigns all documents to shards of roughly equal byte size.

    Identical texts are adjacent. ``copies`` sets how duplicates are handled; see ``plan_shards``.

    Returns:
        ``doc_id``, ``size``, ``text_crc32``, ``law`` (the balancing metric), ``shard``, ``slot``,
        ``grown_shard`` (null, because adding a shard moves every boundary) and ``byte_offset``.
    """
    docs = read_corpus_table(spark, folder, "documents")
    return plan_shards(docs, shard_count, copies=copies).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "byte_offset",
    )


def deduplicated_lines(spark: SparkSession, folder: Folder) -> DataFrame:
    """Remove duplicate runs of three or more lines from documents, keeping the first occurrence.

    Returns:
        ``doc_id``, the remaining ``text``, ``n_lines`` and ``n_removed_lines``.
    """
    docs = read_corpus_table(spark, folder, "documents")
    return remove_repeated_lines(docs.select("doc_id", "text"))


def benchmark_contamination(spark: SparkSession, folder: Folder) -> DataFrame:
    """Flag whether each document contains benchmark items.

    Returns:
        ``doc_id``, ``contaminated``, ``item_ids``, ``coverage``, ``reparameterised`` and
        ``evidence``.
    """
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return flag_contamination(docs, read_corpus_table(spark, folder, "benchmark")).drop(
        "text"
    )


def packing_layout(
    spark: SparkSession,
    folder: Folder,
    *,
    window: int = WINDOW,
    vocabulary: Folder | None = None,
) -> DataFrame:
    """Return each document chunk's checksum and its position in :func:`training_sequences`.

    Returns:
        ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``,
        ``offset`` and ``solved``.
    """
    docs = read_corpus_table(spark, folder, "documents")
    chunks = chunk_documents(docs, WordEncoder.load(vocabulary), window=window)
    checksum = F.crc32("ids").alias("ids_crc32")
    chunk_metadata = chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    return pack_pieces(chunk_metadata, window=window)


def training_sequences(
    spark: SparkSession,
    folder: Folder,
    *,
    window: int = WINDOW,
    vocabulary: Folder | None = None,
) -> DataFrame:
    """Pack all documents into padded token id sequences; see ``assemble_sequences``."""
    docs = read_corpus_table(spark, folder, "documents")
    chunks = chunk_documents(docs, WordEncoder.load(vocabulary), window=window)
    return assemble_sequences(pack_pieces(chunks, window=window), window=window)


def document_manifest(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute the Merkle root and each document's inclusion proof; see ``build_manifest``."""
    return build_manifest(read_corpus_table(spark, folder, "documents"))


def conversation_prefixes(spark: SparkSession, folder: Folder) -> DataFrame:
    """Build a trie of the opening turns shared by conversations; see ``build_prefix_trie``."""
    return build_prefix_trie(read_corpus_table(spark, folder, "conversations"))
