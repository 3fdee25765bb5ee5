"""Suggest target concepts for codes that the concept map does not cover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartferry.functions.ordering import ascending
from chartferry.functions.text import normalize_text, words
from chartferry.operators.joins import join_aggregated
from chartferry.operators.ranking import RANK, first_per_key, top_n_per_key
from chartferry.plans.catalog import read_code_labels
from chartferry.plans.conversion.concept_map import CONCEPT, GENERAL_MAP, ConceptMap
from chartferry.plans.conversion.forms import is_current
from chartferry.settings import DEFAULTS, Settings
from chartferry.sources.folders import materialize
from chartferry.sources.tables import Source, read_table

# Weight of a field's title in the similarity score; the rest comes from its values.
TITLE_WEIGHT = 0.75
# Words that indicate eye laterality in titles and target elements.
EYE_WORDS = {"right": ("od", "right", "rt", "r"), "left": ("os", "left", "lt", "l")}

_STEM_LENGTH = 5
_FIELD_KEYS = ["event_cd", "title"]
_TOKEN_KEYS = ["part", "token"]


def suggest_concept_targets(
    spark: SparkSession,
    source: Source,
    *,
    per_code: int = 3,
    min_similarity: float = 0.3,
    map_file: str = GENERAL_MAP,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Suggest concepts for each charted but unmapped code and title, based on similar mapped codes.

    Fields are compared by TF-IDF cosine similarity over the word stems in their titles and the
    words and number patterns in their values. Sites reuse local codes, so each title of a code gets
    up to ``per_code`` suggestions, and ``titles_on_code`` reports the reuse. A title for one eye is
    never matched to a concept for the other. Each suggestion includes the mapped code it is based
    on and a ``similarity`` from 0 to 1. A field with no match gets one row with a null suggestion.
    """
    concept_map = ConceptMap.load(spark, source, map_file, settings=settings)
    targets = concept_map.entries.select("event_cd", *CONCEPT).dropna(subset="event_cd")
    targets = targets.where("target_data_element != ''").distinct()
    mapped_codes = targets.select("event_cd", F.lit(True).alias("is_mapped")).distinct()
    results = read_table(spark, source, "clinical_event").where(is_current(settings))
    results = results.dropna(subset=["event_cd", "result_val"])
    texts = results.groupBy("event_cd", "event_title_text", "result_val").count()
    # Treat a mapped code as a single field, so its most frequent title outweighs rare variants.
    title = F.coalesce(
        F.when(F.isnull("is_mapped"), normalize_text("event_title_text")), F.lit("")
    )
    texts = texts.join(concept_map.lookup(mapped_codes), "event_cd", "left")
    texts = materialize(texts.withColumn("title", title), "field-texts")
    fields = materialize(_summarize_fields(texts), "fields")

    vectors = _vectorize_fields(texts, read_code_labels(spark, source))
    concepts = fields.join(concept_map.lookup(targets), "event_cd").select(
        F.col("event_cd").alias("similar_event_cd"),
        *CONCEPT,
        F.coalesce(
            _extract_laterality("target_data_element"),
            _extract_laterality("usual_title"),
        ).alias("target_eye"),
    )
    unmapped = fields.where("is_mapped IS NULL").withColumn(
        "eye", _extract_laterality("usual_title")
    )
    candidates = (
        _find_similar_codes(vectors, min_similarity)
        .join(concepts, "similar_event_cd")
        .join(unmapped, _FIELD_KEYS)
        .where("(eye != target_eye) IS NOT TRUE")
    )
    sort_order = [
        F.desc("similarity"),
        *ascending("similar_event_cd", "target_cui", *CONCEPT),
    ]
    best_per_concept = first_per_key(candidates, [*_FIELD_KEYS, *CONCEPT], sort_order)
    suggestions = top_n_per_key(
        best_per_concept, _FIELD_KEYS, sort_order, per_code
    ).select(
        *_FIELD_KEYS,
        F.col(RANK).alias("rank"),
        *CONCEPT,
        "similarity",
        "similar_event_cd",
    )
    return unmapped.join(suggestions, _FIELD_KEYS, "left").drop(
        "title", "is_mapped", "eye"
    )


def _extract_laterality(text_col: str) -> Column:
    """Return ``right`` or ``left`` if the text mentions only that eye, otherwise null."""
    right, left = (
        F.arrays_overlap(words(text_col), F.lit(list(keywords)))
        for keywords in EYE_WORDS.values()
    )
    return F.when(right & ~left, "right").when(left & ~right, "left")


def _summarize_fields(texts: DataFrame) -> DataFrame:
    """Return each field's most frequent title, its result count, and its code's field count."""
    group_keys = [*_FIELD_KEYS, "is_mapped"]
    title_counts = texts.groupBy(*group_keys, "event_title_text").agg(
        F.sum("count").alias("uses")
    )
    fields = title_counts.groupBy(*group_keys).agg(
        F.expr("min_by(event_title_text, struct(-uses, event_title_text))").alias(
            "usual_title"
        ),
        F.sum("uses").alias("result_count"),
    )
    titles_per_code = fields.groupBy("event_cd").agg(
        F.count("*").alias("titles_on_code")
    )
    return join_aggregated(fields, titles_per_code, "event_cd")


def _vectorize_fields(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each field's TF-IDF token weights, normalized so dot products give cosine similarity."""
    label = F.when(F.col("title") == "", F.col("code_display"))
    laterality_words = F.lit(
        [word for keywords in EYE_WORDS.values() for word in keywords]
    )
    title_words = F.array_except(
        words(F.concat_ws(" ", "event_title_text", label)), laterality_words
    )
    stems = F.transform(title_words, lambda word: F.left(word, F.lit(_STEM_LENGTH)))
    # Mask digits so that 20/30 and 20/40 produce the same token.
    number_patterns = F.expr(
        "regexp_extract_all(regexp_replace(result_val, '[0-9]', '9'), '[-+]?9[9.:/]*', 0)"
    )
    tokens_by_part = {
        "title": stems,
        "value": F.concat(words("result_val"), number_patterns),
    }
    token_map = F.create_map(
        *(
            item
            for part, tokens in tokens_by_part.items()
            for item in (F.lit(part), tokens)
        )
    )
    term_freqs = (
        join_aggregated(texts, labels, "event_cd")
        .select(
            *_FIELD_KEYS,
            "is_mapped",
            "count",
            F.explode(token_map).alias("part", "tokens"),
        )
        .withColumn("token", F.explode(F.array_distinct("tokens")))
        .groupBy(*_FIELD_KEYS, "is_mapped", *_TOKEN_KEYS)
        .agg(F.sum("count").alias("count"))
    )
    term_freqs = materialize(term_freqs, "field-tokens")

    num_fields = term_freqs.select(F.count_distinct(*_FIELD_KEYS)).scalar()
    doc_freqs = term_freqs.groupBy(*_TOKEN_KEYS).agg(F.count("*").alias("fields"))
    tfidf = join_aggregated(term_freqs, doc_freqs, _TOKEN_KEYS).withColumn(
        "weight", F.col("count") * F.log1p(num_fields / F.col("fields"))
    )
    norms = tfidf.groupBy(*_FIELD_KEYS, "part").agg(
        F.expr("sqrt(sum(weight * weight))").alias("length")
    )
    part_weight = F.when(F.col("part") == "title", TITLE_WEIGHT).otherwise(
        1 - TITLE_WEIGHT
    )
    weight = F.sqrt(part_weight) * F.col("weight") / F.col("length")
    vectors = join_aggregated(tfidf, norms, [*_FIELD_KEYS, "part"]).withColumn(
        "weight", weight
    )
    return materialize(
        vectors.select(*_FIELD_KEYS, "is_mapped", *_TOKEN_KEYS, "weight"),
        "field-vectors",
    )


def _find_similar_codes(vectors: DataFrame, min_similarity: float) -> DataFrame:
    """Return all (unmapped field, mapped code) pairs that score at least ``min_similarity``."""
    unmapped = vectors.where("is_mapped IS NULL")
    mapped = vectors.where("is_mapped").selectExpr(
        *_TOKEN_KEYS, "event_cd AS similar_event_cd", "weight AS mapped_weight"
    )
    cosine = F.round(F.sum(F.col("weight") * F.col("mapped_weight")), 6)
    return (
        _find_candidate_pairs(unmapped, mapped, min_similarity)
        .join(unmapped, _FIELD_KEYS)
        .join(mapped, ["similar_event_cd", *_TOKEN_KEYS])
        .groupBy(*_FIELD_KEYS, "similar_event_cd")
        .agg(cosine.alias("similarity"))
        .where(F.col("similarity") >= min_similarity)
    )


def _find_candidate_pairs(
    unmapped: DataFrame, mapped: DataFrame, min_similarity: float
) -> DataFrame:
    """Find candidate pairs by prefix filtering. No pair that reaches ``min_similarity`` is missed.

    A field's most common tokens are excluded from the join while the upper bound on their combined
    contribution stays below the threshold. The bound uses each token's maximum weight across the
    mapped codes.
    """
    token_stats = mapped.groupBy(*_TOKEN_KEYS).agg(
        F.count("*").alias("codes"), F.max("mapped_weight").alias("top_weight")
    )
    frequency_window = Window.partitionBy(*_FIELD_KEYS).orderBy(
        F.desc("codes"), *_TOKEN_KEYS
    )
    upper_bound = F.round(
        F.sum(F.col("weight") * F.col("top_weight")).over(frequency_window), 6
    )
    with_bounds = join_aggregated(
        unmapped, token_stats, _TOKEN_KEYS, "inner"
    ).withColumn("bound", upper_bound)
    prefix_tokens = with_bounds.where(F.col("bound") >= min_similarity)
    return (
        prefix_tokens.join(mapped, _TOKEN_KEYS)
        .select(*_FIELD_KEYS, "similar_event_cd")
        .distinct()
    )
