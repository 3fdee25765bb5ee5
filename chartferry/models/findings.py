"""Group free-text exam results by finding, to draft pick lists."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.functions.text import normalize_text, to_sql_literals, words
from chartferry.operators.joins import join_aggregated
from chartferry.plans.conversion.forms import read_current_forms
from chartferry.plans.conversion.rule_sets import NORMAL_PHRASES
from chartferry.settings import DEFAULTS, Settings
from chartferry.sources.folders import materialize
from chartferry.sources.tables import Source

# Placeholder values treated as missing.
BLANK_VALUES = ("", "null", r"\n", "n/a")
# Matches the title prefix of prescription details, which are orders rather than findings.
PRESCRIPTION_TITLES = r"\A(?:vision )?correct"

# Stop words: severity, location and timing modifiers, and function words. None names a finding.
SEVERITY_WORDS = "trace minimal slight faint mild moderate marked severe dense small large very".split()
QUALIFIERS = """
    nasal temporal superior inferior central peripheral upper lower above below near side
    right left both eye od os ou o clock mm
    area sign signs evidence fully further interval significant remains persists
    new old stable unchanged fading improving resolving noted seen present see note longer still
    a an any at for in is are non of on the to was yet""".split()
# Words that describe a finding's progression. Negating one does not negate the finding.
PROGRESSION_WORDS = """
    change changes improvement progression worsening increase decrease growth healing
    better worse larger smaller""".split()
NEGATIONS = ("no", "not", "without")
# Words that negate the adjacent finding.
ABSENCE_WORDS = ("absent", "resolved")
NORMAL_WORDS = ("normal", "wnl", "unremarkable", "nad", "none", "negative")

# Words indicating that the body part could not be examined.
NOT_ASSESSED_WORDS = ("unable", "deferred", "declined", "refused")

# Canonical terms for common findings, each with its variants.
SYNONYMS = {
    "haze": ("hazy", "haziness", "cloudy", "clouding"),
    "pallor": ("pale",),
    "pigment": ("pigmented", "pigmentation"),
    "redness": ("red", "erythema", "hyperemia", "injected"),
    "scar": ("scarred", "scarring"),
    "swelling": ("swollen", "edema", "oedema"),
    "thinning": ("thin", "thinned"),
}

NOT_ASSESSED = "not assessed"
UNSPECIFIED = "unspecified"
NEEDS_REVIEW = "needs review"

# Head-word scores range from 0 to 2. Terms below this threshold are treated as modifiers.
_MIN_HEAD_SCORE = 0.5
# Patterns for negation and pseudo-negation variants, each with its canonical replacement.
_REWRITE_RULES = {
    r"\b(?:not|no longer) (?:seen|present|noted|found|visible)\b": "absent",
    r"\b(?:negative for|free of|absence of|neither|not an?|not(?= \S+ n?or\b))\b": "no",
    r"\b(?:not(?: \S+)?|almost|half|(?!full|complete|total)\w+ly) resolved\b": "resolving",
    r"\bwithin normal limits\b": "normal",
}
# A negation extends no further than the end of its scope. Each scope is a list of items.
_SCOPE_DELIMITER_PATTERN = (
    r"[;.()\n]|\b(?:with|but|plus|otherwise|except|however|though|besides|(?:apart|aside) from)\b"
    r"|(?=\b(?:no|without)\b)"
)
_ITEM_DELIMITER_PATTERN = r",|\band\b"
_ALTERNATIVE_PATTERN = r"\bn?or\b|/"
_NEGATION_PATTERN = rf"\A(?:no|without)\b(?!(?: significant| further| interval)? (?:{'|'.join(PROGRESSION_WORDS)})\b)"
_NEGATED_WORD_PATTERN = r"\bnot(?: yet)? (\p{L}+)"
_PREPOSITION_PATTERN = (
    r"(?<=\S) (?:at|in|of|on|near|over|under|along|around|from|since|after|due to) "
)
_ADVERB_PATTERN = r"\b\p{L}{3,}[^a\W]ly\b"
_PHRASE_KEYS = ["field", "phrase_id"]
_ASSERTION_FLAGS = ("is_denied", "is_firm", "is_doubtful")


def finding_phrase_groups(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group the distinct abnormal phrases of each free-text field by finding.

    A free-text field is a title, ignoring case and padding, whose values are mostly words. Each
    phrase is split into clauses, and each clause is labeled with its head word: the term that most
    often ends a clause or appears alone across the corpus. This distinguishes ``corneal ulcer``
    from ``corneal scar`` without a predefined vocabulary.

    "No" negates the text that follows, including a list closed by "or", up to a preposition. "Not"
    negates one word, and "absent" or "resolved" negate their own clause. A phrase is excluded as
    normal only if it mentions nothing else. Ambiguous phrases are flagged for review, and fall into
    the ``needs review`` group if they have no other.

    Returns:
        One row per ``result_text`` (the field's most frequent spelling) and ``result_val``, with
        its ``result_count``; ``findings``, all its groups with affirmed findings first;
        ``finding_group``, the first of those; that group's ``typical_phrase`` and ``group_count``
        (number of mentions); and ``needs_review``.
    """
    phrases = materialize(
        _load_free_text_phrases(spark, source, settings), "finding-phrases"
    )
    clauses = materialize(_extract_clauses(phrases), "finding-clauses")
    sorted_findings = F.sort_array(
        F.collect_list(F.struct("precedence", "clause", "finding"))
    )["finding"]
    by_phrase = _label_findings(clauses).groupBy(*_PHRASE_KEYS)
    phrase_findings = by_phrase.agg(F.array_distinct(sorted_findings).alias("findings"))
    phrase_flags = clauses.groupBy(*_PHRASE_KEYS).agg(
        F.expr("bool_or(is_normal) AND max(size(terms)) = 0").alias("only_normal"),
        F.expr("bool_or(is_doubtful AND size(terms) > 0)").alias("needs_review"),
    )
    fallback_group = F.when(F.col("needs_review"), NEEDS_REVIEW).otherwise(UNSPECIFIED)
    labeled_phrases = (
        phrases.join(phrase_findings, _PHRASE_KEYS, "left")
        .join(phrase_flags, _PHRASE_KEYS, "left")
        .fillna(False, ["only_normal", "needs_review"])
        .where("findings IS NOT NULL OR NOT only_normal")
        .withColumn("findings", F.coalesce("findings", F.array(fallback_group)))
    )
    labeled_phrases = materialize(labeled_phrases, "finding-groups")

    mentions = labeled_phrases.withColumn("finding_group", F.explode("findings"))
    sort_key = "struct(size(findings), -result_count, length(result_val), phrase_id)"
    groups = mentions.groupBy("field", "finding_group").agg(
        F.expr(f"min({sort_key}).phrase_id").alias("phrase_id"),
        F.sum("result_count").alias("group_count"),
    )
    primary = labeled_phrases.withColumn("finding_group", F.col("findings")[0]).drop(
        "phrase_id"
    )
    texts = phrases.selectExpr(*_PHRASE_KEYS, "result_val AS typical_phrase")
    enriched = join_aggregated(primary, groups, ["field", "finding_group"]).join(
        texts, _PHRASE_KEYS
    )
    return enriched.select(
        "result_text",
        "result_val",
        "result_count",
        "finding_group",
        "typical_phrase",
        "group_count",
        "findings",
        "needs_review",
    )


def _load_free_text_phrases(
    spark: SparkSession, source: Source, settings: Settings
) -> DataFrame:
    """Load the distinct values of free-text fields with their result counts."""
    results = read_current_forms(spark, source, settings).results
    results = results.withColumn("field", normalize_text("result_text"))
    counts = (
        results.where(~F.col("field").rlike(PRESCRIPTION_TITLES))
        .where(~normalize_text("result_val", strip=" .").isin(*BLANK_VALUES))
        .groupBy("field", "result_text", "result_val")
        .agg(F.count_distinct("event_id").alias("uses"))
    )
    counts = materialize(counts, "field-values")
    free_text_count = F.when(F.col("result_val").rlike(r"\p{L}{3}"), F.col("uses"))
    spellings = counts.groupBy("field", "result_text").agg(
        F.sum("uses").alias("uses"), F.sum(free_text_count).alias("wordy")
    )
    fields = spellings.groupBy("field").agg(
        F.expr("min_by(result_text, struct(-uses, result_text))").alias("result_text"),
        F.expr("2 * sum(wordy) >= sum(uses)").alias("is_free_text"),
    )
    is_exam_field = F.col("field").isin([title.lower() for title in NORMAL_PHRASES])
    fields = fields.where(F.col("is_free_text") | is_exam_field).drop("is_free_text")
    phrases = counts.groupBy("field", "result_val").agg(
        F.sum("uses").alias("result_count")
    )
    phrases = phrases.withColumn("phrase_id", F.unhex(F.md5("result_val")))
    return join_aggregated(phrases, fields, "field", "inner")


def _explode_items(phrases: DataFrame) -> DataFrame:
    """Explode phrases into one row per item in each scope, with flags for the item's context."""
    normalized = F.regexp_replace(F.lower("result_val"), r"[ \t-]+", " ")
    for pattern, replacement in _REWRITE_RULES.items():
        normalized = F.regexp_replace(normalized, pattern, replacement)
    split_phrases = phrases.select(
        *_PHRASE_KEYS,
        _split_and_trim(normalized, _SCOPE_DELIMITER_PATTERN).alias("scopes"),
    )
    scopes = split_phrases.withColumn(
        "obstacle_scope",
        _first_match_index("scopes", _any_word_pattern(NOT_ASSESSED_WORDS)),
    ).select(
        *_PHRASE_KEYS,
        "obstacle_scope",
        F.posexplode("scopes").alias("scope_no", "scope"),
    )
    severity_pattern = rf"\A\d|{_any_word_pattern(SEVERITY_WORDS)}"
    is_new_statement = F.transform(
        "items", lambda item, i: (i > 0) & item.rlike(severity_pattern)
    )
    scope_cols = {
        "is_negated": F.col("scope").rlike(_NEGATION_PATTERN),
        "ends_denied": F.col("scope").rlike(_any_word_pattern(ABSENCE_WORDS) + r"\z"),
        "last_listed": _first_match_index("items", _ALTERNATIVE_PATTERN),
        "first_graded": F.nullif(F.array_position(is_new_statement, True), F.lit(0))
        - 1,
        "obstacle_item": _first_match_index(
            "items", _any_word_pattern(NOT_ASSESSED_WORDS)
        ),
    }
    item_lists = scopes.withColumn(
        "items", _split_and_trim(F.col("scope"), _ITEM_DELIMITER_PATTERN)
    ).withColumns(scope_cols)
    items = item_lists.select(
        *scopes.drop("scope").columns,
        *scope_cols,
        F.posexplode("items").alias("item_no", "text"),
    )
    in_first_statement = "(item_no >= first_graded) IS NOT TRUE"
    return items.selectExpr(
        *_PHRASE_KEYS,
        "scope_no",
        "item_no",
        "text",
        f"is_negated AND {in_first_statement} AND item_no <= nvl(last_listed, 0) AS under_negation",
        f"{in_first_statement} AND (is_negated AND last_listed IS NULL OR ends_denied) AS maybe_denied",
        "(scope_no > obstacle_scope OR item_no >= obstacle_item) IS TRUE AS may_be_excuse",
    )


def _extract_clauses(phrases: DataFrame) -> DataFrame:
    """Return one row per mention in each phrase, with its ``terms`` and assertion flags.

    ``is_firm`` is true if the wording alone identifies the mention as a finding. Other mentions,
    such as locations or anything described as normal, count only if their term is identified as a
    finding elsewhere in the corpus.
    """
    text, rest = F.col("text"), F.col("rest")
    normal_text = ", ".join(NORMAL_PHRASES.values()).lower()
    normal_items = map(
        str.strip,
        re.split(f"{_SCOPE_DELIMITER_PATTERN}|{_ITEM_DELIMITER_PATTERN}", normal_text),
    )
    subject_and_location = F.split(rest, _PREPOSITION_PATTERN, 2)
    items = _explode_items(phrases).withColumn(
        "rest", F.regexp_replace(text, _NEGATED_WORD_PATTERN, "")
    )
    items = items.withColumns(
        {
            "subject": subject_and_location[0],
            "place": F.coalesce(F.get(subject_and_location, 1), F.lit("")),
            "is_stock": text.isin(*normal_items, *ABSENCE_WORDS),
            "says_normal": rest.rlike(_any_word_pattern(NORMAL_WORDS)),
        }
    )
    has_normal_word = F.col("says_normal")
    absence_pattern = _any_word_pattern(ABSENCE_WORDS)
    negated = F.col("under_negation") | F.col("subject").rlike(absence_pattern)
    negated |= rest.rlike(
        _any_word_pattern([*ABSENCE_WORDS, "negative", "none"]) + r"\z"
    )
    # In "gram negative ulcer" and "normal tension glaucoma", "negative" and "normal" belong to a
    # modifier, so the head word is still a finding.
    normal_is_modifier = rest.rlike(
        rf"\S negative \S|{_any_word_pattern(NORMAL_WORDS)} \S+ \S"
    )
    definite = (~has_normal_word | normal_is_modifier) & ~F.col("may_be_excuse")
    ambiguous = has_normal_word | F.col("maybe_denied") & ~negated
    # In "no sign of ulcer" the subject has no terms, so the text after the preposition replaces it.
    subject_is_empty = F.size(_extract_terms(F.col("subject"))) == 0

    def build_mentions(part: Column | str, *flags: Column) -> Column:
        fields = [value.alias(name) for name, value in zip(_ASSERTION_FLAGS, flags)]
        alternatives = F.split(part, _ALTERNATIVE_PATTERN)
        return F.transform(
            alternatives, lambda mention: F.struct(mention.alias("thing"), *fields)
        )

    # Anything described as resolved was a finding, regardless of its position in the clause.
    is_resolved = F.col("place").rlike(absence_pattern)
    location_negated = subject_is_empty & negated | is_resolved
    location_definite = (subject_is_empty | is_resolved & ~negated) & definite
    mentions = F.concat(
        build_mentions("subject", negated, definite, ambiguous),
        build_mentions(
            "place",
            location_negated,
            location_definite,
            ambiguous | negated & ~subject_is_empty,
        ),
        build_mentions(
            F.regexp_extract(text, _NEGATED_WORD_PATTERN, 1),
            F.lit(True),
            F.lit(False),
            F.lit(False),
        ),
    )
    clauses = items.select("*", F.posexplode(mentions).alias("thing_no", "mention"))
    # Terms from the normal phrases and the field title are anatomy or attributes that can be normal.
    normal_terms = _extract_terms(F.concat_ws(" ", F.lit(normal_text), "field"))
    terms = _extract_terms(F.col("mention.thing"))
    terms = F.when(has_normal_word, F.array_except(terms, normal_terms)).otherwise(
        terms
    )
    return clauses.where("thing_no = 0 OR mention.thing != ''").select(
        *_PHRASE_KEYS,
        F.struct("scope_no", "item_no", "thing_no").alias("clause"),
        F.when(F.col("is_stock"), F.array()).otherwise(terms).alias("terms"),
        *(f"mention.{name}" for name in _ASSERTION_FLAGS),
        (F.col("is_stock") | has_normal_word & ~F.col("under_negation")).alias(
            "is_normal"
        ),
        text.rlike(_any_word_pattern(NOT_ASSESSED_WORDS)).alias("is_obstacle"),
    )


def _label_findings(clauses: DataFrame) -> DataFrame:
    """Return the ``finding`` of each clause that has one, and its ``precedence`` within the phrase.

    Text after "unable" usually explains why the exam was not done, so it counts only if it is
    charted as a finding elsewhere.
    """
    mentions = clauses.where("NOT is_obstacle").select(
        "*", F.posexplode("terms").alias("position", "term")
    )
    head_score_sql = "int(position = size(terms) - 1) + int(size(terms) = 1)"
    definite_by_term = mentions.where("is_firm").groupBy("term")
    head_scores = definite_by_term.agg(F.expr(f"avg({head_score_sql})").alias("score"))
    head_terms = (
        join_aggregated(
            mentions,
            head_scores.where(F.col("score") >= _MIN_HEAD_SCORE),
            "term",
            "inner",
        )
        .groupBy(*_PHRASE_KEYS, "clause", "is_denied")
        .agg(F.max(F.struct("score", "position", "term"))["term"].alias("term"))
    )
    findings = head_terms.selectExpr(
        *_PHRASE_KEYS,
        "clause",
        "IF(is_denied, 'no ' || term, term) AS finding",
        "IF(is_denied, 2, 0) AS precedence",
    )
    not_assessed = clauses.where("is_obstacle")
    return findings.union(
        not_assessed.select(*_PHRASE_KEYS, "clause", F.lit(NOT_ASSESSED), F.lit(1))
    )


def _split_and_trim(text: Column, pattern: str) -> Column:
    return F.array_remove(
        F.transform(F.split(text, pattern), lambda part: F.trim(part)), ""
    )


def _first_match_index(array_col: str, pattern: str) -> Column:
    """Return the zero-based index of the first element matching ``pattern``, or null if none does."""
    matches = F.transform(array_col, lambda text: text.rlike(pattern))
    return F.nullif(F.array_position(matches, True), F.lit(0)) - 1


def _any_word_pattern(keywords: Sequence[str]) -> str:
    return rf"\b(?:{'|'.join(keywords)})\b"


def _extract_terms(text: Column) -> Column:
    """Extract distinct candidate finding terms, singularized and mapped to their canonical form."""
    pairs = (
        to_sql_literals(variant, canonical)
        for canonical, variants in SYNONYMS.items()
        for variant in variants
    )
    synonym_map = F.expr(f"map({', '.join(pairs)})")
    stop_words_sql = to_sql_literals(
        *SEVERITY_WORDS,
        *QUALIFIERS,
        *PROGRESSION_WORDS,
        *NEGATIONS,
        *ABSENCE_WORDS,
        *NORMAL_WORDS,
    )
    stop_words = F.expr(f"array({stop_words_sql})")
    content_words = F.array_except(
        words(F.regexp_replace(text, _ADVERB_PATTERN, "")), stop_words
    )
    singular = F.transform(
        content_words, lambda word: F.regexp_replace(word, r"(?<=..[^isu])s\z", "")
    )
    return F.array_distinct(
        F.transform(singular, lambda word: F.coalesce(synonym_map[word], word))
    )
