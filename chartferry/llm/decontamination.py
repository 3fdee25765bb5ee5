"""Finding benchmark items in documents, even with other numbers, names or units in them.

Both sides are rewritten to templates, in which those words are typed placeholders. Windows of the
templates are joined by hash. A match counts if it fills the item's slots consistently: the same
value wherever the item repeats one, and different values where the item's differ.

Wording that many items share, such as an instruction, says nothing about any one of them. Items
with one template therefore count as one, and each is judged by the tokens that are its own. No
window leads to more than a few wordings, so the work never grows as documents times items.

A value may take several words, like "Mary Jane", "twenty-five" or "3/4". A text that has one is
read twice: word by word, and with each such value as a single slot. Everything runs on built-in
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartferry.llm.documents import document_key, join_document_results
from chartferry.operators.joins import join_aggregated
from chartferry.sources.folders import materialize

MAX_BROADCAST_TOKENS = 4_000_000
"""The benchmark's windows, about 32 bytes per token, are broadcast up to this many tokens."""

# English words for numbers and units, and the pronouns that change along with a name.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen""".split()
_COUNTED_UNITS = """
    second minute hour day week month year millimeter centimeter meter kilometer millimetre
    centimetre metre kilometre yard mile acre hectare milligram gram kilogram ton tonne ounce pound
    milliliter liter millilitre litre cup pint quart gallon cent dollar euro rupee degree watt volt
    """.split()
UNITS = [
    *(unit + ending for unit in _COUNTED_UNITS for ending in ("", "s")),
    *"inch inches foot feet percent yen mm cm m km ft mg g kg oz lb lbs ml l mph kph".split(),
    *"$ € £ ¥ % °".split(),
]
PRONOUNS = "he she him her his hers himself herself".split()
# Words that often open a sentence and are never names.
SENTENCE_OPENERS = """
    after an and at before but each every find for how if in it on so that the then there they this
    to what when where which who why""".split()

# The marks across which a value never goes on.
_STOP_PUNCTUATION = ".,;:!?\r\n"
# Scripts without spaces: Thai, Lao, Tibetan and Burmese; Khmer; kana; Chinese characters.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u109F\u1780-\u17FF\u3005-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
# A word, a letter of those scripts, a number or a unit sign, with its stop if it has one.
_TOKEN_PATTERN = (
    rf"(?:[a-zA-Z[\p{{L}}&&[^{_UNSPACED_SCRIPT_RANGES}]]][a-z[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]]]*+|\p{{L}}\p{{M}}*+"
    rf"|\d++(?:,\d{{3}}){{0,6}}(?:\.\d++)?|[$€£¥%°])[{_STOP_PUNCTUATION}]?"
)
# What stands in a template for a slot or a pronoun; any other word stands as its hash.
_NUMBER, _NAME, _UNIT, _PRONOUN = 1, 2, 3, 4
# An item is indexed in three cases, and in each by its words and by its two readings' templates.
_VARIANT_KEYS = ["case", "reading", "verbatim"]


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    window: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.6,
    min_consistency: float = 0.8,
    min_evidence: int = 3,
    max_sharing: int = 4,
) -> DataFrame:
    """Mark the documents that hold a benchmark item, verbatim or re-parameterised.

    Punctuation and spacing are ignored, and so is writing a passage in one case. Scripts without
    spaces are read by character. Every item with a token is searched for, by its words and by its
    template; one that has no window's worth of own tokens is a single window, shared wording and
    all. Null items match nothing, and items of equal text count once, under their least id. Null
    and empty texts are clean. Every position of a text is searched, however long it is. Each row is
    judged by its own text, also where ids are null or repeated.

    Args:
        benchmark: ``item_id`` and ``text``.
        window: The tokens in a window.
        min_tokens, min_coverage: An item is found if consistent matches cover this many of its own
            tokens, or this share of them.
        min_consistency: The least number of distinct values, on the side that has fewer, per
            distinct pairing of an item's value with a document's. At 1 they pair one to one.
        min_evidence: How many tokens of a re-parameterised item must be unchanged. Numbers agree by
            chance, so they count only in a window that is unchanged throughout.
        max_sharing: The tokens of a window that more different items have are no item's own.

    Returns:
        Every row with ``contaminated``; the sorted ``item_ids`` found in it; ``coverage``, the
        greatest share of one of them; ``reparameterised``, true if a slot's value differs in the
        reading that covers most of an item, a tie going to the verbatim one; and ``evidence``, the
        most unchanged tokens in such a reading. Of items with one template, those quoted are named,
        or else the best fit of least id.
    """
    if min(window, max_sharing) < 1:
        raise ValueError("window and max_sharing must be at least 1")
    key = document_key(doc_id, text)
    texts = docs.select(key.alias("document"), F.col(text).alias("text"))
    hits = _find_window_hits(
        texts, _build_benchmark_index(benchmark, window, max_sharing), window
    )
    needed = F.when(F.col("item.is_whole"), min_evidence).otherwise(
        min(min_evidence, 1)
    )
    telling = hits.where(F.col("item.verbatim") | (F.size("agreeing") >= needed))
    consistent = _aggregate_hits(telling).where(F.col("consistency") >= min_consistency)
    items = consistent.groupBy("document", "reading", "item").agg(
        _distinct_count(F.flatten(F.collect_set("covered"))).alias("tokens"),
        _distinct_count(F.flatten(F.collect_set("agreeing"))).alias("evidence"),
        F.bool_and("unchanged").alias("unchanged"),
    )
    coverage = F.col("tokens") / F.col("item.tokens")
    found = items.where((F.col("tokens") >= min_tokens) | (coverage >= min_coverage))
    found = found.where(F.col("item.verbatim") | (F.col("evidence") >= min_evidence))
    fit = F.struct(coverage.alias("coverage"), "unchanged", "evidence", "item.item_id")
    best_first = F.struct(
        -coverage, ~F.col("unchanged"), -F.col("evidence"), "item.item_id"
    )
    families = found.groupBy("document", "item.family").agg(
        F.min_by(fit, best_first).alias("fit"),
        F.collect_set(F.when(F.col("item.verbatim"), F.col("item.item_id"))).alias(
            "quoted"
        ),
    )
    named = F.when(F.size("quoted") > 0, F.col("quoted")).otherwise(
        F.array("fit.item_id")
    )
    findings = families.groupBy("document").agg(
        F.array_distinct(F.array_compact(F.flatten(F.collect_list(named)))).alias(
            "item_ids"
        ),
        F.max("fit.coverage").alias("coverage"),
        F.max(~F.col("fit.unchanged")).alias("reparameterised"),
        F.max("fit.evidence").alias("evidence"),
    )

    def verdict(finding: Column) -> dict[str, Column]:
        return {
            "contaminated": finding.isNotNull(),
            "item_ids": F.coalesce(F.sort_array(finding["item_ids"]), F.array()),
            "coverage": F.coalesce(finding["coverage"], F.lit(0.0)),
            "reparameterised": F.coalesce(finding["reparameterised"], F.lit(False)),
            "evidence": F.coalesce(finding["evidence"], F.lit(0)),
        }

    return join_document_results(
        docs, key, materialize(findings, "contamination"), verdict
    )


def _build_templates(rows: DataFrame, always_both: bool = False) -> DataFrame:
    """Per ``reading`` of ``text``, a row with arrays ``words``, in lower case, and ``template``."""

    def canonical(token: Column, word: Column) -> Column:
        listed = (
            F.when(word.isin(NUMBER_WORDS), _NUMBER)
            .when(word.isin(UNITS), _UNIT)
            .when(word.isin(PRONOUNS), _PRONOUN)
            .otherwise(F.xxhash64(word))
        )
        return (
            F.when(
                word.isin(*NUMBER_WORDS, *UNITS, *PRONOUNS, *SENTENCE_OPENERS), listed
            )
            .when(word < "A", _NUMBER)
            .when(~token.startswith(word) & (token != F.upper(token)), _NAME)
            .otherwise(F.xxhash64(word))
        )

    tokens = rows.withColumn(
        "tokens", F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)
    )
    bare = F.transform(
        "tokens", lambda token: F.lower(F.btrim(token, F.lit(_STOP_PUNCTUATION)))
    )
    words = tokens.withColumn("words", bare)
    templates = words.withColumn("template", F.zip_with("tokens", "words", canonical))
    bounded = templates.withColumn("bounds", _value_bounds())
    return bounded.select(
        *rows.drop("text").columns, F.inline(_tokenization_variants(always_both))
    )


def _value_bounds() -> Column:
    """The positions, from 0 to the end, that do not lie between two words of one value."""

    def is_bound(at: Column) -> Column:
        entry = F.get("template", at)
        same_type = _is_slot(entry) & (entry == F.get("template", at - 1))
        stopped = F.right(F.get("tokens", at - 1), F.lit(1)).isin(*_STOP_PUNCTUATION)
        return F.when(same_type, stopped).otherwise(True)

    return F.filter(F.sequence(F.lit(0), F.array_size("template")), is_bound)


def _tokenization_variants(always_both: bool) -> Column:
    """The text word by word and, if that differs, with the words between two bounds joined."""
    bounds, words = F.col("bounds"), F.col("words")

    def value(start: Column, index: Column) -> Column:
        last = bounds[index + 1] - 1
        parts = F.transform(F.sequence(start, last), lambda at: words[at])
        return F.when(last == start, words[start]).otherwise(F.array_join(parts, " "))

    starts = F.slice(bounds, 1, F.array_size(bounds) - 1)
    by_word = F.struct(F.lit(0).alias("reading"), "words", "template")
    by_value = F.struct(
        F.lit(1).alias("reading"),
        F.transform(starts, value).alias("words"),
        F.transform(starts, lambda start: F.col("template")[start]).alias("template"),
    )
    differs = F.array_size(bounds) <= F.array_size(words)
    return F.when(differs | always_both, F.array(by_word, by_value)).otherwise(
        F.array(by_word)
    )


def _explode_positions(templates: DataFrame, last: Column) -> DataFrame:
    """One row per ``position`` from 0 to ``last``. Generated code shares the arrays among them."""
    positions = F.when(last >= 0, F.sequence(F.lit(0), last))
    return templates.withColumn("position", F.explode(positions))


def _is_slot(entry: Column) -> Column:
    return entry.between(_NUMBER, _UNIT)


def _slice_window(values: str) -> Column:
    """The part of an array that the row's window covers."""
    return F.slice(values, F.col("position") + 1, F.col("span"))


def _window_key(verbatim: Column) -> Column:
    by_words, by_template = (
        F.xxhash64(verbatim, _slice_window(name)) for name in ("words", "template")
    )
    return F.when(verbatim, by_words).otherwise(by_template)


def _patterns(benchmark: DataFrame) -> DataFrame:
    """Per view, one item for each ``wording`` and way of repeating values in it.

    A ``family`` is the items that differ only in their values.
    """
    texts = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    # Names cannot be told in a passage of one case, so each item is also indexed in those forms.
    cases = texts.select(
        "item_id",
        F.xxhash64("text").alias("text_hash"),
        F.posexplode(F.array("text", F.lower("text"), F.upper("text"))).alias(
            "case", "text"
        ),
    )
    family = F.min_by(F.xxhash64("template"), F.struct("case", -F.col("reading")))
    readings = _build_templates(cases, always_both=True).where(F.size("words") > 0)
    views = readings.withColumn("family", family.over(Window.partitionBy("text_hash")))
    views = views.withColumn("verbatim", F.explode(F.lit([False, True])))

    verbatim = F.col("verbatim")
    first_uses = F.zip_with(
        "words",
        "template",
        lambda w, t: F.when(_is_slot(t), F.array_position("words", w)),
    )
    wording = F.when(verbatim, F.xxhash64("words")).otherwise(F.xxhash64("template"))
    variant = F.when(verbatim, F.xxhash64("template")).otherwise(F.xxhash64(first_uses))
    least_id = F.struct(F.isnull("item_id"), "item_id", "text_hash")
    chosen = F.min_by(
        F.struct("item_id", "family", "words", "template"), least_id
    ).alias("chosen")
    alike = views.where("NOT verbatim OR reading = 0").groupBy(
        *_VARIANT_KEYS, wording.alias("wording"), variant.alias("variant")
    )
    patterns = alike.agg(chosen).select(
        *_VARIANT_KEYS, "wording", "variant", "chosen.*"
    )
    return materialize(patterns, "item-patterns")


def _build_benchmark_index(
    benchmark: DataFrame, width: int, max_sharing: int
) -> DataFrame:
    """The items' windows that hold ``own`` tokens, each with its ``key``, ``start`` and ``span``.

    A window's ``anchor`` is the hash of its template, as far as ``width`` goes.
    """
    patterns = _patterns(benchmark)
    identity = [*_VARIANT_KEYS, "wording", "variant"]
    tokens = F.size("words")
    places = F.sequence("position", F.col("position") + F.col("span") - 1)
    key = _window_key(F.col("verbatim"))
    windows = _explode_positions(patterns, tokens - width).withColumn(
        "span", F.lit(width)
    )
    windows = windows.select(
        *identity, F.xxhash64(*_VARIANT_KEYS, key).alias("key"), "position", "span"
    )
    common = windows.groupBy("key").agg(F.count_distinct("wording").alias("items"))
    common = join_aggregated(
        windows, common.where(F.col("items") > max_sharing), "key", "inner"
    )
    shared = F.sort_array(F.array_distinct(F.flatten(F.collect_list(places))))
    marked = patterns.join(
        common.groupBy(*identity).agg(shared.alias("shared")), identity, "left"
    )

    is_whole = tokens - F.zeroifnull(F.array_size("shared")) < width
    marked = marked.withColumns(
        {
            "is_whole": is_whole,
            "span": F.when(is_whole, tokens).otherwise(width),
            "shared": F.coalesce(F.when(~is_whole, F.col("shared")), F.array()),
        }
    )
    item = F.struct(
        "item_id",
        "family",
        "verbatim",
        "is_whole",
        F.xxhash64("wording", "shared").alias("reading"),
        (tokens - F.size("shared")).alias("tokens"),
    )
    anchored = F.least("span", F.lit(width))
    kinds = F.transform(
        _slice_window("template"),
        lambda kind: F.when(_is_slot(kind), kind).otherwise(0),
    )
    entries = _explode_positions(
        marked.withColumn("item", item), tokens - F.col("span")
    ).select(
        F.xxhash64(anchored, F.slice(_slice_window("template"), 1, width)).alias(
            "anchor"
        ),
        key.alias("key"),
        "item",
        F.col("position").alias("start"),
        "span",
        F.filter(places, lambda at: ~F.array_contains("shared", at)).alias("own"),
        F.transform(_slice_window("words"), lambda word: F.xxhash64(word)).alias(
            "values"
        ),
        F.when(~F.col("verbatim"), kinds.cast("array<tinyint>")).alias("kinds"),
    )
    return materialize(entries.where(F.size("own") > 0).distinct(), "items")


def _find_window_hits(docs: DataFrame, index: DataFrame, width: int) -> DataFrame:
    """Each document window that an item has too, with its words' hashes and those ``agreeing``."""
    by_anchor_size = index.groupBy(F.least("span", F.lit(width)))
    sizes = dict(by_anchor_size.agg(F.sum(F.greatest("span", F.lit(width)))).collect())
    anchors = index.select("anchor", "span").distinct()
    entries = index.drop("anchor").distinct()

    def anchor(size: int) -> Column:
        opening = (
            F.get("template", F.col("position") + offset) for offset in range(size)
        )
        return F.xxhash64(F.lit(size), *opening)

    readings = _build_templates(docs)
    probes = _explode_positions(readings, F.size("words") - 1)
    probes = probes.withColumn(
        "anchor", F.explode(F.array(*map(anchor, sizes or [width])))
    )
    if sum(sizes.values()) <= MAX_BROADCAST_TOKENS:
        windows = probes.join(F.broadcast(anchors), "anchor")
        entries = F.broadcast(entries)
    else:
        # A text's arrays must be shuffled once, not once per position.
        bare = probes.drop("words", "template")
        by_text = join_aggregated(bare, anchors, "anchor", "inner").groupBy(
            "document", "reading"
        )
        starts = by_text.agg(
            F.collect_set(F.struct("position", "span")).alias("starts")
        )
        windows = readings.join(starts, ["document", "reading"]).select(
            "*", F.inline("starts")
        )

    keys = F.array(*(_window_key(F.lit(verbatim)) for verbatim in (False, True)))
    found = windows.select(
        "document",
        "reading",
        "position",
        "span",
        _slice_window("words").alias("found"),
        keys.alias("key"),
    )
    hits = found.withColumn("key", F.explode("key")).join(entries, ["key", "span"])
    hits = hits.withColumn("found", F.transform("found", lambda word: F.xxhash64(word)))
    agreeing = """filter(sequence(start, start + span - 1), at -> values = found
        OR values[at - start] = found[at - start] AND kinds[at - start] != {})"""
    return hits.withColumn("agreeing", F.expr(agreeing.format(_NUMBER)))


def _aggregate_hits(hits: DataFrame) -> DataFrame:
    """Gather the hits that place an item at the same point of a document, and check their slots."""

    def pairing(value: Column, offset: Column) -> Column:
        pair = F.struct(value.alias("asked"), F.col("found")[offset].alias("filled"))
        return F.when(_is_slot(F.col("kinds")[offset]), pair)

    def union(arrays: Column | str) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(arrays)))

    shift = (F.col("position") - F.col("start")).alias("shift")
    matches = hits.groupBy("document", "reading", "item", shift).agg(
        F.sort_array(union("own")).alias("covered"),
        F.sort_array(union("agreeing")).alias("agreeing"),
        F.flatten(F.collect_set(F.array_compact(F.transform("values", pairing)))).alias(
            "pairings"
        ),
    )
    values = F.least(
        _distinct_count("pairings.asked"), _distinct_count("pairings.filled")
    )
    pairings = _distinct_count(F.transform("pairings", lambda pair: F.xxhash64(pair)))
    judged = {
        "consistency": F.coalesce(F.try_divide(values, pairings), F.lit(1.0)),
        "unchanged": F.forall("pairings", lambda pair: pair["asked"] == pair["filled"]),
    }
    return matches.withColumns(judged)


def _distinct_count(values: Column | str) -> Column:
    return F.size(F.array_distinct(values))
