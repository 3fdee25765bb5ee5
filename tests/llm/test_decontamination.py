import re
from collections import defaultdict
from itertools import product
from random import Random

import pytest

from chartferry.llm import decontamination, jobs
from chartferry.llm.decontamination import flag_contamination
from chartferry.sources.folders import materialize
from tests.llm.support import make_documents_df, generate_text, read_table_rows
from tests.support import to_multiset, make_df, get_physical_plan

# Synthetic benchmark items.
QUESTION_TEMPLATE = "{} buys {} {} of flour and gives {} {} to {}. How much more flour does {} have than {}?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 12, "kg", 5, "kg", "Ann", "Tom", "Ann"
)
SERIES_QUESTION = "Continue: 2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31"
JOURNEY_TEMPLATE = (
    "{0} rides {1} miles and rests. {0} then walks {2} miles. How far does {0} go?"
)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SERIES_QUESTION),
    (3, "Who painted the blue barn?"),
]
BENCHMARK_ITEMS += [
    (4, None),
    (5, ""),
    (6, "the flour"),
    (None, "which bird sings before the sun is up"),
]
BENCHMARK_ITEMS += [(7, JOURNEY_TEMPLATE.format("Ana Maria", "forty-two", "1 1/2"))]
BENCHMARK_ITEMS += [
    (8, "Define photosynthesis briefly"),
    (9, "Tom has 3 apples and 5 pears."),
    (10, "Oslo"),
]
BENCHMARK_ITEMS += [
    (11, "小明有3个苹果，他又买了5个，现在一共有多少个苹果？"),
    (12, "什么是熵？"),
]
BENCHMARK_SCHEMA = "item_id long, text string"

CASES = {
    "verbatim": (f"Exercise. {ORIGINAL_QUESTION} Answer below.", [1], False),
    "lower case": (ORIGINAL_QUESTION.lower().replace(" ", " \n"), [1], False),
    "shouted": (ORIGINAL_QUESTION.upper().replace(" ", "!! "), [1], False),
    "other values": (
        QUESTION_TEMPLATE.format(
            "Zoë", "1,250.5", "pounds", "seven", "pounds", "Raj", "Zoë", "Raj"
        ),
        [1],
        True,
    ),
    "longer values": (
        QUESTION_TEMPLATE.format(
            "Mary Jane", "sixty-two", "kg", "3/4", "kg", "Li Na", "Mary Jane", "Li Na"
        ),
        [1],
        True,
    ),
    "shorter values": (JOURNEY_TEMPLATE.format("Bo", 7, 2), [7], True),
    "inconsistent longer values": (
        QUESTION_TEMPLATE.format(
            "Mary Jane", "sixty-two", "kg", "3/4", "kg", "Li Na", "Mary Lou", "Li Bo"
        ),
        [],
        False,
    ),
    "a longer name after a stop": (
        "Quiz: " + JOURNEY_TEMPLATE.format("Jo Ann Lee", 7, 2),
        [7],
        True,
    ),
    "verbatim after a heading": (f"Quiz {ORIGINAL_QUESTION}", [1], False),
    "very many longer values": ("Mary Jane has 1 2 " * 40_000, [], False),
    "inconsistent": (
        QUESTION_TEMPLATE.format("Zoë", 3, "cups", 3, "g", "Raj", "Li", "Bo"),
        [],
        False,
    ),
    "most of an item": (ORIGINAL_QUESTION.split(" ", 3)[3], [1], False),
    "a common phrase": (
        "I wonder how much more flour does Kim have in store",
        [],
        False,
    ),
    "two items": (f"{SERIES_QUESTION} who painted the blue barn", [2, 3], False),
    "another table of numbers": (
        "Totals: " + ", ".join(map(str, range(40))),
        [],
        False,
    ),
    "at the end of a long text": (
        f"{generate_text(0, 500)} " * 400 + ORIGINAL_QUESTION,
        [1],
        False,
    ),
    "an item of two words": ("sift the flour", [6], False),
    "an item of one word": ("flights to Oslo are late", [10], False),
    "any other name": ("flights to Lima are late", [], False),
    "a short item": ("now define photosynthesis briefly please", [8], False),
    "other values in a short item": ("Ann has 7 apples and 9 pears.", [9], True),
    "no spaces": (
        "请回答：什么是熵？小明有3个苹果他又买了5个现在一共有多少个苹果",
        [11, 12],
        False,
    ),
    "other values and no spaces": (
        "小明有8个苹果，他又买了2个，现在一共有多少个苹果？",
        [11],
        True,
    ),
    "empty": ("", [], False),
    "null": (None, [], False),
}


def flag_cases(spark):
    rows = [(None, text, name, "x") for name, (text, _, _) in CASES.items()]
    docs_df = make_df(
        spark, "doc_id long, text string, words string, coverage string", rows * 2
    )
    return flag_contamination(
        materialize(docs_df, "cases"), make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    ).collect()


@pytest.fixture(scope="module")
def verdicts(spark):
    return flag_cases(spark)


@pytest.mark.parametrize("name", CASES)
def test_contamination_flags_match_expected(verdicts, name):
    _, item_ids, reparameterised = CASES[name]
    actual = [
        (r.contaminated, r.item_ids, r.reparameterised)
        for r in verdicts
        if r.words == name
    ]
    assert actual == [(bool(item_ids), item_ids, reparameterised)] * 2


def test_results_match_when_benchmark_exceeds_broadcast_limit(
    spark, large, monkeypatch, verdicts
):
    plans = []

    def materialize_spy(df, label):
        plans.append(get_physical_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_TOKENS", 0)
    assert sorted(map(str, flag_cases(spark))) == sorted(map(str, verdicts))
    assert not re.search("Broadcast|Python|Arrow|Pandas", "".join(plans))


def test_handles_empty_tables_and_null_item_ids(spark):
    docs_df = make_documents_df(spark, [(1, "Which bird sings before the sun is up?")])
    assert flag_contamination(
        docs_df, make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    ).first()[2:4] == (True, [])
    assert (
        not flag_contamination(docs_df, make_df(spark, BENCHMARK_SCHEMA, []))
        .first()
        .contaminated
    )
    assert (
        flag_contamination(
            docs_df.limit(0), make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
        ).count()
        == 0
    )


def test_job_flags_only_documents_with_benchmark_ngram_overlap(spark, corpus_dir):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(item["text"])
            for item in read_table_rows(corpus_dir, "benchmark")
        )
    )
    docs = read_table_rows(corpus_dir, "documents")
    expected = [
        (row["doc_id"], bool(extract_ngrams(row["text"]) & benchmark_ngrams))
        for row in docs
    ]
    assert any(flag for _, flag in expected)
    result_df = jobs.benchmark_contamination(spark, corpus_dir).select(
        "doc_id", "contaminated"
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_ignores_boilerplate_and_deduplicates_template_matches(spark):
    instruction = (
        "read the passage below and then pick the one answer that fits it best of all"
    )
    items = [(n, f"{instruction}: {generate_text(n, 3 + n % 20)}") for n in range(300)]
    items += [(n, JOURNEY_TEMPLATE.format("Al", n, n + 1)) for n in range(300, 600)]
    cases = {
        instruction: [],
        f"{instruction}: {generate_text(1000, 20)}": [],
        items[20][1]: [20],
        items[19][1]: [19],
        generate_text(19, 22): [19],
        items[444][1]: [444],
        JOURNEY_TEMPLATE.format("Bo", 7, 2): [300],
    }
    docs_df = make_documents_df(spark, list(enumerate(cases)))
    actual = flag_contamination(
        docs_df, make_df(spark, BENCHMARK_SCHEMA, items)
    ).collect()
    assert {row.text: row.item_ids for row in actual} == cases
    assert {row.evidence for row in actual if row.item_ids == [19]} == {22, 29}


def reference_token_views(text):
    """Split on whitespace into two (kind, value) lists: per word, and with multi-word values merged."""
    word_tokens, merged_tokens = [], []
    for token in text.split():
        kind = (
            1
            if token.isdigit()
            else 3 if token.lower() in ("kg", "cm") else token.lower()
        )
        word_tokens.append((2 if token.istitle() else kind, token.lower()))
    for kind, value in word_tokens:
        if kind in (1, 2, 3) and merged_tokens and merged_tokens[-1][0] == kind:
            value = f"{merged_tokens.pop()[1]} {value}"
        merged_tokens.append((kind, value))
    return word_tokens, merged_tokens


def reference_patterns(items, window):
    """Yield (compared token field, tokens, scored positions, n-gram size) per view and distinct item."""
    for normalize, (view, field) in product((str, str.lower), [(0, 0), (1, 0), (0, 1)]):
        distinct_items = {}
        patterns_by_ngram = defaultdict(set)
        for tokens in (reference_token_views(normalize(text))[view] for text in items):
            pattern = tuple(token[field] for token in tokens)
            values = [v for _, v in tokens]
            distinct_items.setdefault(
                (pattern, tuple(map(values.index, values))), tokens
            )
            for start in range(len(tokens) - window + 1):
                patterns_by_ngram[pattern[start : start + window]].add(pattern)
        for (pattern, _), tokens in distinct_items.items():
            scored = set(positions := range(len(tokens)))
            for start in positions:
                if len(patterns_by_ngram[pattern[start : start + window]]) > 4:
                    scored -= set(range(start, start + window))
            yield (
                field,
                tokens,
                *(
                    (scored, window)
                    if len(scored) >= window
                    else (positions, len(positions))
                ),
            )


def reference_coverage(text, patterns):
    """Return the highest coverage of any matching item, trying every alignment by brute force."""
    max_coverage = 0
    for doc, (field, item, scored, ngram_size) in product(
        reference_token_views(text), patterns
    ):
        covered, all_exact = set(), set()
        for shift in range(-len(item), len(doc)):
            matched, exact = set(), set()
            for start in range(
                max(-shift, 0), min(len(item), len(doc) - shift) - ngram_size + 1
            ):
                pairs = {
                    pos: (item[pos], doc[pos + shift])
                    for pos in range(start, start + ngram_size)
                }
                if (
                    all(a[field] == b[field] for a, b in pairs.values())
                    and pairs.keys() & scored
                ):
                    ngram_exact = {pos for pos, (a, b) in pairs.items() if a[1] == b[1]}
                    ngram_exact = {
                        pos
                        for pos in ngram_exact
                        if len(ngram_exact) == ngram_size or item[pos][0] != 1
                    }
                    matched, exact = (
                        matched | (pairs.keys() if ngram_exact else set()),
                        exact | ngram_exact,
                    )
            slots = (pos for pos in matched if item[pos][0] in (1, 2, 3))
            substitutions = {(item[pos][1], doc[pos + shift][1]) for pos in slots}
            if all(
                len(set(values)) / len(substitutions) >= 0.8
                for values in zip(*substitutions)
            ):
                covered = covered | matched.intersection(scored)
                all_exact = all_exact | exact
        if (len(covered) >= 7 or len(covered) / len(scored) >= 0.6) and (
            field or len(all_exact) >= 3
        ):
            max_coverage = max(max_coverage, len(covered) / len(scored))
    return max_coverage


@pytest.mark.parametrize("seed", range(2))
def test_random_cases_match_reference_implementation(spark, seed):
    rng = Random(seed)
    slot_vocabs = [["Al", "Bo", "Cy"], ["1", "2", "3"], ["kg", "cm"]]

    def generate_tokens(count):
        literals = "ka ri to mu sa ne".split()
        return [
            rng.choice(rng.choice([literals] * 4 + slot_vocabs)) for _ in range(count)
        ]

    def mutate_token(token):
        replacements = next(
            (vocab for vocab in slot_vocabs if token in vocab), [token] * 9 + ["zu"]
        )
        return rng.choice(replacements) if rng.random() < 0.4 else token

    shared_prefix = generate_tokens(7)
    items = [
        shared_prefix * (n % 2) + generate_tokens(rng.randint(2, 14)) for n in range(16)
    ]
    items += [list(map(mutate_token, items[2])) for _ in range(8)]
    variants = (
        list(map(mutate_token, rng.choice(items)))[rng.choice([0, 0, 3]) :]
        for _ in range(120)
    )
    texts = [
        " ".join(generate_tokens(2) + variant + generate_tokens(2))
        for variant in variants
    ]
    items = list(map(" ".join, items))

    patterns = list(reference_patterns(items, window=4))
    expected = list(
        enumerate(float(reference_coverage(text, patterns)) for text in texts)
    )
    assert 20 < sum(coverage > 0 for _, coverage in expected) < 110
    input_dfs = make_documents_df(spark, enumerate(texts)), make_df(
        spark, BENCHMARK_SCHEMA, enumerate(items)
    )
    result_df = flag_contamination(*input_dfs, window=4, min_tokens=7)
    assert to_multiset(result_df.select("doc_id", "coverage")) == to_multiset(expected)
