from itertools import product

import duckdb
import pytest

from chartferry.definitions import load_sql_definition
from chartferry.operators.rules import Rule, first_match
from chartferry.plans.conversion.rule_sets import (
    DETAIL_LABELS,
    EXAM_RULES,
    EYE_PARTS,
    NORMAL_PHRASES,
    PRESCRIPTION_RULES,
)
from tests.support import to_multiset, make_df, rows_of

MAPPED_SCHEMA = "result_text string, target_data_element string, form_name string, result_val string"
PACKED_DATE = "0:2026023009150700:0.000000:0:0"


def apply_rules(spark, rules, rows):
    return make_df(spark, MAPPED_SCHEMA, rows).withColumn(
        "value", first_match(rules, "result_val")
    )


def assert_values(spark, rules, cases):
    assert rows_of(apply_rules(spark, rules, cases)) == [
        (*row, value) for row, value in cases.items()
    ]


def test_exam_rules(spark):
    cases = {
        ("Normal External Exam", None, None, "External exam unremarkable"): "1",
        ("Disc OD", "Right Eye Disc Normal", None, "Pink, flat, sharp margins"): "1",
        ("Disc OD", "Right Eye Disc Normal", None, "pink, flat, sharp margins"): "0",
        ("Disc OD", "Right Eye Disc Normal", None, None): "0",
        ("Disc OD", "Left Eye Disc Normal", None, "Pale"): "Pale",
        ("Anterior Vitreous OD", "Right Eye Virteous Normal", None, "Clear"): "1",
        ("Anterior Vitreous OD", "Right Eye Vitreous Normal", None, "Clear"): "Clear",
        ("Iris Color OS", None, None, "Blue"): "Iris Color Left:Blue",
        ("Iris Color OD", None, None, None): None,
    }
    assert_values(spark, EXAM_RULES, cases)


def test_prescription_rules(spark):
    cases = {
        ("Nystagmus", "Type", None, "Absent"): "0",
        ("Nystagmus", None, None, None): "1",
        ("Vision Correction Type GL", "Type", None, "Bifocal"): "Glasses",
        (
            "Vision Correction Type GL",
            "Comments",
            None,
            "Bifocal",
        ): "Glass Type: Bifocal",
        (None, "Left Eye Type", "Optical Rx (Soft Contacts)", None): "Contacts",
        ("Vision Correction Expiration Date GP", None, None, PACKED_DATE): "2026-02-30",
        (
            "Vision Correction Expiration Date GL",
            None,
            None,
            PACKED_DATE,
        ): "Expiration: 2026-02-30",
        ("Tonometry Time of Day", None, None, PACKED_DATE): "09:15:07",
        ("Tonometry Time of Day", None, None, None): None,
        ("Nystagmus ", None, None, "Absent"): "Absent",
    }
    assert_values(spark, PRESCRIPTION_RULES, cases)


def test_prepended_custom_rule_takes_precedence(spark):
    rules = [Rule("result_val LIKE 'Unable%'", "NULL"), *PRESCRIPTION_RULES]
    cases = {
        ("Nystagmus", None, None, "Unable to test"): None,
        ("Nystagmus", None, None, "x"): "1",
    }
    assert_values(spark, rules, cases)


@pytest.mark.parametrize(
    ("rules", "definition"),
    [(EXAM_RULES, "exam_value"), (PRESCRIPTION_RULES, "prescription_value")],
)
def test_rules_agree_with_sql_definition_on_matches_non_matches_and_nulls(
    spark, rules, definition
):
    titles = [
        *NORMAL_PHRASES,
        *(title for titles in DETAIL_LABELS.values() for title in titles),
    ]
    titles += [
        f"Vision Correction Expiration Date {lens_type}"
        for lens_type in ("SCL", "GP", "GL")
    ]
    titles += [
        "Iris Color OD",
        "Iris Color OS",
        "Nystagmus",
        "Tonometry Time of Day",
        None,
    ]
    parts = ["Virteous", *(part for _, part, _ in EYE_PARTS)]
    elements = [
        f"{side} Eye {part} Normal" for side in ("Right", "Left") for part in parts
    ]
    elements += ["Type", "Right Eye Type", "Left Eye Type", None]
    rows = [
        (title, element, form, value)
        for title, element, form in product(
            titles, elements, ["Optical Rx (Soft Contacts)", None]
        )
        for value in (NORMAL_PHRASES.get(title, "Absent"), PACKED_DATE, None)
    ]
    mapped_df = make_df(spark, MAPPED_SCHEMA, rows)
    indexed_rules = [
        Rule(rule.condition, str(index)) for index, rule in enumerate(rules)
    ]
    assert mapped_df.select(
        first_match(indexed_rules)
    ).dropna().distinct().count() == len(rules)
    query = f"SELECT *, {load_sql_definition(definition)} FROM mapped"
    expected = duckdb.from_arrow(mapped_df.toArrow()).query("mapped", query).fetchall()
    assert to_multiset(apply_rules(spark, rules, rows)) == to_multiset(expected)
