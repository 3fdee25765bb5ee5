"""Rules that convert charted text into the values that the target system expects.

Rules are evaluated on a mapped result: its title ``result_text``, ``result_val``, ``form_name`` and
``target_data_element``. They match exactly, and the first match wins.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartferry.functions.packed import packed_date_sql, packed_time_sql
from chartferry.functions.text import to_sql_literals
from chartferry.operators.rules import Rule, first_match

EXTERNAL_EXAM_TITLE = "Normal External Exam"
EXTERNAL_EXAM_PHRASE = "External exam unremarkable"

# The examined parts of the eye, as (result title prefix, name in the target element, phrase charted
# for a normal finding).
EYE_PARTS = (
    ("Anterior Chamber", "AC", "Unremarkable depth, no cells or flare"),
    ("Anterior Vitreous", "Vitreous", "Clear"),
    ("Conjunctiva/Sclera", "Conjunctiva", "White and quiet"),
    ("Cornea", "Cornea", "Unremarkable tear film, epithelium, stroma"),
    ("Disc", "Disc", "Pink, flat, sharp margins"),
    ("Iris", "Iris", "Unremarkable"),
    ("Lens", "Lens", "Clear, with normal capsule, cortex, and nucleus"),
    ("Lids, Lashes", "Lids", "Unremarkable"),
    ("Macula", "Macula", "Unremarkable"),
    ("Periphery", "Periphery", "Unremarkable"),
    ("Vessels", "Vessels", "Unremarkable course and caliber"),
    ("Vitreous", "Vitreous", "Clear"),
)
EYES = {"OD": "Right", "OS": "Left"}

# This title's flag maps to a misspelled target element; the spelling must match the concept map.
IRREGULAR_ELEMENTS = {"Anterior Vitreous OD": "Right Eye Virteous Normal"}

# The target elements that hold the lens type, and the forms that prescribe contacts.
LENS_TYPE_ELEMENTS = ("Right Eye Type", "Left Eye Type", "Type")
CONTACT_LENS_FORMS = ("Optical Rx (Soft Contacts)", "Optical Rx (Specialty Contacts)")

# Labels for prescription details that share a comment field, mapped to the titles they apply to.
# SCL is soft contact lenses, GP gas-permeable ones and GL glasses.
DETAIL_LABELS = {
    "Substitution": (
        "Vision Correction Substitutions SCL",
        "Vision Correction Substitutions GP",
    ),
    "Disposal": (
        "Vision Correction Disposal Schedule SCL",
        "Vision Correction Disposal Schedule GP",
    ),
    "Refill": (
        "Vision Correction Contact Refill SCL",
        "Vision Correction Contact Refill GP",
    ),
    "Ordered by": (
        "Vision Correction Ordering Provider SCL",
        "Vision Correction Ordering Provider GP",
        "Vision Correction Ordering Provider GL",
    ),
    "Correction for": (
        "Vision Correction Reason For SCL",
        "Vision Correction Reason For GP",
        "Vision Correction Reason For GL",
    ),
    "Contact color": (
        "Vision Correction OD Contact Color GP",
        "Vision Correction OS Contact Color GP",
    ),
    "Glass Type": ("Vision Correction Type GL",),
    "Prism Type": ("Vision Correction Prism Type GL",),
    "Expiration": ("Vision Correction Expiration Date GL",),
    "Rec enhancement": ("Vision Correct Recommend Lens Enhance GL",),
    "Rec enhancement subs": ("Correct Recommend Lens Enhance Sub GL",),
}


def title_condition(*titles: str) -> str:
    """Build a SQL predicate that matches results with any of the given titles."""
    return f"result_text IN ({to_sql_literals(*titles)})"


def normal_flag(condition: str, phrase: str) -> Rule:
    """Build a rule mapping ``phrase`` to ``'1'`` and anything else, including null, to ``'0'``."""
    return Rule(condition, f"IF(result_val = {to_sql_literals(phrase)}, '1', '0')")


def presence_flag(condition: str, absent: str) -> Rule:
    """Build a rule mapping ``absent`` to ``'0'`` and anything else, including null, to ``'1'``."""
    return Rule(condition, f"IF(result_val = {to_sql_literals(absent)}, '0', '1')")


def class_by_form(
    condition: str, forms: tuple[str, ...], listed: str, unlisted: str
) -> Rule:
    """Build a rule returning ``listed`` for ``forms``, else ``unlisted``. The value is ignored."""
    return Rule(
        condition,
        f"IF(form_name IN ({to_sql_literals(*forms)}), {to_sql_literals(listed, unlisted)})",
    )


def prefix_rule(condition: str, prefix: str, is_date: bool = False) -> Rule:
    """Build a rule that prefixes the value so it stays readable once merged. Preserves nulls."""
    value_sql = packed_date_sql("result_val") if is_date else "result_val"
    return Rule(condition, f"{to_sql_literals(prefix)} || {value_sql}")


def _flagged_fields() -> Iterator[tuple[str, str, str]]:
    """Yield the title, rule condition and normal phrase of each exam field converted to a flag."""
    yield EXTERNAL_EXAM_TITLE, title_condition(
        EXTERNAL_EXAM_TITLE
    ), EXTERNAL_EXAM_PHRASE
    for title_prefix, part, phrase in EYE_PARTS:
        for eye, side in EYES.items():
            title = f"{title_prefix} {eye}"
            element = IRREGULAR_ELEMENTS.get(title, f"{side} Eye {part} Normal")
            yield title, f"{title_condition(title)} AND target_data_element = {to_sql_literals(element)}", phrase


NORMAL_PHRASES = {title: phrase for title, _, phrase in _flagged_fields()}

EXAM_RULES = (
    *(normal_flag(condition, phrase) for _, condition, phrase in _flagged_fields()),
    *(
        prefix_rule(title_condition(f"Iris Color {eye}"), f"Iris Color {side}:")
        for eye, side in EYES.items()
    ),
)

PRESCRIPTION_RULES = (
    presence_flag(title_condition("Nystagmus"), "Absent"),
    class_by_form(
        f"target_data_element IN ({to_sql_literals(*LENS_TYPE_ELEMENTS)})",
        CONTACT_LENS_FORMS,
        listed="Contacts",
        unlisted="Glasses",
    ),
    Rule(
        title_condition(
            "Vision Correction Expiration Date GP",
            "Vision Correction Expiration Date SCL",
        ),
        packed_date_sql("result_val"),
    ),
    Rule(title_condition("Tonometry Time of Day"), packed_time_sql("result_val")),
    *(
        prefix_rule(
            title_condition(*titles), f"{label}: ", is_date=label == "Expiration"
        )
        for label, titles in DETAIL_LABELS.items()
    ),
)


def normal_phrase() -> Column:
    """Look up the normal-finding phrase for a result's title, or null if there is none."""
    return first_match(
        Rule(title_condition(title), to_sql_literals(phrase))
        for title, phrase in NORMAL_PHRASES.items()
    )


def converts_to_flag() -> Column:
    """Build a predicate that matches mapped results that an exam rule converts to a flag."""
    return F.expr(
        " OR ".join(f"({condition})" for _, condition, _ in _flagged_fields())
    )
