"""Evaluate models on held-out data. The hand-written findings are synthetic."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chartferry import jobs
from chartferry.definitions import load_sql_definition
from chartferry.models.concepts import _find_candidate_pairs
from chartferry.sources.folders import materialize_with_metrics
from chartferry.sources.schemas import SCHEMAS
from chartferry.sources.tables import read_table
from tests.awkward import FAR_FUTURE, NOW
from tests.support import to_multiset, make_df, rows_of, run_sql, tables


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir / "sf0.1"


@pytest.fixture(scope="module")
def sessions(folder):
    return run_sql(folder, load_sql_definition("sign_ins")).to_pandas()


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    assert min(positives, negatives) >= 100
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_no_show_model_predicts_without_label_leakage(spark, folder, tmp_path):
    admissions = read_table(spark, folder, "pat_enc_hsp")
    scores = jobs.admission_no_show_model(spark, folder, out_dir=tmp_path)
    labels = admissions.where("exp_admission_time < '2025-07-01'").select(
        "pat_enc_csn_id", F.isnull("hosp_admsn_time").alias("missed")
    )
    labeled_scores = scores.join(labels.distinct(), "pat_enc_csn_id").toPandas()
    assert (
        area_under_roc(labeled_scores.no_show_probability, labeled_scores.missed) > 0.7
    )

    masked_arrival = F.expr(
        "IF(exp_admission_time < '2025-04-01', hosp_admsn_time, NULL)"
    )
    masked_source = {
        "pat_enc_hsp": admissions.withColumn(
            "hosp_admsn_time", masked_arrival
        ).repartition(5)
    }
    assert to_multiset(
        jobs.admission_no_show_model(spark, masked_source)
    ) == to_multiset(scores)
    reloaded_scores = jobs.admission_no_show_model(
        spark, folder, saved_model=str(tmp_path / "model")
    )
    assert to_multiset(reloaded_scores) == to_multiset(scores)


def test_dormancy_model_predicts_without_leaking_future_sessions(
    spark, folder, sessions
):
    result = jobs.account_dormancy_model(spark, folder)
    scores = result.toPandas().set_index("user_id").sort_index()
    history = (
        sessions[sessions.create_dttm < "2025-04-01"].groupby("user_id").create_dttm
    )
    assert scores.session_count.to_dict() == history.count().to_dict()
    assert scores.last_seen.to_dict() == history.max().to_dict()
    returning_users = sessions[
        sessions.create_dttm.between("2025-04-01", "2025-07-01", "left")
    ].user_id
    assert (
        area_under_roc(scores.dormant_probability, ~scores.index.isin(returning_users))
        > 0.78
    )

    past_sessions = read_table(spark, folder, "connect_session").where(
        "create_dttm < '2025-04-01'"
    )
    past_only_result = jobs.account_dormancy_model(
        spark, {"connect_session": past_sessions.repartition(5)}
    )
    assert to_multiset(past_only_result) == to_multiset(result)


def test_segments_are_compact_deterministic_and_ordered_by_peak_hour(
    spark, folder, sessions
):
    result = jobs.account_usage_segments(spark, folder)
    profiles = pd.crosstab(
        sessions.user_id, sessions.create_dttm.dt.hour, normalize="index"
    )
    labels = result.toPandas().set_index("user_id").segment[profiles.index].to_numpy()
    centroids = profiles.groupby(labels).mean().to_numpy()
    squared_distances = ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    total_sum_of_squares = ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        < 0.8 * total_sum_of_squares
    )
    assert (squared_distances.argmin(axis=1) == labels).mean() > 0.99
    assert list(centroids.argmax(axis=1)) == sorted(centroids.argmax(axis=1))

    shuffled = {
        "connect_session": read_table(spark, folder, "connect_session").repartition(5)
    }
    assert to_multiset(jobs.account_usage_segments(spark, shuffled)) == to_multiset(
        result
    )


@pytest.mark.parametrize("name", ["admission_no_show_model", "account_dormancy_model"])
def test_edge_case_rows_get_valid_probabilities(spark, awkward_dir, name):
    rows = rows_of(getattr(jobs, name)(spark, awkward_dir))
    assert len({row[0] for row in rows}) == len(rows) > 0
    assert all(0 <= row[-1] <= 1 for row in rows)


def test_no_show_model_runs_after_session_collects_write_metrics(spark):
    materialize_with_metrics(spark.range(1), "measured", {"rows": F.count("*")})
    admission = {"pat_enc_csn_id": 1, "admit_conf_stat_c": 1, "exp_admission_time": NOW}
    scores = jobs.admission_no_show_model(spark, tables(spark, pat_enc_hsp=[admission]))
    assert rows_of(scores) == [(1, NOW, 0.5)]


def test_dormancy_model_runs_after_session_collects_write_metrics(spark):
    materialize_with_metrics(spark.range(1), "measured", {"rows": F.count("*")})
    session = {"session_id": "s", "user_id": "u", "create_dttm": NOW.replace(month=3)}
    scores = jobs.account_dormancy_model(
        spark, tables(spark, connect_session=[session])
    )
    assert rows_of(scores) == [("u", 1, NOW.replace(month=3), 0.5)]


def test_models_handle_single_row_without_history(spark):
    source = tables(
        spark,
        pat_enc_hsp=[
            {"pat_enc_csn_id": 1, "admit_conf_stat_c": 1, "exp_admission_time": NOW}
        ],
        connect_session=[
            {"session_id": "s", "user_id": "u", "create_dttm": NOW.replace(month=3)}
        ],
    )
    assert rows_of(jobs.admission_no_show_model(spark, source)) == [(1, NOW, 0.5)]
    assert jobs.account_dormancy_model(spark, source).first().dormant_probability == 0.5
    assert rows_of(jobs.account_usage_segments(spark, source)) == [("u", 1, 0)]


def test_one_segment_per_profile_when_fewer_profiles_than_segments(spark):
    sessions = [
        {"session_id": "s", "user_id": user, "create_dttm": NOW.replace(hour=hour)}
        for user, hour in {"late": 22, "early": 6, "also early": 6}.items()
    ]
    segments = jobs.account_usage_segments(
        spark, tables(spark, connect_session=sessions)
    )
    assert sorted(rows_of(segments)) == [
        ("also early", 1, 0),
        ("early", 1, 0),
        ("late", 1, 1),
    ]


@pytest.mark.parametrize(
    "name",
    ["account_usage_segments", "suggest_concept_targets", "finding_phrase_groups"],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert getattr(jobs, name)(spark, empty_dir).isEmpty()


def test_recoded_fields_match_their_original_concepts(spark, data_dir):
    input_dir = data_dir / "sf0.01"
    code_offset = 10**9
    source = {name: read_table(spark, input_dir, name) for name in SCHEMAS}
    is_recoded = F.col("event_end_dt_tm") >= "2025-06-01"
    source["clinical_event"] = read_table(
        spark, input_dir, "clinical_event"
    ).withColumns(
        {
            "event_cd": F.col("event_cd")
            + F.when(is_recoded, code_offset).otherwise(0),
            "event_title_text": F.concat(
                "event_title_text", F.when(is_recoded, " new").otherwise("")
            ),
        }
    )
    mapping_sql = f"SELECT event_cd + {code_offset}, target_cui FROM ({load_sql_definition('general_map')})"
    ground_truth = set(rows_of(run_sql(input_dir, mapping_sql)))
    top_matches = jobs.suggest_concept_targets(spark, source, per_code=1).select(
        "event_cd", "target_cui"
    )
    held_out = [
        pair
        for pair in rows_of(top_matches)
        if pair[0] in {code for code, _ in ground_truth}
    ]
    assert len(held_out) > 50
    assert sum(pair in ground_truth for pair in held_out) > 0.9 * len(held_out)


def make_result_events(*results):
    columns = "event_cd", "event_title_text", "result_val"
    active_fields = {"result_status_cd": 25, "valid_until_dt_tm": FAR_FUTURE}
    return [
        dict(zip(columns, result), event_id=n, **active_fields)
        for n, result in enumerate(results)
    ]


def test_values_break_title_ties_and_unmatched_codes_get_no_suggestion(spark):
    lines = ["header", "F,S,,1,Base,Pressure,C1,,", "F,S,,2,Base,Acuity,C2,,", "broken"]
    mapped = [(1, "Eye reading", "17"), (2, "Eye reading", "20/30")]
    unmapped = [(3, "EYE READING ", "20/40"), (4, "Diet", "Vegan"), (5, None, "")]
    source = tables(
        spark,
        clinical_event=make_result_events(
            *mapped, *unmapped, (None, "Eye reading", "1")
        ),
        concept_map_line=[
            {"file_name": "general.csv", "line_no": n, "line_text": line}
            for n, line in enumerate(lines, 1)
        ],
        site_reference=[],
    )
    suggestions = jobs.suggest_concept_targets(spark, source).select(
        "event_cd", "rank", "target_cui"
    )
    assert to_multiset(suggestions) == to_multiset(
        [(3, 1, "C2"), (3, 2, "C1"), (4, None, None), (5, None, None)]
    )


def test_reworded_titles_match_concepts_with_same_laterality(spark):
    mapped = {
        "Cornea OD": ("Right Eye Cornea", "Mild haze"),
        "Cornea OS": ("Left Eye Cornea", "Mild haze"),
        "Eye Pressure OD": ("Right Eye IOP", "17"),
        "Distance Acuity OS": ("Left Eye Acuity", "20/30"),
        "Anterior Chamber OD": ("Right Eye AC", "Trace cells"),
    }
    reworded = {
        (11, "Right corneal findings", "Haze"): "Right Eye Cornea",
        (12, "Corneal exam, left", "Scar"): "Left Eye Cornea",
        (13, "Pressures (Rt)", "21"): "Right Eye IOP",
        (13, "L acuities at distant chart", "20/50"): "Left Eye Acuity",
        (13, "Temperature", "37"): None,
        (14, "Anterior Chamber OS", "Trace cells"): None,
    }
    assert not {title for _, title, _ in reworded} & set(mapped)
    lines = [
        "header",
        *(f"F,S,,{n},A,{name},C,," for n, (name, _) in enumerate(mapped.values())),
    ]
    results = [
        (n, title, value) for n, (title, (_, value)) in enumerate(mapped.items())
    ]
    source = tables(
        spark,
        clinical_event=make_result_events(*results, *reworded),
        concept_map_line=[
            {"file_name": "general.csv", "line_no": n, "line_text": line}
            for n, line in enumerate(lines, 1)
        ],
        site_reference=[],
    )
    suggestions = jobs.suggest_concept_targets(spark, source)
    assert to_multiset(
        suggestions.select("usual_title", "titles_on_code", "target_data_element")
    ) == to_multiset(
        [
            (title, 3 if code == 13 else 1, name)
            for (code, title, _), name in reworded.items()
        ]
    )


def test_token_shared_by_all_codes_adds_no_pairs_below_threshold(spark):
    weights = [
        (n, token, w)
        for n in range(30)
        for token, w in (("9", 0.5), (f"own {n}", 0.86))
    ]
    vectors = make_df(spark, "event_cd int, token string, weight double", weights)
    unmapped = vectors.withColumns({"title": F.lit(""), "part": F.lit("value")})
    mapped = unmapped.drop("title").toDF(
        "similar_event_cd", "token", "mapped_weight", "part"
    )
    assert to_multiset(_find_candidate_pairs(unmapped, mapped, 0.3)) == to_multiset(
        [(n, "", n) for n in range(30)]
    )
    assert _find_candidate_pairs(unmapped, mapped, 0.25).count() == 30 * 30


def test_findings_are_extracted_per_clause_including_out_of_vocabulary_terms(spark):
    expected = {
        "Haze, not improving": ["haze"],
        "Haze without edema": ["haze", "no swelling"],
        "Dense scar, no haze": ["scar", "no haze"],
        "Corneal ulcer": ["ulcer"],
        "Corneal abrasion": ["abrasion"],
        "Corneal scar": ["scar"],
        "Corneal dystrophy": ["dystrophy"],
        "Abrasion, corneal": ["abrasion"],
        "Ulcer paracentrally": ["ulcer"],
        "Ulcer, patient declined drops": ["ulcer", "not assessed"],
        "Unable to dilate; stromal dystrophy": ["dystrophy", "not assessed"],
        "No folds or pannus but guttae at the limbus": [
            "guttae",
            "no fold",
            "no pannus",
        ],
        "Pterygium not seen": ["no pterygium"],
        "Normal curvature with pterygium": ["pterygium"],
    }
    normal_phrases = ["WNL", "Normal", "unremarkable tear film, epithelium, stroma."]
    results = [(1, "Cornea OD", text) for text in [*expected, *normal_phrases]]
    results += [
        (1, "CORNEA OD ", "Keratitis"),
        (2, "Iris Color OS", "Hazel"),
        (3, "Pulse", "70"),
    ]
    groups = jobs.finding_phrase_groups(
        spark, tables(spark, clinical_event=make_result_events(*results))
    )
    assert {
        (row.result_text, row.result_val): row.findings for row in groups.collect()
    } == {
        **{("Cornea OD", text): findings for text, findings in expected.items()},
        ("Cornea OD", "Keratitis"): ["keratitis"],
        ("Iris Color OS", "Hazel"): ["hazel"],
    }


def test_phrases_are_grouped_by_finding(spark):
    expected = {
        "Mild haze": "haze",
        "HAZY, nasal side": "haze",
        "1+ haze with scar": "haze",
        "No haze": "no haze",
        "Trace edema near 3 o'clock": "swelling",
        "Marked swelling; unchanged": "swelling",
        "Old scars": "scar",
        "mild " * 5000 + "scarring": "scar",
        "2+": "unspecified",
        "Unable, would not look up": "not assessed",
    }
    non_findings = ["Unremarkable", " UNREMARKABLE. ", "", "NULL", "\\N", None]
    events = make_result_events(
        *((1, "Iris OD", text) for text in [*expected, "Mild haze", *non_findings])
    )
    groups = jobs.finding_phrase_groups(
        spark, tables(spark, clinical_event=events * 2)
    ).collect()
    assert {row.result_val: row.finding_group for row in groups} == expected
    haze_summary = {
        (row.typical_phrase, row.group_count)
        for row in groups
        if row.finding_group == "haze"
    }
    assert haze_summary == {("Mild haze", 4)}


def test_negation_detection_does_not_drop_or_invert_findings(spark):
    templates = {
        "Gram negative {0}": "{0}",
        "Seidel-negative {0}": "{0}",
        "Normal tension {0}": "{0}",
        "{0} otherwise normal": "{0}",
        "Within normal limits except for {0}": "{0}",
        "Partially resolved {0}": "{0}",
        "{0} not yet resolved": "{0}",
        "{0} fully resolved": "no {0}",
        "{0} from resolved {1}": "{0}, no {1}",
        "No {0}, {1} or {2}": "no {0}, no {1}, no {2}",
        "No {0} or {1}, {2}": "{2}, no {0}, no {1}",
        "No {0}, mild {1} or {2}": "{1}, {2}, no {0}",
        "{2} without {0}, {1}, or haze": "{2}, no {0}, no {1}, no haze",
        "Neither {0} nor {1}": "no {0}, no {1}",
        "Negative for {0}": "no {0}",
        "No sign of {0} or {1}": "no {0}, no {1}",
        "No change in {0}": "{0}",
        "No further growth of {0} or {1}": "{0}, {1}",
        "No {0} around the {1}": "{1}, no {0}",
        "Not healing {0}": "{0}",
        "{0} not draining": "{0}",
        "{0} no longer visible": "no {0}",
    }
    # Use unique nouns per template so they cannot be recognized as findings from other phrases.
    nouns = (f"{a}{b}{c}oma" for a in "bcdfghjkl" for b in "aeiou" for c in "lr")
    expected = {}
    for template, findings in templates.items():
        terms = (
            next(nouns),
            "ulcer" if "around" in template else next(nouns),
            next(nouns),
        )
        expected[template.format(*terms)] = findings.format(*terms).split(", ")
    expected |= {"Ulcer": ["ulcer"], "Normal curvature": ["needs review"]}
    expected |= {"No ulcer, scar": ["scar", "no ulcer"]}
    events = make_result_events(
        *((1, "Cornea OD", text) for text in [*expected, "Cornea normal", "None"])
    )
    groups = jobs.finding_phrase_groups(
        spark, tables(spark, clinical_event=events)
    ).collect()
    assert {row.result_val: row.findings for row in groups} == expected
    flagged_phrases = {row.result_val for row in groups if row.needs_review}
    assert {"Normal curvature", "No ulcer, scar"} <= flagged_phrases and len(
        flagged_phrases
    ) <= 6
