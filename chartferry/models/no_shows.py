"""No-show prediction for confirmed admissions."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.functions.times import timestamp_literal
from chartferry.models.training import (
    save_and_reload_model,
    fit_classifier,
    with_probability,
)
from chartferry.plans.admissions import CONFIRMED, coverage_state
from chartferry.settings import DEFAULTS, Settings, months_before
from chartferry.sources.folders import Folder, output_folder
from chartferry.sources.tables import Source, read_table


def admission_no_show_model(
    spark: SparkSession,
    source: Source,
    *,
    held_out_months: int = 3,
    saved_model: str | None = None,
    settings: Settings = DEFAULTS,
    out_dir: Folder | None = None,
) -> DataFrame:
    """Score confirmed admissions by no-show probability, to prioritize reminder calls.

    The model is trained on admissions expected more than ``held_out_months`` ago and saved to
    ``out_dir/model``. All later admissions are scored, so those in the past serve as a holdout set.

    Args:
        saved_model: Path to a model from an earlier run. If set, training is skipped and this model
            is used for scoring.
    """
    features = _booking_features()
    admissions = (
        read_table(spark, source, "pat_enc_hsp")
        .where(F.col("admit_conf_stat_c") == CONFIRMED)
        .select(
            "pat_enc_csn_id",
            "exp_admission_time",
            F.isnull("hosp_admsn_time").alias("no_show"),
            *(feature.alias(name) for name, feature in features.items()),
        )
        .distinct()
    )
    training_cutoff = months_before(settings.today, held_out_months)
    is_training = F.col("exp_admission_time") < timestamp_literal(training_cutoff)
    if saved_model is None:
        model = fit_classifier(admissions.where(is_training), list(features), "no_show")
        model = save_and_reload_model(
            model, f"{output_folder(spark, out_dir, 'no-shows')}/model"
        )
    else:
        model = PipelineModel.load(saved_model)
    scored = with_probability(
        model, admissions.where(~is_training), "no_show_probability"
    )
    return scored.select("pat_enc_csn_id", "exp_admission_time", "no_show_probability")


def _booking_features() -> dict[str, Column]:
    lead_days = F.greatest(F.datediff("exp_admission_time", "contact_date"), F.lit(0))
    return {
        "lead_time": F.round(F.log1p(lead_days), 1),
        "booking_undated": F.isnull("contact_date"),
        "patient_class": F.col("adt_pat_class_c"),
        "department": F.col("department_name"),
        "coverage": coverage_state(),
    }
