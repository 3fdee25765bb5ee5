"""The patient identifier (MRN) and visit identifier (CSN) that key values in the target system."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartferry.functions.times import timestamp_literal
from chartferry.settings import Settings

# The source system's alias type codes for MRNs and CSNs, and its surname prefix for test patients.
MRN_ALIAS_TYPE = 10
CSN_ALIAS_TYPE = 1077
TEST_PATIENT_PREFIX = "SYSTEMTEST"


def is_real_patient() -> Column:
    """Whether a person is not a test patient. A null surname yields null, which filters drop."""
    return ~F.col("name_last_key").startswith(TEST_PATIENT_PREFIX)


def mrn_entries(settings: Settings) -> Column:
    """Return a person's MRN alias entries for this site, including inactive and expired ones."""
    return F.expr(
        f"""filter(aliases, entry -> entry.person_alias_type_cd = {MRN_ALIAS_TYPE}
                                 AND entry.alias_pool_cd = {settings.mrn_pool:d})"""
    )


def live_mrn_list(settings: Settings) -> Column:
    """Return an array of a person's active, unexpired MRNs, including duplicates."""
    today = timestamp_literal(settings.today)
    live_entries = F.filter(
        mrn_entries(settings),
        lambda entry: (entry["active_ind"] == 1)
        & (entry["end_effective_dt_tm"] > today),
    )
    return live_entries["alias"]


def get_live_mrns(people: DataFrame, settings: Settings) -> DataFrame:
    """Return ``person_id`` and ``mrn``, one row per active, unexpired MRN entry."""
    return people.select("person_id", F.explode(live_mrn_list(settings)).alias("mrn"))


def get_live_csns(visit_aliases: DataFrame, settings: Settings) -> DataFrame:
    """Return ``encntr_id`` and ``csn``, one row per unexpired CSN entry."""
    return visit_aliases.where(
        (F.col("encntr_alias_type_cd") == CSN_ALIAS_TYPE)
        & (F.col("end_effective_dt_tm") > timestamp_literal(settings.today))
    ).selectExpr("encntr_id", "alias AS csn")
