"""Change detection: find the forms whose converted output may differ from a previous run.

Ingestion timestamps are not enough: rows can expire, be updated in place or lack a timestamp, and
MRN changes are not tracked. Each run therefore stores an input fingerprint for the next to compare.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartferry.plans.conversion.convert import Conversion
from chartferry.sources.folders import materialize, write_table

# Sections and results are checksummed in buckets of this many consecutive parent ids (a few forms).
PARENTS_PER_BUCKET = 64


class InputFingerprint(NamedTuple):
    """A compact fingerprint of a conversion's inputs, computed without shuffling result rows.

    Attributes:
        forms: The forms with their MRN and CSN, plus a digest of the map and rules in ``recipe``.
        branches: A ``checksum`` of the usable sections and results in each bucket (``branch``).
    """

    forms: DataFrame
    branches: DataFrame

    @classmethod
    def take(cls, conversion: Conversion, path: str) -> InputFingerprint:
        """Compute the fingerprint of a conversion's current input and write it to ``path``."""
        tree = conversion.tree()
        targets = conversion.concept_map.targets()
        map_checksum = targets.agg(F.sum(_row_hash(targets))).first()[0]
        config_hash = hashlib.sha256(
            repr((map_checksum, list(conversion.rules))).encode()
        ).hexdigest()
        forms = conversion.identify(tree.forms).withColumn(
            "recipe", F.lit(config_hash[:16])
        )
        dfs_by_parent_col = {
            "form_event_id": tree.sections,
            "section_event_id": tree.results,
        }
        section_hashes, result_hashes = (
            df.select(
                _parent_bucket(parent_col).alias("branch"), _row_hash(df).alias("hash")
            )
            for parent_col, df in dfs_by_parent_col.items()
        )
        checksums = (
            section_hashes.union(result_hashes)
            .groupBy("branch")
            .agg(F.sum("hash").alias("checksum"))
        )
        return cls(
            write_table(forms, f"{path}/forms"),
            write_table(checksums, f"{path}/branches"),
        )

    def forms_changed_since(self, previous_path: str, sections: DataFrame) -> DataFrame:
        """Return the forms that were added, removed or changed, including in a section or result.

        Rows come from either fingerprint, and may include duplicates and unchanged forms that
        share a bucket with a changed one.

        Args:
            previous_path: The path of the previous fingerprint.
            sections: The current sections of the conversion's tree.
        """
        changed_buckets = _diff_against_stored(
            self.branches, f"{previous_path}/branches"
        ).select("branch")
        changed_buckets = materialize(changed_buckets.distinct(), "changed-branches")

        def filter_to_changed_buckets(df: DataFrame, id_col: str) -> DataFrame:
            return df.join(
                changed_buckets, _parent_bucket(id_col) == F.col("branch"), "left_semi"
            )

        affected_sections = filter_to_changed_buckets(sections, "section_event_id")
        return (
            _diff_against_stored(self.forms, f"{previous_path}/forms")
            .unionByName(filter_to_changed_buckets(self.forms, "form_event_id"))
            .unionByName(
                self.forms.join(affected_sections, "form_event_id", "left_semi")
            )
        )


def _parent_bucket(id_col: str) -> Column:
    return F.expr(f"{id_col} DIV {PARENTS_PER_BUCKET}")


def _row_hash(df: DataFrame) -> Column:
    """Return a row hash that sums without overflow. Adds null flags, as Spark hashes skip nulls."""
    return F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast("decimal(28,0)")


def _diff_against_stored(df: DataFrame, previous_path: str) -> DataFrame:
    """Return the rows whose counts differ between ``df`` and a stored table of the same schema."""
    previous = df.sparkSession.read.schema(df.schema).parquet(previous_path)
    signed = df.withColumn("_sign", F.lit(1)).union(
        previous.withColumn("_sign", F.lit(-1))
    )
    count_diffs = signed.groupBy(*df.columns).agg(F.sum("_sign").alias("_surplus"))
    return count_diffs.where("_surplus != 0").drop("_surplus")
