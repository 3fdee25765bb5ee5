"""Load and update the manually maintained CSV files that map charted fields to target concepts."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.functions.text import parse_numeric_code
from chartferry.operators.joins import (
    DELETED,
    INSERTED,
    UPDATED,
    compare_tables,
    join_aggregated,
)
from chartferry.operators.ranking import first_per_key
from chartferry.plans.conversion.forms import FormTree
from chartferry.settings import DEFAULTS, Settings
from chartferry.sources.csv_dialect import (
    LOADED,
    CsvDialect,
    parse_lines,
    read_lines,
    status_counts,
)
from chartferry.sources.csv_records import CsvRecords
from chartferry.sources.folders import (
    Folder,
    materialize,
    materialize_with_metrics,
    output_folder,
    write_table,
)
from chartferry.sources.stored import KeyedTable
from chartferry.sources.tables import Source, create_literal_table, read_table

log = logging.getLogger(__name__)

GENERAL_MAP = "general.csv"
REVISED_MAP = "revised.csv"

# The map's fields in file order, with their maximum lengths in characters.
MAP_FIELDS = {
    "source_form": 40,
    "source_section": 40,
    "source_event_display": 60,
    "source_event_code": 40,
    "target_exam_area": 40,
    "target_data_element": 40,
    "target_cui": 40,
    "target_format": 40,
    "map_comment": 80,
}

# Key columns of a charted field and of a target concept, respectively.
FIELD = ["form_name", "section_name", "event_cd"]
CONCEPT = ["target_exam_area", "target_data_element", "target_cui"]

# Field lengths are bounded, so this many lines take a few megabytes and are safe to broadcast.
MAX_BROADCAST_LINES = 20_000

# A placeholder that maps a code to a concept before its form and section are known.
PLACEHOLDER_ROWS = ({"source_event_code": "34567", "target_cui": "4563"},)


def parse_map(raw_lines: DataFrame) -> DataFrame:
    """Parse each line after the header into its nine fields and a ``load_status``.

    ``usable`` flags lines with both a code and a target element; ``event_cd`` is the numeric code.
    """
    return parse_lines(raw_lines, MAP_FIELDS).withColumns(
        {
            "usable": F.isnotnull("source_event_code")
            & F.isnotnull("target_data_element"),
            "event_cd": parse_numeric_code("source_event_code"),
        }
    )


def materialize_map(raw_lines: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Materialize the result of :func:`parse_map` and count lines per status in the same pass."""
    return materialize_with_metrics(
        parse_map(raw_lines), "concept-map", status_counts()
    )


class ConceptMap:
    """Parsed map lines, ready to be joined to charted results.

    A map of up to :data:`MAX_BROADCAST_LINES` lines is parsed once and inlined in the query plan:
    it is broadcast, and its codes and names filter the event scans. A larger map stays
    distributed and produces the same results through regular joins.

    Attributes:
        lines: The result of :func:`parse_map`.
        has_lines: Whether the map has any lines after the header.
    """

    def __init__(self, raw_lines: DataFrame) -> None:
        self.lines = parse_map(raw_lines)
        head = self.lines.limit(MAX_BROADCAST_LINES + 1).toArrow()
        self.has_lines = head.num_rows > 0
        self._small: pa.Table | None = (
            head if head.num_rows <= MAX_BROADCAST_LINES else None
        )
        if self._small is None:
            self.lines = materialize(self.lines, "concept-map")
        else:
            self.lines = raw_lines.sparkSession.createDataFrame(head, self.lines.schema)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        source: Source,
        *map_files: str | None,
        settings: Settings = DEFAULTS,
    ) -> ConceptMap:
        """Load one or more map files and union them into a single map.

        Args:
            map_files: Each is a CSV path if it contains a slash, otherwise a file name in the
                ``concept_map_line`` table. ``None`` selects all files in that table.

        Raises:
            ValueError: If that table is non-empty but contains none of the requested files.
        """
        dfs = [
            _read_raw_lines(spark, source, map_file, settings) for map_file in map_files
        ]
        concept_map = cls(reduce(DataFrame.unionByName, dfs))
        if not concept_map.has_lines:
            for map_file in map_files:
                _check_map_exists(spark, source, map_file)
            log.warning("the concept map has no lines, so nothing converts")
        return concept_map

    @property
    def entries(self) -> DataFrame:
        """The usable lines, with form and section columns renamed to match flattened results."""
        renames = {"source_form": "form_name", "source_section": "section_name"}
        return self.lines.where("usable").withColumnsRenamed(renames)

    def lookup(self, df: DataFrame) -> DataFrame:
        """Add a broadcast hint if the map is small. ``df`` must have at most one row per line."""
        return df if self._small is None else F.broadcast(df)

    def targets(self) -> DataFrame:
        """Return each field's target concept and format, with one row per usable line."""
        return self.lookup(self.entries.select(*FIELD, *CONCEPT, "target_format"))

    def narrow(self, tree: FormTree) -> FormTree:
        """Filter forms, sections and results to the names and codes that appear in the map."""
        return FormTree(
            self._mentioned(tree.forms, "form_name", "source_form"),
            self._mentioned(tree.sections, "section_name", "source_section"),
            self._mentioned(tree.results, "event_cd", "event_cd"),
        )

    def problems(self) -> DataFrame:
        """Return rejected lines and lines with a non-numeric code, which can never match."""
        return self.lines.where(
            f"load_status != '{LOADED}' OR (source_event_code IS NOT NULL AND event_cd IS NULL)"
        ).selectExpr(
            "file_name",
            "line_no",
            f"IF(load_status = '{LOADED}', 'non_numeric_code', load_status) AS reason",
        )

    def report_problems(self, path: str) -> None:
        """Write :meth:`problems` to ``path`` for the map's maintainer to review."""
        problems = self.problems()
        write_table(problems if self._small is None else problems.coalesce(1), path)
        log.info(
            "rejected lines and non-numeric codes of the concept map are listed in %s",
            path,
        )

    def _mentioned(self, rows: DataFrame, column: str, map_field: str) -> DataFrame:
        """Keep rows whose ``column`` value appears in ``map_field`` of any usable line."""
        if self._small is None:
            mapped_values = self.lines.where("usable").select(
                F.col(map_field).alias(column)
            )
            return join_aggregated(rows, mapped_values.distinct(), column, "left_semi")
        mapped_values = (
            self._small.filter(self._small["usable"])[map_field].drop_null().unique()
        )
        return rows.where(F.col(column).isin(mapped_values.to_pylist()))


def concept_map_load(
    spark: SparkSession,
    source: Source,
    *,
    map_file: str | None = None,
    view: str = "concept_map",
    settings: Settings = DEFAULTS,
    out_dir: Folder | None = None,
) -> DataFrame:
    """Load the concept map files, tolerating bad lines, and return every line with its status.

    Loaded lines are registered as the temp view ``view``. Rejected lines are written to
    ``out_dir/quarantine`` with their file, line number, reason and text. Line counts per status
    are collected during the load and logged.

    Args:
        settings: With ``multi_line_maps``, quoted fields may contain line breaks in maps loaded by
            path. A multi-line record takes the number of its first line.
    """
    _check_map_exists(spark, source, map_file)
    raw_lines = _read_raw_lines(spark, source, map_file, settings)
    lines, counts = materialize_map(raw_lines)
    log.info("concept map lines: %s", counts)
    lines.where(F.col("load_status") == LOADED).drop(
        "load_status"
    ).createOrReplaceTempView(view)
    rejected = lines.where(F.col("load_status") != LOADED).selectExpr(
        "file_name", "line_no", "load_status AS reason"
    )
    folder = output_folder(spark, out_dir, "concept-map")
    write_table(
        rejected.join(raw_lines, ["file_name", "line_no"]), f"{folder}/quarantine"
    )
    return lines


def concept_map_insert_values(
    spark: SparkSession,
    source: Source,
    *,
    rows: Sequence[Mapping[str, str]] = PLACEHOLDER_ROWS,
    map_file: str = GENERAL_MAP,
    view: str = "concept_map",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append literal rows to a loaded map and register the result as the temp view ``view``.

    Omitted fields default to null.

    Raises:
        ValueError: If a row has an unknown field or a value exceeding the field's maximum length.
    """
    for row in rows:
        for field, value in row.items():
            if field not in MAP_FIELDS:
                raise ValueError(f"the concept map has no column {field!r}")
            if len(value or "") > MAP_FIELDS[field]:
                raise ValueError(
                    f"{field} holds at most {MAP_FIELDS[field]} characters"
                )
    lines = _load_parsed_lines(spark, source, map_file, settings)
    loaded = lines.where(F.col("load_status") == LOADED).select(*MAP_FIELDS)
    combined = loaded.unionByName(
        create_literal_table(spark, list(rows), loaded.schema)
    )
    combined.createOrReplaceTempView(view)
    return combined


def concept_map_merge(
    spark: SparkSession,
    source: Source,
    *,
    map_file: str = GENERAL_MAP,
    revised_file: str = REVISED_MAP,
    settings: Settings = DEFAULTS,
    out_dir: Folder | None = None,
) -> DataFrame:
    """Upsert a revised file into the stored map and return every mapping with its change type.

    The table ``out_dir/map`` is initialized from ``map_file``. Mappings missing from the revision
    are retained. Each file is deduplicated by field and target element, keeping the last line.
    """
    keys = [
        "source_form",
        "source_section",
        "event_cd",
        "target_exam_area",
        "target_data_element",
    ]

    def load_mappings(file: str) -> DataFrame:
        lines = _load_parsed_lines(spark, source, file, settings)
        lines = lines.where("usable AND event_cd IS NOT NULL")
        deduplicated = first_per_key(lines, keys, [F.desc("line_no")])
        return deduplicated.select(*keys, "target_cui", "target_format")

    revision = load_mappings(revised_file)
    folder = output_folder(spark, out_dir, "concept-map")
    table = KeyedTable(spark, f"{folder}/map", revision.schema, keys)
    if not table.version():
        table.upsert(load_mappings(map_file))
    diff = (
        compare_tables(table.read(), revision, keys)
        .withColumn("kept", F.coalesce("new", "old"))
        .select(*keys, "kept.*", "change_type")
        .replace(DELETED, "retained", subset="change_type")
    )
    table.upsert(diff.where(F.col("change_type").isin(INSERTED, UPDATED)))
    return diff


def _load_parsed_lines(
    spark: SparkSession, source: Source, map_file: str, settings: Settings
) -> DataFrame:
    _check_map_exists(spark, source, map_file)
    return materialize_map(_read_raw_lines(spark, source, map_file, settings))[0]


def _check_map_exists(
    spark: SparkSession, source: Source, map_file: str | None
) -> None:
    """Raise ``ValueError`` for an unknown file name, unless ``concept_map_line`` is empty."""
    if map_file is None or "/" in map_file:
        return
    lines = read_table(spark, source, "concept_map_line")
    if lines.agg(F.bool_or(F.col("file_name") == map_file)).first()[0] is False:
        raise ValueError(
            f"concept_map_line has no file {map_file!r}; a path must hold a slash"
        )


def _read_raw_lines(
    spark: SparkSession, source: Source, map_file: str | None, settings: Settings
) -> DataFrame:
    if map_file is not None and "/" in map_file:
        if not settings.multi_line_maps:
            return read_lines(spark, map_file)
        records = CsvRecords.scan(spark, map_file, CsvDialect()).rows()
        return records.selectExpr(
            "file_name", "first_line AS line_no", "record_text AS line_text"
        )
    lines = read_table(spark, source, "concept_map_line")
    return lines if map_file is None else lines.where(F.col("file_name") == map_file)
