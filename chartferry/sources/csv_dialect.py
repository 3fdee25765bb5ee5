"""Error-tolerant parsing of manually maintained CSV files with one record per line.

Spark's CSV reader supports one escape character and one null token, and accepts malformed quoting.
These files use doubled quotes inside quoted fields, backslash escapes outside them and three null
tokens, so they are read as lines and split with a single regular expression.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.functions.text import to_sql_literals
from chartferry.operators.running import OrderedRows, running_sum
from chartferry.sources.folders import materialize

LOADED = "loaded"
MALFORMED = "malformed"
TOO_LONG = "too_long"
BAD_VALUE = "bad_value"
STATUSES = (LOADED, MALFORMED, TOO_LONG, BAD_VALUE)


@dataclass(frozen=True)
class CsvDialect:
    """Format options for a family of CSV files. Whitespace is never trimmed.

    Attributes:
        delimiter: The field separator character.
        quote: The character that encloses a whole field. Inside, only a doubled quote is special.
        escape: The escape character for unquoted fields, or ``None`` to disable escaping.
        null_tokens: Values parsed as null, quoted or not. An empty unquoted field is also null.
        header_lines: The number of lines to skip at the start of each file.
        date_format: The pattern used to parse dates. Other types use Spark's cast from string.
    """

    delimiter: str = ","
    quote: str = '"'
    escape: str | None = "\\"
    null_tokens: tuple[str, ...] = ("NULL", "null", r"\N")
    header_lines: int = 1
    date_format: str = "M/d/yyyy"

    def split(self, line: Column, field_count: int | None = None) -> Column:
        """Split a line into an array of raw fields.

        The result is null if any field is malformed, or if ``field_count`` is given and differs
        from the number of fields.
        """
        delimiter, quote, quoted_text, unquoted_text = self._patterns()
        field = f"({quote}{quoted_text}{quote}|(?!{quote}){unquoted_text}){delimiter}"
        terminated_line = F.concat(line, F.lit(self.delimiter))
        quantifier = "++" if field_count is None else f"{{{field_count}}}+"
        well_formed = terminated_line.rlike(rf"(?s)\A(?:{field}){quantifier}\z")
        return F.when(
            well_formed, F.regexp_extract_all(terminated_line, F.lit(f"(?s){field}"), 1)
        )

    def value(self, raw_sql: str) -> str:
        """Build SQL that decodes a raw field expression's null tokens, quotes and escapes."""
        tokens = [
            quote + token + quote
            for token in self.null_tokens
            for quote in ("", self.quote)
        ]
        return f"IF({raw_sql} IN ({to_sql_literals('', *tokens)}), NULL, {self._text(raw_sql)})"

    def names(self, header: DataFrame, text_col: str) -> DataFrame:
        """Parse each header into a ``names`` array of non-null strings, or null if malformed."""
        raw_fields = header.select(self.split(F.col(text_col)).alias("written"))
        return raw_fields.selectExpr(
            f"transform(written, name -> {self._text('name')}) AS names"
        )

    def ends_inside_quotes(self, line: Column, *, starts_inside: bool) -> Column:
        """Check whether the line break after a line is part of a quoted value.

        Unexpected text after a closing quote is ignored here and rejected by :meth:`split`.
        """
        delimiter, quote, quoted_text, unquoted_text = self._patterns()
        field = f"(?:{quote}{quoted_text}{quote}|(?!{quote})){unquoted_text}{delimiter}"
        unclosed = f"(?:{field})*+{quote}{quoted_text}"
        if starts_inside:
            unclosed = f"{quoted_text}(?:{quote}{unquoted_text}{delimiter}{unclosed})?"
        has_quote = line.contains(self.quote)
        return F.when(has_quote, line.rlike(rf"(?s)\A{unclosed}\z")).otherwise(
            starts_inside
        )

    def closes_within_field(self, line: Column) -> Column:
        """Check whether a line that starts inside quotes closes them before the field ends."""
        delimiter, quote, quoted_text, _ = self._patterns()
        return line.rlike(rf"(?s)\A{quoted_text}{quote}(?!{delimiter}|\r?\z)")

    def typed(self, text: Column, dtype: str) -> Column:
        """Cast a field's text to a Spark type, returning null if the cast fails."""
        return (
            F.try_to_date(text, self.date_format)
            if dtype == "date"
            else text.try_cast(dtype)
        )

    def _patterns(self) -> tuple[str, str, str, str]:
        """Return regexes for the delimiter, the quote, and quoted and unquoted field content."""
        delimiter = _escape_regex_char(self.delimiter)
        quote = _escape_regex_char(self.quote)
        # Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
        unquoted_text = f"[^{delimiter}]*+"
        if self.escape is not None:
            escape = _escape_regex_char(self.escape)
            unquoted_text = f"(?:[^{delimiter}{escape}]++|{escape}.)*+"
        return delimiter, quote, f"(?:[^{quote}]++|{quote}{quote})*+", unquoted_text

    def _text(self, raw_sql: str) -> str:
        quote = to_sql_literals(self.quote)
        unescaped = raw_sql
        if self.escape is not None:
            escape_pattern = to_sql_literals(
                f"(?s){_escape_regex_char(self.escape)}(.)"
            )
            unescaped = f"regexp_replace({raw_sql}, {escape_pattern}, '$1')"
        inner_text = f"substr({raw_sql}, 2, length({raw_sql}) - 2)"
        unquoted = f"replace({inner_text}, {quote} || {quote}, {quote})"
        return f"IF(startswith({raw_sql}, {quote}), {unquoted}, {unescaped})"


# The dialect most tools write: only quotes are special, and only an empty field is null.
STANDARD = CsvDialect(escape=None, null_tokens=())


def parse_lines(
    lines: DataFrame,
    columns: Mapping[str, int | str],
    dialect: CsvDialect = CsvDialect(),
) -> DataFrame:
    """Parse each line and map its fields to the declared columns by position.

    Args:
        lines: A DataFrame with ``file_name``, ``line_no`` (1-based) and ``line_text``.
        columns: Column names in file order, mapped to a maximum length (for text) or a Spark type.

    Returns:
        One row per line after the header: ``file_name``, ``line_no``, ``load_status`` and the
        declared columns, which are null for rejected lines. A bad line never fails the load.
    """
    body = lines.where(F.col("line_no") > dialect.header_lines)
    return bind_fields(
        body, "line_text", columns, dialect, ["file_name", "line_no", "load_status"]
    )


def bind_fields(
    df: DataFrame,
    text_col: str,
    columns: Mapping[str, int | str],
    dialect: CsvDialect,
    select_exprs: Sequence[str],
) -> DataFrame:
    """Parse and validate ``text_col``, returning ``select_exprs`` and the declared columns.

    ``select_exprs`` may reference ``load_status``. A null in ``text_col`` marks a record that was
    too long to read.
    """
    length_checks = [f"{text_col} IS NULL"]
    has_bad_value = F.lit(False)
    values = []
    for i, (name, spec) in enumerate(columns.items()):
        value = F.expr(f"IF(load_status = '{LOADED}', _{i}, NULL)")
        if isinstance(spec, int):
            length_checks.append(f"length(_{i}) > {spec}")
        elif spec != "string":
            field = F.col(f"_{i}")
            value = dialect.typed(value, spec)
            has_bad_value |= field.isNotNull() & dialect.typed(field, spec).isNull()
        values.append(value.alias(name))
    status = (
        F.when(F.expr(f"_fields IS NULL AND {text_col} IS NOT NULL"), MALFORMED)
        .when(F.expr(" OR ".join(length_checks)), TOO_LONG)
        .when(has_bad_value, BAD_VALUE)
        .otherwise(LOADED)
    )
    tokenized = df.withColumn("_fields", dialect.split(F.col(text_col), len(columns)))
    field_exprs = (
        f"{dialect.value(f'_fields[{i}]')} AS _{i}" for i in range(len(columns))
    )
    validated = tokenized.selectExpr("*", *field_exprs).withColumn(
        "load_status", status
    )
    return validated.select(*map(F.expr, select_exprs), *values)


def status_counts() -> dict[str, Column]:
    """Return aggregate expressions that count the records with each ``load_status``."""
    return {
        status: F.expr(f"count_if(load_status = '{status}')") for status in STATUSES
    }


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or compressed text files as ``file_name``, ``line_no`` and ``line_text``.

    ``path`` is a file, folder or glob pattern. The matched files must have unique names.
    """
    lines = spark.read.text(path).selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS row_in_task",
        "value AS line_text",
    )
    ordered = OrderedRows.of(
        materialize(lines, "lines"), ["file_name"], ["block", "row_in_task"]
    )
    numbered = ordered.with_preceding(before=running_sum(F.lit(1))).rows()
    return numbered.selectExpr("file_name", "before + 1 AS line_no", "line_text")


def _escape_regex_char(character: str) -> str:
    return f"\\x{{{ord(character):x}}}"
