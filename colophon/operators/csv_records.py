"""Parse CSV against a declared schema.

Spark's CSV reader silently accepts unclosed quotes, drops whitespace-only lines, can skip only one
header line and reads a multiline file in a single task. That makes it unsuitable for loads that must
report malformed files, so records are parsed from text lines with native expressions.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from colophon.functions.expressions import quote_literal, evaluate_once
from colophon.operators.conform import (
    check_required,
    cast_sql,
    schema_mismatch_sql,
    with_string_leaves,
)
from colophon.operators.joins import lookup
from colophon.sources.workspace import materialize, materialize_with

_CHUNK_KEY = ["file_path", "block", "chunk"]


@dataclass(frozen=True)
class CsvDialect:
    """CSV format options.

    A quote opens only at the start of a cell. Inside quotes, a quote is escaped by doubling it. Backslashes
    and whitespace are treated literally. An empty ``quote`` disables quoting.
    """

    delimiter: str = ","
    quote: str = '"'
    allow_quoted_newlines: bool = False
    skip_leading_rows: int = 0

    def __post_init__(self):
        special_chars = self.delimiter + self.quote
        if (
            len(self.delimiter) != 1
            or len(self.quote) > 1
            or len(set(special_chars) - set("\r\n")) != len(special_chars)
        ):
            raise ValueError(
                "Delimiter and quote must be two different single characters, not line breaks"
            )
        if self.skip_leading_rows < 0:
            raise ValueError("The number of leading rows to skip cannot be negative")

    def cells(self, record: Column) -> Column:
        """Split a record into cells, preserving their quotes."""
        pattern = rf"\G({self._cell}){_regex_escape(self.delimiter)}"
        return F.regexp_extract_all(
            F.concat(record, F.lit(self.delimiter)), F.lit(pattern), 1
        )

    def cell_text_sql(self, cell: str) -> str:
        """Build SQL that unquotes a cell. Empty cells become null, whether quoted or not."""
        if not self.quote:
            return f"nullif({cell}, '')"
        quote = quote_literal(self.quote)
        pattern = quote_literal(rf"(?s)\A.({self._quoted_text}).(.*)")
        unescaped = f"replace(regexp_extract({cell}, {pattern}, 1), repeat({quote}, 2), {quote})"
        return f"nullif(IF(startswith({cell}, {quote}), {unescaped} || regexp_extract({cell}, {pattern}, 2), {cell}), '')"

    def ends_in_quotes(self, text: Column) -> Column:
        """Check whether ``text``, parsed from the start of a record, ends inside an unclosed quote."""
        if not self.quote:
            return F.lit(False)
        complete_cells = rf"(?:(?:{self._cell}){_regex_escape(self.delimiter)})*+"
        return text.contains(self.quote) & text.rlike(
            rf"\A{complete_cells}{_regex_escape(self.quote)}{self._quoted_text}\z"
        )

    @property
    def _quoted_text(self) -> str:
        quote = _regex_escape(self.quote)
        return f"(?:[^{quote}]++|{quote}{quote})*+"

    @property
    def _cell(self) -> str:
        unquoted_text = f"[^{_regex_escape(self.delimiter)}]*+"
        if not self.quote:
            return unquoted_text
        quote = _regex_escape(self.quote)
        return f"(?:{quote}{self._quoted_text}{quote}|(?!{quote})){unquoted_text}"


def parse_csv_records(
    lines: DataFrame,
    schema: StructType,
    dialect: CsvDialect,
    ignore_unknown_values: bool,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Parse CSV lines into a materialized DataFrame of ``file_path``, typed ``record`` and ``fault`` (null if valid).

    Cells map to columns by position. ``lines`` has ``file_path`` and ``line_text``, ordered within a file by
    ``block`` and then by ``line_no``, which starts at 0 in each block. It is evaluated once, by a single
    call to ``materialize_fn``, which also receives any extra columns.
    """
    if any(isinstance(field.dataType, (ArrayType, StructType)) for field in schema):
        raise ValueError("CSV cannot hold repeated or nested fields")
    header_count = dialect.skip_leading_rows
    is_empty = F.col("line_text").eqNullSafe("")

    def parse(raw_records: DataFrame) -> DataFrame:
        return _parse_records(raw_records, schema, dialect, ignore_unknown_values)

    if dialect.allow_quoted_newlines and dialect.quote:
        lines = materialize_fn(lines)
        # A chunk size of sqrt(n) balances lines per chunk against the maximum number of chunks per file.
        chunk_size = math.isqrt(lines.count()) + 1
        raw_records = join_quoted_lines(
            skip_leading_lines(lines, header_count), dialect, lines_per_chunk=chunk_size
        )
        return materialize(parse(raw_records.filter(~is_empty)))
    if not header_count:
        return materialize_fn(parse(lines.drop("block", "line_no").filter(~is_empty)))
    # Parse headers like any other line, then identify them using only the materialized block and line numbers.
    records = skip_leading_lines(
        materialize_fn(parse(lines.withColumn("is_empty", is_empty))), header_count
    )
    return records.filter("NOT is_empty").drop("block", "line_no", "is_empty")


def _parse_records(
    raw_records: DataFrame,
    schema: StructType,
    dialect: CsvDialect,
    ignore_unknown_values: bool,
) -> DataFrame:
    """Parse each ``line_text``, which must hold one complete record, into ``record`` and ``fault``."""
    text = F.col("line_text")
    field_count = len(schema)
    passthrough_columns = [name for name in raw_records.columns if name != "line_text"]
    has_unclosed_quote = dialect.ends_in_quotes(text)
    cells = evaluate_once(dialect.cells(text))
    tokenized = raw_records.select(
        *passthrough_columns, has_unclosed_quote.alias("unclosed"), cells.alias("cells")
    )
    field_exprs = (
        f"{quote_literal(name)}, {dialect.cell_text_sql(f'get(cells, {i})')}"
        for i, name in enumerate(schema.names)
    )
    string_schema = with_string_leaves(schema)
    error_sql = f"""CASE
        WHEN unclosed THEN 'unclosed quote'
        WHEN size(cells) {"<" if ignore_unknown_values else "!="} {field_count}
            THEN concat('record has ', size(cells), ' cells instead of {field_count}')
        ELSE concat('unconvertible value at ', {schema_mismatch_sql(string_schema, schema, "texts.")}) END"""
    records = tokenized.withColumn(
        "texts", evaluate_once(F.expr(f"named_struct({', '.join(field_exprs)})"))
    ).selectExpr(
        *passthrough_columns,
        f"{cast_sql('texts', string_schema, schema)} AS record",
        f"{error_sql} AS fault",
    )
    return check_required(records, schema)


def skip_leading_lines(lines: DataFrame, count: int) -> DataFrame:
    """Drop the first ``count`` lines of each file by position. ``lines`` should be materialized.

    The data lines are not shuffled unless a header extends past the first block of its file.
    """
    if not count:
        return lines
    block_counts = (
        lines.filter(F.col("line_no") < count).groupBy("file_path", "block").count()
    )
    lines_before = F.sum("count").over(
        Window.partitionBy("file_path").orderBy("block")
    ) - F.col("count")
    overflow = block_counts.select(
        "file_path", "block", (count - lines_before).alias("heading")
    ).filter("block > 0 AND heading > 0")
    overflow, overflow_count = materialize_with(overflow, F.count("*"))
    remaining_lines = lines.filter((F.col("block") > 0) | (F.col("line_no") >= count))
    if not overflow_count:
        return remaining_lines
    return (
        lookup(remaining_lines, overflow, ["file_path", "block"], "left")
        .filter("line_no >= nvl(heading, 0)")
        .drop("heading")
    )


def join_quoted_lines(
    lines: DataFrame, dialect: CsvDialect, lines_per_chunk: int
) -> DataFrame:
    """Reassemble multiline records whose quoted cells contain line breaks.

    Whether a line starts inside quotes depends on all preceding lines. To avoid processing a large file
    in a single task, each chunk is scanned speculatively for both start states: outside and inside
    quotes. The actual start states are then resolved from one summary row per chunk.
    """
    text = F.col("line_text")
    chunk_window = Window.partitionBy(*_CHUNK_KEY).orderBy("line_no")
    transition_columns = {
        "chunk": F.expr(f"line_no div {lines_per_chunk}"),
        "open_from_outside": dialect.ends_in_quotes(text),
        "open_from_inside": dialect.ends_in_quotes(
            F.concat(F.lit(dialect.quote), text)
        ),
    }
    line_states = _accumulate_quote_state(
        lines.withColumns(transition_columns), chunk_window
    )
    resolved_lines = (
        line_states.join(_chunk_start_states(line_states), _CHUNK_KEY)
        .withColumn(
            "closes",
            F.expr("NOT IF(starts_inside, open_from_inside, open_from_outside)"),
        )
        .withColumn(
            "begins",
            F.coalesce(F.lag("closes").over(chunk_window), ~F.col("starts_inside")),
        )
        .withColumn(
            "record_no",
            F.expr("records_before - int(closes)")
            + F.count_if("closes").over(chunk_window),
        )
    )
    # An unclosed quote would consume the rest of the file. Keep only its first line, which is enough to report the error.
    fragments = resolved_lines.filter(
        "NOT (begins AND closes) AND (begins OR record_no < closed_records)"
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("block", "line_no", "line_text"))
    )["line_text"]
    multiline_records = fragments.groupBy("file_path", "record_no").agg(
        F.array_join(sorted_lines, "\n").alias("line_text")
    )
    return (
        resolved_lines.filter("begins AND closes")
        .select("file_path", "line_text")
        .union(multiline_records.drop("record_no"))
    )


def _chunk_start_states(line_states: DataFrame) -> DataFrame:
    """Compute each chunk's initial quote state (``starts_inside``) and record offset (``records_before``).

    ``closed_records`` is the total number of complete records in the chunk's file.
    """
    file_window = Window.partitionBy("file_path").orderBy("block", "chunk")
    summaries = line_states.groupBy(*_CHUNK_KEY).agg(
        F.expr("max_by(open_from_outside, line_no) AS open_from_outside"),
        F.expr("max_by(open_from_inside, line_no) AS open_from_inside"),
        F.expr("count_if(NOT open_from_outside) AS ends_from_outside"),
        F.expr("count_if(NOT open_from_inside) AS ends_from_inside"),
    )
    return (
        _accumulate_quote_state(summaries, file_window)
        .withColumn(
            "starts_inside", F.lag("open_from_outside", 1, False).over(file_window)
        )
        .withColumn(
            "ends", F.expr("IF(starts_inside, ends_from_inside, ends_from_outside)")
        )
        .select(
            *_CHUNK_KEY,
            "starts_inside",
            (F.sum("ends").over(file_window) - F.col("ends")).alias("records_before"),
            F.sum("ends").over(Window.partitionBy("file_path")).alias("closed_records"),
        )
    )


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row quote state transitions into cumulative transitions over ``window`` (a prefix scan).

    A transition preserves the state, toggles it, or sets it to a constant. The state after a row is
    therefore the last constant set (or the initial state), inverted once for each toggle since then.
    """
    flip_count = F.expr("count_if(open_from_outside AND NOT open_from_inside)").over(
        window
    )
    unflipped_state = F.expr(
        "IF(open_from_outside = open_from_inside, open_from_outside != odd_flips, NULL)"
    )
    return (
        transitions.withColumn("odd_flips", flip_count % 2 == 1)
        .withColumn("last_set", F.last(unflipped_state, ignorenulls=True).over(window))
        .withColumns(
            {
                "open_from_outside": F.expr("coalesce(last_set, false) != odd_flips"),
                "open_from_inside": F.expr("coalesce(last_set, true) != odd_flips"),
            }
        )
        .drop("odd_flips", "last_set")
    )


def _regex_escape(character: str) -> str:
    return rf"\x{{{ord(character):x}}}"
