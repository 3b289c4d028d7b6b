"""Extract all dates from a registry item at any nesting depth, whether or not a schema declares them."""

from pyspark.sql import DataFrame

from colophon.functions.expressions import quote_literals
from colophon.functions.json_text import (
    elements_sql,
    entries_sql,
    is_array_sql,
    is_object_sql,
)
from colophon.functions.registry_fields import DATE_KEYS, date_parts_sql, date_sql

_TYPICAL_NESTING_DEPTH = 7
# The JSON parser rejects documents nested deeper than this.
_MAX_NESTING_DEPTH = 1_000


def extract_dates(items: DataFrame) -> DataFrame:
    """Return one row per date key at any depth of the variant column ``item``.

    Adds ``key_path`` (such as ``license.1.start``), ``date_key``, ``date_value`` and ``parts``, the
    number of date parts present. Each item is searched breadth-first within its own row.
    """
    nodes_type = "array<struct<path: string, key: string, value: variant>>"
    initial_state = f"named_struct('level', cast(array(struct('', '', item)) AS {nodes_type}), 'found', cast(array() AS {nodes_type}))"
    # Every iteration copies the state even when no nodes remain, so only unusually deep items get the full-depth search.
    deep_search = _search_dates_sql("search", _MAX_NESTING_DEPTH, "search.found")
    date_nodes = _search_dates_sql(
        initial_state,
        _TYPICAL_NESTING_DEPTH,
        f"IF(size(search.level) = 0, search.found, {deep_search})",
    )
    passthrough_cols = [name for name in items.columns if name != "item"]
    return items.selectExpr(
        *passthrough_cols, f"explode({date_nodes}) AS node"
    ).selectExpr(
        *passthrough_cols,
        "substr(node.path, 2) AS key_path",
        "node.key AS date_key",
        f"{date_sql('node.value')} AS date_value",
        f"array_size({date_parts_sql('node.value')}) AS parts",
    )


def _search_dates_sql(initial_state: str, num_levels: int, finish_sql: str) -> str:
    """Build SQL that advances the ``search`` state by ``num_levels``, appending the dates in each ``level`` to ``found``."""
    is_date = f"key IN ({quote_literals(DATE_KEYS)})"
    is_nested = f"{is_object_sql('e.value')} OR {is_array_sql('e.value')}"
    indexed_elements = f"transform({elements_sql('n.value')}, (x, i) -> named_struct('key', string(i + 1), 'value', x))"
    children = f"""transform(
        filter(
            coalesce({entries_sql("n.value")}, {indexed_elements}, array()),
            e -> e.{is_date} OR (e.key != 'date-parts' AND ({is_nested}))),
        e -> named_struct('path', concat(n.path, '.', e.key), 'key', e.key, 'value', e.value))"""
    next_state = f"""named_struct(
        'level', flatten(transform(search.level, n -> {children})),
        'found', concat(search.found, filter(search.level, n -> n.{is_date})))"""
    return f"aggregate(sequence(1, {num_levels}), {initial_state}, (search, depth) -> {next_state}, search -> {finish_sql})"
