"""Helpers for building column and SQL expressions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
_MERGE_GROUPS = 256


def quote_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def quote_literals(values: Iterable[str]) -> str:
    """Return a comma-separated list of SQL string literals."""
    return ", ".join(map(quote_literal, values))


def quote_identifier(name: str) -> str:
    """Quote a column or field name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often the body references it."""
    # Aggregating an empty array passes the initial value straight to the finish function, without a copy.
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def let_sql(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``. This is the SQL string equivalent of ``let``."""
    return f"aggregate(array(), {value}, (start, unused) -> start, {name} -> {body})"


def evaluate_once(value: Column | str) -> Column:
    """Wrap a column or SQL expression so that selecting it evaluates it once per row.

    Predicate pushdown inlines a projected expression into every filter pushed past it, which
    would parse a JSON string once per predicate. Filters are not pushed through a generator.
    """
    return F.explode(F.array(F.expr(value) if isinstance(value, str) else value))


def sketch_merge_key() -> Column:
    """Return a grouping key for pre-merging per-partition sketches, so that no single task receives them all."""
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for all 64-bit values."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        floor_div(F.unix_seconds(timestamp), 86_400).cast("int")
    )


def value_counts(values: Column) -> Column:
    """Count each distinct non-null array element as ``struct(value, count)``, without a shuffle."""

    def run_length_encode(sorted_values: Column) -> Column:
        run_ends = F.array_compact(
            F.transform(
                sorted_values,
                lambda value, i: F.when(
                    ~value.eqNullSafe(F.get(sorted_values, i + 1)), i
                ),
            )
        )
        return let(
            run_ends,
            lambda ends: F.transform(
                ends, lambda end, i: encode_run(sorted_values, F.get(ends, i - 1), end)
            ),
        )

    def encode_run(sorted_values: Column, previous_end: Column, end: Column) -> Column:
        length = end - F.coalesce(previous_end, F.lit(-1))
        return F.struct(
            F.get(sorted_values, end).alias("value"), length.cast("long").alias("count")
        )

    return let(F.sort_array(F.array_compact(values)), run_length_encode)
