"""Normalisation rules for registry items. Each rule applies to its key at any nesting depth.

A raw value may have several JSON types (a title is a string or an array of strings), so every rule takes
a variant.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from colophon.functions.expressions import quote_literal, quote_literals, null_if_empty
from colophon.functions.json_text import is_array_sql

# Raw keys that are lowercased.
IDENTIFIER_KEYS = ("DOI", "URL", "ISBN", "ORCID", "ISSN")
# Raw keys whose array is reduced to its first element.
TITLE_KEYS = ("title", "container-title")
# Raw keys whose array is joined into one string.
JOINED_KEYS = ("ISSN", "archive")
# The raw key whose text is reduced to a boolean flag.
ABSTRACT_KEY = "abstract"
# Raw keys that hold a date as {"date-parts": [[year, month, day]]}.
DATE_KEYS = (
    "accepted",
    "approved",
    "award-end",
    "award-planned-end",
    "award-start",
    "content-created",
    "content-updated",
    "created",
    "deposited",
    "end",
    "indexed",
    "issued",
    "posted",
    "published",
    "published-online",
    "published-print",
    "role-end",
    "role-start",
    "start",
    "updated",
)


def normalized_key(key: str) -> str:
    """Map a raw key to its field name in tables and normalised records."""
    return key.lower() if key in IDENTIFIER_KEYS else key.replace("-", "_")


def raw_key(field_name: str) -> str:
    """Map a table field name back to its raw registry key."""
    return (
        field_name.upper()
        if field_name.upper() in IDENTIFIER_KEYS
        else field_name.replace("_", "-")
    )


def normalized_key_sql(key: str) -> str:
    """Apply the ``normalized_key`` mapping in SQL, for keys stored as data rather than in the schema."""
    return f"IF({key} IN ({quote_literals(IDENTIFIER_KEYS)}), lower({key}), replace({key}, '-', '_'))"


def first_text_sql(value: str) -> str:
    """Return the first element of an array, or null if it is empty. Strings pass through unchanged."""
    return f"IF({is_array_sql(value)}, try_variant_get({value}, '$[0]', 'string'), cast({value} AS string))"


def joined_distinct_sql(value: str) -> str:
    """Deduplicate, sort and comma-join the non-null elements of an array. Strings pass through unchanged."""
    distinct = f"sort_array(array_distinct(try_cast({value} AS array<string>)))"
    return f"coalesce(array_join({distinct}, ','), cast({value} AS string))"


def has_text_sql(value: str) -> str:
    """Return true for a non-empty string, false for an empty string or JSON null, and null for a missing key."""
    return f"IF({value} IS NULL, NULL, coalesce(cast({value} AS string) != '', false))"


def date_parts_sql(value: str) -> str:
    """Extract the first ``date-parts`` entry as an array of strings."""
    return f"""try_variant_get({value}, '$["date-parts"][0]', 'array<string>')"""


def date_sql(value: str) -> str:
    """Parse a registry date. An omitted month or day defaults to 1.

    Returns null unless the year is from 1000 to 9999 and the month and day, if present, are valid.
    A null part does not count as omitted: ``[2020]`` is 1 January, but ``[2020, null]`` is invalid.
    """
    pattern = quote_literal(r'\A\[("[1-9][0-9]{3}"(?:,"[0-9]{1,2}"){0,2})\]\z')
    parts = f"regexp_extract(to_json({date_parts_sql(value)}), {pattern}, 1)"
    return f"""try_cast(translate({parts}, ',"', '-') AS date)"""


VALUE_RULES = {
    **dict.fromkeys(TITLE_KEYS, first_text_sql),
    **dict.fromkeys(JOINED_KEYS, joined_distinct_sql),
    ABSTRACT_KEY: has_text_sql,
    **dict.fromkeys(DATE_KEYS, date_sql),
}


def snapshot_from_path(file_path: Column) -> Column:
    """Extract the ``YYYY/MM`` snapshot from a relative shard path, returning null for any other path."""
    return null_if_empty(
        F.regexp_extract(file_path, r"\A([0-9]{4}/(?:0[1-9]|1[0-2]))/", 1)
    )
