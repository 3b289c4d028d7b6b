"""The ten integer features used to classify works as research or editorial content."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.functions.pages import page_count, page_range
from colophon.functions.text import word_count

# Feature columns, in model input order.
FEATURES = (
    "author_count",
    "has_license",
    "is_referenced_by_count",
    "references_count",
    "has_funder",
    "page_count",
    "has_abstract",
    "title_word_length",
    "inst_count",
    "has_oa_url",
)

# Index work attributes required to compute the features.
FEATURE_ATTRIBUTES = (
    "author_entries",
    "license",
    "cited_by_count",
    "referenced_works",
    "grants",
    "first_page",
    "last_page",
    "abstract_inverted_index",
    "title",
    "institutions_distinct_count",
    "is_oa",
)


def with_features(works: DataFrame) -> DataFrame:
    """Add the ten non-null feature columns. Missing inputs default to 0, or to 1 for ``page_count``."""
    return works.withColumns(
        {
            "author_count": _coalesce_zero("array_size(author_entries)"),
            "has_license": _coalesce_zero("license != ''"),
            "is_referenced_by_count": _coalesce_zero("cited_by_count"),
            "references_count": _coalesce_zero("array_size(referenced_works)"),
            "has_funder": _coalesce_zero("array_size(grants) > 0"),
            "page_count": _page_count(),
            # A serialized JSON object contains a quote if and only if it has at least one key.
            "has_abstract": _coalesce_zero(
                """contains(abstract_inverted_index, '"')"""
            ),
            "title_word_length": word_count(F.col("title")).cast("long"),
            "inst_count": _coalesce_zero("institutions_distinct_count"),
            "has_oa_url": _coalesce_zero("is_oa"),
        }
    )


@cache
def _page_count() -> Column:
    # Cached because the expression takes hundreds of JVM calls to build and is the same for every plan.
    return page_count(page_range(F.col("first_page"), F.col("last_page")))


def _coalesce_zero(value_sql: str) -> Column:
    return F.expr(f"coalesce(cast({value_sql} AS bigint), 0)")
