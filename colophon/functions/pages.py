"""Page counts from the free-text first and last pages of a work.

A range is evaluated as a subtraction, so the abbreviated range ``1234-56`` has 1179 pages and
``007-010`` has one. That is deliberate: trained models expect exactly these values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from colophon.functions.expressions import let, null_if_empty

# Patterns removed from a page range, in this order. \d matches any Unicode decimal digit.
PAGE_NOISE_PATTERNS = (r"\.e\d*", r"\.\d*", r"(?<=\d)e\d*", r"[^\d-]")

_NUMBER = r"(?:0++|[1-9][0-9]*+)"
_SUBTRACTION = rf"\A-*+{_NUMBER}(?:-++{_NUMBER})*+\z"
_PLAIN_RANGE = r"\A[1-9][0-9]{0,17}-[1-9][0-9]{0,17}\z"
_WIDE_DECIMAL = "decimal(38, 0)"


def page_range(first_page: Column, last_page: Column) -> Column:
    """Return ``first-last``, only the first page if the last is missing, or null if the first is missing."""
    return F.when(
        first_page != "", F.concat_ws("-", first_page, null_if_empty(last_page))
    )


def clean_page_range(pages: Column) -> Column:
    """Strip electronic and decimal suffixes from a range, keeping only digits and hyphens."""
    for pattern in PAGE_NOISE_PATTERNS:
        pages = F.regexp_replace(pages, f"(?U){pattern}", "")
    return pages


def page_count(pages: Column) -> Column:
    """Evaluate the cleaned range as a subtraction and return its absolute value plus 1.

    Defaults to 1 if the range is not a valid subtraction or the result overflows 64 bits.
    """
    first, last = (F.substring_index(pages, "-", side).cast("long") for side in (1, -1))
    # Fast path: nearly all ranges are two plain numbers, which need no cleaning.
    count = F.when(pages.rlike(_PLAIN_RANGE), F.abs(first - last) + 1).when(
        pages.contains("-"), let(clean_page_range(pages), _cleaned_page_count)
    )
    return F.coalesce(count, F.lit(1))


def _cleaned_page_count(cleaned: Column) -> Column:
    # Pairs of hyphens cancel out, so a term is negative only after an odd number of them.
    terms = F.regexp_extract_all(
        F.replace(cleaned, F.lit("--"), F.lit(" ")), F.lit("-?[0-9]+"), 0
    )
    total = F.aggregate(
        terms,
        F.lit(0).cast(_WIDE_DECIMAL),
        lambda acc, term: F.try_add(acc, term.try_cast(_WIDE_DECIMAL)),
    )
    return F.when(
        cleaned.rlike(_SUBTRACTION), F.try_add(F.abs(total).try_cast("long"), F.lit(1))
    )
