"""Expressions for DOI normalisation, tokenisation and text cleaning."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from colophon.functions.expressions import quote_literal, null_if_empty

# The URL prefix on DOIs in the index.
DOI_RESOLVER = "https://doi.org/"
# Maps lowercase Latin letters with diacritics ("WITH" in the Unicode name) to their base letters.
_BASE_LETTERS = {
    chr(code_point): name.split()[3].lower()
    for code_point in range(0xC0, 0x250)
    if (name := unicodedata.name(chr(code_point))).startswith("LATIN SMALL LETTER")
    and name[20:].startswith(" WITH ")
}


def strip_doi_prefix(doi: Column, resolver: str = DOI_RESOLVER) -> Column:
    """Remove all leading characters that occur anywhere in ``resolver``.

    A DOI starts with a digit, so this also strips variants such as ``http://`` and ``doi:``.
    """
    return F.ltrim(doi, F.lit(resolver))


def doi_key(doi: Column) -> Column:
    """Lowercase a DOI for use as a comparison key, returning null if it is empty."""
    return null_if_empty(F.lower(doi))


def word_count(text: Column) -> Column:
    """Count tokens delimited by Unicode whitespace or the separators U+001C to U+001F. Returns 0 for null."""
    return F.coalesce(
        F.regexp_count(text, F.lit(r"[^\p{IsWhite_Space}\x1c-\x1f]++")), F.lit(0)
    )


def words(text: Column) -> Column:
    """Split text into lowercase tokens of letters and decimal digits, preserving their order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]++"), 0)


def normalize_text_sql(text: str) -> str:
    """Lowercase a name or title, strip accents and collapse punctuation to single spaces. Returns null if empty."""
    unaccented = f"translate(lower({text}), '{''.join(_BASE_LETTERS)}', '{''.join(_BASE_LETTERS.values())}')"
    separators = quote_literal(r"(?:</?[a-z]++>|[^\p{L}\p{M}\p{Nd}])++")
    return f"nullif(trim(regexp_replace({unaccented}, {separators}, ' ')), '')"
