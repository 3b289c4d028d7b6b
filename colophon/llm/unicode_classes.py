"""Pin the letter and digit character classes to Unicode 16.0.

Token ids depend on which characters a split pattern treats as letters. tiktoken uses Unicode 16.0, while the
``regex`` package uses the latest version, which assigns several thousand more code points.
"""

import sys
import unicodedata
from functools import cache
from itertools import groupby

import regex

# Letters and digits added in Unicode 15.1 and 16.0, which may be missing from Python's unicodedata.
_RECENT_CODE_POINT_RANGES = """
    1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D40-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B 1138E
    11390-113B5 113B7 113D1 113D3 116D0-116E3 11BC0-11BE0 11BF0-11BF9 13460-143FA 16100-1611D 16130-16139
    16D40-16D6C 16D70-16D79 18CFF 1CCF0-1CCF9 1E5D0-1E5ED 1E5F0-1E5FA 2EBF0-2EE5D
"""


@cache
def post_unicode_16_char_class() -> str:
    """Return a character class of code points that are letters or digits in ``regex`` but not in Unicode 16.0."""
    recent_ranges = (
        [int(bound, 16) for bound in span.split("-")]
        for span in _RECENT_CODE_POINT_RANGES.split()
    )
    recent_code_points = {
        code_point
        for bounds in recent_ranges
        for code_point in range(bounds[0], bounds[-1] + 1)
    }
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # The last code point is never assigned; including it guarantees a non-empty class.
    unassigned = {
        ord(char) for char in alphanumerics if unicodedata.category(char) == "Cn"
    } | {sys.maxunicode}
    runs = groupby(
        enumerate(sorted(unassigned - recent_code_points)),
        lambda entry: entry[1] - entry[0],
    )
    ranges = ([chr(code_point) for _, code_point in run] for _, run in runs)
    return "[" + "".join(f"{chars[0]}-{chars[-1]}" for chars in ranges) + "]"
