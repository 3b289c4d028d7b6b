"""Detect secrets, including those that are only recognizable from nearby parts of the same credential.

A credential has up to three parts: an *identifier*, a *secret* and an *endpoint*. A strong finding
is always reported. A weak one, such as a user name, a short password or a host, is
reported only if an interval join links it to a complementary part: a secret to an identifier or an
endpoint, and vice versa. Linked parts must be in the same scope (a paragraph or a section of a
configuration file) and within a maximum distance. The join runs locally on each task's documents, so
no shuffle is needed.
"""

import math
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from colophon.llm.arrays import to_list_array, lengths_to_offsets, to_struct_array
from colophon.llm.frames import map_texts
from colophon.llm.texts import Texts

_FINDINGS_TYPE = "array<struct<kind: string, start: long, end: long, linked: boolean>>"
_SCAN_BYTES = 4 << 20


class Role(IntEnum):
    IDENTIFIER = 0
    SECRET = 1
    ENDPOINT = 2


@dataclass(frozen=True)
class Rule:
    """A detection rule. The last capture group of ``pattern``, or the whole match, is a finding if ``accepts`` passes.

    The pattern must also be valid in RE2, which is used to prefilter the texts.
    """

    kind: str
    role: Role
    strong: bool
    pattern: str
    accepts: Callable[[str], bool] = bool


def _is_high_entropy(value: str) -> bool:
    entropy = -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    ) / len(value)
    return entropy >= 3.5 and all(
        any(map(predicate, value))
        for predicate in (str.isupper, str.islower, str.isdigit)
    )


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_SCHEME_PATTERN = r"\b[A-Za-z][A-Za-z0-9+]{1,19}://"
_HOST_PATTERN = r"[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?(?::[0-9]{1,5})?"

# Patterns for keys, passwords, account names and endpoints. Findings with the same start are reported in this order.
RULES = (
    Rule(
        "assign",
        Role.SECRET,
        True,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        lambda value: len(value) >= 8,
    ),
    Rule("access", Role.IDENTIFIER, True, r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", Role.SECRET, True, r"[0-9a-f]{32,}"),
    Rule(
        "account",
        Role.IDENTIFIER,
        False,
        rf"(?i)(?:\b|_)(?:user(?:_?name|_?id)?|login|uid|(?:client|account|key|app)_?id){_ASSIGNMENT_PATTERN}([\w.@-]*\w)",
    ),
    Rule("account", Role.IDENTIFIER, False, rf"{_SCHEME_PATTERN}([\w.%-]+):[^\s/@]+@"),
    Rule(
        "password",
        Role.SECRET,
        False,
        rf"""(?i)(?:\b|_)(?:pass(?:word|wd|phrase)?|pwd|secret|token|(?:api|access)?key){_ASSIGNMENT_PATTERN}([^\s"',;]{{4,}})""",
    ),
    Rule("password", Role.SECRET, False, rf"{_SCHEME_PATTERN}[\w.%-]*:([^\s/@]+)@"),
    Rule("random", Role.SECRET, False, r"[A-Za-z0-9+/_-]{24,}={0,2}", _is_high_entropy),
    Rule(
        "endpoint",
        Role.ENDPOINT,
        False,
        rf"{_SCHEME_PATTERN}(?:[^\s/@]*@)?({_HOST_PATTERN})",
    ),
    Rule(
        "endpoint",
        Role.ENDPOINT,
        False,
        rf"(?i)(?:\b|_)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?:{_SCHEME_PATTERN}(?:[^\s/@]*@)?)?({_HOST_PATTERN})",
    ),
)
STRONG_KINDS = tuple(rule.kind for rule in RULES if rule.strong)
# A blank line, or a section heading such as [default].
_SCOPE_BREAK = re.compile(r"\n[ \t\r]*(?:\n|\[[\w .-]+\])")


def find_secrets(
    docs: DataFrame, max_distance: int = 200, whole_matches: bool = False
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start``, ``end`` and ``linked`` flag of each finding.

    Offsets are in code points, and the end is exclusive. Findings are sorted by start, then in the
    order of ``RULES``. Linked parts are at most ``max_distance`` apart. Strong findings may overlap,
    but a weak one is dropped if it overlaps a finding from an earlier rule. Null or empty text has no findings.
    Each row is scanned independently and in full, so duplicate rows give duplicate results. Other columns
    are preserved, and empty input gives empty output.

    An assignment's span covers only its value. With ``whole_matches``, a strong finding starts where its regex
    match does, so an assignment includes its key. Overlaps and links are always computed on the value spans.
    """
    findings = map_texts(
        lambda texts: _scan(texts, max_distance, whole_matches),
        _FINDINGS_TYPE,
        _SCAN_BYTES,
    )
    return docs.withColumn("secrets", findings)


def _scan(texts: Texts, max_distance: int, whole_matches: bool) -> pa.ListArray:
    strings = texts.decoded()
    # Use batch-wide offsets, with a gap of one between texts, so that a single join covers the whole batch.
    text_offsets = lengths_to_offsets(np.array([len(text) + 1 for text in strings]))
    starts, ends, rule_indices, match_starts = _find_candidates(
        texts, strings, text_offsets
    ).T
    text_indices = np.searchsorted(text_offsets, starts, "right") - 1
    scope_breaks = [
        text_offsets[i] + match.start()
        for i in np.unique(text_indices)
        for match in _SCOPE_BREAK.finditer(strings[i])
    ]
    scope_bounds = np.sort(
        np.concatenate([text_offsets, np.array(scope_breaks, np.int64)])
    )

    roles = np.array([rule.role for rule in RULES])[rule_indices]
    is_linked = _has_nearby_counterpart(
        starts, ends, roles == Role.SECRET, scope_bounds, max_distance
    )
    is_strong = np.array([rule.strong for rule in RULES])[rule_indices]
    if whole_matches:
        starts = np.where(is_strong, match_starts, starts)
    reported = np.flatnonzero(is_linked | is_strong)
    reported = reported[np.lexsort((rule_indices[reported], starts[reported]))]
    kinds = pa.array([rule.kind for rule in RULES]).take(rule_indices[reported])
    base_offsets = text_offsets[text_indices[reported]]
    findings = to_struct_array(
        kind=kinds,
        start=starts[reported] - base_offsets,
        end=ends[reported] - base_offsets,
        linked=is_linked[reported],
    )
    return to_list_array(
        findings, np.searchsorted(text_indices[reported], np.arange(len(texts) + 1))
    )


def _find_candidates(
    texts: Texts, strings: list[str], text_offsets: np.ndarray
) -> np.ndarray:
    """Return (start, end, rule index, full match start) rows, sorted by start and rule."""
    candidates = np.empty((0, 4), np.int64)
    for rule_index, rule in enumerate(RULES):
        pattern = re.compile(rule.pattern, re.ASCII)
        matches = [
            (
                *(
                    text_offsets[text_index] + position
                    for position in match.span(pattern.groups)
                ),
                rule_index,
                text_offsets[text_index] + match.start(),
            )
            for text_index in np.flatnonzero(
                pc.match_substring_regex(texts.to_arrow(), rule.pattern)
            )
            for match in pattern.finditer(strings[text_index])
            if rule.accepts(match[pattern.groups])
        ]
        matches = np.array(matches, np.int64).reshape(-1, 4)
        if not rule.strong:
            num_started = np.searchsorted(np.sort(candidates[:, 0]), matches[:, 1])
            matches = matches[
                num_started
                == np.searchsorted(np.sort(candidates[:, 1]), matches[:, 0], "right")
            ]
        candidates = np.concatenate([candidates, matches])
    return candidates[np.argsort(candidates[:, 0], kind="stable")]


def _has_nearby_counterpart(
    starts: np.ndarray,
    ends: np.ndarray,
    is_secret: np.ndarray,
    scope_bounds: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Flag parts with a counterpart shortly before or after, using an interval semi-join of secrets and other parts."""
    scopes = np.searchsorted(scope_bounds, starts, "right")
    window_starts = np.maximum(starts - max_distance, scope_bounds[scopes - 1] + 1)
    window_ends = np.minimum(ends + max_distance, scope_bounds[scopes] - 1)
    is_linked = np.zeros(len(starts), bool)
    for mask in (is_secret, ~is_secret):
        other_starts = starts[~mask]
        other_ends = np.sort(ends[~mask])
        has_preceding = np.searchsorted(
            other_ends, window_starts[mask]
        ) < np.searchsorted(other_ends, starts[mask], "right")
        has_following = np.searchsorted(other_starts, ends[mask]) < np.searchsorted(
            other_starts, window_ends[mask], "right"
        )
        is_linked[mask] = has_preceding | has_following
    return is_linked
