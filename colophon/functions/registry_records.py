"""Normalisation of a registry shard into JSON Lines, preserving undeclared keys.

Tables are normalised by native expressions over their schema. An export has no schema: it must preserve
unknown keys at any depth and distinguish missing keys from null values, which a struct cannot. This step
therefore runs in Python, as an object hook of the standard JSON decoder, which parses each shard once.
"""

import json
import re
import secrets
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import lru_cache

from colophon.functions.registry_fields import (
    ABSTRACT_KEY,
    DATE_KEYS,
    JOINED_KEYS,
    TITLE_KEYS,
    normalized_key,
)

_FULL_DATE = re.compile(r"[1-9][0-9]{3}-[0-9]{1,2}-[0-9]{1,2}")
_CACHED_SHAPES = 16_384


class _DatePartsObject(dict):
    """A decoded object that had a ``date-parts`` key before its keys were renamed."""


@dataclass(frozen=True)
class _RawNumber:
    """A JSON number that would be rounded or reformatted by a round trip through float."""

    token: str

    def __str__(self) -> str:
        return self.token


def _parse_number(token: str) -> float | _RawNumber:
    return value if repr(value := float(token)) == token else _RawNumber(token)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _first_element(value: object) -> object:
    return next(iter(value), None) if isinstance(value, list) else value


def _join_distinct(value: object) -> object:
    if not isinstance(value, list):
        return value
    return ",".join(sorted({str(element) for element in value if element is not None}))


def _to_iso_date(value: object) -> str | None:
    match value:
        case _DatePartsObject() if (
            isinstance(value["date_parts"], list) and value["date_parts"]
        ):
            entry = value["date_parts"][0]
        case _:
            return None
    parts = entry + [1] * (3 - len(entry)) if isinstance(entry, list) else []
    if not _FULL_DATE.fullmatch("-".join(map(str, parts))):
        return None
    try:
        return date(*map(int, parts)).isoformat()
    except ValueError:
        return None


_RULES: dict[str, Callable[[object], object]] = {
    **dict.fromkeys(TITLE_KEYS, _first_element),
    **dict.fromkeys(JOINED_KEYS, _join_distinct),
    ABSTRACT_KEY: bool,
    **dict.fromkeys(DATE_KEYS, _to_iso_date),
}


def make_shard_normalizer() -> Callable[[bytes], dict[int, bytes] | None]:
    """Build a function that converts a shard's items to normalised JSON lines, keyed by 1-based position.

    The function returns None for JSON without an ``items`` array, and raises ``ValueError`` for unparseable input.
    Numbers keep their original representation, and unpaired surrogates stay escaped.
    """

    # Objects have few distinct key layouts, so cache the normalisation plan per tuple of keys.
    @lru_cache(_CACHED_SHAPES)
    def plan_normalization(keys: tuple[str, ...]) -> tuple[type, list[str], list[str]]:
        dict_type = _DatePartsObject if "date-parts" in keys else dict
        return (
            dict_type,
            [normalized_key(key) for key in keys],
            [key for key in keys if key in _RULES],
        )

    def normalize_object(obj: dict) -> dict:
        dict_type, field_names, keys_with_rules = plan_normalization(tuple(obj))
        for key in keys_with_rules:
            obj[key] = _RULES[key](obj[key])
        return dict_type(zip(field_names, obj.values()))

    # The encoder cannot emit raw number tokens, so write them as marker-prefixed strings and unquote them afterwards.
    marker = secrets.token_hex(8)
    marker_pattern = re.compile(f'"{marker}([^"]+)"')
    decode = json.JSONDecoder(
        object_hook=normalize_object,
        parse_float=_parse_number,
        parse_constant=_reject_constant,
    ).decode
    encode = json.JSONEncoder(
        ensure_ascii=False,
        check_circular=False,
        separators=(",", ":"),
        default=lambda number: f"{marker}{number}",
    ).encode

    def encode_line(item: dict) -> bytes:
        text = encode(item)
        return (marker_pattern.sub(r"\1", text) if marker in text else text).encode(
            errors="backslashreplace"
        ) + b"\n"

    def normalize_shard(shard: bytes) -> dict[int, bytes] | None:
        try:
            match decode(shard.decode()):
                case {"items": list(items)}:
                    return {
                        position: encode_line(item)
                        for position, item in enumerate(items, 1)
                        if isinstance(item, dict)
                    }
        except RecursionError as error:
            raise ValueError("The JSON is nested too deeply") from error
        return None

    return normalize_shard
