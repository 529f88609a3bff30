"""Fallback parsing for the rare JSON fields that a variant cannot represent losslessly.

Spark's parser rejects deeply nested values, very long field names and very long numbers. It also rounds
some numbers and corrupts unpaired surrogates. Only payloads that may be affected are sent to a Python UDF,
which extracts those top-level fields as canonical JSON strings, so equal values serialize identically.
"""

from __future__ import annotations

import decimal
import json
import re
import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Conservative limits within which a value is guaranteed to fit in a variant.
_NUMBER_CHARS = 38
_DEPTH = 900
_FIELD_BYTES = 49_000
_DOCUMENT_CHARS = 1 << 20

# Scientific notation is parsed as a double, which is safe for a short mantissa and a small exponent.
_SMALL_SCIENTIFIC_PATTERN = (
    r"[1-9][0-9]{0,3}(?:\.[0-9]{1,11})?[eE][+-]?0*[0-3](?![0-9])"
)
_INEXACT_NUMBER_PATTERN = rf"[:,\[]\s*+-?(?=[0-9])(?:[0-9.]{{{_NUMBER_CHARS + 1}}}|(?=[0-9.]++[eE])(?!{_SMALL_SCIENTIFIC_PATTERN}))"
# Matches an unpaired surrogate escape by skipping over all other escape sequences.
_LONE_SURROGATE_PATTERN = (
    r"(?i)\A(?:[^\\]++|\\ud[89ab]..\\ud[c-f]|\\(?!ud[89a-f]).)*+\\u"
)

# Numbers that need more padding zeros than this are serialized in scientific notation.
_MAX_PADDING_ZEROS = 100
_EXACT_DECIMAL_CONTEXT = decimal.Context(prec=decimal.MAX_PREC, Emax=decimal.MAX_EMAX)

_JSON_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]|\\.)*+"?|[\[\]{}]|[^"\[\]{}]+', re.DOTALL)
_NUMBER_PARTS_PATTERN = re.compile(r"(-?)([0-9]+)(?:\.([0-9]+))?(?:[eE](.+))?")
_SURROGATE_PATTERN = re.compile(r"[\ud800-\udfff]")

# ``member`` is the serialized ``"name":value`` pair.
_FIELD_TYPE = pa.struct(
    [
        *((name, pa.string()) for name in ("member", "json_text", "json_type", "text")),
        ("members", pa.int32()),
    ]
)
_SPLIT_RESULT_TYPE = pa.struct(
    [("rest", pa.string()), ("fields", pa.map_(pa.string(), _FIELD_TYPE))]
)


def split_oversized(payload: Column) -> Column:
    """Split a payload into a struct of oversized ``fields``, keyed by name, and the remaining JSON in ``rest``.

    Returns null if the pre-filter rules out oversized fields. If the payload is malformed or not
    an object, so is ``rest``.
    """
    num_bytes = F.octet_length(payload)
    needs_fallback = (
        (num_bytes > _FIELD_BYTES)
        | ((num_bytes > _DEPTH) & (F.regexp_count(payload, F.lit(r"[\[{]")) > _DEPTH))
        | payload.rlike(_INEXACT_NUMBER_PATTERN)
        | (payload.contains("\\u") & payload.rlike(_LONE_SURROGATE_PATTERN))
    )
    split_udf = F.arrow_udf(
        _split_batch, from_arrow_schema(pa.schema(_SPLIT_RESULT_TYPE))
    )
    return split_udf(F.when(needs_fallback, F.make_valid_utf8(payload)))


class _JsonValue(NamedTuple):
    """A serialized JSON value and its metadata.

    ``spelling`` is a JSON string or a nested list of fragments. The fragments are concatenated only once,
    which keeps deeply nested values cheap to serialize.
    """

    spelling: str | list
    json_type: str
    exact: bool = True
    depth: int = 0
    members: int | None = None


_JSON_NULL = _JsonValue("null", "null")


def _split_batch(payloads: pa.Array) -> pa.Array:
    non_null_mask = payloads.is_valid().to_numpy(zero_copy_only=False)
    splits = pa.array(
        [_split(payload) for payload in payloads.drop_null().to_pylist()],
        _SPLIT_RESULT_TYPE,
    )
    return splits.take(pa.array(np.cumsum(non_null_mask) - 1, mask=~non_null_mask))


def _split(payload: str) -> dict:
    try:
        fields = _parse_top_level_fields(payload)
    except (ValueError, IndexError):
        return {"rest": ""}
    json_texts = {
        name: _join_fragments(value.spelling) for name, value in fields.items()
    }
    members = {
        name: f"{_encode_string(name).spelling}:{json_text}"
        for name, json_text in json_texts.items()
    }
    variant_members = {
        name: members[name]
        for name, value in fields.items()
        if value.exact
        and _encode_string(name).exact
        and value.depth <= _DEPTH
        and len(members[name].encode()) <= _FIELD_BYTES
    }
    if sum(map(len, variant_members.values())) > _DOCUMENT_CHARS:
        variant_members = {}
    oversized = []
    for name, value in fields.items():
        if name not in variant_members:
            text = (
                _SURROGATE_PATTERN.sub("\ufffd", json.loads(json_texts[name]))
                if value.json_type == "string"
                else json_texts[name]
            )
            field = (
                members[name],
                json_texts[name],
                value.json_type,
                None if value is _JSON_NULL else text,
                value.members,
            )
            oversized.append((_escape_field_name(name, fields), field))
    return {"rest": f"{{{','.join(variant_members.values())}}}", "fields": oversized}


def _escape_field_name(name: str, fields: dict[str, _JsonValue]) -> str:
    """JSON-encode a name with unpaired surrogates, which UTF-8 cannot represent, repeating until it is unique."""
    if _encode_string(name).exact:
        return name
    while (name := _encode_string(name).spelling) in fields:
        continue
    return name


def _parse_top_level_fields(payload: str) -> dict[str, _JsonValue]:
    """Parse each array or object separately, innermost first, using a stack to avoid recursion."""
    stack: list[tuple[list[str], list[_JsonValue]]] = [([], [])]
    items = None
    for token in _JSON_TOKEN_PATTERN.findall(payload):
        if token in ("[", "{"):
            stack.append(([], []))
        stack[-1][0].append(token)
        if token in ("]", "}"):
            items = _parse_container_items(*stack.pop())
            tokens, children = stack[-1]
            tokens.append(f'["{len(children)}"]')
            children.append(_encode_container(items))
    [(root_tokens, _)] = stack
    _parse_tokens(root_tokens)
    return items if isinstance(items, dict) else {}


def _parse_tokens(tokens: list[str]) -> object:
    return json.loads(
        "".join(tokens),
        parse_int=_parse_number,
        parse_float=_parse_number,
        parse_constant=_parse_number,
    )


def _parse_container_items(
    tokens: list[str], children: list[_JsonValue]
) -> dict[str, _JsonValue] | list[_JsonValue]:
    """Parse an array or object, resolving each ``["index"]`` placeholder to a nested container in ``children``."""

    def to_json_value(item: object) -> _JsonValue:
        match item:
            case str():
                return _encode_string(item)
            case list():
                return children[int(item[0])]
            case bool():
                return _JsonValue(json.dumps(item), "boolean")
        return _JSON_NULL if item is None else item

    parsed = _parse_tokens(tokens)
    if isinstance(parsed, dict):
        return {name: to_json_value(parsed[name]) for name in sorted(parsed)}
    return list(map(to_json_value, parsed))


def _encode_container(items: dict[str, _JsonValue] | list[_JsonValue]) -> _JsonValue:
    if isinstance(items, dict):
        names = list(map(_encode_string, items))
        parts, json_type, brackets = [*names, *items.values()], "object", "{}"
        members = [
            [name.spelling, ":", value.spelling]
            for name, value in zip(names, items.values())
        ]
    else:
        parts, json_type, brackets, members = (
            items,
            "array",
            "[]",
            [item.spelling for item in items],
        )
    body = [fragment for member in members for fragment in (",", member)][1:]
    depth = 1 + max((part.depth for part in parts), default=0)
    return _JsonValue(
        [brackets[0], body, brackets[1]],
        json_type,
        all(p.exact for p in parts),
        depth,
        len(items),
    )


def _join_fragments(fragments: str | list) -> str:
    flattened, stack = [], [fragments]
    while stack:
        if isinstance(fragment := stack.pop(), str):
            flattened.append(fragment)
        else:
            stack.extend(reversed(fragment))
    return "".join(flattened)


def _encode_string(content: str) -> _JsonValue:
    json_text = (
        json.dumps(content, ensure_ascii=False)
        .encode(errors="backslashreplace")
        .decode()
    )
    return _JsonValue(json_text, "string", exact=not _SURROGATE_PATTERN.search(content))


def _parse_number(token: str) -> _JsonValue:
    if not (number_match := _NUMBER_PARTS_PATTERN.fullmatch(token)):
        raise ValueError(f"{token} is not strict JSON")
    sign, integer_part, fraction, exponent = number_match.groups("")
    digits = (integer_part + fraction).lstrip("0")
    if not (significand := digits.rstrip("0")):
        return _JsonValue("0", "number")
    power = _EXACT_DECIMAL_CONTEXT.add(
        decimal.Decimal(exponent or 0), len(digits) - len(significand) - len(fraction)
    )
    scientific = f"{sign}{significand}e{power:f}"
    if not -len(significand) - _MAX_PADDING_ZEROS <= power <= _MAX_PADDING_ZEROS:
        return _JsonValue(scientific, "number", exact=False)
    fixed_point = f"{decimal.Decimal(scientific):f}"
    return _JsonValue(
        fixed_point, "number", exact=len(fixed_point) - len(sign) <= _NUMBER_CHARS
    )
