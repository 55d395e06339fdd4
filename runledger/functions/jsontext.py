"""Strict, type-aware access to JSON objects with ``from_json``.

On its own, ``from_json`` ignores trailing text, cannot distinguish ``"1"`` from ``1`` and
rewrites ``1.50`` as ``1.5``. Two preprocessing steps make it exact without leaving the JVM:

* Scalars are tagged with a colon first. The string ``"a"`` becomes ``":a"`` and the number
  ``1.50`` becomes ``"1.50:"``. Tagging never changes whether the input is well-formed.
* The input is parsed as the first element of an array whose second element is a random sentinel.
  The parser only reaches the sentinel if the input is exactly one JSON value.

The parser also limits key length and the nesting depth of the values it copies. Input that may
exceed either limit is reversibly encoded first, so it is never rejected because of its size.

The accessors below read the resulting *tagged values*.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame

from runledger.functions.sql import literal, literals

_STRING_BODY = r'(?>[^"\\]*)(?:\\.[^"\\]*+)*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_NUMBER_TOKEN = rf"(?=[-\d])(?<=[:,\[\s])({_NUMBER})(?=\s*+[,}}\]])"
_SCALAR = literal(rf'(?s)"(?<!\\")({_STRING_BODY})"|{_NUMBER_TOKEN}')
_TAGGED_SCALAR = literal(rf'(?s)("):({_STRING_BODY}")|"({_NUMBER}):"')
_SURROGATE_ESCAPE = literal(r"(?<!\\)((?:\\\\)*+)\\u(?=[dD][89a-fA-F])")
_STRICT_JSON_OPTIONS = f"""map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                  'columnNameOfCorruptRecord', 'damage', 'maxNestingDepth', '{2**31 - 1}')"""
_END_SENTINEL = secrets.token_hex(8)

# The parser can recover from an error inside a value, in which case the error only appears in the
# corrupt record column, ``damage``.
_IS_WELL_FORMED = (
    f"_parsed.damage IS NULL AND get(_parsed.pair, 1).`:_end` = '{_END_SENTINEL}'"
)

# Key lengths and nesting depths up to this value are well within the parser's limits.
_PARSER_LIMIT = 500
_STRING = rf'"{_STRING_BODY}"'
_NO_LONG_NAME = rf'[^"]++|{_STRING}(?!\s*+:)|"(?:[^"\\]|\\.){{0,{_PARSER_LIMIT}}}+"'
_LONG_NAME = literal(rf"(?s)\G((?:{_NO_LONG_NAME})*+)({_STRING})")
_UP_TO_BRACKET = literal(rf'(?s)\G(?:{_STRING}|[^"\[\]{{}}]++)*+[\[\]{{}}]')
_NAME_FOLLOWS = f'"{_END_SENTINEL}-name":'
_VALUE_FOLLOWS = f',"{_END_SENTINEL}-value"'
_DEEP = f"{_END_SENTINEL}-deep"


def _tag_scalars(text: str) -> str:
    return f"""regexp_replace({text}, {_SCALAR}, '"$2:$1"')"""


def _build_struct_schema(field_names: Sequence[str], tag: str = "") -> str:
    return "STRUCT<" + ", ".join(f"`{tag}{name}`: STRING" for name in field_names) + ">"


def _quote_json_string(text: str) -> str:
    return f"trim(BOTH '[]' FROM to_json(array({text})))"


def _parse_json(text: str, field_names: Sequence[str]) -> str:
    wrapped = f"""concat('{{"pair":[', {_tag_scalars(text)}, ',{{":_end":"{_END_SENTINEL}"}}]}}')"""
    schema = f"pair ARRAY<{_build_struct_schema(field_names, ':')}>, damage STRING"
    return f"from_json({wrapped}, '{schema}', {_STRICT_JSON_OPTIONS})"


def _encode_for_parser(text: str) -> str:
    """Encode each long key as the value of an extra member, and deeply nested values as strings.

    Encoding a value would hide its syntax errors, so input with many brackets is validated first
    and yields null if it is malformed.
    """
    keys_encoded = (
        f"regexp_replace({text}, {_LONG_NAME}, '$1{_NAME_FOLLOWS}$2{_VALUE_FOLLOWS}')"
    )
    is_well_formed = (
        f"exists(array({_parse_json('_text', ['_end'])}), _parsed -> {_IS_WELL_FORMED})"
    )
    depth_limited = f"""CASE WHEN regexp_count(_text, {literal(r"[\[{]")}) <= {_PARSER_LIMIT} THEN _text
                         WHEN {is_well_formed} THEN {_encode_deep_values("_text")} END"""
    encoded = f"transform(array({keys_encoded}), _text -> {depth_limited})[0]"
    return f"if(octet_length({text}) <= {2 * _PARSER_LIMIT}, {text}, {encoded})"


def _encode_deep_values(text: str) -> str:
    """Split the text where nesting exceeds ``_PARSER_LIMIT`` and hex-encode the deeper values."""
    is_opening = "(right(piece, 1) IN ('[', '{'))"
    end_offset = "walk.at + length(piece)"
    next_state = f"""named_struct(
        'depth', walk.depth + if({is_opening}, 1, -1), 'at', {end_offset},
        'cuts', if(walk.depth + int({is_opening}) = {_PARSER_LIMIT + 1},
                   array_append(walk.cuts, {end_offset} - int({is_opening})), walk.cuts))"""
    segment = f"substr({text}, cut + 1, coalesce(get(walk.cuts, n + 1), length({text})) - cut)"
    encoded_segment = (
        f"""if(n % 2 = 0, {segment}, concat('"{_DEEP}', hex({segment}), '{_DEEP}"'))"""
    )
    return f"""aggregate(regexp_extract_all({text}, {_UP_TO_BRACKET}, 0),
        named_struct('depth', 0, 'at', 0, 'cuts', array(0)), (walk, piece) -> {next_state},
        walk -> array_join(transform(walk.cuts, (cut, n) -> {encoded_segment}), ''))"""


def _decode_deep_values(text: str) -> str:
    segments = f"""split(_text, '"{_DEEP}|{_DEEP}"')"""
    decoded = (
        f"transform({segments}, (part, n) -> if(n % 2 = 0, part, string(unhex(part))))"
    )
    original = f"replace(replace(array_join({decoded}, ''), '{_NAME_FOLLOWS}'), '{_VALUE_FOLLOWS}')"
    is_encoded = f"contains(_text, '{_END_SENTINEL}-')"
    return f"transform(array({text}), _text -> if({is_encoded}, {original}, _text))[0]"


def with_json_object(
    df: DataFrame, text: str, field_names: Sequence[str], alias: str
) -> DataFrame:
    """Add a struct column with the tagged top-level values of ``field_names`` (case-sensitive).

    The struct is null unless ``text`` is exactly one well-formed JSON object. For duplicate keys,
    the last value is used.
    """
    struct_fields = [*field_names, "_end"]
    parsed_object = (
        f"CAST(get(_parsed.pair, 0) AS {_build_struct_schema(struct_fields)})"
    )
    # A generator blocks predicate pushdown, so downstream filters do not parse the JSON again.
    parsed_df = df.selectExpr(
        "*",
        f"explode(array({_parse_json(_encode_for_parser(text), struct_fields)})) AS _parsed",
    )
    return parsed_df.selectExpr(
        "* EXCEPT (_parsed)", f"if({_IS_WELL_FORMED}, {parsed_object}, NULL) AS {alias}"
    )


def is_array(value: str) -> str:
    return f"startswith({value}, '[')"


def is_nested(value: str) -> str:
    return f"(left({value}, 1) IN ('[', '{{'))"


def as_string(value: str) -> str:
    """Return the value if it is a JSON string, otherwise null."""
    return f"if(startswith({value}, ':'), substr({value}, 2), NULL)"


def as_text(value: str) -> str:
    """Return a string's content, or the exact source text of a number or boolean."""
    return f"coalesce({as_string(value)}, substring_index({value}, ':', 1))"


def as_boolean(value: str) -> str:
    """Return the value if it is a JSON boolean, otherwise null."""
    return f"CASE {value} WHEN 'true' THEN true WHEN 'false' THEN false END"


def as_integer(value: str) -> str:
    """Return the value if it is an integer literal that fits in 64 bits, otherwise null."""
    return f"try_cast(regexp_extract({value}, '^(-?[0-9]+):', 1) AS BIGINT)"


def parse_array(value: str) -> str:
    """Parse a tagged array into its tagged elements."""
    return f"from_json({value}, 'ARRAY<STRING>')"


def extract_members(value: str, field_names: Sequence[str]) -> str:
    """Extract a tagged object's ``field_names`` as a struct of tagged values; null otherwise."""
    parsed = f"from_json(if(startswith({value}, '{{'), {value}, NULL), '{_build_struct_schema(field_names, ':')}')"
    return f"CAST({parsed} AS {_build_struct_schema(field_names)})"


def set_members(text: str, replacements: dict[str, str]) -> str:
    """Set top-level members of a well-formed JSON object, placing them first in the output.

    All other members keep their values, including the exact digits of numbers.
    """
    pairs = ", ".join(
        f"{literal(name)}, {value}" for name, value in replacements.items()
    )
    json_prefix = f"regexp_replace(to_json(named_struct({pairs})), '.$', '')"
    # UTF-8 cannot represent a lone surrogate, so protect surrogate escapes from being decoded.
    escaped = f"regexp_replace({_encode_for_parser(text)}, {_SURROGATE_ESCAPE}, '$1<{_END_SENTINEL}>')"
    entries = f"map_entries(from_json({_tag_scalars(escaped)}, 'MAP<STRING, STRING>'))"
    other_entries = f"filter({entries}, member -> substr(member.key, 2) NOT IN ({literals(replacements)}))"
    value = f"""CASE WHEN member.value IS NULL THEN 'null'
                     WHEN member.value IN ('true', 'false') OR {is_nested("member.value")}
                         THEN member.value
                     ELSE {_quote_json_string("member.value")} END"""
    serialized = f"transform({other_entries}, member -> concat(',', {_quote_json_string('member.key')}, ':', {value}))"
    untagged = (
        f"regexp_replace(array_join({serialized}, ''), {_TAGGED_SCALAR}, '$1$2$3')"
    )
    return rf"concat({json_prefix}, replace({_decode_deep_values(untagged)}, '<{_END_SENTINEL}>', '\\u'), '}}')"
