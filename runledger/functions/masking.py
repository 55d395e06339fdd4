"""SQL expressions for masking secrets in log lines and request bodies.

Line masking only targets Base64-encoded JSON requests echoed by a verbose launcher. It is not a
general secret scanner: ``token=eyJ...`` is a false negative and ``eyes open`` is a false positive.
"""

from runledger.conventions import (
    BRACKETED_SECRET_PREFIX,
    INDENTED_MASK,
    MASK,
    SECRET_PREFIX,
)
from runledger.functions.sql import literal

# Matches the string value of dbPassword, up to its closing quote or the end of a truncated body.
_PASSWORD = literal(r'(?s)("dbPassword"[ \t\r\n]*+:[ \t\r\n]*+")(?:[^"\\]++|\\.?)*+')


def _build_mask_case(
    line: str, bracket_result: str, prefix_result: str, default: str
) -> str:
    return f"""CASE WHEN contains({line}, {literal(BRACKETED_SECRET_PREFIX)}) THEN {bracket_result}
                    WHEN startswith({line}, {literal(SECRET_PREFIX)}) THEN {prefix_result}
                    ELSE {default} END"""


def mask_line(line: str) -> str:
    """Mask the whole line if it looks like an encoded secret. Masking is idempotent."""
    return _build_mask_case(line, literal(INDENTED_MASK), literal(MASK), line)


def mask_rule(line: str) -> str:
    """Return the masking rule that matches the line: ``bracket``, ``prefix`` or ``none``."""
    return _build_mask_case(line, "'bracket'", "'prefix'", "'none'")


def needs_mask(line: str) -> str:
    return _build_mask_case(line, "true", "true", "false")


def join_masked(lines: str) -> str:
    """Mask an array of lines and join them with LF."""
    return rf"array_join(transform({lines}, piece -> {mask_line('piece')}), '\n')"


def redact_passwords(body: str) -> str:
    """Redact each ``dbPassword`` string. Matches raw text, so it also handles malformed JSON."""
    return f"regexp_replace({body}, {_PASSWORD}, {literal('$1' + MASK)})"


def count_passwords(body: str) -> str:
    return f"coalesce(regexp_count({body}, {_PASSWORD}), 0)"
