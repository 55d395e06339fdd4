"""Detect personal data (PII) and replace it with surrogates, using only DataFrame operations."""

from pyspark.sql import DataFrame

from runledger.functions.sql import literal, literals, aggregate_by
from runledger.llm.documents import nest_document, text_update_columns, unnest_document
from runledger.llm.names import GIVEN_NAMES, HAN_FAMILY_NAMES, HAN_TITLES, TITLES
from runledger.llm.surrogates import NAME_LISTS, assign_surrogates
from runledger.operators.filters import KeyFilter
from runledger.operators.joins import join_salted
from runledger.sources.scratch import materialize

# The letters and digits of the Latin, Greek and Cyrillic scripts.
_ALPHANUMERIC = r"a-zA-Z0-9\u00c0-\u024f\u0370-\u04ff"

EMAIL = (
    rf"(?<![{_ALPHANUMERIC}._+-])[{_ALPHANUMERIC}._+-]++@"
    rf"(?:[{_ALPHANUMERIC}-]++\.){{1,126}}[{_ALPHANUMERIC}&&\D]{{2,}}"
)

# IBAN length by country code.
IBAN_LENGTHS = {
    "AT": 20,
    "BE": 16,
    "CH": 21,
    "CZ": 24,
    "DE": 22,
    "DK": 18,
    "ES": 24,
    "FI": 18,
    "FR": 27,
    "GB": 22,
    "GR": 27,
    "IE": 22,
    "IT": 27,
    "LU": 20,
    "NL": 18,
    "NO": 15,
    "PL": 28,
    "PT": 25,
    "SE": 24,
}
_ACCOUNT = "|".join(
    rf"{country}\d\d(?: ?[A-Z\d]{{4}}){{{(length - 5) // 4}}} ?[A-Z\d]{{{(length - 5) % 4}}}\d"
    for country, length in IBAN_LENGTHS.items()
)

# Match only global and local unicast addresses, to exclude slice and scope syntax in source code.
_IPV6_GROUP = r"(?::\p{XDigit}{1,4}+)"
_UNICAST = (
    rf"(?=(?:[23]\p{{XDigit}}|[fF][cdCD])\p{{XDigit}}{{2}}{_IPV6_GROUP}|(?i:fe80):)"
)
_IPV6 = rf"{_UNICAST}\p{{XDigit}}{{4}}(?:{_IPV6_GROUP}{{7}}|{_IPV6_GROUP}{{0,5}}:{_IPV6_GROUP}{{1,6}})"

# Patterns for the common formats of each kind of numeric identifier.
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
NUMBER_PATTERNS = {
    "ip_address": rf"(?:{_OCTET}\.){{3}}{_OCTET}",
    "ipv6_address": _IPV6,
    "iban": rf"(?=[A-Z]{{2}}\d)(?:{_ACCOUNT})",
    "card": r"\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{5}",
    "national_id": r"\d{3}-\d{2}-\d{4}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d(?:[ -]?\d){7,14}"
    ),
}
NUMBER = (
    rf"(?=[\d+(A-Zf])(?<![{_ALPHANUMERIC}])(?<!\d\.)(?:{'|'.join(NUMBER_PATTERNS.values())})"
    rf"(?![{_ALPHANUMERIC}]|\.\d)"
)

# Number of trailing digits that identify a phone number. A preceding country code is preserved.
PHONE_DIGITS = 10

_GIVEN, _HAN_GIVEN = (
    "|".join(
        name
        for (script, _), names in GIVEN_NAMES.items()
        for name in names
        if (script == "Han") == is_han
    )
    for is_han in (False, True)
)
_HAN_FAMILY = f"[{''.join(HAN_FAMILY_NAMES)}]"

# Titles or given names followed by a family name.
FULL_NAME = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}})(?<![{_ALPHANUMERIC}])"
    rf"(?:(?:{'|'.join(TITLES)})\.? |(?:{_GIVEN}) ){{1,4}}"
    r"(?:\p{Lu}')?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?"
)

# The family or given part of a Chinese name.
HAN_NAME = (
    rf"(?=[\u4e00-\u9fff])(?:{_HAN_FAMILY}(?={_HAN_GIVEN}|{'|'.join(HAN_TITLES)})"
    rf"|(?<={_HAN_FAMILY})(?:{_HAN_GIVEN}))"
)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add the replacement count as ``n_replaced``.

    Detects email, IPv4 and IPv6 addresses, and phone, card, bank account and national id numbers.
    Person names are detected by a title or a listed given name, after which standalone parts of the
    name also match within that document. Surrogates preserve type, script, gender, case and
    punctuation. Cards keep their network and accounts their country, with valid check digits.

    Each entity maps to one unique surrogate across the corpus, regardless of formatting (see
    :func:`assign_surrogates`). Anyone who has ``key``, or can see the hashes derived from it in
    Spark query plans, can test guesses of the original values. Entities are stored in the shared
    scratch directory while the application runs. Only texts that may contain PII are shuffled.

    Text without entities, including null or empty text, is unchanged. Duplicate rows and rows with
    null ids are rewritten as usual. ``n_chars`` is updated if present, an existing ``n_replaced``
    column is overwritten, and empty input produces no rows.
    """
    if not key:
        raise ValueError("Surrogates need a key")
    keyed_docs = nest_document(
        docs, "struct(doc_id, xxhash64(text) AS text_hash) AS row"
    )
    mentions_expr = (
        "posexplode(regexp_extract_all(doc.text, pattern, 0)) AS (place, mention)"
    )
    mentions = _with_mention_pattern(keyed_docs).selectExpr("row", mentions_expr)
    mentions = mentions.selectExpr("*", f"{_mention_kind_expr()} AS kind").selectExpr(
        "*", f"{_CANONICAL_VALUE} AS value"
    )
    mentions = materialize(mentions, "mentions")

    entities = materialize(mentions.select("kind", "value").distinct(), "entities")
    matched = join_salted(
        mentions, assign_surrogates(entities, key), ["kind", "value"], "row"
    )
    # Collect replacements into a sorted array, since each Spark map lookup would be a linear scan.
    replacements_expr = f"sort_array(collect_set(struct(place, {_written()} AS written))).written AS new"
    replacements = aggregate_by(matched, ["row"], replacements_expr)

    keyed_docs = KeyFilter(mentions, "row").flag(keyed_docs, "row", "is_suspect")
    candidates = keyed_docs.filter("is_suspect").join(
        replacements.hint("merge"), "row", "left"
    )
    segments_expr = "zip_with(split(doc.text, pattern), new, (gap, next) -> concat_ws('', gap, next))"
    rewritten = _with_mention_pattern(candidates).selectExpr(
        "doc",
        f"if(new IS NULL, doc.text, array_join({segments_expr}, '')) AS text",
        "coalesce(array_size(new), 0) AS count",
    )
    unchanged = keyed_docs.filter("NOT is_suspect").selectExpr("doc", "doc.text", "0")
    return unnest_document(
        rewritten.union(unchanged),
        **text_update_columns(docs, "text"),
        n_replaced="bigint(count)",
    )


def _with_mention_pattern(df: DataFrame) -> DataFrame:
    """Add a ``pattern`` regex column that matches PII, including the names found in each text."""
    full_names_expr = (
        f"array_join(regexp_extract_all(doc.text, {literal(FULL_NAME)}, 0), ' ')"
    )
    name_parts_expr = (
        f"array_except(split({full_names_expr}, '[. ]+'), array({literals(TITLES)}))"
    )
    name_pattern = (
        f"concat({literal(rf'|(?=\p{{Lu}})(?<![{_ALPHANUMERIC}])(?:')}, names,"
        f" {literal(f')(?![{_ALPHANUMERIC}])')})"
    )
    base_pattern = literal(f"{EMAIL}|{NUMBER}|{HAN_NAME}")
    with_names = df.selectExpr(
        "*", f"array_join(sort_array({name_parts_expr}, false), '|') AS names"
    )
    return with_names.selectExpr(
        "*", f"{base_pattern} || if(names = '', '', {name_pattern}) AS pattern"
    )


def _mention_kind_expr() -> str:
    number_cases = " ".join(
        f"WHEN mention RLIKE {literal(f'^(?:{pattern})$')} THEN '{kind}'"
        for kind, pattern in NUMBER_PATTERNS.items()
    )
    listed_names = literals(name for names in NAME_LISTS for name in names)
    return (
        f"CASE WHEN contains(mention, '@') THEN 'email' {number_cases}"
        f" WHEN lower(mention) IN ({listed_names}) THEN 'listed_name' ELSE 'family_name' END"
    )


def _expand_ipv6_expr() -> str:
    """Build a SQL expression that expands ``::`` in an IPv6 address and strips leading zeros."""
    zero_groups_expr = "':' || repeat('0:', 8 - regexp_count(mention, '[^:]+'))"
    return f"regexp_replace(replace(lower(mention), '::', {zero_groups_expr}), ':0+(?=[^:])', ':')"


_CANONICAL_VALUE = f"""CASE
    WHEN kind = 'ipv6_address' THEN {_expand_ipv6_expr()}
    WHEN kind = 'ip_address' THEN regexp_replace(mention, '(?<![0-9])0+(?=[0-9])', '')
    WHEN kind = 'iban' THEN replace(lower(mention), ' ')
    WHEN kind = 'phone' THEN right(regexp_replace(mention, '[^0-9]', ''), {PHONE_DIGITS})
    WHEN kind IN ('card', 'national_id') THEN regexp_replace(mention, '[^0-9]', '')
    ELSE lower(mention) END"""


def _written() -> str:
    """Build a SQL expression that formats the surrogate like the original mention."""
    # Split numbers from the right: each token is a digit or capital plus any preceding punctuation.
    tokens_expr = "regexp_extract_all(reverse(mention), '[0-9A-Z][^0-9A-Z]*', 0)"
    digits_expr = (
        f"zip_with({tokens_expr}, split(reverse(upper(surrogate)), ''),"
        " (piece, digit) -> coalesce(digit || substring(piece, 2), piece))"
    )
    # An IPv6 surrogate has zeros in the same positions as the original, so it abbreviates the same.
    group_pattern = "'[1-9a-fA-F][0-9a-fA-F]*'"
    cased_expr = "if(mention = lower(mention), surrogate, upper(surrogate))"
    groups_expr = (
        f"zip_with(split(mention, {group_pattern}), regexp_extract_all({cased_expr}, {group_pattern}, 0),"
        " (gap, new) -> concat_ws('', gap, new))"
    )
    letters_expr = (
        "zip_with(split(surrogate, ''), split(mention, ''),"
        " (new, old) -> if(old <> lower(old), upper(new), new))"
    )
    return f"""CASE
        WHEN startswith(surrogate, '<') THEN surrogate
        WHEN kind IN ('phone', 'card', 'iban', 'national_id') THEN reverse(array_join({digits_expr}, ''))
        WHEN kind = 'ipv6_address' THEN array_join({groups_expr}, '')
        WHEN kind = 'email' THEN array_join({letters_expr}, '')
        ELSE initcap(surrogate) END"""
