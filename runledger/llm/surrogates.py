"""Keyed surrogates for pseudonymizing PII, checked for collisions across the corpus.

An *entity* is a ``kind`` and a ``value`` in canonical form: lowercase, or digits only.
"""

import hashlib
import hmac
from string import ascii_lowercase

from pyspark.sql import DataFrame

from runledger.functions.sql import literal, literals, union_by_name, aggregate_by
from runledger.llm.names import FAMILY_ENDINGS, GIVEN_NAMES, HAN_FAMILY_NAMES, LETTERS
from runledger.operators.filters import prefilter_by_keys
from runledger.sources.scratch import materialize

NAME_LISTS = [
    [name.lower() for name in names]
    for names in (*GIVEN_NAMES.values(), HAN_FAMILY_NAMES)
]

# IPv4 surrogates preserve the digit count of each octet for this many attempts.
SAME_WIDTH_ATTEMPTS = 4


def assign_surrogates(
    entities_df: DataFrame, secret_key: str, max_attempts: int = 12
) -> DataFrame:
    """Return ``(kind, value, surrogate)`` for distinct entities, each with a unique surrogate.

    Listed names are permuted within their gender and script. Other surrogates are generated from a
    keyed hash of the entity, retrying on collision with a real entity or an assigned surrogate.
    Entities still unassigned after ``max_attempts`` fall back to ``<kind-hash>``.
    """
    inner_key, outer_key = (
        _hmac_digest(secret_key, label) for label in ("inner", "outer")
    )

    def seed_expr(attempt: int) -> str:
        message = f"concat_ws(':', '{inner_key}', kind, value, '{attempt}')"
        return f"sha2('{outer_key}' || sha2({message}, 256), 256)"

    listed_names_df = entities_df.filter("kind = 'listed_name'")
    assigned_dfs = [
        listed_names_df.selectExpr(
            "kind", "value", f"{_name_substitution_map(secret_key)}[value] AS surrogate"
        )
    ]
    pending_df = entities_df.filter("kind <> 'listed_name'")
    for attempt in range(max_attempts):
        candidates_df = pending_df.selectExpr(
            "kind", "value", f"{seed_expr(attempt)} AS seed"
        ).selectExpr(
            "kind", "value AS claimant", f"{_candidate_surrogate(attempt)} AS surrogate"
        )
        reserved_df = union_by_name(
            entities_df.selectExpr("kind", "value AS surrogate"), *assigned_dfs
        )
        if attempt:
            reserved_df = prefilter_by_keys(
                reserved_df, candidates_df, ["kind", "surrogate"]
            )
        grouped_df = aggregate_by(
            union_by_name(candidates_df, reserved_df.select("kind", "surrogate")),
            ["kind", "surrogate"],
            "sort_array(collect_list(claimant)) AS claimants",
            "count(claimant) = count(*) AS is_free",
        )
        is_listed = (
            f"surrogate IN ({literals(name for names in NAME_LISTS for name in names)})"
        )
        results_df = grouped_df.selectExpr(
            "*", "posexplode(claimants) AS (place, value)"
        ).selectExpr(
            "kind",
            "value",
            "surrogate",
            f"is_free AND place = 0 AND NOT {is_listed} AS has_won",
        )
        results_df = materialize(results_df, "surrogates")
        assigned_dfs.append(results_df.filter("has_won").drop("has_won"))
        pending_df = results_df.filter("NOT has_won")
        if pending_df.isEmpty():
            return union_by_name(*assigned_dfs)
    fallback_expr = (
        f"concat('<', kind, '-', left({seed_expr(max_attempts)}, 32), '>') AS surrogate"
    )
    return union_by_name(
        *assigned_dfs, pending_df.selectExpr("kind", "value", fallback_expr)
    )


def _hmac_digest(secret_key: str, message: str) -> str:
    return hmac.new(secret_key.encode(), message.encode(), hashlib.sha256).hexdigest()


def _name_substitution_map(secret_key: str) -> str:
    """Return a SQL map from each name to the next in its list by HMAC order, never to itself."""
    pairs = []
    for names in NAME_LISTS:
        sorted_names = sorted(names, key=lambda name: _hmac_digest(secret_key, name))
        pairs += zip(sorted_names, sorted_names[1:] + sorted_names[:1])
    return f"map({', '.join(map(literals, pairs))})"


def _candidate_surrogate(attempt: int) -> str:
    """Return SQL for a canonical surrogate of the entity's kind, generated from its ``seed``."""
    card_payload = f"left(value, 1) || {_random_digits('length(value) - 2')}"
    return f"""CASE kind
        WHEN 'email' THEN {_surrogate_email()}
        WHEN 'ip_address' THEN {_surrogate_ipv4_address(attempt < SAME_WIDTH_ATTEMPTS)}
        WHEN 'ipv6_address' THEN {_surrogate_ipv6_address()}
        WHEN 'iban' THEN {_surrogate_iban()}
        WHEN 'card' THEN {card_payload} || {_luhn_check_digit(card_payload)}
        WHEN 'family_name' THEN {_surrogate_family_name(attempt)}
        ELSE {_random_digits("length(value)")} END"""


def _random_int(index: str, upper_bound: int) -> str:
    return f"int(pmod(xxhash64(seed, {index}), {upper_bound}))"


def _random_letter(index: str, letters: str) -> str:
    return f"substring({literal(letters)}, 1 + {_random_int(index, len(letters))}, 1)"


def _random_digits(count: str) -> str:
    return f"array_join(transform(sequence(1, {count}), n -> string({_random_int('n', 10)})), '')"


def _luhn_check_digit(digits: str) -> str:
    """Return SQL for the Luhn check digit of a card number."""
    term = "if(n % 2 = 0, int(digit) * 2 - if(digit > '4', 9, 0), int(digit))"
    terms = f"transform(split(reverse({digits}), ''), (digit, n) -> {term})"
    return f"string(pmod(-aggregate({terms}, 0, (sum, term) -> sum + term), 10))"


def _surrogate_letter(source_char: str) -> str:
    """Return SQL for letter ``n`` of a pronounceable word in the script of ``source_char``."""
    exprs_by_script = {
        script: f"if(n % 2 = 0, {_random_letter('n', consonants)}, {_random_letter('n', vowels)})"
        for script, (consonants, vowels) in LETTERS.items()
    }
    cases = " ".join(
        f"WHEN {source_char} RLIKE {literal(rf'\p{{Is{script}}}')} THEN {letter_expr}"
        for script, letter_expr in exprs_by_script.items()
    )
    return f"CASE {cases} ELSE {exprs_by_script['Latin']} END"


def _surrogate_email() -> str:
    """Return SQL that replaces letters and digits, keeping punctuation and the top-level domain."""
    char_expr = (
        f"CASE WHEN old RLIKE '[0-9]' THEN string({_random_int('n', 10)})"
        f" WHEN old RLIKE {literal(r'\p{L}')} THEN {_surrogate_letter('old')} ELSE old END"
    )
    tld = "substring_index(value, '.', -1)"
    prefix_chars = f"split(left(value, length(value) - length({tld})), '')"
    return (
        f"array_join(transform({prefix_chars}, (old, n) -> {char_expr}), '') || {tld}"
    )


def _surrogate_ipv4_address(preserve_widths: bool) -> str:
    same_width_octet = (
        f"CASE length(part) WHEN 1 THEN 1 + {_random_int('n', 9)} WHEN 2 THEN 10 + {_random_int('n', 90)}"
        f" ELSE 100 + {_random_int('n', 155)} END"
    )
    octet = same_width_octet if preserve_widths else _random_int("n", 256)
    return (
        f"array_join(transform(split(value, '[.]'), (part, n) -> string({octet})), '.')"
    )


def _surrogate_ipv6_address() -> str:
    """Return SQL that replaces hextets, keeping widths, zeros and the first (scope) hextet."""
    min_value = "shiftleft(1, 4 * length(part) - 4)"
    random_hextet = (
        f"lower(hex({min_value} + {_random_int('n', 15 << 12)} % (15 * {min_value})))"
    )
    hextet = f"if(n = 0 OR part = '0', part, {random_hextet})"
    return f"array_join(transform(split(value, ':'), (part, n) -> {hextet}), ':')"


def _surrogate_iban() -> str:
    """Return SQL for a random IBAN with the same country code and valid mod-97 check digits."""
    char_expr = f"if(old > '9', {_random_letter('n', ascii_lowercase)}, string({_random_int('n', 10)}))"
    account = f"array_join(transform(split(substring(value, 5), ''), (old, n) -> {char_expr}), '')"
    merge_lambda = "(rest, sign) -> (rest * if(sign > '9', 100, 10) + int(conv(sign, 36, 10))) % 97"
    remainder = (
        f"aggregate(split({account} || left(value, 2) || '00', ''), 0, {merge_lambda})"
    )
    return f"left(value, 2) || lpad(string(98 - {remainder}), 2, '0') || {account}"


def _surrogate_family_name(attempt: int) -> str:
    """Return SQL for a name in the same script with a gendered suffix. Each retry adds a syllable."""
    stem = f"transform(sequence(0, {2 * attempt + 5}), n -> {_surrogate_letter('left(value, 1)')})"
    suffix_cases = " ".join(
        f"WHEN value RLIKE {literal(pattern)} THEN {literal(suffix)}"
        for pattern, suffix in FAMILY_ENDINGS
    )
    return f"array_join({stem}, '') || CASE {suffix_cases} END"
