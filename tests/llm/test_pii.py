"""All names, addresses and numbers in these tests are synthetic."""

import re
from ipaddress import ip_address

import pytest

from runledger.llm.names import GIVEN_NAMES, HAN_FAMILY_NAMES
from runledger.llm.pii import replace_personal_data
from runledger.llm.queries import pii_surrogates
from runledger.llm.surrogates import assign_surrogates
from runledger.operators.filters import FILTER_WORDS
from runledger.session import scoped_conf
from tests.llm.support import (
    documents,
    has_all_edge_case_values,
    keeps_clashing_columns,
    make_edge_case_documents,
    load_sample_texts,
)
from tests.support import make_df, collect_records, collect_sorted_tuples

TEXTS = {
    "identifiers": "🚚 Jo.Bloggs7@Mail.example.org, +1 (202) 555-0143; 10.0.12.7. 078-05-1120",
    "again": "202.555.0143 or jo.bloggs7@mail.example.org",
    "cards": "4111 1111 1111 1112 and 4111111111111112 and 3782-822463-10005",
    "accounts": "DE00 1234 5678 9012 3456 78, DE00123456789012345678, GB00 TEST 1234 5612 3456 78",
    "ipv6": "2001:db8::8a2e:70 2001:0DB8:0000:0:0:0:8A2E:0070 2001:db8:8a2e::70 fe80::1ff:fe23",
    "padded": "10.0.12.7 010.000.012.007",
    "code": "x[2000::2], face::add, ::1, 12:30:45, NO12 THIS THAT ONE, DE12ABCDEF0123456789ABCDEF01",
    "people": "Anna Keller met Dr. Paul O'Neil. Later Anna told Ms. Keller's son; Paulo left.",
    "elsewhere": "Frau Keller",
    "cyrillic": "Ольга Смирнова и Иван Петров",
    "greek": "Ελένη Παππά και Νικόλαος Παππάς",
    "han": "请联系王秀英和李先生，在王府井。",
    "clean": "Anna: v1.2.3.4.5 on 2025-03-18 at 999.1.1.1, 1741000000000 @ a4111111111111111",
    "long": "a@b.org " * 20_000,
}


def rewrite_pii(spark, key):
    result_df = replace_personal_data(documents(spark, enumerate(TEXTS.values())), key)
    return dict(zip(TEXTS, (row[1] for row in collect_sorted_tuples(result_df))))


def shape(text):
    return re.sub("[0-9]", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))


@pytest.fixture(scope="module")
def rewritten(spark):
    return rewrite_pii(spark, "made-up key")


def test_replaces_identifiers_and_preserves_format(rewritten):
    assert shape(rewritten["identifiers"]) == shape(TEXTS["identifiers"])
    assert not re.search(
        r"Bloggs|example|555|10\.0\.12\.7|078-05", rewritten["identifiers"]
    )


def test_surrogates_are_consistent_across_formats_and_documents(rewritten):
    phone, _, email = rewritten["again"].split()
    assert email in rewritten["identifiers"].lower()
    assert "+1 ({}) {}-{}".format(*phone.split(".")) in rewritten["identifiers"]
    assert (
        len(set(rewritten["long"].split())) == 1 and "a@b.org" not in rewritten["long"]
    )


def test_card_surrogates_preserve_network_and_pass_luhn_check(rewritten):
    spaced, plain, other = (
        re.sub(r"\D", "", card) for card in rewritten["cards"].split(" and ")
    )
    assert spaced == plain != "4111111111111112" and (plain[0], other[0]) == ("4", "3")
    for card in (plain, other):
        terms = (int(digit) * (1 + n % 2) for n, digit in enumerate(reversed(card)))
        assert sum(term // 10 + term % 10 for term in terms) % 10 == 0


def test_iban_surrogates_preserve_country_and_have_valid_check_digits(rewritten):
    assert shape(rewritten["accounts"]) == shape(TEXTS["accounts"])
    spaced, plain, other = rewritten["accounts"].replace(" ", "").split(",")
    assert spaced == plain and (plain[:2], other[:2]) == ("DE", "GB")
    for iban in (plain, other):
        assert not re.search("123456|TEST", iban)
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )


def test_ip_surrogates_are_consistent_across_notations(rewritten):
    short, full, other, local = surrogates = list(
        map(ip_address, rewritten["ipv6"].split())
    )
    assert short == full != other and local.is_link_local
    assert not set(surrogates) & set(map(ip_address, TEXTS["ipv6"].split()))
    assert re.sub(r"\w", "x", rewritten["ipv6"]) == re.sub(r"\w", "x", TEXTS["ipv6"])
    plain, padded = rewritten["padded"].split()
    assert plain == padded != "10.0.12.7"


def test_name_surrogates_preserve_gender_script_and_coreference(rewritten):
    pattern = (
        r"(\w+) (\w+) met Dr\. (\w+) (\w+)\. Later \1 told Ms\. \2's son; Paulo left\."
    )
    female_name, surname, male_name, other_surname = re.fullmatch(
        pattern, rewritten["people"]
    ).groups()
    assert (
        female_name in GIVEN_NAMES["Latin", "female"]
        and male_name in GIVEN_NAMES["Latin", "male"]
    )
    assert (
        len({female_name, surname, male_name, other_surname, "Anna", "Keller", "Paul"})
        == 7
    )
    assert rewritten["elsewhere"] == f"Frau {surname}"
    for script, suffixes in {"Cyrillic": ("ова", "ов"), "Greek": ("η", "ης")}.items():
        female_name, female_surname, _, male_name, male_surname = rewritten[
            script.lower()
        ].split()
        assert (
            female_name in GIVEN_NAMES[script, "female"]
            and male_name in GIVEN_NAMES[script, "male"]
        )
        assert female_surname.endswith(suffixes[0]) and male_surname.endswith(
            suffixes[1]
        )
        assert not {female_name, female_surname, male_name, male_surname} & set(
            TEXTS[script.lower()].split()
        )
    wang, given_name, li = re.fullmatch(
        "请联系(.)(..)和(.)先生，在王府井。", rewritten["han"]
    ).groups()
    assert given_name in GIVEN_NAMES["Han", "female"] and {wang, li} <= set(
        HAN_FAMILY_NAMES
    )
    assert wang != "王" and given_name != "秀英" and li != "李"


def test_text_resembling_pii_is_unchanged(rewritten):
    assert rewritten["clean"] == TEXTS["clean"] and rewritten["code"] == TEXTS["code"]


@pytest.mark.usefixtures("split_everything")
def test_surrogates_are_deterministic_per_key(spark, rewritten):
    assert rewrite_pii(spark, "made-up key") == rewritten
    assert (
        rewrite_pii(spark, "another made-up key")["identifiers"]
        != rewritten["identifiers"]
    )


def test_surrogates_are_unique_in_small_value_space(spark):
    values = [f"{number:03d}" for number in range(400)]
    entities = make_df(
        spark, "kind STRING, value STRING", [("phone", value) for value in values]
    )
    surrogates = dict(
        row[1:]
        for row in collect_sorted_tuples(
            assign_surrogates(entities, "k", max_attempts=3)
        )
    )
    assert list(surrogates) == values and len({*surrogates.values(), *values}) == 800
    assert 200 < sum(len(surrogate) == 3 for surrogate in surrogates.values()) < 400


def test_saturated_filter_preserves_long_email_list_order_and_non_pii_text(spark):
    addresses = [f"member{number}@lists.example.org" for number in range(20_000)]
    rows = [(0, " ".join(addresses)), (0, "\n".join(reversed(addresses)))]
    rows += [(1, "plain"), (2, None), (3, ""), *enumerate(addresses[:500], 4)]
    with scoped_conf(spark, {FILTER_WORDS: "1"}):
        texts = [
            row[1]
            for row in collect_sorted_tuples(
                replace_personal_data(documents(spark, rows), "k")
            )
        ]
    forwards, backwards = (
        text.split() for text in sorted(texts[:2], key=lambda x: "\n" in x)
    )
    assert forwards == backwards[::-1] and len({*forwards, *addresses}) == 2 * len(
        addresses
    )
    assert texts[2:] == ["plain", None, "", *forwards[:500]]


def test_edge_case_rows_are_unchanged(spark):
    docs = make_edge_case_documents(spark, "n_replaced", "mentions", "new", "names")
    rows = collect_records(replace_personal_data(docs, "k"))
    assert has_all_edge_case_values(rows, "text")
    assert all(keeps_clashing_columns(row) and row["n_replaced"] == 0 for row in rows)
    assert replace_personal_data(documents(spark, []), "k").isEmpty()


def test_duplicate_rows_and_null_ids_are_rewritten_consistently(spark):
    docs = documents(
        spark, [(None, "at 10.0.0.1"), (1, "at 10.0.0.1"), (1, "at 10.0.0.1")]
    )
    rows = collect_sorted_tuples(
        replace_personal_data(docs, "k").select("text", "n_chars", "n_replaced")
    )
    assert rows == [(rows[0][0], 11, 1)] * 3 and rows[0][0] != "at 10.0.0.1"


def test_query_replaces_only_pii_in_sample_data(spark, sample_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+(?:\.\d+){3}\b"
    )
    texts = load_sample_texts(sample_dir)
    rows = collect_sorted_tuples(pii_surrogates(spark, sample_dir))
    assert len(rows) == len(texts) and any(count for _, _, count in rows)
    for doc_id, text, count in rows:
        original_pii = pii_pattern.findall(texts[doc_id])
        assert count == len(original_pii) and not any(
            value in text for value in original_pii
        )
        assert pii_pattern.sub("", text) == pii_pattern.sub("", texts[doc_id])
