"""All credentials in these tests are synthetic."""

import hashlib
import random
import re
from operator import itemgetter

from runledger.llm.queries import secret_ownership
from runledger.llm.secret_scan import scan_secrets
from tests.llm.support import (
    documents,
    has_all_edge_case_values,
    make_edge_case_documents,
    load_sample_texts,
)
from tests.support import collect_records

ASSIGNMENT_PATTERN = (
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
SECRET_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 6),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}


def find_high_confidence_spans(text):
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, min_length)) in enumerate(SECRET_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    return [span for _, _, span in spans]


def collect_findings(spark, rows):
    results = collect_records(scan_secrets(documents(spark, rows)))
    get_summary = itemgetter("kind", "n_owners", "n_repositories", "verdict")
    return {row["doc_id"]: list(map(get_summary, row["findings"])) for row in results}


def test_query_matches_reference_regexes(spark, sample_dir, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWD",
        "api_key",
        "ſecret",
        "=",
        ":",
        " ",
        "'",
        '"',
        "\n",
        "🚚",
        "é",
        "x",
    ]
    fragments += ["AKIA", "ABCD1234", "0123456789ab", "fedcba987654", "token=", "ab.-"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts += [
        None,
        "",
        "token=abcdef " * 20_000,
        *load_sample_texts(sample_dir).values(),
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = collect_records(secret_ownership(spark, str(tmp_path)))
    assert len(rows) == len(texts)
    for row in rows:
        expected = find_high_confidence_spans(texts[row["doc_id"]])
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span.startswith(tuple(SECRET_PATTERNS))
        ] == expected
        assert all(
            row[f"n_{kind}"] == sum(s.startswith(kind) for s in expected)
            for kind in SECRET_PATTERNS
        )


def test_query_assignment_spans_start_at_variable_name(spark, tmp_path):
    # These credentials are synthetic.
    expected = {
        "🚚 Token = 'abcdef'": "assign:2:17",
        "secret=" + "0f" * 12: "assign:0:31,hex:7:31",
        "APIKEY=AKIA" + "Z" * 16: "assign:0:27,access:7:27",
        "db://app:token=w8Rk2Zp5q!@host": "assign:9:24,url:9:25",
        "token=short": "",
    }
    documents(spark, enumerate(expected)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(
        collect_records(secret_ownership(spark, str(tmp_path))),
        key=itemgetter("doc_id"),
    )
    assert [row["spans"] for row in rows] == list(expected.values())
    assert rows[3]["base_sha256"] == hashlib.sha256(b"assign:9:24").hexdigest()


def test_findings_include_value_and_match_offsets(spark):
    # These credentials are synthetic.
    text = "token=no 🚚 password: 'q7Zr81xKp2' db://app:w8Rk2Zp5q@host"
    (row,) = collect_records(scan_secrets(documents(spark, [(0, text)])))
    assert [
        (
            text[finding["match_start"] : finding["start"]],
            text[finding["start"] : finding["end"]],
        )
        for finding in row["findings"]
    ] == [("password: '", "q7Zr81xKp2"), ("://app:", "w8Rk2Zp5q")]


def test_ownership_distinguishes_examples_from_live_credentials(spark):
    rows = [(n, "password = q7Zr81xKp2", "en", f"owner {n}") for n in range(3)]
    rows += [(10 + n, "secret: 'h4Tn92bWc6'", "en", "owner 0") for n in range(30)]
    rows += [(100 + n, "token=m3Yd75gLs8", "en", f"owner {n % 2}") for n in range(30)]
    rows += [(200, "api_key=your_key_12 token=letmein", "en", None)] * 2
    findings = collect_findings(spark, rows)
    assert findings[0] == [("assign", 3, 3, "example")]
    assert findings[10] == [("assign", 1, 30, "live")]
    assert findings[100] == [("assign", 2, 30, "example")]
    assert findings[200] == [("assign", 1, 1, "weak")] * 2


def test_low_confidence_candidates_are_reported_only_if_live_and_not_already_matched(
    spark,
):
    shared_secret = "made_up_Zq81Lm5Xv0Rt7Bn3Kc9Wd2Hs6Jf4"
    unique_secret = "made_up_Pa47Gy2Ue8Ti1Or5Nb9Mx3Cz6Vk0"
    rows = [(n, f"see {shared_secret}", "en", f"owner {n}") for n in range(3)]
    rows += [
        (3, f"{unique_secret} at db://app:w8Rk2Zp5q@host/ and token={unique_secret}")
    ]
    findings = collect_findings(spark, rows)
    assert findings[0] == [] and [kind for kind, *_ in findings[3]] == [
        "opaque",
        "url",
        "assign",
    ]


def test_all_edge_case_rows_are_returned_without_findings(spark):
    rows = collect_records(
        scan_secrets(make_edge_case_documents(spark, "owner", "matches", "findings"))
    )
    assert has_all_edge_case_values(rows, "doc_id")
    assert all(row["findings"] == [] for row in rows)
    assert scan_secrets(documents(spark, [])).isEmpty()
