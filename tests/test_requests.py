"""Tests for request body parsing, redaction and ingestion. All passwords are synthetic."""

import base64
import json

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from runledger.conventions import DEFAULT_APP_NAME, MASK
from runledger.jobs.audit import publish_audit
from runledger.jobs.intake import (
    REJECTED_HISTORY,
    REJECTED_REQUESTS,
    REQUESTS,
    ingest_history,
    ingest_requests,
)
from runledger.operators.launch import build_launch_arguments
from runledger.operators.requests import (
    build_job_payloads,
    parse_payloads,
    parse_requests,
    redact_requests,
)
from runledger.plans import audit
from runledger.reports.integrity import count_rejected_input
from runledger.sources.feeds import read_table
from runledger.sources.store import Store
from tests.support import (
    at_minute,
    make_feeds,
    collect_records,
    make_table,
    collect_sorted_tuples,
)


class RawJsonNumber(str):
    """A JSON number that preserves its original text."""

    def __eq__(self, other):
        return isinstance(other, RawJsonNumber) and str(self) == str(other)

    __hash__ = str.__hash__


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(
        text,
        parse_int=RawJsonNumber,
        parse_float=RawJsonNumber,
        parse_constant=reject_constant,
    )


def make_requests(spark, bodies):
    return make_table(
        spark,
        "export_requests",
        [(n, at_minute(0), body) for n, body in enumerate(bodies)],
    )


def collect_parsed_fields(spark, bodies, *columns):
    rows = collect_sorted_tuples(
        parse_requests(make_requests(spark, bodies)).select("run_id", *columns)
    )
    return [row[1:] if len(columns) > 1 else row[1] for row in rows]


def test_work_order_falls_back_to_app_name_then_default(spark):
    cases = {
        '{"appName":"a","jobBizId":" WO-1 "}': " WO-1 ",
        '{"appName":"a","jobBizId":" \\t\\u001c\u3000"}': "a",
        '{"appName":"a","jobBizId":"\u00a0"}': "\u00a0",
        '{"appName":"a","jobBizId":"\u0085"}': "\u0085",
        '{"appName":" ","jobBizId":null}': " ",
        '{"appName":"","JobBizID":"x","inner":{"jobBizId":"y"}}': DEFAULT_APP_NAME,
        '{"jobBizId":"first","job\\u0042izId":"last"}': "last",
        '{"jobBizId":"{not nested"}': "{not nested",
        '{"jobBizId":":1:"}': ":1:",
    }
    assert collect_parsed_fields(spark, cases, "work_order_code") == list(
        cases.values()
    )


def test_numbers_and_booleans_preserve_original_text(spark):
    literals = ["1.50", "1e3", "-0", "1E+400", "9" * 1_200, "true"]
    bodies = [f'{{"jobBizId": {literal} }}' for literal in literals]
    assert collect_parsed_fields(spark, bodies, "work_order_code") == literals


def test_assigns_reject_reason_to_invalid_requests(spark):
    cases = {
        None: "empty_body",
        "": "empty_body",
        "{} {}": "not_one_json_object",
        '{},{"_end":"guess"}]': "not_one_json_object",
        '{1:"x"}': "not_one_json_object",
        '{"source":[1:,6]}': "not_one_json_object",
        '{"source":"\\1}': "not_one_json_object",
        '{"x":01}': "not_one_json_object",
        '{"x":"raw\ttab"}': "not_one_json_object",
        "\ufeff{}": "not_one_json_object",
        '{"appName":{}}': "nested_app_name",
        '{"jobBizId":[1]}': "nested_work_order",
        '{"async":"false"}': "async_not_boolean",
        ' {"async":[],"async":null}\r\n': None,
    }
    assert collect_parsed_fields(spark, cases, "reject_reason") == list(cases.values())


def test_parses_and_redacts_long_body_with_many_escapes(spark):
    secret = '\\"' * 200_000
    complete_body = f'{{"dbPassword":"{secret}"}}'
    truncated_body = f'{{"dbPassword":"{secret}'
    assert collect_parsed_fields(
        spark, [complete_body, truncated_body], "reject_reason"
    ) == [None, "not_one_json_object"]
    assert collect_sorted_tuples(
        redact_requests(make_requests(spark, [complete_body, truncated_body]))
    ) == [
        (0, f'{{"dbPassword":"{MASK}"}}', 1),
        (1, f'{{"dbPassword":"{MASK}', 1),
    ]


TEXTS = st.text('a1:"\\{[,] \n工🚚', max_size=5)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(allow_nan=False) | TEXTS,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(TEXTS, children, max_size=2),
    max_leaves=4,
)
JSON_OBJECTS = st.dictionaries(
    st.sampled_from(["appName", "source", "x"]), JSON_VALUES
).map(json.dumps)


@st.composite
def damaged(draw):
    text = draw(JSON_OBJECTS)
    start = draw(st.integers(0, len(text)))
    replacement = draw(st.text('"\\{}[],:-+.0e1 ', max_size=2))
    return text[:start] + replacement + text[start + draw(st.integers(0, 2)) :]


@settings(
    max_examples=25,
    derandomize=True,
    phases=[Phase.generate],
    deadline=None,
    suppress_health_check=list(HealthCheck),
)
@given(bodies=st.lists(JSON_OBJECTS | damaged(), min_size=60, max_size=60))
def test_parsing_matches_strict_json_parser(spark, bodies):
    def parse_expected_fields(text):
        try:
            body = parse_strict_json(text)
        except ValueError:
            return None, None
        if not isinstance(body, dict) or isinstance(body.get("appName"), dict | list):
            return None, None
        app_name = body.get("appName")
        source = body.get("source")
        app_name = (
            json.dumps(app_name)
            if isinstance(app_name, bool)
            else str(app_name or DEFAULT_APP_NAME)
        )
        fields = (app_name, source if type(source) is str else None)
        return tuple(
            text and text.encode("utf-8", "replace").decode() for text in fields
        )

    for body, actual in zip(
        bodies, collect_parsed_fields(spark, bodies, "app_name", "source")
    ):
        assert actual == parse_expected_fields(body), body


def assert_payloads_round_trip(raw_df, payloads_df):
    text_by_run_id = {
        row["run_id"]: row["request_text"] for row in collect_records(raw_df)
    }
    for row in collect_records(payloads_df):
        assert row["payload"].startswith("ey")
        decoded_payload = parse_strict_json(
            base64.b64decode(row["payload"], validate=True)
        )
        defaults = {"appName": row["app_name"], "async": row["is_async"]}
        assert (
            decoded_payload
            == parse_strict_json(text_by_run_id[row["run_id"]]) | defaults
        )
    columns = ("run_id", "app_name", "work_order_code", "is_async")
    accepted_df = (
        parse_requests(raw_df)
        .filter("reject_reason IS NULL")
        .select(*columns)
        .distinct()
    )
    assert collect_sorted_tuples(payloads_df.select(*columns)) == collect_sorted_tuples(
        accepted_df
    )
    assert collect_sorted_tuples(
        parse_payloads(payloads_df).select(*columns)
    ) == collect_sorted_tuples(accepted_df)


def test_payloads_preserve_passthrough_fields_exactly(spark):
    bodies = [
        "{}",
        '{"appName":1.50,"jobBizId":1e3,"app\\u004eame":"[x]","async":null}',
        '{"":null,"a":{"appName":"inner","b":[1.10,"1:",{"c":-0}],"b":"]"},"z":"[:\\"]"}',
        r'{"half":"\ud83d","whole":"🚚","plain":"\\ud83d\\\ud83d"}',
        json.dumps(
            {"remark": "长" * 5_000 + "🚚\n", "big": 10**60, "flag": False}, indent=2
        ),
    ]
    raw_df = make_requests(spark, bodies)
    assert_payloads_round_trip(raw_df, build_job_payloads(raw_df))


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_payloads_round_trip_for_full_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    raw_df = read_table(spark, data_dir, "export_requests")
    assert_payloads_round_trip(raw_df, audit.job_payloads(spark, data_dir))


DEEPLY_NESTED_JSON = '[{"k]":' * 2_500 + r'["\"[",1.50]' + "}]" * 2_500
LONG_ESCAPED_STRING = r"名\"" * 30_000


def test_audit_includes_deeply_nested_and_very_long_requests(spark, target):
    extra_fields = [
        f'"extra":{DEEPLY_NESTED_JSON}',
        f'"source":{DEEPLY_NESTED_JSON},"again":[{DEEPLY_NESTED_JSON}]',
        f'"{LONG_ESCAPED_STRING}":{{"{LONG_ESCAPED_STRING}":"{LONG_ESCAPED_STRING}"}}',
        f'"deep":{DEEPLY_NESTED_JSON.replace("1.50", f"""{{"{LONG_ESCAPED_STRING}":1}}""")}',
        f'"wide":[{",".join(["{}"] * 2_000)}],"number":{"7" * 5_000}',
    ]
    body_suffixes = [
        f'{fields},"jobBizId":"{n}"}}' for n, fields in enumerate(extra_fields)
    ]
    raw_df = make_requests(spark, ["{" + suffix for suffix in body_suffixes])
    audit_df = publish_audit(make_feeds(spark)._replace(export_requests=raw_df), target)
    assert collect_sorted_tuples(audit_df.select("work_order_code")) == [
        (str(n),) for n in range(len(extra_fields))
    ]
    assert [
        base64.b64decode(row[1]).decode()
        for row in collect_sorted_tuples(build_job_payloads(raw_df))
    ] == [
        f'{{"appName":"{DEFAULT_APP_NAME}","async":false,{suffix}'
        for suffix in body_suffixes
    ]


def test_rejects_invalid_requests_with_deep_nesting_or_long_keys(spark):
    bodies = [
        f'{{"a":{DEEPLY_NESTED_JSON.replace("1.50", "1.")}}}',
        f'{{"a":{DEEPLY_NESTED_JSON[:-1]}}}',
        f'{{"a":["{LONG_ESCAPED_STRING}":1]}}',
        f'{{"{LONG_ESCAPED_STRING}\\x":1}}',
        f'{{"appName":{DEEPLY_NESTED_JSON}}}',
    ]
    reasons = collect_parsed_fields(spark, bodies, "reject_reason")
    assert reasons == ["not_one_json_object"] * 4 + ["nested_app_name"]


def test_history_ingest_parses_deep_nesting_and_quarantines_invalid_records(
    spark, target
):
    bodies = [
        f'{{"attempts":[{{"x":{DEEPLY_NESTED_JSON},"{LONG_ESCAPED_STRING}":0,"attemptId":"1"}}]}}',
        "<html>",
        "{}",
        None,
    ]
    history_df = make_table(
        spark, "app_history", [(str(n), body) for n, body in enumerate(bodies)]
    )
    assert collect_sorted_tuples(ingest_history(history_df, target)) == [
        ("0", 0, "1", None, None, None)
    ]
    assert collect_sorted_tuples(Store(spark, target).read(REJECTED_HISTORY)) == [
        ("1", "not_one_json_object", "<html>"),
        ("2", "no_attempt_list", "{}"),
        ("3", "empty_body", None),
    ]


def test_redaction_is_idempotent(spark, odd_dir):
    redacted_df = redact_requests(read_table(spark, odd_dir, "export_requests"))
    redacted_twice_df = redact_requests(
        redacted_df.withColumnRenamed("redacted_text", "request_text")
    )
    assert collect_sorted_tuples(redacted_twice_df) == collect_sorted_tuples(
        redacted_df
    )


def test_intake_preserves_text_of_accepted_and_rejected_requests(spark, target):
    raw_df = make_requests(spark, ['{"jobBizId":"A"}', "{cut"])
    ingest_requests(raw_df.union(raw_df), target)
    store = Store(spark, target)
    assert collect_sorted_tuples(
        store.read(REQUESTS).select("work_order_code", "request_text")
    ) == [("A", '{"jobBizId":"A"}')]
    assert collect_sorted_tuples(store.read(REJECTED_REQUESTS)) == [
        (1, at_minute(0), "not_one_json_object", "{cut")
    ]


def test_rejection_rate_is_relative_to_daily_run_count(spark):
    raw_df = make_requests(spark, ["{}", "{cut", "[]", None])
    log_files = make_table(
        spark, "log_files", [(7, at_minute(-1), b"\xff"), (8, at_minute(0), b"fine")]
    )
    today = at_minute(0).date()
    yesterday = at_minute(-1).date()
    assert collect_sorted_tuples(
        count_rejected_input(raw_df.union(raw_df), log_files)
    ) == [
        ("export_requests", today, "empty_body", 1, 3, 0.25),
        ("export_requests", today, "not_one_json_object", 2, 1, 0.5),
        ("log_files", yesterday, "undecodable", 1, 7, 1.0),
    ]


def test_builds_launch_arguments_only_for_valid_runs(spark):
    raw_df = make_requests(spark, ['{"appName":"a"}', "{cut", "{}", "{}"])
    base_params = ("job.jar", "Main", "yarn", "client", "1g", "2g", "4")
    extra_conf = {"spark.executor.memory": "8g", "spark.app.tag": "x y"}
    params = [
        (0, *base_params, extra_conf),
        (1, *base_params, None),
        (2, *base_params, {"queue": "etl"}),
    ]
    actual = collect_sorted_tuples(
        build_launch_arguments(raw_df, make_table(spark, "launch_params", params))
    )
    assert [argument for _, _, argument in actual] == [
        *(
            "--master",
            "yarn",
            "--deploy-mode",
            "client",
            "--name",
            "a",
            "--class",
            "Main",
        ),
        *("--conf", "spark.app.tag=x y", "--conf", "spark.driver.memory=1g"),
        *("--conf", "spark.executor.cores=4", "--conf", "spark.executor.memory=8g"),
        "job.jar",
        base64.b64encode(b'{"appName":"a","async":false}').decode(),
    ]
