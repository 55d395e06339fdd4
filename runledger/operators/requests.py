"""Export requests: validation, defaults, work orders and job payloads."""

from pyspark.sql import DataFrame

from runledger.conventions import DEFAULT_APP_NAME
from runledger.functions import jsontext
from runledger.functions.masking import count_passwords, redact_passwords
from runledger.functions.sql import literal

REQUEST_FIELDS = (
    "app_name",
    "work_order_code",
    "is_async",
    "source",
    "sink",
    "requester",
)

# Extracts the database from a source of the form ``database.table``.
SOURCE_DATABASE = "substring_index(source, '.', 1)"

_BODY_FIELDS = ("appName", "jobBizId", "async", "source", "sink", "requester")
_NON_BLANK_PATTERN = literal(r"\P{javaWhitespace}")


def parse_requests(
    raw_df: DataFrame, default_app_name: str = DEFAULT_APP_NAME
) -> DataFrame:
    """Add ``reject_reason`` and the typed request fields to each row. Supports streaming.

    A request is accepted (``reject_reason`` is null) if ``request_text`` is exactly one JSON
    object, ``appName`` and ``jobBizId`` are not nested and ``async`` is a boolean if given.
    An empty app name falls back to the default, and a blank work order falls back to the app name;
    neither is trimmed. The fields of a rejected request are null.
    """
    reject_reason = f"""CASE
        WHEN coalesce(request_text, '') = '' THEN 'empty_body'
        WHEN body IS NULL THEN 'not_one_json_object'
        WHEN {jsontext.is_nested("body.appName")} THEN 'nested_app_name'
        WHEN {jsontext.is_nested("body.jobBizId")} THEN 'nested_work_order'
        WHEN body.async NOT IN ('true', 'false') THEN 'async_not_boolean' END"""
    parsed_df = jsontext.with_json_object(
        raw_df, "request_text", _BODY_FIELDS, "body"
    ).selectExpr(
        "*",
        f"{reject_reason} AS reject_reason",
        f"{jsontext.as_text('body.appName')} AS given_name",
        f"{jsontext.as_text('body.jobBizId')} AS given_code",
    )
    app_name = f"if(given_name <> '', given_name, {literal(default_app_name)})"
    fields = {
        "app_name": app_name,
        "work_order_code": f"if(given_code RLIKE {_NON_BLANK_PATTERN}, given_code, {app_name})",
        "is_async": "body.async <=> 'true'",
        "source": jsontext.as_string("body.source"),
        "sink": jsontext.as_string("body.sink"),
        "requester": jsontext.as_string("body.requester"),
    }
    return parsed_df.selectExpr(
        *raw_df.columns,
        "reject_reason",
        *(
            f"if(reject_reason IS NULL, {expr}, NULL) AS {name}"
            for name, expr in fields.items()
        ),
    )


def get_accepted_with_duplicates(raw_df: DataFrame) -> DataFrame:
    """Return the accepted requests without deduplicating them."""
    return parse_requests(raw_df).filter("reject_reason IS NULL").drop("reject_reason")


def get_accepted_requests(raw_df: DataFrame, *fields: str) -> DataFrame:
    """Return ``run_id`` and the given columns of the accepted requests, deduplicated."""
    return get_accepted_with_duplicates(raw_df).selectExpr("run_id", *fields).distinct()


def build_job_payloads(raw_df: DataFrame) -> DataFrame:
    """Encode each accepted request as the single argument of its export job.

    ``payload`` is unwrapped Base64 of the request with its defaults filled in. It always starts
    with ``ey``, so it is masked in the logs when the launcher echoes it.
    """
    fields = ("app_name", "work_order_code", "is_async")
    body = jsontext.set_members(
        "request_text", {"appName": "app_name", "async": "is_async"}
    )
    return get_accepted_requests(raw_df, "request_text", *fields).selectExpr(
        "run_id", rf"replace(base64(binary({body})), '\r\n', '') AS payload", *fields
    )


def parse_payloads(payloads_df: DataFrame) -> DataFrame:
    """Decode :func:`build_job_payloads` rows ``(run_id, payload)`` into the export job's requests."""
    request_text = "string(try_to_binary(payload, 'base64')) AS request_text"
    return parse_requests(payloads_df.selectExpr("run_id", request_text))


def redact_requests(raw_df: DataFrame) -> DataFrame:
    """Redact and count the database passwords in every request body, including malformed ones."""
    return raw_df.selectExpr(
        "run_id",
        f"{redact_passwords('request_text')} AS redacted_text",
        f"{count_passwords('request_text')} AS redactions",
    ).distinct()
