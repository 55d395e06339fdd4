"""Tests for log decoding, line splitting and masking. Tokens and corrupted bytes are synthetic."""

import pytest
from pyspark.errors import PySparkException

from runledger.cli import main
from runledger.conventions import INDENTED_MASK, MASK
from runledger.functions.logtext import (
    has_sql_failure,
    is_exception,
    extract_line_template,
)
from runledger.functions.masking import mask_line, needs_mask
from runledger.jobs.archive import ARCHIVE, archive_lines
from runledger.jobs.log_ingest import LINES, ingest_log_folder
from runledger.operators.logs import decode_files, get_run_lines
from runledger.reports.logs import extract_failure_context, assemble_log_records
from runledger.sources.store import Store
from tests.support import at_minute, make_df, make_table, collect_sorted_tuples

MINUTES_PER_DAY = 1_440


def make_log_files(spark, contents):
    return make_table(
        spark,
        "log_files",
        [(n, at_minute(0), content) for n, content in enumerate(contents)],
    )


def test_detects_charset_per_file_and_splits_only_on_line_endings(spark):
    cases = {
        b"a\r\nb\rc\n\n": ("UTF-8", ["a", "b", "c", ""]),
        b"\n": ("UTF-8", [""]),
        b"": ("UTF-8", []),
        None: ("UTF-8", []),
        "a\u2028b\x85\x0c\ufffd".encode(): ("UTF-8", ["a\u2028b\x85\x0c\ufffd"]),
        b"\xef\xbb\xbfeyJ\n": ("UTF-8", ["\ufeffeyJ"]),
        b"\xd2\xb5": ("UTF-8", ["ҵ"]),
        b"\xd2\xb5\n\xd7\xf7": ("GBK", ["业", "作"]),
        b"\xd7\xf7\xd7": ("undecodable", []),
        b"\xff\xff": ("undecodable", []),
    }
    log_files = make_log_files(spark, cases)
    lines = collect_sorted_tuples(
        get_run_lines(log_files, make_table(spark, "log_lines"))
    )
    actual = [
        (charset, [line for line_run_id, _, line in lines if line_run_id == run_id])
        for run_id, charset in collect_sorted_tuples(
            decode_files(log_files).select("run_id", "charset")
        )
    ]
    assert actual == list(cases.values())


def test_decoding_leaves_legacy_charset_settings_disabled(spark):
    decode_files(make_log_files(spark, [b"\xff"])).collect()
    assert spark.conf.get("spark.sql.legacy.codingErrorAction") == "false"
    assert spark.conf.get("spark.sql.legacy.javaCharsets") == "false"


def test_masks_secret_lines_and_detects_sql_failures(spark):
    cases = [
        ("args [eyJhIjoxfQ==]", INDENTED_MASK, False),
        ("eyJhIjoxfQ==", MASK, False),
        ("ey [ey", INDENTED_MASK, False),
        ("eyes open", MASK, False),
        (" eyJ", None, False),
        ("token=eyJ", None, False),
        ("EYJ", None, False),
        ("Caused by: java.sql.SQLException: x", None, True),
        ("java.sql.SQLException: [eyJ", INDENTED_MASK, True),
        ("java.sql.SQLSyntaxErrorException: x", None, False),
    ]
    result_df = make_df(spark, "line STRING", [case[:1] for case in cases]).selectExpr(
        "line",
        f"{mask_line('line')} AS once",
        f"{mask_line(mask_line('line'))} AS twice",
        f"{needs_mask('line')} AS hit",
        f"{has_sql_failure('line')} AS fails",
    )
    assert collect_sorted_tuples(result_df) == sorted(
        (line, masked or line, masked or line, bool(masked), is_failure)
        for line, masked, is_failure in cases
    )


def test_regex_patterns_handle_very_long_lines(spark):
    long_prefix = "a." * 300_000
    lines_df = make_df(
        spark, "line STRING", [(long_prefix + "Error",), (long_prefix + "1",)]
    )
    result_df = lines_df.selectExpr(
        f"{is_exception('line')} AS a", f"len({extract_line_template('line')}) AS b"
    )
    assert collect_sorted_tuples(result_df) == [(False, 3), (True, 600_005)]


@pytest.mark.usefixtures("split_everything")
def test_assembles_multiline_records_across_blocks(spark):
    stack_trace = [f"\tat frame{n}" for n in range(20)]
    lines = ["preamble"] * 6 + ["25/03/18 00:00:60 ERROR Job: broke", *stack_trace]
    shipped_df = make_table(
        spark,
        "log_lines",
        [(1, 2 * n, line, at_minute(0)) for n, line in enumerate(lines)],
    )
    assert collect_sorted_tuples(
        assemble_log_records(make_log_files(spark, []), shipped_df)
    ) == [
        (1, 0, None, None, None, "\n".join(["preamble"] * 6), 6),
        (1, 12, None, "ERROR", "Job", "\n".join(["broke", *stack_trace]), 21),
    ]


def test_failure_context_handles_max_bigint_line_number(spark):
    max_line_no = 2**63 - 1
    marker = "java.sql.SQLException: x"
    rows = [
        (1, max_line_no, marker, at_minute(0)),
        (1, max_line_no - 3, "near", at_minute(0)),
        (1, max_line_no - 4, "far", at_minute(0)),
    ]
    context_df = extract_failure_context(
        make_log_files(spark, []), make_table(spark, "log_lines", rows)
    )
    assert collect_sorted_tuples(context_df) == [
        (1, max_line_no - 3, 3, "near"),
        (1, max_line_no, 0, marker),
    ]


def write_log(folder, run_id, content, filename="stderr log.txt"):
    (folder / f"run_id={run_id}").mkdir(parents=True, exist_ok=True)
    (folder / f"run_id={run_id}" / filename).write_bytes(content)


def test_folder_ingest_accepts_multiple_parent_directories(spark, tmp_path, target):
    day_dirs = [tmp_path / f"day {day}" for day in range(4)]
    for run_id in range(6):
        write_log(day_dirs[run_id % 3], run_id, b"a\n")
    day_dirs[3].mkdir()
    parent_dirs = [*map(str, day_dirs), f"{day_dirs[0]}/"]
    actual = collect_sorted_tuples(ingest_log_folder(spark, parent_dirs, target))
    assert actual == [(run_id, "UTF-8", 1, 0, False) for run_id in range(6)]

    for day_dir in day_dirs[:2]:
        write_log(day_dir, 6, b"a")
    with pytest.raises(PySparkException, match="more than one log file"):
        ingest_log_folder(spark, parent_dirs, target)


def test_follow_logs_ingests_each_file_once(spark, tmp_path, target):
    for run_id, content in enumerate([b"eyJ\n", "作业".encode("gbk")]):
        write_log(tmp_path / "raw", run_id, content)
        main(["follow-logs", str(tmp_path / "raw"), target, "--until-drained"])
    lines_df = Store(spark, target).read(LINES)
    assert collect_sorted_tuples(lines_df) == [
        (0, 0, "UTF-8", MASK),
        (1, 0, "GBK", "作业"),
    ]


def test_folder_ingest_rejects_run_with_multiple_files(spark, tmp_path, target):
    write_log(tmp_path / "raw", 1, b"a", "one.log")
    write_log(tmp_path / "raw", 1, b"b", "two.log")
    with pytest.raises(PySparkException, match="more than one log file"):
        ingest_log_folder(spark, str(tmp_path / "raw"), target)
    assert not Store(spark, target).snapshot().has(LINES)


def test_archive_expires_old_partitions_without_rewriting_retained_ones(spark, target):
    def make_lines(*days):
        return make_table(
            spark,
            "log_lines",
            [(1, day, "eyJ", at_minute(day * MINUTES_PER_DAY)) for day in days],
        )

    store = Store(spark, target)
    archive_lines(make_lines(0, 1, 2), target, keep_days=3)
    initial_paths = set(store.snapshot().paths(ARCHIVE))
    for _ in range(2):
        archive_df = archive_lines(make_lines(0, 2, 3, 3), target, keep_days=3)
        assert collect_sorted_tuples(archive_df.select("line_no", "line")) == [
            (1, MASK),
            (2, MASK),
            (3, MASK),
        ]
    (expired_path,) = initial_paths - set(store.snapshot().paths(ARCHIVE))
    assert (
        expired_path.endswith("day=2025-03-18") and expired_path in store.reclaimable()
    )
    assert collect_sorted_tuples(
        archive_lines(make_lines(50), target, keep_days=3).select("line_no")
    ) == [(50,)]
