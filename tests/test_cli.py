import json
import re
from pathlib import Path

import pytest

from runledger.cli import main
from runledger.jobs.job_log import AUDIT
from runledger.plans.catalog import QUERIES
from runledger.sources.feeds import table_path
from tests.support import assert_same_table, run_reference_query


def test_every_query_is_listed_with_description(capsys):
    main(["queries"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()


def test_every_query_is_documented():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)`", text, re.MULTILINE) == list(QUERIES)


def test_unknown_query_is_rejected():
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "in", "out"])


def test_query_writes_result_to_output_directory(spark, odd_dir, target):
    main(["query", "final_states", odd_dir, target, "--file-format", "orc"])
    assert_same_table(
        spark.read.orc(target), run_reference_query(odd_dir, "final_states")
    )


def test_export_batch_reads_requests_from_jsonl(
    spark, odd_dir, tmp_path, target, capsys
):
    request = {
        "run_id": 1,
        "work_order_code": "A",
        "source": table_path(odd_dir, "launch_params"),
        "destination": str(tmp_path / "copy"),
    }
    (tmp_path / "requests.jsonl").write_text(json.dumps(request) + "\n")
    main(["export-batch", str(tmp_path / "requests.jsonl"), target])
    main(["tables", request["destination"]])
    table_dirs = dict(line.split("\t") for line in capsys.readouterr().out.splitlines())
    exported_df = spark.read.parquet(table_dirs["copy"])
    assert exported_df.count() == spark.read.parquet(request["source"]).count()
