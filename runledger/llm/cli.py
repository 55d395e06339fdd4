"""Command-line interface: ``python -m runledger.llm <operator> <documents> <output>``."""

import argparse
import json
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from runledger.llm.documents import nest_document, unnest_document
from runledger.llm.exact_duplicates import drop_exact_duplicates
from runledger.llm.language_model import load_language_model, train_language_model
from runledger.llm.mixing import DEFAULT_TARGETS, Target, Tempered, mix, mix_report
from runledger.llm.near_duplicates import drop_near_duplicates
from runledger.llm.packing import assemble_sequences, pack_documents
from runledger.llm.pii import replace_personal_data
from runledger.llm.quality import apply_quality_rules
from runledger.llm.scoring import score_documents
from runledger.llm.secret_scan import scan_secrets
from runledger.llm.sharding import write_shards
from runledger.llm.token_files import write_token_files
from runledger.llm.topics import with_topics
from runledger.session import build_session

SURROGATE_KEY_ENV_VAR = "RUNLEDGER_SURROGATE_KEY"

# Each operator takes the documents and parsed arguments. DataFrame results are written as Parquet.
OPERATORS: dict[str, Callable[[DataFrame, argparse.Namespace], object]] = {
    "quality": lambda docs, _: apply_quality_rules(docs),
    "exact-dedup": lambda docs, _: drop_exact_duplicates(docs),
    "near-dedup": lambda docs, _: drop_near_duplicates(docs),
    "surrogates": lambda docs, _: replace_personal_data(
        docs, os.environ.get(SURROGATE_KEY_ENV_VAR, "")
    ),
    "secrets": lambda docs, _: scan_secrets(docs),
    "train": lambda docs, args: train_language_model(docs, args.output),
    "score": lambda docs, args: score_documents(
        docs, load_language_model(docs.sparkSession, args.model)
    ),
    "mix": lambda docs, args: mix(
        _ensure_token_count_and_topic(docs), args.targets, args.budget
    ),
    "mix-report": lambda docs, args: mix_report(
        _ensure_token_count_and_topic(docs), args.targets, args.budget
    ),
    "shard": lambda docs, args: write_shards(docs, args.output, args.shards),
    "pack": lambda docs, args: assemble_sequences(
        pack_documents(docs, args.capacity, tokenizer_path=args.tokenizer),
        args.capacity,
    ),
    "token-files": lambda docs, args: write_token_files(
        docs, args.output, args.tokenizer
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="runledger.llm",
        epilog=f"'surrogates' reads its key from {SURROGATE_KEY_ENV_VAR}.",
    )
    parser.add_argument("operator", choices=OPERATORS)
    parser.add_argument(
        "documents", help="a Parquet table with doc_id, text, lang and source"
    )
    parser.add_argument("output", help="a new folder")
    parser.add_argument(
        "--budget", type=float, default=0.5, help="mix: share of tokens to keep"
    )
    parser.add_argument(
        "--capacity", type=int, default=2048, help="pack: tokens per sequence"
    )
    parser.add_argument("--model", help="score: the folder that 'train' wrote")
    parser.add_argument(
        "--shards", type=int, default=40, help="shard: number of shards"
    )
    parser.add_argument(
        "--targets",
        type=_parse_targets,
        default=DEFAULT_TARGETS,
        help='mix: weights or an exponent per column, as in {"lang": {"en": 2}, "source": 0.5}',
    )
    parser.add_argument(
        "--tokenizer", help="pack, token-files: a file of the tokenizers library"
    )
    args = parser.parse_args(argv)
    if args.operator == "score" and not args.model:
        parser.error("score needs --model")

    spark = SparkSession.getActiveSession() or build_session()
    result = OPERATORS[args.operator](spark.read.parquet(args.documents), args)
    if isinstance(result, DataFrame):
        result.write.parquet(args.output)


def _parse_targets(text: str) -> dict[str, Target]:
    return {
        column: target if isinstance(target, dict) else Tempered(float(target))
        for column, target in dict(json.loads(text)).items()
    }


def _ensure_token_count_and_topic(docs: DataFrame) -> DataFrame:
    """Add the ``n_tokens`` and ``topic`` columns if they are missing."""
    missing = [name for name in ("n_tokens", "topic") if name not in docs.columns]
    return unnest_document(
        with_topics(nest_document(docs, "text")), **{name: name for name in missing}
    )
