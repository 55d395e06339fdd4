"""Ready-made queries over ``<data_dir>/documents.parquet``, each of ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession

from runledger.functions.sql import literals
from runledger.llm.documents import TEXT, read_documents
from runledger.llm.exact_duplicates import exact_duplicate_groups
from runledger.llm.language_model import train_language_model
from runledger.llm.mixing import mix
from runledger.llm.near_duplicates import near_duplicate_classes
from runledger.llm.packing import pack_documents
from runledger.llm.pii import replace_personal_data
from runledger.llm.quality import MEASURES, apply_quality_rules
from runledger.llm.scoring import score_documents
from runledger.llm.secret_scan import RULES, scan_secrets
from runledger.llm.sharding import assign_shards, shard_id_expr
from runledger.llm.token_files import read_token_files, write_token_files
from runledger.llm.topics import with_topics
from runledger.sources.scratch import materialize, scratch_path

SHARDS = 40

HELD_OUT = "crc32(string(doc_id)) % 7 <=> 2"

# Spark redacts configs with "secret" in their name. The default key is public and for testing only.
SURROGATE_KEY_CONF = "spark.runledger.surrogateSecret"
TRIAL_KEY = "runledger-trial"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample documents towards a more balanced mix of sources, languages and topics."""
    doc_topics = with_topics(read_documents(spark, data_dir)).drop("text")
    return mix(materialize(doc_topics, "topics"))


def jump_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 40 shards, and its shard after adding one more."""
    doc_stats = read_documents(spark, data_dir).selectExpr(
        "doc_id", f"octet_length({TEXT}) + 16L AS size", f"crc32({TEXT}) AS text_crc32"
    )
    return assign_shards(doc_stats, SHARDS).selectExpr(
        *doc_stats.columns,
        "'key' AS law",
        "shard",
        "slot",
        f"{shard_id_expr('doc_id', SHARDS + 1)} AS grown_shard",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in packed sequences of up to 2048 tokens."""
    return pack_documents(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def line_frequency_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after boilerplate removal."""
    with_metrics = apply_quality_rules(read_documents(spark, data_dir))
    return with_metrics.select(
        "doc_id", *MEASURES[:5], "base_failed", "kept", *MEASURES[5:], "depleted"
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates."""
    key = spark.conf.get(SURROGATE_KEY_CONF, TRIAL_KEY)
    pseudonymised = replace_personal_data(read_documents(spark, data_dir), key)
    return pseudonymised.select("doc_id", "text", "n_replaced")


def secret_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts of live secrets and widely copied examples.

    For high-confidence kinds the span covers the whole match, including the name in an assignment.
    For other kinds it covers only the value.
    """
    high_confidence_kinds = ("assign", "access", "hex")

    def count_findings(condition: str) -> str:
        return f"bigint(size(filter(findings, it -> it.{condition})))"

    def format_spans(findings: str) -> str:
        start_expr = (
            f"if(it.kind IN {high_confidence_kinds}, it.match_start, it.start) AS start"
        )
        rank_expr = f"array_position(array({literals(rule.kind for rule in RULES)}), it.kind) AS rank"
        structs_expr = f"transform({findings}, it -> struct({start_expr}, {rank_expr}, it.kind, it.end))"
        span_expr = "concat_ws(':', it.kind, string(it.start), string(it.end))"
        return (
            f"array_join(transform(sort_array({structs_expr}), it -> {span_expr}), ',')"
        )

    return scan_secrets(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"{count_findings(f'kind = {kind!r}')} AS n_{kind}"
            for kind in high_confidence_kinds
        ),
        f"sha2({format_spans(f'filter(findings, it -> it.kind IN {high_confidence_kinds})')}, 256) AS base_sha256",
        f"{format_spans('findings')} AS spans",
        *(
            f"{count_findings(f'verdict = {verdict!r}')} AS n_{verdict}"
            for verdict in ("live", "example")
        ),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (five-word shingles, similarity >= 0.8)."""
    return near_duplicate_classes(read_documents(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    docs = read_documents(spark, data_dir).selectExpr(
        "*", f"sha2({TEXT}, 256) AS text_sha256"
    )
    groups = exact_duplicate_groups(docs, carry=["text_sha256"])
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document's token ids through Simple-8b files and return their checksums."""
    output_dir = scratch_path(spark, "token-files")
    write_token_files(read_documents(spark, data_dir), output_dir)
    stored_tokens = read_token_files(spark, output_dir)
    return stored_tokens.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def trigram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained with 1/7 held out."""
    docs = read_documents(spark, data_dir)
    model = train_language_model(
        docs.filter(f"NOT ({HELD_OUT})"), scratch_path(spark, "model")
    )
    return score_documents(docs, model).selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.n_tokens}L AS train_tokens",
        "base_score",
        "score",
    )
