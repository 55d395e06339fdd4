"""Score documents with a sharded language model by routing n-gram lookups to the shards.

Each trigram is sent to its shard as a *request* ``(previous, earlier, word, row, task)``, where the
last two fields identify its document. The shard returns *answers* ``(row, task, word, backoff,
cost)`` holding a partial score for each document. No task needs more than two shards, and no text
is shuffled.

The shards lack only the unigram counts of rare words. Answers for those words carry the word and
its backoff weight, and are resolved by a join with the vocabulary.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from runledger.functions.sql import aggregate_by
from runledger.llm.arrays import sizes_to_offsets, segment_ids
from runledger.llm.documents import ID_AND_TEXT
from runledger.llm.language_model import LanguageModel, shard_file
from runledger.llm.lexicon import Lexicon, hash_tokens
from runledger.llm.ngram_trie import Trie
from runledger.llm.packets import (
    PACKET_SCHEMA,
    PacketRouter,
    coalesce_tables,
    hash_entries,
    sum_by_key,
)
from runledger.llm.tasks import (
    DEFAULT_BATCH_BYTES,
    Batches,
    map_batches,
    map_groups,
    split_batches,
    to_utf8_bytes,
)

# Fixed-point scale for costs (negative log10 probabilities), so that sums are order-independent.
UNITS_PER_DECADE = 1_000

LOOKUP_BATCH_SIZE = 1 << 15

_INTEGER_COLUMNS = (
    "task",
    "row",
    "word",
    "backoff",
    "cost",
    "doc_id",
    "n_tokens",
    "n_known",
)
_TERMS_SCHEMA = pa.schema(
    dict.fromkeys(_INTEGER_COLUMNS, pa.int64()) | {"base_score": pa.float64()}
)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, base_score, score)`` for every row.

    ``score`` is the log10 probability of the text and its end token under the trigram model.
    ``base_score`` uses only the unigram model, with add-one smoothing and a single unknown word.
    ``n_known`` counts the tokens that were seen in training.

    A null or empty text is scored as just the end token. Duplicate rows and null ids are scored
    normally. Other columns are ignored regardless of name, and empty input returns no rows.
    """
    broadcast_lexicon = model.lexicon
    shard_folder = model.shard_folder
    n_shards = broadcast_lexicon.value.n_shards
    request_router = PacketRouter(
        5, lambda requests: broadcast_lexicon.value.shards(*requests[:2])
    )
    answer_router = PacketRouter(
        5, lambda answers: hash_entries(answers[:2] >> [[8], [0]]) % n_shards
    )

    def build_requests(batches: Batches) -> Batches:
        return _build_lookup_requests(batches, broadcast_lexicon.value, request_router)

    def handle_requests(shard: int, batches: Batches) -> Batches:
        if shard < 0:
            return batches
        requests = request_router.receive(batches, LOOKUP_BATCH_SIZE)
        answers = _look_up_in_shard(
            shard, requests, broadcast_lexicon.value, shard_folder
        )
        return map(answer_router.send, coalesce_tables(answers))

    def deserialize_terms(key: int, batches: Batches) -> Batches:
        if key >= 0:
            return map(_results_to_terms, answer_router.receive(batches))
        packets = (
            packet for batch in batches for packet in batch["packet"].to_pylist()
        )
        return (
            pa.ipc.read_record_batch(pa.py_buffer(payload), _TERMS_SCHEMA)
            for (payload,) in packets
        )

    # Sort so that row numbers are deterministic across task retries.
    texts_df = docs.selectExpr(*ID_AND_TEXT).sortWithinPartitions("doc_id", "text")
    requests_df = map_batches(texts_df, build_requests, PACKET_SCHEMA)
    answers_df = map_groups(
        requests_df, "key", handle_requests, PACKET_SCHEMA, divisible=True
    )
    terms_df = map_groups(
        answers_df,
        "key",
        deserialize_terms,
        from_arrow_schema(_TERMS_SCHEMA).toDDL(),
        divisible=True,
    )
    return _aggregate_scores(terms_df, model)


def _build_lookup_requests(
    batches: Batches, lexicon: Lexicon, router: PacketRouter
) -> Batches:
    """Yield lookup request packets. Terms that need no lookup are emitted under a negative key."""
    partition_id = TaskContext.get().partitionId()
    row_offset = 0
    for batch in split_batches(batches, DEFAULT_BATCH_BYTES):
        tokens = hash_tokens(to_utf8_bytes(batch["text"]))
        trigrams = lexicon.trigrams(tokens)
        doc_starts = sizes_to_offsets(tokens.sizes)[:-1]
        row_ids = row_offset + segment_ids(tokens.sizes)
        row_offset += batch.num_rows
        yield router.send(
            np.vstack([trigrams, row_ids, np.full_like(row_ids, partition_id)])
        )

        unigram_probs = lexicon.unigrams(trigrams[2])
        local_terms = _build_terms_batch(
            row=row_ids[doc_starts],
            task=np.full_like(doc_starts, partition_id),
            doc_id=batch["doc_id"],
            n_tokens=tokens.sizes,
            n_known=np.add.reduceat(unigram_probs > 1.5 / lexicon.total, doc_starts),
            base_score=np.add.reduceat(np.log(unigram_probs), doc_starts) / np.log(10),
        )
        yield pa.record_batch(
            {
                "key": [-1 - partition_id],
                "packet": [[local_terms.serialize().to_pybytes()]],
            }
        )


def _look_up_in_shard(
    shard: int, requests: Iterable[np.ndarray], lexicon: Lexicon, shard_folder: str
) -> Iterator[np.ndarray]:
    trie = Trie(shard_file(shard_folder, shard))
    home_shard = lexicon.home_of(shard)
    home_trie = (
        trie if home_shard == shard else Trie(shard_file(shard_folder, home_shard))
    )

    def look_up(request_batch: np.ndarray) -> np.ndarray:
        previous, earlier, word, row, task = request_batch
        partial_prob, backoff = trie.trigrams(previous, earlier, word)
        bigram_prob, bigram_backoff = home_trie.bigrams(previous, word)
        partial_prob = partial_prob + backoff * bigram_prob
        backoff = backoff * bigram_backoff
        is_rare = word < 0
        cost = _probabilities_to_costs(
            partial_prob + backoff * lexicon.unigrams(word) * ~is_rare
        )
        answers = np.stack([row, task, word * is_rare, np.zeros_like(row), cost])
        answers[3, is_rare] = _probabilities_to_costs(backoff[is_rare])
        return answers

    return map(_sum_per_document, coalesce_tables(map(look_up, requests)))


def _sum_per_document(answers: np.ndarray) -> np.ndarray:
    """Sum resolved costs per document, passing rare-word answers through unchanged."""
    is_rare = answers[2] < 0
    resolved_costs = sum_by_key(answers[[0, 1, 4]].compress(~is_rare, axis=1))
    return np.hstack(
        [
            np.insert(resolved_costs, [2, 2], 0, axis=0),
            answers.compress(is_rare, axis=1),
        ]
    )


def _results_to_terms(answers: np.ndarray) -> pa.RecordBatch:
    row, task, word, backoff, cost = _sum_per_document(answers)
    return _build_terms_batch(row=row, task=task, word=word, backoff=backoff, cost=cost)


def _build_terms_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    n_rows = len(columns["row"])
    arrays = [
        columns.get(field.name, pa.nulls(n_rows, field.type)) for field in _TERMS_SCHEMA
    ]
    return pa.record_batch(arrays, schema=_TERMS_SCHEMA)


def _aggregate_scores(terms_df: DataFrame, model: LanguageModel) -> DataFrame:
    # Salt the join key of resolved terms to avoid skew. Large positive keys match no word.
    join_key = f"if(word < 0, word, xxhash64(task, row) >>> 2 | {1 << 62}) AS word"
    salted_df = terms_df.selectExpr("* EXCEPT (word)", join_key)
    smoothed_count = "(coalesce(count, 0) + 1)"
    partial_prob, backoff = (
        f"pow(10, {column} / -{UNITS_PER_DECADE})" for column in ("cost", "backoff")
    )
    probability = (
        f"{partial_prob} + {backoff} * {smoothed_count} / {model.lexicon.value.total}"
    )
    cost = (
        f"if(word < 0, bigint(rint(-{UNITS_PER_DECADE} * log10({probability}))), cost)"
    )
    return aggregate_by(
        salted_df.join(model.vocabulary.hint("merge"), "word", "left"),
        ["task", "row"],
        "max(doc_id) AS doc_id",
        "max(n_tokens) AS n_tokens",
        "max(n_known) + count(count) AS n_known",
        f"max(base_score) + sum(log10({smoothed_count})) AS base_score",
        f"-sum({cost}) / {UNITS_PER_DECADE} AS score",
    ).drop("task", "row")


def _probabilities_to_costs(probabilities: np.ndarray) -> np.ndarray:
    log_probs = np.log(np.maximum(probabilities, 1e-60))
    return np.rint(log_probs * (-UNITS_PER_DECADE / np.log(10))).astype(np.int64)
