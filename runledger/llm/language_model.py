"""Train a trigram language model stored as sharded Elias-Fano tries.

All words and n-grams are counted, with no pruning. A model folder contains ``vocabulary`` as
Parquet, one file per shard in ``shards``, and ``settings.json``, which is written last.
"""

import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from runledger.functions.sql import union_by_name, aggregate_by
from runledger.llm.documents import TEXT
from runledger.llm.lexicon import Lexicon, hash_tokens
from runledger.llm.ngram_trie import WILDCARD_ID, Smoothing, write_trie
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
from runledger.session import scoped_conf
from runledger.sources.files import Folder
from runledger.sources.scratch import materialize, scratch_scope

# A task flushes its buffered word counts once it holds this many entries.
MAX_PENDING_WORDS = 1 << 21

_VOCABULARY_SCHEMA = "word BIGINT, count BIGINT"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class LanguageModel(NamedTuple):
    vocabulary: DataFrame
    lexicon: Broadcast
    shard_folder: str

    @property
    def n_tokens(self) -> int:
        return self.lexicon.value.n_tokens


def train_language_model(
    docs: DataFrame,
    model_path: str,
    smoothing: Smoothing = Smoothing(),
    frequent_words: int = 1 << 20,
    shard_tokens: int = 1 << 20,
) -> LanguageModel:
    """Train on all of ``docs`` and write the model to a new folder accessible to all executors.

    Tokens are whitespace-delimited, ASCII-lowercased words, plus one end token per document. They
    are identified by 63-bit hashes. At most ``frequent_words`` of them are broadcast, and the rest
    are looked up with a join. A shard holds the n-grams of about ``shard_tokens`` tokens. Neither
    setting affects scores beyond rounding error.

    Null or empty text yields only the end token, and duplicate rows are all counted. Columns other
    than ``text`` are ignored. Empty input gives a model that maps every token to one unknown word.
    """
    if not 0 < smoothing.discount < 1 or smoothing.strength < 0:
        raise ValueError(
            "The discount must lie between 0 and 1, and the strength not below 0"
        )
    spark = docs.sparkSession
    texts = docs.selectExpr(f"{TEXT} AS text")
    folder = Folder(spark, model_path)
    if folder.exists("shards"):
        raise FileExistsError(f"{model_path} already holds a model")
    settings = {"frequent_words": frequent_words, "shard_tokens": shard_tokens}
    with scoped_conf(spark, _SHUFFLE_CLEANUP_CONF), scratch_scope(spark):
        counts = map_batches(texts, _count_words, _VOCABULARY_SCHEMA)
        aggregate_by(counts, ["word"], "sum(count) count").write.parquet(
            folder.path_of("vocabulary")
        )
        model = _open_model(spark, folder, **settings)
        _write_shards(texts, model, smoothing, shard_tokens)
    folder.publish("settings.json", json.dumps(settings).encode())
    return model


def load_language_model(spark: SparkSession, model_path: str) -> LanguageModel:
    folder = Folder(spark, model_path)
    return _open_model(spark, folder, **json.loads(folder.read_text("settings.json")))


def shard_file(shard_folder: str, shard: int) -> str:
    return f"{shard_folder}/{shard >> 12}/{shard}.trie"


def _open_model(
    spark: SparkSession, folder: Folder, frequent_words: int, shard_tokens: int
) -> LanguageModel:
    vocabulary = spark.read.schema(_VOCABULARY_SCHEMA).parquet(
        folder.path_of("vocabulary")
    )
    lexicon = spark.sparkContext.broadcast(
        Lexicon(vocabulary, frequent_words, shard_tokens)
    )
    return LanguageModel(vocabulary, lexicon, f"{folder.arrow_uri}/shards")


def _count_words(batches: Batches) -> Batches:
    def iter_batch_counts() -> Iterator[np.ndarray]:
        for batch in split_batches(batches):
            yield np.stack(
                np.unique(
                    hash_tokens(to_utf8_bytes(batch["text"])).values, return_counts=True
                )
            )

    for counts in coalesce_tables(iter_batch_counts(), MAX_PENDING_WORDS):
        yield pa.record_batch(list(sum_by_key(counts)), names=["word", "count"])


def _write_shards(
    texts: DataFrame, model: LanguageModel, smoothing: Smoothing, shard_tokens: int
) -> None:
    """Count n-grams per batch, shuffle the counts by shard, and write each shard's trie.

    N-grams of hot words are aggregated in two stages. They are first partitioned by the full n-gram
    and summed, so that the shard of a very common context receives each n-gram only once.
    """
    spark = texts.sparkSession
    lexicon = model.lexicon
    shard_folder = model.shard_folder
    n_shared = lexicon.value.n_shared
    n_shards = lexicon.value.n_shards
    salted_router = PacketRouter(
        4, lambda ngrams: lexicon.value.shards(ngrams[0], hash_entries(ngrams[1:3]))
    )
    shard_router = PacketRouter(4, lambda ngrams: lexicon.value.shards(*ngrams[:2]))

    def emit_counts(batches: Batches) -> Batches:
        for batch in split_batches(batches, DEFAULT_BATCH_BYTES):
            yield salted_router.send(_count_ngrams(batch, lexicon.value))

    def merge_counts(batches: Batches) -> np.ndarray:
        ngrams = np.empty((4, 0), np.int64)
        for chunk in shard_router.receive(batches, 2 * shard_tokens):
            ngrams = sum_by_key(np.hstack([ngrams, chunk])) if ngrams.size else chunk
        return ngrams

    def build_shard(shard: int, batches: Batches) -> Batches:
        is_home = lexicon.value.home_of(shard) == shard
        write_trie(
            shard_file(shard_folder, shard), merge_counts(batches), smoothing, is_home
        )
        return ()

    def build_or_preaggregate(shard: int, batches: Batches) -> Batches:
        if shard < n_shared:
            return build_shard(shard, batches)
        return [shard_router.send(sum_by_key(merge_counts(batches)))]

    def add_shard_placeholders(packets: DataFrame, *bounds: int) -> DataFrame:
        return union_by_name(packets, spark.range(*bounds).toDF("key"))

    counts = add_shard_placeholders(
        map_batches(texts, emit_counts, PACKET_SCHEMA), n_shared
    )
    hot_counts = materialize(
        map_groups(counts, "key", build_or_preaggregate, PACKET_SCHEMA), "hot-grams"
    )
    hot_counts = add_shard_placeholders(hot_counts, n_shared, n_shards)
    map_groups(hot_counts, "key", build_shard, PACKET_SCHEMA).write.format("noop").mode(
        "append"
    ).save()


def _count_ngrams(batch: pa.RecordBatch, lexicon: Lexicon) -> np.ndarray:
    """Count all trigrams, plus the bigrams of hot words, which are stored in a separate shard."""
    trigrams = lexicon.trigrams(hash_tokens(to_utf8_bytes(batch["text"])))
    bigrams = trigrams.compress(lexicon.is_hot(trigrams[0]), axis=1)
    bigrams[1] = WILDCARD_ID
    ngrams = np.ones((4, trigrams.shape[1] + bigrams.shape[1]), np.int64)
    np.concatenate([trigrams, bigrams], axis=1, out=ngrams[:3])
    return sum_by_key(ngrams)
