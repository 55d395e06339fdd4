"""Prefilter rows by key before a shuffle, for key sets of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from runledger.functions.sql import aggregate_by
from runledger.operators.joins import fits_broadcast
from runledger.sources.scratch import materialize

FILTER_WORDS = "spark.runledger.filterWords"
DEFAULT_FILTER_WORDS = 1 << 21


class KeyFilter:
    """A single-hash Bloom filter over keys. False positives are possible; false negatives are not.

    The bitmap is broadcast and capped at ``spark.runledger.filterWords`` 64-bit words regardless
    of the key count. As it saturates, more false positives reach the exact step downstream.
    """

    def __init__(self, keys_df: DataFrame, key: str):
        self._words = int(
            keys_df.sparkSession.conf.get(FILTER_WORDS, str(DEFAULT_FILTER_WORDS))
        )
        word_index, bit_mask = self._place(key)
        bitmap = aggregate_by(
            keys_df, [f"{word_index} AS _word"], f"bit_or({bit_mask}) AS _bits"
        )
        self._bitmap = materialize(bitmap, "filter")

    def flag(self, df: DataFrame, key: str, alias: str) -> DataFrame:
        """Add a boolean column that is false only when ``key`` is definitely not in the set."""
        word_index, bit_mask = self._place(key)
        joined = df.join(broadcast(self._bitmap), expr(f"_word = {word_index}"), "left")
        might_contain = f"coalesce(_bits, 0) & {bit_mask} <> 0 AS {alias}"
        return joined.selectExpr("* EXCEPT (_word, _bits)", might_contain)

    def admit(self, df: DataFrame, key: str) -> DataFrame:
        return self.flag(df, key, "_admitted").filter("_admitted").drop("_admitted")

    def _place(self, key: str) -> tuple[str, str]:
        key_hash = f"xxhash64({key})"
        return (
            f"pmod({key_hash} >> 6, {self._words})",
            f"shiftleft(1L, int({key_hash} & 63))",
        )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` without shuffling it. May keep false positives."""
    keys_df = keys_df.selectExpr(*keys)
    if fits_broadcast(keys_df):
        return df.join(broadcast(keys_df), list(keys), "semi")
    key = ", ".join(keys)
    return KeyFilter(keys_df, key).admit(df, key)
