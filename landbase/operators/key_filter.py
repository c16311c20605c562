"""Runtime Bloom filter that prunes wide rows by key in the scan stage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from landbase.functions.columns import to_column_map, named
from landbase.operators.skew import get_broadcast_limit

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
_BYTES_PER_WORD = 32


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, estimated_key_count: int
) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys_df``, plus some false positives, without shuffling ``df``.

    Builds a blocked Bloom filter in which each key sets a few bits of one 64-bit word. It is sized from
    ``estimated_key_count`` and capped at the broadcast limit; beyond that, the false positive rate rises instead.
    """
    n_words = max(
        min(
            estimated_key_count // _KEYS_PER_WORD,
            get_broadcast_limit(df) // _BYTES_PER_WORD,
        ),
        1,
    )
    # shiftleft on a long uses only the lowest six bits of the shift amount.
    bitmask = " | ".join(
        f"shiftleft(1L, shiftright(hash({key}), {6 * i}))" for i in range(_BITS_PER_KEY)
    )
    word_index = to_column_map(_word_no=f"pmod(xxhash64({key}), {n_words})")
    bloom_filter = (
        keys_df.withColumns(word_index)
        .groupBy("_word_no")
        .agg(*named(_word=f"bit_or({bitmask})"))
    )
    probed = df.withColumns(word_index).join(bloom_filter.hint("broadcast"), "_word_no")
    return probed.where(f"~_word & ({bitmask}) = 0").drop("_word_no", "_word")
