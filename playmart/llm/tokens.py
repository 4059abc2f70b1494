"""Compute exact token counts and token ids, caching pre-tokens to avoid re-encoding them.

Text is split at word boundaries that no token can cross. Each pre-token is looked up in a broadcast
hash table of frequent pre-tokens, then in the Python worker's cache, and is passed to the tokenizer
only if both miss. Pre-tokens are never shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, octet_length, zeroifnull

from playmart.llm.buffers import (
    bytes_and_offsets,
    hash_spans,
    configure_arrow_batch_size,
    iter_text_slices,
)
from playmart.llm.encoders import (
    LENGTH_FORMAT,
    Encoder,
    EntryFormat,
    load_encoder_factory,
)
from playmart.llm.tables import read_documents

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
ID_TYPE = np.dtype("<u4")

# Memory limits and performance settings. None of them affects the results.
SAMPLE_DOCUMENTS = 10_000
TABLE_ENTRIES = 1 << 18
CACHE_ENTRIES = 30_000
MAX_CACHED_PRE_TOKEN_BYTES = 48
_ENTRIES_PER_BATCH = 10_000


class TokenCache:
    """Two-tier encoder cache: a static hash table of frequent pre-tokens, then a local cache.

    The table holds one key per slot, which is compared byte by byte. When two frequent pre-tokens
    collide, the less frequent one falls back to the local cache.
    """

    def __init__(self, encoder: Encoder, frequent: pa.Table):
        self._encoder = encoder
        self._keys, self._entries = (
            column.combine_chunks() for column in frequent.columns
        )
        self._slots = np.full(8 * len(frequent) + 1, -1, np.int32)
        occupied_slots, most_frequent = np.unique(
            self._slots_of(self._keys), return_index=True
        )
        self._slots[occupied_slots] = most_frequent
        self._cache = {}

    def _slots_of(self, pre_tokens: pa.Array) -> np.ndarray:
        data, offsets = bytes_and_offsets(pre_tokens)
        return hash_spans(data, offsets[:-1], offsets[1:]) % len(self._slots)

    def _through_cache(self, pre_tokens: list[str]) -> pa.Array:
        if len(self._cache) > CACHE_ENTRIES:
            self._cache.clear()
        entries = list(map(self._cache.get, pre_tokens))
        misses = [i for i, entry in enumerate(entries) if entry is None]
        for i, entry in zip(
            misses, self._encoder.encode([pre_tokens[i] for i in misses])
        ):
            entries[i] = entry
            if len(pre_tokens[i]) <= MAX_CACHED_PRE_TOKEN_BYTES:
                self._cache[pre_tokens[i]] = entry
        return pa.array(entries, self._entries.type)

    def entries(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the entry for each pre-token in order, and the offsets that delimit each text."""
        pre_tokens, boundaries = self._encoder.cut(texts)
        dict_encoded = pre_tokens.dictionary_encode()
        rows = self._slots[self._slots_of(dict_encoded.dictionary)]
        is_hit = pc.equal(
            self._keys.take(pa.array(rows, mask=rows < 0)), dict_encoded.dictionary
        )
        misses = np.flatnonzero(~is_hit.fill_null(False).to_numpy(zero_copy_only=False))
        missing_keys = (
            dict_encoded.dictionary.take(misses).to_numpy(zero_copy_only=False).tolist()
        )
        rows[misses] = len(self._keys) + np.arange(len(misses))
        all_entries = pa.concat_arrays(
            [self._entries, self._through_cache(missing_keys)]
        )
        return all_entries.take(rows[dict_encoded.indices.to_numpy()]), boundaries


def default_tokenizer_path() -> str:
    """Return the path to ``TOKENIZER_FILE`` in the directory set by ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError("Pass the path of a tokenizer, or set TOKENIZER_DIR.")
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _find_frequent_pre_tokens(
    texts: DataFrame, make_encoder: Callable[[], Encoder], entry: EntryFormat
) -> pa.Table:
    """Return a bounded sample's ``TABLE_ENTRIES`` most frequent pre-tokens, with their entries."""

    def build_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = make_encoder()
        counts = [
            pa.schema({"values": pa.large_string(), "counts": pa.int64()}).empty_table()
        ]

        def get_most_frequent() -> pa.Table:
            grouped = pa.concat_tables(counts).group_by("values", use_threads=False)
            totals = grouped.aggregate([("counts", "sum")]).rename_columns(
                {"counts_sum": "counts"}
            )
            order = pc.array_sort_indices(totals["counts"], "descending")
            return totals.take(order[:TABLE_ENTRIES])

        for batch in batches:
            for chunk in iter_text_slices(batch.column(0)):
                pre_tokens, _ = encoder.cut(chunk)
                is_cacheable = pc.less_equal(
                    pc.binary_length(pre_tokens), MAX_CACHED_PRE_TOKEN_BYTES
                )
                counts.append(
                    pa.Table.from_struct_array(
                        pre_tokens.filter(is_cacheable).value_counts()
                    )
                )
                if sum(map(len, counts)) > 1.5 * TABLE_ENTRIES:
                    counts = [get_most_frequent()]
        for chunk in get_most_frequent().to_batches(_ENTRIES_PER_BATCH):
            entries = pa.array(
                encoder.encode(chunk["values"].to_pylist()), entry.arrow_type
            )
            yield pa.record_batch(
                {"key": chunk["values"].cast(pa.string()), "entry": entries}
            )

    sample = texts.sample(min(1.0, SAMPLE_DOCUMENTS / max(texts.count(), 1)), seed=0)
    table = sample.repartition(1).mapInArrow(
        build_table, f"key string, entry {entry.sql_type}"
    )
    return table.toArrow()


def broadcast_token_cache(
    documents: DataFrame, tokenizer_path: str, entry: EntryFormat
) -> Callable[[], TokenCache]:
    """Broadcast the frequent pre-token table and return a getter for each worker's ``TokenCache``.

    Raises ``ValueError`` if the tokenizer's tokens cross word boundaries or depend on position.
    """
    configure_arrow_batch_size(documents.sparkSession)
    make_encoder = partial(load_encoder_factory(tokenizer_path), entry)
    frequent = _find_frequent_pre_tokens(documents.select("text"), make_encoder, entry)
    sc = documents.sparkSession.sparkContext
    broadcast_state = sc.broadcast({"make_encoder": make_encoder, "frequent": frequent})

    def get_worker_cache() -> TokenCache:
        # Workers reuse their copy of a broadcast value, so the cache persists across tasks.
        state = broadcast_state.value
        if "lookup" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["lookup"] = TokenCache(state["make_encoder"](), state["frequent"])
        return state["lookup"]

    return get_worker_cache


def encode_texts(lookup: TokenCache, texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the token ids of each text. ``lookup`` must be built with ``IDS_FORMAT``."""
    for text_slice in iter_text_slices(texts):
        entries, boundaries = lookup.entries(text_slice)
        data, offsets = bytes_and_offsets(entries)
        yield from np.split(
            data.view(ID_TYPE), offsets[boundaries] // ID_TYPE.itemsize
        )[1:-1]


def count_tokens(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in ``text`` excluding added special tokens.

    The tokenizer is a ``tokenizers`` JSON file or a SentencePiece ``.model``.

    Texts are never truncated; null and empty texts have 0 tokens. Rows are processed independently,
    including duplicates, and empty input returns no rows. Other columns are passed through, and an
    existing ``n_tokens`` column is replaced.
    """
    get_cache = broadcast_token_cache(
        documents, tokenizer_path or default_tokenizer_path(), LENGTH_FORMAT
    )

    @arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        counts = []
        for text_slice in iter_text_slices(texts):
            lengths, boundaries = get_cache().entries(text_slice)
            token_offsets = np.concatenate([[0], np.cumsum(lengths.to_numpy())])
            counts.append(np.diff(token_offsets[boundaries]))
        return pa.array(np.concatenate(counts), pa.int64())

    return documents.withColumn("n_tokens", count_tokens_udf("text"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    return count_tokens(read_documents(spark, data_dir)).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
