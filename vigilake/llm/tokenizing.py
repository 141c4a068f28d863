"""Load tokenizer files and split documents into pieces of token ids."""

import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from vigilake.llm.batches import (
    Batches,
    Ragged,
    WordCache,
    Words,
    sizes_to_offsets,
    concat_ranges,
    to_string_list,
    rebatch_by_text_size,
)
from vigilake.llm.common import select_id_and_text, broadcast_worker_factory

# Each slice is looked up against the entire word cache; larger slices than usual amortize the cost.
MAX_SLICE_BYTES = 8 << 20

_TEXTS_PER_CALL = 2048


def read_tokenizer(path: str) -> str:
    """Read a ``tokenizers`` JSON file, resolving relative paths against ``$TOKENIZER_DIR``."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Build a tokenizer with no truncation or padding, single-threaded as each task has one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encodes_word_by_word(tokenizer: Tokenizer) -> bool:
    """Return whether whitespace is only a delimiter, so words can be encoded independently."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if tokenizer.pre_tokenizer is None or any(
        content.split() != [content] for content in added_tokens
    ):
        return False
    probe = " a b\tc\nd\ve\ff\rg  h "
    return [
        word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(probe)
    ] == probe.split()


class _BatchEncoder:
    """Encodes batches of texts, caching per-word encodings if the tokenizer allows it."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = load_tokenizer(tokenizer_json)
        self._memo = (
            WordCache(self._encode) if encodes_word_by_word(self._tokenizer) else None
        )

    def _encode(self, texts: list[str]) -> pa.ListArray:
        id_arrays = [pa.array([], pa.list_(pa.int32()))]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], id_arrays[0].type)
            )
        return pa.concat_arrays(id_arrays)

    def __call__(self, texts: pa.Array) -> Ragged:
        if self._memo is None:
            return Ragged.of(self._encode(to_string_list(texts.fill_null(""))))
        words = Words.of(texts)
        return words.expanded(self._memo(words.distinct))


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: Ragged, capacity: int, eos_id: int
) -> pa.RecordBatch:
    doc_lengths = token_ids.sizes + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    piece_lengths = np.minimum(
        capacity, doc_lengths[doc_indices] - piece_indices * capacity
    )
    ids_with_eos = np.insert(token_ids.values, token_ids.offsets[1:], eos_id).astype(
        "<i4", copy=False
    )
    pieces = Ragged(ids_with_eos, sizes_to_offsets(piece_lengths))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "ids_crc32": np.fromiter(map(zlib.crc32, pieces.rows()), np.int64),
            "ids": pieces.to_arrow(),
        }
    )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_id: int,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into pieces of ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit integers) and, if ``keep_ids`` is set, ``ids``. Only a document's last
    piece can be shorter. A null or empty text yields one piece containing only ``eos_id``.
    Every row is encoded, including duplicates and rows with null ids; other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")
    get_encoder = broadcast_worker_factory(
        docs.sparkSession, _BatchEncoder, read_tokenizer(tokenizer_path)
    )

    def encode_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, MAX_SLICE_BYTES):
            pieces = _split_into_pieces(
                batch["doc_id"], get_encoder()(batch["text"]), capacity, eos_id
            )
            yield pieces if keep_ids else pieces.drop_columns("ids")

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return select_id_and_text(docs).mapInArrow(
        encode_partition, f"{schema}, ids array<int>" if keep_ids else schema
    )
