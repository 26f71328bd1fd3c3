"""Tokenise documents and split the token ids into pieces that fit a training context window."""

from __future__ import annotations

import json
import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from tokenizers import Tokenizer

from rallynest.llm.arrays import (
    to_binary_array,
    iter_bounded_slices,
    sizes_to_offsets,
    expand_indices,
    flatten_bytes,
    to_list_array,
    to_struct_array,
)
from rallynest.llm.documents import annotate

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
PIECES_SCHEMA = "doc_tokens bigint, pieces array<struct<start: bigint, length: bigint, ids: binary>>"
ID_TYPE = np.dtype("<u4")

SLICE_BYTES = 3 << 20
BYTES_PER_CALL = 1 << 13
MOST_REMEMBERED_BYTES = 64 << 20

# UTF-8 lead bytes that never start a whitespace character.
NON_WHITESPACE_LEAD_BYTES = {*range(0x21, 0x7F), *range(0xC3, 0xF5)} - {
    0xE1,
    0xE2,
    0xE3,
}
# Bit flags for the safe split positions relative to two consecutive bytes.
BEFORE_BOTH, BETWEEN = 1, 2


def tokenise_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    window: int = 2048,
    end_id: int = 1,
) -> DataFrame:
    """Tokenise each full text, append ``end_id``, and split the ids into pieces at multiples of ``window``.

    Returns one row per piece with ``doc_id``, ``doc_tokens`` (the document's token count), ``start``, ``length`` and
    ``ids`` packed as little-endian uint32. Other columns are dropped. A null or empty text yields only ``end_id``,
    and duplicate rows each produce their own pieces.

    ``tokenizer_file`` is a ``tokenizers`` JSON file, defaulting to the byte-level BPE in ``TOKENIZER_DIR``.
    It is read on the driver and shipped with the job, so executors do not need a local copy.
    """
    definition = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    tokenised = annotate(
        docs.select("doc_id", "text"),
        CachingEncoder(definition, window, end_id),
        PIECES_SCHEMA,
        most_bytes=SLICE_BYTES,
    )
    return tokenised.select("doc_id", "doc_tokens", inline("pieces"))


class CachingEncoder:
    """A tokenizer wrapper that caches each word's token ids per task, where doing so cannot change the output."""

    def __init__(self, definition: str, window: int, end_id: int):
        self.definition = definition
        self.window = window
        self.end_id = end_id
        self.cuts_by_pair = _build_safe_split_table(json.loads(definition))
        self.tokenizer = None
        self._forget()

    def __call__(self, texts: pa.Array) -> dict:
        """Return the ``doc_tokens`` and ``pieces`` of each text."""
        ids, offsets = self._ids(texts)
        ids = np.insert(ids, offsets[1:], self.end_id)
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // self.window)
        row_indices, piece_indices = expand_indices(piece_counts)
        start = piece_indices * self.window
        length = np.minimum(token_counts[row_indices] - start, self.window)
        pieces = to_struct_array(
            start=start,
            length=length,
            ids=to_binary_array(ids, sizes_to_offsets(length)),
        )
        return {
            "doc_tokens": token_counts,
            "pieces": to_list_array(pieces, sizes_to_offsets(piece_counts)),
        }

    def _forget(self) -> None:
        self.known_words, self.known_ids = pa.array([], pa.large_binary()), pa.array(
            [], pa.large_binary()
        )

    def _ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        data, offsets = flatten_bytes(texts)
        split_flags = self.cuts_by_pair.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_split = np.zeros(len(data) + 1, bool)
        is_split[:-2] = split_flags & BEFORE_BOTH > 0
        is_split[1:-1] |= split_flags & BETWEEN > 0
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)
        words = to_binary_array(data, split_points).dictionary_encode()
        id_bytes, id_offsets = flatten_bytes(
            self._recall(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view(ID_TYPE),
            id_offsets[np.searchsorted(split_points, offsets)] // ID_TYPE.itemsize,
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, encoding and caching any cache misses."""
        if self.known_words.nbytes + self.known_ids.nbytes > MOST_REMEMBERED_BYTES:
            self._forget()
        # Build the hash table on the smaller side (this batch's words) and probe it with the much larger cache.
        batch_indices = pc.index_in(self.known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.known_words) + np.arange(
            len(cache_misses)
        )
        encoded = (
            self._encode(cache_misses[chunk])
            for chunk in iter_bounded_slices(cache_misses, BYTES_PER_CALL)
        )
        self.known_ids = pa.concat_arrays([self.known_ids, *encoded])
        self.known_words = pa.concat_arrays([self.known_words, cache_misses])
        # Each batch frees buffers of a different size, which the memory pool would retain but could not reuse.
        pa.default_memory_pool().release_unused()
        return self.known_ids.take(cache_indices)

    def _encode(self, words: pa.Array) -> pa.Array:
        if self.tokenizer is None:
            self.tokenizer = Tokenizer.from_str(self.definition)
            self.tokenizer.no_truncation()
            self.tokenizer.no_padding()
        texts = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        encoding = self.tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        return to_binary_array(
            np.array(encoding.ids, ID_TYPE),
            np.searchsorted(encoding.word_ids, np.arange(len(texts) + 1)),
        )


def _build_safe_split_table(definition: dict) -> np.ndarray:
    """Build a lookup table, indexed by byte pair, of where a text can be split without changing its token ids.

    A byte-level tokenizer starts a new token at the last whitespace before a visible character, at that character
    unless the whitespace is a plain space, and at punctuation after a letter. Added tokens are never split.
    No splits are assumed safe for other tokenizer types, so they receive whole texts.
    """
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    added_token_bytes = [token["content"].encode() for token in added_tokens]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_encoding = (
        pre_tokenizer.get("add_prefix_space")
        or definition["normalizer"]
        or definition["model"].get("dropout")
    )
    is_context_sensitive = any(
        token[flag]
        for token in added_tokens
        for flag in ("lstrip", "rstrip", "single_word")
    )
    split_table = np.zeros((256, 256), np.uint8)
    if (
        is_byte_level
        and not alters_encoding
        and not is_context_sensitive
        and all(text.split() == [text] for text in added_token_bytes)
    ):
        lead_bytes = list(
            NON_WHITESPACE_LEAD_BYTES - {text[0] for text in added_token_bytes}
        )
        split_table[ord(" "), lead_bytes] = BEFORE_BOTH
        split_table[ord("\n"), lead_bytes] = BEFORE_BOTH | BETWEEN
        punctuation_bytes = set(string.punctuation.encode()).difference(
            *added_token_bytes
        )
        split_table[
            np.ix_(list(string.ascii_letters.encode()), list(punctuation_bytes))
        ] = BETWEEN
    return split_table
