"""Language identification with hyperdimensional vectors (Joshi, Halseth and Kanerva, "Language geometry", 2016).

Each letter has a fixed random bipolar vector. An n-gram vector is the element-wise product of its letter vectors,
each rotated by its distance from the end. A text vector is the sum of its n-gram vectors, and a language vector is
the sum of its text vectors. Signs are stored as bits, so multiplication is an XOR.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from rallynest.llm.arrays import (
    Bags,
    iter_bounded_slices,
    sizes_to_offsets,
    mark_run_starts,
    offsets_to_row_indices,
)
from rallynest.llm.documents import annotate, map_batches, whole_text

UNDETERMINED = "und"
SLICE_BYTES = 1 << 18
SLICE_ROWS = 256
NGRAM_BATCH_SIZE = 256


@dataclass(frozen=True)
class NgramEncoder:
    """Encodes texts as integer vectors of size ``dimensions``, using character n-grams of length ``gram``.

    Texts are lowercased, and consecutive non-letters collapse to one space. An n-gram that occurs c times in a text
    has weight 1 + floor(log2 c), so that a few repeated words cannot dominate the vector.
    """

    dimensions: int = 2048
    gram: int = 3

    def __post_init__(self) -> None:
        if self.dimensions % 8 or self.dimensions < 8 or not 1 <= self.gram <= 4:
            raise ValueError(
                "dimensions must be a positive multiple of 8, and gram must be from 1 to 4"
            )

    def profiles(self, texts: pa.Array) -> np.ndarray:
        """Return one vector per text. A text without letters gets the zero vector."""
        alphabet, letter_ids, offsets = self._spell(texts)
        codes = np.zeros(len(letter_ids), np.uint64)
        for shift in range(self.gram):
            codes = codes * np.uint64(len(alphabet)) + np.roll(letter_ids, -shift)
        bags = Bags.of(codes, offsets)
        order = np.argsort(bags.tokens)
        order = order[bags.tokens[order] > 0]
        codes = bags.tokens[order]
        rows = offsets_to_row_indices(bags.bounds)[order]
        weights = np.frexp(bags.counts[order])[1]
        is_run_start = mark_run_starts(codes)
        ngrams = codes[is_run_start]
        columns = np.cumsum(is_run_start) - 1

        rotations = self._letter_vectors(alphabet)
        bit_sums = np.zeros((len(texts), self.dimensions))
        for start in range(0, len(ngrams), NGRAM_BATCH_SIZE):
            bits = self._bind(ngrams[start : start + NGRAM_BATCH_SIZE], rotations)
            weight_matrix = np.zeros((len(texts), len(bits)), np.float32)
            batch_slice = slice(*np.searchsorted(columns, [start, start + len(bits)]))
            weight_matrix[rows[batch_slice], columns[batch_slice] - start] = weights[
                batch_slice
            ]
            bit_sums += weight_matrix @ bits
        return (np.bincount(rows, weights, len(texts))[:, None] - 2 * bit_sums).astype(
            np.int64
        )

    def sum_by_language(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Aggregate a task's ``lang, text`` rows into one vector per language."""
        sums = defaultdict(int)
        for batch in batches:
            for rows in iter_bounded_slices(batch["text"], SLICE_BYTES, SLICE_ROWS):
                for language, vector in zip(
                    batch["lang"][rows].to_pylist(), self.profiles(batch["text"][rows])
                ):
                    sums[language] += vector
        if sums:
            yield pa.record_batch({"lang": list(sums), "vector": list(sums.values())})

    def _spell(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode letters as integer ids, with 0 for a space, and pad each text so that no n-gram spans two texts."""
        padding = " " * self.gram
        padded_texts = [padding + text.lower() + padding for text in texts.to_pylist()]
        offsets = sizes_to_offsets(np.array([len(text) for text in padded_texts]))
        code_points = np.frombuffer(
            "".join(padded_texts).encode("utf-32-le"), np.uint32
        )
        unique_code_points = np.flatnonzero(np.bincount(code_points))
        alphabet = np.array(
            [
                ord(" "),
                *(
                    code_point
                    for code_point in unique_code_points
                    if chr(code_point).isalpha()
                ),
            ]
        )
        id_lookup = np.zeros(unique_code_points[-1] + 1, np.uint32)
        id_lookup[alphabet] = np.arange(len(alphabet))
        letter_ids = id_lookup.take(code_points)
        keep = (letter_ids | np.roll(letter_ids, 1)) > 0
        for shift in range(self.gram):
            keep[offsets[:-1] + shift] = keep[offsets[1:] - shift - 1] = True
        keep = np.flatnonzero(keep)
        return alphabet, letter_ids[keep], np.searchsorted(keep, offsets)

    def _letter_vectors(self, alphabet: np.ndarray) -> list[np.ndarray]:
        """Hash each letter to a bit vector, and return one array of packed vectors per rotation."""
        digests = b"".join(
            hashlib.shake_128(chr(code).encode()).digest(self.dimensions // 8)
            for code in alphabet
        )
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            len(alphabet), self.dimensions
        )
        return [
            np.packbits(np.roll(bits, shift, axis=1), axis=1)
            for shift in range(self.gram)
        ]

    @staticmethod
    def _bind(ngrams: np.ndarray, rotations: list[np.ndarray]) -> np.ndarray:
        packed_bits = np.uint8(0)
        for vectors in rotations:
            ngrams, letter_ids = np.divmod(ngrams, np.uint64(len(vectors)))
            packed_bits = packed_bits ^ vectors[letter_ids]
        return np.unpackbits(packed_bits, axis=1).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-prototype classifier with one unit vector for each of the ``languages``, which are sorted."""

    profiler: NgramEncoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, texts: pa.Array) -> dict:
        """Return the output columns of `identify_languages` for a batch of texts."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        vectors = self.profiler.profiles(texts)
        norms = np.linalg.norm(vectors, axis=1)
        similarities = vectors @ self.prototypes.T / np.maximum(norms, 1)[:, None]
        label_indices = np.where(
            norms > 0, similarities.argmax(axis=1), len(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        return {
            "lang_pred": labels.take(label_indices),
            "score": similarities.max(axis=1).clip(0, 1).round(12),
        }


def fit_languages(
    docs: DataFrame, encoder: NgramEncoder = NgramEncoder(), most_languages: int = 2_000
) -> LanguageModel:
    """Fit a prototype for each value of ``lang`` from the full ``text`` of its rows.

    Rows without a language or without letters are ignored, and duplicate rows each count. The sums are exact, so the
    model does not depend on partitioning. Raises ValueError if there are more than ``most_languages`` languages; this
    limits the size of the model, which is sent to every task.
    """
    examples = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), whole_text().alias("text")
    )
    if (num_languages := examples.select("lang").distinct().count()) > most_languages:
        raise ValueError(
            f"found {num_languages} languages, more than most_languages={most_languages}"
        )
    partial_sums = map_batches(
        examples, encoder.sum_by_language, "lang string, vector array<bigint>"
    )
    totals = (
        partial_sums.select("lang", posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("value"))
    )
    table = totals.toArrow().sort_by([("lang", "ascending"), ("pos", "ascending")])
    sums = table["value"].to_numpy().reshape(-1, encoder.dimensions)
    nonzero = np.flatnonzero(sums.any(axis=1))
    languages = tuple(table["lang"].take(nonzero * encoder.dimensions).to_pylist())
    return LanguageModel(
        encoder,
        languages,
        sums[nonzero] / np.linalg.norm(sums[nonzero], axis=1, keepdims=True),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the nearest language to the full text, and ``score``, its cosine similarity clipped at 0.

    Only ``text`` is read. Ties go to the first language. Null texts and texts without letters get 'und' with score 0,
    as do all texts if the model has no languages. All rows and input columns are preserved, except that output columns
    overwrite those with the same name. No shuffle is required.
    """
    return annotate(
        docs,
        model.predict,
        "lang_pred string, score double",
        most_bytes=SLICE_BYTES,
        most_rows=SLICE_ROWS,
    )
