"""Arrow and NumPy utilities for processing text in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2 * 1024 * 1024


def sanitise_text(text: str | Column) -> Column:
    """Make text safe for Python UDFs: convert null to an empty string and replace invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def slice_by_bytes(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each at most ``target_bytes`` plus one text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    for start, end in runs((np.cumsum(lengths) - lengths) // target_bytes):
        yield texts[start:end]


def make_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    target_bytes: int = SLICE_BYTES,
) -> Callable[[str | Column], Column]:
    """Build an Arrow UDF that applies ``batch_fn`` to text slices of about ``target_bytes``."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(batch_fn, slice_by_bytes(batch, target_bytes))
            # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()

    udf = F.arrow_udf(process_batches, return_type)
    return lambda text: udf(sanitise_text(text))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def runs(values: np.ndarray) -> Iterable[tuple[int, int]]:
    """Return the start and exclusive end index of each run of equal values."""
    starts = run_starts(values).tolist()
    return zip(starts, [*starts[1:], len(values)])


def offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets, including the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concatenate_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(starts - offsets(lengths)[:-1], lengths)


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate deterministic pseudo-random multipliers for combining hashes."""
    return mixed(np.arange(1, count + 1, dtype=np.uint64) + (seed << 32)) | 1


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def code_points(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings and the length of each string."""
    characters = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    return characters.astype(np.uint64), np.fromiter(
        map(len, strings), np.int64, len(strings)
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens, so each distinct word is processed once via ``vocabulary``."""

    vocabulary: pa.Array
    tokens: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on whitespace. ``tokens`` index the vocabulary; ``counts`` are per text."""
        trimmed = pc.ascii_trim_whitespace(texts)
        words = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = words.flatten().dictionary_encode()
        counts = pc.list_value_length(words).fill_null(0).to_numpy()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), counts.astype(np.int64)
        )

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each token."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    @classmethod
    def of(cls, matrix: np.ndarray) -> SparseMatrix:
        rows, columns = np.nonzero(matrix)
        return cls(rows, columns, matrix[rows, columns], len(matrix))

    @classmethod
    def of_counts(
        cls, rows: np.ndarray, columns: np.ndarray, height: int, column_bits: int
    ) -> SparseMatrix:
        """Build a matrix of square-rooted relative frequencies from individual feature occurrences.

        Rows have unit L2 norm regardless of text length. Columns must be below ``2 ** column_bits``.
        """
        keys = np.sort(rows.astype(np.int64) << column_bits | columns.astype(np.int64))
        starts = run_starts(keys)
        unique_keys = keys[starts]
        counts = np.diff(starts, append=len(keys))
        freqs = counts / np.bincount(rows, minlength=height)[unique_keys >> column_bits]
        return cls(
            unique_keys >> column_bits,
            unique_keys & ((1 << column_bits) - 1),
            np.sqrt(freqs),
            height,
        )

    @classmethod
    def stacked(cls, matrices: list[SparseMatrix]) -> SparseMatrix:
        row_offsets = offsets(np.array([matrix.height for matrix in matrices]))
        return cls(
            np.concatenate(
                [matrix.rows + offset for matrix, offset in zip(matrices, row_offsets)]
            ),
            np.concatenate([matrix.columns for matrix in matrices]),
            np.concatenate([matrix.values for matrix in matrices]),
            row_offsets[-1],
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        return sum_by_group(self.rows, self.values * vector[self.columns], self.height)

    def transposed_times(self, vector: np.ndarray, width: int) -> np.ndarray:
        return sum_by_group(self.columns, self.values * vector[self.rows], width)

    def compacted(self) -> tuple[SparseMatrix, np.ndarray]:
        """Drop empty columns and return the new matrix with its columns' original indices."""
        used_columns, columns = np.unique(self.columns, return_inverse=True)
        return SparseMatrix(self.rows, columns, self.values, self.height), used_columns


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum ``values`` by group id, returning a total for each of the ``num_groups`` groups."""
    return np.bincount(group_ids, values, num_groups).astype(float, copy=False)
