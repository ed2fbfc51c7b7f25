"""Vectorized text processing within a task, using size-limited chunks to bound memory usage."""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 2**21
WHITESPACE = r"\x20\x09-\x0D"

_SPACE = ord(" ")
# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else _SPACE for code in range(256)
).lower()


def sanitize_text(column_name: str = "text") -> Column:
    """Cast a column to the string form all operators use: nulls become empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col(column_name).cast("string"), lit("")))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spans_to_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand spans into a flat array of the indices they cover, in span order."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort the element-wise pairs of two arrays of unsigned 32-bit values."""
    packed = np.sort(left.astype(np.uint64) << 32 | right.astype(np.uint64))
    packed = np.concatenate([packed[:1], packed[1:][packed[1:] != packed[:-1]]])
    return (packed >> 32).astype(np.int64), (packed & 0xFFFFFFFF).astype(np.int64)


def splitmix64_finalize(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every input bit affects every output bit."""
    hashes = hashes ^ hashes >> 30
    hashes *= 0xBF58476D1CE4E5B9
    hashes ^= hashes >> 27
    hashes *= 0x94D049BB133111EB
    hashes ^= hashes >> 31
    return hashes


def _iter_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def chunked_udf(
    func: Callable[..., Sequence], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable:
    """Create an Arrow UDF that calls `func` on chunks of at most `chunk_bytes` of text.

    Texts are never split, so an oversized text gets its own chunk. `func` receives the texts, which must be non-null,
    and the corresponding rows of any additional columns. It returns one value of `return_type` per text.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[chunk] for column in columns))
            for chunk in _iter_chunks(columns[0], chunk_bytes)
        )
        return pa.chunked_array(
            [pa.array(result, arrow_type) for result in results], arrow_type
        ).combine_chunks()

    return arrow_udf(apply, return_type)


class TokenizedTexts:
    """A batch of texts as one flat word sequence, split on non-alphanumeric ASCII characters with A-Z lowercased.

    Word `i` is `vocabulary[codes[i]]`, and text `t` spans words `bounds[t]` to `bounds[t + 1]` (exclusive).
    """

    def __init__(self, texts: pa.Array):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        self._folded = b" ".join([b"", *encoded, b""]).translate(_NORMALIZATION_TABLE)
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in encoded]) + 1
        is_word_byte = np.frombuffer(self._folded, np.uint8) != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = boundaries[0::2]
        self._ends = boundaries[1::2]
        self.bounds: np.ndarray = np.searchsorted(self._starts, self._text_starts)

    @cached_property
    def _coded(self) -> pa.DictionaryArray:
        buffers = [
            lengths_to_offsets(self._ends - self._starts),
            self._folded.translate(None, b" "),
        ]
        words = pa.Array.from_buffers(
            pa.large_string(), len(self._starts), [None, *map(pa.py_buffer, buffers)]
        )
        return words.dictionary_encode()

    @cached_property
    def vocabulary(self) -> pa.Array:
        """The distinct words, in order of first occurrence."""
        return self._coded.dictionary

    @cached_property
    def codes(self) -> np.ndarray:
        """The index of each word in `vocabulary`."""
        return self._coded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, eight bytes at a time, without building `vocabulary`."""
        blocks = np.ndarray(
            len(self._folded), "<u8", self._folded + bytes(7), strides=1
        )

        def hash_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            excess_bytes = np.maximum(starts + 8 - ends, 0).view(np.uint64)
            return splitmix64_finalize(blocks[starts] << 8 * excess_bytes)

        hashes = hash_blocks(self._starts, self._ends)
        long_words = np.flatnonzero(self._ends - self._starts > 8)
        starts = self._starts[long_words]
        ends = self._ends[long_words]
        num_tail_blocks = (ends - starts - 1) // 8
        block_ids = spans_to_indices(np.ones_like(num_tail_blocks), num_tail_blocks)
        tail_hashes = hash_blocks(
            np.repeat(starts, num_tail_blocks) + 8 * block_ids,
            np.repeat(ends, num_tail_blocks),
        )
        hashes[long_words] += np.add.reduceat(
            splitmix64_finalize(tail_hashes + block_ids.view(np.uint64)),
            lengths_to_offsets(num_tail_blocks)[:-1],
        )
        return hashes

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def character_spans(
        self, text_index: int, word_starts: np.ndarray, word_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert half-open word ranges within one text to start and end offsets in code points."""
        byte_offset = self._text_starts[text_index]
        word_offset = self.bounds[text_index]
        text_bytes = np.frombuffer(self._folded, np.uint8)[
            byte_offset : self._text_starts[text_index + 1]
        ]
        continuations = np.flatnonzero(text_bytes & 0xC0 == 0x80)
        starts = self._starts[word_offset + word_starts] - byte_offset
        ends = self._ends[word_offset + word_ends - 1] - byte_offset
        return starts - np.searchsorted(continuations, starts), ends - np.searchsorted(
            continuations, ends
        )


def replace_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace each span in the text with `marker`, a format string that may reference span fields, e.g. "[{kind}]".

    Spans have a `start` and an exclusive `end` in code points. Overlapping spans produce a single marker.
    """

    def replace(original: str, row_spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in sorted(row_spans, key=lambda span: (span["start"], -span["end"])):
            if span["start"] >= cursor:
                parts += [original[cursor : span["start"]], marker.format(**span)]
            cursor = max(cursor, span["end"])
        return "".join([*parts, original[cursor:]])

    def replace_batch(texts: pa.Array, batch_spans: pa.Array) -> list[str]:
        return list(map(replace, texts.to_pylist(), batch_spans.to_pylist()))

    return chunked_udf(replace_batch, "string")(text, spans)
