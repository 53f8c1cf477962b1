"""Byte-level BPE encoding and decoding as column functions, for vocabularies in the ``tokenizers`` JSON format.

Text is pre-tokenized into pieces, roughly words. Each piece starts as a doubly linked list of bytes, and a priority
queue of merge ranks selects the next adjacent pair to merge, so even a million-byte piece takes O(n log n) steps.
Decoding concatenates the tokens' byte strings. Neither operation requires a shuffle.

Null and empty texts encode to an empty array, and null ids decode to an empty string. Texts are never truncated.
Rows are processed independently, so duplicates, extra columns and empty tables need no special handling.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from hashlib import sha256
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from hoopline.llm.expressions import restore_columns, stash_columns

PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# About 90 MB per Python worker, retained while the worker is idle.
_MAX_REMEMBERED_PIECES = 400_000
_MAX_CACHED_PIECE_LENGTH = 40
_BATCH_SIZE = 512
_TOMBSTONE = -1


@dataclass(frozen=True)
class Tokenizer:
    """A broadcast vocabulary and the ids of its special tokens."""

    tables: Broadcast
    special_ids: dict[str, int]

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | Path, special_tokens: Sequence[str] = ()
    ) -> Tokenizer:
        """Load and broadcast a vocabulary file. Missing ``special_tokens`` are assigned the next available ids."""
        description = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(description)
        vocab = description["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        special_ids = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }
        for token in special_tokens:
            special_ids.setdefault(
                token, 1 + max(*vocab.values(), *special_ids.values())
            )
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        strings = {
            vocab[token]: token.translate(char_to_byte).encode("latin-1")
            for token in vocab.keys() - special_ids
        }
        strings |= {token_id: token.encode() for token, token_id in special_ids.items()}
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in description["model"]["merges"]
        ]
        tables = {
            "strings": [
                strings.get(token_id, b"") for token_id in range(max(strings) + 1)
            ],
            "byte_ids": [vocab[char] for char in alphabet],
            "merges": [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in merges
            ],
            "special_ids": special_ids,
            "too_new": _get_unsupported_unicode_chars(),
        }
        return cls(spark.sparkContext.broadcast(tables), special_ids)

    def codec(self) -> Codec:
        """Return this process's codec. It is stored in the broadcast value so its cache is reused across tasks."""
        tables = self.tables.value
        if "codec" not in tables:
            tables["codec"] = Codec(**tables)
        return tables["codec"]

    def encode(self, text: Column) -> Column:
        """Encode text to token ids. Special tokens in the text map to their ids; none are added automatically."""

        @F.arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for encoded in _encode_batches(batches, self.codec()):
                yield pa.array(encoded, pa.list_(pa.int32()))

        return bpe_encode(text.cast("binary"))

    def decode(self, token_ids: Column) -> Column:
        """Decode ids to text, including special tokens. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""

        @F.arrow_udf("string")
        def bpe_decode(rows: pa.Array) -> pa.Array:
            id_arrays = (
                row.values.drop_null().to_numpy() if row.is_valid else np.zeros(0, int)
                for row in rows
            )
            return pa.array(map(self.codec().decode, id_arrays), pa.string())

        return bpe_decode(token_ids)

    def round_trip(self, documents: DataFrame, *, keep_ids: bool = True) -> DataFrame:
        """Encode and decode each ``text`` in one Python worker, overwriting any existing output columns.

        Adds ``token_ids`` (if ``keep_ids`` is set), ``n_tokens``, ``ids_sha256`` of the ids as little-endian unsigned
        32-bit integers, and ``decoded_sha256`` of the decoded text as UTF-8.
        """
        fields = {"token_ids": "array<int>"} if keep_ids else {}
        fields |= {
            "n_tokens": "long",
            "ids_sha256": "string",
            "decoded_sha256": "string",
        }

        @F.arrow_udf(
            ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
        )
        def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = self.codec()
            for encoded in _encode_batches(batches, codec):
                results = {
                    "token_ids": encoded,
                    "n_tokens": [len(ids) for ids in encoded],
                    "ids_sha256": [
                        sha256(ids.astype("<u4")).hexdigest() for ids in encoded
                    ],
                    "decoded_sha256": [
                        sha256(codec.decode(ids).encode()).hexdigest()
                        for ids in encoded
                    ],
                }
                yield pa.record_batch(
                    {name: results[name] for name in fields}
                ).to_struct_array()

        result_df = stash_columns(documents, "text").withColumn(
            "trip", bpe_round_trip(F.col("text").cast("binary"))
        )
        return restore_columns(result_df.select("*", "trip.*"), *fields)


class Codec:
    """Encodes and decodes individual texts within a task."""

    def __init__(
        self,
        strings: list[bytes],
        byte_ids: list[int],
        merges: list[tuple[int, int, int]],
        special_ids: dict[str, int],
        too_new: str,
    ) -> None:
        self._strings = pa.array(strings, pa.large_binary())
        self._pieces = _PieceCache(byte_ids, merges)
        self._special_ids = special_ids
        longest_first = sorted(special_ids, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._piece = regex.compile(PRETOKENIZE_PATTERN)
        self._too_new = frozenset(too_new)
        self._as_punctuation = dict.fromkeys(map(ord, too_new), "!")

    def encode(self, text: str) -> np.ndarray:
        parts = self._special.split(text)
        parts[::2] = map(self.encode_ordinary, parts[::2])
        parts[1::2] = ([self._special_ids[token]] for token in parts[1::2])
        return np.concatenate(parts, dtype=np.int32)

    def encode_ordinary(self, text: str) -> np.ndarray:
        """Encode text to token ids, treating special tokens as ordinary text."""
        if text.isascii() or self._too_new.isdisjoint(text):
            pieces = self._piece.findall(text, concurrent=False)
        else:
            matches = self._piece.finditer(text.translate(self._as_punctuation))
            pieces = (text[match.start() : match.end()] for match in matches)
        return np.frombuffer(b"".join(map(self._pieces.__getitem__, pieces)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        strings = self._strings.take(ids[(ids >= 0) & (ids < len(self._strings))])
        # Arrow stores the selected strings contiguously, so the data buffer is already their concatenation.
        return str(
            strings.buffers()[2][: strings.total_values_length], "utf-8", "replace"
        )


class _PieceCache(dict):
    """Maps pieces to packed token ids, computed on demand. Caches a bounded number of short pieces."""

    def __init__(self, byte_ids: list[int], merges: list[tuple[int, int, int]]) -> None:
        self._byte_ids = byte_ids
        # Keyed by left, then right symbol. The rank is stored in the high bits, so adding a position gives a heap key.
        self._ranks = defaultdict(dict)
        for rank, (left, right, _) in enumerate(merges, 1):
            self._ranks[left][right] = rank << 32
        self._merged = [_TOMBSTONE, *(merged for _, _, merged in merges)]

    def __missing__(self, piece: str) -> bytes:
        packed = array(
            "i", self._merge([self._byte_ids[byte] for byte in piece.encode()])
        ).tobytes()
        if len(self) >= _MAX_REMEMBERED_PIECES:
            # Frequent pieces tend to be cached early, so evict the newest quarter of the entries.
            for _ in range(_MAX_REMEMBERED_PIECES // 4):
                self.popitem()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = packed
        return packed

    def _merge(self, symbols: list[int]) -> list[int]:
        """Merge adjacent symbols in rank order, leftmost first. A trailing tombstone is the sentinel for both ends."""
        ranks, size = self._ranks, len(symbols)
        heap = [
            rank + left
            for left in range(size - 1)
            if (rank := ranks[symbols[left]].get(symbols[left + 1]))
        ]
        heapify(heap)
        next_index = list(range(1, size + 1))
        prev_index = list(range(-1, size))
        symbols.append(_TOMBSTONE)
        while heap:
            entry = heappop(heap)
            left = entry & 0xFFFFFFFF
            right = next_index[left]
            if ranks[symbols[left]].get(symbols[right]) != entry - left:
                continue  # Stale entry: one of the two symbols has been merged since it was pushed.
            merged = symbols[left] = self._merged[entry >> 32]
            symbols[right] = _TOMBSTONE
            before = prev_index[left]
            after = next_index[right]
            next_index[left], prev_index[after] = after, left
            if rank := ranks[symbols[before]].get(merged):
                heappush(heap, rank + before)
            if rank := ranks[merged].get(symbols[after]):
                heappush(heap, rank + left)
        return [symbol for symbol in symbols if symbol != _TOMBSTONE]


def _encode_batches(
    batches: Iterator[pa.Array], codec: Codec
) -> Iterator[list[np.ndarray]]:
    """Encode UTF-8 texts, yielding token ids in chunks of at most ``_BATCH_SIZE`` rows."""
    for batch in batches:
        for start in range(0, len(batch), _BATCH_SIZE):
            texts = batch.slice(start, _BATCH_SIZE).to_pylist()
            yield [
                codec.encode((text or b"").decode(errors="replace")) for text in texts
            ]


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if printable, otherwise the next code point from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(fallback_code_points))
        for byte in range(256)
    ]


@cache
def _get_unsupported_unicode_chars() -> str:
    """Return letters and digits newer than the Unicode version of ``tokenizers``, which it splits as punctuation."""
    alphanumeric = r"[\p{L}\p{N}]"
    alphanumeric_chars = regex.findall(
        alphanumeric, "".join(map(chr, range(sys.maxunicode + 1)))
    )
    unassigned_chars = "".join(
        char for char in alphanumeric_chars if unicodedata.category(char) == "Cn"
    )
    return "".join(
        unmatched
        for unmatched, _ in Split(Regex(alphanumeric), "removed").pre_tokenize_str(
            unassigned_chars
        )
    )


def _check_supported(description: dict) -> None:
    model = description["model"]
    pre_tokenizer = description["pre_tokenizer"] or {}
    unsupported_options = [
        description["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in description["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only plain byte-level BPE is supported, without normalising, affixes or dropout"
        )
