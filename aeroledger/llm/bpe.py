"""Byte-level BPE: encoding by backtracking (see `backtracking`), and decoding through an offset table.

Neither encoding nor decoding requires a shuffle. The vocabulary is read on the driver and broadcast.
"""

import json
import os
import re
from collections.abc import Callable
from functools import cached_property, lru_cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from aeroledger.llm.backtracking import NO_TOKEN, BacktrackingEncoder
from aeroledger.llm.batches import (
    BroadcastModel,
    BatchTransform,
    to_list_array,
    to_binary_array,
    extend,
    list_offsets,
    lengths_to_offsets,
    concat_ranges,
    flatten_text_bytes,
)
from aeroledger.llm.words import is_whitespace

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Maximum number of segments whose pre-tokenization results are cached per worker.
SEGMENT_CACHE_SIZE = 200_000

# The last two UTF-8 bytes of each non-ASCII whitespace character, the highest of which is U+3000.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]
# A segment matching this pattern is a single piece and can skip pre-tokenization.
_LATIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
_IS_ALPHANUMERIC = np.array([bytes([code]).isalnum() for code in range(256)])
_IS_PUNCTUATION = (
    np.array([0x20 < code < 0x7F for code in range(256)]) & ~_IS_ALPHANUMERIC
)


class BytePairCodec:
    """Encoder and decoder for a byte-level BPE vocabulary, whose tokens use one character per byte."""

    def __init__(
        self,
        ids: dict[str, int],
        merges: list[tuple[str, str]],
        special_ids: dict[str, int],
    ) -> None:
        alphabet = _build_byte_alphabet()
        self._single_bytes = np.array([ids[char] for char in alphabet])
        self._merges = np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in merges]
        ).reshape(-1, 3)
        self._special_ids = {
            text.encode(): token for text, token in special_ids.items()
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if special_ids
            else None
        )

        token_bytes = {
            token: bytes(map(alphabet.get, text))
            for text, token in ids.items()
            if text not in special_ids
        }
        token_bytes |= {token: text for text, token in self._special_ids.items()}
        # Concatenated token bytes and their offsets. The last entry is an empty sentinel for unknown ids.
        self._offset_table = pa.array(
            [token_bytes.get(token, b"") for token in range(max(token_bytes) + 2)],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. Each distinct segment in the chunk is encoded only once."""
        data, offsets = flatten_text_bytes(texts)
        boundaries = self._segment_cuts(data, offsets)
        segments = to_binary_array(data, boundaries).dictionary_encode()
        dict_ids, dict_offsets = self._encode_segments(segments.dictionary)
        indices = segments.indices.to_numpy()
        counts = np.diff(dict_offsets)[indices]
        return to_list_array(
            dict_ids[concat_ranges(dict_offsets[indices], counts)],
            lengths_to_offsets(counts)[np.searchsorted(boundaries, offsets)],
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        unknown_id = len(self._offset_table) - 1
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        data, offsets = flatten_text_bytes(
            self._offset_table.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
        )
        texts = to_binary_array(data, offsets[list_offsets(id_lists)])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )

    def _segment_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the segment boundaries: byte offsets that no token can span, regardless of context.

        These are the start of a whitespace run, ASCII punctuation after an ASCII letter or digit, and both ends
        of a special token.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_space = is_whitespace(data)
        space_starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
        preceding_bytes = (
            data[space_starts - 2].astype(np.int32) << 8 | data[space_starts - 1]
        )
        is_boundary[
            space_starts[~np.isin(preceding_bytes, _UNICODE_SPACE_SUFFIXES)]
        ] = True
        punct_positions = np.flatnonzero(_IS_PUNCTUATION[data[1:]]) + 1
        is_boundary[punct_positions[_IS_ALPHANUMERIC[data[punct_positions - 1]]]] = True
        if self._special and self._special.search(data.data):
            for start, end in zip(offsets, offsets[1:]):
                for match in self._special.finditer(data.data, start, end):
                    is_boundary[match.start() : match.end()] = False
                    is_boundary[[match.start(), match.end()]] = True
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_segments(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all segments and their offsets."""
        data, offsets = flatten_text_bytes(segments)
        boundaries, special_by_offset = [], {}
        to_split = np.flatnonzero(
            pc.invert(
                pc.match_substring_regex(
                    segments.view(pa.large_string()), _LATIN_WORD_PATTERN
                )
            )
        )
        for start, segment in zip(
            offsets[to_split].tolist(),
            segments.take(to_split).to_numpy(zero_copy_only=False),
        ):
            if segment in self._special_ids:
                special_by_offset[start] = self._special_ids[segment]
            else:
                boundaries += accumulate(self._piece_lengths(segment), initial=start)
        boundaries = np.flatnonzero(
            np.bincount(np.append(offsets, np.array(boundaries, np.int64)))
        )
        is_ordinary = ~np.isin(boundaries[:-1], list(special_by_offset))
        tokens_by_start = self._encoder.encode(
            data, boundaries[:-1][is_ordinary], boundaries[1:][is_ordinary]
        )
        tokens_by_start[list(special_by_offset)] = list(special_by_offset.values())
        token_starts = np.flatnonzero(tokens_by_start != NO_TOKEN)
        return tokens_by_start[token_starts], np.searchsorted(token_starts, offsets)

    @cached_property
    def _encoder(self) -> BacktrackingEncoder:
        """The encoder, built lazily in the process that uses it because it is about 40 times the size of the vocabulary."""
        return BacktrackingEncoder(
            *flatten_text_bytes(self._offset_table), self._single_bytes, self._merges
        )

    @cached_property
    def _piece_lengths(self) -> Callable[[bytes], list[int]]:
        """A cached segment splitter. Uses the tokenizer's own regex, whose letter class depends on its Unicode version."""
        pre_tokenizer = ByteLevel(add_prefix_space=False)

        def get_piece_lengths(segment: bytes) -> list[int]:
            # Replace each invalid UTF-8 byte with one question mark to preserve byte lengths.
            text = (
                segment.decode(errors="surrogateescape")
                .encode(errors="replace")
                .decode()
            )
            return [len(piece) for piece, _ in pre_tokenizer.pre_tokenize_str(text)]

        return lru_cache(SEGMENT_CACHE_SIZE)(get_piece_lengths)


def read_codec(path: str | None = None) -> BytePairCodec:
    """Load a codec from a tokenizer JSON file, by default DEFAULT_VOCABULARY in the TOKENIZER_DIR directory.

    Truncation, padding and post-processing are ignored. Anything other than plain byte-level BPE raises ValueError.
    """
    spec = json.loads(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)).read_text(
            encoding="utf-8"
        )
    )
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    added_tokens = spec.get("added_tokens", [])
    merges = [
        tuple(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in model.get("merges", [])
    ]
    unsupported_features = [
        len(set(map("".join, merges))) < len(merges),
        model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel",
        spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(option)
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported_features):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return BytePairCodec(
        model["vocab"],
        merges,
        {token["content"]: token["id"] for token in added_tokens},
    )


def load_tokenizer(
    spark: SparkSession, path: str | None = None
) -> BroadcastModel[BytePairCodec]:
    """Load a tokenizer with `read_codec` and broadcast it, so executors do not need access to the file."""
    return BroadcastModel(spark, read_codec(path))


def make_encode_transform(
    tokenizer: BroadcastModel[BytePairCodec],
    text_col: str = "text",
    ids_col: str = "token_ids",
) -> BatchTransform:
    """Return `encode` as a batch transform that can share a Python worker with other transforms."""
    return BatchTransform(
        text_col, {ids_col: "array<int>"}, lambda texts: [tokenizer.get().encode(texts)]
    )


def make_decode_transform(
    tokenizer: BroadcastModel[BytePairCodec],
    ids_col: str = "token_ids",
    text_col: str = "text",
) -> BatchTransform:
    """Return `decode` as a batch transform that can share a Python worker with other transforms."""
    return BatchTransform(
        ids_col,
        {text_col: "string"},
        lambda id_lists: [tokenizer.get().decode(id_lists)],
    )


def encode(
    docs_df: DataFrame,
    tokenizer: BroadcastModel[BytePairCodec],
    text_col: str = "text",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Add the token ids of each row's text. Null or empty text yields an empty list, and no special tokens are added.

    A special token that appears literally in the text maps to its id. Rows are independent, so document ids are ignored.
    """
    return extend(docs_df, make_encode_transform(tokenizer, text_col, ids_col))


def decode(
    df: DataFrame,
    tokenizer: BroadcastModel[BytePairCodec],
    ids_col: str = "token_ids",
    text_col: str = "text",
) -> DataFrame:
    """Add the text decoded from each row's token ids, including special tokens.

    A null list yields an empty string, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    return extend(df, make_decode_transform(tokenizer, ids_col, text_col))


def _build_byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable non-space bytes keep their code point; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }
