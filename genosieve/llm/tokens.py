"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

import os
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from genosieve.errors import SettingsError
from genosieve.llm.arrays import lengths_to_offsets, pack, run_offsets, unpack
from genosieve.llm.span_cache import CACHE_BYTES, encode_with_cache, create_cache

# Input size per tokenizer call, small enough for the results to stay in the CPU cache until they are read.
BYTES_PER_ENCODE_CALL = 1024
# Texts are split before whitespace that follows non-whitespace, and before this punctuation when it follows a letter.
SPLIT_WHITESPACE = b" \n"
SPLIT_PUNCTUATION = b".,"
# Synthetic text that covers every kind of split point next to every character class.
PROBE_TEXT = "It's 12 345,6  o'clock.\n\n Née ΟΔΟΣ, e\u0301 \u0301a.b,'s (x).\n\ty\u00a0 \u2003  z... 中文 ?!\nend "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise SettingsError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


@dataclass(frozen=True)
class DocumentEncoder:
    """Tokenizes each text without special tokens and appends `end_id`.

    Most words in a corpus repeat, so texts are split into spans at boundaries where the tokenizer would split anyway,
    and each worker caches the token ids per span. Tokenizers that do not split at these boundaries receive whole texts.
    """

    shared: Broadcast
    end_id: int
    largest_id: int
    by_span: bool
    cache_bytes: int = CACHE_BYTES

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "DocumentEncoder":
        """Load a tokenizer file. Only the driver needs the file; executors receive a broadcast copy."""
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Without special tokens, a post-processor only shifts the token offsets.
        tokenizer.post_processor = None
        largest_id = max(end_id, *tokenizer.get_vocab().values())
        # Workers reuse broadcast values across tasks, so a cache stored in this list persists too.
        return cls(
            spark.sparkContext.broadcast((tokenizer, [])),
            end_id,
            largest_id,
            _splits_at_span_boundaries(tokenizer),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and offsets for a binary column of UTF-8 texts. Invalid bytes are decoded as U+FFFD."""
        tokenizer, caches = self.shared.value
        if not caches:
            caches.append(create_cache(self.largest_id, self.cache_bytes))
        data, text_offsets = unpack(texts, np.uint8)
        boundaries = _span_offsets(data, text_offsets) if self.by_span else text_offsets
        spans = pack(data, boundaries).dictionary_encode()
        encode_uncached = partial(
            _encode_concatenated if self.by_span else _encode_individually, tokenizer
        )
        token_ids, span_offsets = unpack(
            encode_with_cache(caches[0], spans.dictionary, encode_uncached).take(
                spans.indices
            ),
            np.uint32,
        )
        offsets = span_offsets[np.searchsorted(boundaries, text_offsets)]
        return np.insert(token_ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def _encode_individually(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encodings = (
        tokenizer.encode(text, add_special_tokens=False)
        for text in _decode_utf8(texts).to_pylist()
    )
    return pa.array(
        [np.array(encoding.ids, np.uint32).tobytes() for encoding in encodings],
        pa.binary(),
    )


def _encode_concatenated(tokenizer: Tokenizer, spans: pa.Array) -> pa.Array:
    """Encode spans like `_encode_individually`, but twice as fast, by concatenating them at valid split points."""
    spans = _decode_utf8(spans)
    data, offsets = unpack(spans, np.uint8)
    is_chunk_boundary = ~np.isin(
        offsets, _span_offsets(data, offsets[:1]), kind="table"
    )
    is_chunk_boundary[run_offsets(offsets[:-1] // BYTES_PER_ENCODE_CALL)] = True
    span_starts = lengths_to_offsets(pc.utf8_length(spans).to_numpy())

    token_ids, char_offsets, token_counts = [], [], []
    for chunk in pack(data, offsets[is_chunk_boundary]).cast(pa.string()).to_pylist():
        encoding = tokenizer.encode(chunk, add_special_tokens=False)
        token_ids += encoding.ids
        char_offsets += map(itemgetter(0), encoding.offsets)
        token_counts.append(len(encoding))
    token_starts = np.array(char_offsets, np.int64) + np.repeat(
        span_starts[is_chunk_boundary][:-1], token_counts
    )
    return pack(
        np.array(token_ids, np.uint32), np.searchsorted(token_starts, span_starts)
    )


def _decode_utf8(texts: pa.Array) -> pa.Array:
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode("utf-8", "replace") for text in texts.to_pylist()], pa.string()
        )


def _span_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    def look_behind(positions: np.ndarray, distance: int) -> np.ndarray:
        return data.take(positions - distance, mode="clip")

    whitespace_positions, punctuation_positions = (
        np.flatnonzero(np.logical_or.reduce([data == byte for byte in delimiters]))
        for delimiters in (SPLIT_WHITESPACE, SPLIT_PUNCTUATION)
    )
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2, or three starting with E1, E2 or E3.
    lead_bytes = look_behind(whitespace_positions, 3)
    follows_whitespace = (
        (look_behind(whitespace_positions, 1) <= 0x20)
        | (look_behind(whitespace_positions, 2) == 0xC2)
        | ((lead_bytes >= 0xE1) & (lead_bytes <= 0xE3))
    )
    previous_lower = look_behind(punctuation_positions, 1) | 0x20
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[whitespace_positions[~follows_whitespace]] = True
    is_boundary[
        punctuation_positions[
            (previous_lower >= ord("a")) & (previous_lower <= ord("z"))
        ]
    ] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _splits_at_span_boundaries(tokenizer: Tokenizer) -> bool:
    def split_into_spans(text: str) -> list[str]:
        data = np.frombuffer(text.encode(), np.uint8)
        return (
            pack(data, _span_offsets(data, np.array([0, len(data)])))
            .cast(pa.string())
            .to_pylist()
        )

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or getattr(tokenizer.model, "dropout", None):
        return False
    if any(
        token.rstrip
        or set(token.content.encode()) & set(SPLIT_WHITESPACE + SPLIT_PUNCTUATION)
        for token in added_tokens
    ):
        return False
    return pre_tokenize(PROBE_TEXT) == [
        part for span in split_into_spans(PROBE_TEXT) for part in pre_tokenize(span)
    ]
