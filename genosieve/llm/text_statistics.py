"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa

from genosieve.llm.arrays import owners, run_offsets
from genosieve.llm.words import Words, mix64

BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&@~^=+_\\/",
    "separators": b"|<>{}[]",
    "beyond_ascii": bytes(range(0x80, 0x100)),
}
SENTENCE_ENDS = np.frombuffer(b".!?\"'", np.uint8)
NGRAM_SIZES = (1, 2, 5)
STATISTICS = (
    *("words", "bytes_per_word", "words_per_line"),
    *(f"{name}_share" for name in BYTE_CLASSES),
    *(
        "sentence_end_share",
        "doubled_word_share",
        "unfinished_line_share",
        "repeated_line_share",
    ),
    *(
        f"{kind}_{width}gram_share"
        for width in NGRAM_SIZES
        for kind in ("repeated", "commonest")
    ),
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTICS` per UTF-8 text.

    Shares are fractions of the text's bytes or words. All values are 0 for an empty text.
    """
    words = Words.of(texts)
    rows = owners(words.offsets)

    def average_per_word(text_indices: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts)) / np.maximum(
            words.counts, 1
        )

    line_offsets = run_offsets(
        np.searchsorted(np.flatnonzero(words.data == ord("\n")), words.starts) + rows
    )
    line_rows = rows[line_offsets[:-1]]
    line_word_counts = np.diff(line_offsets)
    line_keys = words.rolling_hash(line_offsets[:-1], line_word_counts) ^ mix64(
        line_rows
    )
    is_duplicate_line = np.ones(len(line_rows), bool)
    is_duplicate_line[np.unique(line_keys, return_index=True)[1]] = False
    ends_sentence = np.isin(words.data[words.ends - 1], SENTENCE_ENDS)
    stats = {
        "words": words.counts,
        "bytes_per_word": average_per_word(rows, words.ends - words.starts),
        "words_per_line": words.counts
        / np.maximum(np.bincount(line_rows, minlength=len(texts)), 1),
        "sentence_end_share": average_per_word(rows, ends_sentence),
        "doubled_word_share": average_per_word(
            rows[1:], (np.diff(words.hashes) == 0) & (np.diff(rows) == 0)
        ),
        "unfinished_line_share": average_per_word(
            line_rows, line_word_counts * ~ends_sentence[line_offsets[1:] - 1]
        ),
        "repeated_line_share": average_per_word(
            line_rows, line_word_counts * is_duplicate_line
        ),
        **_byte_shares(words),
    }
    for width in NGRAM_SIZES:
        stats[f"repeated_{width}gram_share"], stats[f"commonest_{width}gram_share"] = (
            _ngram_repetition_shares(words, width)
        )
    return np.column_stack([stats[name] for name in STATISTICS]).astype(np.float32)


def _byte_shares(words: Words) -> dict[str, np.ndarray]:
    num_classes = len(BYTE_CLASSES) + 1
    byte_to_class = np.full(256, num_classes - 1, np.uint8)
    for class_id, class_bytes in enumerate(BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id
    sizes = np.diff(words.text_offsets)
    bin_indices = np.repeat(np.arange(len(sizes)) * num_classes, sizes)
    bin_indices += byte_to_class.take(words.data)
    counts = np.bincount(bin_indices, minlength=len(sizes) * num_classes).reshape(
        -1, num_classes
    )
    return {
        f"{name}_share": count / np.maximum(sizes, 1)
        for name, count in zip(BYTE_CLASSES, counts.T)
    }


def _ngram_repetition_shares(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's share of duplicate n-grams of `width` words, and the share of its most frequent n-gram."""
    window_starts, offsets = words.windows(width)
    rows, totals = owners(offsets), np.diff(offsets)
    # Put the text index in the high bits so that a single sort groups equal n-grams and preserves the text order.
    row_bits = len(totals).bit_length()
    keys = (rows.astype(np.uint64) << (64 - row_bits)) | (
        words.rolling_hash(window_starts, width) >> row_bits
    )
    group_offsets = run_offsets(np.sort(keys))
    max_counts = np.zeros(len(totals), np.int64)
    np.maximum.at(max_counts, rows[group_offsets[:-1]], np.diff(group_offsets))
    distinct_counts = np.bincount(rows[group_offsets[:-1]], minlength=len(totals))
    return (totals - distinct_counts) / np.maximum(totals, 1), max_counts / np.maximum(
        totals, 1
    )
