"""Build filesystem-safe file names from data values such as sample IDs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    left,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    rtrim,
    sha2,
    substring,
    when,
)

MAX_NAME_BYTES = 255
DIGEST_LENGTH = 20


def is_too_long(stem: Column, suffix: str = "") -> Column:
    """Return whether the name exceeds `MAX_NAME_BYTES` and must be truncated by `safe_file_name`."""
    return octet_length(stem) + len(suffix.encode()) > MAX_NAME_BYTES


def safe_file_name(stem: Column, suffix: str = "") -> Column:
    """Replace separators and control characters in `stem` with "_" and append `suffix`.

    Names over 255 bytes are truncated at a character boundary and include a hash of the full stem to avoid collisions.
    """
    sanitized = regexp_replace(stem, r"[/\\:\p{Cntrl}]", "_")
    prefix_bytes = substring(
        sanitized.cast("binary"),
        1,
        MAX_NAME_BYTES - len(suffix.encode()) - DIGEST_LENGTH - 1,
    )
    valid_prefix = rtrim(
        make_valid_utf8(prefix_bytes.cast("string")), lit("\N{REPLACEMENT CHARACTER}")
    )
    truncated = concat_ws("-", valid_prefix, digest(stem))
    return concat(
        when(is_too_long(stem, suffix), truncated).otherwise(sanitized), lit(suffix)
    )


def digest(text: Column) -> Column:
    """Return the SHA-256 hex digest of `text`, truncated to `DIGEST_LENGTH` characters."""
    return left(sha2(text, 256), lit(DIGEST_LENGTH))
