"""Rule-based quality filtering: remove non-prose lines, then reject documents that lose too much text as a result.

Implemented entirely as per-row column expressions, with no shuffle or Python UDFs. The worst-case cost is
O(n log n) in the number of words in a document.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    floor,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    right,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from genosieve.llm.frames import text_or_empty, with_struct_fields
from genosieve.llm.words import WORD_PATTERN, extract_words

REPEAT_WINDOW = 5
SYMBOL = r"[#*$%&|<>]"
# Terminal punctuation at the end of a word, optionally inside quotes. Scripts without spaces use their own terminators.
SENTENCE_END = r"""[.!?…।؟]["'”’»)\]]*(?:\s|$)|[。！？]"""
# Runs of two or more symbols that appear singly, if at all, in prose.
DECORATIVE_PUNCTUATION = r"[#*$%&|<>!?~^=+_]{2,}"
MENU_SEPARATOR = r"[|•›]|\s[>»·/]\s"
# Lowercase boilerplate phrases. Menu phrases must match a whole line; notice phrases match anywhere in a short line.
MENU_PHRASES = (
    *(
        "home",
        "menu",
        "search",
        "log in",
        "sign in",
        "sign up",
        "register",
        "about us",
        "contact us",
    ),
    *(
        "next",
        "previous",
        "next page",
        "previous page",
        "read more",
        "back to top",
        "skip to content",
        "share this",
    ),
)
NOTICE_PHRASES = (
    *(
        "all rights reserved",
        "privacy policy",
        "cookie policy",
        "terms of use",
        "terms of service",
    ),
    *(
        "uses cookies",
        "use cookies",
        "use of cookies",
        "enable javascript",
        "subscribe to our",
        "lorem ipsum",
    ),
)
LINE_RULES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class CleaningRules:
    """Thresholds for line and document filtering. Shares are fractions of the character count."""

    # A line with two or more separators is a menu if its average item length is at most this.
    menu_item_chars: int = 30
    # Maximum length of a notice. Longer lines containing a notice phrase are treated as prose.
    notice_chars: int = 200
    # Maximum fraction of a line that may follow its last sentence terminator.
    max_unfinished_share: float = 0.5
    max_ornament_share: float = 0.1
    # Maximum fraction of a document that the line rules may remove.
    max_lost_share: float = 0.5
    min_words: int = 10
    max_repeat_percent: int = 20


def apply_quality_rules(
    docs_df: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Evaluate each row's `text` and add the following columns, replacing any with the same names.

    Document metrics: `n_words`; `word_chars`; `n_symbols`; `n_dup_lines`, the number of non-blank lines that duplicate
    an earlier line; `n_repeat_words`, the number of words covered by repeated 5-grams; and `base_failed`, true if there
    are too few words or too many repeated words.

    Line rule results: `navigation_lines`, `boilerplate_lines` and `punctuation_lines` count lines by the first rule
    they fail; `clean_text` is the text without those lines; `lost_share` is the fraction of line characters removed.
    Blank lines are always retained. `kept` is true if the base rules pass and `lost_share` is within its threshold.

    Null text is treated as empty and fails. Rows are evaluated independently, so duplicate rows get identical results
    and nulls in other columns have no effect. Empty input returns an empty DataFrame.
    """
    text = text_or_empty()
    word_counts_df = with_struct_fields(
        docs_df, _let(extract_words(text), _word_counts)
    )
    cleaned_df = with_struct_fields(
        word_counts_df,
        _let(split(text, "\n"), lambda lines: _evaluate_line_rules(lines, rules)),
    )
    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    return cleaned_df.withColumns(
        {
            "n_symbols": _count_matching_chars(text, f"{SYMBOL}+").cast("long"),
            "base_failed": base_failed,
            "kept": ~base_failed & (col("lost_share") <= rules.max_lost_share),
        }
    )


def failed_line_rule(line: Column, rules: CleaningRules = CleaningRules()) -> Column:
    """Return the first rule in `LINE_RULES` that the line fails, or null if it passes them all."""
    line_length = length(line)
    is_menu = _let(
        regexp_count(line, lit(MENU_SEPARATOR)).cast("long"),
        lambda num_separators: (num_separators >= 2)
        & (line_length <= (num_separators + 1) * rules.menu_item_chars),
    )
    is_short = line_length <= rules.notice_chars
    is_link = is_short & line.rlike(rf"(?i)^\W*(?:{'|'.join(MENU_PHRASES)})\W*$")
    is_notice = is_short & line.rlike(f"(?i){'|'.join(NOTICE_PHRASES)}")
    suffix = right(
        rtrim(line), floor(line_length * rules.max_unfinished_share).cast("int") + 1
    )
    has_bad_punctuation = ~suffix.rlike(SENTENCE_END) | (
        _count_matching_chars(line, DECORATIVE_PUNCTUATION)
        > line_length * rules.max_ornament_share
    )
    return (
        when(~line.rlike(WORD_PATTERN), None)
        .when(is_menu | is_link, "navigation")
        .when(is_notice, "boilerplate")
        .when(has_bad_punctuation, "punctuation")
    )


def _evaluate_line_rules(lines: Column, rules: CleaningRules) -> Column:
    def summarise(failures: Column) -> Column:
        valid_lines = F.filter(lines, lambda _, i: failures[i].isNull())
        lost_share = 1 - try_divide(
            length(concat_ws("", valid_lines)), length(concat_ws("", lines))
        )
        non_blank_lines = F.filter(lines, lambda line: line.rlike(WORD_PATTERN))
        return struct(
            _let(non_blank_lines, _count_duplicates).cast("long").alias("n_dup_lines"),
            *(
                (size(lines) - size(array_remove(failures, rule))).alias(
                    f"{rule}_lines"
                )
                for rule in LINE_RULES
            ),
            concat_ws("\n", valid_lines).alias("clean_text"),
            coalesce(lost_share, lit(0.0)).alias("lost_share"),
        )

    return _let(transform(lines, lambda line: failed_line_rule(line, rules)), summarise)


def _word_counts(words: Column) -> Column:
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    ngram_hashes = transform(
        starts,
        lambda start: xxhash64(
            *(words[start + offset] for offset in range(REPEAT_WINDOW))
        ),
    )
    num_repeated_words = when(
        size(words) > REPEAT_WINDOW, _let(ngram_hashes, _count_words_in_repeated_ngrams)
    ).otherwise(0)
    return struct(
        size(words).cast("long").alias("n_words"),
        length(concat_ws("", words)).cast("long").alias("word_chars"),
        num_repeated_words.cast("long").alias("n_repeat_words"),
    )


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Count the words covered by n-grams with a duplicate hash. Sorting makes equal hashes adjacent."""

    def find_duplicate_positions(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                get(sorted_ngrams, i - 1)["hash"], get(sorted_ngrams, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["place"])

    def count_covered_words(positions: Column) -> Column:
        increments = transform(
            positions,
            lambda position, i: least(
                position - get(positions, i - 1), lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, words: acc + words)

    ngrams = transform(
        windows,
        lambda ngram_hash, position: struct(
            ngram_hash.alias("hash"), position.alias("place")
        ),
    )
    return when(_count_duplicates(windows) == 0, 0).otherwise(
        _let(_let(sort_array(ngrams), find_duplicate_positions), count_covered_words)
    )


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return length(text) - length(regexp_replace(text, pattern, ""))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Used directly in a lambda, it would be evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]
