"""Allow or block pages by URL, using only column expressions.

Each page's canonical URL is probed against a blocked Bloom filter built from the blocklist. This rules out nearly all
unlisted pages during the scan, and an exact hash join with the blocklist removes the false positives. Host and path
prefix rules take precedence over the blocklist.

Page rows are wide, so shuffling them is avoided where possible. As long as the rules and the filter are small enough
to broadcast, only the candidate matches for a large blocklist are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    flatten,
    greatest,
    length,
    lit,
    nullif,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    zeroifnull,
)

from genosieve.errors import InputError
from genosieve.llm.bloom import KEYS_PER_BLOCK, BlockedBloomFilter
from genosieve.llm.frames import materialize_and_free_shuffle, unique_column_name

HOST_PATTERN = r"://([^/?#]*)"
PATH = r"://[^/?#]*([^?#]*)"
QUERY_PATTERN = r"://[^?#]*(?:\?([^#]*))?"
# Query parameters that track the traffic source and do not affect the page content.
TRACKING_PARAMETER_PATTERN = r"^(?:utm_\w+|gclid|fbclid|msclkid)(?:=|$)"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Broadcast threshold for each of the rules and the blocklist, estimated as text size plus `ENTRY_ROW_BYTES` per row.
BROADCAST_BYTES = 16 << 20
ENTRY_ROW_BYTES = 64
# If no host exceeds this limit, each page scans its host's rules linearly. Otherwise, rules are looked up by directory.
MAX_BROADCAST_RULES_PER_HOST = 64


def url_host(url: Column) -> Column:
    """Extract the host, from the first "://" up to "/", "?" or "#", lowercasing A-Z. Empty if there is no "://"."""
    return translate(
        _extract_url_part(url, HOST_PATTERN), UPPER_CASE, UPPER_CASE.lower()
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to "?" or "#"."""
    return _extract_url_part(url, PATH)


def canonicalize_url(url: Column) -> Column:
    """Normalize a URL so that equivalent URLs compare equal.

    Strips the scheme, user info, "www.", default port, trailing dot or slash, fragment and tracking parameters, and
    sorts the remaining query parameters.
    """
    host = regexp_replace(
        url_host(url), r"^(?:[^@]*@)?(?:www\.)?|\.?(?::80|:443)?\z", ""
    )
    path = regexp_replace(regexp_replace(url_path(url), "/+", "/"), r"/\z", "")
    parameters = F.filter(
        split(_extract_url_part(url, QUERY_PATTERN), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return concat_ws("?", concat(host, path), query)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame | None = None,
    keys_per_block: int = KEYS_PER_BLOCK,
) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` ("allow" or "block") columns based on each row's `url`.

    `rules` has `host`, `path` and `verdict` columns. A rule matches its host and all subdomains when its path is a
    prefix of the URL's path. The longest matching rule applies, with ties resolved in favor of "block", and its host
    and path are reported in `rule`. If no rule matches, a page is blocked when its canonical URL equals that of a
    `url` in `blocked_urls`, and allowed otherwise.

    A URL that is null or lacks "://" gets an empty host and path and is allowed. Entries without a host are ignored,
    a rule with a null path matches every path, and an invalid verdict raises `InputError`. Duplicate entries have no
    effect, and duplicate pages are preserved. Existing columns with the output names are overwritten. Empty input
    produces empty output.
    """
    url = col("url").cast("string")
    rule_col = unique_column_name(pages, "_ruling")
    blocklisted_col = unique_column_name(pages, "_listed")
    with_rule = _with_matching_rule(
        pages.withColumns({"host": url_host(url), "path": url_path(url)}),
        rules,
        rule_col,
    )
    if blocked_urls is None:
        flagged = with_rule.withColumn(blocklisted_col, lit(False))
    else:
        flagged = _with_blocklist_flag(
            with_rule, blocked_urls, blocklisted_col, keys_per_block
        )
    blocklist_verdict = when(col(blocklisted_col), "block").otherwise("allow")
    outputs = {
        "rule": col(rule_col)["rule"],
        "verdict": coalesce(col(rule_col)["verdict"], blocklist_verdict),
    }
    return flagged.withColumns(outputs).drop(rule_col, blocklisted_col)


def _with_blocklist_flag(
    pages: DataFrame, blocked_urls: DataFrame, name: str, keys_per_block: int
) -> DataFrame:
    """Add a boolean column `name` indicating whether the page's canonical URL is on the blocklist."""
    url = col("url").cast("string")
    entries = materialize_and_free_shuffle(
        blocked_urls.filter(url_host(url) != "")
        .select(canonicalize_url(url).alias("key"))
        .distinct()
    )
    num_entries, size_bytes = entries.agg(
        F.count("*"), _estimate_table_bytes("key")
    ).first()
    key_col = unique_column_name(pages, "_key")
    candidate_col = unique_column_name(pages, "_passes")
    keyed = pages.withColumn(key_col, when(col("host") != "", canonicalize_url(url)))
    probed = BlockedBloomFilter.of(entries, num_entries, keys_per_block).probe(
        keyed, col(key_col), candidate_col
    )

    blocklist = entries.toDF(name)
    join_condition = when(col(candidate_col), col(key_col)) == col(name)
    if size_bytes <= BROADCAST_BYTES:
        joined = probed.join(broadcast(blocklist), join_condition, "left")
    else:
        joined_candidates = probed.filter(col(candidate_col)).join(
            blocklist.hint("shuffle_hash"), join_condition, "left"
        )
        joined = joined_candidates.union(
            probed.filter(~col(candidate_col)).select("*", lit(None))
        )
    return joined.withColumn(name, col(name).isNotNull()).drop(key_col, candidate_col)


def _with_matching_rule(pages: DataFrame, rules: DataFrame, name: str) -> DataFrame:
    """Add a struct column `name` with the `rule` and `verdict` of the best match for `host` and `path`, or null."""
    entries = materialize_and_free_shuffle(_build_rule_entries(rules))
    is_valid = col("ruling.verdict").isin("allow", "block").eqNullSafe(True)
    host_stats = entries.groupBy("domain").agg(
        F.count("*").alias("rules"),
        _estimate_table_bytes("domain", "prefix", "ruling.rule").alias("bytes"),
        F.max(regexp_count("prefix", lit("/"))).alias("depth"),
        count_if(~is_valid).alias("invalid"),
    )
    num_labels = regexp_count("domain", lit(r"\.")) + 1
    aggregates = (
        F.sum("invalid"),
        F.sum("bytes"),
        F.max("rules"),
        F.max(num_labels),
        F.max("depth"),
    )
    num_invalid, size_bytes, max_rules, max_labels, max_depth = host_stats.agg(
        *map(zeroifnull, aggregates)
    ).first()
    if num_invalid:
        raise InputError(
            f'{num_invalid} URL rules have a verdict other than "allow" or "block"'
        )
    if size_bytes <= BROADCAST_BYTES and max_rules <= MAX_BROADCAST_RULES_PER_HOST:
        return _match_rules_by_host(pages, entries, name, max_labels)
    return _match_rules_by_path_prefix(pages, entries, name, max_labels, max_depth)


def _build_rule_entries(rules: DataFrame) -> DataFrame:
    """Return each rule's `domain`, path `prefix` and `ruling` struct. The greatest `ruling` takes precedence."""
    domain = translate("host", UPPER_CASE, UPPER_CASE.lower())
    prefix = coalesce("path", lit(""))
    rule = concat(domain, prefix)
    rule_struct = struct(length(rule).alias("length"), "verdict", rule.alias("rule"))
    return (
        rules.filter(col("host") != "")
        .select(domain, prefix, rule_struct)
        .toDF("domain", "prefix", "ruling")
        .distinct()
    )


def _match_rules_by_host(
    pages: DataFrame, entries: DataFrame, name: str, max_labels: int
) -> DataFrame:
    """Match rules without shuffling pages, by probing one broadcast table of per-host rules for each host suffix."""
    host_rules_col = unique_column_name(pages, "_own")
    rules_by_host = entries.groupBy("domain").agg(
        collect_list(struct("prefix", "ruling")).alias("rules")
    )
    broadcast_rules = broadcast(rules_by_host.select(struct("*").alias(host_rules_col)))
    matching_rules = F.filter(
        col(host_rules_col)["rules"],
        lambda rule: col("path").startswith(rule["prefix"]),
    )
    with_rule = pages.withColumn(name, lit(None))
    for num_labels in range(1, max(max_labels, 1) + 1):
        joined = with_rule.join(
            broadcast_rules,
            substring_index("host", ".", -num_labels) == col(host_rules_col)["domain"],
            "left",
        )
        with_rule = joined.withColumn(
            name, greatest(name, array_max(matching_rules["ruling"]))
        ).drop(host_rules_col)
    return with_rule


def _match_rules_by_path_prefix(
    pages: DataFrame, entries: DataFrame, name: str, max_labels: int, depth: int
) -> DataFrame:
    """Match any number of rules with a Bloom-filtered join, keyed on the host and the path up to its last slash."""
    keyed_rules = entries.withColumn(
        "key", concat("domain", regexp_extract("prefix", "(?s)^.*/", 0))
    )
    keys = _candidate_rule_keys(col("host"), col("path"), max_labels, depth)
    lookups = pages.select("host", "path", explode(keys).alias("key"))
    candidates, _ = BlockedBloomFilter.of(keyed_rules, entries.count()).split(
        lookups, col("key")
    )
    matches = candidates.join(keyed_rules, "key").filter(
        col("path").startswith(col("prefix"))
    )
    best_matches = (
        matches.groupBy("host", "path")
        .agg(F.max("ruling").alias("ruling"))
        .select(struct("*").alias(name))
    )
    join_condition = (col("host") == col(name)["host"]) & (
        col("path") == col(name)["path"]
    )
    return pages.join(best_matches, join_condition, "left").withColumn(
        name, col(name)["ruling"]
    )


def _estimate_table_bytes(*text_cols: str) -> Column:
    return zeroifnull(F.sum(octet_length(concat_ws("", *text_cols)) + ENTRY_ROW_BYTES))


def _candidate_rule_keys(
    host: Column, path: Column, max_labels: int, depth: int
) -> Column:
    """Combine every host suffix of up to `max_labels` labels with every directory prefix of up to `depth` slashes."""
    domains = [
        substring_index(host, ".", -count) for count in range(1, max(max_labels, 1) + 1)
    ]
    prefixes = [
        lit(""),
        *(
            concat(substring_index(path, "/", count), lit("/"))
            for count in range(1, depth + 1)
        ),
    ]
    distinct_prefixes = array_distinct(array(*prefixes))
    return flatten(
        transform(
            array_distinct(array(*domains)),
            lambda domain: transform(
                distinct_prefixes, lambda prefix: concat(domain, prefix)
            ),
        )
    )


def _extract_url_part(url: Column, pattern: str) -> Column:
    return regexp_extract(coalesce(url, lit("")), pattern, 1)
