"""Allow or block URLs using host suffix and path prefix rules."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    expr,
    from_json,
    inline,
    left,
    length,
    lit,
    octet_length,
    raise_error,
    regexp_extract,
    replace,
    sha2,
    struct,
    substring,
    to_json,
    translate,
    when,
)

from tracetally.llm.common.documents import KEYED_ROW_BYTES, materialize_for_join
from tracetally.storage import create_intermediate_folder

VERDICTS = ("allow", "block")
# Rule size limits. These bound the number of lookup expressions per URL.
MAX_HOST_LABELS = 127
MAX_PATH_CHARS = 2048

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Classify ``pages (page_id, url)`` using ``rules (host, path, verdict)``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest matching rule takes precedence; ties go to the longer host, then to ``block``.

    Each URL is expanded into the "host suffix + path prefix" expressions that could equal a rule.
    These are equi-joined to the rules on the first ``prefix_bytes`` bytes of their SHA-256, and
    the full digests confirm a match, so the work per URL does not grow with the number of rules.

    Returns one row per page, including duplicates and null ids: ``page_id``, ``host`` (from the
    first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased), ``path`` (from there up to ``?``
    or ``#``), ``rule`` (host and path of the best match, or null) and ``verdict`` (its verdict,
    or ``default``). A URL that is null or has no ``://`` has an empty host and path.
    Rules with a null host or verdict are ignored, and a null path matches all paths. Other columns
    are ignored, and empty input gives an empty result.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            f"default must be one of {VERDICTS}, and prefix_bytes from 1 to 7"
        )
    hashed_rules_df = _hash_rules(rules, prefix_bytes)
    url = coalesce("url", lit(""))
    page = struct(
        "page_id",
        _lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    parsed_df = pages.select(page.alias("page"))
    candidates_df = _build_lookup_digests(parsed_df, hashed_rules_df).join(
        hashed_rules_df, _digest_prefix(col("digest"), prefix_bytes) == col("prefix")
    )
    match_precedence = when(col("digest") == col("rule_digest"), col("precedence"))
    best_matches_df = candidates_df.groupBy("page").agg(
        F.max(match_precedence).alias("winner")
    )
    return parsed_df.join(best_matches_df, "page", "left").select(
        "page.*",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Return each rule's digest, join key, label count, path length and precedence struct."""
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    rule_text = concat(host, path)
    num_labels = _label_count(host)
    is_valid = (
        col("verdict").isin(*VERDICTS)
        & (num_labels <= MAX_HOST_LABELS)
        & (length(path) <= MAX_PATH_CHARS)
    )
    verdict = when(is_valid, col("verdict")).otherwise(
        raise_error(
            concat(lit("URL rule is too long or has an unknown verdict: "), rule_text)
        )
    )
    hashed_df = rules.dropna(subset=["host", "verdict"]).select(
        _digest_prefix(_digest(host, path), prefix_bytes).alias("prefix"),
        _digest(host, path).alias("rule_digest"),
        num_labels.alias("labels"),
        length(path).alias("chars"),
        struct(
            length(rule_text).alias("length"),
            length(host).alias("host_length"),
            verdict.alias("verdict"),
            rule_text.alias("rule"),
        ).alias("precedence"),
    )
    row_bytes = 2 * KEYED_ROW_BYTES + octet_length("precedence.rule")
    return materialize_for_join(
        hashed_df,
        create_intermediate_folder(rules.sparkSession, "url-rules"),
        row_bytes,
    )


def _build_lookup_digests(
    parsed_df: DataFrame, hashed_rules_df: DataFrame
) -> DataFrame:
    """Hash each page's URL truncated to each distinct rule shape (host labels, path length)."""
    shapes_json = hashed_rules_df.agg(
        to_json(collect_set(struct("labels", "chars")))
    ).first()[0]
    exploded_shapes = inline(
        from_json(lit(shapes_json), "array<struct<labels int, chars int>>")
    )
    host = col("page.host")
    path = col("page.path")
    host_suffix = expr("substring_index(page.host, '.', -labels)")
    return (
        parsed_df.select("page", exploded_shapes)
        .filter((col("labels") <= _label_count(host)) & (col("chars") <= length(path)))
        .select("page", _digest(host_suffix, left(path, col("chars"))).alias("digest"))
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _label_count(host: Column) -> Column:
    return length(host) - length(replace(host, lit("."))) + 1


def _digest(host: Column, path: Column) -> Column:
    # A URL's host and path never contain "#", so it is an unambiguous delimiter.
    return sha2(concat(host, lit("#"), path), 256)


def _digest_prefix(digest: Column, prefix_bytes: int) -> Column:
    return conv(substring(digest, 1, 2 * prefix_bytes), 16, 10).cast("bigint")
