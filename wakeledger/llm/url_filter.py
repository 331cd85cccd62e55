"""URL allowlist and blocklist filtering by host and path, using built-in functions and no join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from wakeledger.functions.values import array_literal
from wakeledger.llm.bloom_cascade import BloomCascade
from wakeledger.llm.documents import nest_document, unnest_document
from wakeledger.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matching ``rule`` and its ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased,
    and the path from there to the next ``?`` or ``#``. Both are empty for a null URL or one
    without ``://``. Rows are classified independently.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path; an empty or null path matches any path.
    The longest match (host plus path) wins, with ties going to the longer host. A rule listed with
    both verdicts blocks, and rules with no host or an unknown verdict are ignored. If no rule
    matches, ``rule`` is null and the verdict is ``default``.

    The rules are compiled into Bloom filter cascades that are exact for the given pages.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(
            f"the default verdict must be {ALLOW} or {BLOCK}, not {default}"
        )
    unique_rules_df = materialize(_deduplicate_rules(rules))
    url = coalesce("url", lit(""))
    parsed_df = nest_document(
        pages,
        host=_lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
        path=regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
    )
    candidate_keys = _build_candidate_rule_keys(unique_rules_df)
    rule_filter = BloomCascade.of(
        unique_rules_df, universe=parsed_df.select(explode(candidate_keys).alias("key"))
    )
    blocklist_filter = BloomCascade.of(
        unique_rules_df.filter("blocks"), universe=unique_rules_df
    )

    def get_precedence(key: Column) -> Column:
        return struct(
            length(key), length(substring_index(key, "/", 1)), key.alias("key")
        )

    rule = col("rule")
    verdict = (
        when(rule.isNull(), default)
        .when(blocklist_filter.holds(rule), BLOCK)
        .otherwise(ALLOW)
    )
    longest_match = array_max(
        transform(F.filter(candidate_keys, rule_filter.holds), get_precedence)
    )["key"]
    classified_df = parsed_df.withColumn("rule", longest_match).withColumn(
        "verdict", verdict
    )
    return unnest_document(classified_df, "host", "path", "rule", "verdict")


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Return one row per valid rule, with its host and path concatenated as ``key``.

    The key is unambiguous because a non-empty path starts with a slash.
    """
    path = coalesce("path", lit(""))
    is_valid = col("host").rlike("^[^/]+$") & path.rlike(r"^(/|\z)")
    return (
        rules.filter(is_valid & col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            concat(_lower_ascii(col("host")), path).alias("key"),
            size(split("host", r"\.")).alias("labels"),
            length(path).alias("path_length"),
        )
        .agg(bool_or(col("verdict") == BLOCK).alias("blocks"))
    )


def _build_candidate_rule_keys(unique_rules_df: DataFrame) -> Column:
    """Return the keys of all rules that could match a URL.

    The URL's host and path are truncated to each (label count, path length) found in the rules.
    """
    shapes = unique_rules_df.select("labels", "path_length").distinct().collect()
    return array_distinct(
        transform(
            array_literal(sorted(shapes), "array<int>"),
            lambda shape: concat(
                call_function("substring_index", col("host"), lit("."), -shape[0]),
                left("path", shape[1]),
            ),
        )
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
