"""Allow or block URLs using host-suffix and path-prefix rules.

Each URL is expanded into the lookup keys that a rule could match. These are joined to the rules on a SHA-256
prefix, and matches are verified against the full digest. The cost per URL therefore depends on the number
of distinct rule lengths rather than the number of rules.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    left,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
)

from rooftree.errors import ConfigError
from rooftree.functions.literals import bigint_array
from rooftree.llm.columns import or_empty, unique_column_name
from rooftree.operators.joins import join_many_to_one

VERDICTS = ("allow", "block")
PREFIX_BYTES = 4

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its best matching ``rule``, and the ``verdict``.

    A rule has a ``host``, a ``path`` and a ``verdict``. It matches that host and its subdomains if the URL's
    path starts with the rule's; a null path matches any path. The longest rule (host plus path) takes precedence.
    Ties go to the blocking rule, then the longer host. Unmatched URLs get a null rule and the ``default`` verdict.
    Rules with a missing host or unknown verdict are rejected, and duplicate rules are dropped.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path ends before ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. All rows are preserved,
    including duplicates. Other columns pass through, except that those named like the new ones are overwritten.
    """
    if default not in VERDICTS:
        raise ConfigError(f"the default verdict must be one of {VERDICTS}")
    rules = rules.select(
        _ascii_lower(or_empty("host")).alias("host"),
        or_empty("path").alias("path"),
        "verdict",
    ).distinct()
    label_counts, path_lengths = _collect_rule_lengths(rules)

    url = or_empty("url")
    parsed = pages.withColumns(
        {
            "host": _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
            "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
        }
    )
    # Truncate URLs to what the rules can match and classify each distinct key once. This also reduces skew from large sites.
    site_col = unique_column_name(parsed, "site")
    best_rule_col = unique_column_name(parsed, "winner")
    site_key = struct(
        substring_index("host", ".", -max(label_counts, default=0)).alias("host"),
        substring("path", 1, max(path_lengths, default=0)).alias("path"),
    )
    lookup_digests = _build_lookup_digests(
        parsed.select(site_key.alias("site")).distinct(), label_counts, path_lengths
    )
    best_rules = _select_best_rules(lookup_digests, rules, prefix_bytes).toDF(
        site_col, best_rule_col
    )

    joined = join_many_to_one(
        parsed.withColumn(site_col, site_key), best_rules, [site_col], "left"
    )
    verdict = coalesce(col(best_rule_col)["verdict"], lit(default))
    return joined.withColumns(
        {"rule": col(best_rule_col)["rule"], "verdict": verdict}
    ).drop(site_col, best_rule_col)


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _url_digest(host: Column | str, path: Column | str) -> Column:
    return unhex(sha2(concat(host, path), 256))


def _collect_rule_lengths(rules: DataFrame) -> tuple[list[int], list[int]]:
    """Validate the rules and return their distinct host label counts and path lengths."""
    is_valid = (
        col("host").rlike("^[^/]+$")
        & col("path").rlike("^(/|$)")
        & or_empty("verdict").isin(*VERDICTS)
    )
    label_counts, path_lengths, n_invalid = rules.agg(
        collect_set(size(split("host", r"\."))),
        collect_set(length("path")),
        count_if(~is_valid),
    ).first()
    if n_invalid:
        raise ConfigError(
            f"{n_invalid} rules lack a host, a path that starts with / or one of the verdicts {VERDICTS}"
        )
    return label_counts, path_lengths


def _build_lookup_digests(
    sites: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Return a ``digest`` for every combination of a site's host suffixes and path prefixes."""
    host = col("site.host")
    path = col("site.path")
    suffixes = transform(
        bigint_array(label_counts),
        lambda n: call_function("substring_index", host, lit("."), -n.cast("int")),
    )
    prefixes = transform(
        bigint_array(path_lengths), lambda n: left(path, n.cast("int"))
    )
    return (
        sites.withColumn("suffix", explode(array_distinct(suffixes)))
        .withColumn("start", explode(array_distinct(prefixes)))
        .select("site", _url_digest("suffix", "start").alias("digest"))
    )


def _select_best_rules(
    lookup_digests: DataFrame, rules: DataFrame, prefix_bytes: int
) -> DataFrame:
    """Return the highest-precedence rule for each ``site`` that matches at least one."""
    rule = concat("host", "path")
    prefix = substring("digest", 1, prefix_bytes)
    precedence_key = struct(
        length(rule).alias("length"),
        "verdict",
        length("host").alias("host_length"),
        rule.alias("rule"),
        "digest",
    )
    hashed_rules = rules.withColumn("digest", _url_digest("host", "path"))
    rules_by_prefix = hashed_rules.groupBy(prefix.alias("prefix")).agg(
        collect_list(precedence_key).alias("rules")
    )
    candidates = join_many_to_one(
        lookup_digests.withColumn("prefix", prefix), rules_by_prefix, ["prefix"]
    )
    matches = candidates.withColumn("hit", explode("rules")).where(
        col("hit.digest") == col("digest")
    )
    return matches.groupBy("site").agg(F.max("hit"))
