"""URL allowlist and blocklist rules, matched on hashes of host suffixes and path prefixes.

Each URL is expanded into candidate lookup expressions, such as ``example.org/en/`` and ``org/``.
These are equi-joined to the rules on a prefix of their SHA-256 digests, and each match is then
verified against the full digest. Only built-in Spark SQL functions are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    isnotnull,
    left,
    length,
    lit,
    raise_error,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from tallyweir.llm.identity import quoted
from tallyweir.operators.skew import broadcast_if_small

ALLOW, BLOCK = "allow", "block"

# Maximum hostname length and a common URL length limit. These bound the number of distinct rule
# shapes (host label count, path length) collected to the driver.
MAX_HOST_CHARS, MAX_PATH_CHARS = 253, 2048

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    key: str = "page_id",
    prefix_bytes: int = 4,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns, replacing any existing ones.

    The host follows the first ``://`` in ``url`` and is ASCII-lowercased; the path ends at ``?`` or
    ``#``. Both are empty if the URL is null or has no ``://``. URL length is not limited.

    A rule (``host``, ``path``, ``verdict``) matches its host and any subdomain when its path is a
    prefix of the URL's path. The longest rule takes precedence; ties go to block rules, then to the
    lexicographically last rule. A null path is treated as empty, and rules missing a host or verdict
    are ignored. If no rule matches, ``rule`` is null and ``verdict`` is ``default``.

    Each input row produces one output row. ``key`` is only a salt to reduce skew on frequent URLs,
    and may be null or non-unique. Rows are shuffled once, so drop unneeded wide columns first.
    """
    rules = _normalize_rules(rules)
    rule_shapes = (
        rules.select(size(_split_host_labels(col("host"))), length("path"))
        .distinct()
        .collect()
    )
    hashed_rules = rules.select(
        concat("host", "path").alias("rule"), "verdict"
    ).distinct()
    hashed_rules = _with_digest(hashed_rules, "rule", prefix_bytes).toDF(
        "rule", "verdict", "rule_digest", "prefix"
    )

    join_key = struct(
        xxhash64(col(f"pages.{key}")).alias("key"), col("pages.url").alias("url")
    )
    pages = pages.alias("pages")
    host, path = _parse_host_and_path(col("pages.url"))
    expressions = pages.select(
        join_key.alias("page"),
        _split_host_labels(host).alias("labels"),
        path.alias("path"),
    ).select("page", explode(_lookup_expressions(rule_shapes)).alias("expression"))
    precedence = struct(length("rule"), col("verdict") == BLOCK, "rule", "verdict")
    best_matches = (
        _with_digest(expressions, "expression", prefix_bytes)
        .join(broadcast_if_small(hashed_rules), "prefix")
        .filter(col("digest") == col("rule_digest"))
        .groupBy("page")
        .agg(F.max(precedence).alias("best"))
        .alias("winners")
    )
    return pages.join(best_matches, join_key == col("winners.page"), "left").select(
        *(
            f"pages.{quoted(name)}"
            for name in pages.columns
            if name.lower() not in _OUTPUT_COLUMNS
        ),
        host.alias("host"),
        path.alias("path"),
        "winners.best.rule",
        coalesce("winners.best.verdict", lit(default)).alias("verdict"),
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    path = coalesce("path", lit(""))
    is_valid = (
        col("verdict").isin(ALLOW, BLOCK)
        & (length("host") <= MAX_HOST_CHARS)
        & (length(path) <= MAX_PATH_CHARS)
        & ~col("host").contains("/")
        & ((path == "") | path.startswith("/"))
    )
    error = raise_error(
        concat_ws(" ", lit("unusable URL rule:"), "verdict", "host", path)
    )
    return rules.filter((col("host") != "") & isnotnull("verdict")).select(
        when(is_valid, _ascii_lower(col("host"))).otherwise(error).alias("host"),
        path.alias("path"),
        "verdict",
    )


def _lookup_expressions(rule_shapes: list[tuple[int, int]]) -> Column:
    """Build the host suffix and path prefix combinations whose lengths match a rule shape."""

    def build_expression(shape: Column) -> Column:
        n_labels, n_chars = shape[0], shape[1]
        suffix = array_join(F.slice("labels", -n_labels, n_labels), ".")
        is_long_enough = (size("labels") >= n_labels) & (length("path") >= n_chars)
        return when(is_long_enough, concat(suffix, left("path", n_chars)))

    shapes_array = from_json(
        lit(str([list(shape) for shape in rule_shapes])), "array<array<int>>"
    )
    return array_compact(transform(shapes_array, build_expression))


def _with_digest(df: DataFrame, column: str, prefix_bytes: int) -> DataFrame:
    hashed = df.withColumn("digest", unhex(sha2(column, 256)))
    return hashed.withColumn("prefix", substring("digest", 1, prefix_bytes))


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    return _ascii_lower(host), path


def _split_host_labels(host: Column) -> Column:
    return split(host, r"\.")


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
