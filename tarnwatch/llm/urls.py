"""URL allowlist and blocklist classification by longest matching rule.

Rules are stored in a trie keyed by host labels from right to left, then by path segments. The trie
is broadcast, so pages are classified without a shuffle, and the lookup time per URL does not grow
with the number of rules.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, greatest

from tarnwatch.errors import InputError
from tarnwatch.functions.values import ascii_lower, literal
from tarnwatch.llm.arrays import slice_by_size
from tarnwatch.operators.columns import select_columns
from tarnwatch.runtime import materialize

# Maximum rule characters per broadcast trie. Larger rule sets are applied in multiple passes.
TRIE_CHARS = 8 * 2**20

VERDICTS = ("allow", "block")

_HOST_PATH_PATTERN = "'://([^/?#]*)([^?#]*)'"

# Labels and segments never contain a slash, so it is a safe sentinel for the end of a host or rule.
_HOST_TERMINATOR = "/"

# (rule length, host length, verdict, rule). The greatest tuple takes precedence.
RuleMatch = tuple[int, int, str, str]
_MATCH_ARROW_TYPE = pa.struct(
    {
        "length": pa.int32(),
        "host_length": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)
_MATCH_DDL = "struct<length: int, host_length: int, verdict: string, rule: string>"


def classify_urls(
    pages: DataFrame,
    allow: Sequence[str] = (),
    block: Sequence[str] = (),
    *,
    default: str = "allow",
    key: str = "page_id",
) -> DataFrame:
    """Return each row's ``key``, ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The host follows the first ``://`` in ``url`` and is ASCII-lowercased, and the path ends at
    ``?`` or ``#``. Neither is URL-decoded, and any port remains part of the host. A rule such as
    ``example.org/en/1`` matches that host and its subdomains if the path starts with ``/en/1``. The
    longest rule takes precedence, with ties resolved in favor of the longer host, then ``block``.
    If no rule matches, ``rule`` is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. Rows are classified
    independently and without truncation, including duplicates. Other columns are not read, and
    empty input produces no rows.
    """
    if default not in VERDICTS:
        raise InputError(f"The default verdict must be one of {VERDICTS}.")
    rules = [
        _parse(rule, v)
        for v, rule_list in zip(VERDICTS, (allow, block))
        for rule in rule_list
    ]
    host_expr, path_expr = (
        f"regexp_extract(coalesce(string(url), ''), {_HOST_PATH_PATTERN}, {group_idx})"
        for group_idx in (1, 2)
    )
    classified_df = select_columns(
        pages,
        id=f"`{key}`",
        host=ascii_lower(host_expr),
        path=path_expr,
        best=f"CAST(NULL AS {_MATCH_DDL})",
    )
    for rule_slice in slice_by_size(
        np.array([length for length, *_ in rules], int), TRIE_CHARS
    ):
        # Materialize earlier passes so that their tries are not held in memory during this one.
        classified_df = (
            materialize(classified_df) if rule_slice.start else classified_df
        )
        match = _longest_match(pages.sparkSession, rules[rule_slice])
        classified_df = classified_df.withColumn("best", greatest("best", match))
    return select_columns(
        classified_df,
        f"id AS `{key}`",
        "host",
        "path",
        rule="best.rule",
        verdict=f"coalesce(best.verdict, {literal(default)})",
    )


def _parse(rule: str, verdict: str) -> RuleMatch:
    host, slash, path = rule.partition("/")
    if not host or host.endswith(":"):
        raise InputError(
            f"A URL rule is a host and a path without a scheme, not {rule!r}."
        )
    return len(rule), len(host), verdict, host.encode().lower().decode() + slash + path


def _build_trie(rules: Sequence[RuleMatch]) -> dict:
    """Build a nested-dict trie, indexing each rule's last segment by length for prefix matching."""
    trie = {}
    for match in sorted(rules):
        _, host_length, _, rule = match
        *segments, prefix = rule[host_length:].split("/")
        node = trie
        for edge in (
            *reversed(rule[:host_length].split(".")),
            _HOST_TERMINATOR,
            *segments,
            _HOST_TERMINATOR,
            len(prefix),
        ):
            node = node.setdefault(edge, {})
        node[prefix] = match
    return trie


def _find_matching_rules(trie: dict, host: str, path: str) -> Iterator[RuleMatch]:
    segments = path.split("/")
    for label in reversed(host.split(".")):
        if (trie := trie.get(label)) is None:
            return
        node = trie.get(_HOST_TERMINATOR)
        for segment in segments:
            if node is None:
                break
            for length, rules in node.get(_HOST_TERMINATOR, {}).items():
                if match := rules.get(segment[:length]):
                    yield match
            node = node.get(segment)


def _longest_match(spark: SparkSession, rules: Sequence[RuleMatch]) -> Column:
    broadcast_trie = spark.sparkContext.broadcast(_build_trie(rules))

    @arrow_udf(_MATCH_DDL)
    def find_longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        trie = broadcast_trie.value
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            [max(_find_matching_rules(trie, *url), default=None) for url in urls],
            _MATCH_ARROW_TYPE,
        )

    return find_longest_match("host", "path")
