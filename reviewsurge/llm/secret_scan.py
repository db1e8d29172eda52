"""Scan for credentials with a trigram index, using only built-in Spark functions.

Each rule's pattern is turned into a Boolean query over trigrams. The pattern then runs only on the
documents that the index returns for it. A rule without required trigrams runs on all documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewsurge.llm.documents import ID, TEXT
from reviewsurge.llm.masking import mask_spans
from reviewsurge.llm.trigram_index import build_index, search
from reviewsurge.llm.trigram_queries import ALWAYS, required_trigrams
from reviewsurge.operators import joins
from reviewsurge.sources.scratch import stage


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule. ``pattern`` is a Java regex that must not match the empty string.

    Leftmost non-overlapping matches are reported if capture group ``group`` has at least
    ``min_length`` characters.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Match a private key through its PEM footer or, if it is truncated, through its Base64 lines.
_PEM_LABEL = r"(?:[A-Z0-9]{2,12} )?PRIVATE KEY(?: BLOCK)?-----"
_PEM_BODY_WITH_FOOTER = r"[^-]*+(?:-[^-]++){0,64}-----END " + _PEM_LABEL
_PEM_BODY_LINES = r"(?:[\r\n]+[A-Za-z0-9+/=]{16}[A-Za-z0-9+/=\r\n]*)?"

# Published key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        f"-----BEGIN {_PEM_LABEL}(?:{_PEM_BODY_WITH_FOOTER}|{_PEM_BODY_LINES})",
    ),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule(
        "bearer", r"(?i)authorization:\x20*(?:bearer|basic)\x20+[\w.~+/=-]{16,}"
    ),
    SecretRule(
        "url_login", r"(?<![a-z])[a-z]{2,12}://[^\s:/@]{1,64}:[^\s/@]{3,128}@[\w.-]+"
    ),
    SecretRule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"AIza[\w-]{35}"),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return one ``doc_id, kind, start, end`` row per secret.

    Offsets are in code points and ``end`` is exclusive. ``index`` is an optional precomputed
    ``build_index`` result for the same documents. A null or empty text has no secrets. Spans are
    deduplicated across rows with the same id. Rows with a null id are not indexed, so all rules run
    on them. Texts are never truncated, and spans of different kinds may overlap. Other columns are
    ignored; empty input gives empty output.
    """
    return _find_secret_spans(docs, rules, index).drop("version").distinct()


def mask_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Replace the matches that ``find_secrets`` reports with placeholders such as ``<HEX>``.

    Rows with a duplicate or null id are each masked based on their own text. Only rows with a
    secret are shuffled. Null texts, texts without secrets and all other columns are unchanged.
    """
    join_key = F.struct(ID, "version").alias("key")
    spans = F.collect_list(F.struct("kind", "start", "end")).alias("spans")
    spans_by_key = stage(
        _find_secret_spans(docs, rules, index).groupBy(join_key).agg(spans), "secrets"
    )
    keyed_docs = docs.select(
        ID, F.xxhash64(TEXT).alias("version"), F.struct("*").alias("row")
    )
    keyed_docs = keyed_docs.select(join_key, "row")
    matched_keys = spans_by_key.select("key")

    matched_docs = joins.keep_matching(keyed_docs, matched_keys).withColumn(
        "origin", F.spark_partition_id()
    )
    matched_docs = stage(matched_docs, "rows-with-secrets")
    key_sizes = matched_docs.groupBy("key").agg(F.count("*").alias("size"))
    # Span arrays are unbounded in size, so never broadcast them, even when there are few rows.
    docs_with_spans = joins.join_skewed(
        matched_docs,
        spans_by_key.hint("merge"),
        ["key"],
        key_sizes=key_sizes,
        salt_by="origin",
        max_broadcast_rows=0,
    )
    masked_row = F.col("row").withField(
        TEXT, mask_spans(F.col("row")[TEXT], F.col("spans"))
    )
    return (
        joins.drop_matching(keyed_docs, matched_keys)
        .select("row")
        .union(docs_with_spans.select(masked_row))
        .select("row.*")
    )


def _find_secret_spans(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Return the secret spans for each id and ``version`` (a hash of the text)."""
    queries = {rule.kind: required_trigrams(rule.pattern) for rule in rules}
    if len(queries) != len(rules) or not rules:
        raise ValueError(
            "A scan needs at least one rule, and a kind of its own for each"
        )
    index_queries = {kind: query for kind, query in queries.items() if query != ALWAYS}

    texts = docs.select(ID, TEXT)
    if index_queries:
        candidates = search(
            build_index(docs) if index is None else index, index_queries
        )
        texts = texts.join(
            joins.broadcast_if_small(stage(candidates, "candidates")), ID, "left"
        )

    def kind_if_matched(rule: SecretRule) -> Column:
        is_match = F.col(TEXT).rlike(rule.pattern)
        if rule.kind in index_queries:
            is_candidate = F.isnull(ID) | F.array_contains(
                "names", rule.kind
            ).eqNullSafe(True)
            is_match = is_candidate & is_match
        return F.when(is_match, rule.kind)

    matched_docs = texts.select(
        ID, TEXT, F.explode(F.array(*map(kind_if_matched, rules))).alias("kind")
    )
    return _compute_match_spans(matched_docs.dropna(subset="kind"), rules)


def _compute_match_spans(
    matched_docs: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Compute match offsets from a cumulative sum of match and gap lengths."""

    def lookup_rule_field(name: str) -> Column:
        kinds, values = zip(*((rule.kind, getattr(rule, name)) for rule in rules))
        return F.map_from_arrays(F.lit(list(kinds)), F.lit(list(values)))[F.col("kind")]

    def get_lengths(strings: Column, name: str) -> Column:
        return F.transform(strings, lambda string: F.length(string)).alias(name)

    pattern = lookup_rule_field("pattern")
    matches = F.arrays_zip(
        get_lengths(F.split(TEXT, pattern), "gap"),
        get_lengths(F.regexp_extract_all(TEXT, pattern, 0), "length"),
        get_lengths(
            F.regexp_extract_all(TEXT, pattern, lookup_rule_field("group")),
            "group_length",
        ),
    )
    exploded_matches = (
        matched_docs.select(
            ID, "kind", F.xxhash64(TEXT).alias("version"), matches.alias("matches")
        )
        .select(
            ID,
            "kind",
            "version",
            F.posexplode_outer("matches").alias("number", "match"),
        )
        .select(ID, "kind", "version", "number", "match.*")
        .distinct()
    )
    cumulative_window = Window.partitionBy(ID, "kind", "version").orderBy("number")
    return (
        exploded_matches.withColumn(
            "end", F.sum(F.col("gap") + F.col("length")).over(cumulative_window)
        )
        .filter(F.col("group_length") >= lookup_rule_field("min_length"))
        .select(
            ID,
            "version",
            "kind",
            (F.col("end") - F.col("length")).alias("start"),
            "end",
        )
    )
