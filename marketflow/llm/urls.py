"""URL filtering using only built-in Spark functions.

Explicit allow/block rules take precedence. If none matches, gradient-boosted trees classify the URL by lexical features.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketflow.llm.characters import char_count, entropy, char_ratio
from marketflow.llm.sampling import sample_per_label
from marketflow.llm.staging import checkpoint_stage
from marketflow.llm.trees import Ensemble, fit_boosted
from marketflow.operators.joins import join_lookup

ALLOW, BLOCK = "allow", "block"

# Host name keywords that indicate gambling, adult, pharmacy, advertising and spam sites.
UNWANTED_WORDS = """
    ads adserver adult bet bets betting casino escort jackpot lottery pills poker porn slots spam track tracker
    viagra warez xxx
""".split()

# Pseudo-count for smoothing each suffix's block rate towards the global block rate.
_PRIOR_URLS = 20
_FOLDS = 5

_SUFFIXES = ("top_level", "domain", "file_type")


@dataclass(frozen=True)
class UrlModel:
    """A tree ensemble with the labelled URLs' ``frequency`` and ``block_rate`` per ``kind`` and ``suffix``."""

    trees: Ensemble
    suffixes: DataFrame
    block_rate: float


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z. Empty if missing."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if missing."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def label_by_host_words(
    pages: DataFrame, words: Sequence[str] = UNWANTED_WORDS
) -> DataFrame:
    """Weakly label each unreviewed ``url``: ``is_blocked`` if its host has one of ``words``, null if it has no host."""
    host = extract_host(F.col("url"))
    has_word = F.arrays_overlap(F.split(host, "[^a-z]+"), F.lit(list(words)))
    return pages.select("url", F.when(host != "", has_word).alias("is_blocked"))


def fit_url_model(
    labelled_df: DataFrame,
    max_per_label: int = 20_000,
    n_trees: int = 10,
    depth: int = 4,
) -> UrlModel:
    """Fit a classifier on ``url`` and the boolean label ``is_blocked``. Rows with a null label are ignored.

    Suffix statistics are computed over all rows, while the trees train on at most ``max_per_label`` rows per class.
    With no blocked URLs the model allows everything, and with no allowed URLs it blocks everything.

    Training uses out-of-fold target encoding. Statistics over all rows would leak each URL's own label, and
    the trees would not generalize to unseen domains.
    """
    examples = labelled_df.select(
        "url", F.col("is_blocked").cast("int").alias("label")
    ).dropna(subset="label")
    n_urls, block_rate = examples.agg(
        F.count("*"), F.coalesce(F.avg("label"), F.lit(0.0))
    ).first()
    fold = F.pmod(F.hash("url"), F.lit(_FOLDS))
    long_df = (
        _parse_urls(examples)
        .withColumn("fold", fold)
        .unpivot(["fold", "label"], list(_SUFFIXES), "kind", "suffix")
    )
    by_fold = long_df.groupBy("kind", "suffix", "fold")
    counts = checkpoint_stage(
        by_fold.agg(F.count("*").alias("seen"), F.sum("label").alias("blocked"))
    )

    def build_stats(n_seen: Column, n_blocked: Column, n_total: float) -> list[Column]:
        smoothed_rate = (n_blocked + _PRIOR_URLS * block_rate) / (n_seen + _PRIOR_URLS)
        return [
            (n_seen / max(n_total, 1)).alias("frequency"),
            smoothed_rate.alias("block_rate"),
        ]

    stats = checkpoint_stage(
        counts.groupBy("kind", "suffix").agg(
            *build_stats(F.sum("seen"), F.sum("blocked"), n_urls)
        )
    )
    oof_counts = [
        F.sum(name).over(Window.partitionBy("kind", "suffix")) - F.col(name)
        for name in ("seen", "blocked")
    ]
    oof_stats = counts.select(
        "kind", "suffix", "fold", *build_stats(*oof_counts, n_urls * (1 - 1 / _FOLDS))
    )

    features = url_features(block_rate)
    sample_df = _parse_urls(sample_per_label(examples, max_per_label)).withColumn(
        "fold", fold
    )
    train_df = _with_suffix_statistics(sample_df, oof_stats, "fold").select(
        "url", "label", *_alias_columns(features)
    )
    return UrlModel(
        fit_boosted(train_df, list(features), n_trees, depth), stats, block_rate
    )


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Mapping[str, str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` for each input row.

    ``rules`` maps a host and path prefix, like ``example.org/shop/``, to ``allow`` or ``block``. A rule matches
    its host and all subdomains. The longest match takes precedence, with ties going to ``block``. If no rule matches,
    ``rule`` is null and the URL is blocked when ``block_score >= threshold``. A URL that is null or has no ``://`` has
    an empty host and path, and falls back to the model. Null and duplicate IDs are preserved.
    """
    urls_df = _with_suffix_statistics(
        _parse_urls(pages.select("page_id", "url")), model.suffixes
    )
    features_df = urls_df.select(
        "page_id", "host", "path", *_alias_columns(url_features(model.block_rate))
    )
    scored_df = features_df.withColumns(
        {"block_score": F.expr(model.trees.sql()), "best": _best_rule(rules or {})}
    )
    model_verdict = F.when(F.col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("best.verdict", model_verdict).alias("verdict")
    return scored_df.select(
        "page_id", "host", "path", "best.rule", verdict, "block_score"
    )


def url_features(block_rate: float) -> dict[str, Column]:
    """Build the feature columns for a parsed URL. Unseen suffixes default to the global ``block_rate``."""
    url, host, path, query = map(F.col, ("url", "host", "path", "query"))
    features = {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": char_count(host, "."),
        "path_depth": F.regexp_count(path, F.lit("/[^/]")),
        "host_hyphens": char_count(host, r"\-"),
        "digit_ratio": char_ratio(url, "0-9"),
        "host_digit_ratio": char_ratio(host, "0-9"),
        "url_entropy": entropy(url),
        "host_entropy": entropy(host),
        "n_parameters": F.regexp_count(query, F.lit("[^&;]+")),
        "n_tracking_parameters": F.regexp_count(
            query, F.lit("(?:^|[&;])(?:utm_|ref=|aff|[a-z]{1,3}clid=)")
        ),
    }
    for kind in _SUFFIXES:
        features[f"{kind}_frequency"] = F.coalesce(f"{kind}_frequency", F.lit(0.0))
        features[f"{kind}_block_rate"] = F.coalesce(
            f"{kind}_block_rate", F.lit(block_rate)
        )
    return features


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _parse_urls(df: DataFrame) -> DataFrame:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    parts = {
        "url": url,
        "host": extract_host(url),
        "path": extract_path(url),
        "query": query,
    }
    suffixes = {
        "top_level": F.substring_index("host", ".", -1),
        "domain": F.substring_index("host", ".", -2),
        "file_type": F.lower(F.regexp_extract("path", r"\.([A-Za-z0-9]{1,5})$", 1)),
    }
    return df.withColumns(parts).withColumns(suffixes)


def _with_suffix_statistics(
    df: DataFrame, suffix_stats: DataFrame, *keys: str
) -> DataFrame:
    for kind in _SUFFIXES:
        lookup = suffix_stats.where(F.col("kind") == kind).select(
            "suffix", *keys, "frequency", "block_rate"
        )
        df = join_lookup(
            df,
            lookup.toDF(kind, *keys, f"{kind}_frequency", f"{kind}_block_rate"),
            [kind, *keys],
            "left",
        )
    return df


def _best_rule(rules: Mapping[str, str]) -> Column:
    """Return the highest-priority matching ``rule`` and its ``verdict``, or null if none matches."""
    if invalid_verdicts := set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError(f"a rule must allow or block, not {sorted(invalid_verdicts)}")
    structs = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != BLOCK, rule)
    ):
        host, slash, path = rule.partition("/")
        structs.append(
            F.struct(*map(F.lit, (f".{host.lower()}", slash + path, rule, rules[rule])))
        )
    sorted_rules = F.array(*structs).cast(
        "ARRAY<STRUCT<host: STRING, path: STRING, rule: STRING, verdict: STRING>>"
    )
    dotted_host = F.concat(F.lit("."), "host")
    return F.get(
        F.filter(
            sorted_rules,
            lambda r: dotted_host.endswith(r["host"]) & F.startswith("path", r["path"]),
        ),
        0,
    )
