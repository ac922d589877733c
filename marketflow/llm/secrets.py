"""Credential detection and redaction using only built-in Spark functions.

A high-recall regex extracts candidates, and a random forest trained on labelled findings filters out the
false positives. Each text is processed within its own row, so scanning requires no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.functions.columns import evaluate_once
from marketflow.llm.characters import char_ratio
from marketflow.llm.sampling import sample_per_label
from marketflow.llm.trees import Ensemble, fit_forest

# Matches a private key block, a long run of token characters, or any assigned value.
# The first line is only an optimization that rejects most positions early.
CANDIDATE = (
    r"(?<!\w)(?=\S{7})(?<![+-])(?:"
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?"
    r"|(?=[^\s\"'/=][^\s\"']{7})(?<=[=:] ?[\"']|[=:] |=)[^\s\"']++"
    r"|(?<=:)[^\s\"'/:@]{6,}+(?=@)"
    r"|[A-Za-z0-9_+-][A-Za-z0-9_+/-]{15,}+(?:\.[A-Za-z0-9_-]{10,}+){0,2}={0,2})"
)

# Common words in identifiers, paths and placeholders.
DICTIONARY = """
    abstract access account action add address admin and api application array auth base bean buffer build builder
    cache change check class client code com component config configuration connection content context controller
    count create data database default delete demo development dummy element enter env environment error event
    example exception factory fake false field file filter find for format from function get handler header here home
    http image index info input insert instance interface item key length lib list listener load local log main
    manager map max message method model module name node none null number object option output package page
    parameter parse password path placeholder private process production project property provider proxy public query
    read redacted replace request required resource response result sample secret server service session set share
    size source src state static status store stream string system table test text the this time token true type
    update url user usr util value version view with write xxx your
""".split()

# Context keywords and path patterns that make a candidate more or less likely to be a credential.
_CREDENTIAL_WORDS = r"secret|token|passw(?:or)?d|pwd|credential|bearer|authorization|(?:api|access|private|auth)[_ -]?key"
_HARMLESS_WORDS = r"\b(?:commit|sha-?\d*|md5|checksum|digest|hash|etag|uuid|guid|revision|integrity)\b"
_SETTINGS_PATH = (
    r"\.env|\.pem|\.ya?ml|\.properties|\.ini|config|settings|secret|credential"
)
_SAMPLE_PATH = r"test|example|sample|fixture|mock|docs?/|readme|\.md$|\.lock$"

# Published credential formats of selected providers.
_KNOWN_FORMATS = (
    r"^(?:(?:AKIA|ASIA)[0-9A-Z]{16}$|gh[pousr]_\w{36}|github_pat_\w{22}|glpat-[\w-]{20}|xox[abprs]-[\w-]{10}"
    r"|[sr]k_live_\w{16}|sk-[\w-]{32}|AIza[\w-]{35}$|eyJ[\w-]{10,}+\.eyJ|-----BEGIN )"
)
_PLACEHOLDER = (
    r"(?i)example|your|xxxx|changeme|placeholder|dummy|redacted|\*{4}|0{8}|^[$<{%\[]"
)

_CONTEXT_CHARACTERS = 40
_CLASS_RUN = "[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"


@dataclass(frozen=True)
class SecretModel:
    """A random forest and the dictionary used to compute its features."""

    forest: Ensemble
    dictionary: tuple[str, ...]


def find_candidates(documents: DataFrame, path_col: str | None = None) -> DataFrame:
    """Extract one row per candidate in ``text`` for labelling: ``path``, ``before``, ``value`` and ``after``.

    ``path_col`` names the source path column. If it is omitted or its value is null, the path is an empty string.
    """
    split_df = _split_on_candidates(
        documents.select(_path(path_col).alias("path"), "text")
    )
    return split_df.select(
        "path", F.inline(_values_with_context(F.col("values"), F.col("gaps")))
    )


def label_clear_cases(candidates: DataFrame) -> DataFrame:
    """Add a rule-based ``is_secret`` label, null if ambiguous, for use when no reviewed findings are available.

    Positives are known provider formats and mixes of letters and digits assigned to a credential name. Negatives
    are placeholders, values described as digests, and plain words, paths and numbers not preceded by such a name.
    """
    value, before = F.col("value"), F.lower("before")
    has_credential_name = before.rlike(
        rf"(?:{_CREDENTIAL_WORDS})\w*[\"']?\s*[=:]\s*[\"']?$|bearer $"
    )
    is_plain_value = value.rlike(r"^[\p{L}0-9_/.-]++$") & ~value.rlike("[0-9][A-Za-z]")
    label = (
        F.when(value.rlike(_PLACEHOLDER) & ~value.startswith("-----BEGIN "), False)
        .when(
            value.rlike(_KNOWN_FORMATS)
            | (has_credential_name & value.rlike("[0-9]") & value.rlike("[A-Za-z]")),
            True,
        )
        .when(
            ~has_credential_name & (is_plain_value | before.rlike(_HARMLESS_WORDS)),
            False,
        )
    )
    return candidates.withColumn("is_secret", label)


def fit_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    max_per_label: int = 20_000,
    n_trees: int = 25,
    max_depth: int = 6,
) -> SecretModel:
    """Fit a random forest on ``findings``: candidates with a boolean ``is_secret`` label. Null labels are ignored.

    Training uses at most ``max_per_label`` distinct findings per class. With no positive examples the model
    rejects every candidate, and with no negative examples it accepts every candidate.
    """
    input_cols = [
        F.coalesce(name, F.lit("")) for name in ("before", "value", "after", "path")
    ]
    features = candidate_features(*input_cols, dictionary)
    examples = findings.select(
        F.xxhash64(*input_cols).alias("finding"),
        F.col("is_secret").cast("int").alias("label"),
        *(value.alias(name) for name, value in features.items()),
    )
    forest = fit_forest(
        sample_per_label(examples, max_per_label), list(features), n_trees, max_depth
    )
    return SecretModel(forest, tuple(dictionary))


def scan_secrets(
    documents: DataFrame,
    model: SecretModel,
    path_col: str | None = None,
    threshold: float = 0.5,
    replacement: str = "[REDACTED]",
) -> DataFrame:
    """Redact each secret in ``text`` with ``replacement``, and add ``n_candidates`` and ``secrets`` columns.

    ``secrets`` lists the ``start`` (0-based character offset in the original text), ``length`` and ``score`` of
    each candidate scoring at least ``threshold``. It never contains the secret value. Null text stays null and
    has no candidates. Other columns are preserved unless their names collide with the two new columns.
    """

    def build_features(candidate: Column) -> Column:
        input_cols = (candidate[name] for name in ("before", "value", "after"))
        features = candidate_features(*input_cols, F.col("path"), model.dictionary)
        return F.struct(
            *(value.cast("double").alias(name) for name, value in features.items())
        )

    def build_finding(score: Column, i: Column) -> Column:
        length = F.length(F.col("values")[i])
        return F.struct(
            (F.col("ends")[i] - length).alias("start"),
            length.alias("length"),
            score.alias("score"),
        )

    def redact_segment(gap: Column, i: Column) -> Column:
        return F.concat_ws(
            "",
            gap,
            F.when(F.get("scores", i) >= threshold, replacement).otherwise(
                F.get("values", i)
            ),
        )

    # Alias the input columns by position to avoid name collisions with intermediate columns.
    aliases = {name: f"given_{index}" for index, name in enumerate(documents.columns)}
    df = documents.select("*", "text", "text", _path(path_col)).toDF(
        *aliases.values(), "original", "text", "path"
    )
    df = _split_on_candidates(df)
    segment_lengths = F.transform(
        "values", lambda value, i: F.length(F.col("gaps")[i]) + F.length(value)
    )
    scored = (
        df.withColumn(
            "features",
            F.transform(
                _values_with_context(F.col("values"), F.col("gaps")), build_features
            ),
        )
        .withColumn(
            "scores",
            evaluate_once(
                F.expr(f"transform(features, x -> {model.forest.sql('x.')})")
            ),
        )
        .withColumn("ends", evaluate_once(_running_sums(segment_lengths)))
    )
    redacted = F.when(
        F.array_max("scores") >= threshold,
        F.array_join(F.transform("gaps", redact_segment), ""),
    )
    results = {
        "text": redacted.otherwise(F.col("original")),
        "n_candidates": F.size("values"),
        "secrets": F.filter(
            F.transform("scores", build_finding),
            lambda finding: finding["score"] >= threshold,
        ),
    }
    columns = {
        name: results.pop(name.lower(), F.col(alias)) for name, alias in aliases.items()
    } | results
    return scored.select(*columns.values()).toDF(*columns)


def candidate_features(
    before: Column,
    value: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str],
) -> dict[str, Column]:
    """Build a candidate's features: length, character transitions, dictionary coverage, path and context."""
    length = F.greatest(F.length(value), F.lit(1))
    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )
    before = F.lower(before)
    after = F.lower(after)
    path = F.lower(path)
    return {
        "length": length,
        "class_changes": (F.regexp_count(value, F.lit(_CLASS_RUN)) - 1) / length,
        "letter_digit_changes": F.regexp_count(
            value, F.lit("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])")
        )
        / length,
        "vowel_changes": F.regexp_count(value, F.lit("(?i)[aeiouy][a-z&&[^aeiouy]]"))
        / length,
        "doubled_characters": F.regexp_count(value, F.lit(r"(.)(?=\1)")) / length,
        "digit_share": char_ratio(value, "0-9"),
        "dictionary_coverage": 1
        - F.length(F.regexp_replace(F.lower(value), dictionary_pattern, "")) / length,
        "has_known_format": value.rlike(_KNOWN_FORMATS),
        "in_settings_path": path.rlike(_SETTINGS_PATH),
        "in_sample_path": path.rlike(_SAMPLE_PATH),
        "credential_before": before.rlike(_CREDENTIAL_WORDS),
        "credential_after": after.rlike(_CREDENTIAL_WORDS),
        "harmless_nearby": F.concat_ws(" ", before, after).rlike(_HARMLESS_WORDS),
        "is_assigned": before.rlike(r"[=:]\s*[\"']?$"),
    }


def _path(path_col: str | None) -> Column:
    return (
        F.coalesce(F.col(path_col).cast("string"), F.lit("")) if path_col else F.lit("")
    )


def _split_on_candidates(df: DataFrame) -> DataFrame:
    """Replace ``text`` with the candidate ``values`` and, if there are any, the ``gaps`` of text around them."""
    values = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(CANDIDATE), 0)
    gaps = F.when(F.size("values") > 0, F.split("text", CANDIDATE)).otherwise(
        F.array(F.lit(""))
    )
    return (
        df.withColumn("values", evaluate_once(values))
        .withColumn("gaps", evaluate_once(gaps))
        .drop("text")
    )


def _values_with_context(values: Column, gaps: Column) -> Column:
    """Pair each value with its surrounding context on the same line, stopping at adjacent candidates."""

    def add_context(value: Column, i: Column) -> Column:
        before = F.substring_index(
            F.substring(gaps[i], -_CONTEXT_CHARACTERS, _CONTEXT_CHARACTERS), "\n", -1
        )
        after = F.substring_index(
            F.substring(gaps[i + 1], 1, _CONTEXT_CHARACTERS), "\n", 1
        )
        return F.struct(
            before.alias("before"), value.alias("value"), after.alias("after")
        )

    return F.transform(values, add_context)


def _running_sums(values: Column) -> Column:
    """Compute an array's prefix sums with a Hillis-Steele scan. Appending one sum at a time would be quadratic."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")), values, scan_step
    )
