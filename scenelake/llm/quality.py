"""Document quality filtering by per-group outlier detection on text statistics, without Python UDFs.

Two fixed rules reject texts that are too short or too repetitive to score. For the rest, the statistics are
transformed to be roughly normal and compared with a robust estimate for their language and source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.llm.dataflow import lookup
from scenelake.llm.expressions import WORD_PATTERN, let, tokenize_words
from scenelake.llm.robust_covariance import (
    ConcentrationConfig,
    chi_square_quantile,
    estimate_robust_covariance,
    squared_mahalanobis_distance,
)
from scenelake.scaling import stage_as_parquet

# Maps each feature expression to its minimum spread, which applies even to a homogeneous source.
FEATURES = {
    "ln(n_words)": 0.7,
    "ln(word_chars / n_words)": 0.04,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.03,
    "asin(sqrt(n_non_letters / word_chars))": 0.06,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
}
# Features are quantised to multiples of 1/GRID_RESOLUTION, so their sums are exact and independent of row order.
GRID_RESOLUTION = 1024


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    A document fails the fixed rules if it has fewer than ``min_words`` words or more than
    ``max_repeat_percent`` of them are repeated. Otherwise it is an outlier if its tail probability under a
    normal distribution is below ``tail``. Its peer group is defined by the ``groups`` columns; trailing
    columns are dropped until the group has at least ``min_peers`` members.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    groups: Sequence[str] = ("lang", "source")
    min_peers: int = 50
    tail: float = 1e-6
    search: ConcentrationConfig = ConcentrationConfig()


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the :func:`text_statistics`, ``base_failed``, ``kept`` and the Mahalanobis ``distance``.

    Returns one row per input row, regardless of id. Null and empty texts fail the minimum length rule. Nulls
    in the grouping columns are treated as regular values. Peers are deduplicated by feature vector so that
    duplicates cannot bias the estimate. The distance is null for documents that fail the fixed rules. It is
    also null if the whole table has too few peers, in which case only the fixed rules apply. Other columns
    are ignored. Texts are never truncated, and empty input returns an empty DataFrame.
    """
    stats = stage_as_parquet(
        docs.select(
            "doc_id",
            _peer_scopes(rules.groups).alias("scopes"),
            text_statistics(F.col("text")),
        )
    )
    failed = f"n_words < {max(rules.min_words, 1)} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    features = F.array(
        *(
            F.rint(F.expr(formula) * GRID_RESOLUTION) / GRID_RESOLUTION
            for formula in FEATURES
        )
    )
    flagged = stats.withColumn("base_failed", F.expr(failed)).withColumn(
        "x", F.when(~F.col("base_failed"), features)
    )

    peers = stage_as_parquet(
        flagged.where("NOT base_failed").select("scopes", "x").distinct()
    )
    group_scopes = stage_as_parquet(_find_narrowest_scopes(peers, rules.min_peers))
    n_groups = group_scopes.count()
    points = peers.select(F.explode("scopes").alias("scope"), "x")
    points = stage_as_parquet(
        lookup(points, group_scopes.select("scope").distinct(), "scope", "x", n_groups)
    )
    estimates = stage_as_parquet(
        estimate_robust_covariance(points, list(FEATURES.values()), rules.search)
    )
    group_estimates = lookup(group_scopes, estimates, "scope", "scopes", n_groups)

    cutoff = chi_square_quantile(1 - rules.tail, len(FEATURES)) ** 0.5
    return (
        lookup(flagged, group_estimates, "scopes", "doc_id", n_groups, "left")
        .withColumn(
            "distance", F.sqrt(F.abs(squared_mahalanobis_distance(len(FEATURES))))
        )
        .withColumn(
            "kept",
            ~F.col("base_failed")
            & F.coalesce(F.col("distance") <= cutoff, F.lit(True)),
        )
        .select(*stats.drop("scopes").columns, "base_failed", "kept", "distance")
    )


def text_statistics(text: Column) -> Column:
    """Return an expression that expands to the following bigint columns, all 0 for a null text.

    - ``n_words``: words, split on ASCII whitespace
    - ``word_chars``: characters in words
    - ``n_symbols``: occurrences of any of ``#*$%&|<>``
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by a word trigram that occurs more than once
    - ``n_lines``: non-blank lines
    - ``n_capitals``: uppercase letters
    - ``n_non_letters``: non-letter characters in words
    """
    text = F.coalesce(text, F.lit(""))

    def count_chars_excluding(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, ""))

    def compute_counts(parsed: Column) -> Column:
        words, lines = parsed["words"], parsed["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_chars_excluding("[^#*$%&|<>]+"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_capitals": count_chars_excluding(r"\P{Lu}+"),
            "n_non_letters": count_chars_excluding(r"[\p{L}\p{M}\s]+"),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return F.inline(
        F.transform(
            F.array(
                F.struct(tokenize_words(text).alias("words"), lines.alias("lines"))
            ),
            compute_counts,
        )
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams. Sorting by a 64-bit hash makes duplicate trigrams adjacent."""

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            prev_hash = F.get(trigrams, i - 1)["hash"]
            next_hash = F.get(trigrams, i + 1)["hash"]
            return (trigram["hash"] == prev_hash) | (trigram["hash"] == next_hash)

        starts = F.filter(trigrams, is_duplicate)["start"]
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))
            )
        )

    trigrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(
            F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("hash"),
            i.alias("start"),
        ),
    )
    return let(F.sort_array(trigrams), count_covered_words)


def _peer_scopes(group_cols: Sequence[str]) -> Column:
    """Return a row's group keys at each rollup level, from the most specific to the whole table."""
    values = F.array(*(F.col(name).cast("string") for name in group_cols)).cast(
        "array<string>"
    )
    return F.array(
        *(
            F.to_json(F.slice(values, 1, depth))
            for depth in range(len(group_cols), -1, -1)
        )
    )


def _find_narrowest_scopes(peers: DataFrame, min_peers: int) -> DataFrame:
    """Map each ``scopes`` value to its most specific ``scope`` with at least ``min_peers`` peers, if any."""
    candidates = (
        peers.groupBy("scopes")
        .count()
        .select("*", F.posexplode("scopes").alias("width", "scope"))
    )
    large_scopes = stage_as_parquet(
        candidates.groupBy("scope")
        .agg(F.sum("count").alias("n"))
        .where(F.col("n") >= min_peers)
    )
    eligible = lookup(
        candidates.drop("count"), large_scopes, "scope", "scopes", large_scopes.count()
    )
    return eligible.groupBy("scopes").agg(F.min_by("scope", "width").alias("scope"))
