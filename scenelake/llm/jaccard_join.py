"""Exact Jaccard similarity self-join on word shingles using adaptive prefix filtering.

Given a global token order, two sets with an overlap of ``o`` share at least ``k`` tokens within their
prefixes of length ``size - o + k``. A larger ``k`` scans more index entries but produces fewer
candidates, so each set uses the ``k`` with the lowest estimated cost (Wang, Li and Feng, 2012, "Can we
beat the prefix filtering?"). Candidate pairs are then verified against the full sets.

Token positions are counted from the end of the set and stored as ``tail``, so they remain valid when
tokens that occur in only one set are pruned.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.llm.shingle_sets import ShingleSets, row_key
from scenelake.operators.components import EDGES_PER_MERGE, connected_components
from scenelake.scaling import (
    salted_join,
    prevent_broadcast,
    bloom_prefilter,
    split_by_bloom_filter,
    stage_as_parquet,
    unique_column_name,
)

# Verifying this many tokens of a candidate costs about as much as joining one index entry.
TOKENS_PER_ENTRY = 10


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Documents match if their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``threshold``. Text is split on ASCII whitespace, and only A-Z is lowercased. ``max_matches`` caps the
    number of shared prefix tokens required of a candidate; it affects performance, never the result.
    """

    width: int = 5
    threshold: float = 0.8
    max_matches: int = 6

    def __post_init__(self):
        if self.width < 1 or self.max_matches < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width and max_matches must be positive, and threshold in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for every input row.

    Each group is a connected component of the similarity graph, identified by its minimum ``doc_id``. A text
    shorter than the shingle width forms one shingle; a null or wordless text has none and is a singleton.
    Rows with duplicate or null ids are matched on text as usual, and ``component_id`` is null if all ids in
    the component are null. Other columns are ignored. The threshold is inclusive. Texts are never truncated,
    and empty input returns an empty DataFrame.
    """
    return _assign_duplicate_groups(docs, similarity).selectExpr(
        "row_key.doc_id",
        "size AS n_shingles",
        "first_row.doc_id AS component_id",
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per component of :func:`find_near_duplicate_groups`, with all columns unchanged.

    The row with the minimum ``doc_id`` is kept. Rows with the same id and text are deduplicated even if they
    have no words, with ties broken by the remaining columns cast to a string. A Bloom filter lets singleton
    rows bypass the shuffle.
    """
    key_col = unique_column_name(docs, "row_key")
    duplicate_keys = stage_as_parquet(
        _assign_duplicate_groups(docs, similarity)
        .groupBy(
            F.col("row_key").alias(key_col),
            F.expr("row_key = first_row").alias("stays"),
        )
        .count()
        .where("NOT stays OR count > 1")
    )
    candidate_rows, unique_rows = split_by_bloom_filter(
        docs.withColumn(key_col, row_key()), duplicate_keys, [key_col]
    )
    keys_to_drop = prevent_broadcast(duplicate_keys.where("NOT stays").select(key_col))
    deduplicated = (
        candidate_rows.select(key_col, F.struct("*").alias("row"))
        .groupBy(key_col)
        .agg(
            F.min_by(
                "row", F.col("row").dropFields("text", key_col).cast("string")
            ).alias("row")
        )
        .join(keys_to_drop, key_col, "left_anti")
    )
    return unique_rows.union(deduplicated.select("row.*")).drop(key_col)


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from documents to sets.

    The pairs have ``class_id`` < ``other_class_id`` and ``jaccard``. The mapping has ``doc_id`` and
    ``class_id``, the minimum id with the same set. Documents without words are excluded from both. The output
    can be quadratic in the number of near-duplicates, so prefer :func:`find_near_duplicate_groups` for
    deduplication.
    """
    index = PrefixIndex(docs, similarity)
    labelled_sets = index.shingles.distinct.withColumn(
        "class_id", F.col("first_row.doc_id")
    )
    class_ids = labelled_sets.select("set_id", "class_id")
    pairs = index.verified(
        index.candidates(index.sets.selectExpr("set_id", "set_id AS component"))
    )
    pairs = salted_join(pairs, class_ids, ["set_id"], "other_id")
    pairs = salted_join(
        pairs, class_ids.toDF("other_id", "other_class_id"), ["other_id"], "set_id"
    )
    id_cols = "class_id, other_class_id"
    return (
        pairs.selectExpr(
            f"least({id_cols}) AS class_id",
            f"greatest({id_cols}) AS other_class_id",
            "jaccard",
        ),
        index.shingles.per_row(labelled_sets.select("fingerprint", "class_id")).select(
            "row_key.doc_id", "class_id"
        ),
    )


class PrefixIndex:
    """Inverted index over the prefixes of potentially matching sets, used to generate and verify candidates.

    Each set's indexed prefix is long enough for the ``matches`` value of any smaller set. Its probe prefix
    depends on its own ``matches`` value and is used to look up sets of equal or greater size.
    """

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig):
        self.similarity = similarity
        self.shingles = ShingleSets(docs, similarity.width, similarity.ratio)
        num, denom = similarity.ratio.as_integer_ratio()
        self.sets = stage_as_parquet(
            self.shingles.ordered.withColumn(
                "overlap_with_smaller", F.expr(f"(size * {num} - 1) DIV {denom} + 1")
            )
            .withColumn(
                "overlap_with_larger",
                F.expr(f"(size * {2 * num} - 1) DIV {num + denom} + 1"),
            )
            .withColumn("matches", _optimal_match_count(similarity.max_matches))
            .drop("frequencies")
        )
        prefix_length = (
            f"int(size(tokens) - overlap_with_smaller + {similarity.max_matches})"
        )
        self.entries = self.sets.selectExpr(
            "*",
            "size(tokens) AS n_tokens",
            f"posexplode(slice(tokens, 1, {prefix_length})) AS (place, token)",
        ).selectExpr(
            "token",
            "set_id",
            "size",
            "matches",
            "bigint(n_tokens - place) AS tail",
            "n_tokens >= overlap_with_larger AND n_tokens - place + matches > overlap_with_larger AS probes",
        )

    def leader_candidates(self) -> DataFrame:
        """Generate candidate pairs against a single leader set per token and size bucket.

        The leader is the set with the fewest rarer tokens. These pairs connect most of a near-duplicate
        group at a cost linear in the group's size.
        """
        buckets_per_log = 2 / -math.log(min(self.similarity.threshold, 0.99))
        leaders = (
            self.entries.groupBy("token", F.floor(F.log("size") * buckets_per_log))
            .agg(
                F.expr("min(struct(size - tail AS rarer, set_id, size, tail))").alias(
                    "leader"
                )
            )
            .selectExpr(
                "token",
                "leader.set_id AS other_id",
                "leader.size AS other_size",
                "leader.tail AS other_tail",
            )
        )
        matches = salted_join(self.entries, leaders, ["token"], "set_id").where(
            "set_id != other_id"
        )
        return self._with_enough_matches(matches)

    def candidates(self, components: DataFrame) -> DataFrame:
        """Generate all candidate pairs whose sets are in different ``components`` (``set_id``, ``component``)."""
        entries = stage_as_parquet(_with_components(self.entries, components))
        neighbours = stage_as_parquet(self._components_in_reach(entries))
        probes = salted_join(
            neighbours, entries.where("probes"), ["set_id"], "other_component"
        )
        other_entries = entries.select(
            "token", "component", "set_id", "size", "tail"
        ).toDF("token", "other_component", "other_id", "other_size", "other_tail")
        matches = salted_join(
            other_entries, probes, ["token", "other_component"], "other_id"
        )
        return self._with_enough_matches(
            matches.where(
                "size < other_size OR size = other_size AND set_id < other_id"
            )
        )

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return ``set_id``, ``other_id`` and ``jaccard`` for the candidate pairs that meet the threshold."""
        candidates = stage_as_parquet(candidates)
        sets = self.sets.select("set_id", "size", "tokens")
        pairs = salted_join(
            candidates,
            bloom_prefilter(sets, candidates, ["set_id"]),
            ["set_id"],
            "other_id",
        )
        other_sets = bloom_prefilter(
            sets.toDF("other_id", "other_size", "other_tokens"),
            candidates,
            ["other_id"],
        )
        counts = candidates.groupBy("other_id").count()
        return stage_as_parquet(
            salted_join(pairs, other_sets, ["other_id"], "set_id", key_counts=counts)
            .selectExpr(
                "*",
                "explode(array(bigint(size(array_intersect(tokens, other_tokens))))) AS common",
            )
            .where(self._enough("common"))
            .selectExpr(
                "set_id", "other_id", "common / (size + other_size - common) AS jaccard"
            )
        )

    def _components_in_reach(self, entries: DataFrame) -> DataFrame:
        """Return the (``set_id``, ``other_component``) pairs that pass the positional filter.

        A pair passes if its first shared token can occur early enough to meet the threshold. Both sides are
        pre-aggregated by token and size, which avoids joining a set to members of its own component or to
        the many sets that fall just short of matching a large near-duplicate group.
        """
        prefix_entries = entries.where(self._enough("tail", "size"))
        prefix_stats = prefix_entries.groupBy("token", "size").agg(
            F.max("tail").alias("tail"),
            F.min("component").alias("least"),
            F.max("component").alias("most"),
        )
        component_stats = entries.groupBy("token", "component", "size").agg(
            F.max("tail")
        )
        component_stats = component_stats.toDF(
            "token", "other_component", "other_size", "other_tail"
        )
        candidate_components = (
            salted_join(component_stats, prefix_stats, ["token"], "other_component")
            .where(
                "size <= other_size AND (other_component != least OR other_component != most)"
            )
            .where(self._enough("least(tail, other_tail)"))
            .groupBy("token", "size", "other_component")
            .agg(F.min("other_size").alias("other_size"))
        )
        return (
            salted_join(
                prefix_entries, candidate_components, ["token", "size"], "set_id"
            )
            .where(F.expr("component != other_component") & self._enough("tail"))
            .select("set_id", "other_component")
            .distinct()
        )

    def _enough(self, overlap: str, other_size: str = "other_size") -> Column:
        """Check whether ``overlap`` meets the Jaccard threshold for sets of ``size`` and ``other_size``."""
        num, denom = self.similarity.ratio.as_integer_ratio()
        return F.expr(f"({overlap}) * {num + denom} >= (size + {other_size}) * {num}")

    def _with_enough_matches(self, matches: DataFrame) -> DataFrame:
        """Keep the pairs that share the required number of tokens within their size-dependent prefixes."""
        prefix_matches = matches.where(
            self._enough("least(tail, other_tail) + matches - 1")
        )
        match_counts = prefix_matches.groupBy("set_id", "other_id", "matches").count()
        return match_counts.where("count >= matches").select("set_id", "other_id")


def _optimal_match_count(max_matches: int) -> Column:
    """Return the number of required prefix matches that minimises a set's estimated probe and verification cost.

    Probing scans one index entry per occurrence of a prefix token in another set. At most
    ``n_entries / k`` sets can have ``k`` matches, which bounds the number of candidates.
    """
    prefix = "slice(frequencies, 1, int(greatest(0, size(tokens) - overlap_with_larger + k)))"
    n_entries = f"aggregate({prefix}, 0D, (total, frequency) -> total + frequency - 1)"
    cost = f"{n_entries} * (1 + size / {TOKENS_PER_ENTRY} / k)"
    k_values = f"sequence(1L, least({max_matches}, overlap_with_larger))"
    return F.expr(
        f"array_min(transform({k_values}, k -> struct({cost} AS cost, k AS matches))).matches"
    )


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's ``row_key`` and ``size`` with its component's ``first_row`` and ``component_size``."""
    index = PrefixIndex(docs, similarity)
    leader_pairs = index.verified(index.leader_candidates())
    components = _find_components(leader_pairs)
    cross_component_pairs = index.verified(index.candidates(components))
    if not cross_component_pairs.isEmpty():
        components = _find_components(leader_pairs.union(cross_component_pairs))

    members = stage_as_parquet(_with_components(index.shingles.distinct, components))
    totals = members.groupBy("component").agg(
        F.min("first_row").alias("first_row"), F.sum("count").alias("count")
    )
    by_set = salted_join(
        members.select("component", "fingerprint"), totals, ["component"], "fingerprint"
    )
    grouped = index.shingles.per_row(by_set).selectExpr(
        "row_key", "size", "first_row", "count AS component_size"
    )
    return grouped.union(
        index.shingles.rows.where("size = 0").selectExpr(
            "row_key", "size", "row_key AS own", "1L"
        )
    )


def _find_components(pairs: DataFrame) -> DataFrame:
    """Return ``set_id`` and its connected ``component`` for each set in ``pairs``.

    Edges are coalesced because larger partitions need fewer merge passes.
    """
    edges = pairs.selectExpr("string(set_id) AS first", "string(other_id) AS second")
    labels = connected_components(edges.coalesce(pairs.count() // EDGES_PER_MERGE + 1))
    return stage_as_parquet(
        labels.selectExpr("bigint(node) AS set_id", "bigint(component) AS component")
    )


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")
    )
