"""Corpus mixing to target weights via hierarchical token budgets, using only native DataFrame functions.

The token budget is allocated top-down through a hierarchy of domains, languages and sources. Each parent's
budget is split among its children by weight. Any allocation above a node's capacity is redistributed to its
siblings, and to the parent's siblings only once all of them are at capacity. Documents are then sampled from
each leaf, in a different seeded order per epoch, until its quota is met.
"""

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scenelake.llm.dataflow import lookup
from scenelake.llm.expressions import tokenize_words
from scenelake.scaling import stage_as_parquet, unique_column_name


@dataclass(frozen=True)
class Level:
    """One level of the hierarchy: the ``column`` that identifies its nodes, and their relative ``weights``.

    Weights are keyed by node name or by the full path from the top level as a tuple; the path takes
    precedence. Unlisted nodes get ``default_weight``, including null names unless ``None`` is a key.
    """

    column: str | Column
    weights: Mapping[Hashable, float] = field(default_factory=dict)
    default_weight: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < float("inf")
            for weight in (*self.weights.values(), self.default_weight)
        ):
            raise ValueError("Weights must be finite and not negative")


@dataclass(frozen=True)
class MixtureConfig:
    """The mixture hierarchy and its token budget.

    The budget is ``total_tokens`` if set, otherwise ``corpus_share`` of the tokens in the corpus. No document
    is used more than ``max_epochs`` times, even if that leaves the budget unmet.
    """

    levels: Sequence[Level]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        if (
            not self.levels
            or self.max_epochs < 1
            or min(self.total_tokens or 0, self.corpus_share) < 0
        ):
            raise ValueError(
                "A recipe needs a level, at least one epoch and a budget that is not negative"
            )


def mix_sources(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return the sampled rows, once per use, with all their columns plus ``epoch`` (0-based) and ``n_tokens``.

    ``token_count`` gives the size of each row and defaults to its word count. Documents are never split: in a
    leaf's last epoch, a document is included if at least half of it fits. Rows with a zero or null token count
    are excluded. Within a leaf, rows with the same ``doc_id``, including null, are sampled together. Existing
    ``epoch`` and ``n_tokens`` columns are replaced. Text is not shuffled as long as the leaf table is small
    enough to broadcast. A null name is treated as a regular node, and rounding ties between siblings are
    broken by name. Texts are never truncated, and empty input returns an empty DataFrame.
    """
    token_count = _token_count(token_count)
    sizes = stage_as_parquet(_compute_leaf_sizes(docs, config, token_count))
    leaves = stage_as_parquet(_allocate_quotas(sizes, config))
    n_leaves = leaves.count()
    path_col = unique_column_name(docs, "path")
    plan_col = unique_column_name(docs, "plan")
    plans = stage_as_parquet(
        leaves.join(
            _compute_cutoff_ranks(sizes, leaves, n_leaves, config.seed), "path", "left"
        ).select(
            F.col("path").alias(path_col),
            F.struct("whole_epochs", "last_rank").alias(plan_col),
        )
    )
    whole_epochs = F.col(plan_col)["whole_epochs"]
    last_rank = F.col(plan_col)["last_rank"]
    n_copies = whole_epochs + F.when(
        _epoch_rank(config.seed, whole_epochs) <= last_rank, 1
    ).otherwise(0)
    # The generator evaluates the token count once per row, and only for sampled rows.
    copies = F.when(
        n_copies > 0,
        F.filter(F.array_repeat(token_count, n_copies), lambda n_tokens: n_tokens > 0),
    )
    epoch_col = unique_column_name(docs, "use")
    n_tokens_col = unique_column_name(docs, "size")
    return (
        lookup(
            docs.withColumn(path_col, _path(config)),
            plans,
            path_col,
            "doc_id",
            n_leaves,
        )
        .select("*", F.posexplode(copies).alias(epoch_col, n_tokens_col))
        .drop(path_col, plan_col, "epoch", "n_tokens")
        .withColumnsRenamed({epoch_col: "epoch", n_tokens_col: "n_tokens"})
    )


def plan_budgets(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return ``path``, ``n_docs``, ``n_tokens`` and ``quota`` for each leaf with tokens and a positive weight."""
    leaves = _allocate_quotas(
        _compute_leaf_sizes(docs, config, _token_count(token_count)), config
    )
    return leaves.select("path", "n_docs", "n_tokens", "quota")


def _token_count(token_count: Column | None) -> Column:
    return (
        F.size(tokenize_words("text")) if token_count is None else token_count
    ).cast("bigint")


def _path(config: MixtureConfig) -> Column:
    columns = (
        F.col(level.column) if isinstance(level.column, str) else level.column
        for level in config.levels
    )
    return F.array(*(column.cast("string") for column in columns))


def _epoch_rank(seed: int, epoch: Column) -> Column:
    """Return a document's seeded pseudo-random sort key for an epoch."""
    return F.xxhash64(F.lit(seed), epoch, "doc_id")


def _compute_leaf_sizes(
    docs: DataFrame, config: MixtureConfig, token_count: Column
) -> DataFrame:
    sizes = docs.select(
        "doc_id",
        _path(config).alias("path"),
        F.explode(F.array(token_count)).alias("n_tokens"),
    )
    return sizes.where("n_tokens > 0")


def _node_weight(level: Level, depth: int) -> Column:
    """Return the weight of the node at ``depth`` (1-based) in ``path``."""
    weight = F.when(F.lit(False), 0.0)
    for key, value in sorted(
        level.weights.items(), key=lambda item: not isinstance(item[0], tuple)
    ):
        names = key if isinstance(key, tuple) else (key,)
        weight_key = F.array(*(F.lit(name).cast("string") for name in names))
        node_key = (
            F.slice("path", 1, depth)
            if isinstance(key, tuple)
            else F.slice("path", depth, 1)
        )
        weight = weight.when(node_key == weight_key, float(value))
    return weight.otherwise(float(level.default_weight))


def _allocate_quotas(sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each leaf with its token ``quota`` and the number of ``whole_epochs`` that the quota covers."""
    leaves = stage_as_parquet(
        sizes.groupBy("path").agg(
            F.count("*").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
        )
    )
    has_weight = (
        F.array_min(
            F.array(
                *(
                    _node_weight(level, depth)
                    for depth, level in enumerate(config.levels, 1)
                )
            )
        )
        > 0
    )
    corpus_tokens, eligible_tokens = leaves.agg(
        F.sum("n_tokens"), F.sum(F.when(has_weight, F.col("n_tokens")))
    ).first()
    budget = (
        round((corpus_tokens or 0) * config.corpus_share)
        if config.total_tokens is None
        else config.total_tokens
    )
    budget = min(budget, (eligible_tokens or 0) * config.max_epochs)

    leaves, quotas = leaves.where(has_weight), None
    for depth, level in enumerate(config.levels, 1):
        nodes = (
            leaves.groupBy(F.slice("path", 1, depth).alias("path"))
            .agg((F.sum("n_tokens") * config.max_epochs).alias("capacity"))
            .withColumns(
                {
                    "weight": _node_weight(level, depth),
                    "parent": F.slice("path", 1, depth - 1),
                }
            )
        )
        if quotas is None:
            quotas = _split_parent_quotas(nodes.withColumn("budget", F.lit(budget)))
        else:
            quotas = _split_parent_quotas(
                nodes.join(quotas.toDF("parent", "budget"), "parent")
            )
    return leaves.join(quotas, "path").withColumn(
        "whole_epochs", F.expr("int(quota DIV n_tokens)")
    )


def _split_parent_quotas(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget exactly among its children, returning ``path`` and ``quota``.

    Uses weighted water-filling: siblings get the same number of tokens per unit of weight, capped at their
    capacity. That rate is the maximum over all ``k`` of the rate obtained by saturating the ``k`` siblings
    with the lowest capacity-to-weight ratio. Shares are rounded with the largest remainder method.
    """
    siblings = Window.partitionBy("parent")
    by_ratio_asc = siblings.orderBy(F.col("capacity") / F.col("weight"), "path")
    saturated_capacity = F.sum("capacity").over(by_ratio_asc) - F.col("capacity")
    by_ratio_desc = siblings.orderBy(
        F.desc(F.col("capacity") / F.col("weight")), F.desc("path")
    )
    by_remainder = siblings.orderBy(
        F.expr("floor(share) >= capacity"), F.expr("floor(share) - share"), "path"
    )
    rounds_up = F.row_number().over(by_remainder) <= F.col("budget") - F.sum(
        F.floor("share")
    ).over(siblings)
    return (
        nodes.withColumn(
            "rate",
            (F.col("budget") - saturated_capacity)
            / F.sum("weight").over(by_ratio_desc),
        )
        .withColumn(
            "share",
            F.least(F.max("rate").over(siblings) * F.col("weight"), F.col("capacity")),
        )
        .select("path", (F.floor("share") + rounds_up.cast("bigint")).alias("quota"))
    )


def _compute_cutoff_ranks(
    sizes: DataFrame, leaves: DataFrame, n_leaves: int, seed: int
) -> DataFrame:
    """Return ``path`` and the inclusive cutoff ``last_rank`` for each leaf's final, partial epoch.

    To avoid sorting an entire leaf, its ranks are bucketed into ``ceil(sqrt(n_docs))`` ranges. Cumulative
    token counts identify the range in which the quota is reached, and only that range is sorted.
    """
    partial_epochs = leaves.selectExpr(
        "path",
        "whole_epochs",
        "quota % n_tokens AS wanted",
        "ceil(sqrt(n_docs)) AS n_ranges",
    ).where("wanted > 0")
    ranked = (
        lookup(sizes, partial_epochs, "path", "doc_id", n_leaves)
        .withColumn("rank", _epoch_rank(seed, F.col("whole_epochs")))
        .withColumn(
            "range",
            F.struct(
                "path",
                F.floor(F.col("rank") / 2.0**64 * F.col("n_ranges")).alias("number"),
            ),
        )
    )

    def sum_preceding_tokens(order_col: str) -> Column:
        return F.sum("n_tokens").over(
            Window.partitionBy("range.path").orderBy(order_col)
        ) - F.col("n_tokens")

    cutoff_ranges = (
        ranked.groupBy("range", "wanted")
        .agg(F.sum("n_tokens").alias("n_tokens"), F.min("rank").alias("first_rank"))
        .withColumn("room", F.col("wanted") - sum_preceding_tokens("range.number"))
        .where("room > 0 AND room <= n_tokens")
        .select("range", "room", "first_rank")
    )
    return (
        lookup(ranked, cutoff_ranges, "range", "doc_id", n_leaves)
        .groupBy("range", "room", "first_rank", "rank")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn(
            "taken",
            2 * sum_preceding_tokens("rank") + F.col("n_tokens") <= 2 * F.col("room"),
        )
        .groupBy("range.path")
        .agg(F.expr("max(if(taken, rank, try_subtract(first_rank, 1))) AS last_rank"))
    )
