"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of shuffled documents, repeated once per allowed pass. A document's virtual
finish time is the cumulative word count of its source, including that document, divided by the
source's target. The queues are merged by finish time and truncated at the budget, so the mix is
balanced throughout.

Both running sums use a range sort with one carry value per partition, so the work is distributed
regardless of the size or number of sources. Everything runs as DataFrame operations.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.staging import PassthroughColumns, stage, stage_with_row_ids
from orderlens.operators.ranking import rank_large_table, ascending_order
from orderlens.operators.windows import (
    GroupSum,
    RunningSum,
    range_partition,
    over_slices,
)

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Sampling settings for a corpus mix. Sizes are measured in words.

    ``weights`` maps sources to weights; unlisted sources are excluded. A sequence of weights is
    assigned round-robin to the sources in code point order, nulls last. The total word budget is
    ``budget`` times the corpus size and is split by weight. Each target is capped at ``passes``
    times its source's size, and the excess is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    passes: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(values) < 0 or self.budget < 0 or self.passes < 1:
            raise ValueError(
                "A mix needs weights and a budget of 0 or more, and at least one pass"
            )

    def weight(self, source: Column, position: Column) -> Column:
        """Return the weight of ``source``, given its ``position`` among the sorted sources."""
        if not isinstance(self.weights, Mapping):
            index = (position % len(self.weights)).cast("int")
            return F.lit([float(weight) for weight in self.weights])[index]
        cases = [
            F.when(source.eqNullSafe(name), float(w))
            for name, w in self.weights.items()
        ]
        return F.coalesce(*cases, F.lit(0.0))


def mix_sources(
    docs: DataFrame, config: MixConfig, *, position: str | None = "mix_position"
) -> DataFrame:
    """Return the mixed corpus, with each row repeated as many times as it is sampled.

    ``position`` names an added column holding the zero-based position in the mix; pass None to omit
    it. See :func:`mix_allocation` for the sampling rules.
    """
    passthrough = PassthroughColumns(docs, None, beside=["doc_id", "source"])
    sized_docs, samples = _sample_documents(docs, config, passthrough)
    mixed = sized_docs.join(samples.select("row", "turn"), "row")
    if position is None:
        return passthrough.restore(mixed)
    return passthrough.restore(mixed.withColumn(position, F.col("turn") - 1), position)


def mix_allocation(
    docs: DataFrame, config: MixConfig, *, keep: Sequence[str] | None = None
) -> DataFrame:
    """Return every row with ``size``, ``source_size``, ``target`` and ``taken`` (words sampled).

    Documents are sampled whole and the total never exceeds the budget, so a source may fall up to
    one document short of its target; the other sources absorb the difference. The shuffle depends
    only on the seed, ``doc_id`` and ``text``, so it is deterministic. Ties in finish time are
    broken by source.

    A null source is treated as a separate source. Null or blank texts have size 0 and are never
    sampled. Duplicate rows and rows with a null id are treated as ordinary documents. Empty input
    returns an empty result.
    """
    passthrough = PassthroughColumns(docs, keep, beside=["doc_id", "source"])
    sized_docs, samples = _sample_documents(docs, config, passthrough)
    sampled_words = samples.groupBy("row").agg(F.sum("size").alias("taken"))
    allocated = sized_docs.join(sampled_words, "row", "left").fillna({"taken": 0})
    return passthrough.restore(allocated, "size", "source_size", "target", "taken")


def _sample_documents(
    docs: DataFrame, config: MixConfig, passthrough: PassthroughColumns
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with sizes and targets, and one row per sample with its one-based ``turn``."""
    word_count = (
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
        .cast("long")
        .alias("size")
    )
    sort_key = F.xxhash64(F.lit(config.seed), "doc_id", "text").alias("lot")
    staged = stage_with_row_ids(
        docs.select("doc_id", "source", word_count, sort_key, passthrough.packed)
    )
    targets, budget = _compute_source_targets(staged, config)
    sized_docs = staged.join(targets, F.expr("source <=> queue_name"))

    queued = (
        sized_docs.filter("size > 0 AND target > 0")
        .withColumn("pass", F.explode(F.sequence(F.lit(1), F.lit(config.passes))))
        .select(
            "queue",
            "pass",
            F.xxhash64("lot", "pass").alias("lot"),
            "row",
            "size",
            "target",
        )
    )
    queued = range_partition(queued, ["queue", "pass", "lot", "row"])
    finish_times = over_slices(
        queued, ["queue"], {"served": RunningSum("size")}
    ).selectExpr("served / target AS finish", "queue", "row", "size")
    running_totals = {"spent": RunningSum("size"), "turn": RunningSum("1")}
    merged = over_slices(
        range_partition(finish_times, ["finish", "queue"]), [], running_totals
    )
    return sized_docs, merged.filter(F.col("spent") <= budget)


def _compute_source_targets(
    docs: DataFrame, config: MixConfig
) -> tuple[DataFrame, float]:
    """Return each source's queue number, size and target, and the total word budget.

    Uses water-filling: sources reach their caps in order of cap per unit of weight. For each prefix
    of capped sources, the rest share the remaining budget. The final number of words per unit of
    weight is the maximum over all such splits.
    """
    source_sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = (
        rank_large_table(source_sizes, ascending_order("source"))
        .withColumn("weight", config.weight(F.col("source"), F.col("position")))
        .withColumn("most", F.expr(f"if(weight > 0, source_size * {config.passes}, 0)"))
        .withColumn("full_at", F.expr("if(weight > 0, most / weight, 0)"))
    )
    aggregates = {
        "corpus": GroupSum("source_size"),
        "all_weight": GroupSum("weight"),
        "weight_so_far": RunningSum("weight"),
        "most_so_far": RunningSum("most"),
    }
    budget, words_per_weight = (
        over_slices(range_partition(sources, ["full_at", "position"]), [], aggregates)
        .withColumn("budget", F.col("corpus") * float(config.budget))
        .selectExpr(
            "max(budget)",
            "max(try_divide(budget - most_so_far + most, all_weight - weight_so_far + weight))",
        )
        .first()
    )
    targets = sources.select(
        F.col("source").alias("queue_name"),
        F.col("position").alias("queue"),
        "source_size",
        F.least("most", F.col("weight") * (words_per_weight or 0.0)).alias("target"),
    )
    return stage(targets), budget or 0.0
