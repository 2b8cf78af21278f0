"""Mix data sources to target weights by capped water-filling, using only DataFrame operations."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routepulse.llm.corpus import unpack_row_with_column
from routepulse.operators.joins import join_null_safe
from routepulse.operators.skew import lookup_join
from routepulse.sources.scratch import checkpoint_with_metrics, stored

WeightFunction = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DRAW_BITS = 62
_BITS_PER_STEP = 10


class Mix(NamedTuple):
    """Result of mixing: per-source targets, per-document copy counts and the resampled documents."""

    sources: DataFrame  # source, source_size, weight, target
    takes: DataFrame  # per input row: doc_id, source, size, source_size, target, copies
    documents: DataFrame  # one row per sampled copy, numbered from 1 in ``repetition``


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Assign weights by source name. Unlisted sources and the null source get ``default``."""
    names = F.lit(list(weights))
    values = F.lit([float(weight) for weight in weights.values()])
    weight = F.map_from_arrays(names.cast("array<string>"), values)[F.col("source")]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(weight, F.lit(float(default)))
    )


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to sources sorted in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        sorted_sources = sources.orderBy(F.asc_nulls_last("source"))
        sorted_sources, _ = checkpoint_with_metrics(
            sorted_sources.withColumn("part", F.spark_partition_id())
        )
        offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
        partition_offsets = (
            sorted_sources.groupBy("part")
            .count()
            .select("part", offset.alias("before"))
        )
        rank = F.col("before") + F.row_number().over(
            Window.partitionBy("part").orderBy(F.asc_nulls_last("source"))
        )
        weight = F.lit([float(weight) for weight in weights])[
            ((rank - 1) % len(weights)).cast("int")
        ]
        return sorted_sources.join(partition_offsets, "part").select(
            *sources.columns, weight.alias("weight")
        )

    return assign_weights


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget_share: float,
    max_epochs: float,
    seed: int = 0,
) -> Mix:
    """Upsample or downsample documents so that each ``source`` contributes words in proportion to its weight.

    The budget is ``budget_share`` times the word count of ``docs``. ``weight_fn`` adds a ``weight`` column to
    a DataFrame of ``source`` and ``source_size``. Each target is capped at ``max_epochs`` times the source
    size. The excess is redistributed by weight, or left unallocated once every source is capped.

    Every document is included once per full epoch of its source. The remaining fraction is sampled in the
    order of a hash of ``seed`` and the document id, so each source is within half a document of its target
    and the result is deterministic regardless of partitioning.

    Null is treated as a regular source. Null and empty texts have size 0, and a source with no words or
    no positive weight contributes nothing. Rows with duplicate or null ids are all counted and are sampled
    together. Other columns pass through, except one named ``repetition``. Empty input gives empty output.
    """
    if budget_share < 0 or max_epochs < 0:
        raise ValueError("budget_share and max_epochs must not be negative")
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id"), 64 - _DRAW_BITS
    ).alias("draw")
    word_count = (
        F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size")
    )
    doc_sizes = stored(
        docs.select("doc_id", "source", word_count, sample_hash), "sizes"
    )

    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    totals, metrics = checkpoint_with_metrics(
        totals, words=F.sum("source_size"), most_documents=F.max("documents")
    )
    weighted_sources, _ = checkpoint_with_metrics(weight_fn(totals.drop("documents")))
    sources = _water_fill(
        weighted_sources, budget_share * (metrics["words"] or 0), max_epochs
    )
    plan = _plan_repetitions(doc_sizes, sources, metrics["most_documents"] or 0)

    copies = F.col("epochs") + F.coalesce(
        F.col("draw") < F.col("cutoff"), F.lit(False)
    ).cast("long")
    doc_plan = lookup_join(doc_sizes, plan, ["source"], "inner", "draw")
    rows = lookup_join(
        docs.select(F.struct("*").alias("row"), "source", sample_hash),
        plan,
        ["source"],
        "inner",
        "draw",
    )
    repeated = rows.filter(copies > 0).select(
        "row", F.explode(F.sequence(F.lit(1), copies)).alias("repetition")
    )
    return Mix(
        sources,
        doc_plan.select(
            "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
        ),
        unpack_row_with_column(repeated, "repetition", F.col("repetition")),
    )


def _water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target``, raising the words per unit of weight until no more sources hit their cap."""
    weight = F.greatest("weight", F.lit(0.0))
    capacity = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        capped = weight * level > capacity
        allocated, uncapped_weight = sources.agg(
            F.sum(F.when(capped, capacity)), F.sum(F.when(~capped, weight))
        ).first()
        next_level = (
            (budget - (allocated or 0.0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", F.least(weight * level, capacity))
        level = next_level


def _plan_repetitions(
    doc_sizes: DataFrame, sources: DataFrame, max_docs_per_source: int
) -> DataFrame:
    """Add each source's full ``epochs`` and the hash ``cutoff`` below which a document gets one extra copy.

    The cutoff is found by radix selection, ten bits per step, to avoid sorting all documents of a source.
    Each step sums word counts into 1,024 buckets and descends into the one where the running total
    crosses the target.
    """
    sources = sources.withColumn(
        "epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    )
    remainder = F.col("target") - F.col("epochs") * F.col("source_size")
    search = sources.filter(remainder > 0).select(
        "source", F.lit(0).cast("long").alias("prefix"), remainder.alias("wanted")
    )

    n_steps = max_docs_per_source.bit_length() // _BITS_PER_STEP
    shifts = [_DRAW_BITS - step * _BITS_PER_STEP for step in range(n_steps + 1)]
    for shift, next_shift in zip(shifts, [*shifts[1:], 0]):
        candidates = lookup_join(
            doc_sizes.withColumn("prefix", _draw_prefix(shift)),
            search,
            ["source", "prefix"],
            "inner",
            "draw",
        )
        preceding_words = F.sum("words").over(
            Window.partitionBy("source").orderBy("prefix")
        ) - F.col("words")
        search, _ = checkpoint_with_metrics(
            candidates.groupBy(
                "source", "wanted", _draw_prefix(next_shift).alias("prefix")
            )
            .agg(F.sum("size").alias("words"))
            .withColumn("wanted", F.col("wanted") - preceding_words)
            .filter((F.col("wanted") >= 0) & (F.col("wanted") < F.col("words")))
        )

    cutoff = F.col("prefix") + (2 * F.col("wanted") >= F.col("words")).cast("long")
    return checkpoint_with_metrics(
        join_null_safe(
            sources, search.select("source", cutoff.alias("cutoff")), ["source"], "left"
        )
    )[0]


def _draw_prefix(shift: int) -> Column:
    return F.shiftright("draw", shift)
