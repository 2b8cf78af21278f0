"""Test water-filling allocation against hand-computed and exact rational targets, and the resulting sampling."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from routepulse.llm.mixing import mix_sources, named_weights, round_robin_weights
from routepulse.llm.queries import source_mix, standard_mix
from routepulse.operators import skew
from tests.llm.corpora import (
    collect_by_doc_id,
    uses_python_workers,
    read_table_rows,
    with_clashing_columns,
)

SCHEMA = "doc_id long, source string, text string"


def exact_targets(sizes: dict, weights: dict) -> dict:
    budget, targets, uncapped_sources = (
        Fraction(3, 2) * sum(sizes.values()),
        {},
        set(sizes),
    )
    while uncapped_sources:
        budget_per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped_sources
        )
        over_cap = {
            source
            for source in uncapped_sources
            if budget_per_weight * weights[source] > 2 * sizes[source]
        }
        if not over_cap:
            return targets | {
                source: budget_per_weight * weights[source]
                for source in uncapped_sources
            }
        targets |= {source: 2 * sizes[source] for source in over_cap}
        uncapped_sources -= over_cap
    return targets


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # The budget is 450 words. "B" is capped first, which pushes "é" over its cap too. The remainder is split 1:3.
    sizes = {"B": 10, "a": 100, "é": 60, None: 130}
    docs_df = spark.createDataFrame(
        [(i, source, "w " * size) for i, (source, size) in enumerate(sizes.items())],
        SCHEMA,
    )
    allocations = {
        row.source: (row.weight, row.target)
        for row in standard_mix(docs_df).sources.collect()
    }
    assert allocations == {
        "B": (3, 20),
        "a": (1, 77.5),
        "é": (2, 120),
        None: (3, 232.5),
    }


def test_report_meets_exact_targets_within_half_a_document(spark, exports):
    report_df = source_mix(spark, exports)
    rows = collect_by_doc_id(report_df)
    docs = read_table_rows(exports, "documents")
    rows_by_source = defaultdict(list)
    for doc in docs:
        assert rows[doc["doc_id"]].size == len(doc["text"].encode().split())
        rows_by_source[doc["source"]].append(rows[doc["doc_id"]])
    sizes = {
        source: sum(row.size for row in group)
        for source, group in rows_by_source.items()
    }
    targets = exact_targets(
        sizes, {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    )
    for source, group in rows_by_source.items():
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(targets[source])
            for row in group
        )
        assert (
            abs(sum(row.taken for row in group) - targets[source])
            <= max(row.size for row in group) / 2
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in group)
    assert not uses_python_workers(report_df)


def test_large_source_sampling_depends_on_seed_but_not_query_plan(spark, monkeypatch):
    source_col = F.when(F.col("id") % 10 > 0, "large").alias("source")
    docs_df = spark.range(5_000).select(
        F.col("id").alias("doc_id"), source_col, F.lit("one two").alias("text")
    )

    def collect_sample(df, seed=0):
        mix = mix_sources(
            df, round_robin_weights([1]), budget_share=0.5, max_epochs=1.5, seed=seed
        )
        return Counter((row.source, row.doc_id) for row in mix.documents.collect())

    baseline = collect_sample(docs_df)
    assert Counter(source for source, _ in baseline.elements()) == {
        "large": 1_750,
        None: 750,
    }
    assert collect_sample(docs_df, seed=1) != baseline
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    assert collect_sample(docs_df.repartition(7)) == baseline


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "z " * 200_000),
        (2, "a", None),
        (3, "blank", " \n"),
    ]
    docs_df = with_clashing_columns(
        spark.createDataFrame([*rows, (4, "unnamed", "x"), (5, None, "x")], SCHEMA)
    )
    mix = mix_sources(
        docs_df.withColumn("repetition", F.lit(9)),
        named_weights({"a": 1, "blank": 5}),
        9,
        max_epochs=2,
    )
    targets = {row.source: row.target for row in mix.sources.collect()}
    assert targets == {"a": 400_008, "blank": 0, "unnamed": 0, None: 0}
    assert mix.takes.count() == 7
    assert mix.documents.columns == [*docs_df.columns, "repetition"]
    sampled_counts = Counter(
        (row.doc_id, row.repetition, row.size) for row in mix.documents.collect()
    )
    assert sampled_counts == {
        (doc_id, repetition, "extra"): 1 + (doc_id == 1)
        for doc_id in (1, None, 2)
        for repetition in (1, 2)
    }


def test_handles_empty_input(spark):
    mix = standard_mix(spark.createDataFrame([], SCHEMA))
    assert [df.count() for df in mix] == [0, 0, 0]
