"""Test near-duplicate detection and its building blocks against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from routepulse.llm.group_links import build_spanning_edges
from routepulse.llm.near_duplicates import (
    MinHash,
    drop_near_duplicates,
    find_near_duplicates,
)
from routepulse.llm.queries import near_duplicate_groups
from routepulse.llm.shingles import build_rare_prefixes
from routepulse.llm.star_components import find_connected_components
from routepulse.operators import skew
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)


def brute_force_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force(texts: dict, threshold_percent: int) -> dict:
    words = {
        doc_id: tuple((text or "").encode().lower().split())
        for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: {w[start : start + 5] for start in range(max(len(w) - 4, bool(w)))}
        for doc_id, w in words.items()
    }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n
        and 100 * n >= threshold_percent * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    return {
        doc_id: (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in brute_force_components(shingles, edges).items()
    }


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def test_connected_components_handles_chains_hubs_and_cycles(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-20, 40), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, node) for node in range(100, 400)),
        (50, 51),
        (51, 52),
        (52, 50),
        (51, 50),
    ]
    actual = find_connected_components(
        spark.createDataFrame([*edges, (60, 60), (61, None)], "a long, b long")
    ).collect()
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_splitting_groups_into_blocks_preserves_connectivity(spark):
    def build_distance_matchers(payloads, tiles):
        for tile in tiles:
            values = np.array(payloads[tile].to_pylist(), int)
            yield lambda row, candidates: abs(values[candidates] - values[row]) <= 2

    rng = random.Random(2)
    members = [
        (node % 7 > 0, node, rng.choice([5, rng.randrange(400)])) for node in range(300)
    ]
    members_df = spark.createDataFrame(
        [(int(g), n, str(v)) for g, n, v in members],
        "group long, node long, payload string",
    )
    all_edges = [
        (a[1], b[1])
        for a, b in combinations(members, 2)
        if a[0] == b[0] and abs(a[2] - b[2]) <= 2
    ]
    spanning_edges = build_spanning_edges(
        members_df, build_distance_matchers, block_rows=16
    ).collect()
    assert brute_force_components(range(300), spanning_edges) == brute_force_components(
        range(300), all_edges
    )


def test_similar_texts_share_a_rare_prefix_or_are_both_mostly_common(spark):
    rng = random.Random(4)
    word_sets = [
        {*range(rng.randint(6, 9)), *rng.sample(range(10, 60), rng.randrange(5))}
        for _ in range(200)
    ]
    texts_df = documents(
        spark, [" ".join(map(str, words)) for words in word_sets]
    ).withColumnRenamed("doc_id", "row")
    prefixes = {
        row.row: row
        for row in build_rare_prefixes(
            texts_df, width=1, min_percent=80, common_above=20
        ).collect()
    }
    assert {row.mostly_common for row in prefixes.values()} == {True, False}
    for a, b in combinations(prefixes.values(), 2):
        if 100 * len(word_sets[a.row] & word_sets[b.row]) >= 80 * len(
            word_sets[a.row] | word_sets[b.row]
        ):
            assert set(a.prefix) & set(b.prefix) or (
                a.mostly_common and b.mostly_common
            )


def test_minhash_derives_band_width_and_min_agreements_from_threshold():
    assert [MinHash(percent).band_width for percent in (80, 85, 100)] == [6, 7, 256]
    assert [MinHash(percent).min_agreements for percent in (80, 85, 100)] == [
        176,
        191,
        256,
    ]


def test_matches_brute_force_on_large_clusters_chains_and_threshold_boundary(spark):
    rng = random.Random(3)
    original = generate_text(rng, 150)
    boilerplate = generate_text(rng, 60)
    texts = [generate_text(rng, 100)]
    for _ in range(12):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    texts += [
        apply_random_edits(rng, original, rng.choice([1, 1, 1, 2, 3]))
        for _ in range(80)
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(15))}" for _ in range(40)
    ]
    templated_texts = [
        f"{boilerplate} {generate_text(rng, rng.randrange(12, 30))}" for _ in range(150)
    ]
    texts += templated_texts + [
        f"{text} {generate_text(rng, rng.randrange(1, 20))}"
        for text in templated_texts[:60]
    ]
    unique_words = [f"w{i}" for i in range(104)]
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:89]),
        " ".join(unique_words[16:]),
    ]
    texts += [
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        "la " * 5,
        "la " * 400_000,
        "la " * 4,
        "",
        " ",
        None,
    ]
    rng.shuffle(texts)
    rows = collect_by_doc_id(
        find_near_duplicates(documents(spark, texts), MinHash(85), block_rows=8)
    )
    assert {doc_id: tuple(row) for doc_id, row in rows.items()} == brute_force(
        dict(enumerate(texts)), 85
    )


def test_handles_duplicate_ids_and_nulls(spark):
    docs_df = with_clashing_columns(
        documents(spark, ["a", "a", "a", "b", "b", "a", None], [1, 1, 2, 2, 3, None, 4])
    )
    actual = Counter(
        (row.doc_id, row.component_id, row.kept)
        for row in find_near_duplicates(docs_df).collect()
    )
    assert actual == {
        (1, 1, True): 2,
        (2, 1, False): 2,
        (3, 1, False): 1,
        (None, None, True): 1,
        (4, 4, True): 1,
    }
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        1: 1,
        None: 1,
        4: 1,
    }


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, -1])
def test_duplicate_ids_keep_one_row_per_distinct_text(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    expected = [
        (1, "a"),
        (1, "b"),
        (None, "c"),
        (None, "d"),
        (None, None),
        (2, "e"),
        (3, None),
    ]
    ids, texts = zip(*expected, *expected[:5], (4, "E"), (5, "a"), (5, "a"))
    assert Counter(
        map(tuple, drop_near_duplicates(documents(spark, texts, ids)).collect())
    ) == Counter(expected)


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_report_matches_brute_force(spark, exports):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(exports, "documents")
    }
    assert {
        doc_id: tuple(row)
        for doc_id, row in collect_by_doc_id(
            near_duplicate_groups(spark, exports)
        ).items()
    } == brute_force(texts, 85)
