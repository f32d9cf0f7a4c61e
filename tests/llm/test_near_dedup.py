import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from lodgebook.llm.arrays import counts_to_offsets
from lodgebook.llm.darts import WeightedSets, dart_signatures
from lodgebook.llm.near_dedup import (
    TILE_WEIGHT,
    Similarity,
    _build_cross_component_cells,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    split_on_whitespace,
    documents,
    random_words,
)


def make_weighted_sets(*sets: dict[int, float]) -> WeightedSets:
    elements = np.array(
        [element for weighted_set in sets for element in weighted_set], np.uint64
    )
    weights = np.array(
        [weight for weighted_set in sets for weight in weighted_set.values()]
    )
    return WeightedSets(
        elements,
        weights,
        counts_to_offsets(np.array([len(weighted_set) for weighted_set in sets])),
    )


@pytest.mark.parametrize("size, scale", [(3, 0.2), (40, 6), (3000, 2)])
def test_signature_match_rate_approximates_weighted_jaccard(size, scale):
    left, right = np.random.default_rng(size).random((2, size)) * scale
    signatures = dart_signatures(
        make_weighted_sets(dict(enumerate(left)), dict(enumerate(right))), 4000
    )
    expected = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(expected, abs=0.03)


def test_signature_is_independent_of_other_sets_in_batch():
    batch_signatures = dart_signatures(
        make_weighted_sets({}, {1: 2.0, 2: 1.0}, dict.fromkeys(range(900), 1.0), {}),
        120,
    )
    assert (
        batch_signatures[1]
        == dart_signatures(make_weighted_sets({2: 1.0, 1: 2.0}), 120)[0]
    ).all()
    assert (batch_signatures[0] == batch_signatures[3]).all()


def test_default_bands_have_high_collision_probability_at_threshold():
    assert Similarity().collision_probability(0.8) > 0.9999


def brute_force_near_dedup(rows: list[tuple]) -> Counter:
    tokenized = [split_on_whitespace((text or "").lower()) for _, text in rows]
    shingle_counts = [
        Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
        for words in tokenized
    ]
    components = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = sum(
            min(count, shingle_counts[right][shingle])
            for shingle, count in shingle_counts[left].items()
        )
        if overlap and 5 * overlap >= 4 * (
            shingle_counts[left].total() + shingle_counts[right].total() - overlap
        ):
            for member in (merged := components[left] | components[right]):
                components[member] = merged
    member_ids = [
        [rows[member][0] for member in members if rows[member][0] is not None]
        for members in components
    ]
    return Counter(
        (row[0], min(doc_ids, default=None), len(members))
        for row, doc_ids, members in zip(rows, member_ids, components)
    )


def generate_near_duplicates() -> list[tuple]:
    """Generate groups that straddle the similarity threshold, a transitive chain, and texts sharing only a passage."""
    rng = random.Random(3)

    def replace_random_words(words: list[str], num_edits: int) -> list[str]:
        edit_positions = rng.sample(range(len(words)), num_edits)
        return [
            f"edit{rng.random()}" if position in edit_positions else word
            for position, word in enumerate(words)
        ]

    texts = [
        replace_random_words(random_words(group, 120), rng.randrange(5))
        for group in (1, 2)
        for _ in range(40)
    ]
    texts += [random_words(3, 400)[start : start + 100] for start in range(0, 200, 9)]
    texts += [
        random_words(4, 60) + random_words(100 + i, rng.randrange(3, 25))
        for i in range(60)
    ]
    texts += [
        random_words(5, 44),
        random_words(5, 54),
        random_words(6, 43),
        random_words(6, 54),
        ["spam"] * 30,
        ["SPAM"] * 33,
        ["spam"] * 300,
    ]
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


@pytest.mark.parametrize("tile_weight", [TILE_WEIGHT, 500])
def test_clusters_match_brute_force_with_single_or_multiple_tiles(cluster, tile_weight):
    rows = generate_near_duplicates() + EDGE_CASE_ROWS
    docs = documents(cluster, rows, "node", "digest", "class_id")
    assert Counter(
        map(tuple, cluster_near_duplicates(docs, tile_weight=tile_weight).collect())
    ) == brute_force_near_dedup(rows)


def test_comparing_large_component_with_few_singletons_takes_linear_work(spark):
    members = spark.range(5000).selectExpr(
        "0L AS pivot", "id AS node", "10L AS weight", "least(id, 5) AS component"
    )
    cells = (
        _build_cross_component_cells(members, tile_weight=1000)
        .select("cell", "node")
        .collect()
    )
    assert len(cells) == 4995 + 5 * 51
    assert max(Counter(row.cell for row in cells).values()) < 150


def test_duplicates_exceeding_tile_weight_are_counted_and_deduplicated(cluster):
    text = " ".join(random_words(1, 100))
    longer_text = " ".join(random_words(1, 104))
    rows = [(1, text), (2, longer_text), (None, None)] * 600 + [
        (3, longer_text),
        (4, "alone"),
        (5, "twice"),
        (5, "twice"),
    ]
    docs = documents(cluster, rows, "row_key", "copy")
    assignments = Counter(
        map(tuple, cluster_near_duplicates(docs, tile_weight=500).collect())
    )
    hot_key_assignments = {(1, 1, 1201): 600, (2, 1, 1201): 600, (None, None, 600): 600}
    assert assignments == {
        **hot_key_assignments,
        (3, 1, 1201): 1,
        (4, 4, 1): 1,
        (5, 5, 2): 2,
    }
    expected_rows = [
        (*row, "theirs", "theirs")
        for row in [(1, text), (None, None), (4, "alone"), (5, "twice")]
    ]
    assert Counter(
        map(tuple, drop_near_duplicates(docs, tile_weight=500).collect())
    ) == Counter(expected_rows)


def test_empty_table(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
