import random

import numpy as np
import pyarrow as pa
import pytest

from lodgebook.llm.licenses import (
    MISS_PROBABILITY,
    LicenseCatalog,
    scan_licenses,
    standard_templates,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_words


def compute_max_containment(template: list[str], text: list[str]) -> float:
    template_shingles, text_shingles = (
        [*zip(words, words[1:], words[2:])] for words in (template, text)
    )
    windows = (
        text_shingles[start : start + int(1.25 * len(template_shingles))]
        for start in range(len(text_shingles))
    )
    return max(
        (
            len(set(template_shingles) & set(window)) / len(set(template_shingles))
            for window in windows
        ),
        default=0,
    )


def test_lsh_retrieves_all_brute_force_matches():
    rng = random.Random(5)
    templates = {
        f"made-up-{size}": random_words(size, size, 50)
        for size in (3, 4, 7, 12, 27, 28, 60, 130)
    }
    texts = []
    for seed in range(200):
        notice = list(rng.choice(list(templates.values())))
        for _ in range(rng.randrange(len(notice) // 8 + 2)):
            position = rng.randrange(len(notice))
            notice[position : position + rng.randrange(2)] = [
                "inserted"
            ] * rng.randrange(5)
        texts.append(
            random_words(1000 + seed, rng.randrange(90), 50)
            + notice
            + random_words(seed, rng.randrange(3), 50)
        )

    catalog = LicenseCatalog(
        (name, " ".join(words)) for name, words in templates.items()
    )
    num_matched = 0
    for text, matches in zip(
        texts, catalog.matches(pa.array([" ".join(text) for text in texts]))
    ):
        expected = {
            name: containment
            for name, words in templates.items()
            if (containment := compute_max_containment(words, text)) >= 0.8
        }
        assert {
            match.license: match.containment for match in sorted(matches)
        } == expected
        num_matched += bool(expected)
    assert 50 < num_matched < 190


def test_band_collision_rate_matches_theoretical_probability():
    for index in LicenseCatalog(standard_templates()).indexes:
        assert (1 - index.least_similarity**2) ** index.bands <= MISS_PROBABILITY
    shingles = np.random.default_rng(0).integers(0, 2**64, (200, 50), np.uint64)
    collisions = index._band_keys(shingles[:, :40]) == index._band_keys(
        shingles[:, 30:]
    )
    assert collisions.mean() == pytest.approx(0.2**2, rel=0.1)
    assert collisions.reshape(200, -1).any(axis=1).all()


def test_each_standard_template_matches_only_its_own_license():
    names, notices = zip(*standard_templates())
    texts = pa.array(
        [
            f"Some words before.\n * {notice.upper()}\nSome words after."
            for notice in notices
        ]
    )
    assert LicenseCatalog(standard_templates())(texts)["licenses"] == [
        [name] for name in names
    ]


def test_finds_notices_at_any_position_and_none_in_edge_case_rows(spark):
    long_text = EDGE_CASE_ROWS[-1][1]
    rows = [
        (1, f"All rights reserved.\n{long_text}\nReleased under the MIT License."),
        (2, "All rights are mine."),
    ]
    result = scan_licenses(
        documents(spark, rows + EDGE_CASE_ROWS, "licenses", "matches")
    ).collect()
    assert len(result) == len(rows + EDGE_CASE_ROWS)
    assert [
        (row.doc_id, row.licenses, [tuple(match) for match in row.matches])
        for row in result
        if row.matches
    ] == [
        (
            1,
            ["All-Rights-Reserved", "MIT"],
            [("All-Rights-Reserved", 1.0, 0, 3), ("MIT", 1.0, 72_004, 72_008)],
        )
    ]
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_rejects_template_shorter_than_one_shingle_but_allows_empty_catalog():
    with pytest.raises(ValueError, match="fewer than 3 words"):
        LicenseCatalog([("Short", "MIT License")])
    assert LicenseCatalog([])(pa.array(["All rights reserved."]))["licenses"] == [[]]
