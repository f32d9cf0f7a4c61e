"""License notice detection: MinHash LSH over sliding windows finds candidate templates, verified by containment.

A template matches when a text span at most 25% longer than the template contains a given fraction of its word shingles.
Templates are bucketed by size in powers of two. For each size, the text is split into windows of twice that many
shingles with 50% overlap, so every span fits entirely in one window. This gives a lower bound on the Jaccard similarity
between a matching window and its template, which determines the number of LSH bands for that size.
"""

import csv
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from importlib import resources
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lodgebook.llm.arrays import (
    HashIndex,
    intervals_to_mask,
    combine_hashes,
    mix64,
    value_counts,
)
from lodgebook.llm.batches import add_columns
from lodgebook.llm.words import NORMALIZED_BYTE_MAP, Words, split_words

SHINGLE_WORDS = 3
MIN_CONTAINMENT = 0.8
# Worst-case false negative rate: the probability that LSH fails to retrieve a matching template.
MISS_PROBABILITY = 1e-6
# The catalog is sent to every task. For reference, all SPDX license texts total fewer than a million words.
MAX_CATALOG_WORDS = 2_000_000
MAX_TEMPLATES = 5_000

_WINDOW_SCALE = 1.25
_BAND_ROWS = 2
_HASH_BATCH_SIZE = 1 << 17
_RESULT_SCHEMA = "licenses array<string>, matches array<struct<license: string, containment: double, start: int, end: int>>"


class Match(NamedTuple):
    """A template match over words `[start, end)`. `evidence` is the count of matched minus missing shingles."""

    license: str
    containment: float
    start: int
    end: int
    evidence: int


@dataclass(frozen=True)
class Template:
    license: str
    shingles: frozenset[str]
    hashes: np.ndarray
    needed: int

    @property
    def stretch(self) -> int:
        return int(_WINDOW_SCALE * len(self.hashes))

    def verify(self, shingles: list[str], offset: int) -> Match | None:
        """Return the highest-containment span in the window starting at word `offset`, or None if below threshold."""
        positions = [
            pos for pos, shingle in enumerate(shingles) if shingle in self.shingles
        ]
        counts = Counter()
        left = 0
        best_count = 0
        span = (0, 0)
        for pos in positions:
            counts[shingles[pos]] += 1
            while (
                positions[left] <= pos - self.stretch
                or counts[shingles[positions[left]]] > 1
            ):
                evicted = shingles[positions[left]]
                left = left + 1
                counts[evicted] -= 1
                if not counts[evicted]:
                    del counts[evicted]
            if len(counts) > best_count:
                best_count = len(counts)
                span = (offset + positions[left], offset + pos + SHINGLE_WORDS)
        size = len(self.shingles)
        return (
            Match(self.license, best_count / size, *span, 2 * best_count - size)
            if best_count >= self.needed
            else None
        )


class BandIndex:
    """MinHash LSH index of the templates whose maximum match span fits within `size` shingles."""

    def __init__(self, size: int, templates: list[Template], miss_probability: float):
        self.size, self.templates = size, templates
        self.least_similarity = min(
            t.needed / (2 * size + len(t.shingles) - t.needed) for t in templates
        )
        self.bands = math.ceil(
            math.log(miss_probability)
            / math.log1p(-(self.least_similarity**_BAND_ROWS))
        )
        # Multiplying by an odd number permutes the 32-bit hashes.
        self._permutations = (
            mix64(np.arange(self.bands * _BAND_ROWS)).astype(np.uint32) | 1
        )
        self._table = HashIndex(
            np.concatenate([self._band_keys(t.hashes[np.newaxis]) for t in templates])
        )
        self._shingles = HashIndex(
            value_counts(np.concatenate([t.hashes for t in templates]))[0]
        )

    def _band_keys(self, windows: np.ndarray) -> np.ndarray:
        """Compute the LSH band keys for each row of shingle hashes, flattened in row-major order."""
        signatures = np.full(
            (len(windows), len(self._permutations)), np.iinfo(np.uint32).max, np.uint32
        )
        for shingles in windows.astype(np.uint32).T:
            np.minimum(
                signatures,
                np.multiply.outer(shingles | 1, self._permutations),
                out=signatures,
            )
        return combine_hashes(signatures.astype(np.uint64).reshape(-1, _BAND_ROWS).T)

    def candidates(
        self, words: Words, hashes: np.ndarray, hits: np.ndarray
    ) -> Iterator[tuple[int, int, Template]]:
        """Yield `(start, end, template)` for each shingle window and template that share an LSH band.

        `hits` holds the positions of shingles that occur in any template. Windows with too few to match are not hashed.
        """
        hits = hits[self._shingles.matches(hashes[hits])[0]]
        row = words.rows_of(hits)
        aligned_starts = hits - (hits - words.offsets[row]) % self.size
        starts, _ = value_counts(
            np.concatenate(
                [
                    aligned_starts,
                    np.maximum(aligned_starts - self.size, words.offsets[row]),
                ]
            )
        )
        ends = np.minimum(
            starts + 2 * self.size,
            words.offsets[words.rows_of(starts) + 1] - SHINGLE_WORDS + 1,
        )
        has_min_hits = np.searchsorted(hits, ends) - np.searchsorted(
            hits, starts
        ) >= min(t.needed for t in self.templates)

        for batch in map(
            list,
            batched(
                np.flatnonzero(has_min_hits),
                _HASH_BATCH_SIZE // len(self._permutations) + 1,
            ),
        ):
            positions = np.minimum(
                starts[batch, np.newaxis] + np.arange(2 * self.size),
                ends[batch, np.newaxis] - 1,
            )
            query_idx, entry_idx = self._table.matches(
                self._band_keys(hashes[positions])
            )
            for pair in value_counts(
                query_idx // self.bands * len(self.templates) + entry_idx // self.bands
            )[0].tolist():
                window_idx, template_idx = divmod(pair, len(self.templates))
                yield int(starts[batch[window_idx]]), int(
                    ends[batch[window_idx]]
                ), self.templates[template_idx]


class LicenseCatalog:
    """Search index of `(license, text)` templates. A license may have several, each at least three words long."""

    def __init__(
        self,
        templates: Iterable[tuple[str, str]],
        min_containment: float = MIN_CONTAINMENT,
        miss_probability: float = MISS_PROBABILITY,
    ):
        parsed = [
            _parse_template(name, text, min_containment) for name, text in templates
        ]
        shingles = np.concatenate(
            [np.zeros(0, np.uint64), *(template.hashes for template in parsed)]
        )
        if len(parsed) > MAX_TEMPLATES or len(shingles) > MAX_CATALOG_WORDS:
            raise ValueError(
                "The catalog is too large to send to every task; scan with one part of it at a time"
            )
        by_size: dict[int, list[Template]] = {}
        for template in parsed:
            by_size.setdefault(1 << (template.stretch - 1).bit_length(), []).append(
                template
            )
        self.indexes = [
            BandIndex(size, bucket, miss_probability)
            for size, bucket in sorted(by_size.items())
        ]
        self._shingles = HashIndex(value_counts(shingles)[0])

    def matches(self, texts: pa.StringArray) -> list[set[Match]]:
        """Return the set of verified matches for each text."""
        words = split_words(texts, NORMALIZED_BYTE_MAP)
        hashes = words.rolling_hashes(SHINGLE_WORDS)
        hits, _ = self._shingles.matches(hashes)
        candidates = [
            candidate
            for index in self.indexes
            for candidate in index.candidates(words, hashes, hits)
        ]
        starts, ends = (
            np.array([candidate[i] for candidate in candidates], np.int64)
            for i in (0, 1)
        )
        positions = np.flatnonzero(intervals_to_mask(len(words), starts, ends))
        shingles = words.phrases(positions, SHINGLE_WORDS).to_pylist()

        matches = [set() for _ in range(len(texts))]
        for (start, end, template), row, idx in zip(
            candidates, words.rows_of(starts), np.searchsorted(positions, starts)
        ):
            if match := template.verify(
                shingles[idx : idx + end - start], start - int(words.offsets[row])
            ):
                matches[row].add(match)
        return matches

    def __call__(self, texts: pa.StringArray) -> dict:
        """Compute the `scan_licenses` output columns for a batch of texts."""
        resolved = [
            _resolve_overlapping_matches(matches) for matches in self.matches(texts)
        ]
        return {
            "licenses": [
                sorted({match.license for match in matches}) for matches in resolved
            ],
            "matches": [[match[:4] for match in matches] for matches in resolved],
        }


def standard_templates() -> list[tuple[str, str]]:
    """Load the officially published names, identifiers and standard notices of common public licenses."""
    with resources.files(__package__).joinpath("license_templates.tsv").open(
        encoding="utf-8"
    ) as tsv_file:
        return [
            (row["license"], row["text"])
            for row in csv.DictReader(tsv_file, delimiter="\t", quoting=csv.QUOTE_NONE)
        ]


def scan_licenses(docs: DataFrame, catalog: LicenseCatalog | None = None) -> DataFrame:
    """Scan each row's full `text` and add `licenses` and `matches`, replacing existing columns with those names.

    Matching ignores case, punctuation and whitespace. Licenses are distinct and sorted. Matches are in text order, each
    with its containment and word range `[start, end)`. Overlaps are resolved by keeping the highest-scoring match, with
    ties broken by position, then license name. Null and empty texts have no matches. Duplicate rows get identical
    results, and empty input produces empty output. The default catalog is built from `standard_templates()`.
    """
    return add_columns(
        docs, "text", _RESULT_SCHEMA, catalog or LicenseCatalog(standard_templates())
    )


def _parse_template(name: str, text: str, min_containment: float) -> Template:
    words = split_words(pa.array([text or ""]), NORMALIZED_BYTE_MAP)
    starts, _ = words.windows(SHINGLE_WORDS)
    if not len(starts):
        raise ValueError(f"A template of {name} has fewer than {SHINGLE_WORDS} words")
    shingles = frozenset(words.phrases(starts, SHINGLE_WORDS).to_pylist())
    min_shingles = max(math.ceil(round(min_containment * len(shingles), 9)), 1)
    return Template(
        name, shingles, words.rolling_hashes(SHINGLE_WORDS)[starts], min_shingles
    )


def _resolve_overlapping_matches(matches: set[Match]) -> list[Match]:
    """Greedily select the best non-overlapping matches, since related licenses share most of their wording."""
    selected, covered_positions = [], set()
    for match in sorted(
        matches, key=lambda m: (-m.evidence, -m.containment, m.start, m.license, m.end)
    ):
        if covered_positions.isdisjoint(range(match.start, match.end)):
            covered_positions.update(range(match.start, match.end))
            selected.append(match)
    return sorted(selected, key=lambda match: match.start)
