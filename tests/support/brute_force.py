"""Brute-force reference implementations used to verify the distributed algorithms."""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable

import regex

from lodgebook.functions import russian

_BREAK_CLASSES = """
    ALetter Hebrew_Letter Numeric Katakana ExtendNumLet MidLetter MidNum MidNumLet Single_Quote Double_Quote
"""
_LETTER_CLASSES = {"ALetter", "Hebrew_Letter"}
_ALPHANUMERIC_CLASSES = _LETTER_CLASSES | {"Numeric"}


def _get_break_class(character: str) -> str:
    return next(
        (
            name
            for name in _BREAK_CLASSES.split()
            if regex.match(rf"\p{{WB={name}}}", character)
        ),
        "Other",
    )


def _is_within_word(far_left: str, left: str, right: str, far_right: str) -> bool:
    def is_mid_word_punctuation(before: str, middle: str, after: str) -> bool:
        is_mid_num_let_or_quote = middle in ("MidNumLet", "Single_Quote")
        joins_letters = {before, after} <= _LETTER_CLASSES and (
            is_mid_num_let_or_quote or middle == "MidLetter"
        )
        joins_hebrew = before == after == "Hebrew_Letter" and middle == "Double_Quote"
        return (
            joins_letters
            or joins_hebrew
            or before == after == "Numeric"
            and (is_mid_num_let_or_quote or middle == "MidNum")
        )

    return (
        {left, right} <= _ALPHANUMERIC_CLASSES
        or left == right == "Katakana"
        or (left, right) == ("Hebrew_Letter", "Single_Quote")
        or (
            "ExtendNumLet" in (left, right)
            and {left, right} <= _ALPHANUMERIC_CLASSES | {"Katakana", "ExtendNumLet"}
        )
        or is_mid_word_punctuation(far_left, left, right)
        or is_mid_word_punctuation(left, right, far_right)
    )


def words(text: str) -> list[str]:
    """Tokenize text into lowercase words by checking the Unicode Standard Annex #29 rules at every boundary."""
    units = regex.findall(r"(?s).[\p{WB=Extend}\p{WB=Format}\p{WB=ZWJ}]*", text)
    break_classes = [
        "Other",
        "Other",
        *(_get_break_class(unit[0]) for unit in units),
        "Other",
    ]
    segments = []
    for i, unit in enumerate(units):
        if _is_within_word(*break_classes[i : i + 4]):
            segments[-1] += unit
        else:
            segments.append(unit)
    return [
        segment.lower()
        for segment in segments
        if regex.search(r"[\p{L}\p{Nd}]", segment)
    ]


def _strip_suffix(region: str, suffixes: str, suffixes_after_a: str = "") -> str | None:
    """Strip the longest matching suffix; return None if none matches or it lacks a required preceding а or я."""
    suffix = max(
        (s for s in (suffixes + " " + suffixes_after_a).split() if region.endswith(s)),
        key=len,
        default=None,
    )
    if suffix is None:
        return None
    stripped = region.removesuffix(suffix)
    return (
        stripped
        if suffix not in suffixes_after_a.split() or stripped.endswith(("а", "я"))
        else None
    )


def _first_not_none(*values: str | None) -> str:
    return next(value for value in values if value is not None)


def stem(word: str) -> str:
    """Return the Snowball Russian stem, following the published algorithm step by step."""
    word = word.replace("ё", "е")
    vowel_pattern = "".join("v" if letter in russian.VOWELS else "c" for letter in word)
    if "v" not in vowel_pattern:
        return word
    prefix = word[: vowel_pattern.index("v") + 1]
    rv = word[vowel_pattern.index("v") + 1 :]
    before_r2 = regex.match("c*v+c+v+c", vowel_pattern)

    without_reflexive = _first_not_none(_strip_suffix(rv, russian.REFLEXIVE), rv)
    adjectival = _strip_suffix(without_reflexive, russian.ADJECTIVE)
    if adjectival is not None:
        adjectival = _first_not_none(
            _strip_suffix(adjectival, russian.PARTICIPLE, russian.PARTICIPLE_AFTER_A),
            adjectival,
        )
    gerund = _strip_suffix(rv, russian.GERUND, russian.GERUND_AFTER_A)
    verb = _strip_suffix(without_reflexive, russian.VERB, russian.VERB_AFTER_A)
    rv = _first_not_none(
        gerund,
        adjectival,
        verb,
        _strip_suffix(without_reflexive, russian.NOUN),
        without_reflexive,
    ).removesuffix("и")

    without_derivational = _strip_suffix(rv, russian.DERIVATIONAL)
    if (
        without_derivational is not None
        and before_r2
        and len(prefix + without_derivational) >= before_r2.end()
    ):
        rv = without_derivational
    if rv.endswith("ь"):
        return prefix + rv[:-1]
    rv = _first_not_none(_strip_suffix(rv, russian.SUPERLATIVE), rv)
    return prefix + (rv[:-1] if rv.endswith("нн") else rv)


def build_adjacency_list(edges: Iterable[tuple]) -> dict[Hashable, list]:
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
        adjacency[dst].append(src)
    return adjacency


def compute_shortest_distances(
    adjacency: dict, sources: Iterable
) -> dict[Hashable, int]:
    distances = dict.fromkeys(sources, 0)
    queue = list(distances)
    for vertex in queue:
        for neighbour in adjacency[vertex]:
            if neighbour not in distances:
                distances[neighbour] = distances[vertex] + 1
                queue.append(neighbour)
    return distances


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    adjacency = build_adjacency_list(edges)
    unvisited, components = set(adjacency), set()
    while unvisited:
        component = frozenset(compute_shortest_distances(adjacency, [unvisited.pop()]))
        components.add(component)
        unvisited -= component
    return components


def compute_page_rank(edges: Iterable[tuple], iterations: int) -> dict[Hashable, float]:
    adjacency = build_adjacency_list(edges)
    scores = dict.fromkeys(adjacency, 1.0)
    for _ in range(iterations):
        scores = {
            v: 0.15 + 0.85 * sum(scores[u] / len(adjacency[u]) for u in neighbours)
            for v, neighbours in adjacency.items()
        }
    return scores


def find_nearest_by_shared_owners(
    item_owner_pairs: Iterable[tuple], k: int
) -> list[tuple]:
    owners_by_item = defaultdict(set)
    for item, owner in item_owner_pairs:
        owners_by_item[item].add(owner)
    rows = []
    for item, owners in owners_by_item.items():
        ranking = sorted(
            (-len(owners & other_owners), other)
            for other, other_owners in owners_by_item.items()
            if other != item and owners & other_owners
        )
        for rank, (neg_shared_count, other) in enumerate(ranking[:k], 1):
            rows.append(
                (
                    item,
                    rank,
                    other,
                    -neg_shared_count,
                    -neg_shared_count / len(owners | owners_by_item[other]),
                )
            )
    return rows


def compute_stay_costs(registrations: list[dict], rooms: list[dict]) -> list[dict]:
    """Return registrations with a non-null client ID and a matching room, adding a nullable `cost` field."""
    prices = {
        row["room_id"]: row["price_per_day"]
        for row in sorted(rooms, key=lambda row: -row["seq"])
    }
    prices.pop(None, None)
    stays = [
        row
        for row in registrations
        if row["client_id"] is not None and row["room_id"] in prices
    ]
    duration_price_pairs = (
        (row["duration_days"], prices[row["room_id"]]) for row in stays
    )
    return [
        row | {"cost": None if None in pair else pair[0] * pair[1]}
        for row, pair in zip(stays, duration_price_pairs)
    ]


def get_top_spenders(stays: list[dict], limit: int) -> list[int]:
    totals = Counter()
    for stay in stays:
        totals[stay["client_id"]] += stay["cost"] or 0
    return sorted(totals, key=lambda client_id: (-totals[client_id], client_id))[:limit]
