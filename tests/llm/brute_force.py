"""Reference implementations of the operators, written for clarity rather than speed."""

import re
from collections import Counter
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations, cycle, groupby

import xxhash


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def license_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def quality_measures(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated 8-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def simhash(text: str | None) -> int:
    tokens = words(lower(text))
    shingles = [
        tokens[start : start + 3] for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def near_duplicate_components(
    fingerprints: Iterable[int], max_distance: int = 3
) -> dict[int, int]:
    """Group unsigned fingerprints into connected components by Hamming distance."""
    fingerprints = set(fingerprints)
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    )
    return connected_components(fingerprints, edges)


def repeated_spans(
    texts: list[str | None], window_size: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte ranges covered by windows that repeat in the corpus."""
    encoded = [(text or "").encode() for text in texts]
    windows_by_text = [
        [data[i : i + window_size] for i in range(len(data) - window_size + 1)]
        for data in encoded
    ]
    counts = Counter(window for windows in windows_by_text for window in windows)
    result = []
    for data, windows in zip(encoded, windows_by_text):
        mask = bytearray(len(data))
        for i, window in enumerate(windows):
            if counts[window] > 1:
                mask[i : i + window_size] = b"\x01" * window_size
        runs = [
            list(run)
            for is_repeated, run in groupby(range(len(data)), mask.__getitem__)
            if is_repeated
        ]
        result.append([(run[0], run[-1] + 1) for run in runs])
    return result


def bytes_outside_spans(text: str | None, spans: list[tuple[int, int]]) -> list[bytes]:
    data = (text or "").encode()
    offsets = [0, *(offset for span in spans for offset in span), len(data)]
    return [data[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])]


def mix_targets(sizes: dict[str | None, int]) -> dict[str | None, Fraction]:
    """Allocate 150% of the total size across sources, cycling through weights 5, 2 and 1.

    Each target is capped at twice the source's size, and the excess is redistributed.
    """
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets = dict.fromkeys(sizes, Fraction(0))
    excess = Fraction(3, 2) * sum(sizes.values())
    while excess:
        total_weight = sum(weights.values())
        budget = excess
        excess = 0
        for source, weight in list(weights.items()):
            targets[source] += budget * weight / total_weight
            if targets[source] > 2 * sizes[source]:
                excess += targets[source] - 2 * sizes[source]
                targets[source] = 2 * sizes[source]
                del weights[source]
    return targets
