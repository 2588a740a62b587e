"""Brute-force reference implementations of the text operators in pure Python."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence

import xxhash

Document = tuple[int | None, str | None]


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """Return the unsigned 64-bit SimHash fingerprint of the text."""
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = split_words(lowered)
    shingles = [
        words[i : i + shingle_words]
        for i in range(max(len(words) - shingle_words + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_groups(fingerprints: Sequence[int], radius: int) -> set[frozenset[int]]:
    """Return the connected components formed by linking all pairs within Hamming distance ``radius``."""
    groups: set[frozenset[int]] = set()
    for value in set(fingerprints):
        adjacent = {
            group
            for group in groups
            if any((value ^ other).bit_count() <= radius for other in group)
        }
        groups = groups - adjacent | {frozenset({value}).union(*adjacent)}
    return groups


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_duplicate_positions(
    docs: Sequence[tuple[int | None, Sequence]], width: int
) -> list[set[int]]:
    """For each hashable sequence, return the positions covered by a window that also occurs under a lower ID."""
    min_id_by_window = {}
    for doc_id, items in sorted(
        (doc for doc in docs if doc[0] is not None), key=lambda doc: doc[0]
    ):
        for i in range(len(items) - width + 1):
            min_id_by_window.setdefault(items[i : i + width], doc_id)
    duplicate_positions = [set() for _ in docs]
    for positions, (doc_id, items) in zip(duplicate_positions, docs):
        for i in range(len(items) - width + 1) if doc_id is not None else ():
            if min_id_by_window[items[i : i + width]] < doc_id:
                positions.update(range(i, i + width))
    return duplicate_positions


def deduplicate_words(docs: Sequence[Document], width: int) -> list[list[str]]:
    """Return each document's remaining words after removing duplicate passages."""
    tokenized = [(doc_id, tuple(split_words(text))) for doc_id, text in docs]
    pairs = zip(tokenized, find_duplicate_positions(tokenized, width))
    return [
        [word for i, word in enumerate(words) if i not in removed]
        for (_, words), removed in pairs
    ]


def deduplicate_bytes(docs: Sequence[Document], width: int) -> list[tuple[bytes, int]]:
    """Return each document's remaining bytes after deduplication and the number of removed spans."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    return [
        (
            bytes(byte for i, byte in enumerate(data) if i not in removed),
            sum(i - 1 not in removed for i in removed),
        )
        for (_, data), removed in zip(encoded, find_duplicate_positions(encoded, width))
    ]


def find_benchmark_matches(
    text: str | None,
    items: Sequence[Document],
    shingle_words: int,
    min_similarity: float,
    radius: int,
) -> dict[int, float]:
    """Return each matching item's best similarity over all item-sized windows within the Hamming radius."""

    def hash_shingles(text: str | None) -> list[int]:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        hashes = []
        for i in range(len(words) - shingle_words + 1):
            hashes.append(42)
            for word in words[i : i + shingle_words]:
                hashes[-1] = xxhash.xxh64_intdigest(word.encode(), hashes[-1])
        return hashes

    item_shingles = [
        (item_id, Counter(hash_shingles(item))) for item_id, item in set(items)
    ]
    item_frequency = Counter(
        shingle for _, counts in item_shingles for shingle in counts
    )

    def sum_weights(counts: Counter, bit: int | None = None) -> int:
        selected = (shingle for shingle in counts if bit is None or shingle >> bit & 1)
        return sum(
            counts[shingle] * math.ceil(16 / max(item_frequency[shingle], 1))
            for shingle in selected
        )

    def fingerprint(counts: Counter) -> int:
        return sum(
            1 << bit
            for bit in range(64)
            if 2 * sum_weights(counts, bit) > sum_weights(counts)
        )

    text_shingles = hash_shingles(text)
    best_scores = {}
    for item_id, counts in item_shingles:
        for i in (
            range(max(len(text_shingles) - counts.total(), 0) + 1) if counts else ()
        ):
            window = Counter(text_shingles[i : i + counts.total()])
            similarity = sum_weights(window & counts) / sum_weights(window | counts)
            if (
                similarity >= min_similarity
                and (fingerprint(window) ^ fingerprint(counts)).bit_count() <= radius
            ):
                best_scores[item_id] = max(similarity, best_scores.get(item_id, 0))
    return best_scores
