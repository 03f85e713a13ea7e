"""Brute-force reference implementations of the operators."""

import re
import string

import numpy as np
import xxhash

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").translate(_LOWER)


def fingerprint(text, shingle_size=3):
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    values = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (values >> bit & 1).sum() > len(values)
    )


def min_component_ids(ids, adjacency):
    """Return the smallest non-null ID in each row's connected component of ``adjacency``."""
    components = np.arange(len(ids))
    while len(ids):
        neighbor_min = np.where(adjacency, components, components[:, None]).min(axis=1)
        if (neighbor_min == components).all():
            break
        components = np.minimum(neighbor_min, components)
    min_ids = {}
    for component, row_id in zip(components, ids):
        if row_id is not None:
            min_ids[component] = min(row_id, min_ids.get(component, row_id))
    return [min_ids.get(component) for component in components]


def simhash_groups(docs, shingle_size=3, max_distance=2):
    fingerprints = [fingerprint(text, shingle_size) for _, text in docs]
    adjacency = [
        [(left ^ right).bit_count() <= max_distance for right in fingerprints]
        for left in fingerprints
    ]
    ids = [doc_id for doc_id, _ in docs]
    return list(zip(ids, fingerprints, min_component_ids(ids, np.array(adjacency))))


def substring_edit_distances(pattern, text):
    """Return the minimum edit distance from ``pattern`` to a ``text`` substring per end offset."""
    text, offsets = np.array(text), np.arange(len(text) + 1)
    row = np.zeros(len(offsets), int)
    for i, word in enumerate(pattern, 1):
        substitution_cost = text != word if len(text) else 0
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + substitution_cost))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row


def find_fuzzy_matches(text, items, max_edit_rate=0.2, min_words=8):
    """Return ``{item_id: distance}`` for items found in ``text`` within their edit limits."""
    words = re.findall(r"\w+", (text or "").lower())
    matches = {}
    for item_id, item in items:
        pattern = re.findall(r"\w+", (item or "").lower())
        max_edits = min(
            int(len(pattern) * max_edit_rate + 1e-9), len(pattern) - min_words
        )
        if (
            max_edits >= 0
            and (distance := substring_edit_distances(pattern, words).min())
            <= max_edits
        ):
            matches[item_id] = distance
    return matches


def capped_targets(sizes, weights, budget, max_epochs):
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining = budget - sum(capped.values())
        targets = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        over_cap = [
            name for name in uncapped if targets[name] > max_epochs * sizes[name]
        ]
        if not over_cap:
            return capped | targets
        capped |= {name: max_epochs * sizes[name] for name in over_cap}
