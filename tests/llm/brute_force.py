"""Brute-force reference implementations of the operators."""

import re
from itertools import combinations

from tests.llm.support import words_in

_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def find_pii_spans(text):
    """Return PII spans as (kind, start, end) tuples, sorted by start offset and then by pattern order."""
    spans = []
    for kind, pattern in _PII_PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = [
                int(character)
                for character in reversed(match[0])
                if character.isdigit()
            ]
            luhn_sum = sum(digits[0::2]) + sum(
                2 * digit - 9 * (digit > 4) for digit in digits[1::2]
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 12 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


def edit_distance(left, right):
    previous_row = list(range(len(right) + 1))
    for i, left_token in enumerate(left, 1):
        row = [i]
        for j, right_token in enumerate(right, 1):
            row.append(
                min(
                    previous_row[j] + 1,
                    row[-1] + 1,
                    previous_row[j - 1] + (left_token != right_token),
                )
            )
        previous_row = row
    return previous_row[-1]


def count_unshared_passage_words(words, other_words):
    """Count the words in runs of eight or more that are not covered by a five-word shingle of the other text."""
    other_shingles = {
        tuple(other_words[start : start + 5]) for start in range(len(other_words) - 4)
    }
    shared_starts = (
        start
        for start in range(len(words) - 4)
        if tuple(words[start : start + 5]) in other_shingles
    )
    covered_positions = {
        start + offset for start in shared_starts for offset in range(5)
    }
    mask = "".join(
        "-" if position in covered_positions else "x" for position in range(len(words))
    )
    return sum(map(len, re.findall("x{8,}", mask)))


def are_near_duplicates(left, right):
    return (
        5 * count_unshared_passage_words(left, right) <= len(left)
        and 5 * count_unshared_passage_words(right, left) <= len(right)
        and 5 * edit_distance(left, right) <= max(len(left), len(right))
    )


def find_near_duplicate_clusters(texts):
    """Map each id in ``{id: text}`` to the smallest id in its connected component, using all-pairs word alignment."""
    words, cluster_ids = {key: words_in(text) for key, text in texts.items()}, {
        key: key for key in texts
    }
    for left_id, right_id in combinations(texts, 2):
        if cluster_ids[left_id] != cluster_ids[right_id] and are_near_duplicates(
            words[left_id], words[right_id]
        ):
            min_root, max_root = sorted((cluster_ids[left_id], cluster_ids[right_id]))
            cluster_ids = {
                key: min_root if root == max_root else root
                for key, root in cluster_ids.items()
            }
    return cluster_ids


def best_fit_decreasing(lengths, capacity):
    """Return the number of sequences used by best-fit decreasing bin packing."""
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    return len(remaining_capacities)


def min_sequence_count(lengths, capacity, bin_loads=()):
    """Return the minimum number of sequences needed, by exhaustive search over all piece assignments."""
    if not lengths:
        return len(bin_loads)
    length, *rest = lengths
    candidates = {
        (*bin_loads[:i], load + length, *bin_loads[i + 1 :])
        for i, load in enumerate((*bin_loads, 0))
    }
    return min(
        min_sequence_count(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )
