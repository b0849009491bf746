"""Brute-force reference implementations of the operators, written for clarity."""

import re
from collections.abc import Iterable, Sequence
from itertools import combinations

from tests.llm.corpus import Doc


def split_words(text: str | None, pattern: str) -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def find_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest non-null id in each row's connected component. ``edges`` are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            for row in components[right]:
                components[row] = components[left]
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = split_words(text, r"[^\x20\x09-\x0D]+")
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def expected_near_duplicate_groups(
    docs: Sequence[Doc], threshold_percent: int
) -> list[tuple]:
    ids = [doc_id for doc_id, _ in docs]
    shingles = [shingle_set(text) for _, text in docs]
    edges = [
        (a, b)
        for a, b in combinations(range(len(docs)), 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap
        >= threshold_percent * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    return [
        (ids[row], len(shingles[row]), component_id, ids[row] == component_id)
        for row, component_id in enumerate(find_component_ids(ids, edges))
    ]


def find_benchmark_hits(
    text: str | None, items: Sequence[Doc], containment_percent: int = 100
) -> tuple[int, set[int], set[int]]:
    """Return the text's word count, the matched word positions and the ids of the matching benchmark items."""

    def positional_shingles(window: Sequence[str]) -> set[tuple]:
        return {(i, *window[i : i + 4]) for i in range(max(len(window) - 3, 1))}

    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    words = split_words(text, pattern)
    hit_positions = set()
    item_ids = set()
    normalized_text = " ".join(words)
    for item_id, item_text in items:
        item_words = split_words(item_text, pattern)
        for window in (
            item_words[i : i + 13]
            for i in range(max(len(item_words) - 12, bool(item_words)))
        ):
            if containment_percent == 100 and " ".join(window) not in normalized_text:
                continue
            window_shingles = positional_shingles(window)
            for i in range(len(words) - len(window) + 1):
                if 100 * len(
                    window_shingles & positional_shingles(words[i : i + len(window)])
                ) >= containment_percent * len(window_shingles):
                    hit_positions.update(range(i, i + len(window)))
                    item_ids.add(item_id)
    return len(words), hit_positions, item_ids - {None}


def remove_repeated_runs(
    docs: Sequence[Doc], min_lines: int = 3, min_chars: int = 100
) -> list[tuple]:
    """Deduplicate runs of lines in input order, returning (id, remaining text, deleted line count) per document."""
    seen, results = set(), []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        line_numbers = [
            line_no for line_no, line in enumerate(lines) if line.strip(" \t\v\f\r")
        ]
        nonblank_lines, duplicate_indices = [
            lines[line_no].strip(" \t\v\f\r") for line_no in line_numbers
        ], set()
        for start, stop in combinations(range(len(nonblank_lines) + 1), 2):
            run = tuple(nonblank_lines[start:stop])
            if run in seen and (
                len(run) >= min_lines or sum(len(line) + 1 for line in run) >= min_chars
            ):
                duplicate_indices.update(range(start, stop))
            seen.add(run)
        deleted = {
            line_no
            for i in duplicate_indices
            for line_no in range(
                line_numbers[i], line_numbers[i + (i + 1 in duplicate_indices)] + 1
            )
        }
        remaining_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in deleted
        )
        results.append((doc_id, text and remaining_text, len(deleted)))
    return results
