"""Brute-force reference implementations used to verify the library's Spark results."""

from collections.abc import Sequence


def normalize_text(text: str | None) -> str:
    """Lowercase the text and keep only letters and digits."""
    return "".join(
        char for char in (text or "").lower() if char.isalpha() or char.isdecimal()
    )


def edit_distance(a: str, b: str) -> int:
    """Return the Levenshtein distance between two strings."""
    row = list(range(len(b) + 1))
    for char_a in a:
        prev_row, row = row, [row[0] + 1]
        for j, char_b in enumerate(b):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def component_roots(edges: Sequence[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots
