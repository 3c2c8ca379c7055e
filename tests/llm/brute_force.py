"""Pure Python reference implementations shared by several operator tests."""

from collections.abc import Iterable


def jaccard(left: set, right: set) -> float:
    """Return the Jaccard similarity of two sets, or 1 if both are empty."""
    return len(left & right) / len(left | right) if left | right else 1.0


def connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    components = {node: node for node in ids}
    for edge in edges:
        low, high = sorted(components[endpoint] for endpoint in edge)
        components = {
            node: low if label == high else label for node, label in components.items()
        }
    return components
