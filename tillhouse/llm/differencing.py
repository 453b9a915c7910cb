"""Multiway number partitioning using the largest differencing method (Karmarkar and Karp, 1982)."""

import heapq
from collections.abc import Sequence

# A part is (total size, item indices). A partial partition is a min-heap of its non-empty parts, ordered by total.
Part = tuple[int, list[int]]


def partition_balanced(sizes: Sequence[int], num_parts: int) -> list[Part]:
    """Split the item indices into at most ``num_parts`` parts of nearly equal total size.

    Each item starts as its own partial partition. The two with the greatest imbalance are
    repeatedly merged, pairing large parts with small ones, until one partition remains.
    """
    heap = [(-size, index, size, [(size, [index])]) for index, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, partition_id, max_total, parts), (_, _, other_max_total, other_parts) = (
            heapq.heappop(heap),
            heapq.heappop(heap),
        )
        if len(parts) < len(other_parts):
            parts, other_parts = other_parts, parts
        # Each side's largest parts pair with the other's empty ones, so only the smallest are merged, in opposite order.
        overlap = range(len(parts) + len(other_parts) - num_parts)
        ascending, descending = [heapq.heappop(parts) for _ in overlap], [
            heapq.heappop(other_parts) for _ in overlap
        ][::-1]
        merged = [
            (left[0] + right[0], left[1] + right[1])
            for left, right in zip(ascending, descending)
        ]
        for part in other_parts + merged:
            heapq.heappush(parts, part)
        max_total = max(max_total, other_max_total, *(total for total, _ in merged))
        min_total = parts[0][0] if len(parts) == num_parts else 0
        heapq.heappush(heap, (min_total - max_total, partition_id, max_total, parts))
    return heap[0][3] if heap else []
