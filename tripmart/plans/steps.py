"""Split months into size-limited batches so that job size does not grow with the amount of history."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

# Large enough to keep a big cluster busy, small enough to retry after a failure.
BYTES_PER_STEP = 64 * 2**30


def batch_by_size[Item](
    sizes: Mapping[Item, int], max_bytes: int
) -> Iterator[list[Item]]:
    """Yield the sorted items in batches of up to ``max_bytes``. An oversized item gets its own batch."""
    batch, batch_bytes = [], 0
    for item, size in sorted(sizes.items()):
        if batch and batch_bytes + size > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(item)
        batch_bytes += size
    if batch:
        yield batch
