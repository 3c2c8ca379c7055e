"""Sequences and priority queues of integer tuples that spill to disk when they exceed memory.

Tuples are processed in blocks: two-dimensional int64 arrays with one row per tuple. Files are
always written and read one page at a time.
"""

import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from assaymill.llm.storage import resolve_filesystem

Blocks = Iterable[np.ndarray]

# Number of pages in a structure's memory budget, and therefore a queue's merge fan-in.
_PAGES = 16


class SpillConfig(NamedTuple):
    """The spill ``folder`` and the maximum number of rows each structure may keep in memory."""

    folder: str
    memory_rows: int

    @property
    def page_rows(self) -> int:
        """Number of rows read or written at once."""
        return max(1, self.memory_rows // _PAGES)


class Spool:
    """An append-only row buffer that spills to disk and is read once, forwards or backwards."""

    def __init__(self, config: SpillConfig, blocks: Blocks = ()) -> None:
        self._disk = config
        self._held: list[np.ndarray] = []
        self._n_held = 0
        self._pages: list[tuple[int, int, tuple[int, int]]] = []
        self._file = None
        for block in blocks:
            self.append(block)

    def append(self, block: np.ndarray) -> None:
        """Append the rows of ``block``, spilling if the memory budget is exceeded."""
        if len(block):
            self._held.append(block)
            self._n_held += len(block)
        if self._n_held > self._disk.memory_rows:
            self.spill()

    def spill(self) -> "Spool":
        """Flush the buffered rows to the spill file."""
        for page in self._take_held():
            if self._file is None:
                self._file_system, self._path = resolve_filesystem(
                    f"{self._disk.folder}/{uuid.uuid4().hex}"
                )
                self._file = self._file_system.open_output_stream(self._path)
            compressed = pa.compress(np.ascontiguousarray(page.T), "lz4")
            self._pages.append((self._file.tell(), len(compressed), page.shape))
            self._file.write(compressed)
        return self

    def forwards(self) -> Iterator[np.ndarray]:
        """Yield blocks of rows in insertion order."""
        yield from self._read(self._pages)
        yield from self._take_held()

    def backwards(self) -> Iterator[np.ndarray]:
        """Yield blocks of rows in reverse insertion order."""
        yield from (page[::-1] for page in reversed(self._take_held()))
        yield from (page[::-1] for page in self._read(self._pages[::-1]))

    def _take_held(self) -> list[np.ndarray]:
        blocks = self._held
        n_rows = self._n_held
        page_rows = self._disk.page_rows
        self._held, self._n_held = [], 0
        return (
            np.split(np.concatenate(blocks), range(page_rows, n_rows, page_rows))
            if blocks
            else []
        )

    def _read(self, pages: list) -> Iterator[np.ndarray]:
        if not pages:
            return
        self._file.close()
        try:
            with self._file_system.open_input_file(self._path) as file:
                for offset, n_bytes, (n_rows, width) in pages:
                    page = pa.decompress(
                        file.read_at(n_bytes, offset), 8 * n_rows * width, "lz4"
                    )
                    yield np.frombuffer(page, np.int64).reshape(width, n_rows).T.copy()
        finally:
            self._file_system.delete_file(self._path)


class Cursor:
    """A buffered reader over a stream of blocks, with lookahead across block boundaries."""

    def __init__(self, blocks: Blocks) -> None:
        self._blocks = iter(blocks)
        self.loaded = next(self._blocks, np.empty((0, 0), np.int64))

    def peek(self, count: int) -> np.ndarray:
        """Return up to ``count`` rows without consuming them."""
        while (
            len(self.loaded) < count and (block := next(self._blocks, None)) is not None
        ):
            self.loaded = np.concatenate([self.loaded, block])
        return self.loaded[:count]

    def skip(self, count: int) -> None:
        """Consume the first ``count`` rows returned by :meth:`peek`."""
        self.loaded = self.loaded[count:]


class PriorityQueue:
    """A queue that returns rows in batches by ascending ``column``, with ties in insertion order.

    The queue is a list of sorted runs, oldest first. In-memory runs of similar size are merged.
    When they exceed the memory budget, they are all merged and spilled to disk as a single run.
    """

    def __init__(
        self, config: SpillConfig, column: int = 0, presorted: Blocks = ()
    ) -> None:
        self._disk, self._column = config, column
        self._on_disk = [Cursor(presorted)]
        self._in_memory: list[Cursor] = []
        self._origins = np.empty(0, np.int64)

    def push(self, run: np.ndarray) -> None:
        """Add a run of rows, which must already be sorted."""
        runs, size = [run], len(run)
        is_full = (
            size + sum(len(cursor.loaded) for cursor in self._in_memory)
            > self._disk.memory_rows
        )
        while self._in_memory and (
            is_full or len(self._in_memory[-1].loaded) <= 2 * size
        ):
            runs.insert(0, self._in_memory.pop().loaded)
            size += len(runs[0])
        merged = (
            sort_block(np.concatenate(runs), self._column) if len(runs) > 1 else run
        )
        if not is_full:
            self._in_memory.append(Cursor([merged]))
            return
        self._on_disk.append(Cursor(Spool(self._disk, [merged]).spill().forwards()))
        if len(self._on_disk) > _PAGES:
            self._on_disk = [Cursor(Spool(self._disk, self.drain()).spill().forwards())]

    def peek(self, count: int) -> np.ndarray:
        """Return up to ``count`` of the smallest rows without removing them."""
        self._on_disk = [run for run in self._on_disk if len(run.peek(count))]
        self._in_memory = [run for run in self._in_memory if len(run.loaded)]
        heads = [run.loaded[:count] for run in self._on_disk + self._in_memory]
        if not heads:
            return np.empty((0, 0), np.int64)
        if cutoffs := [head[-1, self._column] for head in heads if len(head) == count]:
            heads = [
                head[: head[:, self._column].searchsorted(min(cutoffs), "right")]
                for head in heads
            ]
        candidates = np.concatenate(heads)
        order = candidates[:, self._column].argsort(kind="stable")[:count]
        self._origins = np.arange(len(heads)).repeat([len(head) for head in heads])[
            order
        ]
        return candidates.take(order, axis=0)

    def skip(self, count: int) -> None:
        """Remove the first ``count`` rows returned by the last :meth:`peek`."""
        counts_per_run = np.bincount(self._origins[:count]).tolist()
        for run, n_consumed in zip(self._on_disk + self._in_memory, counts_per_run):
            run.skip(n_consumed)

    def drain(self) -> Iterator[np.ndarray]:
        """Remove and yield all rows in sorted order, one page at a time."""
        while len(page := self.peek(self._disk.page_rows)):
            self.skip(len(page))
            yield page


def sort_block(block: np.ndarray, column: int) -> np.ndarray:
    """Stably sort one block by ``column``."""
    return block.take(block[:, column].argsort(kind="stable"), axis=0)


def sort(config: SpillConfig, blocks: Blocks, column: int) -> Iterator[np.ndarray]:
    """Sort rows by ``column`` using a stable external merge sort."""
    queue = PriorityQueue(config, column)
    for block in blocks:
        queue.push(sort_block(block, column))
    return queue.drain()


def lookup_rows(
    config: SpillConfig, requests: Blocks, table: Blocks
) -> Iterator[np.ndarray]:
    """Replace the last column of each request, a row number, with that row of ``table``.

    Results are yielded in table order, and the table is scanned only once.
    """
    pending = Cursor(sort(config, requests, -1))
    offset = 0
    for page in table:
        while len(batch := pending.peek(config.page_rows)) and batch[
            0, -1
        ] < offset + len(page):
            batch = batch[: batch[:, -1].searchsorted(offset + len(page))]
            pending.skip(len(batch))
            yield np.hstack([batch[:, :-1], page.take(batch[:, -1] - offset, axis=0)])
        offset += len(page)


def with_row_numbers(blocks: Blocks) -> Iterator[np.ndarray]:
    """Prepend a column of zero-based row numbers."""
    offset = 0
    for block in blocks:
        yield np.column_stack([np.arange(offset, offset + len(block)), block])
        offset += len(block)


def with_previous(
    blocks: Blocks, fill_value: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each non-empty block with its rows lagged by one, starting from ``fill_value``."""
    last_row = None
    for block in blocks:
        if len(block):
            last_row = (
                np.full_like(block[:1], fill_value) if last_row is None else last_row
            )
            previous = np.concatenate([last_row, block[:-1]])
            last_row = block[-1:].copy()
            yield block, previous
