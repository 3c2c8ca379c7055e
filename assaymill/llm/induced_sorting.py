"""Suffix and LCP array construction by induced sorting in external memory.

Based on Nong, Zhang and Chan's SA-IS (2009) and Bingmann, Fischer and Osipov, "Inducing Suffix and
LCP Arrays in External Memory" (2013). A suffix is S-type (``rising``) if it is smaller than the next
suffix, and L-type otherwise. The leftmost S-type (LMS) suffixes are used as samples.

1. The text is split into phrases at the samples. Each phrase is replaced by its rank, and the
   suffixes of this reduced text, at most half as long, are sorted recursively to order the samples.
2. An ascending pass pops suffixes from a priority queue seeded with the samples. Each pushes its
   L-type predecessor onto the queue, which *induces* that suffix's sorted position.
3. A descending pass induces the S-type suffixes from the L-type ones in the same way.

The text needs no random access: each tuple stores the symbols preceding its suffix and the values
needed to compute its longest common prefix (LCP) with its neighbour, so all data can stay on disk.
For NumPy vectorisation, a pass pops batches of tuples that none of their induced tuples can precede.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np

from assaymill.llm.arrays import expand_counts, counts_to_offsets, run_bounds
from assaymill.llm.external_memory import (
    Blocks,
    Cursor,
    SpillConfig,
    PriorityQueue,
    Spool,
    lookup_rows,
    with_row_numbers,
    sort,
    with_previous,
)

# A key encodes a run of equal symbols and sorts like the suffixes that start with that run:
# by symbol, then L-type runs by ascending length, then S-type runs by descending length.
_SYMBOL_SHIFT = 32
_RISING = 1 << (_SYMBOL_SHIFT - 1)
_LENGTH_MASK = _RISING - 1

# Maximum runs per phrase. Longer LMS substrings get extra samples, which keeps tuples narrow.
_RUNS = 3
# Sentinel keys: the start of the text, or the next keys must be fetched from a sample.
_NOTHING, _FETCH = -1, -2
_INT64_MAX = np.iinfo(np.int64).max

# Tuple column indices. _WAVE is the id of the inducing batch. In a queue, _LCP is the minimum LCP
# since the batch's previous tuple with the same key (or else since the batch's start), and _TAIL is
# the minimum from here to the batch's end. The keys of the preceding runs follow, nearest first.
_KEY, _POSITION, _LCP, _TAIL, _WAVE, _BEFORE = range(6)
_WIDTH = _BEFORE + _RUNS
# Batch id of the tuples that seed a pass; their _LCP is final.
_SEEDED = -1


def suffix_array(
    config: SpillConfig, text: Iterable[np.ndarray]
) -> Iterator[np.ndarray]:
    """Return each suffix's position and its LCP with the previous one, in ascending suffix order.

    ``text`` is an iterable of chunks of non-negative symbols. The symbols and the total length must
    be below 2**31 - 1. The input is fully consumed before this function returns.
    """
    terminated = chain(
        (chunk.astype(np.int64) + 1 for chunk in text), [np.zeros(1, np.int64)]
    )
    blocks = _sort_suffixes(config, terminated)
    return chain([next(blocks)[1:]], blocks)


def _sort_suffixes(
    config: SpillConfig, text: Iterable[np.ndarray]
) -> Iterator[np.ndarray]:
    """Compute :func:`suffix_array` for a text terminated by a unique 0 sentinel."""
    phrases = Spool(config)
    contexts = Spool(config)
    phrase_keys = Spool(config)
    for block, previous in with_previous(_split_phrases(text), _NOTHING):
        phrases.append(block)
        contexts.append(_build_sample_tuples(block, previous))
        phrase_keys.append(block[:, 1:])
    samples = _resolve_sample_lcps(
        config, _sort_samples(config, phrase_keys), phrases, contexts
    )

    seeds = Spool(config)
    s_contexts = Spool(config)
    l_contexts = Spool(config)
    for block in samples:
        is_rising = _is_rising(block[:, _KEY])
        seeds.append(block[is_rising])
        s_contexts.append(block[is_rising, _BEFORE:])
        l_contexts.append(block[~is_rising, _BEFORE:])

    l_pass = _induce(config, seeds.forwards(), l_contexts.forwards(), rising=False)
    l_suffixes = Spool(config)
    for block in l_pass:
        # Drop the seeds, which will be induced again. Keep the end sentinel: it has no successor.
        l_suffixes.append(
            block[(block[:, _WAVE] != _SEEDED) | (block[:, _KEY] >> _SYMBOL_SHIFT == 0)]
        )
    s_pass = _induce(
        config, _reverse_suffixes(l_suffixes, _LCP), s_contexts.backwards(), rising=True
    )
    return _reverse_suffixes(
        Spool(config, (block[:, [_POSITION, _LCP]] for block in s_pass)), 1
    )


def _encode_run_keys(
    symbols: np.ndarray, lengths: np.ndarray | int, rising: np.ndarray | bool
) -> np.ndarray:
    return symbols << _SYMBOL_SHIFT | lengths ^ rising * (_RISING | _LENGTH_MASK)


def _is_rising(keys: np.ndarray) -> np.ndarray:
    return keys & _RISING != 0


def _run_lengths(keys: np.ndarray) -> np.ndarray:
    return np.where(_is_rising(keys), ~keys, keys) & _LENGTH_MASK


def _common_run_length(keys: np.ndarray, other_keys: np.ndarray) -> np.ndarray:
    """Return the LCP of suffixes whose keys differ."""
    same_symbol = (keys ^ other_keys) >> _SYMBOL_SHIFT == 0
    return same_symbol * np.minimum(_run_lengths(keys), _run_lengths(other_keys))


def _split_phrases(text: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield each sample's position and the run keys up to and including the next sample."""
    symbols = lengths = np.empty(0, np.int64)
    start = 0
    for chunk in filter(len, text):
        symbols = np.concatenate([symbols, chunk])
        run_starts = run_bounds(symbols)[:-1]
        lengths = np.add.reduceat(
            np.concatenate([lengths, np.ones_like(chunk)]), run_starts
        )
        symbols = symbols[run_starts]

        is_last_chunk = symbols[-1] == 0
        rising = np.append(symbols[:-1] < symbols[1:], True)
        indices = np.arange(len(symbols))
        last_lms = np.maximum.accumulate(indices * (rising & ~np.roll(rising, 1)))
        # The type of the last run is unknown until the next chunk is read.
        samples = np.flatnonzero(
            (indices - last_lms)[: None if is_last_chunk else -1] % _RUNS == 0
        )
        ends = np.append(samples[1:], indices[-1]) if is_last_chunk else samples[1:]
        if not len(ends):
            continue

        runs = samples[: len(ends), None] + np.arange(_RUNS + 1)
        keys = _encode_run_keys(symbols, lengths, rising).take(runs, mode="clip")
        positions = start + counts_to_offsets(lengths)
        yield np.column_stack(
            [positions[runs[:, 0]], np.where(runs <= ends[:, None], keys, _NOTHING)]
        )
        symbols = symbols[ends[-1] :]
        lengths = lengths[ends[-1] :]
        start = positions[ends[-1]]


def _build_sample_tuples(phrases: np.ndarray, previous: np.ndarray) -> np.ndarray:
    """Build a tuple per sample, using the previous phrase, reversed, as its preceding runs."""
    tuples = np.zeros((len(phrases), _WIDTH), np.int64)
    tuples[:, _POSITION], tuples[:, _KEY] = phrases[:, 0], phrases[:, 1]
    n_runs = (previous[:, 2:] != _NOTHING).sum(axis=1)
    columns = n_runs[:, None] - np.arange(_RUNS)
    tuples[:, _BEFORE:] = np.where(
        columns > 0, np.take_along_axis(previous, columns, 1), _FETCH
    )
    tuples[n_runs == 0, _BEFORE] = _NOTHING
    return tuples


def _sort_samples(config: SpillConfig, phrases: Spool) -> Blocks:
    """Return sample indices in ascending suffix order, each with its LCP measured in phrases."""
    ordered = with_row_numbers(phrases.forwards())
    for column in range(_RUNS + 1, 0, -1):
        ordered = sort(config, ordered, column)

    ranks, n_distinct, n_phrases = Spool(config), 0, 0
    for block, previous in with_previous(ordered, _NOTHING):
        is_new = (block[:, 1:] != previous[:, 1:]).any(axis=1)
        ranks.append(np.column_stack([block[:, 0], n_distinct + np.cumsum(is_new) - 1]))
        n_distinct = n_distinct + is_new.sum()
        n_phrases = n_phrases + len(block)
    if n_distinct == n_phrases:
        return (block * [1, 0] for block in ranks.forwards())
    return _sort_suffixes(
        config, (block[:, 1] for block in sort(config, ranks.forwards(), 0))
    )


def _resolve_sample_lcps(
    config: SpillConfig, order: Blocks, phrases: Spool, contexts: Spool
) -> Blocks:
    """Yield the sample tuples in ascending ``order``, with their LCPs measured in symbols.

    Each LCP is the length of the shared phrases plus the LCP of the first mismatching pair.
    """
    sample_ids = Spool(config)
    mismatch_ids = Spool(config)
    for block, previous in with_previous(order, 0):
        sample_ids.append(block[:, :1])
        mismatch_ids.append(
            (np.column_stack([block[:, 0], previous[:, 0]]) + block[:, 1:]).reshape(
                -1, 1
            )
        )

    def fetch_rows(row_numbers: Spool, table: Spool) -> Blocks:
        results = lookup_rows(
            config, with_row_numbers(row_numbers.forwards()), table.forwards()
        )
        return (block[:, 1:] for block in sort(config, results, 0))

    pair_cursor = Cursor(fetch_rows(mismatch_ids, phrases))
    for tuples in fetch_rows(sample_ids, contexts):
        pairs = pair_cursor.peek(2 * len(tuples))
        pair_cursor.skip(len(pairs))
        keys, prev_keys = pairs[::2, 1:], pairs[1::2, 1:]
        is_shared = np.logical_and.accumulate(keys == prev_keys, axis=1)
        mismatch = np.arange(len(tuples)), is_shared.argmin(axis=1)
        phrase_lcps = (_run_lengths(keys) * is_shared).sum(axis=1) + _common_run_length(
            keys[mismatch], prev_keys[mismatch]
        )
        tuples[:, _LCP] = pairs[::2, 0] - tuples[:, _POSITION] + phrase_lcps
        yield tuples


def _reverse_suffixes(spool: Spool, lcp_column: int) -> Iterator[np.ndarray]:
    """Yield the suffixes in reverse order, shifting each LCP to refer to the new predecessor."""
    for block, previous in with_previous(spool.backwards(), 0):
        block[:, lcp_column] = previous[:, lcp_column]
        yield block


def _induce(
    config: SpillConfig, seeds: Blocks, contexts: Blocks, rising: bool
) -> Iterator[np.ndarray]:
    """Merge sorted ``seeds`` with all L-type suffixes, or descending S-type ones if ``rising``.

    A tuple only stores keys back to the previous sample. ``contexts`` supplies the keys preceding
    the samples of the induced type, in the order those samples are popped from the queue.
    """
    flip_mask = -int(rising)

    def prepare_seeds(block: np.ndarray) -> np.ndarray:
        block[:, _KEY] ^= flip_mask
        block[:, _WAVE] = _SEEDED
        return block

    queue = PriorityQueue(config, _KEY, map(prepare_seeds, seeds))
    contexts = Cursor(contexts)
    batch_minima = _RangeMinima()
    last_row = np.full((1, _WIDTH), _NOTHING)
    peek_size = config.page_rows
    while len(tuples := queue.peek(peek_size)):
        fetch_indices = np.flatnonzero(tuples[:, _BEFORE] == _FETCH)
        if len(fetch_indices):
            tuples[fetch_indices, _BEFORE:] = contexts.peek(len(fetch_indices))
        prev_keys = tuples[:, _BEFORE]
        can_induce = (prev_keys >= 0) & (_is_rising(prev_keys) == rising)
        n_induced = ((prev_keys ^ flip_mask) & _LENGTH_MASK) * can_induce

        # End the batch where an induced key would sort next, or induced rows would fill memory.
        min_keys = np.where(
            can_induce,
            _encode_run_keys(prev_keys >> _SYMBOL_SHIFT, 1, rising) ^ flip_mask,
            _INT64_MAX,
        )
        batch_size = min(
            np.count_nonzero(tuples[:, _KEY] <= np.minimum.accumulate(min_keys)),
            n_induced.cumsum().searchsorted(config.memory_rows) + 1,
        )
        queue.skip(batch_size)
        contexts.skip(fetch_indices.searchsorted(batch_size))
        peek_size = min(2 * batch_size + peek_size // 4 + 1, config.page_rows)

        tuples = tuples[:batch_size]
        tuples[:, _KEY] ^= flip_mask
        tuples[:, _LCP] = _compute_adjacent_lcps(
            np.concatenate([last_row, tuples]), batch_minima
        )
        if n_induced[:batch_size].any():
            queue.push(
                _induce_predecessors(
                    tuples, n_induced[:batch_size], rising, len(batch_minima)
                )
            )
        batch_minima.append(tuples[:, _LCP].min())
        last_row = tuples[-1:]
        yield tuples


def _compute_adjacent_lcps(
    suffixes: np.ndarray, batch_minima: "_RangeMinima"
) -> np.ndarray:
    """Return the LCP of each adjacent pair in ``suffixes``.

    For two suffixes with the same key, this is the run length plus the LCP of the suffixes that
    induced them, which is the minimum LCP the pass saw between those two.
    """
    previous, tuples = suffixes[:-1], suffixes[1:]
    keys = tuples[:, _KEY]
    batch_ids = tuples[:, _WAVE]
    lcps = tuples[:, _LCP]
    same_key = keys == previous[:, _KEY]
    cross_batch = np.flatnonzero(same_key & (batch_ids != previous[:, _WAVE]))
    gap_minima = batch_minima.least(
        previous[cross_batch, _WAVE] + 1, batch_ids[cross_batch]
    )
    lcps[cross_batch] = np.minimum(
        np.minimum(lcps[cross_batch], previous[cross_batch, _TAIL]), gap_minima
    )

    lengths = _run_lengths(suffixes[:, _KEY])
    symbols = suffixes[:, _KEY] >> _SYMBOL_SHIFT
    shared_run = (symbols[1:] == symbols[:-1]) * np.minimum(lengths[1:], lengths[:-1])
    return np.where(same_key, lcps + shared_run * (batch_ids != _SEEDED), shared_run)


def _induce_predecessors(
    tuples: np.ndarray, n_induced: np.ndarray, rising: bool, batch_id: int
) -> np.ndarray:
    """Return the sorted tuples induced by a batch, one per suffix of each preceding run."""
    sources, offsets = expand_counts(n_induced)
    keys = _encode_run_keys(
        tuples[sources, _BEFORE] >> _SYMBOL_SHIFT, offsets + 1, rising
    ) ^ -int(rising)
    order = keys.argsort(kind="stable")
    sources = sources[order]
    lengths = offsets[order] + 1
    keys = keys[order]

    lcps = tuples[:, _LCP]
    range_starts = np.zeros_like(sources)
    range_starts[1:] = (keys[1:] == keys[:-1]) * (sources[:-1] + 1)
    tail_minima = np.minimum.accumulate(np.append(_INT64_MAX, lcps[:0:-1]))[::-1]

    induced = tuples.take(sources, axis=0)
    induced[:, _KEY] = keys
    induced[:, _POSITION] -= lengths
    induced[:, _LCP] = _RangeMinima(lcps).least(range_starts, sources + 1)
    induced[:, _TAIL] = tail_minima[sources]
    induced[:, _WAVE] = batch_id
    induced[:, _BEFORE:-1] = induced[:, _BEFORE + 1 :]
    induced[:, -1] = _FETCH
    # Only the suffix at the start of the run induces further suffixes.
    induced[lengths < n_induced[sources], _BEFORE] = _NOTHING
    return induced


class _RangeMinima:
    """An appendable sparse table for range minimum queries.

    Row k stores the minimum of the 2**k values ending at each index.
    """

    def __init__(self, values: np.ndarray = np.empty(0, np.int64)) -> None:
        self._size = len(values)
        self._build(values, max(self._size, 1))

    def __len__(self) -> int:
        return self._size

    def append(self, value: int) -> None:
        """Append ``value``, growing the table if needed."""
        if self._size == self._table.shape[1]:
            self._build(self._table[0], 2 * self._size)
        rows = np.arange((self._size + 1).bit_length() - 1)
        prev_minima = self._table[rows, self._size - (1 << rows)]
        self._table[: len(rows) + 1, self._size] = np.minimum.accumulate(
            np.append(value, prev_minima)
        )
        self._size += 1

    def least(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the minimum of each range ``[start, stop)``, or ``_INT64_MAX`` if it is empty."""
        rows = np.frexp((stops - starts) | 1)[1].astype(np.int64) - 1
        offsets = rows * self._table.shape[1] - 1
        window_minima = [
            self._table.take(offsets + end, mode="clip")
            for end in (starts + (1 << rows), stops)
        ]
        return np.where(starts < stops, np.minimum(*window_minima), _INT64_MAX)

    def _build(self, values: np.ndarray, capacity: int) -> None:
        table = np.empty((capacity.bit_length(), capacity), np.int64)
        table[0, : len(values)] = values
        for row in range(1, len(table)):
            half = 1 << (row - 1)
            np.minimum(
                table[row - 1, half:], table[row - 1, :-half], out=table[row, half:]
            )
        self._table = table
