"""Column-wise construction of a string collection's Burrows-Wheeler transform (BWT) and LCP array.

Each pass handles one column (character position), from last to first, and inserts every suffix that
starts there: one symbol into the BWT and one entry into the longest-common-prefix (LCP) array. The
next suffix's position and its LCPs with its neighbours are derived from counts and minima collected
in a single scan. A pass therefore reads the previous pass's file and writes its own sequentially,
keeping only one block and a few numbers per string in memory (Bauer, Cox and Rosone, "Lightweight
algorithms for constructing and inverting the BWT of string collections", 2013; Cox, Garofalo,
Rosone and Sciortino, "Lightweight LCP construction for very large collections of strings", 2016).

Runtime is quadratic in string length, so this is best suited to many short strings. Strings are
left-aligned, so a short string adds no cost until the passes reach its last column.
"""

import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from eventlake.sources.folders import Folder

# Start-of-string sentinel. It sorts first and never matches any symbol, including itself.
START = 0


class CollectionIndex(NamedTuple):
    """BWT and LCP arrays with one entry per sorted suffix; ties follow the input string order.

    ``bwt`` is the symbol preceding the suffix: ``START``, or the character's 1-based rank in the
    input alphabet. ``lcp`` is the length of the common prefix with the previous suffix.
    """

    bwt: np.ndarray
    lcp: np.ndarray
    lengths: np.ndarray

    def ranks(self) -> np.ndarray:
        """Return the rank of the suffix starting at each position of the concatenated strings."""
        string_ids = np.arange(len(self.lengths))
        lf_mapping = np.empty(len(self.bwt), np.intp)
        lf_mapping[np.argsort(self.bwt, kind="stable")] = np.arange(len(self.bwt))
        ends = np.cumsum(self.lengths)
        entries = string_ids
        ranks = np.empty(self.lengths.sum(), np.intp)
        for length in range(1, self.lengths.max(initial=0) + 1):
            is_active = self.lengths[string_ids] >= length
            string_ids = string_ids[is_active]
            entries = lf_mapping[entries[is_active]]
            ranks[ends[string_ids] - length] = entries
        return ranks

    def longest_repeats(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each position."""
        return np.maximum(self.lcp, np.roll(self.lcp, -1))[self.ranks()]


class _Insertions(NamedTuple):
    """Suffixes to insert in one pass, sorted by entry, with their LCPs to both neighbours."""

    entries: np.ndarray
    strings: np.ndarray
    before: np.ndarray
    after: np.ndarray


def build_index(
    strings: Sequence[str], folder: Folder, max_lcp: int, block_size: int = 2**17
) -> CollectionIndex:
    """Build the index using temporary files in ``folder``, capping LCP values at ``max_lcp``.

    Each file stores one packed cell per suffix: the LCP in the high bits, the symbol in the low.
    """
    lengths = np.array([len(string) for string in strings], np.intp)
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    char_ranks = np.cumsum(np.bincount(code_points, minlength=1) > 0)
    symbols = char_ranks.astype(np.min_scalar_type(char_ranks[-1]))[code_points]
    bits = int(char_ranks[-1]).bit_length()
    cell_type = np.min_scalar_type((max_lcp + 1) << bits)

    fs = folder.filesystem
    path_prefix = f"{folder.path}/{uuid.uuid4().hex}"
    starts = np.cumsum(lengths) - lengths
    size = 0
    num_columns = lengths.max(initial=-1) + 1
    fs.open_output_stream(f"{path_prefix}-{num_columns}", compression=None).close()
    inserts = _Insertions(*np.zeros((4, 0), np.intp))
    for column in reversed(range(num_columns)):
        inserts = _prepend_empty_suffixes(inserts, lengths, column)
        preceding = np.full(len(inserts.strings), START)
        if column:
            preceding[:] = symbols[starts[inserts.strings] + column - 1]
        size += len(inserts.strings)
        scan = _BlockScan(preceding, bits, symbols.dtype)
        with (
            fs.open_input_stream(
                f"{path_prefix}-{column + 1}", compression=None
            ) as source,
            fs.open_output_stream(
                f"{path_prefix}-{column}", compression=None
            ) as target,
        ):
            for cells, is_new in _merge(
                source, inserts, preceding, bits, cell_type, size, block_size
            ):
                target.write(cells[:-1])
                scan.add(cells, is_new)
        fs.delete_file(f"{path_prefix}-{column + 1}")
        inserts = scan.next_insertions(
            inserts.strings, max_lcp, np.count_nonzero(lengths >= column - 1)
        )

    with fs.open_input_stream(f"{path_prefix}-0", compression=None) as source:
        cells = np.frombuffer(source.read(), cell_type)
    fs.delete_file(f"{path_prefix}-0")
    return CollectionIndex(
        (cells % 2**bits).astype(symbols.dtype), cells >> bits, lengths
    )


def _prepend_empty_suffixes(
    inserts: _Insertions, lengths: np.ndarray, column: int
) -> _Insertions:
    """Prepend the empty suffix of each string that ends at ``column`` to ``inserts``."""
    active = np.flatnonzero(lengths >= column)
    entries = np.flatnonzero(lengths[active] == column)
    empty = _Insertions(
        entries, active[entries], np.zeros_like(entries), np.zeros_like(entries)
    )
    return _Insertions(*map(np.concatenate, zip(empty, inserts)))


def _merge(
    source: pa.NativeFile,
    inserts: _Insertions,
    symbols: np.ndarray,
    bits: int,
    cell_type: np.dtype,
    size: int,
    block_size: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge ``inserts`` into the existing cells, yielding each block and a mask of its new cells.

    Each block ends with a maximum-value sentinel cell, which does not affect range minima.
    """
    for start in range(0, size, block_size):
        stop = min(start + block_size, size)
        lookback, first, last = np.searchsorted(
            inserts.entries, [start - 1, start, stop]
        )
        positions = inserts.entries[first:last] - start
        is_new = np.zeros(stop - start, bool)
        is_new[positions] = True
        cells = np.empty(stop - start + 1, cell_type)
        existing = source.read_buffer(
            (stop - start - len(positions)) * cell_type.itemsize
        )
        cells[:-1][~is_new] = np.frombuffer(existing, cell_type)
        successors = inserts.entries[lookback:last] + 1 - start
        cells[successors] = (
            inserts.after[lookback:last] << bits | cells[successors] % 2**bits
        )
        cells[positions] = inserts.before[first:last] << bits | symbols[first:last]
        cells[-1] = np.iinfo(cell_type).max
        yield cells, is_new


class _BlockScan:
    """Accumulates ranks and LCP minima, block by block, for the cells inserted in one pass.

    If symbol c precedes suffix X, the rank of cX among suffixes starting with c is the number of
    occurrences of c before that cell. Its LCP with either neighbour is one more than the minimum
    LCP between the cell and the nearest c on that side, or 0 if there is no such c.
    """

    def __init__(self, symbols: np.ndarray, bits: int, symbol_type: np.dtype) -> None:
        self._symbols = symbols
        self._bits = bits
        self._symbol_type = symbol_type
        self._scanned = 0
        self._rank, self._before, self._after = np.full((3, len(symbols)), -1)
        # Per-symbol state: the occurrence count, the minimum LCP since the last occurrence, and
        # that occurrence's insertion index if it was a new cell.
        self._seen = np.zeros(2**bits, np.intp)
        self._since, self._waiting = np.full((2, 2**bits), -1)

    def add(self, cells: np.ndarray, is_new: np.ndarray) -> None:
        """Update the scan state with the next block."""
        size = len(is_new)
        symbols = (cells[:-1] & (2**self._bits - 1)).astype(self._symbol_type)
        order = np.argsort(symbols, kind="stable")
        alphabet = np.arange(len(self._seen), dtype=self._symbol_type)
        bounds = np.append(np.searchsorted(symbols, alphabet, sorter=order), size)
        present = np.flatnonzero(np.diff(bounds))

        def min_lcp(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return (_range_minima(cells, left + 1, right + 1) >> self._bits).astype(
                np.intp
            )

        pending = present[self._waiting[present] >= 0]
        prefix_min = min_lcp(np.full(len(pending), -1), order[bounds[pending]])
        self._after[self._waiting[pending]] = np.minimum(
            self._since[pending], prefix_min
        )
        self._waiting[present] = -1

        ranks = np.flatnonzero(is_new.take(order))
        positions = order[ranks]
        symbol = symbols[positions]
        new_symbols = self._symbols[self._scanned : self._scanned + len(ranks)]
        new_idx = self._scanned + np.argsort(
            new_symbols.astype(self._symbol_type), kind="stable"
        )
        is_first = ranks == bounds[symbol]
        is_last = ranks + 1 == bounds[1:][symbol]
        prev_lcp = min_lcp(np.where(is_first, -1, order[ranks - 1]), positions)
        self._before[new_idx] = np.where(
            is_first, np.minimum(prev_lcp, self._since[symbol]), prev_lcp
        )
        self._after[new_idx[~is_last]] = min_lcp(
            positions[~is_last], order[ranks[~is_last] + 1]
        )
        self._waiting[symbol[is_last]] = new_idx[is_last]
        self._rank[new_idx] = self._seen[symbol] + ranks - bounds[symbol]

        self._scanned += len(ranks)
        self._seen += np.diff(bounds)
        self._since = np.minimum(self._since, int(cells.min()) >> self._bits)
        last_positions = order[bounds[present + 1] - 1]
        self._since[present] = min_lcp(
            last_positions, np.full(len(last_positions), size - 1)
        )

    def next_insertions(
        self, string_ids: np.ndarray, max_lcp: int, num_empty: int
    ) -> _Insertions:
        """Extend the suffixes by one symbol, ranking them after ``num_empty`` empty suffixes."""
        self._seen[START] = num_empty
        entries = (np.cumsum(self._seen) - self._seen)[self._symbols] + self._rank
        active = np.flatnonzero(self._symbols != START)
        order = active[np.argsort(entries[active])]
        before, after = np.minimum(
            [self._before[order] + 1, self._after[order] + 1], max_lcp
        )
        return _Insertions(entries[order], string_ids[order], before, after)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each slice, or the value at its start if the slice is empty."""
    # ``reduceat`` also reduces from each stop to the next start. Sorting by descending start makes
    # those extra ranges empty, so they cost nothing.
    order = np.argsort(starts)[::-1]
    minima = np.empty(len(starts), values.dtype)
    minima[order] = np.minimum.reduceat(
        values, np.ravel([starts[order], stops[order]], "F")
    )[::2]
    return minima
