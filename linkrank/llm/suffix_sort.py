"""External induced sorting of suffixes, with the lengths of their common prefixes.

A suffix that starts right of a descent and left of an ascent is a *valley*. Valleys
are sorted first, by sorting the pieces between them, naming the pieces by rank and
sorting the shorter text of names the same way (recursion). Two scans then induce the
order of all other suffixes: a sorted suffix puts the one that begins a symbol earlier
into the queue of its first symbol. A queued entry is a tuple of a suffix and the
length of its common prefix with the entry before it. Queues are read once, in the
order of their symbols; what exceeds the memory set for them waits on disk.
"""

from __future__ import annotations

import os
import tempfile

import numpy as np

#: Queued bytes kept in memory by one sort; the rest goes to a scratch file.
QUEUE_BYTES = 64 << 20
#: With fewer suffixes per symbol than this, ranks are doubled instead of queued.
PER_QUEUE = 1000


class SymbolQueues:
    """One first-in-first-out queue per symbol: a priority queue by symbol, then arrival.

    Entries beyond ``memory`` bytes go to a nameless file in Spark's own spill folder.
    It belongs to this task alone and vanishes with it.
    """

    def __init__(self, symbols: int, memory: int):
        self.waiting: list[list] = [[] for _ in range(symbols)]
        self.memory, self.held, self.file = memory, 0, None
        self.spilled = 0

    def put(self, symbol: int, *columns: np.ndarray) -> None:
        self.waiting[symbol].append(columns)
        self.held += sum(c.nbytes for c in columns)
        if self.held > self.memory:
            self._spill()

    def _spill(self) -> None:
        if self.file is None:
            folder = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
            self.file = tempfile.TemporaryFile(dir=folder if os.path.isdir(folder) else None)
        self.file.seek(0, os.SEEK_END)
        for queue in self.waiting:
            for i, columns in enumerate(queue):
                if isinstance(columns, tuple):
                    places = []
                    for column in columns:
                        places.append((self.file.tell(), column.dtype, len(column)))
                        self.file.write(np.ascontiguousarray(column).data)
                        self.spilled += column.nbytes
                    queue[i] = places
        self.held = 0

    def _read(self, place: tuple) -> np.ndarray:
        start, kind, n = place
        self.file.seek(start)
        return np.frombuffer(self.file.read(n * kind.itemsize), kind)

    def take(self, symbol: int) -> list[np.ndarray] | None:
        """All entries of a symbol in order of arrival, one array per column."""
        queue, self.waiting[symbol] = self.waiting[symbol], []
        if not queue:
            return None
        parts = []
        for columns in queue:
            if isinstance(columns, tuple):
                self.held -= sum(c.nbytes for c in columns)
                parts.append(columns)
            else:
                parts.append([self._read(p) for p in columns])
        return [np.concatenate(c) if len(c) > 1 else c[0] for c in zip(*parts)]


def _range_minima(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Minimum of ``values[first:last + 1]`` for every pair."""
    span = last - first + 1
    level = np.frexp(span.astype(np.float64))[1] - 1
    out = np.empty(len(first), values.dtype)
    for k in range(int(level.max(initial=-1)) + 1):
        mine = np.flatnonzero(level == k)
        out[mine] = np.minimum(values[first[mine]], values[last[mine] - (1 << k) + 1])
        values = np.minimum(values[: -(1 << k)], values[1 << k :]) if len(values) > 1 << k else values
    return out


class _Text:
    """A text of symbols with the slope at every place; it ends with its only final 0."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.symbols, self.n = symbols, n
        turn = np.arange(n, dtype=np.int32)
        turn[:-1][symbols[:-1] == symbols[1:]] = n
        #: Last place of the run of equal symbols that each place lies in.
        self.run_end = np.minimum.accumulate(turn[::-1])[::-1]
        following = np.minimum(self.run_end + 1, n - 1)
        self.rising = symbols[following] > symbols
        self.rising[self.run_end == n - 1] = True
        self.valleys = np.flatnonzero(self.rising[1:] & ~self.rising[:-1]).astype(np.int32) + 1
        self.size = int(symbols.max()) + 1

    def run_left(self, places: np.ndarray) -> np.ndarray:
        return self.run_end[places] - places + 1


def _scan(text: _Text, upwards: bool, sources: SymbolQueues, memory: int, limit: int) -> SymbolQueues:
    """Induce all suffixes of one slope from sorted ones of the other.

    Upwards, falling suffixes come from valleys in ascending order; downwards, rising
    ones come from falling ones in descending order. Returns the queues of the induced
    suffixes per symbol in the order of the scan. With a ``limit``, common prefixes are
    carried along, no longer than it.
    """
    symbols, rising = text.symbols, text.rising
    queues, done = SymbolQueues(text.size, memory), SymbolQueues(text.size, memory)
    started = np.zeros(text.size, bool)
    for c in range(text.size) if upwards else range(text.size - 1, -1, -1):
        parts = []
        if (taken := queues.take(c)) is not None:
            # Runs of one symbol: an entry that is preceded by c comes again, after the others.
            here, common, length = taken[0], taken[1] if limit else None, 1
            while True:
                parts.append((here, common))
                back = np.flatnonzero((here > 0) & (symbols[here - 1] == c))
                if not len(back):
                    break
                if limit:
                    again = np.full(len(back), min(length, limit), np.uint16)
                    if len(back) > 1:
                        least = _range_minima(common, back[:-1] + 1, back[1:])
                        again[1:] = np.minimum(least + 1, limit)
                    common = again
                here, length = here[back] - 1, length + 1
            places = np.concatenate([p[0] for p in parts])
            shared = np.concatenate([p[1] for p in parts]) if limit else None
            done.put(c, *((places, shared) if limit else (places,)))
            parts = [(places, shared)]
        if (taken := sources.take(c)) is not None:
            here, common = taken[0], taken[1].copy() if limit else None
            if parts and limit:
                seam = min(int(text.run_left(parts[0][0][-1])), int(text.run_left(here[0])), limit)
                common[0] = seam
            parts.append((here, common))
        if not parts:
            continue
        places = np.concatenate([p[0] for p in parts])
        before = np.flatnonzero(places > 0)
        ahead = places[before] - 1
        to = symbols[ahead]
        fits = (~rising[ahead] & (to > c)) if upwards else (rising[ahead] & (to < c))
        before, ahead, to = before[fits], ahead[fits], to[fits]
        if not len(to):
            continue
        order = np.argsort(to, kind="stable")
        before, ahead, to = before[order], ahead[order], to[order]
        starts = np.flatnonzero(np.concatenate([[True], to[1:] != to[:-1]]))
        if limit:
            shared = np.concatenate([p[1] for p in parts])
            common = np.ones(len(to), np.uint16)
            inner = np.ones(len(to), bool)
            inner[starts] = False
            inner = np.flatnonzero(inner)
            if len(inner):
                least = _range_minima(shared, before[inner - 1] + 1, before[inner])
                common[inner] = np.minimum(least + 1, limit)
            common[starts] = started[to[starts]]
        for first, last in zip(starts, [*starts[1:], len(to)]):
            symbol = int(to[first])
            started[symbol] = True
            queues.put(symbol, *((ahead[first:last], common[first:last]) if limit else (ahead[first:last],)))
    return done


def _queued(text: _Text, valleys: np.ndarray, memory: int, *columns: np.ndarray) -> SymbolQueues:
    """Valleys in their order, dealt to the queues of their first symbols."""
    queues = SymbolQueues(text.size, memory)
    first = text.symbols[valleys]
    order = np.argsort(first, kind="stable")
    bounds = np.flatnonzero(np.diff(first[order], prepend=-1, append=text.size))
    for a, b in zip(bounds[:-1], bounds[1:]):
        rows = order[a:b]
        queues.put(int(first[rows[0]]), valleys[rows], *[c[rows] for c in columns])
    return queues


def _reversed(text: _Text, queues: SymbolQueues, memory: int, limit: int, repeated: np.ndarray | None) -> SymbolQueues:
    """The same suffixes in descending order; marks neighbours that share ``limit`` symbols."""
    out = SymbolQueues(text.size, memory)
    for c in range(text.size):
        if (taken := queues.take(c)) is None:
            continue
        places = taken[0][::-1]
        if not limit:
            out.put(c, places)
            continue
        _mark(taken[0], taken[1], limit, repeated)
        out.put(c, places, np.concatenate([[0], taken[1][:0:-1]]).astype(np.uint16))
    return out


def _mark(places: np.ndarray, common: np.ndarray, limit: int, repeated: np.ndarray) -> None:
    same = np.flatnonzero(common[1:] >= limit)
    repeated[places[same]] = True
    repeated[places[same + 1]] = True


def _piece_names(text: _Text, valleys: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Rank of the piece that starts at each valley and ends with the next one."""
    n, width = text.n, len(valleys)
    number = np.zeros(n, np.int32)
    number[valleys] = np.arange(width, dtype=np.int32)
    ends = np.concatenate([valleys[1:], [n - 1]])
    lengths = (ends - valleys + 1)[number[ordered]]
    a, b = ordered[:-1], ordered[1:]
    same = lengths[:-1] == lengths[1:]
    rows = np.flatnonzero(same)
    step = 0
    while len(rows):
        equal = text.symbols[a[rows] + step] == text.symbols[b[rows] + step]
        same[rows[~equal]] = False
        step += 1
        rows = rows[equal & (lengths[rows] > step)]
    names = np.empty(width, np.int64)
    names[number[ordered]] = np.concatenate([[0], np.cumsum(~same)])
    return names


def _doubled(symbols: np.ndarray, reach: int) -> np.ndarray:
    """Order of all suffixes by their first ``reach`` symbols, doubling ranks."""
    rank, n, step = symbols.astype(np.int64), len(symbols), 1
    while True:
        after = np.zeros(n, np.int64)
        after[: n - step] = rank[step:] + 1
        key = (rank << 32) | after if step < n else rank << 32
        order = np.argsort(key)
        key = key[order]
        changes = np.cumsum(np.concatenate([[False], key[1:] != key[:-1]]))
        rank = np.empty(n, np.int64)
        rank[order] = changes
        step *= 2
        if step >= reach or step >= n or changes[-1] == n - 1:
            return order.astype(np.int32)


def sort_suffixes(symbols: np.ndarray, reach: int, memory: int = QUEUE_BYTES) -> np.ndarray:
    """Places of all suffixes in order of their first ``reach`` symbols."""
    if int(symbols.max()) * PER_QUEUE > len(symbols) or len(symbols) < 3:
        return _doubled(symbols, reach)
    text = _Text(symbols)
    order = _sorted_valleys(text, reach, memory)
    falling = _scan(text, True, _queued(text, order, memory), memory, 0)
    parts = {c: q[0] for c in range(text.size) if (q := falling.take(c)) is not None}
    down = SymbolQueues(text.size, memory)
    for c, places in parts.items():
        down.put(c, places[::-1])
    rising = _scan(text, False, down, memory, 0)
    out = []
    for c in range(text.size):
        out += [parts[c]] if c in parts else []
        # The last place has no suffix behind it that could induce it.
        out += [np.array([text.n - 1], np.int32)] if c == int(symbols[-1]) else []
        out += [q[0][::-1]] if (q := rising.take(c)) is not None else []
    return np.concatenate(out)


def _sorted_valleys(text: _Text, reach: int, memory: int) -> np.ndarray:
    """All valleys in the order of their suffixes."""
    valleys = text.valleys
    if len(valleys) < 2:
        return valleys
    # Scans from unsorted valleys sort the pieces between them.
    falling = _scan(text, True, _queued(text, valleys, memory), memory, 0)
    rising = _scan(text, False, _reversed(text, falling, memory, 0, None), memory, 0)
    is_valley = np.zeros(text.n, bool)
    is_valley[valleys] = True
    ordered = [valleys[-1:]]
    for c in range(text.size):
        if (taken := rising.take(c)) is not None:
            places = taken[0][::-1]
            ordered.append(places[is_valley[places] & (places != text.n - 1)])
    names = _piece_names(text, valleys, np.concatenate(ordered))
    # A piece spans two symbols at least before the next begins.
    return valleys[sort_suffixes(names, reach // 2 + 1, memory)]


def _common_prefixes(symbols: np.ndarray, places: np.ndarray, limit: int) -> np.ndarray:
    """Symbols that each suffix shares with the one before it in ``places``, up to ``limit``."""
    padded = np.concatenate([symbols, np.zeros(limit + 8, symbols.dtype)])
    words = np.ndarray((len(symbols) + limit,), "<u8", padded.data, 0, (1,))
    common = np.zeros(len(places), np.uint16)
    rows, step = np.arange(1, len(places)), 0
    while len(rows) and step < limit:
        other = words[places[rows] + step] ^ words[places[rows - 1] + step]
        equal = other == 0
        # The lowest bit that differs lies in the first byte that differs.
        low = other & (~other + np.uint64(1))
        common[rows] = step + np.where(equal, 8, (np.frexp(low.astype(np.float64))[1] - 1) // 8)
        rows, step = rows[equal], step + 8
    return np.minimum(common, limit)


def repeated_strings(symbols: np.ndarray, limit: int, memory: int = QUEUE_BYTES) -> np.ndarray:
    """Places of a byte text at which a string of ``limit`` bytes starts that starts elsewhere too.

    ``symbols`` holds texts of bytes above 0, each followed by a 0; strings that span a 0
    are of no meaning.
    """
    text = _Text(symbols)
    repeated = np.zeros(text.n, bool)
    valleys = _sorted_valleys(text, limit, memory)
    common = _common_prefixes(symbols, valleys, limit)
    first = symbols[valleys]
    common[1:][first[1:] != first[:-1]] = 0
    falling = _scan(text, True, _queued(text, valleys, memory, common), memory, limit)
    # The longest common run of a symbol joins its last falling and first rising suffix.
    lowest = {}
    for c in range(text.size):
        if falling.waiting[c]:
            taken = falling.take(c)
            lowest[c] = int(taken[0][-1])
            falling.put(c, *taken)
    rising = _scan(text, False, _reversed(text, falling, memory, limit, repeated), memory, limit)
    for c in range(text.size):
        if (taken := rising.take(c)) is not None:
            _mark(taken[0], taken[1], limit, repeated)
            if c in lowest:
                pair = np.array([lowest[c], taken[0][-1]])
                if text.run_left(pair).min() >= limit:
                    repeated[pair] = True
    return repeated
