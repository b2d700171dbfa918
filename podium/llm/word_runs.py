"""Find words that go on repeating with a period, and keep one turn of each such run.

A run's words recur within its period, so only stretches of words that were
all seen shortly before can hold one. Each such stretch is compressed by
replacing repeated pairs of neighbours with new symbols, frequent pairs first
(Re-Pair, with all pairs that outnumber their neighbours replaced in one pass).
A run inside a symbol's text either lies in one of its two halves or crosses
their boundary. So each symbol is searched once, around its boundary, and what
is found there holds at every place where the symbol stands.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.text import words_of

# A run has this many turns at least, and this many words.
TURNS, WORDS = 4, 6

# (start, length, period)
Run = tuple[int, int, int]


def stretches(ids: np.ndarray) -> list[tuple[int, int]]:
    """Parts of a text, from and to, that hold all of its runs.

    Whatever a run's period, each of its words after the first turn occurred
    within the last period. Periods are tried by powers of two.
    """
    n = len(ids)
    if n < WORDS:
        return []
    order = np.argsort(ids, kind="stable")
    since = np.full(n, n, np.int64)
    same = ids[order[1:]] == ids[order[:-1]]
    since[order[1:][same]] = (order[1:] - order[:-1])[same]
    found, limit = [], 1
    while TURNS * limit < 2 * n:
        # Periods from (limit + 1) / 2 to limit.
        shortest = (limit + 2) // 2 if limit > 1 else 1
        edges = np.flatnonzero(np.diff(np.concatenate(([False], since <= limit, [False])).view(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= max((TURNS - 1) * shortest, WORDS - limit)
        found += zip(np.maximum(starts[long] - limit, 0).tolist(), ends[long].tolist())
        limit *= 2
    merged: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def matching(left: np.ndarray, right: np.ndarray) -> int:
    """How many elements two arrays of one length have in common before they differ."""
    step, at = 16, 0
    while at < len(left):
        differ = left[at : at + step] != right[at : at + step]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, step * 4
    return len(left)


def beside(text: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(period, from, to) of the runs around the start of the right half, if their first two turns from there on lie in it.

    ``text`` begins with the right half; from and to are places in it.
    """
    covered = 0
    heads = np.flatnonzero(text[1 : len(text) // 2 + 1] == text[0]) + 1
    for period in heads.tolist():
        # Two turns inside a run of a shorter period belong to it.
        if 2 * period <= covered:
            continue
        length = period + matching(text[period:], text[: len(text) - period])
        if length >= 2 * period:
            covered = max(covered, length)
            yield period, 0, length


def crossing(text: np.ndarray, middle: int) -> list[Run]:
    """Runs of ``text`` with words on both sides of ``middle``; of their turns, two lie on one side."""
    found = []
    left, right = text[:middle], text[middle:]
    back = left[::-1]
    for period, _, length in beside(right):
        # Go on to the left, where each word must equal the one a period later.
        later = text[period : middle + period][::-1]
        before = matching(back, later)
        found.append((middle - before, before + length, period))
    for period, _, length in beside(back):
        earlier = text[middle - period : len(text) - period]
        after = matching(right, earlier)
        found.append((middle - length, length + after, period))
    return [run for run in found if run[1] >= max(WORDS, TURNS * run[2])]


def chosen(symbols: np.ndarray, repeated: bool) -> tuple[np.ndarray, np.ndarray]:
    """Where pairs are replaced, and a number for the pair at each of these places.

    Of repeated pairs, those go that are more frequent than the pairs they
    share a symbol with. In a row of equal symbols every other pair goes.
    """
    pairs = symbols[:-1] << 32 | symbols[1:]
    _, number, often = np.unique(pairs, return_inverse=True, return_counts=True)
    if not repeated:
        at = np.arange(0, len(pairs), 2)
        return at, number[at]
    rank = np.where(often[number] > 1, often[number] * len(pairs) + number, -1)
    starts = np.flatnonzero(np.append(True, rank[1:] != rank[:-1]))
    of_row = rank[starts]
    first = (of_row >= 0) & (of_row > np.append(-1, of_row[:-1])) & (of_row > np.append(of_row[1:], -1))
    lengths = np.diff(np.append(starts, len(rank)))
    at = np.flatnonzero(np.repeat(first, lengths) & ((np.arange(len(rank)) - np.repeat(starts, lengths)) % 2 == 0))
    return at, number[at]


def runs_of(ids: np.ndarray) -> list[Run]:
    """All maximal runs of one stretch, by start and period."""
    symbols, places = ids.astype(np.int64), np.arange(len(ids) + 1)
    found: list[np.ndarray] = []
    repeated, new = True, int(ids.max()) + 1
    while len(symbols) > 1:
        at, pair = chosen(symbols, repeated)
        if not len(at):
            # No pair repeats: neighbours are joined as they come, up to the whole stretch.
            repeated = False
            continue
        order = np.argsort(pair, kind="stable")
        firsts = np.flatnonzero(np.append(True, pair[order][1:] != pair[order][:-1]))
        for group in np.split(at[order], firsts[1:]):
            start, middle, end = places[group[0]], places[group[0] + 1], places[group[0] + 2]
            if end - start >= WORDS:
                for from_, length, period in crossing(ids[start:end], int(middle - start)):
                    everywhere = places[group] + from_
                    found.append(np.stack([everywhere, np.full_like(everywhere, length), np.full_like(everywhere, period)], axis=1))
        names = np.zeros(len(symbols), np.int64)
        names[at] = new + pair
        new += int(pair.max()) + 1
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        symbols = np.where(names > 0, names, symbols)[stay]
        places = places[np.append(stay, True)]
    return maximal(np.concatenate(found)) if found else []


def maximal(runs: np.ndarray) -> list[Run]:
    """Runs that no other one of the same period holds, by start and period."""
    start, length, period = runs.T
    order = np.lexsort((-length, start, period))
    kept, last, reach = [], -1, -1
    for s, n, p in runs[order].tolist():
        if p != last:
            last, reach = p, -1
        if s + n > reach:
            kept.append((s, n, p))
            reach = s + n
    return sorted(kept, key=lambda run: (run[0], run[2]))


def word_runs(words: list[bytes]) -> list[Run]:
    """All runs of a text's words: stretches of smallest period ``q``, at least ``max(6, 4q)`` long, that go no further."""
    first: dict[bytes, int] = {}
    ids = np.fromiter(map(first.setdefault, words, count()), np.int64, len(words))
    return [(start + s, n, p) for start, end in stretches(ids) for s, n, p in runs_of(ids[start:end])]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one turn of each periodic run of words left in ``text_col``.

    Adds ``n_runs``; ``start`` (number of its first word), ``length`` and
    ``period`` of the longest run, null if there is none; and ``runs``, a
    sha256 of all runs. A word goes if it lies in any run after that run's
    first period. The words that stay are joined by one space. Other columns
    are kept, but for those with these names.

    A null or empty text has no words and becomes empty. Rows are judged one
    by one, so ids may repeat; an empty table stays empty.
    """
    added = {"n_runs": "long", "start": "long", "length": "long", "period": "long", "runs": "string"}
    others = [f for f in docs.schema.fields if f.name not in (*added, text_col)]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in others] + [f"`{text_col}` string"] + [f"{n} {t}" for n, t in added.items()])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(len(others)):
                words = words_of(text.as_py())
                runs = word_runs(words)
                if runs:
                    gone = np.zeros(len(words), bool)
                    for start, length, period in runs:
                        gone[start + period : start + length] = True
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                longest = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None,) * 3
                listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
                rows.append((b" ".join(words).decode("utf-8", "surrogatepass"), len(runs), *longest, hashlib.sha256(listed.encode()).hexdigest()))
            types = [pa.string(), *[pa.int64()] * 4, pa.string()]
            made = [pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(len(others))), *made], [*(f.name for f in others), text_col, *added])

    return docs.select(*(F.col(f"`{f.name}`") for f in others), F.col(f"`{text_col}`").cast("string")).mapInArrow(collapse, schema)
