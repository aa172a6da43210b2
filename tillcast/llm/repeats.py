"""Stretches of words that repeat at once, such as a line pasted many times in a row, found in any length.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q``
apart are equal) that no neighbouring word extends. Wherever one ends, the last two
periods form a square whose two halves are followed by different words (or the
text's end): the suffixes at both halves share exactly ``q`` words. So runs are
found in the sorted suffixes of the words, without trying periods:

1. Suffixes are sorted by doubling the length that they are compared by. The
   classes of each length are kept, and later tell how far any two places agree.
2. Between two neighbours of this order, the number of shared words splits an
   interval of suffixes in two. For each suffix of the smaller part, the one that
   many words before or behind it is looked up in the other part: if it is there,
   it marks a square. This takes n log n steps in all.
3. Each square is moved left as long as the words allow, which gives its run. Of
   equal stretches the smallest period stays.

Words that can't be in a run, as they are too rare in their text, are left out
before, so most texts need no sorting at all.

Cases: null, empty and blank texts have no runs, and their collapsed text is
empty. Rows are independent of each other, so ids may be null or repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.common import columns_ddl, map_arrow
from tillcast.llm.words import text_slices, words_of

PERIODS = 4
LEAST_WORDS = 6
CHUNK = 1 << 20


def _repeated(group: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Whether each word occurs ``PERIODS`` times or more in its group."""
    _, which, times = np.unique(group * (code.max(initial=0) + 1) + code, return_inverse=True, return_counts=True)
    return times[which] >= PERIODS


def _stretches(row: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may be in a run, and the stretch of consecutive words that each is in."""
    place, group = np.arange(len(code)), row
    while len(place):
        keep = _repeated(group, code[place])
        kept, of = place[keep], group[keep]
        group = np.cumsum(np.concatenate([[0], (np.diff(kept) > 1) | (np.diff(of) > 0)])) if len(kept) else of[:0]
        long_enough = np.bincount(group, minlength=1)[group] >= LEAST_WORDS
        kept, group = kept[long_enough], group[long_enough]
        if len(kept) == len(place):
            return kept, group
        place = kept
    return place, group[:0]


def _suffix_classes(key: np.ndarray) -> list[np.ndarray]:
    """For lengths 1, 2, 4 and so on, equal numbers for equal words from each place on, in order. The last ones all differ.

    Every stretch must end with a key that occurs only once.
    """
    order = np.argsort(key, kind="stable")
    new = np.concatenate([[True], np.diff(key[order]) != 0])
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    rank = np.empty(len(key), np.int64)
    rank[order] = first
    classes, length = [rank], 1
    size = np.bincount(rank, minlength=len(key))
    active = np.flatnonzero(size[rank] > 1)
    while len(active):
        pair = rank[active] * len(key) + rank[active + length]
        order = np.argsort(pair, kind="stable")
        active, pair = active[order], pair[order]
        old, at = rank[active], np.arange(len(active))
        new_old = np.concatenate([[True], np.diff(old) != 0])
        new = np.concatenate([[True], np.diff(pair) != 0])
        rank = rank.copy()
        group = np.flatnonzero(new)[np.cumsum(new) - 1]
        rank[active] = old + group - np.flatnonzero(new_old)[np.cumsum(new_old) - 1]
        active = active[np.bincount(group, minlength=len(at))[group] > 1]
        classes.append(rank)
        length *= 2
    return classes


def _shared(classes: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``a`` and ``b`` share."""
    a, b, start = a.copy(), b.copy(), a
    for power in range(len(classes) - 1, -1, -1):
        same = classes[power][a] == classes[power][b]
        a[same] += 1 << power
        b[same] += 1 << power
    return a - start


def _shared_before(classes: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words before ``a`` and before ``b`` (behind a) are the same."""
    a, b, start = a.copy(), b.copy(), a
    for power in range(len(classes) - 1, -1, -1):
        step = 1 << power
        same = a >= step
        same[same] = classes[power][a[same] - step] == classes[power][b[same] - step]
        a[same] -= step
        b[same] -= step
    return start - a


def _intervals(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each neighbour pair of suffixes, where the interval of those that share as many words begins and ends."""
    values = shared.tolist()
    begin, end, stack = [0] * len(values), [len(values)] * len(values), []
    for k, v in enumerate(values):
        while stack and values[stack[-1]] >= v:
            end[stack.pop()] = k
        begin[k] = stack[-1] if stack else 0
        stack.append(k)
    return np.array(begin), np.array(end)


def _squares(classes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of the squares that end where their run ends."""
    place = classes[-1]
    suffix = np.empty_like(place)
    suffix[place] = np.arange(len(place))
    shared = np.concatenate([[0], _shared(classes, suffix[:-1], suffix[1:])])
    begin, end = _intervals(shared)
    split = np.flatnonzero((shared > 0) & (end - begin >= PERIODS))
    begin, end, depth = begin[split], end[split], shared[split]
    left_smaller = split - begin <= end - split
    first = np.where(left_smaller, begin, split)
    count = np.where(left_smaller, split - begin, end - split)
    low, high = np.where(left_smaller, split, begin), np.where(left_smaller, end, split)
    starts, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    total = np.cumsum(count)
    at = 0
    while at < len(split):
        stop = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + CHUNK, "right")))
        part = slice(at, stop)
        which = np.repeat(np.arange(at, stop), count[part])
        offset = np.arange(len(which)) - np.repeat(np.cumsum(count[part]) - count[part], count[part])
        one = suffix[first[which] + offset]
        for sign in (1, -1):
            other = one + sign * depth[which]
            inside = np.flatnonzero((other >= 0) & (other < len(place)))
            rank, mine = place[other[inside]], which[inside]
            hit = inside[(rank >= low[mine]) & (rank < high[mine])]
            starts.append(np.minimum(one[hit], other[hit]))
            periods.append(depth[which[hit]])
        at = stop
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(row: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs in texts whose words are given by ``row`` and ``code``, as places in these arrays."""
    place, group = _stretches(row, code)
    if not len(place):
        return (np.zeros(0, np.int64),) * 3
    # A word of its own behind every stretch.
    last = np.flatnonzero(np.concatenate([np.diff(group) > 0, [True]]))
    key = np.insert(group * (code.max() + 2) + code[place], last + 1, group[last] * (code.max() + 2) + code.max() + 1)
    origin = np.insert(place, last + 1, place[last] + 1)
    classes = _suffix_classes(key)
    start, period = _squares(classes)
    begin = start - _shared_before(classes, start, start + period)
    end = start + 2 * period
    run = end - begin >= np.maximum(LEAST_WORDS, PERIODS * period)
    begin, end, period = begin[run], end[run], period[run]
    order = np.lexsort((period, end, begin))
    begin, end, period = begin[order], end[order], period[order]
    fresh = np.concatenate([[True], (np.diff(begin) != 0) | (np.diff(end) != 0)])[:len(begin)]
    begin, end, period = begin[fresh], end[fresh], period[fresh]
    begin, end = origin[begin], origin[end - 1] + 1
    order = np.lexsort((period, begin))
    return begin[order], end[order], period[order]


def with_runs(docs: DataFrame) -> DataFrame:
    """The documents with ``runs`` (start, length and period in words, by start and period) and ``collapsed``.

    Runs have four periods and six words or more. The collapsed text keeps the
    first period of each run and all other words, joined by single spaces.
    """
    kept = [c for c in docs.columns if c not in ("runs", "collapsed")]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "text"):
            words = words_of(texts)
            begin, end, period = find_runs(words.row, words.code.astype(np.int64))
            first = np.searchsorted(words.row, np.arange(len(texts) + 1))
            of = words.row[begin] if len(begin) else begin
            dropped = np.zeros(len(words.row) + 1, np.int64)
            np.add.at(dropped, begin + period, 1)
            np.add.at(dropped, end, -1)
            stays = np.cumsum(dropped[:-1]) == 0
            left = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(words.row[stays], np.arange(len(texts) + 1)).astype(np.int32)),
                words.distinct.take(pa.array(words.code[stays])).cast(pa.string()))
            runs = pa.StructArray.from_arrays([pa.array(v.astype(np.int64)) for v in (begin - first[of], end - begin, period)],
                                              names=["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(texts) + 1)).astype(np.int32)), runs)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], lists, pc.binary_join(left, " ")],
                                             names=[*kept, "runs", "collapsed"])

    return map_arrow(docs.select(*kept), describe, f"{columns_ddl(docs, kept)}, "
                     "runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """For each document its number of runs, the longest one, and checksums of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    found = with_runs(docs.select("doc_id", "text")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("top"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.select("doc_id", "n_runs", (-F.col("top.start")).alias("start"), "top.length",
                        (-F.col("top.period")).alias("period"),
                        F.floor(1000 * F.col("top.length") / -F.col("top.period")).alias("exponent_milli"),
                        "runs_sha256", "collapsed_sha256")
