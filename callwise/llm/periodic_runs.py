"""Passages that repeat themselves: maximal runs of words with a period, found by recompression.

The words of a text are compressed in alternating steps into a grammar. A block step replaces each
repetition of one symbol by a new symbol, a pair step replaces neighbours ``ab`` with ``a`` in one half of
the alphabet and ``b`` in the other. Equal passages are compressed alike but for their ends, so the grammar
tells how far two places agree by comparing a few symbols on each level. A run with period ``p`` that is
three periods long holds one of the places ``0, 2p, 4p, ...`` together with its copy ``p`` words on. These
places are a harmonic series, and the grammar extends each matching one to its whole run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callwise.llm.arrays import ODD, mix, slices

LEAST_WORDS = 24
LEAST_PERIODS = 3
CANDIDATES = 1 << 20
FOUND = "runs array<struct<start long, length long, period long>>, collapsed string"


@dataclass
class Level:
    """``parent`` is the symbol of the next level that covers each symbol, ``first`` the first symbol under each
    of the next level, with the end behind the last."""

    symbols: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    blocks: bool


def compress(text: np.ndarray) -> list[Level]:
    """The grammar of ``text``, lowest level first. Its first and last symbol must occur nowhere else in it."""
    levels, names, turn = [], int(text.max()) + 1, 0
    while len(text) > 1:
        turn += 1
        blocks = turn % 2 == 1
        joined = np.zeros(len(text), dtype=bool)
        if blocks:
            joined[1:] = text[1:] == text[:-1]
        else:
            half = (mix((text.astype(np.uint64) + np.uint64(turn << 32)) * ODD) & np.uint64(1)).astype(bool)
            left, right = half[:-1] & ~half[1:], ~half[:-1] & half[1:]
            joined[1:] = left if left.sum() >= right.sum() else right
        if not joined.any():
            continue
        heads = np.flatnonzero(~joined)
        first = np.append(heads, len(text)).astype(np.int32)
        sizes = np.diff(first)
        grown = sizes > 1
        rule = sizes[grown] if blocks else text[heads[grown] + 1]
        _, name = np.unique(text[heads[grown]].astype(np.int64) << 32 | rule, return_inverse=True)
        levels.append(Level(text, (np.cumsum(~joined) - 1).astype(np.int32), first, blocks))
        text = text[heads]
        text[grown] = names + name
        names += int(name.max()) + 1
    return levels


def mirrored(levels: list[Level]) -> list[Level]:
    """The grammar of the reversed text."""
    return [
        Level(v.symbols[::-1], len(v.first) - 2 - v.parent[::-1], len(v.symbols) - v.first[::-1], v.blocks) for v in levels
    ]


def common_words(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words from place ``a`` on equal those from place ``b`` on, for arrays of different places.

    Two places climb while both can start a symbol of the next level, one symbol further on if need be. Where
    symbols differ they descend, over at most one equal part on each level."""
    begin, at, stopped = a, np.arange(len(a)), []
    for v in levels:
        over, under = v.parent[a], v.parent[b]
        left, right = v.first[over + 1] - a, v.first[under + 1] - b
        inside = (v.first[over] != a) | (v.first[under] != b)
        same = v.symbols[a] == v.symbols[b]
        stop = inside & (~same | (left != right))
        skip = np.where(same, np.minimum(left, right), 0)[stop]
        stopped.append((at[stop], a[stop] + skip, b[stop] + skip))
        on = ~stop
        at, a, b = at[on], (over + inside)[on], (under + inside)[on]
    at, a, b = (np.zeros(0, dtype=np.int64) for _ in range(3))
    for i in range(len(levels) - 1, -1, -1):
        v = levels[i]
        if len(at):
            a, b = v.first[a], v.first[b]
            same = v.symbols[a] == v.symbols[b]
            skip = np.minimum(v.first[v.parent[a] + 1] - a, v.first[v.parent[b] + 1] - b) if v.blocks else 1
            a, b = a + same * skip, b + same * skip
        at, a, b = (np.concatenate(x) for x in zip((at, a, b), stopped[i]))
    out = np.zeros(len(begin), dtype=np.int64)
    out[at] = a
    return out - begin


def runs_of(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, length, period) of every run in texts given as word numbers back to back, by text and start.

    ``counts`` is the number of words of each text."""
    order = np.argsort(-counts, kind="stable")
    starts = np.cumsum(counts) - counts
    sizes = counts[order]
    begins = np.cumsum(sizes + 1) - sizes
    joined = np.zeros(len(words) + len(counts) + 1, dtype=np.int32)
    place = np.arange(len(words)) + np.repeat(begins - (np.cumsum(sizes) - sizes), sizes)
    joined[place] = words[np.arange(len(words)) + np.repeat(starts[order] - (np.cumsum(sizes) - sizes), sizes)]
    breaks = np.append(begins - 1, len(joined) - 1)
    joined[breaks] = (int(words.max()) if len(words) else 0) + 1 + np.arange(len(breaks))
    longest = int(sizes[0]) if len(sizes) else 0
    if longest < LEAST_WORDS:
        return (np.zeros(0, dtype=np.int64),) * 4
    periods = np.arange(1, longest // LEAST_PERIODS + 1)
    least = np.maximum(LEAST_WORDS, LEAST_PERIODS * periods)
    texts = np.searchsorted(-sizes, -least, side="right")
    reach = begins[texts - 1] + sizes[texts - 1] - periods
    step = least - periods
    candidates = -(-(reach - 1) // step)
    forward = compress(joined)
    backward = mirrored(forward)
    found, at, total = [], 0, np.cumsum(candidates)
    while at < len(periods):
        done = total[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(total, done + CANDIDATES, side="right")))
        many = candidates[at:stop]
        p = np.repeat(periods[at:stop], many)
        i = 1 + (np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)) * np.repeat(step[at:stop], many)
        hit = joined[i] == joined[i + p]
        i, p = i[hit], p[hit]
        start = i - common_words(backward, len(joined) - i, len(joined) - i - p)
        length = i + p + common_words(forward, i, i + p) - start
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * p)
        found.append(np.unique(np.stack([start[long], length[long], p[long]]), axis=1))
        at = stop
    start, length, period = np.unique(np.concatenate(found, axis=1), axis=1)
    smallest = np.ones(len(start), dtype=bool)
    smallest[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[smallest], length[smallest], period[smallest]
    owner = np.searchsorted(begins, start, side="right") - 1
    by = np.lexsort((period, start, order[owner]))
    return order[owner][by], (start - begins[owner])[by], length[by], period[by]


def repetitions(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, runs, collapsed) for every row: the runs of its whole text, and the text without the repeats.

    Words are what blanks, tabs and line breaks separate. A run has at least LEAST_WORDS words and
    LEAST_PERIODS of its smallest period, and can't be longer on either side. ``collapsed`` has the words
    that no run holds behind its first period, joined by one space. A null text is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text")):
                split = pc.ascii_split_whitespace(batch.column("text")[a:b].cast(pa.large_string()).fill_null(""))
                filled = pc.not_equal(split.flatten(), "")
                words = split.flatten().filter(filled)
                counts = np.bincount(np.asarray(pc.list_parent_indices(split).filter(filled)), minlength=b - a)
                owner, start, length, period = runs_of(np.asarray(words.dictionary_encode().indices), counts)
                ends = np.append(0, np.cumsum(counts))
                repeats = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(repeats, ends[owner] + start + period, 1)
                np.add.at(repeats, ends[owner] + start + length, -1)
                kept = np.cumsum(repeats)[:-1] == 0
                kept_ends = pa.array(np.append(0, np.cumsum(kept))[ends], pa.int32())
                kept_words = pa.ListArray.from_arrays(kept_ends, words.filter(pa.array(kept)))
                rows = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], ["start", "length", "period"])
                run_ends = pa.array(np.searchsorted(owner, np.arange(b - a + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[a:b], pa.ListArray.from_arrays(run_ends, rows), pc.binary_join(kept_words, pa.scalar(" ", pa.large_string())).cast(pa.string())],
                    ["doc_id", "runs", "collapsed"],
                )

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {FOUND}")


def run_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row: its number of runs, the run with the most periods, and digests of all runs and of the text
    without repeats.

    Of runs with equally many periods the first one counts, then the one with the shorter period; without a
    run its columns are null. Repeated rows are reported each."""

    def better(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return repetitions(docs, doc_id, text).withColumn("best", F.aggregate("runs", none, better)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
