"""Removal of every 100-byte string that the corpus has had before, found by the rare places its copies share.

An anchor is a 50-byte part that has the least hash of all parts in some 100 bytes around it. Equal strings have
equal anchors at the same places, so it is enough to compare places whose anchors are equal: about one in 26 bytes
is one, and anchors that occur once in the corpus are left out. An anchor is sent with the bytes on both sides that
a string around it can hold, and every string that these bytes share with an earlier place is found there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwise.llm.arrays import flat, mix, prefix_hash, slices, span_hashes
from callwise.llm.tables import in_blocks, stored
from callwise.sources.tables import read_table

LENGTH = 100
PART = LENGTH // 2
#: How far a string around an anchor reaches to each side of it.
REACH = LENGTH - PART
#: Text per block, text that is searched for anchors at once, and anchors whose surroundings are hashed at once.
BLOCK_BYTES, SLICE_BYTES, HASHED_ROWS = 8 << 20, 1 << 17, 1 << 12


def sliding(best: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """``best`` (minimum or maximum) of each ``size`` consecutive values."""
    width = 1
    while width * 2 <= size:
        values = best(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return best(values[: len(values) - rest], values[rest:])


def anchors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, the offset in its text and the hash of every anchor, in order."""
    body, offsets = flat(texts)
    if len(body) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(len(body) - PART + 1)
    own = span_hashes(*prefix_hash(body), at, at + PART)
    least = sliding(np.minimum, own, REACH + 1)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    least[at[: len(least)] + LENGTH > offsets[1:][owner[: len(least)]]] = 0  # not within one text
    edge = np.zeros(REACH, np.uint64)
    place = np.flatnonzero(own == sliding(np.maximum, np.concatenate([edge, least, edge]), REACH + 1))
    return owner[place], place - offsets[:-1][owner[place]], own[place]


def repeated_parts(texts: DataFrame, buckets: int) -> DataFrame:
    """(block, parts): the hashes of the anchors of each block that stand at several places of the corpus."""

    def ask(table: pa.Table) -> pa.Table:
        column, found = table["text"].combine_chunks(), [np.zeros(0, np.uint64)]
        for a, b in slices(column, SLICE_BYTES):
            found.append(anchors(column[a:b])[2])
        parts, times = np.unique(np.concatenate(found), return_counts=True)
        home = (parts % np.uint64(buckets)).astype(np.int64)
        rows = [(table["block"][0].as_py(), i, parts[home == i].tobytes(), (times[home == i] > 1).tobytes()) for i in range(buckets)]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary(), pa.binary()))], names=["block", "bucket", "parts", "often"])

    def tell(table: pa.Table) -> pa.Table:
        each = [np.frombuffer(p.as_py(), np.uint64) for p in table["parts"]]
        parts, first, times = np.unique(np.concatenate(each), return_index=True, return_counts=True)
        twice = np.zeros(len(parts), dtype=bool)
        twice[np.searchsorted(parts, np.concatenate(each)[np.concatenate([np.frombuffer(o.as_py(), bool) for o in table["often"]])])] = True
        twice |= times > 1
        return pa.table({"block": table["block"], "parts": pa.array([own[twice[np.searchsorted(parts, own)]].tobytes() for own in each], pa.binary())})

    asked = texts.groupBy("block").applyInArrow(ask, "block int, bucket int, parts binary, often binary")
    return asked.groupBy("bucket").applyInArrow(tell, "block int, parts binary")


def first_places(keys: np.ndarray) -> np.ndarray:
    """Whether each key is the first of its value."""
    first = np.zeros(len(keys), dtype=bool)
    first[np.unique(keys, return_index=True)[1]] = True
    return first


def surroundings(body: np.ndarray, at: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """REACH bytes on each side of the parts that start ``at``, one row each; those beyond ``before`` and ``after`` are 0."""
    edge = np.zeros(REACH, np.uint8)
    around = np.lib.stride_tricks.sliding_window_view(np.concatenate([edge, body, edge]), PART + 2 * REACH)[at]
    around = np.concatenate([around[:, :REACH], around[:, REACH + PART :]], axis=1)
    column = np.arange(2 * REACH)
    around[(column < REACH - before[:, None]) | (column >= REACH + after[:, None])] = 0
    return around


def shared_strings(part: np.ndarray, before: np.ndarray, after: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first, last): the strings around each anchor that stand around an earlier one too.

    They start ``first`` to ``last`` bytes after the point REACH bytes before the anchor. Without the anchor itself a
    string is REACH consecutive bytes of ``around``."""
    hashes = np.empty((REACH + 1, len(part)), dtype=np.uint64)
    for a in range(0, len(part), HASHED_ROWS):
        total, back = prefix_hash(around[a : a + HASHED_ROWS].ravel())
        start = np.arange(0, len(total) - 1, 2 * REACH)
        for i in range(REACH + 1):
            hashes[i, a : a + HASHED_ROWS] = mix(span_hashes(total, back, start + i, start + i + REACH) + part[a : a + HASHED_ROWS])
    late = np.zeros((len(part), REACH + 3), dtype=bool)
    for i in range(REACH + 1):
        whole = np.flatnonzero((i >= REACH - before) & (i <= after))
        late[whole, i + 1] = ~first_places(hashes[i, whole])
    anchor, first = np.nonzero(late[:, 1:-1] & ~late[:, :-2])
    return anchor, first, np.nonzero(late[:, 1:-1] & ~late[:, 2:])[1]


RANGES = "block int, ids array<long>, starts array<int>, stops array<int>"


def repeats(texts: DataFrame, parts: DataFrame, buckets: int) -> DataFrame:
    """(block, ids, starts, stops): ranges of bytes in the texts of each block, which the strings that also start at
    an earlier place cover."""

    def find(table: pa.Table, asked: pa.Table) -> pa.Table:
        known = np.unique(np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(p.as_py(), np.uint64) for p in asked["parts"])]))
        rows, found = [], []
        table = table.take(np.unique(np.asarray(table["id"]), return_index=True)[1])  # a repeated row is one text
        column, ids = table["text"].combine_chunks(), np.asarray(table["id"])
        for a, b in slices(column, SLICE_BYTES) if len(known) else ():
            row, place, part = anchors(column[a:b])
            keep = known[np.minimum(np.searchsorted(known, part), len(known) - 1)] == part
            row, place, part = row[keep], place[keep], part[keep]
            body, offsets = flat(column[a:b])
            if not len(row):
                continue
            at = offsets[:-1][row] + place
            before, after = np.minimum(place, REACH), np.minimum(offsets[1:][row] - at - PART, REACH)
            whole = mix(span_hashes(*prefix_hash(body), at - before, at + PART + after) + before.astype(np.uint64))
            own, start, stop, new = ids[a + row], place - before, place + PART + after, first_places(whole)
            rows.append((-1, b"", own[~new], start[~new], stop[~new]))
            around = surroundings(body, at[new], before[new], after[new])
            found.append((part[new], whole[new], around, own[new], start[new], stop[new], place[new]))
        if found:
            part, whole, around, own, start, stop, place = (np.concatenate(c) for c in zip(*found))
            new = first_places(whole)
            rows.append((-1, b"", own[~new], start[~new], stop[~new]))
            home = np.where(new, part % np.uint64(buckets), np.uint64(buckets)).astype(np.int64)
            order = np.argsort(home, kind="stable")
            bounds = np.searchsorted(home[order], np.arange(buckets + 1))
            for i in np.flatnonzero(np.diff(bounds)):
                one = order[bounds[i] : bounds[i + 1]]
                keys = np.stack([part[one], whole[one], place[one].astype(np.uint64)])
                rows.append((i, zstandard.compress(keys.tobytes() + around[one].tobytes(), 1), own[one], start[one], stop[one]))
        rows = [(table["block"][0].as_py(), *row) for row in rows]
        types = (pa.int32(), pa.int32(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()))
        names = ["block", "bucket", "anchors", "ids", "starts", "stops"]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, types)], names=names)

    def compare(table: pa.Table) -> pa.Table:
        sent = [(zstandard.decompress(a.as_py()), 24 * len(x)) for a, x in zip(table["anchors"], table["ids"])]
        part, whole, place = np.concatenate([np.frombuffer(a[:n], np.uint64).reshape(3, -1) for a, n in sent], axis=1)
        around = np.concatenate([np.frombuffer(a[n:], np.uint8).reshape(-1, 2 * REACH) for a, n in sent])
        ids, start, stop = (np.concatenate([np.asarray(x.values) for x in table[c]]) for c in ("ids", "starts", "stops"))
        block = np.repeat(np.asarray(table["block"]), [len(x) for x in table["ids"]])
        place = place.astype(np.int64)
        order = np.lexsort((place, ids))
        new = first_places(whole[order])
        first, late = order[new], order[~new]
        _, group, size = np.unique(part[first], return_inverse=True, return_counts=True)
        some = first[size[group] > 1]  # anchors that stand in several surroundings
        anchor, low, high = shared_strings(part[some], (place - start)[some], (stop - place - PART)[some], around[some])
        anchor = some[anchor]
        found = np.r_[late, anchor]
        start = np.r_[start[late], place[anchor] - REACH + low]
        stop = np.r_[stop[late], place[anchor] - REACH + high + LENGTH]
        by = np.argsort(block[found], kind="stable")
        blocks, at = np.unique(block[found][by], return_index=True)
        columns = [pa.ListArray.from_arrays(pa.array(np.r_[at, len(by)], pa.int32()), pa.array(x[by], t)) for x, t in ((ids[found], pa.int64()), (start, pa.int32()), (stop, pa.int32()))]
        return pa.table([pa.array(blocks, pa.int32()), *columns], names=["block", "ids", "starts", "stops"])

    schema = "block int, bucket int, anchors binary, ids array<long>, starts array<int>, stops array<int>"
    places = stored(texts.groupBy("block").cogroup(parts.groupBy("block")).applyInArrow(find, schema), "anchors")
    across = places.where("bucket >= 0").groupBy("bucket").applyInArrow(compare, RANGES)
    return places.where("bucket < 0").select("block", "ids", "starts", "stops").unionByName(across)


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, kept, n_bytes, n_removed, n_spans) for every row: the UTF-8 bytes that are left of its text.

    A byte goes if any LENGTH bytes around it also start earlier: in a text with a smaller id, or before in the
    same text. So nothing is left of an exact copy of an earlier text, and only first copies are searched. What repeats is judged on the whole texts, not on what is left of them. Null texts are empty;
    rows without an id are left out, and rows that share an id must be equal and lose the same bytes."""
    docs = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    long = docs.where(F.octet_length("text") >= LENGTH).select("id", F.octet_length("text").alias("n"), F.sha2("text", 256).alias("digest"))
    first = long.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copies = stored(long.join(first, "digest").where("id > first").select("id", F.col("n").cast("long")), "copies")
    texts, blocks = in_blocks(docs.join(copies.select("id").distinct(), "id", "left_anti"), "id", "text", block_bytes=BLOCK_BYTES)
    parts = stored(repeated_parts(texts, max(12, blocks)), "repeated-parts")
    found = stored(repeats(texts, parts, max(12, blocks)), "repeats")

    def cut(table: pa.Table, late: pa.Table) -> pa.Table:
        ids = np.concatenate([np.zeros(0, np.int64), *(np.asarray(x.values) for x in late["ids"])])
        starts, stops = (np.concatenate([np.zeros(0, np.int32), *(np.asarray(x.values) for x in late[c])]) for c in ("starts", "stops"))
        order = np.argsort(ids, kind="stable")
        ids, starts, stops = ids[order], starts[order], stops[order]
        rows = []
        for own, value in zip(table["id"].to_pylist(), table["text"].to_pylist()):
            body = np.frombuffer(value.encode(), np.uint8)
            edge = np.zeros(len(body) + 1, dtype=np.int64)
            a, b = np.searchsorted(ids, [own, own + 1])
            np.add.at(edge, starts[a:b], 1)
            np.add.at(edge, stops[a:b], -1)
            gone = np.cumsum(edge)[:-1] > 0
            rows.append((own, body[~gone].tobytes(), len(body), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(body) else 0))
        types = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        names = ["id", "kept", "n_bytes", "n_removed", "n_spans"]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)], names=names)

    left = texts.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(cut, "id long, kept binary, n_bytes long, n_removed long, n_spans long")
    nothing = F.lit("").cast("binary").alias("kept")
    return left.unionByName(copies.select("id", nothing, F.col("n").alias("n_bytes"), F.col("n").alias("n_removed"), F.lit(1).cast("long").alias("n_spans")))


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    found = without_repeats(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
