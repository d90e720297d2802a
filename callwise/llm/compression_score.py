"""Scores of texts under a model learned from the corpus: prediction by partial matching.

The model is a trie of byte contexts up to four bytes long. A byte that was never seen after
the longest context escapes to the next shorter one, where symbols already ruled out by the
longer context are excluded; the chance of an escape grows with the number of different
symbols a context has had. A word-count model is scored beside it.

Neither vocabulary nor trie fits one machine in general. The corpus is cut into blocks of
texts; each block asks for the distinct words and byte strings it holds, buckets of keys add
up the counts of all blocks and answer with a value for each key, and the block then scores
its texts from its own answers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callwise.llm.arrays import ASCII_LOWER, flat, mix, prefix_hash, slices, span_hashes, words
from callwise.llm.tables import in_blocks, stored
from callwise.sources.tables import read_table

ORDER = 4
END = np.uint64(0x6A09E667F3BCC909)
WORD, BYTES = 0, 1
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[32, 9, 10, 11, 12, 13]] = False


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of some texts, each followed by its end, and the row of each."""
    body, offsets = flat(texts)
    starts, ends, owner = words(body, offsets, NOT_BLANK)
    total, back = prefix_hash(ASCII_LOWER[body])
    return np.r_[span_hashes(total, back, starts, ends), np.full(len(texts), END)], np.r_[owner, np.arange(len(texts))]


def byte_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ORDER bytes before it as one number, zeros before the start of a text."""
    body, offsets = flat(texts)
    place = np.arange(len(body)) - np.repeat(offsets[:-1], np.diff(offsets))
    key = np.zeros(len(body), dtype=np.uint64)
    for i in range(ORDER, -1, -1):
        key <<= np.uint64(8)
        key[i:] += np.where(place[i:] >= i, body[: len(body) - i], 0).astype(np.uint64)
    return key, np.repeat(np.arange(len(texts)), np.diff(offsets))


def bucket_of(kind: int, keys: np.ndarray, buckets: int) -> np.ndarray:
    """Byte strings go by the two bytes before the last, so that contexts of two bytes or more stay together."""
    return (mix(keys if kind == WORD else (keys >> np.uint64(8)) & np.uint64(0xFFFF)) % np.uint64(buckets)).astype(np.int64)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else order
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def requests(texts: DataFrame, buckets: int) -> DataFrame:
    """(block, kind, bucket, keys, counts): the distinct keys of each block with their counts in training texts."""

    def run(table: pa.Table) -> pa.Table:
        out = []
        column, learn = table["text"].combine_chunks(), np.asarray(table["learn"])
        for kind, keys_of in ((WORD, word_keys), (BYTES, byte_keys)):
            parts = []
            for a, b in slices(column):
                keys, owner = keys_of(column[a:b])
                parts.append(summed(keys, learn[a:b][owner].astype(np.int64)))
            keys, counts = summed(np.concatenate([k for k, _ in parts]), np.concatenate([c for _, c in parts]))
            home = bucket_of(kind, keys, buckets)
            order = np.argsort(home, kind="stable")
            cuts = np.searchsorted(home[order], np.arange(buckets + 1))
            for i in range(buckets):
                own = order[cuts[i] : cuts[i + 1]]
                if len(own):
                    out.append((table["block"][0].as_py(), kind, i, keys[own].tobytes(), counts[own].tobytes()))
        names = ["block", "kind", "bucket", "keys", "counts"]
        types = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    return texts.groupBy("block").applyInArrow(run, "block int, kind int, bucket int, keys binary, counts binary")


def short_counts(asked: DataFrame) -> np.ndarray:
    """Training counts of each pair of a byte and the byte before it: at most 65,536 numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(65536, dtype=np.int64)
        for batch in batches:
            for keys, counts in zip(batch["keys"], batch["counts"]):
                pair = (np.frombuffer(keys.as_py(), np.uint64) & np.uint64(0xFFFF)).astype(np.int64)
                table += np.bincount(pair, np.frombuffer(counts.as_py(), np.int64), 65536).astype(np.int64)
        seen = np.flatnonzero(table)
        yield pa.record_batch([pa.array(seen), pa.array(table[seen])], ["pair", "n"])

    pairs = asked.where(F.col("kind") == BYTES).select("keys", "counts").mapInArrow(run, "pair long, n long")
    out = np.zeros(65536, dtype=np.int64)
    for row in pairs.groupBy("pair").agg(F.sum("n").alias("n")).collect():
        out[row["pair"]] = row["n"]
    return out.reshape(256, 256)


def escape_chain(keys: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 of the chance of the last byte of each key after the bytes before it.

    ``keys`` are all byte strings of some two-byte contexts, ``pairs`` the counts of the short contexts."""
    log, open_ = np.zeros(len(keys)), np.ones(len(keys), dtype=bool)
    ruled_out = np.zeros(len(keys)), np.zeros(len(keys))  # counts and symbols that the longer context excludes
    for order in range(ORDER, -1, -1):
        if order >= 2:
            strings, inverse = np.unique(keys & np.uint64((1 << 8 * (order + 1)) - 1), return_inverse=True)
            n = np.bincount(inverse, counts, len(strings))
            contexts, inside = np.unique(strings >> np.uint64(8), return_inverse=True)
            total, kinds = np.bincount(inside, n, len(contexts)), np.bincount(inside, n > 0, len(contexts))
            n, total, kinds = n[inverse], total[inside][inverse], kinds[inside][inverse]
        else:
            symbol, before = (keys & np.uint64(255)).astype(np.int64), ((keys >> np.uint64(8)) & np.uint64(255)).astype(np.int64)
            table = pairs if order else np.broadcast_to(pairs.sum(axis=0), (256, 256))
            n, total, kinds = table[before, symbol], table.sum(axis=1)[before], (table > 0).sum(axis=1)[before]
        rest, new = total - ruled_out[0], kinds - ruled_out[1]
        some = open_ & (new > 0)
        hit = some & (n > 0)
        log[hit] += np.log10(n[hit] / (rest[hit] + new[hit]))
        missed = some & ~hit
        log[missed] += np.log10(new[missed] / (rest[missed] + new[missed]))
        open_ &= ~hit
        if order > 2:
            lower = np.unique(keys & np.uint64((1 << 8 * order) - 1), return_inverse=True)
            below = np.bincount(lower[1], counts, len(lower[0]))
            n_below = below[lower[1]]
        elif order == 2:
            n_below = pairs[((keys >> np.uint64(8)) & np.uint64(255)).astype(np.int64), (keys & np.uint64(255)).astype(np.int64)]
        if order >= 2:
            one = np.zeros(len(strings))
            one[inverse] = n_below
            seen = np.bincount(inverse, counts, len(strings)) > 0
            ruled_out = np.bincount(inside, one * seen, len(contexts))[inside][inverse], kinds
        elif order == 1:
            ruled_out = ((pairs > 0) * pairs.sum(axis=0)[None, :]).sum(axis=1)[before], kinds
        else:
            ruled_out = total, kinds
    log[open_] -= np.log10(256 - np.minimum(ruled_out[1][open_], 255))
    return log


def answers(asked: DataFrame, pairs: np.ndarray) -> DataFrame:
    """(block, kind, keys, values, total, distinct): the count of each word and the log-probability of each byte
    string, with the bucket's share of the training words and of the vocabulary."""

    def run(table: pa.Table) -> pa.Table:
        kind = table["kind"][0].as_py()
        each = [np.frombuffer(k.as_py(), np.uint64) for k in table["keys"]]
        keys, counts = summed(np.concatenate(each), np.concatenate([np.frombuffer(c.as_py(), np.int64) for c in table["counts"]]))
        values = counts.astype(np.float64) if kind == WORD else escape_chain(keys, counts, pairs)
        found = [values[np.searchsorted(keys, own)].tobytes() for own in each]
        n = len(each)
        return pa.table({
            "block": table["block"], "kind": table["kind"], "keys": table["keys"], "values": pa.array(found, pa.binary()),
            "total": pa.array([int(counts.sum())] + [0] * (n - 1)), "distinct": pa.array([int((counts > 0).sum())] + [0] * (n - 1)),
        })

    return asked.groupBy("kind", "bucket").applyInArrow(run, "block int, kind int, keys binary, values binary, total long, distinct long")


def scores(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, learn, n_tokens, n_known, train_tokens, base_score, score) of every row.

    ``score`` is the log10 probability of the text's bytes under the trie, ``base_score`` that of its
    lower-cased words and its end under add-one word counts. Only rows where ``learn`` is true are learned
    from. A null text is empty. With nothing learned every byte has a chance of 1 in 256."""
    texts, blocks = in_blocks(docs, doc_id, text, F.coalesce(learn, F.lit(False)).alias("learn"))
    asked = stored(requests(texts, max(12, blocks)), "keys")
    told = stored(answers(asked, short_counts(asked)), "values")
    sums = told.where(F.col("kind") == WORD).agg(F.sum("total"), F.sum("distinct")).first()
    n, v = sums[0] or 0, sums[1] or 0

    def run(table: pa.Table, values: pa.Table) -> pa.Table:
        column, out = table["text"].combine_chunks(), np.zeros((4, len(table)))
        known = {}
        for kind in (WORD, BYTES):
            own = values.filter(pa.compute.equal(values["kind"], kind))
            keys = np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(k.as_py(), np.uint64) for k in own["keys"])])
            found = np.concatenate([np.zeros(0), *(np.frombuffer(x.as_py()) for x in own["values"])])
            order = np.argsort(keys)
            known[kind] = keys[order], found[order]
        for a, b in slices(column):
            keys, owner = word_keys(column[a:b])
            count = known[WORD][1][np.searchsorted(known[WORD][0], keys)]
            for i, x in enumerate((np.ones(len(keys)), count > 0, np.log10(count + 1))):
                out[i, a:b] = np.bincount(owner, x, b - a)
            keys, owner = byte_keys(column[a:b])
            out[3, a:b] = np.bincount(owner, known[BYTES][1][np.searchsorted(known[BYTES][0], keys)], b - a)
        return pa.table({
            "id": table["id"], "learn": table["learn"], "n_tokens": pa.array(out[0].astype(np.int64)), "n_known": pa.array(out[1].astype(np.int64)),
            "train_tokens": pa.array(np.full(len(table), n, np.int64)), "base_score": pa.array(out[2] - out[0] * np.log10(n + v + 1)), "score": pa.array(out[3]),
        })

    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return texts.groupBy("block").cogroup(told.select("block", "kind", "keys", "values").groupBy("block")).applyInArrow(run, schema)


def corpus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document, learned from six id classes out of seven; ``held_out`` marks the seventh."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    found = scores(read_table(spark, data_dir, "documents"), ~held_out)
    return found.select(F.col("id").alias("doc_id"), (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
