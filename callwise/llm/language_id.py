"""Language identification with a string kernel.

Two texts are alike by the byte n-grams (one to three bytes) that both contain: the kernel
is the cosine of their presence vectors. Nyström landmarks, pieces of labelled texts, turn
the kernel into a short feature vector, and one-versus-rest kernel ridge regression on it
gives a score for each language. The kernel is linear in the presence vector, so landmarks
and regression fold into one matrix and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callwise.llm.arrays import ASCII_LOWER, flat, slices
from callwise.sources.tables import read_table

ORDERS = (1, 2, 3)
PIECE_BYTES = 2000
UNKNOWN = "und"

#: A number for each byte: one for all bytes that belong to no letter, 26 for ASCII letters in either case, and
#: one for each byte of longer characters.
LETTERS = np.select([ASCII_LOWER >= 128, (ASCII_LOWER >= 97) & (ASCII_LOWER < 123)], [ASCII_LOWER - 101, ASCII_LOWER - 96], 0).astype(np.uint8)
SYMBOLS = int(LETTERS.max()) + 1
PIECES_AT_ONCE = 500


@dataclass
class LanguageModel:
    """``grams``: the n-gram codes of each order; ``weights``: a row for each n-gram, a column for each language."""

    languages: list[str]
    grams: list[np.ndarray]
    weights: np.ndarray


def pieces_of(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cuts each text into equal pieces of at most PIECE_BYTES: piece bounds, and the text of each piece."""
    lengths = np.diff(offsets)
    counts = -(-lengths // PIECE_BYTES)
    owner = np.repeat(np.arange(len(lengths)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    n, length = counts[owner], lengths[owner]
    starts = offsets[:-1][owner] + place * length // np.maximum(n, 1)
    ends = offsets[:-1][owner] + (place + 1) * length // np.maximum(n, 1)
    return starts, ends, owner


def codes(body: np.ndarray, order: int) -> np.ndarray:
    """The n-gram that starts at each byte as one number; the last ``order - 1`` bytes have none."""
    out = np.zeros(max(0, len(body) - order + 1), dtype=np.int32)
    for i in range(order):
        out = out * SYMBOLS + body[i : i + len(out)]
    return out


def presence(body: np.ndarray, starts: np.ndarray, ends: np.ndarray, tables: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """A row for each piece with 1 at the n-grams it contains, scaled to length one, and the share of its longest
    n-grams that the model knows."""
    seen = np.zeros((len(starts), size + 1), dtype=np.float32)
    piece = np.repeat(np.arange(len(starts)), ends - starts)
    left = np.repeat(ends, ends - starts) - np.arange(len(body))
    for order, table in zip(ORDERS, tables):
        found = table[codes(body, order)]
        inside = left[: len(found)] >= order
        at = piece[: len(found)][inside]
        seen[at, found[inside]] = 1
    known = np.bincount(at, found[inside] < size, len(starts)) / np.maximum(np.bincount(at, minlength=len(starts)), 1)
    seen = seen[:, :size]
    seen /= np.maximum(np.sqrt(seen.sum(axis=1, keepdims=True)), 1)
    return seen, known


def lookup_tables(grams: list[np.ndarray], size: int) -> list[np.ndarray]:
    """For each order, the column of each possible n-gram; unknown ones share the spare last column."""
    tables, at = [], 0
    for order, own in zip(ORDERS, grams):
        table = np.full(SYMBOLS**order, size, dtype=np.int32)
        table[own] = np.arange(at, at + len(own))
        at += len(own)
        tables.append(table)
    return tables


def fit(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    texts_per_language: int = 500,
    landmarks: int = 400,
    ridge: float = 1e-2,
) -> LanguageModel:
    """Fits on about ``texts_per_language`` labelled texts of each language, drawn row by row.

    The driver holds only that sample, cut into pieces of at most PIECE_BYTES, whatever the size of
    ``labelled``. Rows without a text or a label are skipped; without any labelled row every text is
    ``und``."""
    known = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], [np.zeros(0, np.int32) for _ in ORDERS], np.zeros((0, 0), np.float32))
    share = F.lit(0.0)
    for name in languages:
        share = F.when(F.col("lang") == name, F.lit(texts_per_language / counts[name])).otherwise(share)
    sample = known.where(F.rand(7) < share).toArrow().sort_by([("lang", "ascending"), ("text", "ascending")])
    body, offsets = flat(sample["text"].combine_chunks())
    body = LETTERS[body]
    starts, ends, owner = pieces_of(offsets)
    rng = np.random.default_rng(7)
    chosen = np.sort(rng.permutation(len(starts))[: texts_per_language * len(languages)])
    starts, ends, owner = starts[chosen], ends[chosen], owner[chosen]
    body = np.concatenate([body[a:b] for a, b in zip(starts, ends)] or [body[:0]])
    ends = np.cumsum(ends - starts)
    starts = np.concatenate([[0], ends[:-1]])
    marks = np.sort(rng.permutation(len(starts))[:landmarks])
    grams = [np.unique(np.concatenate([codes(body[starts[i] : ends[i]], n) for i in marks])) for n in ORDERS]
    size = sum(map(len, grams))
    x, _ = presence(body, starts, ends, lookup_tables(grams, size), size)
    z = x[marks]
    values, vectors = np.linalg.eigh((z @ z.T).astype(np.float64))
    good = values > 1e-6
    project = z.T.astype(np.float64) @ (vectors[:, good] / np.sqrt(values[good]))
    features = x @ project
    names = np.asarray(sample["lang"].to_pylist(), dtype=object)[owner]
    y = np.where(names[:, None] == np.asarray(languages, dtype=object)[None, :], 1.0, -1.0)
    per = 1.0 / np.maximum((y > 0).sum(axis=0), 1)
    weight = (per[None, :] * (y > 0)).sum(axis=1)[:, None]
    gram = features.T @ (features * weight) + ridge * np.eye(features.shape[1])
    fitted = np.linalg.solve(gram, features.T @ (y * weight))
    return LanguageModel(languages, grams, (project @ fitted).astype(np.float32))


def predict(text: Column, model: LanguageModel) -> Column:
    """struct<lang, score, known>: the best language of each whole text, its score from 0 to 1, and the share of
    the text's three-byte strings that the model's landmarks hold, which is low for languages it never saw.

    Long texts are scored in pieces whose scores are averaged by length. A text that is null or has no
    letter is ``und`` with scores of 0, as is every text if the model knows no language. Equal scores go to
    the language that is first by name."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        size = len(model.weights)
        tables = lookup_tables(model.grams, size)
        for batch in batches:
            best, score, known = np.zeros(len(batch), dtype=np.int64), np.zeros(len(batch)), np.zeros(len(batch))
            for a, b in slices(batch, 1 << 20):
                body, offsets = flat(batch[a:b])
                starts, ends, owner = pieces_of(offsets)
                if not len(starts) or not size:
                    continue
                sums = np.zeros((b - a, len(model.languages)))
                for i in range(0, len(starts), PIECES_AT_ONCE):
                    s, e, o = (x[i : i + PIECES_AT_ONCE] for x in (starts, ends, owner))
                    seen, share = presence(LETTERS[body[s[0] : e[-1]]], s - s[0], e - s[0], tables, size)
                    np.add.at(sums, o, seen @ model.weights * (e - s)[:, None])
                    np.add.at(known[a:b], o, share * (e - s))
                lengths = np.maximum(np.diff(offsets), 1)
                sums /= lengths[:, None]
                known[a:b] /= lengths
                best[a:b] = sums.argmax(axis=1)
                score[a:b] = np.clip((sums.max(axis=1) + 1) / 2, 0, 1)
            names = pa.array([*model.languages, UNKNOWN]).take(pa.array(best))
            yield pa.StructArray.from_arrays([names, pa.array(score), pa.array(known)], ["lang", "score", "known"])

    # Nondeterministic, so that a later filter on the result doesn't make Spark score the texts twice.
    found = F.arrow_udf(run, "lang string, score double, known double").asNondeterministic()(text)
    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.languages))
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(0.0).alias("known"))
    return F.when(has_letter, found).otherwise(unknown)


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents of three id classes out of four.

    ``held_out`` marks the fourth class, on which the predictions can be measured."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit(documents.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), predict(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )
