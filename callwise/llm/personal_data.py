"""Personal data in texts: strict patterns, and contexts learned from what they find.

Well-formed e-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern. They are then seeds: the word that stands before them becomes a lexical pattern,
patterns and instances score each other over a few rounds, and words that nearly always
introduce an identifier ("phone:") reveal identifiers that no strict pattern accepts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callwise.llm.arrays import slices
from callwise.llm.tables import stored
from callwise.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind int, start int, stop int, seed boolean, before string, value string>>"

#: A local part is read as a whole, with or without a domain behind it, so that long texts take linear time.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
IP = re.compile(r"([0-9]++)(?:\.([0-9]++)\.([0-9]++)\.([0-9]++))?")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: What an identifier may look like when its context vouches for it.
LOOSE_NUMBER = re.compile(r"[0-9][0-9(). -]*+")
LOOSE_ADDRESS = re.compile(r"(?:[0-9A-Fa-f]{1,4}:){3,7}[0-9A-Fa-f]{1,4}")
TOKEN = re.compile(r"\S++")


def luhn(digits: str) -> bool:
    double = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return sum(double[int(d)] if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, stop) of every well-formed identifier, in code points, by kind and start."""
    out = []
    if "@" in text:
        out += [(0, *m.span()) for m in EMAIL.finditer(text) if m[1]]
    if "." in text:
        out += [(1, *m.span()) for m in IP.finditer(text) if m[2] and all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.groups())]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            out.append((2, *m.span()))
    if "+" in text:
        out += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return out


def loose_spans(text: str) -> list[tuple[int, int, int]]:
    """Strings that could be an identifier of each kind in some notation the strict patterns don't know."""
    out = []
    if "@" in text:
        out += [(0, *m.span()) for m in TOKEN.finditer(text) if "@" in m[0]]
    if ":" in text:
        out += [(1, *m.span()) for m in LOOSE_ADDRESS.finditer(text)]
    for m in LOOSE_NUMBER.finditer(text):
        shown = m[0].rstrip("(). -")
        if 7 <= (n := sum(c.isdigit() for c in shown)) <= 19:
            out.append((3 if n < 16 else 2, m.start(), m.start() + len(shown)))
    return out


def identifiers(text: Column) -> Column:
    """Every strict span (``seed``) and every loose one beside them, with the word before it; null has none."""

    fields = [("kind", pa.int32()), ("start", pa.int32()), ("stop", pa.int32()), ("seed", pa.bool_()), ("before", pa.string()), ("value", pa.string())]

    def run(texts: pa.Array) -> pa.Array:
        parts = [found_in(texts[a:b]) for a, b in slices(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.struct(fields)))

    def found_in(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            text = text or ""
            seeds = strict_spans(text)
            spans = [(*s, True) for s in seeds]
            spans += [(k, a, b, False) for k, a, b in loose_spans(text) if not any(a < y and x < b for _, x, y in seeds)]
            rows = []
            for k, a, b, seed in spans:
                word = text[max(0, a - 40) : a].split()[-1:]
                rows.append({"kind": k, "start": a, "stop": b, "seed": seed, "before": word[0] if word else "", "value": text[a : min(b, a + 64)]})
            out.append(rows)
        return pa.array(out, pa.list_(pa.struct(fields)))

    return F.arrow_udf(run, SPANS)(text)


def telling_contexts(found: DataFrame, texts: DataFrame, rounds: int = 3, support: int = 5, confidence: float = 0.5) -> DataFrame:
    """(kind, before): words after which an identifier of the kind stands in at least ``confidence`` of all places.

    ``found`` has a row for each span, ``texts`` the whole corpus, in which the words are counted. A context
    needs ``support`` different seeds. In each round a context scores by the instances behind it and a new
    instance by the contexts before it."""
    edges = found.groupBy("kind", F.lower("before").alias("before"), "value").agg(F.count(F.lit(1)).alias("n"), F.max("seed").alias("seed"))
    backed = edges.where("seed and before <> ''").groupBy("kind", "before").agg(F.count(F.lit(1)).alias("seeds")).where(F.col("seeds") >= support)
    backed = stored(backed.select("kind", "before"), "contexts")
    words = texts.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("before"))
    totals = words.join(backed.select("before").distinct(), "before").groupBy("before").agg(F.count(F.lit(1)).alias("total"))
    edges = stored(edges.join(backed, ["kind", "before"]).join(totals, "before"), "instances")
    scored = edges.withColumn("score", F.col("seed").cast("double"))
    for _ in range(rounds):
        contexts = scored.groupBy("kind", "before").agg((F.sum(F.col("n") * F.col("score")) / F.max("total")).alias("trust"))
        values = edges.join(contexts, ["kind", "before"]).groupBy("kind", "value").agg((F.sum(F.col("n") * F.col("trust")) / F.sum("n")).alias("trust"))
        scored = edges.join(values, ["kind", "value"]).withColumn("score", F.when(F.col("seed"), 1.0).otherwise(F.least(F.lit(1.0), "trust")))
    return contexts.where(F.col("trust") >= confidence).select("kind", "before")


def find(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The strict spans of each row (id, spans), and the rows (id, kind, start, stop) that contexts add.

    Spans are in code points, the end exclusive. A null text has no spans; rows that share an id share the
    spans that contexts add."""
    own = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    found = stored(own.select("id", identifiers(F.col("text")).alias("spans")), "identifiers")
    each = found.select("id", F.inline("spans"))
    contexts = telling_contexts(each, own)
    added = each.where(~F.col("seed")).withColumn("before", F.lower("before")).join(contexts, ["kind", "before"])
    return found.select("id", F.filter("spans", lambda s: s.seed).alias("spans")), added.select("id", "kind", "start", "stop").distinct()


def listed(spans: Column) -> Column:
    """kind:start:end of each span by kind and start, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.stop.alias("stop"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.stop)), ",")


def masked(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows with every identifier in ``text`` replaced by its kind, such as ``<EMAIL>``.

    Null texts stay null, other columns and repeated rows stay as they are. Rows that share an id are masked by
    their own strict spans and by the spans that contexts add to any of them."""
    _, added = find(docs, doc_id, text)
    more = stored(added.groupBy(F.col("id").alias("_id")).agg(F.collect_list(F.struct("kind", "start", "stop")).alias("_more")), "added-spans")

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, extras in batches:
            parts = [replaced(texts[a:b], extras[a:b]) for a, b in slices(texts)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    def replaced(texts: pa.Array, extras: pa.Array) -> pa.Array:
        out = []
        for text, extra in zip(texts.to_pylist(), extras.to_pylist()):
            if text is None:
                out.append(None)
                continue
            spans = sorted([(a, b, k) for k, a, b in strict_spans(text)] + [(s["start"], s["stop"], s["kind"]) for s in extra or ()])
            parts, at = [], 0
            for a, b, k in spans:
                if a >= at:
                    parts += [text[at:a], f"<{KINDS[k].upper()}>"]
                at = max(at, b)
            out.append("".join([*parts, text[at:]]))
        return pa.array(out, pa.string())

    clean = F.arrow_udf(run, "string")
    joined = docs.join(more, F.col(doc_id) == F.col("_id"), "left").withColumn(text, clean(F.col(text), F.col("_more")))
    return joined.select(*docs.columns)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    strict, added = find(read_table(spark, data_dir, "documents"))
    more = added.groupBy("id").agg(F.collect_list(F.struct("kind", "start", "stop")).alias("more"))
    slim = F.transform("spans", lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.stop.alias("stop")))
    kinds = F.transform("spans", lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return strict.join(more, "id", "left").select(
        F.col("id").alias("doc_id"),
        *counts,
        F.sha2(listed(slim), 256).alias("base_sha256"),
        listed(F.when(F.col("more").isNull(), slim).otherwise(F.concat(slim, "more"))).alias("spans"),
    )
