"""Searches and periodic runs on small made-up tables, compared with brute force, and the counts of personal data."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from callwise.llm import language_id, lexical_search, periodic_runs, personal_data, vector_search
from pyspark.sql import functions as F

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def runs_by_comparison(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            stop = start
            while stop < len(words) - period and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            if stop > start and length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            start = stop + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_brute_force(spark):
    rng = random.Random(11)
    texts = [None, "", " \t\n", "a " * 23, "a " * 24, "é ü " * 12, " ".join("ab" * 30), "x\x0by\x0cz\r" * 9]
    for _ in range(150):
        words = [rng.choice("abc"[: rng.randint(1, 3)]) for _ in range(rng.randint(0, 90))]
        part = [rng.choice("abcdef") for _ in range(rng.randint(1, 25))]
        texts.append(" ".join(words + (part * 9)[: rng.randint(0, 4 * len(part))] + words[:9]))
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(4, texts[4], "x")], "doc_id long, text string, runs string")
    found = periodic_runs.repetitions(table).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", texts[row["doc_id"]] or "") if w]
        runs = runs_by_comparison(words)
        assert sorted(tuple(r) for r in row["runs"]) == runs
        repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in repeats)


def test_run_report_picks_the_run_with_the_most_periods(spark):
    text = "a b " * 15 + "x " + "c " * 25 + "d " * 25
    rows = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in periodic_runs.run_report(rows).collect()}
    assert (found[1]["n_runs"], found[1]["start"], found[1]["length"], found[1]["period"], found[1]["exponent_milli"]) == (3, 31, 25, 1, 25000)
    assert found[2]["n_runs"] == 0 and found[2]["start"] is None and found[2]["runs_sha256"] == found[2]["collapsed_sha256"]
    assert periodic_runs.run_report(rows.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [0.0, 0.6])
def test_nearest_vectors_against_brute_force(spark, spread):
    """Vectors of equal and of mixed length, with copies and unusable rows; nine of ten neighbours must be found."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 24))
    x[100:140] = x[0]
    x *= np.exp(spread * rng.normal(size=(3000, 1))) / np.linalg.norm(x, axis=1, keepdims=True)
    odd = [(3001, None), (3002, [0.0] * 24), (3020, [float("nan")] * 24), (3040, [1.0, 2.0]), (None, [1.0] * 24), (3, [float(v) for v in x[3]])]
    rows = spark.createDataFrame([(i, [float(v) for v in r]) for i, r in enumerate(x)] + odd, "id long, v array<double>")
    found = vector_search.nearest(rows, "id % 20 = 0", "id", "v", 10).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        own = own.sort_values("rank")
        products = vector_search.exact_products(x, x[query])
        assert list(own["rank"]) == list(range(1, 11)) and query not in set(own["vec_id"])
        assert np.allclose(own["score"], products[own["vec_id"]], rtol=1e-12)
        products[query] = -np.inf
        best = np.lexsort((np.arange(3000), -products))[:10]
        hits += len(set(best) & set(own["vec_id"]))
        if query == 0:
            assert list(own["vec_id"]) == list(best) if spread == 0 else True
    assert found["query_id"].nunique() == 150 and hits >= 0.9 * 1500


def test_ranked_documents_equal_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)] + ["Ñandú", "ABC"]
    texts = [" ".join(rng.choices(vocabulary, weights=range(62, 0, -1), k=int(rng.paretovariate(0.8) * 3))) for _ in range(400)]
    texts[7:12] = [None, "", "... --", texts[6], texts[6]]
    docs = [*enumerate(texts), (6, texts[6]), (None, texts[1])]
    asked = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 12)))) for i in range(30)] + [(3, "w5 w6"), (70, None), (71, "unseen"), (None, "w1")]
    found = lexical_search.ranked_documents(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, terms string"), spark.createDataFrame(asked, "item_id long, text string")
    )
    known = [(i, Counter(w.lower() if w.isascii() else w for w in TERM.findall(t or ""))) for i, t in docs if i is not None]
    known = [(i, c) for i, c in known if c]
    total, df, want = sum(sum(c.values()) for _, c in known), Counter(w for _, c in known for w in c), []
    for item in {i for i, _ in asked if i is not None}:
        terms = {w.lower() if w.isascii() else w for i, t in asked if i == item for w in TERM.findall(t or "")}
        scores = []
        for i, c in known:
            m = 10 + 90 * sum(c.values()) * len(known) // total
            weights = {w: math.floor(1000 * math.log((2 * len(known) + 2) / (2 * df[w] + 1))) for w in terms if c[w]}
            scores.append((-sum(v * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w, v in weights.items()), i))
        want += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(s for s in scores if s[0])[:10], 1)]
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)


def test_search_of_empty_tables(spark):
    docs, items = (spark.createDataFrame([(1, "one two")], f"{c} long, text string") for c in ("doc_id", "item_id"))
    assert lexical_search.ranked_documents(docs.limit(0), items).count() == 0
    assert lexical_search.ranked_documents(docs, items.limit(0)).count() == 0
    vectors = spark.createDataFrame([(1, [1.0])], "id long, v array<double>")
    assert vector_search.nearest(vectors.limit(0), "true", "id", "v", 3).count() == 0
    assert vector_search.nearest(vectors, "true", "id", "v", 3).count() == 0


def test_counts_of_personal_data(spark, tmp_path):
    """The address and the numbers are made up for the test."""
    texts = ["a@b.example 10.0.0.1 10.0.0.2", "+1 555 010 9999 and 4111 1111 1111 1111", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: tuple(r)[1:5] for r in personal_data.personal_data(spark, str(tmp_path)).collect()}
    assert found == {0: (1, 2, 0, 0), 1: (0, 0, 1, 1), 2: (0, 0, 0, 0)}


def test_masking_keeps_other_columns(spark):
    """The address is made up for the test."""
    table = spark.createDataFrame([("k", 1, "mail a@b.example", 5)], "id string, doc_id long, text string, kind int")
    assert personal_data.masked(table).collect() == [("k", 1, "mail <EMAIL>", 5)]


def test_language_models_learn_from_copies_and_know_what_they_never_saw(spark):
    samples = {"xx": "katu milo sera", "yy": "brügge þorn qwex", "zz": "one two three"}
    table = spark.createDataFrame([(t * 3, k) for k, t in samples.items() for _ in range(3000)], "text string, lang string")
    model = language_id.fit(table)
    asked = spark.createDataFrame([(t,) for t in [*samples.values(), "Ελληνικά και άλλα"]], "text string")
    found = [r["p"] for r in asked.select(language_id.predict(F.col("text"), model).alias("p")).collect()]
    assert [p["lang"] for p in found[:3]] == list(samples) and min(p["known"] for p in found[:3]) > 0.9 and found[3]["known"] < 0.1
