"""Corpus operators on small made-up texts, checked by hand or against brute force."""

import base64
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from callwise.llm import compression_score, decontamination, language_id, mixing
from callwise.llm import near_duplicates, personal_data, repeated_substrings, token_counts, vector_neighbours

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, label string"


def prose(seed: int, n: int) -> str:
    """Random words that stand for ordinary text."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, null and empty texts, a repeated row and columns with clashing names."""
    long = prose(1, 300)
    changed = long.split()
    changed[100], changed[200] = "other", "words"
    passage = prose(2, 80)
    texts = [long, long, " ".join(changed), prose(3, 40) + " " + passage, prose(4, 50) + " " + passage, None, "", "...", "one two", prose(5, 20000)]
    rows = [(i, t, "en", "a" if i % 2 else None, len(t or ""), "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[8]], SCHEMA)


def test_near_duplicates(docs):
    found = {r["id"]: r["class_id"] for r in near_duplicates.duplicate_classes(docs).collect()}
    assert found == {0: 0, 1: 0, 2: 0, **{i: i for i in range(3, 10)}}
    assert near_duplicates.duplicate_classes(docs.limit(0)).count() == 0


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    shared, own = rng.integers(0, 2**63, 600).astype(np.uint64), rng.integers(0, 2**63, 400).astype(np.uint64)
    hashes, owner = np.r_[shared, own[:200], shared, own[200:]], np.repeat([0, 1], 800)
    a, b = near_duplicates.signatures(hashes, owner, np.ones(1600), 2, 2000)
    assert abs((a == b).mean() - 0.6) < 0.05


def test_benchmark_overlap(spark, docs):
    passage = prose(2, 80).split()
    items = spark.createDataFrame([(1, " ".join(passage[10:30])), (1, " ".join(passage[10:30])), (2, "One, TWO"), (3, None), (4, prose(9, 12))], "item_id long, text string")
    found = {r["id"]: (r["n_hit"], r["item_ids"]) for r in decontamination.overlaps(docs, items).collect()}
    assert found == {3: (20, ["1"]), 4: (20, ["1"]), 8: (2, ["2"])}
    assert decontamination.overlaps(docs.limit(0), items).count() == 0


def test_benchmark_overlap_of_texts_that_start_inside_an_item(spark):
    """The item's two rarest words stand in its middle, so windows that start before and inside a text share them."""
    item = prose(6, 24).split()
    common = " ".join([w for i, w in enumerate(item) if i not in (12, 13)][::-1] * 20)
    texts = spark.createDataFrame([(99, common), *((k, " ".join(item[k:])) for k in range(13))], "doc_id long, text string")
    found = decontamination.overlaps(texts, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {r["id"]: r["n_hit"] for r in found.collect()} == {k: 24 - k for k in range(13)}


def test_near_matches_allow_moved_words(spark):
    index = spark.createDataFrame([(1, 5, 10), (1, 7, 11), (1, 8, 12), (2, 1, 10), (2, 9, 11), (2, 10, 12)], "id long, pos int, t long")
    items = spark.createDataFrame([(7, 3, 0, 10), (7, 3, 1, 11), (7, 3, 2, 12)], "item long, n int, at int, t long")
    assert [r["id"] for r in decontamination.near_matches(index, items, slack=1).collect()] == [1]


def test_repeated_substrings_equal_brute_force(spark, docs):
    texts = [(i, r["text"]) for i, r in enumerate(docs.where("doc_id < 9").dropDuplicates(["doc_id"]).orderBy("doc_id").collect())] + [(20, "ab" * 200)]
    seen, want = set(), {}
    for i, text in texts:
        body = (text or "").encode()
        gone = [False] * len(body)
        for s in range(len(body) - 99):
            if body[s : s + 100] in seen:
                gone[s : s + 100] = [True] * 100
            seen.add(body[s : s + 100])
        want[i] = bytes(c for c, g in zip(body, gone) if not g)
    found = repeated_substrings.without_repeats(spark.createDataFrame(texts + texts[:4], "doc_id long, text string")).collect()
    assert len(found) == len(texts) + 4 and {(r["id"], bytes(r["kept"])) for r in found} == set(want.items())


def test_few_places_stand_for_all_repeats():
    """Every 100 bytes hold an anchor, copies have theirs at the same places, and only about one byte in 26 is one."""
    passage = prose(8, 200)
    row, place, part = repeated_substrings.anchors(pa.array([prose(80, 500) + passage, None, "short", passage]))
    assert len(place) < (len(prose(80, 500)) + 2 * len(passage)) / 20
    last = place[row == 3]
    assert np.diff(last).max() <= 51 and last[0] <= 50 and last[-1] >= len(passage) - 100
    assert set(part[row == 3]) <= set(part[row == 0])


def test_repeats_in_other_surroundings(spark):
    """Made-up texts share passages of 99 to 140 bytes, at their edges too, each time with other text around them."""
    passage, texts = prose(9, 60), []
    for i in range(40):
        shared = passage[i : i + 99 + i]
        texts.append(prose(900 + i, i % 3 * 10) + shared + prose(950 + i, i % 2 * 10))
    seen, want = set(), {}
    for i, text in enumerate(texts):
        gone = [False] * len(text)
        for s in range(len(text) - 99):
            if text[s : s + 100] in seen:
                gone[s : s + 100] = [True] * 100
            seen.add(text[s : s + 100])
        want[i] = "".join(c for c, g in zip(text, gone) if not g).encode()
    found = repeated_substrings.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["id"]: bytes(r["kept"]) for r in found} == want


def test_embedding_duplicates(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(150, 16))
    near = base + rng.normal(size=base.shape) * 0.085 * np.linalg.norm(base, axis=1, keepdims=True)
    rows = [(i, [float(v) for v in x], i % 150 % 2) for i, x in enumerate(np.r_[base, near])]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, rows[0][1], None), (904, rows[0][1], 0)]
    found = vector_neighbours.similar_vectors(spark.createDataFrame(rows + odd, "v long, e array<double>, label int"), "v", "e", "label").toPandas().set_index("id")
    x = np.r_[base, near, base[:1]]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows] + [0])
    want = ((x @ x.T >= 0.93) & (label[:, None] == label[None, :])).sum(axis=1) - 1
    got = found.loc[[*range(300), 904], "n_links"].to_numpy()
    assert (got <= want).all() and got.sum() >= 0.9 * want.sum() > 100
    assert found.loc[[900, 901, 902, 903], "n_links"].sum() == 0 and found.loc[904, "component"] == 0


def test_personal_data(spark):
    """The addresses and numbers are made up for the test."""
    lines = [f"hello {prose(i, 5)} phone: +1 (555) 010-{1000 + i} end" for i in range(12)]
    odd = ["phone: 555 010 9999 bye", "mail a_b@x.example.com, 10.1.2.300 10.1.2.30, 4111-1111-1111-1111", None, "", "nothing here 12345"]
    table = spark.createDataFrame(list(enumerate(lines + odd)), "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in personal_data.masked(table).collect()}
    assert clean[12] == "phone: <PHONE> bye"
    assert clean[13] == "mail <EMAIL>, 10.1.2.300 <IP>, <CARD>"
    assert (clean[14], clean[15], clean[16]) == (None, "", odd[4])
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for text in ("a@b@c.d e@f.g.h.", "x.y@z.w_v@u.t", "@a.b c@d", "%@-.-"):
        assert [s[1:] for s in personal_data.strict_spans(text) if s[0] == 0] == [m.span() for m in pattern.finditer(text)]


def test_mixing_stays_within_a_block_of_every_share():
    parts = {"a": 500, "b": 300, "c": 137, "d": 63}
    done = dict.fromkeys(parts, 0)
    for slot, name in enumerate(mixing.period(parts), 1):
        done[name] += 1
        assert all(abs(done[s] - slot * p / 1000) < 1 for s, p in parts.items())
    assert done == parts


def test_mixing_keeps_every_row(docs):
    found = mixing.mix(docs.unionByName(docs), {"a": 3, "": 1}).toPandas()
    assert len(found) == 22 and found["mix_position"].nunique() == 22
    assert mixing.mix(docs.limit(0)).count() == 0


def test_language_identification(spark):
    words = {"xx": "katu milo sera", "yy": "brügge þorn qwex"}
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice(words[k].split()) for _ in range(12)), k) for i in range(60) for k in words]
    table = spark.createDataFrame([*rows, (900, None, "xx"), (901, "123 ...", None), (902, "katu " * 5000, None)], "doc_id long, text string, lang string")
    model = language_id.fit(table.where("doc_id < 40"))
    found = {(r["doc_id"], r["lang"]): r["p"] for r in table.select("doc_id", "lang", language_id.predict(F.col("text"), model).alias("p")).collect()}
    assert all(p["lang"] == lang for (i, lang), p in found.items() if 40 <= i < 900)
    assert found[900, "xx"]["lang"] == found[901, None]["lang"] == "und" and found[902, None]["lang"] == "xx"
    assert language_id.fit(table.limit(0)).languages == []


def test_trie_probabilities_sum_to_one():
    """After any context, the chances of all 256 next bytes add up to one."""
    text = b"abracadabra abracadabra banana"
    padded = bytes(4) + text
    seen = [int.from_bytes(padded[i : i + 5], "big") for i in range(len(text))]
    pairs = np.zeros((256, 256), dtype=np.int64)
    for key in seen:
        pairs[key >> 8 & 255, key & 255] += 1
    for context in (b"abra", b"xbra", b"xxra", b"cabr"):
        same = [k for k in seen if k >> 8 & 0xFFFF == int.from_bytes(context[2:], "big")]
        keys = sorted({int.from_bytes(context + bytes([s]), "big") for s in range(256)} | set(same))
        counts = np.array([same.count(k) for k in keys])
        log = compression_score.escape_chain(np.array(keys, np.uint64), counts, pairs)
        assert math.isclose(sum(10**p for k, p in zip(keys, log) if k >> 8 == int.from_bytes(context, "big")), 1, rel_tol=1e-9)


def test_scores_of_odd_texts(docs):
    found = compression_score.scores(docs, F.col("doc_id") < 5).toPandas().set_index("id")
    assert len(found) == 11 and found.loc[5, "n_tokens"] == 1 and found.loc[5, "score"] == 0
    assert found.loc[0, "score"] > 3 * found.loc[0, "n_tokens"] * -8 and (found["base_score"] < 0).all()


def test_token_ledger(spark, tmp_path):
    ranks = tmp_path / "bytes.ranks"
    ranks.write_bytes(b"\n".join(base64.b64encode(bytes([i])) + b" " + str(i).encode() for i in range(256)))
    ledger = str(tmp_path / "ledger")
    kind = "doc_id long, text string, lang string, source string"
    old = spark.createDataFrame([(1, "abc", "en", "s"), (2, "de", None, "s"), (3, None, "en", None)], kind)
    new = spark.createDataFrame([(1, "abcd", "en", "s"), (3, None, "en", None), (4, "é", "en", "t")], kind)
    before, after = (token_counts.counted(t, str(ranks), "v1") for t in (old, new))
    token_counts.commit(ledger, "one", before.withColumn("sign", F.lit(1)))
    for _ in range(2):
        token_counts.commit(ledger, "two", token_counts.changes(before, after))
    found = {(r["source"], r["lang"]): (r["documents"], r["tokens"]) for r in token_counts.totals(spark, ledger).collect()}
    assert found == {("s", "en"): (1, 4), (None, "en"): (1, 0), ("t", "en"): (1, 2)}
