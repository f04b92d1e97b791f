"""Overlap groups, source divergence and fill-in-the-middle texts, each against a plain version of itself.

All texts are made up for these tests.
"""

import hashlib
import random
import re
from itertools import combinations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import divergence, fill_middle, jaccard

DOCS = "doc_id long, text string, lang string, source string, n long, id string, output string"
ODD = [None, "", " ", "\n", "\n\n", "x", "X", "a b", "A  B", "é ß 🎉\nﬁ", "no end\nof line", "<P> marked", "word " * 5000,
       " " * 1_000_000, "a" * 1_000_000, "é\n" * 300_000]


def documents(spark, texts):
    """Rows with columns named like those that the operators add; the last row repeats the first."""
    rows = [(i, t, ("en", "de", None)[i % 3], f"site{i % 4}" if i % 7 else None, 1, "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], DOCS)


def near_copies(rng, bases=8, copies=12, size=120):
    """Texts that differ from their base in up to eight words, some of them shortened."""
    found = []
    for _ in range(bases):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice((5, 12, 40, size)))]
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.randrange(9)):
                words[rng.randrange(len(words))] = f"w{rng.randrange(3000)}"
            found.append(" ".join(words[:len(words) - rng.randrange(3)]))
    return found


def word_sets(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


@pytest.mark.parametrize("percent, block", [(90, 2048), (90, 3), (60, 2048), (100, 2048)])
def test_overlap_groups_equal_all_pairs(spark, monkeypatch, percent, block):
    monkeypatch.setattr(jaccard, "BLOCK", block)
    texts = near_copies(random.Random(percent)) + (ODD if block == 2048 else [])
    sets = [word_sets(t) for t in texts]
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    got = jaccard.overlap_groups(documents(spark, texts), percent=percent).collect()
    assert len(got) == len(texts) + 1
    assert {tuple(r) for r in got} == {(i, len(s), root[i]) for i, s in enumerate(sets)}


def test_linked_sets_share_a_key_and_sketches_never_exceed_their_difference():
    rng = np.random.default_rng(1)
    for percent in (60, 90):
        bands = jaccard.Bands(percent)
        for _ in range(1500):
            one = np.unique(rng.integers(0, 2 ** 63, int(rng.integers(1, 300))).astype(np.uint64))
            drop = int(rng.integers(0, len(one) // 4 + 1))
            other = np.unique(np.concatenate([one[drop:], rng.integers(0, 2 ** 63, int(rng.integers(0, 20))).astype(np.uint64)]))
            shared = len(np.intersect1d(one, other))
            sketches = jaccard._common_width([jaccard.parities(one), jaccard.parities(other)])
            assert np.bitwise_count(sketches[0] ^ sketches[1]).sum() <= len(one) + len(other) - 2 * shared
            if 100 * shared >= percent * (len(one) + len(other) - shared) and not np.array_equal(one, other):
                assert len(np.intersect1d(bands.keys(one), bands.keys(other)))
                differ = len(one) + len(other) - 2 * shared
                assert differ <= bands.most_differing(np.array(len(one)), np.array(len(other)))


def test_divergence_equals_its_sql(spark):
    rng = random.Random(2)
    words = [f"{a}{b}" for a in ("the", "Of", "grün", "é") for b in ("", "x", "yy", "z")]
    texts = [" ".join(rng.choices(words, k=30)) + rng.choice(("", "-rare" + str(i), " 12")) for i in range(150)]
    docs = documents(spark, texts + texts[:40] * 2 + ODD)
    con = duckdb.connect()
    con.register("documents", docs.select("text", "lang", "source").toPandas())
    got = sorted(map(tuple, divergence.source_divergence(docs).collect()))
    assert got == sorted(con.execute(divergence.SOURCE_DIVERGENCE_SQL).fetchall())


def plain_middle(doc, text, unit):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    h = [int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    form = "spm" if h[3] % 100 < 50 else "psm"
    parts = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), parts


@pytest.mark.parametrize("unit", ["line", "character"])
def test_middles_equal_plain_cuts_and_are_restored(spark, unit):
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choices("ab\nß€🎉 <S", k=rng.randrange(60))) for _ in range(200)]
    cut = fill_middle.fill_in_middle(documents(spark, texts), unit=unit)
    rows = cut.withColumn("restored", fill_middle.restored_text(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert tuple(r)[1:6] == plain_middle(r.doc_id, texts[r.doc_id], unit)
        assert r.restored == (texts[r.doc_id] or "")


def test_some_texts_can_be_left_plain(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
    forms = {r.form: r["count"] for r in fill_middle.fill_in_middle(docs, percent=40, spm_percent=0).groupBy("form").count().collect()}
    assert set(forms) == {"plain", "psm"} and 650 < forms["psm"] < 950
    with pytest.raises(ValueError):
        fill_middle.fill_in_middle(docs, unit="word")


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    for result in (jaccard.overlap_groups(none), divergence.source_divergence(none), fill_middle.fill_in_middle(none)):
        assert result.count() == 0
