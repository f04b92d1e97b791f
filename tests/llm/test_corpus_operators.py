"""Corpus operators on small texts made up for these tests, each against a plain version of itself."""

import itertools
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash

from sluice.llm import (
    components, decontaminate, language, licenses, lines, packing, quality_rules, quality_score, sentencepieces,
    simhash, urls)

DOCS = "doc_id long, text string, lang string, source string, fp string, n_words string"
ODD_TEXTS = [None, "", " ", "\n\n", "x", "a\tb\x0bc  d", "é ß ﬁ 🎉", "▁ ▁x ", "###", "12 34", "word " * 5000]


def documents(spark, texts, first=0):
    """Rows with columns that the operators also use inside; the last row repeats the first."""
    rows = [(first + i, t, "en" if i % 2 else None, f"site{i % 3}" if i % 5 else None, "own", None)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], DOCS)


def sentence(rng, words, size):
    return " ".join(rng.choice(words) for _ in range(size))


ENGLISH = "the of and that with this from river house green stone water bright".split()
GERMAN = "der die und nicht mit auf für straße grün wasser hell stein über".split()


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(1)
    rows = [(sentence(rng, w, 30), k) for _ in range(150) for k, w in (("en", ENGLISH), ("de", GERMAN))]
    return language.train_language_model(spark.createDataFrame(rows, "text string, lang string"))


def test_language_of_unseen_and_odd_texts(spark, language_model):
    rng = random.Random(2)
    texts = [sentence(rng, w, 40) for w in (ENGLISH, GERMAN) * 20] + ODD_TEXTS
    docs = documents(spark, texts)
    found = docs.select("doc_id", language.language_of(language_model)(docs.text).alias("f")).distinct().collect()
    by_id = {r.doc_id: r.f for r in found}
    right = [by_id[i].lang == ("de" if i % 2 else "en") for i in range(40)]
    assert sum(right) >= 39
    assert [by_id[40 + i].lang == "und" for i in range(len(ODD_TEXTS))] == [
        not re.search(r"[^\W\d_]", t or "") for t in ODD_TEXTS]
    assert all(0 <= f.score <= 1 for f in by_id.values())
    kept = language.keep_identified(docs, language_model)
    assert kept.columns == docs.columns and kept.filter("doc_id = 0").count() == 2


def test_language_model_without_labels_names_none(spark):
    model = language.train_language_model(spark.createDataFrame([], "text string, lang string"))
    assert language.classify(model, ["some text"]).lang.tolist() == ["und"]
    docs = spark.createDataFrame([(1, "some text"), (2, "12 34"), (3, None)], "doc_id long, text string")
    assert [r.doc_id for r in language.keep_identified(docs, model).collect()] == [1]


def test_masks_hide_the_bits_of_any_pair_within_the_radius():
    masks = simhash.covering_masks(3)
    assert len(masks) == 15
    for bits in itertools.combinations(range(64), 3):
        differing = sum(1 << b for b in bits)
        assert any(not m & differing for m in masks)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), seed=42)
              for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, radius):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in itertools.combinations(values, 2):
        if (a ^ b).bit_count() <= radius:
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {v: find(v) for v in values}


def test_near_duplicate_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    base = [[rng.choice(ENGLISH + GERMAN) + str(rng.randrange(40)) for _ in range(300)] for _ in range(12)]
    texts = []
    for words in base:
        for _ in range(6):
            copy = list(words)
            copy[rng.randrange(300)] = "changed"
            texts.append(" ".join(copy))
    docs = documents(spark, texts + ODD_TEXTS, first=5)
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    groups = plain_groups(sorted(set(prints.values())), 4)
    smallest = {g: min(d for d, p in prints.items() if groups[p] == g) for g in set(groups.values())}
    assert len(smallest) < len(texts)
    for doc, value in prints.items():
        assert got[doc].fp == simhash.signed(value)
        assert got[doc].component_id == smallest[groups[value]]
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(smallest.values())


def test_bucket_keys_are_never_broadcast(spark):
    prints = spark.createDataFrame([(i,) for i in range(50)], "fp long")
    met = simhash.shared_buckets(prints, 4)
    assert met.count() == len(met.collect()) > 50
    assert "Broadcast" not in met._jdf.queryExecution().executedPlan().toString()


def test_near_duplicate_groups_are_put_together_without_broadcasts(spark):
    docs = documents(spark, ["one text", "one text", "another text"])
    links = spark.createDataFrame([(2, 1), (3, 2)], "a long, b long")
    for table in (simhash.near_duplicate_groups(docs), components._to_smallest(links)):
        assert table.collect()
        assert "Broadcast" not in table._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("radius, bucket_limit", [(4, 2048), (4, 8), (3, 8)])
def test_links_join_the_same_groups_as_all_pairs(spark, radius, bucket_limit):
    rng = random.Random(4)
    values = set()
    for _ in range(4):
        center = rng.getrandbits(64)
        for _ in range(25):
            values.add(center ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))))
    rows = spark.createDataFrame([(simhash.signed(v),) for v in values], "fp long")
    links = simhash.fingerprint_links(rows, radius, bucket_limit).collect()
    wanted = plain_groups(sorted(values), radius)
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in ((x.a % (1 << 64), x.b % (1 << 64)) for x in links):
        assert (a ^ b).bit_count() <= radius or wanted[a] == wanted[b]
        x, y = sorted((find(a), find(b)))
        root[y] = x
    assert {v: find(v) for v in values} == wanted


def test_widespread_lines_go_and_copied_pages_stay(spark):
    rows = [(i, f"Menu\n{i} own text that only this page has\n\n Menu ", None, f"s{i % 12}") for i in range(24)]
    rows += [(100 + i, "A page\nthat was copied\nwhole", None, f"s{i}") for i in range(12)]
    rows += [(200 + i, f"Rare\nmore text on page {i} of this site", None, f"s{i}") for i in range(9)]
    rows += [(300, None, None, "s1"), (301, "", None, None), (302, "Menu", None, None), (None, "Menu\nand some other text", None, "s0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hits string, source string")
    cleaned = lines.remove_widespread_lines(docs, min_sites=10)
    assert cleaned.columns == docs.columns and cleaned.count() == docs.count()
    by_id = {r.doc_id: r.text for r in cleaned.collect()}
    assert all(by_id[i] == f"{i} own text that only this page has\n" for i in range(24))
    assert all(by_id[i] == t for i, t, *_ in rows[24:-2])
    assert by_id[302] == ""
    assert by_id[None] == "and some other text"


def test_shared_lines_go_from_short_pages_and_near_copies_keep_their_text(spark):
    rng = random.Random(14)
    rows = [(i, f"Home and contact\n{sentence(rng, ENGLISH, 40)} {i}", f"s{i % 12}") for i in range(24)]
    rows += [(100, "Home and contact\nbrief", "s1")]
    page = [sentence(rng, GERMAN, 12) for _ in range(9)]
    for i in range(36):  # each with one line changed
        rows.append((200 + i, "\n".join(x + f" {i}" * (k == i % 9) for k, x in enumerate(page)), f"s{i % 12}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    by_id = {r.doc_id: r.text for r in lines.remove_widespread_lines(docs, min_sites=10).collect()}
    assert by_id[100] == "brief"
    assert all("Home" not in by_id[i] for i in range(24))
    assert all(by_id[i] == t for i, t, _ in rows[25:])


def test_benchmark_passages_are_found_with_edits_and_clean_texts_are_not(spark):
    rng = random.Random(5)
    items = [" ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(25)) for _ in range(8)]
    clean = [" ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(200)) for _ in range(6)]
    edited = list(items[2])
    for at in (20, 60, 110):
        edited[at] = "z"
    texts = clean + [f"{clean[0]}\n{items[1].upper()}", f"{clean[1]} {''.join(edited)} {clean[2]}",
                     items[3].replace(" ", "-\n")] + ODD_TEXTS
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (92, "short"), (None, items[7])],
                                      "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontaminate.benchmark_leaks(docs, benchmark).collect()}
    assert set(found) == {(6, 1), (7, 2), (8, 3)}
    assert found[6, 1].edits == 0
    around = texts[6][found[6, 1].first_char:found[6, 1].last_char + 1]
    assert items[1].upper() in around and len(around) < len(items[1]) + 20
    left = decontaminate.drop_leaking(docs, benchmark)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == set(range(len(texts))) - {6, 7, 8}
    assert decontaminate.drop_leaking(docs, benchmark.limit(0)).count() == docs.count()


def test_benchmark_excerpts_changed_words_short_and_shared_items_are_found(spark):
    rng = random.Random(15)

    def made(n):
        return "".join(rng.choices("abcdefghijklmnop", k=n))

    long, brief, short, shared = made(300), made(90), made(20), made(100)
    texts = [made(500) + part + made(500) for part in (
        long[8:88], brief[:42] + "zzzzzz" + brief[48:], short, shared, short[:9] + "z" + short[10:])]
    benchmark = spark.createDataFrame(
        [(1, long), (2, brief), (3, short), (4, shared + made(80)), (5, shared + made(80)), (6, brief)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_leaks(documents(spark, texts), benchmark).collect()}
    assert found == {(0, 1), (1, 2), (1, 6), (2, 3), (3, 4), (3, 5)}


def fewest_edits(passage, text):
    above = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        row = [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
        above = row
    return min(above)


def test_search_finds_exactly_the_passages_within_the_edit_budget():
    rng = random.Random(6)
    passage = np.array(rng.choices(range(97, 117), k=decontaminate.PASSAGE), np.uint32)
    block = decontaminate.Block.of([1], [passage])
    for _ in range(60):
        text = passage.tolist()
        for _ in range(rng.randrange(6)):
            at = rng.randrange(len(text))
            text[at:at + rng.randrange(2)] = [98] * rng.randrange(2)
        text = rng.choices(range(97, 117), k=40) + text + rng.choices(range(97, 117), k=40)
        owners, _, edits = decontaminate.search(block, np.array(text, np.uint32))
        wanted = fewest_edits(passage.tolist(), text)
        assert (len(owners) > 0) == (wanted <= block.budgets[0])
        assert not len(owners) or edits.min() == wanted


def one_changed_stretch(item, text):
    """Letters of the smallest stretch whose exchange turns the item into a part of the text."""
    return min(max(b - a, e - s - a - len(item) + b)
               for s in range(len(text)) for a in range(len(item) + 1) if text[s:s + a] == item[:a]
               for b in range(a, len(item) + 1) for e in range(s + a + len(item) - b, len(text) + 1)
               if text[e - len(item) + b:e] == item[b:])


def test_whole_items_may_differ_by_one_stretch_of_letters():
    rng = random.Random(16)
    item = rng.choices(range(97, 101), k=34)
    block = decontaminate.Block.of([1], [np.array(item, np.uint32)], whole=True)
    seen = set()
    for _ in range(24):
        text = list(item)
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(text))
            text[at:at + rng.randrange(4)] = rng.choices(range(97, 101), k=rng.randrange(4))
        text = [120] * 3 + text + [121] * 3
        owners, _, edits = decontaminate.search(block, np.array(text, np.uint32))
        wanted = one_changed_stretch(item, text)
        assert (len(owners) > 0) == (wanted <= block.budgets[0])
        assert not len(owners) or edits.min() == wanted
        seen.add(len(owners) > 0)
    assert seen == {True, False}


def test_other_questions_are_no_leaks_and_very_short_items_match_as_words(spark):
    planet = "Which planet is the largest in the solar system?"
    texts = [planet.replace("largest", "smallest"), f"Quiz: {planet}", "Is it Oslo?", "Oslos", "os lo", None, ""]
    benchmark = spark.createDataFrame([(1, planet), (2, "oslo!"), (3, "?")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_leaks(documents(spark, texts), benchmark).collect()}
    assert found == {(1, 1), (2, 2), (4, 2)}


@pytest.mark.parametrize("text", ["0" * 1_000_000, "01" * 500_000])
def test_repetitive_texts_are_searched_in_bounded_memory(text):
    item = decontaminate.letters(text[:120])[0]
    tracemalloc.start()
    for whole, parts in ((False, decontaminate.item_passages(item)), (True, decontaminate.whole_item(item))):
        parts = list({p.tobytes(): p for p in parts}.values())
        block = decontaminate.Block.of([5] * len(parts), parts, whole=whole)
        [(number, found, passages, edits, first, last)] = decontaminate.leaks_in(block, [text])
        assert (number, found, passages, edits, first, last) == (0, 5, len(parts), 0, 0, len(text) - 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 500_000_000


@pytest.fixture(scope="module")
def tokenizers():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")


def test_sentencepiece_ids_equal_the_library_and_spans_cover_the_text(spark, tokenizers):
    rng = random.Random(7)
    texts = ODD_TEXTS + [sentence(rng, ENGLISH + GERMAN, 50), "  two  spaces ", "<s> <0x41> \u0000 \r\n"]
    docs = documents(spark, texts)
    model = sentencepieces.default_model()
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = sentencepieces.encode_documents(docs, model).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert r.ids == library.encode(data.decode())
        assert b"".join(data[a:b] for a, b in zip(r.starts, r.ends)) == data
    assert sentencepieces.round_trip_digests(docs, model).filter("NOT spans_cover").count() == 0


def test_new_words_of_many_texts_are_encoded_in_one_call(tokenizers, monkeypatch):
    codec = sentencepieces.Codec(sentencepieces._read(sentencepieces.default_model()))
    library, asked = codec.pieces, []

    class Counted:
        def encode(self, words, **options):
            asked.append(words)
            return library.encode(words, **options)

    monkeypatch.setattr(codec, "pieces", Counted())
    monkeypatch.setattr(sentencepieces, "REMEMBERED_WORDS", 3)
    texts = ["one two  three", "two one", None, " two ", "three\none ▁ two"]
    for _ in range(3):
        assert [ids.tolist() for ids, *_ in codec.encode(texts)] == [codec.library.encode(t or "") for t in texts]
    assert len(asked) == 1 and len(set(asked[0])) == len(asked[0])


def test_encoding_a_large_batch_holds_only_a_part_of_it_as_strings(tokenizers):
    codec = sentencepieces.Codec(sentencepieces._read(sentencepieces.default_model()))
    texts = ["some plain words " * 600] * 800
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], names=["doc_id", "text"])
    seen = []
    tracemalloc.start()
    try:
        for ids, part in sentencepieces._runs(iter([batch])):
            assert sum(1 for _ in codec.encode(part)) == len(ids)
            seen += ids.to_pylist()
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert seen == list(range(len(texts)))
    assert peak < 20e6


@pytest.mark.parametrize("rules", ["identity", "nmt_nfkc"])
def test_normalisation_equals_the_library_and_keeps_the_alignment(rules):
    library = sentencepiece.SentencePieceNormalizer(rule_name=rules)
    own = sentencepieces.Normalizer(library.serialized_normalizer_spec())
    for text in ["", "plain", " ａ  ﬁ ① x ", "ｶﾞｷﾞ ﷺ", "e\u0301\t\u00ad z", *filter(None, ODD_TEXTS[:10])]:
        normalized, starts, stops = own(text)
        assert normalized == library.normalize(text)
        assert len(starts) == len(stops) == len(normalized)
        assert (np.diff(starts) >= 0).all() and (starts <= stops).all()
        for char, a, b in zip(normalized, starts, stops):
            assert char == sentencepieces.SPACE or char in text[a:b] or library.normalize(text[a:b]).find(char) >= 0


def test_license_phrases_and_templates():
    assert licenses.scan(None) == licenses.scan("...") == (0, 0, None, None, "", "", 0.0)
    n, places, first, last, base, labels, score = licenses.scan("Mine. All RIGHTS reserved, cc-by! all rights reserved")
    assert (n, places, first, last, base) == (9, 3, 1, 6, "cc-by,reserved")
    automaton = licenses.Automaton.compile("x", "copy of <<var;max=2>> is <<beginOptional>>not<<endOptional>> allowed here")
    for text, good in {"copy of is allowed here": True, "copy of a b is not allowed here": True,
                       "copy of a b c is allowed here": False, "copy of a is never allowed here": False,
                       "copy of a is allowed": False}.items():
        assert automaton.accepts(licenses.words_of(text), 0) == good
    mit = licenses.TEMPLATES["mit"][2].replace("<<var;max=6>>", "this software").replace(
        "<<beginOptional>>(including the next paragraph)<<endOptional>>", "")
    assert licenses.scan(f"Text. {mit} More.")[5] == "mit"
    assert licenses.scan(mit.replace("without restriction", "with restriction"))[5] == ""


@pytest.mark.parametrize("label, last_sentence", [("mit", "The Software is provided"), ("isc", "The software is provided"),
                                                  ("bsd", "This software is provided")])
def test_whole_licenses_need_their_disclaimer(label, last_sentence):
    text = re.sub("<<(begin|end)Optional>>", "", licenses.TEMPLATES[label][-1])
    text = re.sub("<<var;max=[0-9]+>>", "Some People", text)
    assert licenses.scan(text)[5] == label
    assert licenses.scan(text[:text.index(last_sentence)])[5] == ""
    assert licenses.scan(text.replace("3. Neither", "3. Either"))[5] == ("" if label == "bsd" else label)


def test_notices_of_file_headers_and_waivers():
    for label, text in {
        "mpl-2.0": "under the terms of the Mozilla Public License, v. 2.0",
        "cc0-1.0": "To the extent possible under law, Some Person has waived all copyright and related or neighboring rights to it.",
        "unlicense": licenses.TEMPLATES["unlicense"][0],
    }.items():
        assert licenses.scan(f"Some text. {text}")[5] == label


def test_license_scan_of_no_documents(spark):
    none = spark.createDataFrame([], "text string")
    assert none.select(licenses.license_notices(none.text).alias("found")).collect() == []


def test_quality_counts_equal_a_plain_count(spark):
    rng = random.Random(8)
    texts = ODD_TEXTS + ["\n".join(sentence(rng, ENGLISH[:4], rng.randrange(6)) for _ in range(12)) + " #$ <b>" for _ in range(40)]
    docs = documents(spark, texts)
    rows = quality_rules.adaptive_quality(docs).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        own = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(own) - len(set(own)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_quality_thresholds_follow_the_source(spark):
    rng = random.Random(9)

    def text(symbol_share):
        return " ".join(str(rng.getrandbits(40)) + "#" * (rng.random() < symbol_share) * 5 for _ in range(80))

    rows = [(i, text(0.0), "en", "prose") for i in range(300)] + [(1000 + i, text(0.5), "en", "code") for i in range(300)]
    rows += [(5000, text(0.5), "en", "prose")]
    kept = {r.doc_id for r in quality_rules.adaptive_quality(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).filter("kept").collect()}
    assert 5000 not in kept and len(kept) >= 595


def test_quality_limits_come_from_the_tail_of_the_group(spark):
    def text(i, symbols):
        return " ".join(f"{i}x{k}" for k in range(100, 180)) + " #" * symbols

    # One source never has symbols, in the other every text has up to twenty.
    rows = [(i, text(i, 0), "en", "plain") for i in range(100, 400)] + [(i, text(i, i % 21), "en", "marked") for i in range(500, 800)]
    rows += [(900, text(900, 15), "en", "plain"), (901, text(901, 25), "en", "marked")]
    kept = {r.doc_id for r in quality_rules.adaptive_quality(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).filter("kept").collect()}
    assert kept == {r[0] for r in rows} - {900}


def test_quality_limits_are_exact_quantiles_within_a_bucket_and_repeatable(spark):
    rng = random.Random(12)
    rows = [(rng.choice("ab"), *(abs(rng.gauss(0.1, 0.2)) * (rng.random() < 0.8) for _ in quality_rules.TAILS)) for _ in range(3000)]
    df = spark.createDataFrame(rows, ["lang", *quality_rules.TAILS])
    once, again = ({(r.lang, r.measure): r.limit for r in quality_rules.tail_limits(
        quality_rules.sketches_of(df.repartition(n), ["lang"], list(quality_rules.TAILS)), ["lang"]).collect()} for n in (2, 9))
    assert once == again and len(once) == 8
    for (lang, measure), limit in once.items():
        at = 1 + list(quality_rules.TAILS).index(measure)
        own = sorted(r[at] for r in rows if r[0] == lang)
        middle, high = (own[int(np.ceil(q * len(own))) - 1] for q in (0.5, quality_rules.TAILS[measure]))
        assert abs(limit - (2 * high - middle + quality_rules.GUARD)) <= 0.02 * (2 * high + middle)


def test_long_white_space_is_packed_as_the_library_encodes_it():
    encoding = packing.encoding_of(open(packing.default_ranks(), "rb").read())
    for text in ("a" + " " * 200_000 + "b", "\n" * 150_000, " " * 120_000 + "\n" * 3 + " x" + "\u3000" * 130_000 + "?"):
        assert packing.token_ids(encoding, text).tolist() == encoding.encode_ordinary(text)
    for text in (" " * 1_500_000, "x" + "\n " * 600_000 + "y"):
        assert encoding.decode(packing.token_ids(encoding, text).tolist()) == text


def test_copies_of_one_text_do_not_crowd_the_language_sample(spark):
    rows = [("the same text again and again", "en")] * 3000 + [(sentence(random.Random(i), GERMAN, 9), "de") for i in range(200)] + [
        (sentence(random.Random(i), ENGLISH, 9), "en") for i in range(200)]
    model = language.train_language_model(spark.createDataFrame(rows, "text string, lang string"), rows_per_language=150)
    assert language.classify(model, [" ".join(ENGLISH), " ".join(GERMAN)]).lang.tolist() == ["en", "de"]


def test_quality_verdicts_do_not_turn_when_a_source_grows_by_one_text(spark):
    def text(i, symbols):
        return " ".join(f"{i}x{k}" for k in range(100, 180)) + " #" * symbols

    marked = [(i, text(i, 20 + i % 3), "en", "marked") for i in range(1000, 1200)]
    plain = [(i, text(i, 0), "en", "plain") for i in range(2000, 5000)]
    kept = [quality_rules.adaptive_quality(spark.createDataFrame(
        marked[:n] + plain, "doc_id long, text string, lang string, source string")).filter(
        "kept AND doc_id < 1199").count() for n in (199, 200)]
    assert kept[0] == kept[1]


def test_quality_score_on_held_out_texts(spark):
    rng = random.Random(10)
    rows = [(i, sentence(rng, ENGLISH, 60) if i % 2 else "$$$ ".join(rng.choices("win cash now free click".split(), k=60)))
            for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = quality_score.train_quality_model(docs, labels)
    odd = documents(spark, ODD_TEXTS, first=1000).select("doc_id", "text")
    scores = {r.doc_id: r.s for r in docs.union(odd).select(
        "doc_id", quality_score.quality_of(model, docs.text).alias("s")).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == (i % 2 == 1) for i in range(400, 600)) >= 195
    assert quality_score.train_quality_model(docs, labels.limit(0)).probability(np.array([0.0])) == [0.5]


def test_every_token_is_packed_once(spark, tokenizers):
    rng = random.Random(11)
    texts = ODD_TEXTS + [sentence(rng, ENGLISH, rng.randrange(1, 400)) for _ in range(60)]
    rows = packing.pack_documents(documents(spark, texts), packing.default_ranks(), length=128).collect()
    encoding = packing.encoding_of(open(packing.default_ranks(), "rb").read())
    found = {}
    for r in rows:
        ids, positions = packing.matrices(r)
        start = 0
        for end, doc, offset in zip(r.segment_ends, r.doc_ids, r.doc_offsets):
            assert start // 128 == (end - 1) // 128  # within one sequence
            assert positions.ravel()[start:end].tolist() == list(range(end - start))
            if doc is not None:
                found.setdefault((doc, offset), []).append(ids.ravel()[start:end].tolist())
            start = end
        assert start == ids.size
    for i, text in enumerate(texts):
        parts = sorted((offset, own) for (doc, offset), own in found.items() if doc == i)
        assert all(len(own) == (2 if i == 0 else 1) for _, own in parts)  # the first row is there twice
        assert sum((own[0] for _, own in parts), []) == [*encoding.encode_ordinary(text or ""), encoding.n_vocab]


def test_packed_rows_stay_small(spark, tokenizers):
    rng = random.Random(14)
    texts = [sentence(rng, ENGLISH, 3000) for _ in range(60)]
    rows = packing.pack_documents(documents(spark, texts).coalesce(1), packing.default_ranks()).collect()
    assert sum(len(r.ids) for r in rows) > 600_000 and max(len(r.ids) + len(r.positions) for r in rows) <= 1 << 19


def test_packing_takes_the_best_fitting_sequence():
    rng = random.Random(12)
    sizes = [rng.randrange(1, 101) for _ in range(500)]
    free = []  # a plain search for the fullest sequence that still has room
    for size in sorted(sizes, reverse=True):
        fitting = [f for f in free if f >= size]
        free.append(100 if not fitting else free.pop(free.index(min(fitting))))
        free[-1] -= size
    packed = packing.pack(sizes, 100)
    assert sorted(100 - sum(sizes[i] for i in s) for s in packed) == sorted(free)
    assert sorted(i for s in packed for i in s) == list(range(500))


def test_url_rules_and_verdicts(spark):
    addresses = [
        ("https://Shop.Example.org/es/a?x=1", "shop.example.org", "/es/a", "example.org/es/", "block"),
        ("http://example.org/en/12#top", "example.org", "/en/12", "example.org/en/1", "block"),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://example.org", "example.org", "", None, None),
        ("http://badexample.org/es/1", "badexample.org", "/es/1", "org/", "allow"),
        ("http://a.com?u=http://b.org/", "a.com", "", None, None),
        ("no scheme.org/x", "", "", None, None), (None, "", "", None, None), ("", "", "", None, None),
        ("x\n://a.net/\ny", "a.net", "/\ny", None, None),
    ]
    rules = [urls.Rule("org/", "allow"), urls.Rule("example.org/es/", "block"), urls.Rule("example.org/en/1", "block")]
    pages = spark.createDataFrame([(i, a[0], "own") for i, a in enumerate(addresses)], "page_id long, url string, host string")
    found = {r.page_id: r for r in urls.judge_urls(pages, rules).collect()}
    for i, (_, host, path, rule, verdict) in enumerate(addresses):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == verdict or verdict is None and found[i].verdict in ("allow", "block")
    assert urls.judge_urls(pages.limit(0), rules).count() == 0


def test_url_trees_learn_the_labelled_kind(spark):
    rng = random.Random(13)
    good = [f"http://site{i}.net/news/{rng.choice(ENGLISH)}" for i in range(200)]
    bad = [f"http://x{rng.getrandbits(60)}-{rng.getrandbits(60)}.net/?a={rng.getrandbits(90)}&b=1" for _ in range(200)]
    model = urls.train_url_model(spark.createDataFrame(
        [(u, "allow") for u in good[:150]] + [(u, "block") for u in bad[:150]], "url string, verdict string"))
    rows = spark.createDataFrame([(u,) for u in good[150:] + bad[150:]], "url string")
    judged = {r.url: r.prediction for r in model.trees.transform(urls._assembled(rows, model.blocked, model.seen)).collect()}
    assert sum(judged[u] == 0 for u in good[150:]) + sum(judged[u] == 1 for u in bad[150:]) >= 98


def test_operators_take_empty_tables(spark, language_model, tokenizers):
    docs = documents(spark, ["x"]).limit(0)
    items = spark.createDataFrame([(1, "long enough to be searched for in any text at all")], "item_id long, text string")
    for result in (language.keep_identified(docs, language_model), lines.remove_widespread_lines(docs),
                   simhash.near_duplicate_groups(docs), simhash.keep_one_of_each_group(docs),
                   decontaminate.benchmark_leaks(docs, items), quality_rules.adaptive_quality(docs),
                   sentencepieces.encode_documents(docs, sentencepieces.default_model()),
                   packing.pack_documents(docs, packing.default_ranks())):
        assert result.count() == 0
