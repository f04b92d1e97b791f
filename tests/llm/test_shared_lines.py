"""Which lines count as boilerplate, on pages made up for these tests."""

import random

import pytest

from sluice.llm import lines

WORDS = [f"word{i}" for i in range(5000)]


def own_lines(rng, n, size=12):
    return [" ".join(rng.choices(WORDS, k=size)) for _ in range(n)]


def texts_after(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return {r.doc_id: r.text for r in lines.remove_widespread_lines(docs).collect()}


@pytest.mark.parametrize("own", [1, 2, 4, 20])
def test_a_menu_goes_whatever_its_share_of_the_page(spark, own):
    rng = random.Random(own)
    menu = ["Home", "About this site", "Contact and imprint", "Terms of use and privacy notice for all visitors"]
    pages = [own_lines(rng, own) for _ in range(40)]
    kept = texts_after(spark, [(i, "\n".join(menu + p), f"site{i}") for i, p in enumerate(pages)])
    assert kept == {i: "\n".join(p) for i, p in enumerate(pages)}


def test_a_long_notice_goes_from_short_pages(spark):
    rng = random.Random(5)
    notice = " ".join(rng.choices(WORDS, k=60))
    pages = [own_lines(rng, 2, 5) for _ in range(30)]
    kept = texts_after(spark, [(i, "\n".join([*p, notice]), f"site{i}") for i, p in enumerate(pages)])
    assert kept == {i: "\n".join(p) for i, p in enumerate(pages)}


def test_copies_of_a_page_keep_their_text(spark):
    rng = random.Random(6)
    page = own_lines(rng, 12) + [" ".join(rng.choices(WORDS, k=30))]
    near = []
    for i in range(60):
        copy = list(page)
        copy[i % 12] += " changed" + str(i)
        near.append("\n".join(copy))
    rows = [(i, t, f"site{i % 25}") for i, t in enumerate(near + ["\n".join(page)] * 60)]
    assert texts_after(spark, rows) == {i: t for i, t, _ in rows}


def test_lines_are_counted_by_site_and_not_by_page(spark):
    rng = random.Random(7)
    rows = []
    for sites in (9, 10, 11):
        for i in range(60):
            rows.append((len(rows), "\n".join([f"on {sites} sites", *own_lines(rng, 5)]), f"site{i % sites}"))
    kept = texts_after(spark, rows)
    assert {s for s in (9, 10, 11) if any(f"on {s} sites" in t for t in kept.values())} == {9}
