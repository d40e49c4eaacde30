"""Very long and badly marked-up texts, made up for the tests."""

from __future__ import annotations

import os
import random
import re
import time

import pytest

from tooltally.llm import lengths
from tooltally.llm.rendering import render, render_pages

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], lengths.VOCABULARY)


def test_gaps_are_counted_as_the_pattern_splits_them():
    encode, rng = lengths.encoding(VOCABULARY).encode_ordinary, random.Random(2)
    gaps = re.compile(f"(?<!{lengths.GAP}){lengths.GAP}{{2,}}")
    for _ in range(3000):
        text = "".join(rng.choice([" ", " ", "\n", "\t", " ", " ", "\x1c", "a", "Word", "7", "?", "é", "'s"]) for _ in range(rng.randint(0, 14)))
        assert lengths.count_tokens(text, VOCABULARY, gaps) == len(encode(text)), repr(text)


def test_a_million_spaces(spark):
    texts = [" " * 1_000_000 + "a", " " * 600_000 + "a", "a" + "\n" * 1_000_000, None]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    ours = [lengths.count_tokens(t or "", VOCABULARY) for t in texts]
    assert ours[1] == len(lengths.encoding(VOCABULARY).encode_ordinary(texts[1]))
    assert sorted(r.length for r in lengths.length_histogram(docs).collect()) == sorted(set(ours))


BROKEN = {
    "open tags": '<a href="x ', "open tags without quotes": "<a ", "stray end tags": "<b>t</i>", "nested lists": "<ul><li>a", "nested quotes": "<blockquote>x",
    "nested tables": "<table><tr><td>a", "rows": "<tr><td>a<td>b", "declarations": "<!", "mixed quotes": "<a '\"<b \"'>", "paragraphs": "<p>x",
}


@pytest.mark.parametrize("name", BROKEN)
def test_time_grows_with_the_length_of_a_page(name):
    def seconds(times: int) -> float:
        page = ("<table>" if name == "rows" else "") + BROKEN[name] * times
        start = time.process_time()
        render(page)
        return time.process_time() - start

    # A tenth of the page takes far more than a hundredth of the time.
    assert seconds(40_000) < 30 * min(seconds(4_000) for _ in range(3)) + 0.2


def test_broken_markup_keeps_its_text():
    assert render('<a href="x <a href="y">link</a> <b') == '<a href="x link <b'
    assert render("<ul>" + "<li>a<ul>" * 40).count("a") == 40
    assert render("<table><li><tr><td>a<td>b").split() == ["-", "a", "|", "b"]
    assert render("<table><tr><td>" + "w" * 500 + "<td>b<tr><td>a<td>b").splitlines()[1] == "a".ljust(200) + " | b"


def test_pages_without_text(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (2, ""), (3, "<p hidden>x")], "page_id long, html string")
    assert sorted((r.page_id, r.text) for r in render_pages(pages).where("page_id > 1").collect()) == [(2, ""), (2, ""), (3, "")]
    assert render_pages(pages).where("page_id = 1").first().text is None
    assert render_pages(pages.limit(0)).count() == 0
