"""Corpus operators against plain Python versions, on small rows made up for the tests.

The rows hold nulls, empty texts, one long text, ties, repeated rows, and columns
named like those that the operators add.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from tooltally.llm import archive, chat, jobs, leaks, lengths, neardup, packing, quality, repeats, sharding
from tooltally.llm.rendering import render, render_pages
from tooltally.llm.runindex import RunIndex

SCHEMA = "doc_id long, text string, source string, shard string, kept string, items string, length string"


def _sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["Red", "green", "blue-ish", "élan", "été", "seven", "7", "a", "of", "the", "door", "Runs"]) + str(rng.randrange(30)) for _ in range(n))


def _rows() -> list[tuple]:
    rng = random.Random(5)
    base, passage = _sentence(rng, 80), _sentence(rng, 60)
    texts = [base, base, base.replace("door", "gate", 2), base.upper(), None, "", " \t\n ", "one two three", "One two three", "x" * 9000,
             _sentence(rng, 40) + "\n" + passage, passage + " " + _sentence(rng, 40), "ab" * 300, "line\nline\nline\n" * 9, _sentence(rng, 6000)]
    texts += [_sentence(rng, 50) for _ in range(10)]
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "x", "y", "z", "w") for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[0], (None, "null id", "s1", None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _by_row(result, *columns: str) -> Counter:
    return Counter(tuple(str(r[c]) for c in ("doc_id", *columns)) for r in result.collect())


def test_shards_are_exact_and_whole(docs, rows, nothing):
    placed = sharding.shuffle_into_shards(docs, 4, range_rows=3).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == sorted(len(rows) // 4 + (i < len(rows) % 4) for i in range(4))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter((r.doc_id, r.text) for r in placed) == Counter(r[:2] for r in rows)
    assert sharding.shuffle_into_shards(nothing, 4).count() == 0


def test_drawn_counts_follow_the_hypergeometric_law():
    matrix = sharding.communication_matrix([7, 0, 13, 5], [9, 8, 8], seed=1)
    assert [sum(x) for x in matrix] == [7, 0, 13, 5] and [sum(x) for x in zip(*matrix)] == [9, 8, 8]
    import numpy as np

    rng = np.random.default_rng(2)
    drawn = Counter(sharding.hypergeometric(rng, 4, 6, 5) for _ in range(20_000))
    for k, ways in enumerate([6, 60, 120, 60, 6]):
        assert abs(drawn[k] / 20_000 - ways / 252) < 0.015


def test_leaks_equal_a_plain_search(spark, docs, rows, nothing):
    item = " ".join(rows[10][1].split("\n")[1].split()[5:30])
    items = [(1, item), (2, "ONE, two"), (3, ""), (4, None), (5, item), (None, rows[0][1])]
    found = leaks.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(t))
    windows = defaultdict(set)
    for number, text in items:
        own = words(text)
        for i in range(len(own) - min(10, len(own)) + 1 if own else 0):
            windows[tuple(own[i:i + 10])].add(number)
    want = Counter()
    for r in rows:
        own, hit, ids = words(r[1]), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    ids |= windows[tuple(own[i:i + size])] - {None}
        want[str(r[0]), str(len(own)), str(len(hit)), str(sorted(map(str, ids)))] += 1
    assert _by_row(found, "n_words", "n_hit", "items") == want
    table = spark.createDataFrame(items, "item_id long, text string")
    clean = sum(n for key, n in want.items() if key[2] == "0")
    assert leaks.remove_leaking(docs, table).count() == clean
    cut = leaks.cut_leaks(docs, table)
    assert cut.count() == len(rows) and leaks.find_leaks(cut, table.where("item_id = 2")).where("n_hit > 0").count() == 0
    assert leaks.find_leaks(nothing, table).count() == 0
    assert leaks.find_leaks(docs, table.limit(0)).where("n_hit > 0").count() == 0


def test_length_totals_equal_a_plain_count(docs, rows, nothing):
    import os

    encode = lengths.encoding(os.path.join(os.environ["TOKENIZER_DIR"], lengths.VOCABULARY)).encode_ordinary
    sizes = [len(encode(r[1] or "")) for r in rows]
    for r in lengths.length_histogram(docs).collect():
        assert (r.documents, r.longer) == (sizes.count(r.length), sum(s > r.length for s in sizes))
        assert r.kept_tokens == sum(min(s, r.length) for s in sizes)
        assert r.fitting_tokens == sum(s for s in sizes if s <= r.length)
    kept = lengths.tokens_kept(lengths.length_histogram(docs), [10, 77]).collect()
    assert [r.kept_tokens for r in kept] == [sum(min(s, n) for s in sizes) for n in (10, 77)]
    assert lengths.length_histogram(nothing).count() == 0


def test_quality_measures_equal_plain_rules(docs, rows, nothing):
    want = Counter()
    for r in rows:
        words, windows = _words(r[1]), defaultdict(list)
        for i in range(len(words) - 7):
            windows[tuple(words[i:i + 8])].append(i)
        again = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        lines = [x for x in (r[1] or "").split("\n") if _words(x)]
        want[tuple(map(str, (r[0], len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))))] += 1
    judged = quality.judge(docs)
    assert _by_row(judged, "n_words", "word_chars", "n_dup_lines", "n_repeat_words") == want
    assert judged.where("base_failed and kept").count() == 0
    assert quality.judge(nothing).count() == 0


def test_poor_hosts_face_stricter_rules(spark):
    sound = " ".join(f"word{i}" for i in range(60))
    middling = sound + " " + "#" * 30
    rows = [(i, "short", "poor") for i in range(200)] + [(1000 + i, sound, "good") for i in range(200)]
    rows += [(1, sound, "poor"), (2, middling, "poor"), (3, middling, "good")]
    kept = {r.doc_id for r in quality.judge(spark.createDataFrame(rows[400:] + rows[:400], "doc_id long, text string, source string")).where("kept").collect()}
    assert kept & {1, 2, 3} == {1, 3} and len(kept) == 202


def test_ordinary_hosts_pass_no_menus_and_poor_hosts_stand_out(spark):
    sound = " ".join(f"word{i}" for i in range(60))
    menu = " | ".join(f"entry{i}" for i in range(40))
    repeating = "\n".join([sound, "again", "again", "again"])
    rows = [(i, "short" if i % 100 < (40 if i // 100 == 9 else 10) else sound, f"host{i // 100}") for i in range(1000)]
    rows += [(2000 + i, text, f"host{host}") for i, (text, host) in enumerate([(menu, 0), (menu, 9), (repeating, 0), (repeating, 9)])]
    judged = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert [r.doc_id for r in judged.where("kept and doc_id >= 2000").collect()] == [2002]
    assert judged.where("kept and doc_id < 2000").count() == 9 * 90 + 60


@pytest.mark.parametrize("tile", [neardup.TILE_SHINGLES, 150])
def test_near_copies_equal_all_pairs(docs, rows, nothing, monkeypatch, tile):
    monkeypatch.setattr(neardup, "TILE_SHINGLES", tile)
    sets = []
    for r in rows:
        words = _words(_lower(r[1]))
        sets.append({tuple(words[i:i + 4]) for i in range(max(len(words) - 3, 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    lowest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = Counter((str(r[0]), str(len(s)), str(lowest[g]), str(lowest[g] == r[0])) for r, s, g in zip(rows, sets, group))
    assert _by_row(neardup.near_copies(docs, 4), "n_shingles", "component_id", "kept") == want
    left = neardup.without_near_copies(docs, 4)
    wordless = sum(not s for s in sets)
    assert left.count() == len({g for g, s in zip(group, sets) if s}) + wordless and left.columns == docs.columns
    assert neardup.near_copies(nothing).count() == 0


def test_archive_gives_every_record_back(spark, tmp_path):
    page = "<p>" + "é" * 80 + "</p>\r\n\r\nWARC/1.1"
    rows = [(3, "http://a/", page), (1, None, page), (2, "http://b/\r\nX: y", page), (4, "u", "tiny"), (5, "u", "tiny"), (6, "u", None), (6, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archive.write_archive(pages, f"{tmp_path}/a")
    found = archive.read_records(spark, f"{tmp_path}/a").collect()
    assert Counter((r.page_id, bytes(r.payload)) for r in found) == Counter((r[0], (r[2] or "").encode()) for r in rows)
    assert {r.page_id: r.refers_to_id for r in found if r.record_type == "revisit"} == {2: "<urn:page:1>", 3: "<urn:page:1>"}
    for r in found:
        head, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        assert rest == (b"" if r.record_type == "revisit" else bytes(r.payload)) + b"\r\n\r\n" and len(rest) == int(r.content_length) + 4
        assert hashlib.sha256(r.payload).hexdigest() in head.decode()
    assert spark.read.parquet(f"{tmp_path}/a/payloads").count() == 3


def test_run_index_finds_the_longest_matches():
    rng = random.Random(3)
    for _ in range(60):
        texts = [bytes(rng.choice(b"ab\x00\xff") for _ in range(rng.randint(0, 12))) for _ in range(rng.randint(1, 6))]
        index = RunIndex(texts)
        found, places = index.longest_matches(), [(i, j) for i, t in enumerate(texts) for j in range(len(t))]
        for i, j in places:
            best = 0
            for k, m in places:
                a, b = texts[i][j:], texts[k][m:]
                same = next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
                best = max(best, same if (k, m) != (i, j) else 0)
            assert found[index.starts[i] + j] == best


@pytest.mark.parametrize("crowded", [repeats.CROWDED, 500])
def test_repeats_equal_a_plain_count(docs, rows, nothing, crowded):
    texts = [(r[1] or "").encode() for r in rows]
    count = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    want = Counter()
    for r, t in zip(rows, texts):
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if count[t[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        want[str(r[0]), str(len(t)), str(bytes(b for b, g in zip(t, gone) if not g))] += 1
    assert _by_row(repeats.remove_repeats(docs, crowded), "n_bytes", "remaining") == want
    assert repeats.remove_repeats(nothing).count() == 0


def test_chat_round_trip_and_contexts(spark):
    # Made-up turns that imitate the template's own marks.
    texts = ["<|end|>", "a <\\| b <|turn|>", None, "", "</s>[INST] ok [/INST]", "ends with <"]
    turns = [(1, i, ["user", "assistant"][i % 2], t) for i, t in enumerate(texts)] + [(2, None, None, "x"), (None, 0, "assistant", "y"), (2, 1, "assistant", "z"), (2, 1, "assistant", "z")]
    formatted = chat.format_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    for r in chat.read_back(formatted).collect():
        own = sorted((t for t in turns if t[0] == r.conv_id), key=lambda t: (t[1] is not None, t[1]))
        replies = "".join(t[3] or "" for t in own if t[2] == "assistant")
        assert r.turns_sha256 == hashlib.sha256("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own).encode()).hexdigest()
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(own), len(replies), hashlib.sha256(replies.encode()).hexdigest())
    spelt = {(r.conv_id, r.seq): r for r in chat.with_context(formatted).collect()}
    assert len(spelt) == chat.examples(formatted).count() == sum(t[2] == "assistant" for t in turns)
    last = spelt[1, 6]
    assert chat.unescape(last.text[last.trained_from:last.trained_to]) == texts[5] and last.text.count(chat.TURN) == 6


def test_pages_show_visible_text_only(spark):
    page = """<title>no</title><h1>Head &amp; more</h1><p>One <b>two</b><br>three<p>Four<ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul>
    <table><tr><th>Name<th>N<tr><td>long name<td>1</table><div style="display: none">no<p>no</div><script>"</p>no"</script><p hidden>no</p><pre>a  b
  c</pre>end < 3"""
    assert render(page) == ("Head & more\n\nOne two\nthree\n\nFour\n\n- a\n- b\n  3. c\n  4. d\n\nName      | N\nlong name | 1\n\na  b\n  c\n\nend < 3")
    broken = ["", "<", "</p>", "<div" * 50, "<b>" * 3000 + "deep", "<td>x</table></td>", "<table><tr><td>a<table><tr><td>b</table>c</table>", "<!-- x"]
    shown = [render(x) for x in broken]
    assert shown[4] == "deep" and "x" in shown[5] and all(x in shown[6] for x in "abc")
    pages = spark.createDataFrame([(1, None, "t"), (2, "<p>x", "t")], "page_id long, html string, text string")
    assert {r.page_id: r.text for r in render_pages(pages).collect()} == {1: None, 2: "x"}


@pytest.mark.parametrize("page, shown", [
    ("<head><title>T</title><p>Hello", "Hello"),
    ("<html><head>\n<meta charset=utf-8><style>p {}</style>\nHello <b>you</b>", "Hello you"),
    ("<head><head><html><title>T</title><!-- x --><table><tr><td>a<td>b</table>", "a | b"),
    ("<head><noscript><p>no</p></noscript><template><p>no</template><script>no</script></head><body>Hello", "Hello"),
])
def test_heads_end_where_the_body_begins(page, shown):
    assert render(page) == shown


def test_sequences_hold_no_near_copies(spark, tmp_path):
    text = [f"word{i}" for i in range(100)]
    texts = [" ".join(text), " ".join([*text[:-1], "other"]), " ".join(text).upper(), " ".join(reversed(text)), " ", " ", None]
    rows = [(i, t, f"s{i}") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    packed = {r.doc_id: r.bin for r in jobs.packed_sequences(spark, str(tmp_path)).collect()}
    assert set(packed) == set(range(6)) and len({packed[i] for i in range(3)}) == 3
    assert packed[4] != packed[5] and len(set(packed.values())) == 3


def test_bins_hold_no_conflicts_and_all_text(docs, rows, nothing):
    from pyspark.sql import functions as F

    packed = packing.pack(docs, F.octet_length("text"), 1000, "source", "text", group=40).collect()
    size, bins = Counter(), defaultdict(list)
    for r in packed:
        size[r.doc_id] += r["length"]
        bins[r.bin].append(r)
    assert sum(size.values()) == sum(len((r[1] or "").encode()) for r in rows)
    for own in bins.values():
        sources, texts = [r.source for r in own if r.source], [r.text for r in own]
        assert sum(r["length"] for r in own) == own[0].bin_fill <= 1000
        assert len(set(sources)) == len(sources) and len(set(texts)) == len(texts)
    assert packing.pack(nothing, F.octet_length("text"), 1000, "source", "text").count() == 0


def test_search_takes_the_tightest_bin_that_agrees():
    rng = random.Random(4)
    lengths_ = sorted((rng.randint(1, 60) for _ in range(300)), reverse=True)
    labels = [(rng.choice([None, *"abcdef"]), rng.choice([None, *range(40)])) for _ in lengths_]
    rooms: list[list] = []
    for n, (length, own) in enumerate(zip(lengths_, packing.pack_group(lengths_, labels, 60))):
        mine = {(i, x) for i, x in enumerate(labels[n]) if x is not None}
        fits = [room for room, held in rooms if room >= length and not held & mine]
        if own == len(rooms):
            assert not fits or length == 60
            rooms.append([60 - length, set(mine)])
        else:
            assert rooms[own][0] == min(fits) and not rooms[own][1] & mine
            rooms[own] = [rooms[own][0] - length, rooms[own][1] | mine]
