"""Address verdicts, filter overlaps and spelling variants against plain Python versions, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from tooltally.llm import audit, jobs, spelling

WORDS = ["bright", "brigt", "bright", "brights", "brght", "bréght", "light", "lights", "ligh", "lamp", "lamps", "clamp", "aaaaa", "aaaa", "aaaaaa", "aaaaaaa"]


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted([a, b], key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _variants(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if v and _near(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


@pytest.mark.parametrize("letters", ["ab", "abcé", "abcdefgh"])
def test_variants_equal_a_comparison_of_all_words(spark, letters):
    rng = random.Random(len(letters))
    counts = Counter("".join(rng.choice(letters) for _ in range(rng.randint(1, 9))) for _ in range(900))
    counts = {w: n * rng.choice([1, 1, 5, 40]) for w, n in counts.items()} | {"x" * 3000: 9, "x" * 3001: 3, "😀": 4, "😀a": 1}
    found = spelling.variants(spark.createDataFrame([*counts.items(), (None, 5), ("", 5)], "word string, n long"))
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found.collect()} == _variants(counts)


def test_vocabulary_counts_repeated_words_and_an_empty_one_has_no_variants(spark):
    words = spark.createDataFrame([(w,) for w in WORDS * 3 + ["rare!", None]], "word string")
    found = {r.word: r.n for r in spelling.vocabulary(words).collect()}
    assert found == {w: 3 * n for w, n in Counter(WORDS).items() if len(w) >= 5}
    assert spelling.variants(spelling.vocabulary(words.limit(0))).count() == 0


def _audit(rows: list[tuple], labels: dict) -> set[tuple]:
    """Run the filters one after the other, for every order."""
    ids = defaultdict(list)
    for i, text, _ in rows:
        ids[text or ""].append(i)

    def fails(i, text: str) -> set[str]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": i is not None and any(j is not None and j < i for j in ids[text])}
        return {name for name, failed in tests.items() if failed}

    parts = defaultdict(list)
    for i, text, part in rows:
        parts[part or ""].append((fails(i, text or ""), *labels.get(i, (False, False))))
    out, removals = [], Counter()
    for part, docs in parts.items():
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                removals[part, name] += len(gone)
                out.append((part, "".join(order), step, len(left), len(gone), sum(name in d[0] for d in docs) - len(gone),
                            sum(d[0] == {name} for d in docs), sum(d[1] for d in gone), sum(d[2] for d in gone)))
    return {(*row, removals[row[0], row[1][row[2] - 1]]) for row in out}


def test_interactions_equal_running_every_order(spark, tmp_path):
    rng = random.Random(4)
    plain = [" ".join(f"{rng.choice(['word', 'Word', 'WORD'])}{rng.randrange(k)}" for _ in range(n)) for n in (5, 99, 100, 120, 400) for k in (30, 9000) for _ in range(4)]
    texts = [None, "", " \n", "a|b", "É" * 200, *plain, *plain[:9], *[t + " #1" for t in plain[::3]], "long " * 40000]
    rows = [(i, t, rng.choice(["en", "de", None, ""])) for i, t in enumerate(texts)] + [(None, plain[0], "en"), (3, "a|b", "de")]
    labels = {i: (rng.random() < 0.5, rng.random() < 0.3) for i in range(0, len(rows), 2)}
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    marks = [(i, int(good), int(toxic)) for i, (good, toxic) in labels.items()]
    spark.createDataFrame([*marks, marks[0], (None, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    found = jobs.filter_audit(spark, folder).drop("filter").collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == _audit(rows, labels)


def test_interactions_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, part string, id string, at string, short string")
    rows = audit.failing(none, part="lang")
    assert audit.interactions(rows, {"A": "short", "B": "copied"}, []).count() == 0


def test_merged_lists():
    rng = random.Random(1)
    for _ in range(50):
        lists = [sorted(rng.sample(range(60), rng.randint(0, 40))) for _ in range(3)]
        sizes = audit.union_sizes([audit.np.array(x, "int64") for x in lists])
        assert sizes == [len(set().union(*[x for i, x in enumerate(lists) if s >> i & 1])) for s in range(8)]


#: Made-up host names: the second word tells what to block.
ORDINARY, UNWANTED = ["garden", "library", "school", "museum", "bakery", "weather"], ["casino", "jackpot", "pills", "gambling"]


def _addresses(rng: random.Random, n: int) -> list[tuple]:
    rows = []
    for _ in range(n):
        bad = rng.random() < 0.3
        name = "".join(rng.choice("abcdefghilmnorstu") for _ in range(rng.randint(3, 9)))
        rows.append((f"https://{rng.choice(['www.', '', 'm.'])}{name}-{rng.choice(UNWANTED if bad else ORDINARY)}.org/{rng.choice(['en', 'de'])}/{rng.randrange(999)}", bad))
    return rows
