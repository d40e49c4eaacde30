"""The jobs over folders of tables, and the stages of the corpus pipeline, against plain Python versions on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from tooltally.llm import archive, jobs

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _text(rng: random.Random, n: int) -> str:
    return " ".join(f"{rng.choice(['Stone', 'river', 'été', 'cloud', 'door'])}{rng.randrange(4000)}" for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(11)
    item, passage, base = _text(rng, 30), _text(rng, 40), _text(rng, 120)
    texts = [base, base, base.replace("door", "gate", 1), _text(rng, 60) + " " + item, passage + " " + _text(rng, 40), _text(rng, 50) + " " + passage,
             None, "", "too short", _text(rng, 40).replace(" ", "$ "), *[_text(rng, 50) for _ in range(6)]]
    docs = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([*docs, docs[-1]], COLUMNS).repartition(2).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(7, item), (10, item), (8, _text(rng, 12)), (9, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    pages = [(3, "http://a/", base), (1, "http://b/", base), (2, None, None), (4, "http://c/", "tiny"), (5, "http://d/", "tiny")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder, [*docs, docs[-1]], pages


def test_shards_carry_size_and_checksum(spark, tables):
    folder, docs, _ = tables
    found = jobs.shard_documents(spark, folder).collect()
    plain = Counter((d[0], len((d[1] or "").encode()) + 16, zlib.crc32((d[1] or "").encode())) for d in docs)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == plain


def test_leaks_digest_the_items(spark, tables):
    folder, docs, _ = tables
    found = {r.doc_id: r for r in jobs.benchmark_leaks(spark, folder).collect()}
    assert {i for i, r in found.items() if r.contaminated} == {3}
    assert (found[3].n_hit, found[3].n_items, found[3].items_sha256) == (30, 2, hashlib.sha256(b"10,7").hexdigest())
    assert found[6].items_sha256 == hashlib.sha256(b"").hexdigest()


def test_quality_counts_symbols(spark, tables):
    folder, docs, _ = tables
    found = {r.doc_id: r for r in jobs.document_quality(spark, folder).collect()}
    assert {i: r.n_symbols for i, r in found.items()} == {d[0]: len(re.findall(r"[#*$%&|<>]", d[1] or "")) for d in docs}
    assert not found[9].kept and not found[9].base_failed and found[10].kept
    assert all(0 < r.host_failure_rate < 1 for r in found.values())


def test_pages_are_archived_once(spark, tables):
    folder, _, pages = tables
    found = {r.page_id: r for r in jobs.archived_pages(spark, folder).collect()}
    assert {i: r.payload_digest for i, r in found.items()} == {p[0]: hashlib.sha256((p[2] or "").encode()).hexdigest() for p in pages}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None), 5: ("response", None)}


def test_records_have_every_mandatory_field(spark, tables, tmp_path):
    pages = spark.read.parquet(f"{tables[0]}/pages.parquet")
    archive.write_archive(pages, f"{tmp_path}/a")
    for r in archive.read_records(spark, f"{tmp_path}/a").collect():
        assert r.record_id and r.record_type and r.content_length and re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", r.date)
        assert (r.profile == archive.SAME_PAYLOAD) == (r.record_type == "revisit")
    archive.write_archive(pages.limit(0), f"{tmp_path}/b")
    assert archive.read_records(spark, f"{tmp_path}/b").count() == 0


def test_repeated_passages_are_digested(spark, tables):
    folder, docs, _ = tables
    texts = [(d[1] or "").encode() for d in docs]
    seen = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    plain = Counter()
    for d, t in zip(docs, texts):
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if seen[t[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        left = bytes(b for b, cut in zip(t, gone) if not cut)
        plain[d[0], len(t), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(left).hexdigest()] += 1
    assert Counter(tuple(r) for r in jobs.repeated_passages(spark, folder).collect()) == plain


def test_stages_keep_sound_documents_and_foreign_columns(spark, tables):
    folder, docs, _ = tables
    names = ["kept", "n_bytes", "removed", "n_words", "component_id", "host_failure_rate", "spans", "items", "shard", "id"]
    now = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", *[f"concat('{n}', doc_id) as {n}" for n in names])
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = now.columns
        now = jobs.stored(stage(spark, now, folder), "stage")
        assert now.columns == columns
        rows = now.collect()
        assert all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)
        left.append(sorted(r.doc_id for r in rows))
    sound = [0, 3, 4, 5, *range(10, 16)]
    assert left == [sorted([*sound, 1, 2, 15]), sound, sound, [i for i in sound if i != 3]]
    packed = corpus_pipeline.STAGES[-1][1](spark, now, folder).collect()
    assert sorted(r.doc_id for r in packed) == left[-1]


def test_stages_pass_empty_tables(spark, tables):
    now = spark.createDataFrame([], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        now = stage(spark, now, tables[0])
        assert now.count() == 0
