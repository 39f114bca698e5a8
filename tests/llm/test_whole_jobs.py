"""The jobs over a folder of tables, and the pipeline, against plain Python.

All texts are made up for the tests.
"""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from motorlake.llm import (
    decontaminate,
    language_id,
    ngram_join,
    quality_rules,
    repeated_passages,
    shards,
    source_mix,
    token_files,
    toxicity,
    web_archive,
)
from tests.conftest import sf_dir
from tests.llm.test_text_jobs import _lower, _texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ITEM = "A benchmark question of some length: which of the seven seas did the grey heron cross?"


@pytest.fixture(scope="module")
def texts():
    prose = _texts()
    return dict(enumerate([*prose, f"{prose[-1]} {ITEM} {prose[-2]}", "<|ENDOFTEXT|> a<|EndOfText|>b", "word " * 50000]))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(k, t, "en", [None, "a", "b"][k % 3], len(t or "")) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, "the"), (3, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(k, f"http://a/{k}", t) for k, t in texts.items()], "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def _rows(found, key="doc_id"):
    rows = {r[key]: r for r in found.collect()}
    assert len(rows) == found.count()
    return rows


def test_source_mix(spark, folder, texts):
    rows = _rows(source_mix.mix_sources(spark, folder))
    sizes = {k: len(WORD.findall(t or "")) for k, t in texts.items()}
    assert {k: r["size"] for k, r in rows.items()} == sizes
    taken, target = Counter(), {}
    for k, r in rows.items():
        assert r["source_size"] == sum(n for j, n in sizes.items() if j % 3 == k % 3) and 0 <= r["taken"] <= 3 * r["size"]
        taken[k % 3] += r["taken"]
        target[k % 3] = r["target"]
    assert abs(sum(target.values()) - sum(sizes.values())) < 1
    assert all(abs(taken[s] - target[s]) <= 2 * source_mix.BLOCK_WORDS for s in target)


def test_both_permutations_are_in_the_plan(spark, folder):
    plan = source_mix.mix_sources(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert "drawn" in plan and "shard" in plan and "PythonUDF" not in plan


def test_near_duplicates(spark, folder, texts):
    rows = _rows(ngram_join.near_duplicates(spark, folder))
    words = {k: WORD.findall(_lower(t)) for k, t in texts.items()}
    sets = {k: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for k, w in words.items()}
    group = {k: k for k in sets}
    for _ in sets:
        group = {a: min([group[a]] + [group[b] for b in sets if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0]) for a in sets}
    assert {k: (r["n_shingles"], r["component_id"]) for k, r in rows.items()} == {k: (len(s), group[k]) for k, s in sets.items()}


def test_archive(spark, folder, texts):
    rows = _rows(web_archive.archive_pages(spark, folder), "page_id")
    for k, text in texts.items():
        data = (text or "").encode()
        last = max(j for j, t in texts.items() if (t or "") == (text or ""))
        revisit = len(data) >= 1000 and k != last
        assert tuple(rows[k]) == (k, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", last if revisit else None)


def test_shards(spark, folder, texts):
    rows = _rows(shards.shard_documents(spark, folder))
    slots = defaultdict(list)
    for k, text in texts.items():
        data, r = (text or "").encode(), rows[k]
        assert (r["size"], r["text_crc32"]) == (len(data) + 16, zlib.crc32(data))
        assert r["law"] == "key" and 0 <= r["shard"] < 40 and r["grown_shard"] in (r["shard"], 40)
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_token_files(spark, folder, texts):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode
    rows, start = _rows(token_files.tokenize_documents(spark, folder)), 0
    for k, text in sorted(texts.items()):
        ids = [*encode(text or "", add_special_tokens=False).ids, 1]
        assert tuple(rows[k])[:4] == (k, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
        start += len(ids)


def test_quality(spark, folder, texts):
    rows = _rows(quality_rules.judge_quality(spark, folder))
    for k, text in texts.items():
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {i + j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        r = rows[k]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["base_failed"]) == (len(words), sum(map(len, words)), len(repeated), failed)
        assert not (r["base_failed"] and r["kept"])


def test_benchmark_items_and_passages(spark, folder, texts):
    found = {tuple(r) for r in decontaminate.find_contamination(spark, folder).collect()}
    assert {f for f in found if f[1] == 1} == {(k, 1, 0) for k, t in texts.items() if ITEM in (t or "")}
    shared = repeated_passages.find_repeated_passages(spark, folder)
    assert "doc_id" in shared.columns and shared.count() > 0


@pytest.mark.parametrize("job, part", [(language_id.label_languages, lambda n: n % 5 == 0), (toxicity.rate_documents, lambda n: n % 4 == 2)])
def test_held_out_rows_of_models(spark, job, part):
    rows = _rows(job(spark, sf_dir("sf0.001")))
    assert len(rows) == spark.read.parquet(f"{sf_dir('sf0.001')}/documents.parquet").count()
    assert all(r["held_out"] == part(zlib.crc32(str(k).encode())) and 0 <= r["score"] <= 1 for k, r in rows.items())


def test_pipeline_stages(spark, folder, texts):
    """Each stage removes what it should and leaves other documents as they are."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages, kept, seen = dict(corpus_pipeline.STAGES), docs, {}
    for name, stage in list(stages.items())[:4]:
        before = {r["doc_id"] for r in kept.select("doc_id").collect()}
        kept = stage(spark, kept, folder).cache()
        seen[name] = before - {r["doc_id"] for r in kept.select("doc_id").collect()}
        assert kept.columns == docs.columns
        assert all(r["text"] in texts[r["doc_id"]] for r in kept.collect())
    assert {k for k, t in texts.items() if len((t or "").split()) < 20} <= seen["quality rules"]
    assert seen["benchmark leaks"] == {k for k, t in texts.items() if ITEM in (t or "")}  # and none for "the"
    encoded = corpus_pipeline.run(spark, folder)
    assert encoded.count() == kept.count() and encoded.columns[:3] == ["doc_id", "start", "n_tokens"]
