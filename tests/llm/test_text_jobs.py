"""Text collection jobs against brute force, round trips and held-out rows.

All texts are made up for the tests.
"""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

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
from motorlake.llm.frame_of_reference import decode_ids, encode_ids
from motorlake.session import new_run_id, scratch_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# ``size``, ``row`` and ``block`` are names that the jobs use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, `row` string, block int"


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _texts():
    rng = random.Random(5)
    names = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    some = lambda n: [rng.choice(names) for _ in range(n)]
    base, long = some(80), some(3000)
    texts = [None, "", " \n\t", "One", "one two", "ONE two", "a b c d e f g h " * 6, "%%% ### " * 30, "été x " * 25]
    for k in range(12):
        near = list(base)
        near[k * 5] = f"changed{k}"
        texts += [" ".join(near), " ".join(near)]
    texts += [" ".join(long), " ".join(long[:2900]) + "\n" + " ".join(some(100))]
    texts += [" ".join(some(rng.randint(5, 150))) + ".\nSame line here.\n" for _ in range(30)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en", None if k % 7 == 0 else f"s{k % 3}", len(t or ""), "x", None, k) for k, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_brute_force(docs, empty):
    words = [WORD.findall(_lower(t)) for t in _texts()]
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for w in words]
    low = list(range(len(sets)))
    for _ in sets:  # labels travel until none changes
        for a, s in enumerate(sets):
            for b, t in enumerate(sets[:a]):
                if s and t and 100 * len(s & t) >= 75 * len(s | t):
                    low[a] = low[b] = min(low[a], low[b])
    found = sorted(tuple(r) for r in ngram_join.near_duplicate_components(docs).collect())
    assert found == [(k, len(s), low[k]) for k, s in enumerate(sets)]
    assert sorted(r.doc_id for r in ngram_join.drop_near_duplicates(docs).collect()) == sorted(set(low))
    assert ngram_join.near_duplicate_components(empty).count() == 0


def test_frequent_ngrams_and_copies_change_no_groups(docs, monkeypatch):
    want = sorted(map(tuple, ngram_join.near_duplicate_components(docs).collect()), key=str)
    for name, value in {"SAMPLED": 1, "HOT_SETS": 3, "HOT_COPIES": 2}.items():
        monkeypatch.setattr(ngram_join, name, value)
    assert len(ngram_join._hot_ngrams(ngram_join.shingle_signatures(docs))) > 0
    assert sorted(map(tuple, ngram_join.near_duplicate_components(docs).collect()), key=str) == want


def test_pages_with_one_template(spark):
    """Every page shares 70 to 95 of 100 words with the others: some pairs link, most do not."""
    rng, rows = random.Random(3), []
    for k in range(120):
        shared = 70 + k % 26
        rows.append((k, " ".join([f"t{i}" for i in range(shared)] + [f"p{k}x{i}" for i in range(rng.randint(60, 110) - shared)])))
    sets = {k: {tuple(w[i : i + 5]) for i in range(len(w) - 4)} for k, w in ((k, t.split()) for k, t in rows)}
    group = {k: k for k in sets}
    for _ in range(6):
        group = {a: min(group[b] for b in sets if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])) for a in sets}
    found = ngram_join.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == group


def test_quality_measurements_match_brute_force(docs, empty):
    ledger = {r.doc_id: r for r in quality_rules.rule_ledger(docs).collect()}
    for k, text in enumerate(_texts()):
        words, text = WORD.findall(text or ""), text or ""
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        inside = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        r = ledger[k]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (len(words), sum(map(len, words)), len(inside), len(lines) - len(set(lines)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
    kept = quality_rules.filter_documents(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    rules = {r.rule: r for r in quality_rules.ablations(quality_rules.rule_ledger(docs), "v1").collect()}
    assert rules["few_words"].n_failed == sum(r.n_words < 20 for r in ledger.values())
    assert quality_rules.filter_documents(empty).count() == 0


def test_mix_meets_targets(spark, docs, empty):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), (None, 1000), ("c", 0)], "source string, source_size long")
    targets = {r.source: r.target for r in source_mix.source_targets(sizes).collect()}
    assert targets["a"] == 300 and targets["c"] == 0 and abs(sum(targets.values()) - 2100) < 1e-6
    assert abs(targets["b"] / 2 - targets[None] / 1) < 1e-6  # weights 1, 2, 3 and 1 again
    order = spark.range(97).select(source_mix.permuted(F.col("id"), F.lit(97), F.lit(3)).alias("p")).collect()
    assert sorted(r.p for r in order) == list(range(97))
    mixed = source_mix.mix_documents(docs)
    assert mixed.columns == docs.columns
    rows, size = mixed.collect(), {k: len(WORD.findall(t or "")) for k, t in enumerate(_texts())}
    assert rows and sorted(map(str, rows)) == sorted(map(str, source_mix.mix_documents(docs).collect()))
    taken = Counter()
    for r in rows:
        assert r.n_chars == len(r.text) and r.text in _texts()[r.doc_id]  # no gaps, and its own white space
        taken[r.doc_id] += len(WORD.findall(r.text))
    assert all(taken[k] <= 3 * n for k, n in size.items())
    assert abs(sum(taken.values()) - sum(size.values())) <= 4 * source_mix.BLOCK_WORDS
    assert source_mix.mix_documents(empty).count() == 0


def test_drawn_blocks_are_not_broadcast(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for mixed in (source_mix.mix_documents(docs), source_mix.mix_sources(spark, str(tmp_path))):
        plan = mixed._jdf.queryExecution().executedPlan().toString()
        joins = [line for line in plan.splitlines() if "Join [source_key" in line and ", block#" in line]
        assert joins and all("SortMergeJoin" in line for line in joins)


def test_archive_gives_records_back(spark):
    big = "<p>é</p>" * 200
    pages = [(1, "http://a/1", big), (5, "http://a/5", big), (3, None, big), (2, "http://a\r\n/2", None), (4, "u", "x"), (6, "v", "x")]
    path = scratch_path(spark, "tests", new_run_id())
    web_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    index = {r.page_id: tuple(r)[1:] for r in web_archive.read_index(spark, path).collect()}
    for page_id, _, html in pages:
        raw = (html or "").encode()
        later = page_id in (1, 3)
        assert index[page_id] == (len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if later else "response", 5 if later else None)
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    records = [bytes(r.record) for r in web_archive.read_records(spark, path).collect()]
    assert len(records) == 6 and sum(big.encode() in r for r in records) == 1
    assert all(r.startswith(b"WARC/1.1\r\n") and r.endswith(b"\r\n\r\n") for r in records)


def test_items_are_found_with_edits(spark, docs, empty):
    rng, choose = random.Random(2), "ab"
    for _ in range(200):
        p, t = ("".join(rng.choice(choose) for _ in range(rng.randint(a, 12))) for a in (1, 0))
        row = [0] * (len(t) + 1)
        for i, x in enumerate(p, 1):
            row = _next_row(row, i, x, t)
        assert decontaminate.least_distance(decontaminate._symbols(p), len(p), t) == min(row)
    item = "The quick brown fox jumps over the lazy dog, while seven wizards box quietly at night."
    texts = [item.upper(), "so: " + item.replace("seven", "eleven") + " end", item[:40], None, ""]
    own = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    assert sorted(tuple(r) for r in decontaminate.find_benchmark_items(own, bench).collect()) == [(0, 7, 0), (1, 7, 2)]
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(own, bench).docs.collect()) == [2, 3, 4]
    assert decontaminate.drop_contaminated(empty, bench).docs.count() == 0
    assert decontaminate.find_benchmark_items(docs, bench.limit(0)).count() == 0


def test_short_items_are_found_as_whole_words(spark):
    texts = ["Q: who wrote  IT?", "Who wrote its", "who wrote a it", "我想知道水的沸点是多少度。", "水的沸点"]
    own = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, "Who wrote it?"), (2, "水的沸点是多少"), (3, "?!"), (4, "")], "item_id long, text string")
    assert sorted(tuple(r) for r in decontaminate.find_benchmark_items(own, bench).collect()) == [(0, 1, 0), (3, 2, 0)]
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(own, bench).docs.collect()) == [1, 2, 4]


def test_common_phrases_drop_no_documents(spark):
    texts = [f"the story number {k} of the sea" for k in range(40)] + ["a lone quizzical zebra", "what is the capitol of peru then", "what is the capital of peru"]
    own = spark.createDataFrame([(k if k else None, t) for k, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "the"), (2, "quizzical zebra"), (None, "What is the capital of Peru")], "item_id long, text string")
    found = decontaminate.drop_contaminated(own, bench)
    assert sorted(r.text for r in found.docs.collect()) == sorted(texts[:40])
    assert {tuple(r) for r in found.items.collect()} == {(1, 3, 42, True), (2, 15, 1, False), (None, 27, 2, False)}


def _next_row(row, i, x, t):
    out = [i]
    for j, y in enumerate(t, 1):
        out.append(min(row[j - 1] + (x != y), row[j] + 1, out[-1] + 1))
    return out


def test_shared_passages_are_found(docs, empty):
    found = repeated_passages.repeated_passages(docs).collect()
    words = [WORD.findall(_lower(t)) for t in _texts()]
    assert all(words[r.doc_id][r.start : r.end] == words[r.ref_id][r.ref_start : r.ref_end] for r in found if r.edits == 0)
    near = set(range(10, 33))  # copies and near copies of the text of document 9
    assert near <= {r.doc_id for r in found} and {34} <= {r.doc_id for r in found}
    assert {r.doc_id for r in found} <= near | {34}
    assert repeated_passages.repeated_passages(empty).count() == 0


def _numbered(a, b):
    return [f"w{k}" for k in range(a, b)]


def _passages(spark, texts):
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    return {(r.doc_id, r.start, r.end, r.ref_id, r.ref_start, r.ref_end, r.edits) for r in repeated_passages.repeated_passages(docs).collect()}


def test_passages_are_found_whose_parts_came_earlier(spark):
    parts = [_numbered(a, a + 35) + [f"own{a}"] for a in range(0, 90, 10)]
    whole = _numbered(0, 120)
    found = _passages(spark, [*parts, ["x", *whole, "y"], ["p", "q", *whole, "z"]])
    assert found == {(10, 2, 122, 9, 1, 121, 0)}


def test_long_passages_are_found_to_their_end(spark):
    middle, whole = _numbered(300, 900), _numbered(0, 1200)
    found = _passages(spark, [["a", *middle, "b"], ["x", *whole, "y"], ["p", "q", *whole, "z"]])
    assert (2, 2, 1202, 1, 1, 1201, 0) in found
    # A stretch of one phrase meets the first that is as long; a longer one is covered in parts.
    for phrase in (["ha"], ["one", "two", "three"]):
        found = _passages(spark, [["a", *phrase * 60, "b"], ["c", *phrase * 252, "d"], ["e", "f", *phrase * 252, "g"], ["h", *phrase * 400]])
        size = len(phrase)
        assert (2, 2, 2 + 252 * size, 1, 1, 1 + 252 * size, 0) in found
        for doc_id, n in ((1, 252), (3, 400)):
            inside = {k for r in found if r[0] == doc_id for k in range(r[1], r[2])}
            assert inside == set(range(1, 1 + n * size))


def test_shards_hold_every_record_once(spark, docs, empty):
    path = lambda: scratch_path(spark, "tests", new_run_id())
    runs = [shards.shuffle_to_shards(d, path(), 4, bucket_bytes=4000).collect() for d in (docs, docs.repartition(5))]
    assert sorted(map(str, runs[0])) == sorted(map(str, runs[1]))
    assert sorted(r.doc_id for r in runs[0]) == list(range(len(_texts())))
    for shard in range(4):
        assert sorted(r.slot for r in runs[0] if r.shard == shard) == list(range(sum(r.shard == shard for r in runs[0])))
    assert shards.shuffle_to_shards(empty, path(), 4).count() == 0


def test_one_more_shard_takes_keys_only_into_itself():
    keys = np.random.default_rng(1).integers(0, 2**63, 200_000).astype(np.uint64)
    for shards_now in (1, 2, 40, 5000):
        now, grown = shards.jump_shards(keys, shards_now), shards.jump_shards(keys, shards_now + 1)
        assert now.min() == 0 and now.max() == shards_now - 1
        assert set(grown[grown != now].tolist()) == {shards_now}
        counts = np.bincount(now, minlength=shards_now)
        assert abs(counts - counts.mean()).max() < 7 * counts.mean() ** 0.5 + 1


def test_blocks_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 255, 256, 257, 3000):
        ids = rng.integers(0, 300, n, dtype=np.uint32)
        ids[rng.random(n) < 0.05] = 2**32 - 1
        assert (decode_ids(encode_ids(ids)) == ids).all()
        assert (decode_ids(encode_ids(ids), n // 3, n // 2) == ids[n // 3 : n // 2]).all()


def test_token_files_hold_the_tokenizers_ids(spark, docs, empty):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start, expected = 0, []
    for k, text in enumerate(_texts()):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        expected.append((k, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in token_files.encode_documents(spark, docs).collect()) == expected
    assert token_files.encode_documents(spark, empty).count() == 0


def test_models_learn_from_their_rows(spark, empty):
    rng = random.Random(3)
    say = lambda letters, n: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(n))
    rows = [(k, say("abcd" if k % 2 else "wxyz", 20), "one" if k % 2 else "two") for k in range(300)]
    texts = spark.createDataFrame(rows + [(900, "123 !", "one"), (901, None, None)], "doc_id long, text string, lang string")
    network = language_id.fit_languages(texts, F.col("doc_id") < 200)
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(texts, network).collect()}
    assert np.mean([found[k] == lang for k, _, lang in rows[200:]]) > 0.95
    assert found[900] == found[901] == "und"
    assert language_id.fit_languages(empty, F.lit(True)) is None

    rows = [(k, say("abcdefgh", 30) + (" you idiot, " if k % 4 == 0 else " ") + say("abcdefgh", 5), int(k % 4 == 0)) for k in range(400)]
    texts = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(texts, labels, F.col("doc_id") < 250)
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(texts, model).collect()}
    assert all((score[k] >= 0.3) == bool(toxic) for k, _, toxic in rows[250:])
    assert score[900] == score[901] < 0.3
    assert toxicity.score_toxicity(texts, toxicity.fit_toxicity(texts, labels.limit(0), F.lit(True))).filter("score > 0.01").count() == 0
