"""Masked copies hold no real person, and every count over them stays. All names and phones are made up."""

import itertools
import os
import tempfile

import numpy as np
import pytest

from motorlake.operators.masking import _siphash, mask_name, mask_people, mask_phone, mask_phones, mask_word
from motorlake.operators.matching import unify_customers
from motorlake.operators.parse import parse_staging
from motorlake.plans import jobs
from motorlake.plans.upkeep import write_masked_copy
from motorlake.sources.tables import PUBLISHED_FILES, read_published, read_staging, staging_path, table_path
from tests.conftest import odd_dir, sf_dir

KEY = b"made up for the test"


def test_words_are_permuted_without_fixed_points():
    for words in (["".join(w) for w in itertools.product("abcdefghijklmnopqrstuvwxyz", repeat=2)], list("0123456789"), list("ABCDEFGHIJKLMNOPQRSTUVWXYZ")):
        masked = [mask_word(w, KEY) for w in words]
        assert sorted(masked) == sorted(words) and all(a != b for a, b in zip(words, masked))


@pytest.mark.parametrize("name", ["Ann  O'Hara ", " Dr. Zoë Ødegård-Lee", "李 小龙", "Анна", "--", "x" * 300, "éa"])
def test_names_keep_their_shape(name):
    masked = mask_name(name, KEY)
    assert [len(w) for w in masked.split(" ")] == [len(w) for w in name.split(" ")]
    assert all(a != b for a, b in zip(name.split(" "), masked.split(" ")) if a)
    assert masked != mask_name(name, b"another key")


def test_phones_keep_prefix_and_identity():
    spellings = ["+1-555-0101-22", "001 555 0101 22", "15550101 22"]
    digits = {"".join(c for c in mask_phone(p, KEY) if c.isdigit()).removeprefix("00") for p in spellings}
    assert len(digits) == 1 and digits.pop()[:2] == "15"
    assert mask_phone(spellings[0], KEY) != spellings[0]
    assert [mask_phone(p, KEY) for p in ("null", "", "12", "0012")] == ["null", "", "12", "0012"]
    assert len({mask_phone(f"12{i:03}", KEY) for i in range(1000)}) == 1000


@pytest.mark.parametrize("folder", [odd_dir(), sf_dir("sf0.001")])
def test_reports_find_the_same_in_a_copy(spark, folder):
    copy = os.path.join(tempfile.mkdtemp(prefix="masked-", dir="/tmp"), "copy")
    raw, customers = read_staging(spark, staging_path(folder)), read_published(spark, folder, "customers")
    write_masked_copy(raw, customers, copy, KEY)
    for job in (jobs.load_row_counts_job, jobs.audit_staging_load_job, jobs.count_customers_by_prefix_from_staging_job):
        assert sorted(map(tuple, job(spark, copy).collect())) == sorted(map(tuple, job(spark, folder).collect()))
    masked = spark.read.parquet(table_path(copy, PUBLISHED_FILES["customers"]))
    again = read_staging(spark, staging_path(copy))
    assert unify_customers(parse_staging(again), masked).count() == unify_customers(parse_staging(raw), customers).count()
    same = ["id", "auto", "gasoline_consumption", "price", "date", "discount", "brand_origin"]
    assert again.select(*same).exceptAll(raw.select(*same)).count() == 0 and again.count() == raw.count()


def test_a_secret_is_needed(golden):
    with pytest.raises(ValueError):
        mask_people(golden, ["person_name"], b"")


def test_the_hash_is_siphash():
    # The published test vector: key 00 to 0f, message 00 to 07.
    key = np.frombuffer(bytes(range(16)), "<u8").reshape(-1, 2).T
    assert _siphash(key, np.frombuffer(bytes(range(8)), "<u8")).tolist() == [0x93F5F5799A932462]


def test_many_phones_are_masked_together(monkeypatch):
    # One by one, each of these made-up phones would need hundreds of hashes.
    calls = []
    monkeypatch.setattr("motorlake.operators.masking._siphash", lambda *a: calls.append(1) or _siphash(*a))
    phones = [f"+1-555-{i:010}" for i in range(5000)]
    masked = mask_phones(phones, KEY)
    assert len(calls) < 1000 and len(set(masked)) == 5000 and all(a != b for a, b in zip(phones, masked))
    assert masked[:50] == [mask_phone(p, KEY) for p in phones[:50]]
