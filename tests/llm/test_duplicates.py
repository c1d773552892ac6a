import hashlib
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_texts, words
from touchline.llm.chunk_recipes import chunk_ends, drop_copies, find_copies
from touchline.llm.components import connected_components
from touchline.llm.simhash import keep_one_of_each, near_duplicates


def expected_copies(texts):
    plain = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    for i, text in enumerate(plain):
        group = [j for j, other in enumerate(plain) if other == text]
        keep = min(group, key=lambda j: (-len(texts[j] or ""), j))
        yield i, keep, len(group), i == keep, hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("id_bits", [64, 3])
def test_copies_equal_a_comparison_of_all_texts(spark, id_bits):
    texts = odd_texts() + [words(9, 900), words(9, 900).replace(" ", "\n")]
    found = find_copies(documents(spark, texts), id_bits=id_bits)
    assert sorted(map(tuple, found.collect())) == sorted(expected_copies(texts))


def test_chunks_follow_their_own_bytes():
    data = words(4, 20_000).encode()
    later = b"put in front " + data
    cut = {data[a:b] for a, b in zip([0, *chunk_ends(data)], chunk_ends(data))}
    again = {later[a:b] for a, b in zip([0, *chunk_ends(later)], chunk_ends(later))}
    assert chunk_ends(data)[-1] == len(data)
    assert len(cut & again) > 0.9 * len(cut)


def test_dropping_copies_keeps_columns_and_repeated_ids_once(spark):
    docs = documents(spark, ["a b", "ab", None, "", "c"])
    kept = drop_copies(docs.unionByName(docs.where("doc_id = 4")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 4]
    assert drop_copies(docs.limit(0)).count() == 0


def odd_ids(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_dropping_copies_judges_rows_that_share_an_id_or_have_none(spark):
    rows = [(1, "copied"), (None, "copied"), (None, "unique"), (None, "twice"), (None, "twice"), (7, "copied"), (7, "other")]
    kept = drop_copies(odd_ids(spark, rows)).collect()
    assert sorted(map(str, kept)) == sorted(map(str, odd_ids(spark, [rows[i] for i in (0, 2, 3, 6)]).collect()))


def test_dropping_near_copies_judges_rows_that_share_an_id_or_have_none(spark):
    a, b, c = (words(seed, 300) for seed in (21, 22, 23))
    rows = [(3, a), (7, a.upper()), (7, b), (None, b.upper()), (None, c), (None, c.upper())]
    kept = keep_one_of_each(odd_ids(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept) == sorted([(3, a), (7, b), (0, c)])


def fingerprint(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return 0
    size = min(3, len(found))
    hashes = [xxhash.xxh64_intdigest(" ".join(found[i : i + size]).encode(), 42) for i in range(len(found) - size + 1)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_a_comparison_of_all_fingerprints(spark):
    base = words(5, 400).split()
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 400, 8)]
    texts = odd_texts() + near
    prints = np.array([fingerprint(t) for t in texts], np.uint64)
    close = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
    label = np.arange(len(texts))
    for _ in texts:
        label = np.array([label[row].min() for row in close])
    found = {r.doc_id: (r.print, r.component_id) for r in near_duplicates(documents(spark, texts)).collect()}
    assert found == {i: (int(prints[i].astype(np.int64)), int(label[i])) for i in range(len(texts))}
    assert len(set(label)) < len(texts)
    kept = keep_one_of_each(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label.tolist()))


def test_near_duplicates_of_odd_tables(spark):
    docs = documents(spark, ["a", "a", "b"]).withColumn("doc_id", F.when(F.col("text") != "b", F.lit(7).cast("long")))
    found = sorted((r.doc_id or 0, r.component_id) for r in near_duplicates(docs).collect())
    assert found == [(0, None), (7, 7), (7, 7)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_path_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(300, 400)] + [(1, 1), (None, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 300 for i in [*range(300, 400), 500]}
