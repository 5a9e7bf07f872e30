"""Shards of documents: even, gapless, whole groups, and written as placed."""

import zlib
from collections import Counter, defaultdict

import pytest

from phredflow.llm.sharding import place_in_shards, write_shards

SCHEMA = "doc_id bigint, text string, size int, shard string, part int, print int"


@pytest.fixture(scope="module")
def documents(spark):
    # Made-up texts: two thousand small ones, some in threes, one third of all rows the same, odd rows and repeated ids.
    texts = [f"text {i // 3 if i % 2 else i} " * (1 + i % 9) for i in range(2000)] + ["the same words"] * 1000 + [None, "", "ä€"]
    rows = [(i % 2500 if i % 501 else None, text, 1, "s", 2, 3) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(7)


def test_shards_are_even_and_keep_small_groups_whole(documents):
    rows = place_in_shards(documents, 12).collect()
    source = documents.collect()
    wanted = Counter((r.doc_id, len((r.text or "").encode()) + 16, zlib.crc32((r.text or "").encode())) for r in source)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == wanted
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert sorted(shards) == list(range(12))
    sizes = [sum(row["size"] for row in shard) for shard in shards.values()]
    mean, largest = sum(sizes) / 12, max(row["size"] for row in rows)
    # Each end of a shard may be off by a hundredth of its size, or by half a document.
    assert all(abs(size - mean) <= 0.02 * mean + largest for size in sizes)
    for shard in shards.values():
        assert sorted(row.slot for row in shard) == list(range(len(shard)))
    homes = defaultdict(set)
    for row in rows:
        homes[row.text_crc32].add(row.shard)
    parted = {text for text, where in homes.items() if len(where) > 1}
    assert zlib.crc32(b"the same words") in parted and len(parted) <= 12


def test_few_or_no_documents(spark):
    assert place_in_shards(spark.createDataFrame([], SCHEMA), 4).count() == 0
    one = place_in_shards(spark.createDataFrame([(1, None, 1, "", 1, 1)], SCHEMA), 4).collect()
    assert [(r.doc_id, r["size"], r.slot) for r in one] == [(1, 16, 0)] and 0 <= one[0].shard < 4
    assert place_in_shards(spark.createDataFrame([(1, "a", 1, "", 1, 1)] * 3, SCHEMA), 1).select("shard").distinct().count() == 1


def test_written_shards_hold_every_document(spark, documents, scratch_dir):
    kept = documents.drop("shard")
    write_shards(kept, f"{scratch_dir}/shards", 5)
    written = spark.read.parquet(f"{scratch_dir}/shards")
    assert {row.shard for row in written.select("shard").distinct().collect()} == set(range(5))
    assert Counter(written.select(kept.columns).collect()) == Counter(kept.collect())
