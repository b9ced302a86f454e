"""Tests for sharding: balanced shard sizes, a low edge cut and contiguous slots."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from spotrisk.llm import queries, sharding
from tests.comparison import assert_rows_equal
from tests.llm import samples
from tests.llm.samples import edge_case_rows, generate_text, table

LINK_SCHEMA = "doc_id long, other_id long"


def assert_balanced_and_contiguous(assignments, num_shards):
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in assignments:
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert set(shard_sizes) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / num_shards)
        <= max(row.size for row in assignments)
        for shard in range(num_shards)
    )


def collect_with_sizes(sharded_df):
    return sharded_df.withColumn(
        "size", sharding.text_size_bytes(sharded_df.text)
    ).collect()


def test_duplicate_texts_are_colocated_unless_group_is_oversized(spark, folder_of):
    # A third of the rows share one text, a third form small duplicate groups, and a third are unique.
    rows = [
        (
            n,
            [
                generate_text(0, 9),
                generate_text(n // 14 + 1, n // 14 % 20),
                generate_text(n + 999, 9),
            ][n % 3],
        )
        for n in range(1500)
    ]
    rows.append((1500, None))
    assignments = queries.shard_placement(spark, folder_of(rows)).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_rows_equal(
        [row[:4] for row in assignments],
        [(n, len(text) + 1, zlib.crc32(text), "bytes") for n, text in encoded],
    )
    assert_balanced_and_contiguous(assignments, 16)
    shards_per_text = Counter(
        checksum for checksum, _ in {(row.text_crc32, row.shard) for row in assignments}
    )
    assert shards_per_text.pop(zlib.crc32(generate_text(0, 9).encode())) > 1
    assert set(shards_per_text.values()) == {1}


def test_edge_cut_is_far_below_random_when_all_shards_are_full(spark):
    rng = random.Random(0)
    links = [(n, n - n % 6 + rng.randrange(6)) for n in range(2400) for _ in range(4)]
    docs = table(spark, [(n, "text") for n in range(2400)])
    assignments = collect_with_sizes(
        sharding.shard_documents(
            docs, table(spark, links, LINK_SCHEMA), shards=4, sweeps=5
        )
    )
    shard_by_doc = {row.doc_id: row.shard for row in assignments}
    is_cut = [shard_by_doc[a] != shard_by_doc[b] for a, b in links if a != b]
    assert sum(is_cut) / len(is_cut) < 0.15
    assert_balanced_and_contiguous(assignments, 4)


def test_label_propagation_respects_shard_capacity(spark):
    nodes = spark.range(900).selectExpr("id AS doc_id", "1 AS size")
    labels = sharding.propagate_labels(
        nodes, nodes.selectExpr("doc_id", "0 AS other_id"), 3, capacity=400, sweeps=1
    )
    assert (
        385
        <= max(row["count"] for row in labels.groupBy("shard").count().collect())
        <= 400
    )


def test_edge_case_rows_and_links_cause_no_data_loss(spark):
    links = table(
        spark,
        [(-1, -2), (-1, -2), (-3, -3), (-4, None), (-5, 12345), (-100, -6)],
        LINK_SCHEMA,
    )
    assignments = sharding.shard_documents(
        samples.with_conflicting_columns(table(spark, edge_case_rows())), links, 3
    ).collect()
    assert_rows_equal([row[:3] for row in assignments], edge_case_rows())
    assert len({(row.shard, row.slot) for row in assignments}) == len(assignments)
    samples.assert_extra_columns_unchanged(assignments)


def test_duplicate_rows_are_balanced_and_written_in_slot_order(
    spark, tmp_path, many_partitions
):
    sharded_df = sharding.shard_documents(
        table(spark, [(None, "same")] * 200), table(spark, [], LINK_SCHEMA), shards=2
    )
    sharding.write_shards(sharded_df, f"{tmp_path}/out")
    for shard in range(2):
        files = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(100))
