from collections import Counter

import pyarrow as pa
import pytest

from lapledger.llm.blocks import TextBlocks


def count_block_members(blocks):
    members_df = blocks.visit(
        lambda block: pa.table(block), "rank bigint, text binary, block bigint"
    )
    return Counter(
        (row.block, row.rank, bytes(row.text)) for row in members_df.collect()
    )


@pytest.mark.parametrize(
    ("rank", "text"),
    [
        ("if(id % 3 = 0, -1, id)", "repeat('ab', 50)"),
        ("0L", "''"),
        ("id", "''"),
    ],
    ids=["a third are one row", "one empty row", "empty texts"],
)
def test_blocks_are_size_bounded_and_stable_across_visits(spark, rank, text):
    df = spark.range(6_000, numPartitions=5).selectExpr(
        f"{rank} rank", f"binary({text}) text"
    )
    blocks = TextBlocks(df, "rank", block_bytes=20_000)
    member_counts = count_block_members(blocks)
    assert count_block_members(blocks) == member_counts

    input_counts = Counter((row.rank, bytes(row.text)) for row in df.collect())
    assert Counter(member[1:] for member in member_counts.elements()) == input_counts
    assert (
        max(Counter(block for block, _, _ in member_counts.elements()).values()) < 450
    )
