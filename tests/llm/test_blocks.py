import numpy as np
import pyarrow as pa
import pytest

from swipeworks.llm.arrays import flatten_lists
from swipeworks.llm.blocks import TextBlocks, build_response


@pytest.mark.parametrize(
    ("max_fan_out", "most_senders"), [(200, 300), (11, 66), (5, 30)]
)
def test_hot_key_fan_in_is_bounded_per_task(spark, max_fan_out, most_senders):
    blocks = TextBlocks(
        spark.range(300).selectExpr("repeat('x', 20) AS text"), 8, max_fan_out
    )

    def build_request(rows):
        return {
            "shard": np.array([17]),
            "key": np.array([1]),
            "count": np.int32([2**30]),
        }

    def merge_counts(key_groups):
        return {"count": key_groups.reduce(np.add, key_groups.column("count"))}

    def handle_requests(requests: pa.Table) -> pa.Table:
        counts = flatten_lists(requests["count"]).to_numpy()
        return build_response(requests, "key", total=np.full(len(counts), counts.sum()))

    schema_template = "key array<long>, count array<{}>"
    lookup = blocks.ask(
        build_request,
        schema_template.format("int"),
        merge_counts,
        schema_template.format("long"),
    )
    for hop_df in [*(relay.rows for relay in lookup.relayed), lookup.questions]:
        assert (
            max(row["count"] for row in hop_df.groupBy("shard").count().collect())
            <= most_senders
        )

    requests_by_shard = lookup.questions.groupBy("shard")
    responses_df = requests_by_shard.applyInArrow(
        handle_requests, "block long, shard long, total array<long>"
    )
    delivered = lookup.deliver(responses_df).collect()
    assert len({row.block for row in delivered}) == 300
    assert [row.total for row in delivered] == 300 * [[300 * 2**30]]


def test_rejects_max_fan_out_of_one(spark):
    with pytest.raises(ValueError, match="max_fan_out"):
        TextBlocks(spark.range(1).selectExpr("'x' AS text"), 8, 1)
