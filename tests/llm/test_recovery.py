"""Test that results are unchanged when executor loss forces recomputation."""

import pytest

from stormlane.llm import queries, spot_signatures
from tests.llm.support import to_multiset
from tests.support import data_dir


def spot_signature_classes(spark, folder):
    return spot_signatures.find_near_duplicates(
        queries.read_table(spark, folder, "documents")
    )


def simulate_executor_loss(spark):
    """Drop all shuffle outputs and cached blocks, as the scheduler does when their executor is lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in java_context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


def test_executor_loss_recomputes_completed_stages(spark):
    call_count = spark.sparkContext.accumulator(0)

    def count_calls(batches):
        call_count.add(1)
        yield from batches

    df = (
        spark.range(0, 10, 1, 2).mapInArrow(count_calls, "id long").repartition(3, "id")
    )
    df.collect()
    df.collect()
    assert call_count.value == 2
    simulate_executor_loss(spark)
    assert len(df.collect()) == 10 and call_count.value == 4


@pytest.mark.parametrize(
    "query",
    [
        queries.bpe_round_trip,
        queries.simhash_components,
        spot_signature_classes,
        queries.packed_pieces,
        queries.token_file_round_trip,
        queries.page_texts,
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, query):
    result_df = query(spark, data_dir("sf0.001"))
    rows_before_loss = to_multiset(result_df)
    simulate_executor_loss(spark)
    assert rows_before_loss and to_multiset(result_df) == rows_before_loss
