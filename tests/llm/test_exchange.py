import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length

from tallyhouse.llm import exchange, jaccard_join, language_model, repeats
from tallyhouse.llm.corpus import texts
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows


def test_collapsing_hot_rows_avoids_block_skew_and_round_trips(spark, like_a_cluster):
    hot_text = generate_text(40, "hot")
    unique_rows = [(i, generate_text(40, i)) for i in range(400)]
    docs = texts(
        documents(
            spark,
            [
                *unique_rows,
                *unique_rows[:3],
                *[(7, hot_text)] * 4097,
                *[(None, None)] * 9000,
            ],
        )
    )
    collapsed, n_blocks = exchange.collapse_duplicates(docs, 20_000)
    assert_same_rows(
        collapsed.filter("copies > 1"), [(7, hot_text, 4097), (None, "", 9000)]
    )
    sizes = (
        exchange.partition_into_blocks(collapsed, n_blocks)
        .groupBy("block")
        .agg(F.sum(octet_length("text")))
    )
    assert max(size for _, size in sizes.collect()) < 30_000
    assert_same_rows(exchange.expand_duplicates(collapsed), docs)


def test_rows_with_few_duplicates_are_not_collapsed(spark):
    docs = texts(documents(spark, EDGE_CASE_ROWS))
    collapsed, n_blocks = exchange.collapse_duplicates(docs, exchange.BLOCK_BYTES)
    assert n_blocks == 1
    assert_same_rows(collapsed, docs.withColumn("copies", lit(1)))


@pytest.fixture
def set_block_bytes(spark):
    yield lambda value: spark.conf.set(exchange.BLOCK_BYTES_CONF_KEY, value)
    spark.conf.unset(exchange.BLOCK_BYTES_CONF_KEY)


def test_reads_block_size_from_session_config(spark, set_block_bytes):
    assert exchange.get_block_bytes(spark) == exchange.BLOCK_BYTES
    set_block_bytes("1000")
    docs = documents(spark, [(i, "x" * 68) for i in range(45)])
    assert language_model.train(docs, order=1).layout.n_blocks == 5


@pytest.mark.parametrize(
    "operator",
    [jaccard_join.drop_near_duplicates, language_model.train, repeats.remove_repeats],
)
@pytest.mark.parametrize("value", ["0", "-1", "8m"])
def test_rejects_invalid_block_size(spark, set_block_bytes, operator, value):
    set_block_bytes(value)
    with pytest.raises(ValueError, match="positive number of bytes"):
        operator(documents(spark, []))
