import pytest
from pyspark.sql import functions as F

from weirhouse.llm.bloom import BloomFilter


@pytest.mark.parametrize("max_bytes, most_false", [(1 << 20, 200), (64, 50_000)])
def test_screen_has_no_false_negatives_and_preserves_row_count(
    spark, max_bytes, most_false
):
    absent, candidates = BloomFilter(spark.range(5000), max_bytes).screen(
        spark.range(55_000), "id"
    )
    assert absent.filter("id < 5000").isEmpty()
    assert candidates.count() - 5000 <= most_false
    assert absent.count() + candidates.count() == 55_000


def test_empty_filter_rejects_all_keys(spark):
    assert BloomFilter(spark.range(0)).screen(spark.range(10), "id").possible.isEmpty()


def test_int_keys_match_bigint_filter(spark):
    int_keys = spark.range(10).select(F.col("id").cast("int"))
    assert BloomFilter(spark.range(10)).screen(int_keys, "id").absent.isEmpty()
