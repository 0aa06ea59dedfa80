import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    assert_extra_columns_preserved,
    make_edge_case_rows,
)
from tests.support import assert_same_rows, read_dicts, collect_sorted_rows
from weirhouse.llm.corpus import read_table
from weirhouse.sources.workspace import materialize


def test_each_stage_transforms_previous_stage_output(spark, sample_shop, tmp_path):
    results = [read_table(spark, sample_shop, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], sample_shop)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    raw, filtered, deduplicated, decontaminated, mixed = (
        set(collect_sorted_rows(result)) for result in results[:-1]
    )
    assert raw > filtered > deduplicated > decontaminated > mixed

    quality_by_id = {
        row["doc_id"]: row["quality"] for row in read_dicts(sample_shop, "labels")
    }
    assert sum(quality_by_id.get(row[0]) == 1 for row in raw - filtered) <= 3
    assert sum(quality_by_id.get(row[0]) == 0 for row in filtered) <= 3
    assert len({row[1] for row in deduplicated}) == len(deduplicated)
    items = [item["text"] for item in read_dicts(sample_shop, "benchmark")]
    assert not any(item in row[1] for row in decontaminated for item in items)
    assert_same_rows(results[-1].drop("shard", "shard_depth"), mixed)

    corpus_pipeline.main([sample_shop, str(tmp_path / "shards")])
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written.select(results[-1].columns), results[-1])


@pytest.mark.parametrize("is_empty", [False, True])
def test_pipeline_handles_edge_case_and_empty_tables(spark, tmp_path, is_empty):
    ids, texts = zip(*make_edge_case_rows())
    nulls = pa.nulls(len(ids), pa.string())
    extra_columns = {
        name: [f"own {name}"] * len(ids) for name in CONFLICTING_COLUMN_NAMES
    }
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": nulls,
            "source": nulls,
            **extra_columns,
        },
        "labels": {"doc_id": [None, 1], "quality": [1, None]},
        "benchmark": {"item_id": [1, None], "text": [None, ""]},
    }
    for name, columns in tables.items():
        pq.write_table(
            pa.table(columns)[: 0 if is_empty else None], tmp_path / f"{name}.parquet"
        )
    result = corpus_pipeline.run(spark, str(tmp_path)).toArrow()
    assert (len(result) == 0) == is_empty
    if not is_empty:
        assert_extra_columns_preserved(result)
        assert set(collect_sorted_rows(result.select(["doc_id", "text"]))) <= set(
            make_edge_case_rows()
        )
