"""Build training shards from the raw documents in a data directory.

Each stage is a function of (spark, docs, sf_dir) applied to the full output of the previous stage.
The directory also provides the quality labels and the benchmark.

    spark-submit corpus_pipeline.py DATA_DIR SHARD_DIR
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from weirhouse.llm.corpus import read_table
from weirhouse.llm.decontamination import drop_contaminated
from weirhouse.llm.jaccard_join import drop_near_duplicates
from weirhouse.llm.mixing import sample_balanced
from weirhouse.llm.quality import drop_low_quality, is_held_out
from weirhouse.llm.sharding import assign_shards, write_shards
from weirhouse.llm.shingles import SimilarityConfig
from weirhouse.session import build_session
from weirhouse.sources.workspace import materialize, scratch_store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the non-holdout labels."""
    return drop_low_quality(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the documents to match the target source, language and topic proportions."""
    return sample_balanced(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document to a shard."""
    return assign_shards(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_store(spark) as store:
        for stage in upstream_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main(argv: list[str] | None = None) -> None:
    parser = ArgumentParser(description="Turn raw documents into training shards.")
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("shard_dir", help="a new folder for the shards")
    args = parser.parse_args(argv)
    write_shards(run(build_session(), args.data_dir), args.shard_dir)


if __name__ == "__main__":
    main()
