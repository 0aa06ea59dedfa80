"""Sample a corpus to match target token distributions over several attributes at once.

Reweighting by source alone would skew the language distribution, and vice versa. Iterative
proportional fitting, or raking (Deming and Stephan, 1940), scales the token totals of each attribute
combination to each marginal in turn until all are met. A combination's fitted weight is the sampling
probability of its documents. Totals and targets remain DataFrames, so attributes can have any
cardinality. Documents are shuffled only if there are too many combinations to broadcast.

A cell is a combination with a positive token count. It belongs to one category of each attribute.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.columns import sum_or_zero, unique_column_name
from weirhouse.llm.corpus import read_table
from weirhouse.llm.words import apply_text_udf, tokenize
from weirhouse.operators.frames import inline_table, union_all, union_labelled
from weirhouse.operators.skew import lookup_join
from weirhouse.sources.workspace import materialize, materialized, scratch_store

# Relative weights for an attribute's values: either a DataFrame of `value` and `weight`, where null
# is a regular value, or a mapping, where the None key covers null and all unlisted values.
Weights = DataFrame | Mapping[str | None, float]
Targets = Mapping[str, Weights]

# Maximum number of cells to rake in memory in one task. Larger inputs use joins, with the same result.
CELLS_FOR_ONE_TASK = 1_000_000
MAX_ITERATIONS = 500
CONVERGENCE_TOLERANCE = 1e-9
NUM_TOPICS = 8
CONTENT_WORD_BYTES = 5
EXPONENT = 0.5
TOKEN_SHARE = 0.5


def tokens_and_topic(num_topics: int = NUM_TOPICS) -> Column:
    """Compute `n_tokens` and a lexical `topic` for each text, for corpora that lack both.

    Tokens are whitespace-separated words. Words are hashed into `num_topics` buckets, and the topic
    is the most frequent bucket among the text's longer words, or 0 if it has none.
    """

    def profile_texts(texts: pa.Array) -> pa.Array:
        words = tokenize(pc.ascii_lower(texts))
        bins = words.owners() * num_topics + (
            words.hashes % np.uint64(num_topics)
        ).astype(np.int64)
        counts = np.bincount(
            bins, words.byte_lengths >= CONTENT_WORD_BYTES, len(texts) * num_topics
        )
        fields = np.diff(words.bounds), counts.reshape(-1, num_topics).argmax(axis=1)
        return pa.StructArray.from_arrays(fields, ["n_tokens", "topic"])

    return apply_text_udf(profile_texts, "struct<n_tokens: bigint, topic: bigint>")


def compute_tempered_targets(
    rows: DataFrame, attributes: Sequence[str], exponent: float
) -> Targets:
    """Weight each value by its total `n_tokens` raised to `exponent` (1 is proportional, 0 uniform).

    Every value with a positive token count gets its own weight, including null.
    """
    targets = {}
    for attribute in attributes:
        by_value = rows.groupBy(F.col(attribute).cast("string").alias("value"))
        totals = by_value.agg(F.sum("n_tokens").alias("tokens")).filter(
            F.col("tokens") > 0
        )
        targets[attribute] = totals.select(
            "value", (F.col("tokens") ** exponent).alias("weight")
        )
    return targets


def _null_safe_key(value: Column) -> Column:
    """Wrap a value in a struct so that nulls match when it is used as a join key."""
    return F.struct(value.cast("string").alias("value"))


def _category_key_names(targets: Targets) -> list[str]:
    return [f"category_{index}" for index in range(len(targets))]


def _cell(targets: Targets) -> Column:
    """Build a row's cell key: a struct with its category for each attribute."""
    categories = []
    for key, (attribute, weights) in zip(_category_key_names(targets), targets.items()):
        value = F.col(attribute).cast("string")
        if isinstance(weights, Mapping):
            listed_values = F.lit([v for v in weights if v is not None]).cast(
                "array<string>"
            )
            value = F.when(F.array_contains(listed_values, value), value)
        categories.append(_null_safe_key(value).alias(key))
    return F.struct(*categories)


def _compute_token_targets(
    cells: DataFrame, key: str, weights: Weights, token_share: float
) -> DataFrame:
    """Compute the `available` and target (`wanted`) token counts per category of one attribute."""
    if isinstance(weights, Mapping):
        non_null_pairs = [
            (str(value), weight)
            for value, weight in weights.items()
            if value is not None
        ]
        pairs = [(None, weights.get(None, 0)), *non_null_pairs]
        weights = inline_table(cells.sparkSession, pairs, "value string, weight double")
    weights = weights.select(_null_safe_key(F.col("value")).alias(key), "weight")
    sums = sum_or_zero("tokens").cast("double"), sum_or_zero("weight").cast("double")
    totals = union_all([cells.select(key, "tokens"), weights]).groupBy(key).agg(*sums)
    totals = materialize(totals.toDF(key, "available", "weight"))
    weight = F.when(F.col("available") > 0, F.col("weight")).otherwise(0.0)
    total_tokens, total_weight, has_negative = totals.agg(
        sum_or_zero("available"), sum_or_zero(weight), F.bool_or(F.col("weight") < 0)
    ).first()
    if has_negative:
        raise ValueError("no weight may be negative")
    target_tokens = weight / (total_weight or 1) * token_share * total_tokens
    return totals.select(key, "available", target_tokens.alias("wanted"))


def rake(
    tokens: np.ndarray,
    categories: Sequence[np.ndarray],
    token_targets: Sequence[np.ndarray],
) -> np.ndarray:
    """Compute each cell's sampling fraction so that the categories meet their `token_targets`.

    Fractions are capped at 1, and the other cells in a category compensate for saturated ones. If
    they cannot, the category falls short of its target. Raking converges when another iteration
    would repeat the last: each weight is unchanged, or only grows in a cell that stays saturated.
    """
    weights = np.ones(len(tokens))
    fractions = np.ones(len(tokens))
    for _ in range(MAX_ITERATIONS):
        prev_weights, saturated = weights, weights >= 1
        for category, target in zip(categories, token_targets):
            marginal = np.bincount(category, tokens * fractions, len(target))
            factor = np.divide(
                target, marginal, out=np.ones(len(target)), where=marginal > 0
            )
            weights = np.minimum(weights * factor[category], 1 / CONVERGENCE_TOLERANCE)
            fractions = np.minimum(weights, 1)
            saturated &= weights >= 1
        delta = np.where(
            saturated, prev_weights - weights, np.abs(prev_weights - weights)
        )
        if (delta <= CONVERGENCE_TOLERANCE * prev_weights).all():
            break
    return fractions


def _rake_in_one_task(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize the cells with their raked `probability`. Requires a `{key}_wanted` column per key."""

    def rake_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches)
        categories = []
        token_targets = []
        for key in keys:
            values = pc.struct_field(table[key], "value")
            categories.append(pc.index_in(values, pc.unique(values)).to_numpy())
            _, first_indices = np.unique(categories[-1], return_index=True)
            token_targets.append(table[f"{key}_wanted"].to_numpy()[first_indices])
        fractions = rake(table["tokens"].to_numpy(), categories, token_targets)
        yield from table.append_column("probability", pa.array(fractions)).to_batches()

    schema = cells.withColumn("probability", F.lit(0.0)).schema.toNullable()
    return materialize(
        cells.repartition(1)
        .sortWithinPartitions(keys)
        .mapInArrow(rake_partition, schema)
    )


def _rake_across_tasks(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rake any number of cells by running each step of `rake` as one aggregation and one join."""
    columns = cells.columns
    weight = F.col("weight")
    prev_weight = F.col("before")
    fraction = F.least(weight, F.lit(1.0))
    scaled = F.least(
        weight * F.coalesce("factor", F.lit(1.0)), F.lit(1 / CONVERGENCE_TOLERANCE)
    )
    delta = F.when(F.col("used_up"), prev_weight - weight).otherwise(
        F.abs(prev_weight - weight)
    )
    with ExitStack() as stack:
        cells = stack.enter_context(
            materialized(cells.withColumn("weight", F.lit(1.0)))
        )
        for _ in range(MAX_ITERATIONS):
            cells = cells.withColumns({"before": weight, "used_up": weight >= 1})
            for key in keys:
                factor = F.try_divide(
                    F.max(f"{key}_wanted"), F.sum(F.col("tokens") * fraction)
                )
                factors = cells.groupBy(key).agg(factor.alias("factor"))
                # Release the previous copy of the cells as soon as the next one is materialized.
                with stack.pop_all(), materialized(factors) as factors:
                    cells = (
                        lookup_join(cells, factors, key)
                        .withColumn("weight", scaled)
                        .drop("factor")
                    )
                    cells = cells.withColumn(
                        "used_up", F.col("used_up") & (weight >= 1)
                    )
                    cells = stack.enter_context(materialized(cells))
            if cells.filter(delta > CONVERGENCE_TOLERANCE * prev_weight).isEmpty():
                break
        return materialize(cells.select(*columns, fraction.alias("probability")))


@dataclass(frozen=True)
class Mixture:
    """Calibrated sampling probabilities.

    `marginals` holds the available, wanted and expected token counts per attribute and value, which
    reveals any target that the corpus cannot meet.
    """

    targets: Targets
    probabilities: DataFrame
    marginals: DataFrame

    def draw(self, rows: DataFrame, sampling_key: Column, seed: int = 0) -> DataFrame:
        """Add each row's sampling `probability` and a `sampled` flag.

        Sampling hashes `sampling_key` and `seed`, so it is deterministic across retries and reruns,
        and duplicate rows get the same result. Combinations with no tokens have probability 0.
        """
        cell_col = unique_column_name(rows, "cell")
        rows = rows.withColumn(cell_col, _cell(self.targets)).drop("probability")
        rows = lookup_join(
            rows, self.probabilities.toDF(cell_col, "probability"), cell_col
        )
        rows = rows.withColumn(
            "probability", F.coalesce("probability", F.lit(0.0))
        ).drop(cell_col)
        uniform = (
            F.shiftrightunsigned(F.xxhash64(sampling_key, F.lit(seed)), 11) / 2.0**53
        )
        return rows.withColumn("sampled", uniform < F.col("probability"))


def calibrate(rows: DataFrame, targets: Targets, token_share: float) -> Mixture:
    """Rake the `n_tokens` of `rows` to `targets`, for a sample with `token_share` of all tokens.

    Values without a weight are excluded from the sample. The weight of a value with no tokens is
    redistributed proportionally to the others. Null token counts are treated as 0.
    """
    if not targets:
        raise ValueError("the targets must name at least one attribute")
    if not 0 < token_share <= 1:
        raise ValueError("token_share must be above 0 and at most 1")
    keys = _category_key_names(targets)
    token_targets = {}
    totals = rows.groupBy(_cell(targets).alias("cell")).agg(
        F.sum("n_tokens").alias("tokens")
    )
    with scratch_store(rows.sparkSession) as store:
        cells = totals = store(
            totals.filter(F.col("tokens") > 0).select("cell.*", "tokens")
        )
        for key, weights in zip(keys, targets.values()):
            token_targets[key] = _compute_token_targets(
                totals, key, weights, token_share
            )
            target_lookup = token_targets[key].select(
                key, F.col("wanted").alias(f"{key}_wanted")
            )
            cells = lookup_join(cells, target_lookup, key, measured_on=totals)
        fits_one_task = totals.count() <= CELLS_FOR_ONE_TASK
        cells = (_rake_in_one_task if fits_one_task else _rake_across_tasks)(
            cells, keys
        )

    marginals = {}
    agg_exprs = [
        sum_or_zero(name).alias(name) for name in ("available", "wanted", "expected")
    ]
    for key, attribute in zip(keys, targets):
        expected = cells.select(
            key, (F.col("tokens") * F.col("probability")).alias("expected")
        )
        by_value = union_all([token_targets[key], expected]).groupBy(
            F.col(key)["value"].alias("value")
        )
        marginals[attribute] = by_value.agg(*agg_exprs)
    probabilities = cells.select(F.struct(*keys).alias("cell"), "probability")
    return Mixture(targets, probabilities, union_labelled("attribute", marginals))


def _draw_balanced_sample(
    docs: DataFrame, exponent: float, token_share: float, seed: int
) -> DataFrame:
    """Return each row as a `document` struct with its attributes, probability and `sampled` flag."""
    profiled = docs.select(
        F.struct("*").alias("document"),
        "source",
        "lang",
        tokens_and_topic().alias("profile"),
    ).select("document", "source", "lang", "profile.*")
    attributes = ["source", "lang", "topic"]
    totals = profiled.groupBy(*attributes).agg(F.sum("n_tokens").alias("n_tokens"))
    with materialized(totals) as totals:
        mixture = calibrate(
            totals, compute_tempered_targets(totals, attributes, exponent), token_share
        )
    return mixture.draw(profiled, F.struct("document.doc_id", "document.text"), seed)


def sample_balanced(
    docs: DataFrame,
    exponent: float = EXPONENT,
    token_share: float = TOKEN_SHARE,
    seed: int = 0,
) -> DataFrame:
    """Sample `docs` to balance sources, languages and topics, preserving all columns.

    A null source or language is treated as a regular value. Null and empty texts have no tokens and
    are sampled at the same rate as the other documents in their combination, or dropped if there
    are no others. Duplicate rows are either all kept or all dropped.
    """
    flagged = _draw_balanced_sample(docs, exponent, token_share, seed)
    return flagged.filter("sampled").select("document.*")


def balanced_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document sampling results, targeting half the tokens with square-root weights."""
    flagged = _draw_balanced_sample(
        read_table(spark, data_dir, "documents"), EXPONENT, TOKEN_SHARE, seed=0
    )
    return flagged.select("document.doc_id", *flagged.drop("document").columns)
