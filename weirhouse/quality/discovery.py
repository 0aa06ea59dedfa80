"""Infer candidate keys, foreign keys and quality checks that the schemas do not declare."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from weirhouse.functions.columns import quoted
from weirhouse.operators.candidate_keys import find_minimal_keys
from weirhouse.operators.checks import (
    Check,
    DistinctInSet,
    MinBetween,
    RowCountBetween,
    Unique,
)
from weirhouse.operators.frames import inline_table, union_all
from weirhouse.quality.profile import profile_columns
from weirhouse.session import run_concurrently
from weirhouse.shop import (
    AUDITED_TABLES,
    CHECK_DEFINITION_SCHEMA,
    SCHEMAS,
    ShopDataset,
    get_full_table_name,
)

ID_TYPES = ("string", "bigint")
# Each ID column uses one bit of a 64-bit mask.
MAX_ID_COLUMNS = 63


def infer_foreign_keys(
    tables: Mapping[str, DataFrame], min_match_ratio: float = 0.9
) -> DataFrame:
    """Find cross-table column pairs where at least `min_match_ratio` of the child's values match.

    `found_share` is the fraction of distinct child values present in the parent, and `used_share`
    is the fraction of distinct parent values they cover. Small integer ranges overlap by chance, so
    assess candidates using both ratios and `child_values`. One shuffle builds a bitmask of the
    columns containing each value, and counting the masks compares all columns without any joins.
    """
    columns = [
        (t, c)
        for t, df in tables.items()
        for c, dtype in df.dtypes
        if dtype in ID_TYPES
    ]
    if len(columns) > MAX_ID_COLUMNS:
        raise ValueError(
            f"choose at most {MAX_ID_COLUMNS} text and bigint columns to compare"
        )

    def unpivot_id_columns(table: str) -> DataFrame:
        struct_exprs = (
            f"struct({1 << bit}L AS holder, CAST({quoted(name)} AS string) AS value)"
            for bit, (source_table, name) in enumerate(columns)
            if source_table == table
        )
        return (
            tables[table]
            .selectExpr(f"inline(array({', '.join(struct_exprs)}))")
            .dropna()
        )

    column_indices = F.filter(
        F.lit(list(range(len(columns)))), lambda bit: F.getbit("holders", bit) == 1
    )
    child = F.col("child")
    parent = F.col("parent")
    overlap = F.col("shared_values")
    table_names, column_names = (F.lit(list(names)) for names in zip(*columns))
    # A column's largest overlap is with itself, so the maximum equals its distinct count.
    child_cardinality, parent_cardinality = (
        F.max(overlap).over(Window.partitionBy(c)) for c in (child, parent)
    )
    return (
        union_all(map(unpivot_id_columns, {table for table, _ in columns}))
        .groupBy("value")
        .agg(F.bit_or("holder").alias("holders"))
        .groupBy("holders")
        .count()
        .withColumn("child", F.explode(column_indices))
        .withColumn("parent", F.explode(column_indices))
        .groupBy(child, parent)
        .agg(F.sum("count").alias("shared_values"))
        .select(
            table_names[child].alias("child_table"),
            column_names[child].alias("child_column"),
            table_names[parent].alias("parent_table"),
            column_names[parent].alias("parent_column"),
            child_cardinality.alias("child_values"),
            (overlap / child_cardinality).alias("found_share"),
            (overlap / parent_cardinality).alias("used_share"),
        )
        .filter(F.col("child_table") != F.col("parent_table"))
        .filter(F.col("found_share") >= min_match_ratio)
    )


@dataclass(frozen=True)
class SuggestionRules:
    """Heuristics that classify a column by its name suffix first, then by its cardinality.

    ID columns get a uniqueness check if they are currently unique. IDs and free text keep gaining
    new values, so they never get an allowed-values check, even at low cardinality. Other string
    columns get one if each value occurs at least `least_uses` times on average and the set is small
    enough for manual review (at most `longest_list` values).
    """

    id_words: Collection[str] = ("id", "key", "uuid", "sku")
    free_text_words: Collection[str] = (
        "title",
        "message",
        "text",
        "comment",
        "name",
        "city",
    )
    least_uses: float = 10
    longest_list: int = 1000

    def is_id(self, name: str) -> bool:
        return _column_suffix(name) in self.id_words

    def is_code(self, profile: Row) -> bool:
        is_unbounded = _column_suffix(profile.column_name) in (
            *self.id_words,
            *self.free_text_words,
        )
        max_distinct = min(
            (profile.row_count - profile.null_count) / self.least_uses,
            self.longest_list,
        )
        return (
            not is_unbounded
            and profile.max_length is not None
            and profile.distinct_count <= max_distinct
        )


def _column_suffix(name: str) -> str:
    return name.lower().rpartition("_")[2]


def infer_checks(
    df: DataFrame, rules: SuggestionRules = SuggestionRules()
) -> Iterator[Check]:
    """Yield checks that the table currently passes and that would catch row loss or data drift."""
    profile = sorted(
        profile_columns(df).collect(), key=lambda stats: df.columns.index(stats[0])
    )
    categorical_columns = [
        stats.column_name for stats in profile if rules.is_code(stats)
    ]
    # Safe to collect: the profile shows that these columns have low cardinality.
    value_set_exprs = (
        F.sort_array(F.collect_set(quoted(name))).alias(name)
        for name in categorical_columns
    )
    value_sets = (
        df.agg(*value_set_exprs).first().asDict() if categorical_columns else {}
    )

    yield RowCountBetween(float(profile[0].row_count * 9 // 10))
    for stats in profile:
        name = stats.column_name
        if (
            rules.is_id(name)
            and 0 < stats.distinct_count == stats.row_count - stats.null_count
        ):
            yield Unique(name)
        if name in value_sets:
            yield DistinctInSet(name, value_sets[name])
        if stats.min_number is not None and stats.min_number >= 0:
            yield MinBetween(name, 0.0)


def discover_candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimal column sets that uniquely identify each audited table's distinct rows."""
    shop = ShopDataset(spark, data_dir)
    results = run_concurrently(
        spark, lambda name: find_minimal_keys(shop[name]), AUDITED_TABLES
    )
    report = [
        (get_full_table_name(name), ",".join(key), len(key), result.distinct_rows)
        for name, result in zip(AUDITED_TABLES, results)
        for key in result.keys
    ]
    schema = (
        "table_name string, key_columns string, column_count int, distinct_rows bigint"
    )
    return inline_table(spark, report, schema)


def discover_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely foreign keys across the nine raw tables, based on value overlap."""
    shop = ShopDataset(spark, data_dir)
    return infer_foreign_keys(
        {get_full_table_name(name): shop[name] for name in SCHEMAS}
    )


def suggest_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate draft suites for the six unaudited raw tables, as check_definitions rows."""
    shop = ShopDataset(spark, data_dir)
    table_names = [name for name in SCHEMAS if name not in AUDITED_TABLES]
    draft_suites = run_concurrently(
        spark, lambda name: list(infer_checks(shop[name])), table_names
    )
    checks = [
        (name, check)
        for name, suite in zip(table_names, draft_suites)
        for check in suite
    ]
    definitions = [
        (
            check_id,
            f"{name}_draft",
            get_full_table_name(name),
            check.check_type,
            check.column_name,
        )
        + tuple(
            getattr(check, attr, None)
            for attr in ("min_value", "max_value", "value_set")
        )
        for check_id, (name, check) in enumerate(checks, start=1)
    ]
    return inline_table(spark, definitions, CHECK_DEFINITION_SCHEMA)
