"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random

from pyspark.sql import functions as F

from weirhouse.operators.frames import inline_table

# Names that collide with the operators' internal columns, and names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key _key _row Hash block word0 cell digest set size count document address slot bucket depth "
    "matches edits rules profile statistics label payload entry _salt _hot_key _slices a.b"
).split()


def generate_text(seed, num_words=80, vocabulary=5000):
    rng = random.Random(seed)
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return " ".join(map(str, word_ids)).translate(
        str.maketrans("0123456789", "anetirosul")
    )


def apply_random_edits(text, num_edits, seed):
    """Return `text` with `num_edits` random word substitutions, deletions or insertions."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        new_word = f"x{rng.randrange(10**9)}"
        words[position] = rng.choice([new_word, "", f"{words[position]} {new_word}"])
    return " ".join(words)


def make_edge_case_rows():
    """Return rows covering null, empty and very long texts, null and reused IDs, and duplicates."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n"),
        (9004, "Word"),
        (9005, "word\u00a0joined 😀 ÉCOLE"),
        (9006, generate_text("long", 60_000)),
        (9007, "y" * 300_000),
        (9008, generate_text("repeated")),
        (9008, generate_text("repeated")),
        (9009, generate_text("reused id")),
        (9009, generate_text("its other text")),
        (None, generate_text("no id")),
        (None, generate_text("repeated")),
        (None, None),
    ]


def documents(spark, rows, schema="doc_id bigint, text string"):
    return inline_table(spark, rows, schema).repartition(3)


def with_conflicting_columns(df):
    extra_columns = [
        F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES
    ]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("key"), F.lit(1)).alias("metadata")
    )


def assert_extra_columns_preserved(result):
    """Assert that an Arrow table preserves the string columns from `with_conflicting_columns`."""
    assert len(set(result.schema.names)) == len(result.schema.names)
    for name in CONFLICTING_COLUMN_NAMES:
        assert set(result[name].to_pylist()) == {f"own {name}"}, name


def assert_no_python_udfs(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
