"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators.frames import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Output and intermediate column names used by the operators, added to inputs to expose collisions.
CONFLICTING_COLUMNS = """score predicted kept size name count value parts place lines removed_lines row start
    length ids offset label draw copies target clean_text n_words bucket spans host vote""".split()


def make_prose(seed: int, num_words: int = 60, vocab_size: int = 3000) -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(seed)
    words = [_make_word(rng.randrange(vocab_size)) for _ in range(num_words)]
    return " ".join(
        word + "." * (i % 9 == 8 or i == num_words - 1) for i, word in enumerate(words)
    )


def _make_word(word_id: int) -> str:
    return "".join(
        "ba de fi go ku la me ni po ru".split()[int(digit)] for digit in str(word_id)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with out-of-vocabulary words."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents(
    spark: SparkSession, texts, source_fn=lambda doc_id: "web"
) -> DataFrame:
    """Build a documents DataFrame from a list of texts or a dict of texts keyed by ID.

    The result has three partitions and extra conflicting columns that operators must ignore.
    """
    pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return with_conflicting_columns(
        create_local_df(
            spark,
            [(i, text, None, source_fn(i), None) for i, text in pairs],
            DOCUMENTS_SCHEMA,
        )
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with three identical rows, an ID with two texts, a null ID and an ID-only row."""
    rows = [(1, make_prose(1), "en", "web", 1)] * 3 + [
        (2, "a", None, "web", None),
        (2, make_prose(1), None, "web", None),
        (None, make_prose(1), "en", "web", 1),
        (3, None, None, None, None),
    ]
    return with_conflicting_columns(create_local_df(spark, rows, DOCUMENTS_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in CONFLICTING_COLUMNS)
    ).repartition(3)


def make_labels(spark: SparkSession, labels) -> DataFrame:
    return create_local_df(spark, list(enumerate(labels)), "doc_id long, label int")
