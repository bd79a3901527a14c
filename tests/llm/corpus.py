"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.rows import make_df

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "anchors check component count epoch found hash held_out kept label n_tokens n_words original path plan "
    "rank row_key salt salts scope scopes score set_id size spans token tokens use x"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "\u00a0",
    "one",
    "one",
    "Ünï 😀 \u0000 cödé ",
    "a\n\n b\t",
]


def make_documents(spark, pairs, n_partitions=3):
    """Build a documents DataFrame from (doc_id, text) tuples, optionally extended with language and source."""
    rows = [
        dict(
            zip(("doc_id", "text", "lang", "source"), pair), n_chars=len(pair[1] or "")
        )
        for pair in pairs
    ]
    df = make_df(
        spark,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
        rows,
    )
    return df.repartition(n_partitions)


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("the caller's")))


def edge_case_pairs(first_id=1000):
    """Return (doc_id, text) pairs covering the edge-case texts, a duplicate row, a duplicate id and null ids."""
    id_edge_cases = (
        (first_id + 4, "one"),
        (first_id + 4, "another text"),
        (None, "no id here"),
        (None, None),
    )
    return [*enumerate(EDGE_CASE_TEXTS, first_id), *id_edge_cases]


def random_words(
    seed,
    n_words,
    syllables=("ka", "to", "mi", "ru", "ne", "so", "va", "pu", "ze", "ho"),
):
    """Generate a reproducible list of random words."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def random_sentence(seed, n_words, *syllables):
    return " ".join(random_words(seed, n_words, *syllables))


def load_text_pairs(data_dir, table_name="documents"):
    """Load (id, text) pairs from a Parquet table, using its first column as the id."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(table[0].to_pylist(), table["text"].to_pylist()))
