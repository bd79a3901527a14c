"""Main-text extraction (boilerplate removal) for web pages using shallow text features.

Each page is parsed into a flat list of text blocks. A decision tree classifies each block as content or
boilerplate from the word count and link density of the block and its neighbours (Kohlschütter, Fankhauser
and Nejdl, 2010), plus semantic markup where available.
"""

import csv
from collections.abc import Iterable, Mapping, Sequence
from importlib.resources import files
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.batches import Batches, map_batches
from scenelake.llm.decision_tree import Tree, predict, fit_tree
from scenelake.llm.html_blocks import Block, extract_text_blocks
from scenelake.llm.words import balanced_slices

FEATURES = (
    "page_marks_article",
    "in_article",
    "in_furniture",
    "link_density",
    "words",
    "heading",
    "previous_link_density",
    "previous_words",
    "next_link_density",
    "next_words",
)

_SENTINEL_BLOCK = Block("", 0, 0.0, False, "unmarked")


def extract_main_text(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Extract the main text from ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Content blocks are joined with newlines. ``tree`` defaults to a model trained on the bundled labels.
    Returns one row per input row without a shuffle, including duplicates and regardless of id. Null or empty
    pages and pages with no content yield an empty string. Other columns are ignored. Pages are never
    truncated, and empty input returns an empty DataFrame.
    """
    tree = train_block_tree(load_bundled_labels()) if tree is None else tree

    def extract_batch(batch: pa.RecordBatch) -> Batches:
        for rows in balanced_slices(batch["html"]):
            texts = pa.array(
                [extract_page_text(html.as_py(), tree) for html in batch["html"][rows]],
                pa.string(),
            )
            yield batch[rows].select(["page_id", "url"]).append_column("text", texts)

    pages = pages.select("page_id", "url", "html")
    extracted = map_batches(
        pages, extract_batch, pages.withColumnRenamed("html", "text").schema
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def extract_page_text(html: str | None, tree: Tree) -> str:
    blocks = extract_text_blocks(html)
    return "\n".join(
        block.text
        for block, row in zip(blocks, compute_block_features(blocks))
        if predict(tree, row)
    )


def compute_block_features(blocks: Sequence[Block]) -> list[tuple]:
    """Compute the :data:`FEATURES` for each block of a page."""
    has_article_markup = any(block.zone == "article" for block in blocks)
    padded = [_SENTINEL_BLOCK, *blocks, _SENTINEL_BLOCK]
    return [
        (has_article_markup, block.zone == "article", block.zone == "furniture")
        + (block.link_density, block.words, block.heading)
        + (
            prev_block.link_density,
            prev_block.words,
            next_block.link_density,
            next_block.words,
        )
        for prev_block, block, next_block in zip(padded, blocks, padded[2:])
    ]


def load_bundled_labels() -> list[dict]:
    """Load the bundled training set of hand-written, hand-labelled blocks from typical page layouts."""
    with files(__package__).joinpath("labelled_blocks.csv").open(
        encoding="utf-8"
    ) as csv_file:
        return list(csv.DictReader(csv_file))


def train_block_tree(
    labelled_blocks: Iterable[Mapping], max_depth: int = 6, min_leaf: int = 5
) -> Tree:
    """Train the block classifier on a small labelled dataset, grouped by page and in document order.

    Expects the columns ``page``, ``words``, ``link_words``, ``heading`` (0 or 1), ``zone`` and ``main`` (0
    or 1). Each page is augmented with a copy without article markup and a copy without any zone markup, so
    the tree learns to fall back on text features. Markup changes how those features should be interpreted,
    so the tree splits on it first.
    """
    features, labels = [], []
    for _, rows in groupby(labelled_blocks, key=lambda row: row["page"]):
        rows = list(rows)
        for enabled_zones in (("article", "furniture"), ("furniture",), ()):
            features += compute_block_features(
                [_block_from_label_row(row, enabled_zones) for row in rows]
            )
            labels += [int(row["main"]) == 1 for row in rows]
    feature_matrix = np.array(features, float).reshape(-1, len(FEATURES))
    initial_splits = [
        FEATURES.index("in_furniture"),
        FEATURES.index("page_marks_article"),
    ]
    return fit_tree(
        feature_matrix, np.array(labels, bool), max_depth, min_leaf, initial_splits
    )


def _block_from_label_row(row: Mapping, enabled_zones: Sequence[str]) -> Block:
    n_words = int(row["words"])
    zone = row["zone"] if row["zone"] in enabled_zones else "unmarked"
    return Block(
        "", n_words, int(row["link_words"]) / n_words, int(row["heading"]) == 1, zone
    )
