"""Extract the main text of web pages by classifying DOM nodes with boosted trees.

The model predicts the log odds that each node contains main text. Thresholding each node
independently could keep a paragraph inside a dropped sidebar, so the decoder instead selects the
highest-scoring set of nodes that includes the ancestors of every selected node.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from tickloom.llm.boosting import BoostedTrees, fit_boosted_trees
from tickloom.llm.dom import KIND_IDS, parse_page
from tickloom.llm.dom_features import DomForest, compute_node_features
from tickloom.llm.page_layouts import random_page
from tickloom.llm.ragged import split_batches_by_size
from tickloom.llm.text import null_to_empty

BLOCK_SEPARATOR = "\n\n"

_BATCH_BYTES = 1 << 20


def fit_extractor(
    pages: DataFrame,
    sample_pages: int = 200,
    layouts: int = 2_400,
    nodes_per_page: int = 200,
) -> BoostedTrees:
    """Train a main text classifier on a sample of ``pages`` plus ``layouts`` synthetic pages.

    A sampled page is used for training if it is manually labelled (see ``dom.LABEL_ATTRIBUTE``) or
    has exactly one ``article`` outside of boilerplate; other pages are skipped. The training set is
    bounded by sampling at most ``sample_pages`` distinct pages and at most ``nodes_per_page`` nodes
    per page. If ``pages`` is empty, the model is trained on the synthetic pages only.
    """

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "html", _BATCH_BYTES):
            forest = _parse_pages(batch["html"])
            labels, is_usable = _derive_node_labels(forest)
            by_page = np.split(
                np.column_stack([labels, compute_node_features(forest)]),
                forest.roots[1:],
            )
            sampled = [
                np.random.default_rng(0).permutation(r)[:nodes_per_page]
                for r in by_page
            ]
            columns = {
                "rows": list(map(len, sampled)),
                "values": [r.tobytes() for r in sampled],
            }
            yield pa.record_batch({"seed": batch["seed"], **columns}).filter(is_usable)

    @arrow_udf("binary")
    def generate_pages(seeds: pa.Array) -> pa.Array:
        return pa.array(map(random_page, seeds.to_pylist()), pa.binary())

    spark = pages.sparkSession
    html = null_to_empty("html").cast("binary").alias("html")
    seeded = pages.select(xxhash64("html").alias("seed"), html)
    candidates = seeded.filter(
        pmod("seed", lit(max(pages.count(), 1))) < 2 * sample_pages
    )
    sample = candidates.distinct().orderBy("seed").limit(sample_pages)
    synthetic = spark.range(layouts).select("id", generate_pages("id"))
    examples = sample.union(synthetic).mapInArrow(
        featurize_batches, "seed long, rows long, values binary"
    )
    packed_rows = sorted(examples.collect())
    training_data = np.vstack(
        [np.frombuffer(data, np.float32).reshape(n, -1) for _, n, data in packed_rows]
    )
    return fit_boosted_trees(training_data[:, 1:].copy(), training_data[:, 0] > 0)


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row's ``html``, without a shuffle.

    The text consists of the kept blocks in document order, separated by blank lines. Null or empty
    HTML, or a page without an article, produces an empty string. Long, deeply nested and malformed
    pages are parsed in full, in linear time. A node with a score of exactly zero is dropped.
    Duplicate rows and null ids or URLs are preserved. Other columns are ignored, and empty input
    produces empty output.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "html", _BATCH_BYTES):
            forest = _parse_pages(batch["html"])
            keep_mask = decode_tree(
                forest.parent, model.log_odds(compute_node_features(forest))
            )
            blocks = [
                node.text if is_kept else ""
                for node, is_kept in zip(forest.nodes, keep_mask)
            ]
            texts = [
                BLOCK_SEPARATOR.join(filter(None, blocks[start:end]))
                for start, end in pairwise([*forest.roots, len(blocks)])
            ]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    html = null_to_empty("html").cast("binary").alias("html")
    inputs = pages.select(col("page_id").cast("long"), "url", html)
    return inputs.mapInArrow(extract_batches, "page_id long, url string, text string")


def decode_tree(parents: np.ndarray, log_odds: np.ndarray) -> list[bool]:
    """Return the most likely keep mask in which no node is kept without its parent.

    Parents must precede their children, and a root is its own parent. A bottom-up pass adds each
    subtree's gain to its parent if it is positive; a top-down pass then keeps the nodes that have a
    positive gain and a kept parent.
    """
    parents = parents.tolist()
    gains = log_odds.tolist()
    for node in reversed(range(len(parents))):
        if gains[node] > 0 and parents[node] != node:
            gains[parents[node]] += gains[node]
    keep_mask = [gain > 0 for gain in gains]
    for node, parent in enumerate(parents):
        keep_mask[node] &= keep_mask[parent]
    return keep_mask


def _parse_pages(html_pages: pa.Array) -> DomForest:
    return DomForest(
        [parse_page(html.decode(errors="replace")) for html in html_pages.to_pylist()]
    )


def _derive_node_labels(forest: DomForest) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each node contains main text, and whether each page is usable for training."""
    manual_labels = np.array([node.label for node in forest.nodes])
    is_labelled = forest.total(np.not_equal(manual_labels, None)) > 0
    outside_boilerplate = ~forest.is_clutter()[forest.nearest(forest.is_clutter())]
    is_article = (forest.kind == KIND_IDS["article"]) & outside_boilerplate
    in_article = is_article[forest.nearest(is_article)] & outside_boilerplate
    is_main = np.where(is_labelled[forest.root], manual_labels.astype(bool), in_article)
    is_usable = is_labelled | (forest.total(is_article) == 1)
    return forest.total(is_main & (forest.chars > 0)) > 0, is_usable[forest.roots]
