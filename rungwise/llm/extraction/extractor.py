"""Train a node classifier on labelled pages and use it to extract the main text from HTML."""

from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rungwise.functions.syntax import to_columns
from rungwise.llm.batches import map_batches, struct_array, with_arrow_udf_columns
from rungwise.llm.extraction.boosting import BoostedTrees, fit_boosted_trees
from rungwise.llm.extraction.dom import TEXT, Forest
from rungwise.llm.extraction.features import Tree, build_node_features
from rungwise.llm.ragged import list_array
from rungwise.llm.rows import clean_text


def _parse_pages(pages: pa.Array) -> tuple[Tree, list[str]]:
    forest = Forest()
    for html in pages.to_pylist():
        forest.add_page(html)
    return Tree(forest), forest.texts


def select_content_nodes(tree: Tree, log_odds: np.ndarray) -> np.ndarray:
    """Return a mask of the most likely set of nodes in which every selected node's parent is also selected.

    A bottom-up pass computes each node's gain as its log odds plus the positive gains of its children. A top-down pass
    selects a node if its gain and those of all its ancestors are positive. A low-scoring wrapper is therefore kept when
    its paragraphs score well, while a plausible paragraph inside a rejected sidebar is dropped.
    """
    gains = log_odds.tolist()
    parents = tree.parents.tolist()
    for node in reversed(range(len(gains))):
        if gains[node] > 0 and parents[node] != node:
            gains[parents[node]] += gains[node]
    return tree.above(np.array(gains) <= 0) == 0


def _label_nodes(batch: pa.RecordBatch) -> pa.RecordBatch:
    tree, texts = _parse_pages(batch["html"])
    main_blocks = [
        set(main_text.split("\n")) for main_text in batch["main_text"].to_pylist()
    ]
    is_main = np.array(
        [text in main_blocks[page] for text, page in zip(texts, tree.pages)], bool
    ) & (tree.kinds == TEXT)
    features = build_node_features(tree)
    return pa.record_batch(
        {
            "page": batch["page"].take(tree.pages),
            "node": np.arange(len(texts)) - tree.roots,
            "features": list_array(
                features.T.ravel(), np.arange(len(texts) + 1) * len(features)
            ),
            "holds_main_text": tree.below(is_main) > 0,
        }
    )


def train_extractor(
    labelled_pages: DataFrame, max_nodes: int = 150_000, **boosting_params
) -> BoostedTrees:
    """Fit the node classifier on pages with ``html`` and ``main_text`` (one block per line) columns.

    At most ``max_nodes`` nodes, sampled by hash, are collected to the driver for training. Empty input yields a model
    that selects nothing.
    """
    pages_df = labelled_pages.selectExpr(
        "xxhash64(html) AS page",
        f"{clean_text('html')} AS html",
        f"{clean_text('main_text')} AS main_text",
    )
    schema = "page BIGINT, node BIGINT, features ARRAY<FLOAT>, holds_main_text BOOLEAN"
    nodes_df = map_batches(pages_df, _label_nodes, schema)
    sample = (
        nodes_df.orderBy(*to_columns("xxhash64(page, node)")).limit(max_nodes).toArrow()
    )
    if not sample.num_rows:
        return BoostedTrees([])
    features = (
        pc.list_flatten(sample["features"])
        .to_numpy()
        .reshape(sample.num_rows, -1)
        .T.copy()
    )
    return fit_boosted_trees(
        features, sample["holds_main_text"].to_numpy(), **boosting_params
    )


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add a ``text`` column with the main text of each page's ``html``, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed to single spaces, and the selected blocks
    are output in document order, one per line; ``<br>`` ends a block. Scripts, styles and hidden elements are always
    excluded. A null or empty page yields an empty string, and malformed or truncated HTML is parsed on a best-effort
    basis. Every row, including duplicates, is parsed in full and independently.
    """

    def extract_batch(html: pa.Array) -> pa.StructArray:
        tree, texts = _parse_pages(html)
        is_selected = (
            select_content_nodes(tree, model.log_odds(build_node_features(tree)))
            & (tree.kinds == TEXT)
        ).tolist()
        blocks = (
            compress(texts[start:stop], is_selected[start:stop])
            for start, stop in pairwise(tree.page_bounds)
        )
        return struct_array(text=pa.array(map("\n".join, blocks), pa.string()))

    return with_arrow_udf_columns(
        pages, clean_text("html"), extract_batch, "text STRING"
    )
