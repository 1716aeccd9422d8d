"""Vectorised feature extraction for all nodes of a forest."""

import numpy as np

from rungwise.llm.extraction.dom import HINTS, KINDS, PAGE, TEXT, Forest
from rungwise.llm.ragged import lengths_to_bounds, parent_indices, run_bounds

_CONTENT_HINT_BIT = 1 << list(HINTS).index("content")


class Tree:
    """Columnar representation of a ``Forest`` as NumPy arrays."""

    def __init__(self, forest: Forest):
        columns = np.array(forest.nodes, np.int64).reshape(-1, 6).T.copy()
        (
            self.parents,
            self.kinds,
            self.hints,
            self.chars,
            self.linked,
            self.site_texts,
        ) = columns
        self.ends = np.array(forest.ends, np.int64)
        self.page_bounds = np.append(np.flatnonzero(self.kinds == PAGE), len(self.ends))
        self.pages = parent_indices(np.diff(self.page_bounds))
        self.roots = self.page_bounds[self.pages]

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = lengths_to_bounds(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.ends, values, len(values) + 1)[:-1])

    def before(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the nodes that precede each node in its page."""
        prefix_sums = lengths_to_bounds(values)
        return prefix_sums[:-1] - prefix_sums[self.roots]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self where ``mask`` is true, falling back to the page root."""
        ancestors = np.where(mask, np.arange(len(mask)), self.parents)
        while ((next_ancestors := ancestors[ancestors]) != ancestors).any():
            ancestors = next_ancestors
        return ancestors


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _sibling_features(
    tree: Tree, chars: np.ndarray, link_density: np.ndarray
) -> dict[str, np.ndarray]:
    group_keys = np.where(tree.kinds == PAGE, -1 - tree.parents, tree.parents)
    order = np.argsort(group_keys, kind="stable")
    bounds = run_bounds(group_keys[order])
    rank = np.argsort(order)
    group_ids = parent_indices(np.diff(bounds))[rank]
    n_before = rank - bounds[group_ids]
    n_after = bounds[group_ids + 1] - 1 - rank
    kind_keys = group_ids * len(KINDS) + tree.kinds
    features = {
        "elder siblings": n_before,
        "younger siblings": n_after,
        "siblings of its kind": np.bincount(kind_keys)[kind_keys],
    }
    for kind in ("paragraph", "title"):
        features[f"siblings that are a {kind}"] = np.bincount(
            group_ids, tree.kinds == list(KINDS).index(kind)
        )[group_ids]
    for side, has_sibling, step in (
        ("previous", n_before > 0, -1),
        ("next", n_after > 0, 1),
    ):
        sibling = order[rank + step * has_sibling]
        features[f"{side} sibling's characters"] = np.where(
            has_sibling, chars[sibling], -1
        )
        features[f"{side} sibling's link density"] = np.where(
            has_sibling, link_density[sibling], -1
        )
    return features


def build_node_features(tree: Tree) -> np.ndarray:
    """Build the feature matrix, of shape ``(n_features, n_nodes)``."""
    is_kind = {kind: tree.kinds == index for index, kind in enumerate(KINDS)}
    chars = tree.below(tree.chars)
    non_link_chars = tree.below(tree.chars - tree.linked)
    n_nodes = tree.ends - np.arange(len(chars))
    n_titles = tree.below(is_kind["title"])
    subtree_features = {
        "characters": chars,
        "link density": 1 - _safe_ratio(non_link_chars, chars),
        "characters per node": chars / n_nodes,
        "runs of text": tree.below(tree.kinds == TEXT),
        "share of the page's prose": _safe_ratio(
            non_link_chars, non_link_chars[tree.roots]
        ),
        "titles": n_titles,
        "share of site wording": _safe_ratio(
            tree.below(tree.chars * tree.site_texts), chars
        ),
    }
    features = {**subtree_features, **is_kind, "depth": tree.above(np.ones(len(chars)))}

    # Position is uninformative for a node with all of its parent's text, so use the outermost node with the same text.
    outermost = tree.nearest(chars < chars[tree.parents])
    container = tree.parents[outermost]
    sibling_features = _sibling_features(tree, chars, subtree_features["link density"])
    features |= {name: values[outermost] for name, values in sibling_features.items()}
    features |= {
        f"container's {name}": values[container]
        for name, values in subtree_features.items()
    }
    features["share of the container"] = _safe_ratio(chars, chars[container])
    for kind in ("paragraph", "title", "heading", "quotation", "item"):
        features[f"in a {kind}"] = tree.above(is_kind[kind]) > 0

    title_ancestor = tree.nearest(n_titles > 0)
    features |= {
        "place in the page": _safe_ratio(tree.before(tree.chars), chars[tree.roots]),
        "earlier titles": tree.before(is_kind["title"]),
        "later titles": n_titles[tree.roots] - tree.before(is_kind["title"]),
        "steps to a title's ancestor": features["depth"][outermost]
        - features["depth"][title_ancestor],
        "links outside a title's ancestor": (chars - non_link_chars)[tree.roots]
        - (chars - non_link_chars)[title_ancestor],
    }

    features["outermost is a paragraph"] = is_kind["paragraph"][outermost]
    text_nodes = np.flatnonzero(is_kind["text"])
    starts_with_boilerplate = np.append(tree.site_texts[text_nodes], 0)[
        np.searchsorted(text_nodes, np.arange(len(chars)))
    ]
    is_untitled_section = (n_titles == 0) & (chars < chars[tree.roots])
    features["under a caption of the site"] = tree.above(
        starts_with_boilerplate * is_untitled_section
    )
    features["paragraphs beside the title"] = np.bincount(
        tree.parents, is_kind["paragraph"], len(chars)
    )[title_ancestor]

    # Ignore boilerplate hints on page wrappers, such as a node that contains the title and most of the page's nodes.
    # There, a hint like class="has-sidebar" describes the whole page rather than the node.
    is_page_wrapper = (n_titles > 0) & (2 * n_nodes > n_nodes[tree.roots]) | (
        chars == chars[tree.roots]
    ) & (n_nodes > 10)
    hints = np.where(is_page_wrapper, tree.hints & _CONTENT_HINT_BIT, tree.hints)
    features |= {
        f"under a hint of {region}": tree.above(hints >> bit & 1)
        for bit, region in enumerate(HINTS)
    }
    features["under any hint of boilerplate"] = tree.above(hints > _CONTENT_HINT_BIT)
    features["holds content hints"] = tree.below(hints == _CONTENT_HINT_BIT)
    features["content hints in the page"] = features["holds content hints"][tree.roots]
    for region, has_hint in (
        ("content", tree.hints == _CONTENT_HINT_BIT),
        ("boilerplate", tree.hints > _CONTENT_HINT_BIT),
    ):
        ancestor = tree.nearest(has_hint)
        for name in ("share of the page's prose", "titles"):
            features[f"{name} under the hint of {region}"] = np.where(
                has_hint[ancestor], subtree_features[name][ancestor], -1
            )
    return np.array(list(features.values()), np.float32)
