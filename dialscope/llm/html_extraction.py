"""Extract the main text of web pages using a graphical model over each page's DOM tree.

Every node has one of three states: *frame* (the elements wrapping the article), *content*, or *boilerplate*.
Parent-child potentials propagate evidence through the tree, so a long comment is classified with its section and a
two-word paragraph with its article. Text is kept if its marginal probability of being content exceeds 0.5.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, xxhash64

from dialscope.llm.batches import map_texts
from dialscope.llm.corpus import sanitize_text
from dialscope.llm.dom import ROLES, Forest, parse_pages
from dialscope.llm.labelled import top_k_hash_prefilter
from dialscope.llm.page_layouts import generate_synthetic_pages
from dialscope.llm.tree_model import TreeModel, Trees, build_trees, fit_tree_model

STATES = FRAME, CONTENT, BOILERPLATE = range(3)

SYNTHETIC_PAGE_COUNT = 1400

# Maximum page length for training. Extraction has no such limit.
MAX_TRAINING_PAGE_CHARS = 200_000

_VALUES_PER_FEATURE = len(ROLES) ** 2


def _argmax_per_page(forest: Forest, scores: np.ndarray) -> np.ndarray:
    """For each node, return the index of the first highest-scoring node on its page."""
    roots = np.flatnonzero(forest.depths == 0)
    best = np.flatnonzero(scores == np.maximum.reduceat(scores, roots)[forest.pages])
    return best[np.searchsorted(best, roots)][forest.pages]


def _relative_position(forest: Forest, reference: np.ndarray) -> np.ndarray:
    """Encode each node's relation to `reference`: self, ancestor, descendant, or preceding/following (sibling or not)."""
    nodes = np.arange(len(reference))
    is_ancestor = (nodes < reference) & (reference < forest.ends)
    is_descendant = (reference < nodes) & (nodes < forest.ends[reference])
    other_position = (
        3 + (nodes > reference) + 2 * (forest.parents == forest.parents[reference])
    )
    return np.select(
        [nodes == reference, is_ancestor, is_descendant], [0, 1, 2], other_position
    )


def _has_boilerplate_markup(forest: Forest) -> np.ndarray:
    return forest.has_role("furniture", "form", "control") | forest.has_hint(
        "comments", "notice", "furniture"
    )


def build_feature_trees(forest: Forest) -> Trees:
    """Build trees with per-node features: markup, text statistics, and position relative to three reference nodes.

    The reference nodes are the page title, the main block (the element with the most prose directly in it or in its
    children), and their lowest common ancestor (LCA).
    """
    n_nodes = len(forest.texts)
    parents = forest.parents
    text_lengths = np.fromiter(map(len, forest.texts), np.int64, n_nodes)
    char_counts = forest.below(text_lengths)
    text_node_counts = forest.below(text_lengths > 0)
    is_boilerplate = _has_boilerplate_markup(forest)
    prose_score = (text_lengths - forest.link_chars) * np.where(
        forest.within(is_boilerplate), 1, 10
    )
    subtree_score = forest.below(prose_score)
    is_title = forest.has_role("title")
    title = _argmax_per_page(
        forest, is_title * (1 + (subtree_score > 0) + (subtree_score > char_counts))
    )
    child_score = np.bincount(parents, prose_score, n_nodes)
    main_block = _argmax_per_page(
        forest,
        child_score + np.bincount(parents, child_score * (forest.depths > 0), n_nodes),
    )
    rel_to_main = _relative_position(forest, main_block)
    rel_to_title = np.where(is_title[title], _relative_position(forest, title), 7)
    rel_to_lca = _relative_position(
        forest,
        _argmax_per_page(
            forest,
            forest.depths * ((rel_to_main <= 1) & np.isin(rel_to_title, [0, 1, 7])),
        ),
    )
    _, sibling_groups, group_sizes = np.unique(
        parents * (n_nodes + 1) + forest.styles + 1,
        return_inverse=True,
        return_counts=True,
    )
    size_bucket = np.digitize(text_node_counts, [1, 2, 3, 6])
    is_repeated = group_sizes[sibling_groups] > 1
    link_density_bucket = np.digitize(
        forest.below(forest.link_chars) / np.maximum(char_counts, 1),
        [0.01, 0.2, 0.5, 0.7, 0.95],
    )
    prose_ratio_bucket = np.digitize(
        subtree_score / (np.bincount(forest.pages, prose_score)[forest.pages] + 1),
        [0.03, 0.1, 0.3, 0.6, 0.9],
    )
    roles = forest.roles
    features = np.array(
        [
            roles,
            forest.hints * 2 + (rel_to_title == 1),
            link_density_bucket * 2 + forest.has_role("text", "paragraph"),
            prose_ratio_bucket,
            is_boilerplate * (8 + rel_to_title),
            roles[parents] * len(ROLES) + roles,
            rel_to_lca * len(ROLES) + roles,
            np.digitize(char_counts, [1, 15, 40, 100, 250, 600, 1500]),
            rel_to_main * len(ROLES) + roles,
            rel_to_title * len(ROLES) + roles,
            rel_to_main * 8 + rel_to_title,
            size_bucket * len(ROLES) + roles,
            (size_bucket * 2 + is_repeated)
            * 7
            * forest.has_role("box", "section", "article")
            + rel_to_main,
            (forest.below(forest.has_role("control")) > 0) * 7 + rel_to_main,
            (forest.styles == forest.styles[main_block]) * 7 + rel_to_main,
        ]
    )
    return build_trees(
        parents,
        forest.depths,
        features + _VALUES_PER_FEATURE * np.arange(len(features))[:, None],
    )


def _label_node_states(forest: Forest, main_texts: list[str]) -> np.ndarray:
    """Label the nodes containing main text as content, up to the lowest element that contains all of it.

    That element's ancestors are labelled as frame, and all other nodes as boilerplate.
    """
    lines = [set(text.split("\n")) for text in main_texts]
    is_text = forest.has_role("text")
    is_main = is_text & [
        text in lines[page] for text, page in zip(forest.texts, forest.pages.tolist())
    ]
    main_counts = forest.below(is_main)
    contains_all = (
        (main_counts > 0)
        & (main_counts == np.bincount(forest.pages, is_main)[forest.pages])
        & ~is_text
    )
    states = np.where(main_counts > 0, CONTENT, BOILERPLATE)
    states[forest.parents[contains_all & (forest.depths > 0)]] = FRAME
    return states


def fit_extractor(labelled_pages: list[tuple[str, str]]) -> TreeModel:
    """Fit the model on (HTML, main text) pairs, where the main text has one line per block."""
    forest = parse_pages(html for html, _ in labelled_pages)
    trees = build_feature_trees(forest)
    states = _label_node_states(forest, [text for _, text in labelled_pages])
    return fit_tree_model(
        trees, states, len(STATES), len(trees.features) * _VALUES_PER_FEATURE
    )


def label_by_markup(htmls: list[str]) -> list[tuple[str, str]]:
    """Return weakly labelled (HTML, main text) pairs for pages whose only `<article>` contains a title."""
    forest = parse_pages(htmls)
    is_article = forest.has_role("article")
    has_title = forest.below(forest.has_role("title")) > 0
    texts = forest.page_texts(
        forest.within(is_article & has_title)
        & ~forest.within(_has_boilerplate_markup(forest) & ~has_title)
    )
    article_counts = np.bincount(forest.pages, is_article)
    return [
        (html, text)
        for html, text, count in zip(htmls, texts, article_counts)
        if count == 1 and text
    ]


def train_extractor(
    pages: DataFrame, sample_size: int = 60, composed: int = SYNTHETIC_PAGE_COUNT
) -> TreeModel:
    """Train on `composed` synthetic pages, plus any of `sample_size` sampled pages that can be labelled by markup."""
    prefilter = top_k_hash_prefilter(xxhash64("html"), sample_size, pages.count())
    candidates = pages.select(sanitize_text("html")).filter(
        prefilter & (length("html") <= MAX_TRAINING_PAGE_CHARS)
    )
    htmls = [
        row.html
        for row in candidates.distinct().orderBy(xxhash64("html")).take(sample_size)
    ]
    return fit_extractor(generate_synthetic_pages(composed) + label_by_markup(htmls))


def predict_main_texts(htmls: list[str], model: TreeModel) -> list[str]:
    """Return each page's text blocks with a content probability above 0.5, one per line in document order."""
    forest = parse_pages(htmls)
    marginals, _ = model.infer(build_feature_trees(forest))
    return forest.page_texts(marginals[CONTENT] > 0.5)


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Return each row's `page_id`, `url` and main `text`, which is empty if the page is null or has no content."""

    def extract_batch(htmls: pa.Array) -> list[pa.Array]:
        return [pa.array(predict_main_texts(htmls.to_pylist(), model), pa.string())]

    return map_texts(
        pages.select("page_id", "url", sanitize_text("html")),
        extract_batch,
        "text string",
        column="html",
    )
