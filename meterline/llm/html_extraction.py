"""Main content extraction from web pages using composite text density.

Based on Sun, Song and Liao, "DOM based content extraction via text density" (SIGIR 2011). A node's density is its
characters per tag, penalised by the proportion of links. The article is the node with the highest sum of child
densities. The minimum density on its path to the body is the threshold for including other parts of the page.
Markup hints weight the densities: they influence the selection but never exclude a visible node from it.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from meterline.llm.batches import map_texts
from meterline.llm.html_tree import DECLARED_FURNITURE, HEADINGS, Node, parse_page

# Elements that occur within an article but are not article containers.
ARTICLE_PARTS = HEADINGS | set(
    "p pre blockquote ul ol li dl dt dd figure table thead tbody tfoot tr".split()
)

# Density multipliers for nodes inside an explicitly marked article and inside the page title's container.
DECLARED_ARTICLE, BESIDE_TITLE = 4.0, 4.0

# A low-density element in the article is a menu if multiple links make up at least this fraction of its characters.
MENU_LINK_SHARE = 0.7


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the `html` column with `text` and its length in code points, `n_chars`; see `main_text`.

    Returns one row per input row, without a shuffle. Existing `text` and `n_chars` columns are overwritten, and all
    other columns are preserved.
    """

    def extract(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(map(main_text, chunk.to_pylist()), pa.string()) for chunk in chunks
        )

    extracted = pages.withColumn("text", map_texts("html", extract, "string")).drop(
        "html"
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def main_text(html: str | None) -> str:
    """Return the article's text blocks in document order, separated by blank lines, each with whitespace collapsed.

    Returns an empty string for null, empty or boilerplate-only pages. Malformed HTML is parsed on a best-effort
    basis, with no limit on length or depth. Density ties go to the first node.
    """
    nodes = score_nodes(html or "")
    densest = find_densest_node(nodes)
    if not densest or _is_boilerplate_only(densest):
        return ""
    path = set(densest.path_to_body())
    threshold = min(node.density for node in path)
    selected = _find_content_roots(nodes, densest, threshold)
    for node in nodes:
        if node.parent in selected and (
            node in path or (node.factor == 1 and not _is_menu(node, threshold))
        ):
            selected.add(node)
    return "\n\n".join(node.text for node in nodes if node.text and node in selected)


def score_nodes(html: str) -> list[Node]:
    """Parse a page and compute each node's counts, `weight`, `density` and weighted `density_sum` of its children."""
    nodes = parse_page(html)
    _assign_weights(nodes)
    # Nodes are in document order, so iterating in reverse visits every child before its parent.
    for node in reversed(nodes[1:]):
        node.parent.chars += node.chars
        node.parent.link_chars += node.link_chars
        node.parent.tags += node.tags + bool(node.tag)
        node.parent.links += node.links
        if node.text and node.weight:
            node.blocks, node.prose = 1, (node.chars - node.link_chars) * node.weight
        node.parent.blocks += node.blocks
        node.parent.prose += node.prose
    page_link_ratio = nodes[0].link_chars / max(1, nodes[0].chars)
    for node in nodes:
        if node.chars:
            node.density = composite_density(node, page_link_ratio)
            if node.parent:
                node.parent.density_sum += node.density * node.weight
    return nodes


def find_densest_node(nodes: list[Node]) -> Node | None:
    """Return the element from `score_nodes` with the highest density sum, or None if there is no visible text.

    Wrappers, which have no paragraph of their own and most of their text in one child, are excluded. Otherwise the
    many small siblings of a short article would together outscore it.
    """
    dominant_children = (
        node
        for node in nodes[1:]
        if (node.blocks > 1 or node.is_article) and 2 * node.prose > node.parent.prose
    )
    wrappers = {
        node.parent
        for node in dominant_children
        if node.tag not in ARTICLE_PARTS | {"section"}
    }
    wrappers -= {
        node.parent
        for node in nodes
        if node.prose and node.factor == 1 and node.tag in ("", "p")
    }
    candidates = (
        node for node in nodes if node.tag and node.blocks and node not in wrappers
    )
    return max(candidates, key=lambda node: node.density_sum, default=None)


def composite_density(node: Node, page_link_ratio: float) -> float:
    """Return characters per tag, scaled by a log factor that penalises links. Zero denominators are treated as 1."""
    tags = max(1, node.tags)
    inverse_link_ratio = (
        node.chars / max(1, node.link_chars) * tags / max(1, node.links)
    )
    link_weight = (
        node.chars / max(1, node.chars - node.link_chars) * node.link_chars
        + page_link_ratio * node.chars
    )
    return (
        node.chars
        / tags
        * math.log(1 + inverse_link_ratio, math.log(max(1, link_weight) + math.e))
    )


def _assign_weights(nodes: list[Node]) -> None:
    """Propagate weights down the tree, boosting marked articles and the title's container.

    The title is the highest-weighted `h1`, the least likely to be boilerplate. Ties go to the first.
    """
    article_nodes: set[Node] = set()
    for node in nodes[1:]:
        node.weight = node.parent.weight * node.factor
        if node.is_article or node.parent in article_nodes:
            node.weight *= 1 if node.parent in article_nodes else DECLARED_ARTICLE
            article_nodes.add(node)
    if title := max(
        (node for node in nodes if node.tag == "h1"),
        key=lambda node: node.weight,
        default=None,
    ):
        title_subtree = {
            next(
                node
                for node in title.parent.path_to_body()
                if node.tag not in ("header", "hgroup")
            )
        }
        for node in nodes:
            if node in title_subtree or node.parent in title_subtree:
                node.weight *= BESIDE_TITLE
                title_subtree.add(node)


def _is_boilerplate_only(densest: Node) -> bool:
    """Return whether the densest node is only boilerplate, such as navigation, a footer or a single notice."""
    path = list(densest.path_to_body())
    boilerplate_flags = (
        node.factor == DECLARED_FURNITURE or (node.factor < 1 and node.blocks == 1)
        for node in path
    )
    return any(boilerplate_flags) and not any(
        node.is_article or node.tag == "main" for node in path
    )


def _find_content_roots(
    nodes: list[Node], densest: Node, threshold: float
) -> set[Node]:
    """Return the densest node's main container, its related siblings, and other elements that meet the threshold.

    A single block elsewhere, such as a slogan, must be at least as dense as the main container.
    """
    path = list(densest.path_to_body())
    articles = [node for node in path if node.is_article]
    main = (
        articles[-1]
        if articles
        else next(node for node in path if node.tag not in ARTICLE_PARTS)
    )
    # A title with a byline is boosted by its markup, but the article body is elsewhere, so use the parent's weight.
    base_weight = (
        main.weight if main.blocks > 2 or not main.parent else main.parent.weight
    )
    main_signature = (main.tag, main.classes) if main.classes else None

    def is_content(node: Node) -> bool:
        if node.parent is main.parent and _is_related_content(node, main):
            return (
                node.density >= threshold
                or node.tag == "h1"
                or 2 * node.link_chars < node.chars
            )
        if node.parent is main.parent and (node.tag, node.classes) == main_signature:
            return node.density >= threshold
        return node.density * node.weight >= (
            threshold * base_weight if node.blocks > 1 else main.density * main.weight
        )

    ancestors = set(main.path_to_body()) - {main}
    candidates = (
        node
        for node in nodes
        if node.tag
        and node.parent in ancestors
        and node not in ancestors
        and node.factor == 1
    )
    return {main, *filter(is_content, candidates)}


def _is_related_content(sibling: Node, main: Node) -> bool:
    """Return whether a sibling of `main` is its title, another article, or part of the same sectioned article."""
    is_part = sibling.tag == "section" or sibling.tag in ARTICLE_PARTS
    return (
        sibling.tag == "h1" or sibling.is_article or (main.tag == "section" and is_part)
    )


def _is_menu(node: Node, threshold: float) -> bool:
    is_list_of_links = (
        node.links > 1 and node.link_chars >= MENU_LINK_SHARE * node.chars
    )
    return (
        is_list_of_links
        and node.density < threshold
        and "p" not in (node.tag, node.parent.tag)
    )
