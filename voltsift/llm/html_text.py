"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

A node's density is its characters per tag, scaled down by its link ratio. Its density sum is the total of its
children's densities, and peaks where many dense blocks are siblings, as in an article. The minimum density on the path
from that node to the body is the page's threshold. It determines which of the node's siblings also belong to the
article, and which link lists inside it are dropped. Pages are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from voltsift.llm.frames import sanitize_text
from voltsift.llm.furniture import mark_boilerplate
from voltsift.llm.page_tree import HEADINGS, Node, parse_blocks

# Elements that can be part of an article but never its container.
_CONTENT_TAGS = HEADINGS | frozenset(
    "blockquote dd dl dt figure li ol p pre table tbody tr ul".split()
)
# Minimum fraction of the largest density sum for a block to count as the article or its continuation.
_MIN_CANDIDATE_RATIO = 0.2


def main_text(column: str = "html") -> Column:
    """Extract a page's article as blocks in document order, joined by blank lines, with whitespace collapsed.

    Character references are decoded. Null, empty and boilerplate-only pages return an empty string, and malformed
    markup is parsed on a best-effort basis. Density ties go to the first region. Each row is processed
    independently, regardless of its other columns.
    """

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            (extract_article(page.as_py()) for page in pages),
            pa.string(),
            size=len(pages),
        )

    return extract(sanitize_text(column))


def extract_article(html: str) -> str:
    """Extract the article from a single page. See :func:`main_text`."""
    nodes = parse_blocks(html)
    compute_densities(nodes)
    densest = _find_densest_node(nodes)
    threshold = min(node.density for node in densest.path())
    content_nodes = set(_find_content_regions(nodes, densest, threshold))
    for node in nodes:
        is_link_list = (
            node.density < threshold
            and node.link_tags > 1
            and node.link_chars > 0.7 * node.chars
        )
        in_paragraph = node.parent is not None and "p" in (node.tag, node.parent.tag)
        if (
            node.parent in content_nodes
            and not node.furniture
            and (in_paragraph or not is_link_list)
        ):
            content_nodes.add(node)
    blocks = (
        " ".join("".join(node.parts).split()) for node in nodes if node in content_nodes
    )
    return "\n\n".join(filter(None, blocks)) if densest.density_sum > 0 else ""


def compute_densities(nodes: list[Node]) -> None:
    """Compute subtree totals and densities in place. Boilerplate counts as link text and adds to no density sum."""
    body = nodes[0]
    for node in reversed(nodes[1:]):
        parent = node.parent
        parent.chars += node.chars
        parent.tags += node.tags + bool(node.tag)
        parent.link_tags += node.link_tags
        parent.titled |= node.titled or node.tag in ("h1", "main")
        if node.chars:
            parent.opening = node.opening or node
    mark_boilerplate(nodes)
    for node in reversed(nodes[1:]):
        node.link_chars = node.chars if node.furniture else node.link_chars
        node.parent.link_chars += node.link_chars
    for node in nodes:
        node.density = composite_density(node, body)
        if node.parent and not node.furniture:
            node.parent.density_sum += node.density


def composite_density(node: Node, body: Node) -> float:
    """Return characters per tag, weighted by the log of the node's content-to-link ratio in characters and tags.

    The log base grows with the node's and the page's link text. It is clamped to at least 2, since a page without
    links would have base 1.
    """
    if not node.chars:
        return 0.0
    n_tags = max(node.tags, 1)
    non_link_chars = max(node.chars - node.link_chars, 1)
    link_penalty = (
        node.chars / non_link_chars * node.link_chars
        + body.link_chars / body.chars * node.chars
    )
    content_ratio = (
        (node.chars / node.link_chars if node.link_chars else node.chars + 1)
        * n_tags
        / max(node.link_tags, 1)
    )
    return (
        node.chars
        / n_tags
        * math.log(content_ratio, max(math.log(link_penalty + math.e), 2))
    )


def _find_densest_node(nodes: list[Node]) -> Node:
    """Return the element with the largest density sum, preferring subtrees that contain the main heading.

    Otherwise the comments under a short article could outweigh it. A heading outside an ``article`` may be the site
    title, and an ``article`` may be a teaser even with a heading, so these must meet ``_MIN_CANDIDATE_RATIO``. An
    ``article`` with a main heading has top priority, shared with any non-ancestor blocks that have their own.
    """
    elements = [node for node in nodes if node.tag and not node.furniture]

    def find_densest_within(roots: set[Node]) -> Node | None:
        for node in elements:
            if node.parent in roots:
                roots.add(node)
        return max(
            (node for node in elements if node in roots),
            key=lambda node: node.density_sum,
            default=None,
        )

    candidates = {
        node.parent if node.tag == "h1" else node
        for node in elements
        if node.tag in ("h1", "article")
    }
    preferred = {node for node in candidates if node.tag == "article" and node.titled}
    if ancestors := {ancestor for node in preferred for ancestor in node.path()}:
        preferred |= {node for node in candidates - ancestors if node.titled}
    global_best = find_densest_within({nodes[0]})
    for local_best in map(find_densest_within, (preferred, candidates)):
        if (
            local_best
            and local_best.density_sum >= _MIN_CANDIDATE_RATIO * global_best.density_sum
        ):
            return local_best
    return global_best


def _find_content_regions(
    nodes: list[Node], densest: Node, threshold: float
) -> Iterator[Node]:
    """Yield the article's subtrees: the enclosing ``article``, or else the densest container and related siblings."""
    if article := next(
        (node for node in densest.path() if node.tag == "article"), None
    ):
        yield article
        return
    region = next(node for node in densest.path() if node.tag not in _CONTENT_TAGS)
    yield region
    for node in nodes:
        if node.parent is region.parent and node is not region and not node.furniture:
            is_title = node.place < region.place and (
                node.is_header or (node.tag in HEADINGS and not node.link_chars)
            )
            is_similar = (node.tag, node.look) == (
                region.tag,
                region.look,
            ) and node.tags > node.link_tags
            is_continuation = (
                is_similar
                and node.density_sum >= _MIN_CANDIDATE_RATIO * region.density_sum
            )
            is_paragraph = node.tag in _CONTENT_TAGS and node.parent.tag != "body"
            if is_title or (
                node.density >= threshold and (is_continuation or is_paragraph)
            ):
                yield node
