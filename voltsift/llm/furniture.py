"""Detect a page's boilerplate blocks from their position relative to the article's headline.

Tag and class names alone give both false positives and false negatives: a form or a "sidebar" layout may wrap the
whole article, and a comment thread may have no recognisable name and far more text than the article.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

from voltsift.llm.page_tree import HEADINGS, Node

_LAYOUT_CLASS = re.compile(r"(?:content|layout|page)\S*sidebar")
_POST_TAGS = frozenset("article div li section".split())
_BYLINE_CHARS = 60


def mark_boilerplate(nodes: list[Node]) -> None:
    """Unflag article wrappers, flag comment threads, and propagate flags to descendants. Requires subtree totals."""
    body, headline = nodes[0], _find_headline(nodes)
    headline_path = set(headline.path()) if headline else set()
    for node in nodes[1:]:
        node.furniture = node.parent.furniture or (
            node.furniture
            and node not in headline_path
            and not _is_article_wrapper(node, body)
        )
    threads = set(_find_comment_threads(nodes, headline)) if headline else set()
    for node in nodes[1:]:
        node.furniture |= node.parent.furniture or node in threads


def _is_article_wrapper(node: Node, body: Node) -> bool:
    return node.titled and 2 * node.chars > body.chars and node.tag != "header"


def _find_headline(nodes: list[Node]) -> Node | None:
    """Return the first highest-level heading that is not a link. A heading in a header must follow the site menu."""
    body = nodes[0]
    preceding_links = 0
    candidates = []
    context_by_node = {body: (False, False)}
    for node in nodes[1:]:
        preceding_links += 0 if node.tag else node.link_tags
        if node.parent not in context_by_node:
            continue
        in_wrapper, in_header = context_by_node[node.parent]
        if node.furniture and not _is_article_wrapper(node, body):
            if (
                node.is_header
                and node.titled
                and node.parent is not body
                and node.link_tags < 2 <= preceding_links
            ):
                in_header = True
            elif (
                node.tag == "form" and 2 * node.link_tags > body.link_tags
            ) or _LAYOUT_CLASS.search(node.look):
                in_wrapper = True
            else:
                continue
        context_by_node[node] = in_wrapper, in_header
        if node.tag in ("h1", "h2") and node.opening and not node.opening.link_chars:
            candidates.append((in_wrapper, node.tag, in_header, node.place))
    return nodes[min(candidates)[-1]] if candidates else None


def _find_comment_threads(nodes: list[Node], headline: Node) -> Iterator[Node]:
    """Yield groups of similar sibling posts without the lead paragraph, or their container if it has little else."""
    paragraphs = [
        node for node in nodes if node.tag == "p" and node.chars and not node.furniture
    ]
    if not (
        lead_paragraph := next(
            (node for node in paragraphs if node.place > headline.place), None
        )
    ):
        return
    article_path = set(lead_paragraph.path())
    common_ancestors = [node for node in headline.path() if node in article_path]
    prose_nodes = {
        next(
            (node for node in common_ancestors if node.tag == "article"),
            common_ancestors[0],
        )
    }
    paragraph_parents = {node.parent for node in paragraphs} - {nodes[0]}
    article_path.update(headline.path())
    post_groups = defaultdict(list)
    for node in nodes[1:]:
        if node.parent in prose_nodes or node.parent in paragraph_parents:
            prose_nodes.add(node)
        if _is_post(node, node in prose_nodes):
            post_groups[node.parent, node.tag, node.look].append(node)
    for (container, _, _), posts in post_groups.items():
        if len(posts) > 1 and article_path.isdisjoint(posts):
            is_thread = (
                container not in article_path
                and container.chars - sum(post.chars for post in posts) <= _BYLINE_CHARS
            )
            yield from (
                [container]
                if is_thread and container not in paragraph_parents
                else posts
            )


def _is_post(node: Node, in_prose: bool) -> bool:
    """Return whether an element looks like a comment or teaser. Within prose, its byline must be a standalone link."""
    if node.tag not in _POST_TAGS or not (byline := node.opening):
        return False
    if node.tag == "article" or node.furniture:
        return True
    if byline.chars > _BYLINE_CHARS or byline.chars == node.chars:
        return False
    is_link = byline.link_chars == byline.chars
    is_standalone = byline.parent.tag not in ("p", *HEADINGS)
    return (
        (is_link and is_standalone and node.tag != "li")
        if in_prose
        else (is_link or is_standalone)
    )
