"""Extract the main text of web pages by composite text density (Sun, Song and Liao, SIGIR 2011).

A DOM node's density is its characters per tag, penalized by its share of link text. The main
content is under the node with the largest sum of child densities. The minimum density on the path
from that node to the body is the threshold for including other parts of the page.

Density cannot distinguish a long reader comment or cookie notice from prose, so elements that the
markup identifies as boilerplate count as link text and are never selected.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from itertools import pairwise
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulfil.llm.support.tables import coalesce_empty
from fulfil.llm.support.words import text_blocks

# HTML elements grouped by their role in text extraction.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_DOCUMENT_TAGS = frozenset("body head html".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and words in a class, id or role, that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog disqus foot footer gdpr "
    "header masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
# Modifier classes such as "has-sidebar" or "tag-cookies" do not identify the element's role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:category|has|no|tag|with|without)[-_]\S*"
)
# Headings of comment or related-article sections, in English, German, French and Spanish.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"[\W\d]*(?:(?:reader )?comments?|replies|leave a (?:comment|reply)|kommentare|commentaires|"
    r"comentarios|related (?:articles|posts|stories))[\W\d]*",
    re.IGNORECASE,
)
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LONG_CHARREF_PATTERN = re.compile(r"&#([0-9]{10,})")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Additional content sections must exceed this fraction of the largest density sum.
_MIN_SHARE_OF_BEST = 0.3
_LINK_LIST_SHARE = 0.7
_MIN_MENU_LINKS = 5


class _Node:
    """A DOM element and its subtree statistics, which ``_compute_densities`` finalizes."""

    chars = own_chars = link_chars = tags = link_tags = 0
    density = density_sum = 0.0
    furniture = unseen = in_link = opens_parent = kept = False
    is_article = holds_main = holds_title = False

    def __init__(self, tag: str, parent: _Node | None):
        self.tag, self.parent = tag, parent
        self.block = self if tag in _BLOCK_TAGS or parent is None else parent.block
        self.article = parent.article if parent else None
        self.best = self

    def path(self) -> Iterator[_Node]:
        node = self
        while node:
            yield node
            node = node.parent


def _sanitize_html(html: str) -> str:
    """Rewrite markup that makes the parser fail or take quadratic time, matching browser behavior.

    Handles marked sections, overlong numeric character references, and unclosed tags or comments.
    """
    html = _LONG_CHARREF_PATTERN.sub(
        lambda match: f"&#0{match[1].lstrip('0')[:8]}", html
    )
    return html.replace("<![", "<!_[") + "<!-- -->"


class _Page(HTMLParser):
    """A parsed page: nodes in document order, and text runs paired with their enclosing block."""

    def __init__(self, html: str):
        super().__init__()
        self.nodes = [_Node("body", None)]
        self.runs: list[tuple[_Node, list[str]]] = []
        self._open = self.nodes[0]
        self._open_tags = Counter()
        self._in_run = False
        self.feed(_sanitize_html(html))
        self.close()
        for block, parts in self.runs:
            if block.tag in _HEADING_TAGS - {
                "h1"
            } and _BOILERPLATE_HEADING_PATTERN.fullmatch("".join(parts)):
                block.parent.furniture |= (
                    block.opens_parent and block.parent.parent is not None
                )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if tag in _BLOCK_TAGS and not self._open.unseen:
            self._in_run = False
        while tag in _BLOCK_TAGS and self._open.block.tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            if self._open.unseen and not self._open.block.unseen:
                break
            self.handle_endtag(self._open.block.tag)
        if tag == "br":
            self.handle_data(" ")
        node = self._describe(_Node(tag, self._open), dict(attrs))
        if not node.unseen:
            node.opens_parent = self.nodes[-1] is node.parent
            self.nodes.append(node)
        if tag not in _VOID_TAGS:
            self._open = node
            self._open_tags[tag] += 1

    @staticmethod
    def _describe(node: _Node, attrs: dict[str, str | None]) -> _Node:
        names, hidden = {node.tag}, False
        if attrs:
            if label := " ".join(filter(None, map(attrs.get, ("class", "id", "role")))):
                names.update(
                    map(
                        str.lower,
                        _IDENTIFIER_WORD_PATTERN.findall(
                            _MODIFIER_CLASS_PATTERN.sub("", label)
                        ),
                    )
                )
            hidden = "hidden" in attrs or bool(
                _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
            )
        node.is_article = node.tag in ("article", "main") or attrs.get("role") == "main"
        if node.is_article:
            node.article = node
        is_boilerplate = node.tag in _BOILERPLATE_TAGS or not names.isdisjoint(
            _BOILERPLATE_WORDS
        )
        node.furniture = (
            is_boilerplate and node.block is node and node.tag not in _HEADING_TAGS
        )
        is_inline_boilerplate = (
            is_boilerplate and node.block is not node and node.block.tag != "pre"
        )
        node.unseen = (
            node.parent.unseen
            or node.tag in _NON_TEXT_TAGS
            or hidden
            or is_inline_boilerplate
        )
        node.in_link = node.parent.in_link or (node.tag == "a" and "href" in attrs)
        return node

    def handle_endtag(self, tag: str) -> None:
        if tag in _HEADING_TAGS and self._open.block.tag in _HEADING_TAGS:
            tag = self._open.block.tag
        while self._open_tags[tag]:
            closed, self._open = self._open, self._open.parent
            self._open_tags[closed.tag] -= 1
            if closed.block is closed and not closed.unseen:
                self._in_run = False
            if closed.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        node = self._open
        if node.unseen:
            return
        if not self._in_run:
            self.runs.append((node.block, []))
            self._in_run = True
        self.runs[-1][1].append(data)
        num_chars = len(data.strip())
        node.chars += num_chars
        if node.in_link:
            node.link_chars += num_chars
        else:
            node.block.own_chars += num_chars


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_share: float
) -> float:
    """Return characters per tag, penalized by link density. Zero denominators are treated as 1."""
    if not chars:
        return 0.0
    tags = tags or 1
    non_link_chars = (chars - link_chars) or 1
    link_chars = link_chars or 1
    base = math.log(
        chars / non_link_chars * link_chars + page_link_share * chars + math.e
    )
    return chars / tags * math.log(chars / link_chars * tags / (link_tags or 1), base)


def _compute_densities(nodes: list[_Node]) -> None:
    """Compute each node's counts, density, density sum and best subtree node, in place."""
    body, descendants = nodes[0], nodes[1:]
    for node in reversed(descendants):
        parent = node.parent
        parent.chars += node.chars
        parent.tags += node.tags + 1
        parent.link_tags += node.link_tags + (node.tag == "a")
        parent.holds_main |= node.holds_main or node.tag == "main"
        parent.holds_title |= node.holds_title or node.tag == "h1"
    for node in descendants:
        # Neither a form wrapping the whole page nor the article's own header is boilerplate.
        wraps_page = node.holds_main or (
            node.holds_title and 2 * node.chars > body.chars
        )
        in_content = node.article or (node.parent is not body and not node.link_tags)
        if wraps_page or (node.holds_title and in_content):
            node.furniture = False
        node.furniture |= node.parent.furniture
    for node in reversed(descendants):
        node.link_chars = node.chars if node.furniture else node.link_chars
        node.parent.link_chars += node.link_chars
    page_link_share = body.link_chars / (body.chars or 1)
    for node in reversed(nodes):
        if node.furniture:
            continue
        counts = node.chars, node.tags, node.link_chars, node.link_tags
        node.density = composite_density(*counts, page_link_share)
        if node.density_sum and node.own_chars:
            # Count text outside the child blocks as an additional paragraph.
            node.density_sum += composite_density(
                node.own_chars, 0, 0, 0, page_link_share
            )
        if node.density_sum >= node.best.density_sum:
            node.best = node
        if node.parent and node.block is node:
            node.parent.density_sum += node.density
            if node.parent.best is node.parent or (
                node.best.density_sum >= node.parent.best.density_sum
            ):
                node.parent.best = node.best


def _find_densest_node(nodes: list[_Node]) -> _Node:
    """Return the node with the largest density sum, preferring one in or around a titled article."""
    best = nodes[0].best
    titled_articles = [
        node
        for node in nodes
        if node.tag == "article" and node.holds_title and node.density
    ]
    if titled_articles and set(best.path()).isdisjoint(titled_articles):
        return max(
            (article.best for article in titled_articles), key=attrgetter("density_sum")
        )
    return best


def _expand_to_title(best: _Node) -> _Node:
    """Expand ``best`` to an ancestor that adds the title and short sections, but no menu."""
    ancestor = best.article or next(
        (node for node in best.path() if node.holds_title), best
    )
    is_whole_page = (
        not ancestor.parent or ancestor.link_tags - best.link_tags >= _MIN_MENU_LINKS
    )
    return best if is_whole_page and not ancestor.is_article else ancestor


def _mark_content_nodes(nodes: list[_Node]) -> None:
    """Set ``kept`` on the nodes that belong to the main content."""
    best = _find_densest_node(nodes)
    threshold = min(node.density for node in best.path())
    reachable = {best.article or nodes[0]}
    for node in nodes:
        if node in reachable or (
            node.parent in reachable and node.density >= threshold
        ):
            reachable.add(node)
            node.best.kept |= (
                node.best.density_sum > _MIN_SHARE_OF_BEST * best.density_sum
            )
    _expand_to_title(best).kept = True
    for node in nodes[1:]:
        is_link_list = (
            node.link_tags > 1
            and node.tag != "p"
            and node.density < threshold
            and node.link_chars > _LINK_LIST_SHARE * node.chars
        )
        node.kept = not node.furniture and (
            node.kept or (node.parent.kept and not is_link_list)
        )


def main_text(html: str) -> str:
    page = _Page(html)
    _compute_densities(page.nodes)
    _mark_content_nodes(page.nodes)
    texts = ((block, " ".join("".join(parts).split())) for block, parts in page.runs)
    texts = [(block, text) for block, text in texts if text]
    for (block, _), (next_block, _) in pairwise(texts):
        is_title = block.tag == "h1" != next_block.tag and not block.furniture
        block.kept |= is_title and next_block.kept
    return "\n\n".join(text for block, text in texts if block.kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text`` of the full ``html``, and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. Null, empty or boilerplate-only pages yield empty text; malformed markup is
    parsed on a best-effort basis. Duplicate rows and null keys are preserved, and other columns are
    ignored. Does not shuffle.
    """

    def extract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, column="html"):
            texts = pa.array(map(main_text, block["html"].to_pylist()), pa.string())
            yield block.drop_columns("html").append_column("text", texts)

    html_df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        coalesce_empty("html").alias("html"),
    )
    extracted_df = html_df.mapInArrow(
        extract_partition, "page_id long, url string, text string"
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))
