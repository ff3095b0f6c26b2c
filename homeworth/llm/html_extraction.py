"""Main text extraction from web pages by scoring their element trees.

Each paragraph is scored on its length and comma count, and the score propagates to its ancestors with a weight that
decays at each level. A container's score is discounted by its link density. The top-scoring container is kept, along
with any siblings that appear to continue the same article.
"""

import re
from collections import Counter
from collections.abc import Iterable
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from homeworth.llm.html_tree import HEADING_TAGS, Element, Tree
from homeworth.llm.text_arrays import map_text_chunks

# Tags, ARIA roles and class or id keywords that identify non-article content.
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist label map object select svg template video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
COMMENT_WORDS = frozenset(
    "comment comments commentlist discussion disqus replies reply respond responses".split()
)
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising aside banner breadcrumb breadcrumbs consent cookie
    cookies copyright disclaimer foot footer gdpr header login masthead menu modal nav navbar navigation newsletter
    notice overlay pager pagination paywall popup promo recommended related share sharing side sidebar signup skip
    social sponsor sponsored subscribe toolbar topbar trending widget""".split()
)
ARTICLE_WORDS = frozenset("article body content entry main post story text".split())

# The fraction of a paragraph's score credited to its container and to each successive ancestor.
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
SIBLING_SCORE_RATIO = 0.2
PROSE_LINK_DENSITY = 0.25
MENU_LINK_DENSITY = 0.5

_PROSE_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}
_ARTICLE_HEADER_WORDS = frozenset("article entry post story".split())
_LIST_TAGS = frozenset("dl ol table ul".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_PREFIXES = frozenset("category has no tag with without".split())
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class _Paragraph(NamedTuple):
    block: Element
    text: str
    link_chars: int


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the :func:`main_text` of ``html``, replacing any existing column of that name.

    Null or empty HTML and boilerplate-only pages produce empty text. Pages are parsed in full regardless of length or
    depth. Rows are processed independently, so duplicates are preserved and empty input produces an empty result. No
    shuffle is required.
    """
    return pages.withColumn(
        "text", map_text_chunks(_extract_main_text_batch, "string", "html")
    )


def main_text(page: str) -> str:
    """Return the article's text blocks in document order, separated by blank lines and with whitespace collapsed.

    If several containers tie for the top score, the first is used.
    """
    tree = Tree(page)
    paragraphs = _extract_paragraphs(tree, _find_boilerplate(tree))
    scores = _ContainerScores(tree, paragraphs)
    selected = scores.best_with_siblings()
    for element in tree.elements:
        if element.parent in selected and not scores.is_link_list(element):
            selected.add(element)
    return "\n\n".join(
        paragraph.text for paragraph in paragraphs if paragraph.block in selected
    )


def _extract_main_text_batch(pages: pa.Array) -> pa.Array:
    return pa.array(map(main_text, pages.to_pylist()), pa.string())


def _subtree_totals(tree: Tree, counts: Iterable[tuple[Element, int]]) -> Counter:
    """Sum the counts over each element and its descendants."""
    totals = Counter()
    for element, count in counts:
        totals[element] += count
    for element in reversed(tree.elements):
        if element.parent and element in totals:
            totals[element.parent] += totals[element]
    return totals


def _class_and_id_words(element: Element) -> set[str]:
    """Tokenise the class and id, skipping names such as ``has-sidebar`` that do not describe the element itself."""
    names = f"{element.attributes.get('class', '')} {element.attributes.get('id', '')}".split()
    tokenised = ([word.lower() for word in _NAME_WORD.findall(name)] for name in names)
    return {
        word
        for words in tokenised
        if words and words[0] not in _STATE_PREFIXES
        for word in words
    }


def _is_main(element: Element) -> bool:
    return "main" in (element.tag, element.attributes.get("role"))


def _is_hidden(element: Element) -> bool:
    attrs = element.attributes
    return (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    )


def _find_boilerplate(tree: Tree) -> set[Element]:
    """Return elements whose markup indicates boilerplate, and their descendants. Whole-article wrappers are exempt."""
    prose_chars = _subtree_totals(
        tree,
        (
            (node.element, len(node.text.strip()))
            for node in tree.stretches
            if not node.element.in_link
        ),
    )
    main_counts = _subtree_totals(
        tree, ((element, 1) for element in tree.elements if _is_main(element))
    )
    article_markers = _subtree_totals(
        tree,
        ((element, 1) for element in tree.elements if element.tag in ("h1", "article")),
    )

    def is_boilerplate(element: Element) -> bool:
        if element.tag in NON_TEXT_TAGS or (element.attributes and _is_hidden(element)):
            return True
        if main_counts[element]:
            return False
        words = _class_and_id_words(element) if element.attributes else set()
        if (
            element.tag in BOILERPLATE_TAGS
            or element.attributes.get("role") in BOILERPLATE_ROLES
            or words & COMMENT_WORDS
        ):
            return True
        wraps_article = (
            article_markers[element]
            and 2 * prose_chars[element] > prose_chars[tree.elements[0]]
        )
        return (
            element.tag == "form" or bool(words & BOILERPLATE_WORDS)
        ) and not wraps_article

    def is_article_headline(element: Element) -> bool:
        """Return whether this is the headline in an article's own header. The rest of that header is dropped."""
        header = element.parent
        outer = element.parent.parent
        if (
            element.tag != "h1"
            or outer in boilerplate
            or "header" not in (header.tag, *_class_and_id_words(header))
        ):
            return False
        return not _ARTICLE_HEADER_WORDS.isdisjoint(
            [outer.tag, *_class_and_id_words(outer), *_class_and_id_words(header)]
        )

    boilerplate = set()
    for element in tree.elements:
        if (
            element.parent in boilerplate and not is_article_headline(element)
        ) or is_boilerplate(element):
            boilerplate.add(element)
    return boilerplate


def _extract_paragraphs(tree: Tree, boilerplate: set[Element]) -> list[_Paragraph]:
    paragraphs = []
    content_nodes = (node for node in tree.stretches if node.element not in boilerplate)
    for _, group in groupby(content_nodes, attrgetter("paragraph")):
        nodes = list(group)
        if text := " ".join("".join(node.text for node in nodes).split()):
            link_text = " ".join(
                "".join(node.text for node in nodes if node.element.in_link).split()
            )
            paragraphs.append(_Paragraph(nodes[0].element.block, text, len(link_text)))
    return paragraphs


class _ContainerScores:
    """Scores each container in a page by how likely it is to hold the article."""

    def __init__(self, tree: Tree, paragraphs: list[_Paragraph]):
        self._blocks = [
            element for element in tree.elements if element.block is element
        ]
        self._chars = _subtree_totals(
            tree, ((para.block, len(para.text)) for para in paragraphs)
        )
        self._link_chars = _subtree_totals(
            tree,
            ((para.block, para.link_chars) for para in paragraphs if para.link_chars),
        )
        self._headline_chars = _subtree_totals(
            tree,
            ((block, len(text)) for block, text, _ in paragraphs if block.tag == "h1"),
        )
        self._points = Counter()
        for block, text, _ in paragraphs:
            points = 1 + sum(map(text.count, ",，、،")) + min(len(text) // 100, 3)
            is_container = (
                not block.parent
                or self._chars[block] > len(text)
                or self._emphasis(block) > 1
            )
            container = (
                block
                if is_container and block.tag not in _PROSE_TAGS
                else block.container
            )
            for weight in ANCESTOR_SCORE_WEIGHTS:
                self._points[container] += points * weight
                if not (container := container.container):
                    break

    def link_density(self, element: Element) -> float:
        return self._link_chars[element] / max(self._chars[element], 1)

    def score(self, element: Element) -> float:
        points = self._points[element]
        return points and points * (1 - self.link_density(element)) * self._emphasis(
            element
        )

    def is_link_list(self, element: Element) -> bool:
        return (
            element.tag in ("div", "section", *_LIST_TAGS)
            and self.link_density(element) > MENU_LINK_DENSITY
        )

    def best_with_siblings(self) -> set[Element]:
        best = max(self._blocks, key=self.score)
        if (threshold := SIBLING_SCORE_RATIO * self.score(best)) <= 0:
            return set()
        best = self._widened(best)
        siblings = (
            block
            for block in self._blocks
            if block.container is best.container and self._chars[block]
        )
        return {
            best,
            *(
                sibling
                for sibling in siblings
                if self._continues(best, sibling, threshold)
            ),
        }

    def _emphasis(self, element: Element) -> float:
        """Return the score multiplier for a container whose markup suggests article content."""
        has_content_hint = _is_main(element) or (
            element.attributes and _class_and_id_words(element) & ARTICLE_WORDS
        )
        has_headline = element.parent and self._headline_chars[element]
        return (2 if element.tag == "article" else 1.5 if has_content_hint else 1) * (
            1.5 if has_headline else 1
        )

    def _widened(self, best: Element) -> Element:
        """Return the ``article`` enclosing the best container, or else its outermost wrapper with no other text."""
        article = best
        while article and article.tag != "article":
            article = article.container
        while best.container and self._chars[best.container] == self._chars[best]:
            best = best.container
        return article or best

    def _continues(self, best: Element, sibling: Element, threshold: float) -> bool:
        if self.link_density(sibling) > PROSE_LINK_DENSITY:
            return False
        same_markup = (sibling.tag, sibling.attributes.get("class")) == (
            best.tag,
            best.attributes.get("class"),
        )
        is_headline = (
            self._headline_chars[sibling] == self._chars[sibling]
            and not self._headline_chars[best]
        )
        if best.tag == "article" or _is_main(best):
            return is_headline or (same_markup and self.score(sibling) >= threshold)
        if (
            is_headline
            or sibling.tag in _PROSE_TAGS | _LIST_TAGS
            or self.score(sibling) >= threshold
        ):
            return True
        return same_markup and (best.tag == "section" or "class" in best.attributes)
