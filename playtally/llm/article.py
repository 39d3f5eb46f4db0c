"""Main-content extraction for a page aligned with its site's wrapper.

For each node, the wrapper records how much of the site's text is page-specific prose rather than links
or static template text. The article is the smallest block that contains most of that prose.
"""

from collections.abc import Iterator
from itertools import chain

from playtally.llm.markup import Element
from playtally.llm.wrappers import FLOW_TAGS, HEADING_TAGS, Term

# Score multipliers: boost <article>/<main> blocks and blocks with an <h1>, and penalize repeated records.
_ARTICLE_FACTOR = 50
_HEADLINE_FACTOR = 3
_RECORD_FACTOR = 0.2
_LEAST_SHARE, _MOST_LOOSE_SHARE = 0.5, 0.15
# Minimum prose length of an article body, set high enough to exclude a site tagline.
_ARTICLE_CHARS = 120
# Blocks that are included or excluded as a whole.
_TEXT_FLOW_TAGS = FLOW_TAGS | {"table", "thead", "tbody", "tr", "td", "th"}


class _Block:
    """An element with its site-wide average character counts: total, link text and non-template prose."""

    __slots__ = (
        "element",
        "term",
        "children",
        "chars",
        "link_chars",
        "prose",
        "weight",
        "landmarks",
        "furniture",
    )

    def __init__(self, element: Element, term: Term):
        self.element, self.term = element, term
        self.chars = term.chars / term.sightings
        self.link_chars = term.link_chars / term.sightings
        self.prose = 0 if term.is_template_text else self.chars - self.link_chars
        # Give template text a small weight to handle sites whose pages all duplicate one article.
        self.weight = self.prose + (self.chars - self.link_chars) / 1000
        self.children = []
        self.landmarks = {element.tag}
        self.furniture = element.furniture
        if element.children and element.tag not in ("nav", "aside", "footer"):
            self._add_children()

    def _add_children(self) -> None:
        self.children = list(
            map(_Block, self.element.children, self.term.match(self.element.children))
        )
        for child in self.children:
            self.landmarks |= child.landmarks
            if not child.furniture:
                self.chars += child.chars
                self.link_chars += child.link_chars
                self.prose += child.prose
                self.weight += child.weight * (_RECORD_FACTOR if child.is_record else 1)
        if self.element.tag in ("article", "main"):
            self.weight *= _ARTICLE_FACTOR
        if self.is_record and self._has_fields():
            self.prose, self.link_chars, self.chars = 0, 0, self.chars * _RECORD_FACTOR
        if self.furniture and ("main" in self.landmarks or self._wraps_an_article()):
            self.furniture = False

    def _wraps_an_article(self) -> bool:
        """Return whether a block marked as boilerplate contains an article, e.g. a form around the whole page."""
        has_body = "article" in self.landmarks or self.prose >= _ARTICLE_CHARS
        return (
            self.element.tag not in ("article", "header")
            and "h1" in self.landmarks
            and has_body
        )

    def _has_fields(self) -> bool:
        """Return whether this block has several fixed fields (e.g. author and comment) and is not text or a table."""
        num_fixed_fields = sum(
            not (term.optional or term.repeated) for term in self.term.children
        )
        return num_fixed_fields > 1 and self.element.tag not in _TEXT_FLOW_TAGS

    def continues(self, other: "_Block") -> bool:
        """Return whether this block and ``other`` are parts of the same text, so neither is the full article."""
        if self.term is other.term:
            return True
        if self.element.tag == other.element.tag == "section":
            return self.prose > 0
        is_plain_text = all(
            child.element.text for child in self.children + other.children
        )
        return (
            is_plain_text
            and self.element.label == other.element.label
            and self.term.sightings == 1
        )

    @property
    def is_record(self) -> bool:
        """Whether this block is a repeated container without a heading, such as a user comment."""
        return (
            self.term.repeated
            and self.element.tag not in FLOW_TAGS
            and HEADING_TAGS.isdisjoint(self.landmarks)
        )

    @property
    def rank(self) -> float:
        """Score for how likely this block is to contain the article, relative to its siblings."""
        return self.weight * (
            _RECORD_FACTOR
            if self.is_record
            else _HEADLINE_FACTOR if "h1" in self.landmarks else 1
        )


def extract_article_text(page: Element, wrapper: Term) -> str:
    """Return the article's text blocks in document order, joined by spaces."""
    region, headlines = _Block(page, wrapper), []
    while article_child := _find_article_child(region):
        preceding = region.children[: region.children.index(article_child)]
        in_main = "main" not in article_child.landmarks and region.element.tag != "page"
        headlines += [
            headline
            for block in preceding
            for headline in _iter_headlines(block, in_main)
            if headline.prose
        ]
        region = article_child
    if "h1" in region.landmarks:
        headlines = []
    # If the article itself is the same on every page, template text cannot be distinguished from content.
    content_varies = region.prose >= (region.chars - region.link_chars) / 4
    return " ".join(
        chain(*map(_iter_content_texts, headlines[-1:]), _texts(region, content_varies))
    )


def _find_article_child(region: _Block) -> _Block | None:
    """Return the single child that contains the article, or None if ``region`` itself is the article."""
    children = [child for child in region.children if not child.furniture]
    best = max(children, key=lambda child: child.rank, default=None)
    if (
        not best
        or not best.rank
        or best.element.tag in FLOW_TAGS
        or region.element.tag == "article"
    ):
        return None
    total = sum(child.rank for child in children)
    flow_weight = sum(
        child.weight
        for child in children
        if child.element.tag in FLOW_TAGS and child.element.tag != "h1"
    )
    standalone = not any(
        child is not best and child.continues(best) for child in children
    )
    return (
        best
        if standalone
        and best.rank > _LEAST_SHARE * total
        and flow_weight < _MOST_LOOSE_SHARE * total
        else None
    )


def _iter_headlines(block: _Block, in_headers: bool) -> Iterator[_Block]:
    if block.element.tag == "h1":
        yield block
    elif "h1" in block.landmarks and (
        not block.furniture or in_headers and block.element.tag == "header"
    ):
        for child in block.children:
            yield from _iter_headlines(child, in_headers)


def _texts(block: _Block, skip_template: bool) -> Iterator[str]:
    """Yield the text in ``block``, excluding boilerplate, link lists and, if ``skip_template``, template text."""
    for child in block.children:
        if child.furniture:
            for headline in _iter_headlines(
                child, in_headers=block.element.tag != "page"
            ):
                yield from _iter_content_texts(headline)
        elif child.element.tag in HEADING_TAGS or _is_article_content(
            child, skip_template
        ):
            yield from (
                _iter_content_texts(child)
                if child.element.tag in _TEXT_FLOW_TAGS
                else _texts(child, skip_template)
            )


def _iter_content_texts(block: _Block) -> Iterator[str]:
    if block.element.text:
        yield block.element.text
    for child in block.children:
        if not child.furniture:
            yield from _iter_content_texts(child)


def _is_article_content(block: _Block, skip_template: bool) -> bool:
    if 2 * block.link_chars > block.chars:
        return block.element.label == "p" and not all(
            child.term.is_template_text for child in block.children
        )
    return block.prose > 0 or not skip_template
