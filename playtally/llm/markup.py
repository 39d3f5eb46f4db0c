"""A lenient HTML parser that builds a well-formed tree of block elements and text nodes from any markup."""

import re
from collections import Counter
from html import unescape

TEXT = "#text"
_MAX_DEPTH, _MAX_LABEL = 64, 80

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_TOKEN_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|(script|style|title|textarea|noscript|iframe)(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_SERIAL_NUMBER_PATTERN = re.compile(r"(?<=[-_])\d+\b|\d{4,}")

# Inline tags do not split text, spacing tags act as a space, and void tags split text but have no content.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
_SPACING_TAGS = frozenset("br html head body".split())
_VOID_TAGS = frozenset("area base col embed hr input link meta param track".split())
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li", "p"},
    "dt": {"dt", "dd", "p"},
    "dd": {"dt", "dd", "p"},
    "td": {"td", "th", "p"},
    "th": {"td", "th", "p"},
    "tr": {"tr", "td", "th", "p"},
    "option": {"option"},
    "button": set(),
    "label": set(),
    "select": set(),
    "svg": set(),
}
# Tags and class, id or role keywords that indicate boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog discussion disqus foot footer gdpr masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing side "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)


class Element:
    """A block element with its children, or a text node if the tag is ``TEXT``.

    ``label`` combines the tag with its classes, id and role. ``furniture`` is true if the markup hides
    the element or identifies it as boilerplate, such as a menu or an ad.
    """

    __slots__ = ("tag", "label", "furniture", "children", "text", "link_chars")

    def __init__(
        self,
        tag: str,
        label: str,
        is_boilerplate: bool = False,
        text: str = "",
        link_chars: int = 0,
    ):
        self.tag = tag
        self.label = label
        self.furniture = is_boilerplate
        self.text = text
        self.link_chars = link_chars
        self.children: list[Element] = []


def parse(html: str) -> Element:
    """Parse HTML into a block tree without scripts, styles or comments, decoding entities and collapsing whitespace."""
    builder = _TreeBuilder()
    tokens = _TOKEN_PATTERN.split(html)
    builder.add_text(tokens[0])
    for closing, tag, attributes, text in zip(
        tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
    ):
        if closing:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


class _TreeBuilder:
    """Builds the tree, inferring missing end tags. Blocks beyond ``_MAX_DEPTH`` are flattened into their parent."""

    def __init__(self):
        self._open = [("", Element("page", "page"))]
        self._counts = Counter()
        self._run = []
        self._link_chars = 0
        self._in_link = False

    def add_text(self, text: str) -> None:
        text = unescape(text)
        self._run.append(text)
        if self._in_link:
            self._link_chars += len(text)

    def open(self, tag: str, attributes: str) -> None:
        if tag in _SPACING_TAGS:
            self._run.append(" ")
            return
        label, is_boilerplate = _describe(tag, attributes)
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        if tag in _INLINE_TAGS and (
            tag in ("img", "source", "wbr")
            or not (is_boilerplate or self._counts.get(tag))
        ):
            return
        self._end_run()
        while tag not in _INLINE_TAGS and self._open[-1][0] in _IMPLIED_END_TAGS.get(
            tag, ("p",)
        ):
            self._pop()
        if (
            tag in _VOID_TAGS
            or attributes.endswith("/")
            and (tag == "svg" or self._counts.get("svg"))
        ):
            return
        element = parent = self._open[-1][1]
        if len(self._open) < _MAX_DEPTH:
            element = Element(tag, label, is_boilerplate)
            parent.children.append(element)
        self._open.append((tag, element))
        self._counts[tag] += 1

    def close(self, tag: str) -> None:
        if self._counts.get(tag):
            self._end_run()
            while self._pop() != tag:
                pass
        elif tag not in _INLINE_TAGS:
            self._run.append(" ")
        if tag in ("a", "li", "td", "p", "div", "nav"):
            self._in_link = False

    def finish(self) -> Element:
        self._end_run()
        return self._open[0][1]

    def _pop(self) -> str:
        tag, _ = self._open.pop()
        self._counts[tag] -= 1
        return tag

    def _end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                self._open[-1][1].children.append(
                    Element(TEXT, TEXT, False, text, min(self._link_chars, len(text)))
                )
            self._run, self._link_chars = [], 0


def _describe(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's label and whether it is boilerplate."""
    names, is_boilerplate = [], tag in _BOILERPLATE_TAGS
    for name, *values in _ATTRIBUTE_PATTERN.findall(attributes) if attributes else ():
        name = name.lower()
        if name in ("class", "id", "role"):
            names += _SERIAL_NUMBER_PATTERN.sub("", "".join(values)).split()
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in "".join(values).replace(" ", "")
        ):
            is_boilerplate = True
    if not names:
        return tag, is_boilerplate
    # Ignore names like "has-sidebar" or "tag-cookies", which describe the content, and heading ids,
    # which repeat the heading text.
    hints = " ".join(
        n
        for n in names
        if not n.startswith(("has-", "no-", "with-", "tag-", "category-"))
    )
    words = (
        ()
        if tag in ("main", "h1", "h2", "h3")
        else re.findall("[a-z]+|[A-Z][a-z]+|[A-Z]+", hints)
    )
    is_boilerplate = is_boilerplate or not _BOILERPLATE_WORDS.isdisjoint(
        map(str.lower, words)
    )
    return ".".join((tag, *sorted(names)))[:_MAX_LABEL], is_boilerplate
