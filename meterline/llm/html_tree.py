"""Parse HTML into a tree of block elements with text runs as leaves. Inline elements are only counted."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to `p`.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dd", "dt"),
    "dd": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Common boilerplate indicators: tags, ARIA roles, and keywords in a class or id.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie
    cookies footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
# Keywords that identify an article container, and generic layout keywords that qualify a boilerplate name.
CONTENT_WORDS = frozenset("article body content entry main post story".split())
LAYOUT_WORDS = CONTENT_WORDS | frozenset(
    """area articles bar block bottom box buttons container form header inner item items left links list page panel
    posts primary reader right secondary section site slot stories thread top unit user wrap wrapper""".split()
)

# Density multipliers for boilerplate subtrees. The standard defines some tags and roles as non-content. A form or a
# class or id match is penalised less, because such an element may also wrap the whole page.
DECLARED_FURNITURE = 1 / 1024
LIKELY_FURNITURE = 1 / 32

# Character references this long can exceed Python's digit limit for integer conversion.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{600,};?")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names such as `has-sidebar` or `tag-cookies` describe the content they wrap.
_DESCRIPTIVE_NAME = re.compile(
    r"(?<![^\s_-])(?:has|with|without|no|tag|category)[-_]\S*"
)


@dataclass(eq=False)
class Node:
    """An HTML element, or a text node if `tag` is empty. Character and tag counts cover its subtree."""

    tag: str
    parent: "Node | None"
    classes: str = ""
    text: str = ""
    # The element's own multiplier (0 if hidden), and the cumulative product of multipliers from the root.
    factor: float = 1.0
    weight: float = 1.0
    is_article: bool = False
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    # The number of text runs, and their weighted count of non-link characters.
    blocks: int = 0
    prose: float = 0.0
    density: float = 0.0
    density_sum: float = 0.0

    def path_to_body(self) -> Iterator["Node"]:
        node = self
        while node:
            yield node
            node = node.parent


def parse_page(html: str) -> list[Node]:
    """Parse a page and return its nodes in document order, starting with the body."""
    builder = _TreeBuilder()
    builder.feed(
        _OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html).removeprefix(
            "\N{BYTE ORDER MARK}"
        )
    )
    builder.close()
    builder.end_run()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", None)]
        self._open = [self.nodes[0]]
        self._open_tags: Counter[str] = Counter()
        self._run = Node("", None)
        self._parts: list[str] = []
        self._in_link = False
        # The inline or embedded element whose content is being skipped, and its nesting depth.
        self._skipped_tag, self._skipped_depth = "", 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._skipped_depth:
            self._skipped_depth += tag == self._skipped_tag
        elif tag in BLOCKS:
            self._start_block(tag, dict(attrs))
        elif tag == "hr":
            self.end_run()
        elif tag == "br":
            self._parts.append(" ")
        elif tag in VOID_TAGS or tag in ("html", "head", "body"):
            self._run.tags += tag == "img"
        elif tag in NON_TEXT_TAGS or (attrs and _is_hidden(dict(attrs))):
            self._skipped_tag, self._skipped_depth = tag, 1
        else:
            self._run.tags += 1
            if tag == "a" and "href" in dict(attrs):
                self._run.links += 1
                self._in_link = True

    def handle_endtag(self, tag: str) -> None:
        if self._skipped_depth and tag == self._skipped_tag:
            self._skipped_depth -= 1
        elif (
            self._skipped_depth
            and self._skipped_tag in NON_TEXT_TAGS
            and tag not in BOILERPLATE_TAGS
        ):
            return
        elif tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            self._skipped_depth, self._in_link = 0, False
            self.end_run()
            while self._end_block() != tag:
                continue

    def handle_data(self, data: str) -> None:
        if not self._skipped_depth:
            self._parts.append(data)
            if self._in_link:
                self._run.link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse `<![...>` as a comment, as browsers do. The standard library parser may raise an error on it."""
        return self.parse_bogus_comment(start, report)

    def end_run(self) -> None:
        """Flush the text buffered since the last block boundary into a leaf of the current element."""
        if not self._parts and not self._run.tags:
            return
        run, self._run = self._run, Node("", None)
        run.parent, run.text = self._open[-1], " ".join("".join(self._parts).split())
        run.chars = len(run.text)
        self.nodes.append(run)
        self._parts.clear()

    def _start_block(self, tag: str, attributes: dict[str, str | None]) -> None:
        self.end_run()
        for implied_end_tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
            if self._open[-1].tag == implied_end_tag:
                self._end_block()
        node = Node(tag, self._open[-1], attributes.get("class") or "")
        node.is_article = (
            tag == "article" or attributes.get("itemprop") == "articleBody"
        )
        node.factor = _weight_factor(
            tag, attributes, self._open_tags["article"] + self._open_tags["main"] > 0
        )
        self.nodes.append(node)
        self._open.append(node)
        self._open_tags[tag] += 1

    def _end_block(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )


def _weight_factor(
    tag: str, attributes: dict[str, str | None], in_article: bool
) -> float:
    """Return an element's density multiplier. A header counts as boilerplate unless it is inside an article."""
    if attributes and _is_hidden(attributes):
        return 0.0
    if tag in BOILERPLATE_TAGS or attributes.get("role") in BOILERPLATE_ROLES:
        return DECLARED_FURNITURE
    words = {tag, *(_class_and_id_keywords(tag, attributes) if attributes else ())}
    is_likely_boilerplate = (
        tag == "form"
        or not words.isdisjoint(BOILERPLATE_WORDS)
        or ("header" in words and not in_article)
    )
    return LIKELY_FURNITURE if is_likely_boilerplate else 1.0


def _class_and_id_keywords(tag: str, attributes: dict[str, str | None]) -> set[str]:
    """Return the class and id keywords that indicate an element's purpose, or none if any name marks it as content.

    Heading ids are ignored because they only repeat the heading text. Names like `related-work` on a section are
    ignored because they describe its topic.
    """
    raw_names = " ".join(
        filter(
            None,
            [
                attributes.get("class"),
                None if tag in HEADINGS else attributes.get("id"),
            ],
        )
    )
    names = [
        set(map(str.lower, _NAME_WORD.findall(name)))
        for name in _DESCRIPTIVE_NAME.sub("", raw_names).split()
    ]
    if any(len(words) > 1 and words <= CONTENT_WORDS for words in names):
        return set()
    if tag in ("article", "main", "section"):
        names = [words for words in names if words - BOILERPLATE_WORDS <= LAYOUT_WORDS]
    return set().union(*names)
