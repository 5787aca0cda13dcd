"""Parse an HTML page into a scored element tree in linear time, handling malformed markup much like a browser."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# State or topic class names, and numbers within names, vary between pages that share a template.
_INCIDENTAL_CLASS = re.compile(r"(?:has|with|no|is|tag|category|author)[-_]")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d+|\d{3,}")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")

# HTML tags grouped by their role in a page.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
_CONTAINER_TAGS = set("article center div form main section td".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_LEAD_IN_TAGS = _HEADING_TAGS | {"header", "figure", "p"}
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | set("p pre blockquote br hr ul ol li dl dt dd table caption tr th".split())
)
_BLOCK_TAGS |= set(
    "address aside details dialog fieldset figcaption figure footer header menu nav summary".split()
)
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
# The open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(
    _HEADING_TAGS, _HEADING_TAGS
)

# ARIA roles and class name keywords that indicate boilerplate: anything surrounding or interrupting the article.
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads adsense advert adverts advertisement advertising aside banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright discussion foot footer gdpr header login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply share sharing side
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Headings that identify boilerplate sections with uninformative class names.
_BOILERPLATE_HEADING = re.compile(
    r"[\d\s]*+((reader )?comments?|replies|leave a (comment|reply)|related( \w+)?|advertisement)[\d\s():]*+",
    re.I,
)

# The fraction of a container's score that propagates to its parent.
_CHILD_SCORE_WEIGHT = 0.5


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. If `suspect`, it is boilerplate unless it wraps the page, as a form or `sidebar-layout` can."""

    tag: str
    parent: "Element | None" = None
    names: tuple[str, ...] = ()
    block_depth: int = 0
    in_link: bool = False
    furniture: bool = False
    suspect: bool = False
    may_wrap: bool = False
    has_headline: bool = False
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    score: float = 0.0

    def step(self) -> str:
        """Return the element's path segment: its tag and normalised class names, e.g. `div.entry.post-#`."""
        normalised_names = (
            name if name.startswith("col") else _SERIAL_NUMBER.sub("#", name)
            for name in self.names
        )
        return ".".join([self.tag, *sorted(normalised_names)])

    def ancestry(self) -> list["Element"]:
        """Return this element and its ancestors, innermost first."""
        ancestors = [self]
        while ancestors[-1].parent:
            ancestors.append(ancestors[-1].parent)
        return ancestors


class Outline:
    """A parsed page. Containers score their non-link, non-boilerplate text plus half of each child container's score."""

    def __init__(self, markup: str):
        self._elements = [Element("body")]
        self._pieces: list[tuple[int, Element, str]] = []
        self._parse(markup)
        self._score()

    def best(self) -> Element | None:
        """Select the content container from this page alone, expanded to include a headline, lead or sibling parts."""
        candidates = (
            e
            for e in reversed(self._elements)
            if not e.furniture and (e.tag in _CONTAINER_TAGS or not e.parent)
        )
        best = max(
            candidates,
            key=lambda element: element.score * (2 if element.tag == "article" else 1),
        )
        if not best.score:
            return None
        ancestors = best.ancestry()
        if article := next(
            (element for element in ancestors if element.tag == "article"), None
        ):
            return article
        if len(ancestors) > 2 and best.parent.tag in _CONTAINER_TAGS:
            siblings = [
                e
                for e in self._elements
                if e.parent is best.parent and e is not best and e.score
            ]
            if siblings and all(
                e.tag in _LEAD_IN_TAGS
                or e.tag not in _BLOCK_TAGS
                or _are_matching_siblings(e, best)
                for e in siblings
            ):
                return best.parent
        return best

    def find(self, path: str) -> Element | None:
        """Return the highest-scoring container that matches `path`, or None if there is no match."""
        segments = path.split(">")
        depths = {self._elements[0]: 1}
        for element in self._elements:
            depth = depths.get(element.parent, len(segments))
            if (
                depth < len(segments)
                and not element.furniture
                and element.step() == segments[depth]
            ):
                depths[element] = depth + 1
        return max(
            (e for e, depth in depths.items() if depth == len(segments)),
            key=lambda e: e.score,
            default=None,
        )

    def text(self, container: Element) -> str:
        """Extract the text of a container and its matching siblings, one block per line, excluding boilerplate."""
        included = {container}
        for element in self._elements:
            if not element.furniture and (
                element.parent in included or _are_matching_siblings(element, container)
            ):
                included.add(element)
        fragments = (fragment for fragment in self._pieces if fragment[1] in included)
        blocks = (
            "".join(map(itemgetter(2), block))
            for _, block in groupby(fragments, itemgetter(0))
        )
        return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))

    def _parse(self, markup: str) -> None:
        stack = self._elements[:]
        open_depths = defaultdict(list)
        block_id = position = 0

        def close_from(depth: int) -> None:
            while len(stack) > depth:
                open_depths[stack.pop().tag].pop()

        for match in _MARKUP.finditer(markup):
            if match.start() > position:
                self._add_text(block_id, stack[-1], markup[position : match.start()])
            position = match.end()
            _, is_end, tag, attributes = match.groups()
            if not tag:
                continue
            is_block = (tag := tag.lower()) in _BLOCK_TAGS
            block_id += is_block
            if (is_end or tag == "a") and open_depths[tag]:
                depth = open_depths[tag][-1]
                if is_end or depth > stack[-1].block_depth:
                    close_from(depth)
            if is_end:
                continue
            while is_block and (
                (open_tag := stack[stack[-1].block_depth].tag) == "p"
                or open_tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                close_from(stack[-1].block_depth)
            if (
                tag not in _VOID_TAGS
                and not attributes.endswith(('"/', "'/", " /"))
                and attributes != "/"
            ):
                parent = stack[-1]
                depth = len(stack) if is_block else parent.block_depth
                element = Element(
                    tag, parent, block_depth=depth, in_link=parent.in_link
                )
                _annotate_element(
                    element, attributes, in_article=bool(open_depths["article"])
                )
                open_depths[tag].append(len(stack))
                stack.append(element)
                self._elements.append(element)
        self._add_text(block_id, stack[-1], markup[position:])

    def _add_text(self, block_id: int, element: Element, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_REFERENCE.sub("�", text))
        self._pieces.append((block_id, element, text))
        if (
            element.tag in _HEADING_TAGS
            and self._elements[-2] is element.parent
            and _BOILERPLATE_HEADING.fullmatch(text)
        ):
            element.parent.suspect = True
        n_chars = len(text.strip())
        element.chars += n_chars
        if element.in_link:
            element.link_chars += n_chars
        else:
            element.score += n_chars

    def _score(self) -> None:
        total_chars = sum(element.chars for element in self._elements)
        for element in reversed(self._elements[1:]):
            wraps_page = (
                element.has_headline or element.may_wrap
            ) and 2 * element.chars > total_chars
            is_menu = (
                element.links >= 3
                and element.link_chars > 0.7 * element.chars
                and element.tag != "p"
            )
            element.furniture |= (element.suspect and not wraps_page) or (
                is_menu and not element.has_headline
            )
            parent = element.parent
            parent.chars += element.chars
            parent.has_headline |= element.has_headline
            if not element.furniture:
                parent.link_chars += element.link_chars
                parent.links += element.links
                parent.score += element.score * (
                    _CHILD_SCORE_WEIGHT if element.tag in _CONTAINER_TAGS else 1
                )
        for element in self._elements[1:]:
            if element.furniture or element.parent.furniture:
                element.furniture, element.score = True, 0.0


def get_element_path(element: Element) -> str:
    return ">".join(ancestor.step() for ancestor in reversed(element.ancestry()))


def _are_matching_siblings(left: Element, right: Element) -> bool:
    """Check whether two containers are siblings with the same tag and names, as in a multi-part article."""
    is_match = (
        left.parent is right.parent
        and left.tag == right.tag
        and left.names == right.names
    )
    return is_match and (bool(left.names) or left.tag == "section")


def _annotate_element(element: Element, attributes: str, in_article: bool) -> None:
    """Set an element's names and flags from its tag and attributes."""
    tag = element.tag
    element.has_headline = tag in ("h1", "main")
    element.furniture = tag in _BOILERPLATE_TAGS or (tag == "header" and not in_article)
    element.suspect = element.may_wrap = tag == "form"
    if not attributes:
        return
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    if tag == "a" and "href" in attrs:
        element.in_link, element.links = True, 1
    classes = [
        name
        for name in attrs.get("class", "").replace(">", " ").split()
        if not _INCIDENTAL_CLASS.match(name)
    ]
    ids = (
        attrs.get("id", "").replace(">", " ").split()
        if tag in _BLOCK_TAGS and tag not in _HEADING_TAGS
        else []
    )
    element.names = tuple(classes or ids)
    words = {
        word.lower()
        for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", " ".join(classes + ids))
    }
    element.suspect |= bool(
        (words - {"header"} if in_article else words) & _BOILERPLATE_WORDS
    )
    element.may_wrap |= "layout" in words
    is_hidden = "hidden" in attrs or bool(_HIDING_STYLE.search(attrs.get("style", "")))
    element.furniture |= is_hidden or attrs.get("role") in _BOILERPLATE_ROLES
