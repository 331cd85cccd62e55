"""Parse HTML, including malformed markup, into the leaf text blocks of its element tree."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

from wakeledger.operators.in_task import runs_in_task

# Zone labels inferred from the markup around a block. FURNITURE marks boilerplate.
UNMARKED = "unmarked"
ARTICLE = "article"
FURNITURE = "furniture"
FORM = "form"
# Provisional zone for an article nested in boilerplate, resolved once the whole page is parsed.
_ENCLOSED = "enclosed"

# Block-level elements. All other elements are treated as inline, except for widgets.
BLOCK_TAGS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol
    option p pre section select summary table tbody td tfoot th thead tr ul""".split()
)
# Tag names and class, id or role keywords that indicate article content or boilerplate.
ARTICLE_WORDS = frozenset("article content entry main post story".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement alert aside banner breadcrumb breadcrumbs button byline comment
    comments complementary consent contentinfo cookie cookies copyright dialog footer masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies reply
    search select share sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
# Elements that contain blocks rather than inline text.
_CONTAINER_TAGS = frozenset("article body div figure main section".split())
# Void elements have no content; the text of media elements is only fallback content.
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_MEDIA_TAGS = frozenset("audio canvas object video".split())
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "option": ("option",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# An unterminated construct consumes the rest of the page, so no input is scanned twice.
_TOKEN = re.compile(
    r"""((?:[^<]++|<(?![a-z/!?]))++)
    | <!--(?:-?>|.*?(?:-->|\Z))
    | <(script|style|title|noscript|template|textarea|iframe|svg)(?![\w-])
        (?:[^>]*+(?<=/)>|.*?(?:</\2(?![\w-])[^>]*+>?|\Z))
    | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    | <[^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I
)
# Names like "has-comments" or "tag-search" describe an element's state or topic, not its role.
_QUALIFIER = re.compile(
    r"(?<![a-z])(?:category|has|no|tag|topic|with|without)[-_][\w-]*", re.I
)
_HREF_ATTRIBUTE = re.compile(r"(?<![\w-])href\b", re.I)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Truncate references for Python's int parsing limit; eight digits already exceed any code point.
_LONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class ElementContext(NamedTuple):
    """An element's ``tag``, parent and ancestor tags, and its own or inherited name keywords."""

    tag: str = "body"
    parent_tag: str = "html"
    ancestors: frozenset[str] = frozenset()
    words: frozenset[str] = frozenset()
    zone: str = UNMARKED


class TextBlock(NamedTuple):
    """A block of text with its link density, element context and container element index."""

    text: str
    link_share: float
    place: ElementContext
    container: int


@runs_in_task
def leaf_blocks(html: str) -> list[TextBlock]:
    """Return the non-empty text spans between block boundaries, in document order.

    Character references are decoded, and whitespace and line breaks collapse to single spaces.
    Scripts, styles, comments and similar are skipped. Unmatched end tags close nothing; a matching
    one also closes any unclosed descendants. Anchors without ``href`` do not count as links. An
    inline or custom element that starts between blocks and has a boilerplate name, such as
    ``<span class="ad">`` or ``<cookie-banner>``, is treated as a widget and gets its own blocks.
    """
    blocks = []
    fragments = []
    link_chars = 0
    in_link = False
    in_text = False
    open_elements = [(ElementContext(), 0)] * 2
    open_tags = Counter()

    def pop_element() -> str:
        context, _ = open_elements.pop()
        open_tags[context.tag] -= 1
        return context.tag

    tokens = _TOKEN.findall(html.removeprefix("\N{BYTE ORDER MARK}")) + [
        ("", "", "", "hr", "")
    ]
    for index, (text, _, closing, tag, attributes) in enumerate(tokens, 1):
        if text:
            fragments.append(
                unescape(_LONG_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
            )
            link_chars += in_link * len(fragments[-1].strip())
            in_text = in_text or bool(fragments[-1].strip())
            continue
        if (tag := tag.lower()) == "a":
            in_link = not closing and bool(_HREF_ATTRIBUTE.search(attributes))
        between_blocks = (
            not (in_text or closing) and open_elements[-1][0].tag in _CONTAINER_TAGS
        )
        if tag == "br":
            fragments.append(" ")
        elif (
            tag in BLOCK_TAGS
            or open_tags.get(tag)
            or (between_blocks and _is_widget(tag, attributes))
        ):
            if in_text:
                text = " ".join("".join(fragments).split())
                (_, container), (context, _) = open_elements[-2:]
                blocks.append(
                    TextBlock(text, min(1, link_chars / len(text)), context, container)
                )
            fragments, link_chars, in_text = [], 0, False
            if closing:
                while open_tags[tag] and pop_element() != tag:
                    pass
                continue
            while open_elements[-1][0].tag in (
                "p",
                *_IMPLICITLY_CLOSED_BY.get(tag, ()),
            ):
                pop_element()
            if tag != "hr":
                open_elements.append(
                    (_child_context(open_elements[-1][0], tag, attributes), index)
                )
                open_tags[tag] += 1
    return _resolve_enclosed_zones(blocks)


def _extract_name_words(tag: str, attributes: str) -> frozenset[str]:
    """Return the words in an element's class, id, role and itemprop, plus any custom tag name."""
    names = " ".join([*_NAME_ATTRIBUTE.findall(attributes), tag if "-" in tag else ""])
    return frozenset(map(str.lower, _NAME_WORD.findall(_QUALIFIER.sub("", names))))


def _is_widget(tag: str, attributes: str) -> bool:
    """Return whether an element is media or has a boilerplate name.

    Void, self-closing and document-level elements never qualify, nor do anchors without ``href``.
    """
    if tag in _VOID_TAGS or tag in ("body", "head", "html") or attributes.endswith("/"):
        return False
    if tag == "a" and not _HREF_ATTRIBUTE.search(attributes):
        return False
    return tag in _MEDIA_TAGS or bool(
        _extract_name_words(tag, attributes) & BOILERPLATE_WORDS
    )


def _child_context(parent: ElementContext, tag: str, attributes: str) -> ElementContext:
    words = _extract_name_words(tag, attributes)
    zone = _classify_zone(parent.zone, tag, words | {tag})
    return ElementContext(
        tag, parent.tag, parent.ancestors | {parent.tag}, words or parent.words, zone
    )


def _classify_zone(parent_zone: str, tag: str, words: frozenset[str]) -> str:
    """Return an element's zone, given the zone of its parent.

    Boilerplate propagates to descendants, except ``<main>`` and ``<article>``. Article keywords
    override a form zone, because some sites wrap the whole page in a form.
    """
    if tag == "main":
        return ARTICLE
    is_page_header = "header" in words and parent_zone not in (ARTICLE, _ENCLOSED)
    if words & BOILERPLATE_WORDS or tag in _MEDIA_TAGS or is_page_header:
        return FURNITURE
    if parent_zone == FURNITURE:
        return _ENCLOSED if tag == "article" else FURNITURE
    if tag == "form":
        return FORM
    return (
        ARTICLE if words & ARTICLE_WORDS and parent_zone != _ENCLOSED else parent_zone
    )


def _resolve_enclosed_zones(blocks: list[TextBlock]) -> list[TextBlock]:
    """Relabel articles nested in boilerplate as either article content or boilerplate.

    They are assumed to be teasers or comments unless they hold most of the text and the page has
    no other article. In that case the wrapper is a layout element, such as ``sidebar-layout``.
    """
    chars_by_zone = Counter()
    for block in blocks:
        chars_by_zone[block.place.zone] += len(block.text)
    zone = (
        ARTICLE
        if 2 * chars_by_zone[_ENCLOSED] > chars_by_zone.total()
        and not chars_by_zone[ARTICLE]
        else FURNITURE
    )
    return [
        (
            b._replace(place=b.place._replace(zone=zone))
            if b.place.zone == _ENCLOSED
            else b
        )
        for b in blocks
    ]
