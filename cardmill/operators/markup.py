"""A lenient HTML parser that the parse stage uses to locate element boundaries in each page.

Spark has no HTML reader, and ``xpath`` rejects the unclosed tags found in real pages. Everything beyond locating
elements and their text is left to Spark expressions.
"""

import html
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from sys import intern

WHOLE_PAGE = -1
_MAX_CACHED_TAGS = 4096

# HTML void elements and list containers.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
LIST_TAGS = frozenset(("menu", "ol", "ul"))

# These patterns behave the same in Python and on the JVM. Unterminated markup extends to the end of the page.
TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
RAW_TEXT = "|".join(
    rf"(?i:{tag}(?=[\s/>]){TAG_REST}(?:[^<]++|<(?!/{tag}[\s/>]))*+[^>]*+>?)"
    for tag in ("script", "style")
)
MARKUP = rf"<(?:{RAW_TEXT}|/?[a-zA-Z]{TAG_REST}>?|!--(?:[^-]++|-(?!->))*+(?:-->)?|[!?][^>]*+>?|/[^>]*+>)"

_SPLIT = re.compile(f"({MARKUP})", re.ASCII)
_TAG = re.compile(rf"<(/?)([a-zA-Z][^\s/>]*+)({TAG_REST})>", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_RAW_END = re.compile(r"</(?:script|style)[^<>]*>?\Z", re.IGNORECASE)
_HIDING_STYLE = re.compile(
    r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)\s*(?:[;!]|$)",
    re.IGNORECASE,
)
# In URLs, ``&copy=1`` is a query parameter, not the copyright entity.
_PARAMETER_START = re.compile(r"&(?=\w+=)")
_LONG_DECIMAL_ENTITY = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

Selector = tuple[frozenset[str], ...]
ANY_ELEMENT: frozenset[str] = frozenset()


def unescape(text: str) -> str:
    """Decode HTML entities. Decimal code points are truncated to eight digits, which still decode to U+FFFD."""
    if "&" not in text:
        return text
    return html.unescape(
        _LONG_DECIMAL_ENTITY.sub(r"&#\1", text) if "&#" in text else text
    )


def parse_selector(selector: str) -> Selector:
    """Split a CSS selector into descendant steps, each a set of tag and ``.class`` names an element must match."""
    steps = selector.split()
    if not steps or not all(
        re.fullmatch(r"(?:[a-zA-Z][\w-]*)?(?:\.[\w-]+)*", step) for step in steps
    ):
        raise ValueError(
            f"unsupported selector {selector!r}: use tag, .class or tag.class, with spaces between steps"
        )
    parts = (re.findall(r"\.?[\w-]+", step) for step in steps)
    return tuple(
        frozenset(name if name.startswith(".") else name.lower() for name in names)
        for names in parts
    )


class Tag:
    """A parsed markup token. ``name`` is empty for comments, declarations and truncated tags."""

    __slots__ = ("name", "opens", "is_leaf", "attributes", "names", "hides", "raw_text")

    def __init__(self, markup: str) -> None:
        tag_match = _TAG.match(markup)
        slash, name, attr_text = tag_match.groups() if tag_match else ("/", "", "")
        self.name = name = intern(name.lower())
        self.opens = not slash
        # For duplicate attributes, keep the first occurrence.
        self.attributes = attrs = {
            key.lower(): a or b or c
            for key, a, b, c in reversed(_ATTRIBUTE.findall(attr_text))
        }
        self.names = (
            name,
            *{
                f".{class_name}"
                for class_name in unescape(attrs.get("class", "")).split()
            },
        )
        self.hides = "hidden" in attrs or (
            "style" in attrs and bool(_HIDING_STYLE.search(unescape(attrs["style"])))
        )
        is_raw = name in ("script", "style")
        self.is_leaf = is_raw or name in VOID_TAGS
        self.raw_text = _RAW_END.sub("", markup[tag_match.end() :]) if is_raw else ""


class TagCache(dict):
    """A cache of parsed tags keyed by markup. Avoids reparsing the few dozen tags that result pages repeat."""

    def __missing__(self, markup: str) -> Tag:
        if len(self) >= _MAX_CACHED_TAGS:
            self.clear()
        tag = self[markup] = Tag(markup)
        return tag


class Page:
    """A parsed page. Each element is identified by its start tag's index and spans up to its ``ends`` entry."""

    def __init__(self, markup: str, cache: TagCache) -> None:
        self.pieces = _SPLIT.split(markup)
        self.texts = self.pieces[::2]
        self.tags = list(map(cache.__getitem__, self.pieces[1::2]))
        # These lists have an extra trailing entry for WHOLE_PAGE.
        self.ends = [len(self.tags)] * len(self.texts)
        self.parents = [WHOLE_PAGE] * len(self.texts)
        self.hidden = [False] * len(self.texts)
        self._cache = cache
        self._named: dict[str, list[int]] = defaultdict(list)
        self._fitting: dict[frozenset[str], list[int]] = {}
        self._pair_tags()

    def _pair_tags(self) -> None:
        ends = self.ends
        parents = self.parents
        hidden = self.hidden
        elements_by_name = self._named
        current, open_tags = WHOLE_PAGE, []
        for index, tag in enumerate(self.tags):
            name, is_start_tag = tag.name, tag.opens
            if (
                (name == "li" and _closes_open_list_item(open_tags))
                if is_start_tag
                else name in open_tags
            ):
                closed_name = None
                while closed_name != name:
                    ends[current] = index
                    current = parents[current]
                    closed_name = open_tags.pop()
            if is_start_tag:
                for key in tag.names:
                    elements_by_name[key].append(index)
                parents[index], hidden[index] = current, tag.hides or hidden[current]
                if tag.is_leaf:
                    ends[index] = index
                else:
                    current = index
                    open_tags.append(name)

    def select(self, selector: Selector, scope: int) -> list[int]:
        """Return the distinct elements inside ``scope`` that match the selector, in document order."""
        matches = [scope]
        for step in selector:
            if (candidates := self._fitting.get(step)) is None:
                candidates = self._fitting[step] = self._fit(step)
            ancestors = matches
            matches = []
            search_end = scope
            for ancestor in ancestors:
                if ancestor >= search_end:
                    search_end = self.ends[ancestor]
                    matches += candidates[
                        bisect_right(candidates, ancestor) : bisect_left(
                            candidates, search_end
                        )
                    ]
        return matches

    def _fit(self, step: frozenset[str]) -> list[int]:
        if step == ANY_ELEMENT:
            return [index for index, tag in enumerate(self.tags) if tag.opens]
        candidates, *others = sorted((self._named[name] for name in step), key=len)
        return (
            [
                element
                for element in candidates
                if step.issubset(self.tags[element].names)
            ]
            if others
            else candidates
        )

    def text(self, element: int) -> str:
        """Return all text inside an element, including scripts and styles, like the DOM's ``textContent``."""
        tags = self.tags
        texts = self.texts
        end = self.ends[element]
        if end == element + 1:
            return unescape(texts[end])
        fragments = [
            tags[index].raw_text + unescape(texts[index + 1])
            for index in range(element, end)
        ]
        return "".join(fragments) or tags[element].raw_text

    def prose(self, element: int) -> str:
        """Return the text inside an element, excluding script and style content."""
        return "".join(
            map(
                unescape, filter(None, self.texts[element + 1 : self.ends[element] + 1])
            )
        )

    def displayed(self, element: int) -> str:
        """Return an element's text nodes joined by spaces, excluding those inside hidden descendants."""
        visible_texts, start = [], element + 1
        for descendant in range(start, self.ends[element]):
            if self.hidden[descendant] and self.tags[descendant].hides:
                visible_texts += self.texts[start : descendant + 1]
                start = max(start, self.ends[descendant] + 1)
        return " ".join(
            map(
                unescape,
                filter(
                    None, visible_texts + self.texts[start : self.ends[element] + 1]
                ),
            )
        )

    def attribute(self, element: int, name: str) -> str | None:
        """Return the decoded value of an element's attribute. ``name`` must be lowercase."""
        value = (
            None if element == WHOLE_PAGE else self.tags[element].attributes.get(name)
        )
        return (
            unescape(_PARAMETER_START.sub("&amp;", value))
            if value and "&" in value
            else value
        )

    def source(self, element: int) -> str:
        """Return the element's original markup, including its end tag if it has an explicit one."""
        end = self.ends[element]
        name = self.tags[element].name
        has_end_tag = (
            end < len(self.tags)
            and self.tags[end].name == name
            and not self.tags[end].opens
        )
        return "".join(
            self.pieces[2 * element + 1 : 2 * end + 1 + (has_end_tag or end == element)]
        )

    def excerpt(self, element: int) -> "Page":
        """Parse the element's markup as a standalone page."""
        return Page(self.source(element), self._cache)


def _closes_open_list_item(open_tags: list[str]) -> bool:
    """Check whether a new ``li`` implicitly closes an open ``li`` in the same list."""
    for name in reversed(open_tags):
        if name == "li" or name in LIST_TAGS:
            return name == "li"
    return False
