"""Page templates learned by aligning pages, as union-free expressions.

A wrapper describes what the pages of one site have in common: elements in
their order, each of them required, optional ``?`` or repeated ``+``, and slots
for text.  Pages are added one by one.  Where a page and the wrapper disagree,
differing text becomes a slot, an element that repeats what stands before it
becomes a repeated group, and any other element becomes optional.  Two wrappers
are joined the same way, so sites can be learned in parts.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import groupby

TEXT = "#"
DEEPEST = 80
#: With more children than this, an element's rare neighbouring ones share an optional group.
MANY_CHILDREN = 200
#: The key of such a group.  Its children have no order, and one slot for each key.
RARE = "*"
LONGEST_GROUP = 3
#: A text belongs to the site's template if pages with so many different contents have its slot.
ENOUGH = 3

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|textarea|iframe|template|noscript|select|svg)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)
        (?P<more>(?:"[^"<]*+"|'[^'<]*+'|[^>"'])*+)>
    |<(?P<end2>/?)(?P<tag2>[a-z][a-z0-9:-]*+)(?P<more2>[^>]*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""",
    re.S | re.I | re.X,
)
_ATTRIBUTE = re.compile(r"""([^\s"'<>/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s"'>]++)))?""")
_NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt"
    " ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag ends an open element of these.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
    "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}
MAIN = re.compile(r"^(article|main)\b|\.(.* )?(?:id=)?(main-content|article-body|post-content|entry-content|role=main)\b")
_ASIDE_NAME = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo"
    r"|cookies?|disqus|footer|gdpr|hidden|menu|modal|nav|navbar|navigation|newsletter|notices?"
    r"|popup|promo|recommended|related|replies|respond|share|sharing|sidebar|social|sponsor\w*"
    r"|subscribe|toolbar|widget)"
)
#: Words that leave the meaning of such a name as it is, unlike those of no-sidebar or comments-open.
_PLAIN = (
    r"(?:area|article|articles|bar|block|body|bottom|box|button|buttons|col|column|container|content"
    r"|entry|form|global|group|header|icons?|inner|items?|left|links?|list|main|message|outer|overlay"
    r"|page|panel|post|posts|primary|right|row|secondary|section|site|text|title|top|unit|visually"
    r"|widgets|wp|wrap|wrapper)"
)
_ANY = rf"(?:{_ASIDE_NAME}|{_PLAIN})"
_ASIDE_TAG = re.compile(
    r"^(head|nav|footer|aside|form|button|fieldset|dialog|menu|object|audio|video|canvas)\b"
)
#: Whole names of elements beside the article, as class, id or role.
_ASIDE_CLASS = re.compile(rf"[. ](?:{_ANY}[_-]+)*{_ASIDE_NAME}(?:[_-]+{_ANY})*(?=$| )")
#: The same as ids.  Inside an article ids name its parts, so there only readers' comments count.
_ASIDE_ID = re.compile(rf"[. ]id=(?:{_ANY}[_-]+)*{_ASIDE_NAME}(?:[_-]+{_ANY})*(?=$| )")
_READERS = r"(?:comments?|disqus|replies|respond)"
_COMMENTS = re.compile(rf"[. ](?:{_PLAIN}[_-]+)*{_READERS}(?:[_-]+(?:{_PLAIN}|{_READERS}|thread))*(?=$| )")
_COMMENTS_ID = re.compile(rf"^(?!h[1-6]\b|p\b).*[. ]id={_READERS}(?:[_-]+(?:{_PLAIN}|thread))*(?=$| )")
_SITE_HEADER = re.compile(r"^header\b|[. _-](masthead|site-header|role=banner)(?=$|[ _-])")
_UNSEEN = re.compile(r"[. ]hidden(?=$| )")


@dataclass(slots=True)
class Element:
    """A page's element; text children are (text, characters inside links)."""

    tag: str
    key: str
    children: list = field(default_factory=list)
    marked: str = ""  # "article" or "main" if it holds one


def _key(tag: str, attributes: str) -> str:
    """The tag with its telling names; names with digits differ from page to page."""
    words = set()
    if "=" in attributes or "hidden" in attributes:
        for name, *values in _ATTRIBUTE.findall(attributes):
            name = name.lower()
            if name == "hidden" or (name == "style" and _NO_DISPLAY.search("".join(values))):
                words.add("hidden")
            elif name in ("class", "id", "role"):
                for word in "".join(values).lower().split():
                    if not any(c.isdigit() for c in word):
                        words.add(f"{name}={word}" if name == "id" or word == "main" else word)
    return f"{tag}.{' '.join(sorted(words))}" if words else tag


def parse(page: str) -> Element:
    """The page's block elements and text; markup inside a line of text vanishes."""
    root = Element("", "")
    stack, text, links, in_link = [root], [], 0, False
    too_deep: Counter[str] = Counter()  # open elements that count as part of the deepest one
    left_out: Counter[str] = Counter()  # open elements in one so deep that stands beside the article
    beside = ""  # the tag of that one

    def flush() -> None:
        nonlocal links
        if text:
            whole = " ".join(html.unescape("".join(text)).split())
            if whole:
                stack[-1].children.append((whole, links))
            text.clear()
            links = 0

    def add(piece: str) -> None:
        nonlocal links
        if piece and not left_out:
            text.append(piece)
            links += len(piece) if in_link else 0

    at = 0
    for m in _TOKEN.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        tag = (m["tag"] or m["tag2"] or "").lower()
        if not tag:
            if m["raw"] and m["raw"].lower() not in ("script", "style", "template"):
                flush()
            continue
        ending = bool(m["end"] or m["end2"])
        if left_out:
            if not ending:
                left_out[tag] += tag not in EMPTY
                continue
            if left_out[tag]:
                left_out[tag] -= 1
                if not left_out[beside]:
                    left_out.clear()
                continue
            if not too_deep[tag] and all(e.tag != tag for e in stack):
                continue
            left_out.clear()  # an outer element ends, and so does this one
        key = tag if ending else _key(tag, m["more"] or m["more2"] or "")
        if tag == "a":
            in_link = not ending
        if tag in INLINE and (tag == "a" or not _is_aside(key)):
            if not ending or stack[-1].tag != tag:
                continue
        flush()
        if ending and too_deep[tag]:
            too_deep[tag] -= 1
        elif ending:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    too_deep.clear()
                    break
        elif tag not in EMPTY and len(stack) >= DEEPEST:
            beside = tag
            (left_out if _is_aside(key) else too_deep)[tag] += 1
        elif tag not in EMPTY:
            if stack[-1].tag == "p" or stack[-1].tag in CLOSES.get(tag, ()):
                stack.pop()
                if tag == "tr" and stack[-1].tag == "tr":
                    stack.pop()
            element = Element(tag, key)
            stack[-1].children.append(element)
            if _is_main(key):
                mark = "main" if tag == "main" or "role=main" in key else "article"
                for outer in stack:
                    outer.marked = max(outer.marked, mark)
            stack.append(element)
    add(page[at:])
    flush()
    return root


@dataclass(slots=True)
class Slot:
    """A part of a wrapper: an element, or text with what is known about it."""

    key: str
    pages: int = 1
    optional: bool = False
    group: int = 0  # so many slots from here on repeat together
    texts: int = 0
    linked: int = 0  # texts that are links for the most part
    constant: int | None = None  # hash of a text that has always been the same
    contents: tuple[int, ...] = ()  # up to ENOUGH different contents of pages that have this text
    children: list[Slot] = field(default_factory=list)


def _texts(element: Element) -> Iterator[str]:
    for child in element.children:
        if isinstance(child, Element):
            yield from _texts(child)
        else:
            yield child[0]


def _content(page: Element) -> int:
    """A number that copies of a page share, even if a date or a menu differs."""
    longest = sorted(set(_texts(page)), key=lambda t: (-len(t), t))[:3]
    return zlib.crc32("\n".join(longest).encode("utf-8", "replace"))


def describe(element: Element, content: int | None = None) -> Slot:
    """The wrapper of a single page."""
    content = _content(element) if content is None else content
    slots = []
    for child in element.children:
        if isinstance(child, Element):
            slots.append(describe(child, content))
        else:
            text, links = child
            slots.append(Slot(TEXT, texts=1, linked=int(2 * links > len(text)),
                              constant=zlib.crc32(text.encode("utf-8", "replace")),
                              contents=(content,)))
    return Slot(element.key, children=fold(slots))


def fold(slots: list[Slot]) -> list[Slot]:
    """Turn neighbouring sequences of equal elements into repeated groups."""
    out: list[Slot] = []
    for slot in slots:
        out.append(slot)
        for n in range(1, LONGEST_GROUP + 1):
            before, last = out[-2 * n : -n], out[-n:]
            if len(before) == n and [s.key for s in before] == [s.key for s in last]:
                out[-2 * n :] = [join(a, b, same_page=True) for a, b in zip(before, last, strict=True)]
                out[-n].group = max(out[-n].group, n)
                break
    return out


def join(a: Slot, b: Slot, same_page: bool = False) -> Slot:
    """One slot that matches whatever either of two slots with one key matches."""
    pages = max(a.pages, b.pages) if same_page else a.pages + b.pages
    children = (
        by_key([*a.children, *b.children]) if a.key == RARE
        else group_rare(align(a.children, b.children), pages)
    )
    return Slot(
        a.key, pages,
        a.optional or b.optional, max(a.group, b.group), a.texts + b.texts, a.linked + b.linked,
        a.constant if a.constant == b.constant else None,
        tuple(sorted({*a.contents, *b.contents})[:ENOUGH]), children,
    )


def by_key(slots: list[Slot]) -> list[Slot]:
    """One slot for each key."""
    found: dict[str, Slot] = {}
    for slot in slots:
        found[slot.key] = join(found[slot.key], slot) if slot.key in found else slot
    return [*found.values()]


def group_rare(slots: list[Slot], pages: int) -> list[Slot]:
    """Where there are many slots, join neighbours that few of the pages have."""
    if len(slots) <= MANY_CHILDREN or pages < 2:
        return slots
    out: list[Slot] = []
    for rare, run in groupby(slots, lambda s: s.key == RARE or s.pages < max(2, pages / 100)):
        run = list(run)
        if rare and len(run) > 1:
            inside = [c for s in run for c in (s.children if s.key == RARE else [s])]
            run = [Slot(RARE, max(s.pages for s in run), optional=True, children=by_key(inside))]
        out += run
    return out


def matches(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Places of equal keys in two lists, as many as can be matched in order.

    A row of the table of common lengths is one whole number: bit k is 0 where the
    length grows at b's key k.  So a row takes a few operations, however long b is.
    """
    shorter = min(len(a), len(b))
    start = next((i for i in range(shorter) if a[i] != b[i]), shorter)
    end = next((i for i in range(shorter - start) if a[-1 - i] != b[-1 - i]), shorter - start)
    own_a, own_b = a[start : len(a) - end], b[start : len(b) - end]
    places: dict[str, int] = {}
    for k, key in enumerate(own_b):
        places[key] = places.get(key, 0) | 1 << k
    full = (1 << len(own_b)) - 1
    rows = [full]
    for key in own_a:
        same = rows[-1] & places.get(key, 0)
        rows.append(((rows[-1] + same) | (rows[-1] - same)) & full)
    found = []
    i, k = len(own_a), len(own_b)
    while i and k:
        if rows[i] >> (k - 1) & 1:
            k -= 1
        elif own_a[i - 1] == own_b[k - 1]:
            i, k = i - 1, k - 1
            found.append((start + i, start + k))
        else:
            i -= 1
    return [
        *((n, n) for n in range(start)), *reversed(found),
        *((len(a) - n, len(b) - n) for n in range(end, 0, -1)),
    ]


def align(a: list[Slot], b: list[Slot]) -> list[Slot]:
    keys_a, keys_b = [s.key for s in a], [s.key for s in b]
    if keys_a == keys_b:
        return [join(x, y) for x, y in zip(a, b, strict=True)]
    out: list[Slot] = []
    i = k = 0
    for next_i, next_k in [*matches(keys_a, keys_b), (len(a), len(b))]:
        for slot in [*a[i:next_i], *b[k:next_k]]:
            slot.optional = True
            out.append(slot)
        if next_i < len(a):
            out.append(join(a[next_i], b[next_k]))
        i, k = next_i + 1, next_k + 1
    return fold(out)


def expression(slot: Slot) -> str:
    """The wrapper as text, for people."""
    parts = []
    for i, s in enumerate(slot.children):
        inner = f"<{s.key}>{expression(s)}</>" if s.key != TEXT else TEXT
        parts.append(f"({inner})?" if s.optional else inner)
        for start in range(i + 1):
            n = slot.children[start].group
            if n and start + n == i + 1:
                parts[start] = "(" + parts[start]
                parts[i] += ")+"
    return "".join(parts)


def dump(slot: Slot) -> str:
    def plain(s: Slot) -> list:
        return [s.key, s.pages, int(s.optional), s.group, s.texts, s.linked, s.constant,
                s.contents, [plain(c) for c in s.children]]

    return json.dumps(plain(slot), separators=(",", ":"))


def load(text: str) -> Slot:
    def build(x: list) -> Slot:
        return Slot(x[0], x[1], bool(x[2]), *x[3:7], tuple(x[7]), [build(c) for c in x[8]])

    return build(json.loads(text))


@lru_cache(10_000)
def _is_main(key: str) -> bool:
    return bool(MAIN.search(key))


@lru_cache(10_000)
def _is_aside(key: str) -> bool:
    return bool(_ASIDE_TAG.search(key) or _ASIDE_CLASS.search(key))


@lru_cache(10_000)
def _is_comments(key: str) -> bool:
    return bool(_COMMENTS.search(key) or _COMMENTS_ID.search(key))


def _is_skipped(element: Element, in_main: bool, in_article: bool, open_asides: bool) -> bool:
    """Whether an element stands beside the article, with all it holds."""
    key = element.key
    if _ASIDE_TAG.search(key):
        return True
    if element.tag in ("html", "body", "main") or element.marked == "main":
        return False  # class names of these tell the page's layout
    if element.tag == "article" and not in_article:
        return bool(_UNSEEN.search(key)) or _is_comments(key)
    if _is_comments(key):
        return True
    if element.marked and open_asides:
        return False
    if in_main:
        return _is_aside(key)
    return _is_aside(key) or bool(_ASIDE_ID.search(key) or _SITE_HEADER.search(key))


@dataclass(slots=True)
class Found:
    """A page's texts: the marked article's own, what the site repeats in it, and those outside."""

    main: list[str] = field(default_factory=list)
    template: list[str] = field(default_factory=list)
    other: list[str] = field(default_factory=list)
    headings: list[str] = field(default_factory=list)  # repeated ones, until it is known what follows
    open_asides: bool = False  # whether to look for the article in elements named like asides

    def add(self, text: str, repeated: bool, heading: bool) -> None:
        """Take a text of the marked article.

        A heading that the site repeats belongs to what follows it: "Ingredients"
        stays with the recipe's own list, "Read more" goes with the links below.
        """
        if repeated and heading:
            self.headings.append(text)
            return
        to = self.template if repeated else self.main
        to += [*self.headings, text]
        self.headings.clear()

    def end_article(self) -> None:
        self.template += self.headings
        self.headings.clear()


class Extractor:
    """Reads the main text of a site's pages through its wrapper."""

    def __init__(self, wrapper: Slot):
        self._wrapper = wrapper
        self._known: dict[int, dict[str, tuple[list[int], list[Slot]]]] = {}

    def __call__(self, page: str) -> str:
        root = parse(page)
        found = Found()
        self._read(root, self._wrapper, False, False, found)
        text = " ".join(found.main or found.template or found.other)
        if root.marked and not (found.main or found.template):
            # The marked article is inside an element named like a sidebar, or it is only a teaser there.
            found = Found(open_asides=True)
            self._read(root, self._wrapper, False, False, found)
            text = max(text, " ".join(found.main or found.template), key=len)
        return text

    def _read(
        self, element: Element, slot: Slot | None, in_main: bool, in_article: bool, found: Found
    ) -> None:
        places, at = self._places(slot), 0
        for child in element.children:
            is_text = not isinstance(child, Element)
            key = TEXT if is_text else child.key
            own = None
            if key in places:
                numbers, slots = places[key]
                n = bisect_left(numbers, at) % len(numbers)
                at, own = numbers[n], slots[n]
            if is_text:
                if in_main:
                    repeated = own is not None and self._is_repeated(own, element.tag)
                    found.add(child[0], repeated, element.tag in HEADINGS)
                elif own is None or not self._is_template(own):
                    found.other.append(child[0])
            elif not _is_skipped(child, in_main, in_article, found.open_asides):
                inside = in_main or _is_main(key)
                self._read(child, own, inside, in_article or child.tag == "article", found)
                if inside and not in_main:
                    found.end_article()

    def _places(self, slot: Slot | None) -> dict[str, tuple[list[int], list[Slot]]]:
        """For each key, where the slot has children of it, also in groups, and these."""
        if slot is None:
            return {}
        if id(slot) not in self._known:
            places = self._known[id(slot)] = {}
            for i, child in enumerate(slot.children):
                for own in child.children if child.key == RARE else [child]:
                    numbers, slots = places.setdefault(own.key, ([], []))
                    numbers.append(i)
                    slots.append(own)
        return self._known[id(slot)]

    @staticmethod
    def _is_template(slot: Slot) -> bool:
        """Whether a slot outside a marked article holds links or the site's own words."""
        return 2 * slot.linked > slot.texts or (slot.pages >= 3 and slot.constant is not None)

    @staticmethod
    def _is_repeated(slot: Slot, tag: str) -> bool:
        """Whether a slot in a marked article holds the site's own words or links.

        Titles are often links to their own page, so links alone don't make a
        heading part of the template.
        """
        linked = 2 * slot.linked > slot.texts and tag not in HEADINGS
        return len(slot.contents) >= ENOUGH and (slot.constant is not None or linked)
