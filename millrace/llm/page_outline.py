"""Parse an HTML page into an outline of its containers and the text blocks in each.

Inline tags are merged into their block, and plain paragraphs belong to their container. Pages with the same template
therefore have the same outline regardless of article length, and a container's ``key`` identifies it across a site.
"""

import html
import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass, field
from enum import IntEnum

from xxhash import xxh3_64_intdigest


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML elements grouped by how the parser treats them. All others are inline.
CONTAINER_TAGS = _word_set(
    "address article aside center details dialog div dl fieldset figure footer form h1 header hgroup main menu nav "
    "ol search section table td ul"
)
HEADING_TAGS = _word_set("h2 h3 h4 h5 h6")
PARAGRAPH_TAGS = HEADING_TAGS | _word_set(
    "blockquote caption dd dt figcaption legend li p pre summary th tr"
)
LISTING_TAGS = _word_set("dl figure ol table td ul")
VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
RAW_TEXT_TAGS = _word_set(
    "iframe noembed noframes noscript script style textarea title"
)
NON_TEXT_TAGS = _word_set(
    "audio button canvas datalist object select svg template video"
)
BOILERPLATE_TAGS = _word_set("aside dialog footer header menu nav search")
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for them).
IMPLICIT_CLOSE_RULES = {
    "li": (_word_set("li"), _word_set("ul ol menu")),
    "dd": (_word_set("dd dt"), _word_set("dl")),
    "dt": (_word_set("dd dt"), _word_set("dl")),
    "td": (_word_set("td th"), _word_set("table")),
    "th": (_word_set("td th"), _word_set("table")),
    "tr": (_word_set("tr"), _word_set("table")),
    "a": (_word_set("a"), CONTAINER_TAGS),
}

# Keywords in classes, ids and roles that mark an element as boilerplate or content.
BOILERPLATE_WORDS = _word_set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog foot footer header masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo related replies share sharing side sidebar social sponsor sponsored "
    "subscribe toolbar topbar widget"
)
CONTENT_WORDS = _word_set("article articlebody")
# A container is a menu if links make up more than this fraction of its own text.
MENU_LINK_DENSITY = 0.7
# Elements nested deeper, for example through unclosed tags, are parsed as siblings. Browsers do the same.
MAX_DEPTH = 256

MARKUP_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?)""",
    re.DOTALL,
)
ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
RAW_TEXT_END_RE_BY_TAG = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
NAME_WORD_RE = re.compile("[a-z]+")
# Classes such as "tag-social" and "has-comments" describe an element's topic or state, not its role in the page.
DESCRIPTIVE_CLASS_RE = re.compile(
    r"(?<!\S)(?:category|has|no|tag|topic|with|without)[-_]\S*"
)
# The number in "post-17" or "c2041" identifies a single item, while the one in "col2" is part of the name.
SERIAL_NUMBER_RE = re.compile(r"(?<![a-z0-9])\d+|\d{3,}")
DIGITS = b"0123456789"
# Python refuses to parse integers with thousands of digits. Eight digits already exceed the highest code point.
LONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class ContainerKind(IntEnum):
    """A container's role, inferred from the page's own markup. ``FURNITURE`` means boilerplate."""

    PLAIN = 0
    HEADLINE = 1
    ARTICLE = 2
    FURNITURE = 3
    LISTING = 4


@dataclass(slots=True)
class Container:
    """An outline node. ``key`` hashes the host and the node's path; ``shape`` does so without sibling indices."""

    parent: int
    key: int
    shape: int
    kind: ContainerKind = ContainerKind.PLAIN
    is_named: bool = False
    # Looks like boilerplate but may wrap the whole page, such as <form> or class="with-sidebar".
    may_be_wrapper: bool = False
    holds_content: bool = False
    children: list[str] = field(default_factory=list)
    siblings: Counter[str] | None = None
    chars: int = 0
    link_chars: int = 0

    @property
    def style(self) -> int:
        """Layout fingerprint: a hash of the sequence of child tags."""
        return hash63(" ".join(self.children).encode())


def hash63(data: bytes, seed: int = 0) -> int:
    return xxh3_64_intdigest(data, seed) >> 1


def content_hash(text: str) -> int:
    """Hash text with its digits removed, so that a changing date or counter does not make a repeated line unique."""
    return hash63(text.encode().translate(None, DIGITS))


def decode_char_refs(raw: str) -> str:
    return html.unescape(LONG_CHAR_REF_RE.sub(r"&#\1", raw)) if "&" in raw else raw


class Outline:
    """A parsed page: ``containers`` in document order, root first, and ``blocks`` as (container index, text) pairs.

    Any string can be parsed. Unmatched end tags are ignored, and unclosed elements are closed with their parent.
    """

    def __init__(self, host: str, page: str):
        root_key = hash63(host.encode())
        self.containers = [Container(-1, root_key, root_key)]
        self.blocks: list[tuple[int, str]] = []
        # Stack of open elements: (tag, index of the container that receives its text, is_link, is_hidden).
        self._open = [("", 0, False, False)]
        self._pieces: list[str] = []
        self._after_break = False

        position = 0
        while markup := MARKUP_RE.search(page, position):
            self._text(page[position : markup.start()])
            position = markup.end()
            is_end_tag, tag, raw_attributes = markup.groups("")
            tag = tag.lower()
            if is_end_tag:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS and not raw_attributes.endswith("/"):
                position = RAW_TEXT_END_RE_BY_TAG[tag].search(page, position).end()
            elif tag:
                self._start(tag, raw_attributes)
        self._text(page[position:])
        self._end_block()
        self._settle_kinds()
        # Named blocks such as adverts can repeat within a container, so they share a key and are classified together.
        for container in self.containers:
            if container.is_named and not container.children:
                container.key = hash63(
                    container.shape.to_bytes(8), self.containers[container.parent].key
                )

    def _text(self, raw: str) -> None:
        _, container_idx, is_link, is_hidden = self._open[-1]
        if raw and not is_hidden:
            self._pieces.append(text := decode_char_refs(raw))
            self._after_break &= text.isspace()
            if is_link:
                self.containers[container_idx].link_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            container_idx = self._open[-1][1]
            self.blocks.append((container_idx, text))
            self.containers[container_idx].chars += len(text)
        self._pieces.clear()

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in VOID_TAGS:
            # A single line break is whitespace; two in a row separate paragraphs.
            if tag == "hr" or tag == "br" and self._after_break:
                self._end_block()
            elif tag == "br":
                self._pieces.append(" ")
                self._after_break = True
            return
        is_block = tag in CONTAINER_TAGS or tag in PARAGRAPH_TAGS
        if is_block:
            self._end_block()
            self._close({"p"}, CONTAINER_TAGS)
        elif raw_attributes.endswith("/") and tag != "a":
            return
        if tag in IMPLICIT_CLOSE_RULES:
            self._close(*IMPLICIT_CLOSE_RULES[tag])
        del self._open[MAX_DEPTH:]

        attributes = {
            name: "".join(values)
            for name, *values in ATTRIBUTE_RE.findall(raw_attributes.lower())
        }
        _, container_idx, is_link, is_hidden = self._open[-1]
        if attributes and tag not in ("html", "body"):
            is_hidden |= "hidden" in attributes or bool(
                HIDDEN_STYLE_RE.search(attributes.get("style", ""))
            )
        if is_block:
            container_idx = self._enter(container_idx, tag, attributes)
        self._open.append(
            (
                tag,
                container_idx,
                is_link or tag == "a" and "href" in attributes,
                is_hidden or tag in NON_TEXT_TAGS,
            )
        )

    def _end(self, tag: str) -> None:
        if tag in CONTAINER_TAGS or tag in PARAGRAPH_TAGS:
            self._end_block()
        self._close(
            {tag},
            (
                ()
                if tag in CONTAINER_TAGS
                or tag in PARAGRAPH_TAGS
                or tag in NON_TEXT_TAGS
                else CONTAINER_TAGS
            ),
        )

    def _close(self, tags: Collection[str], boundary_tags: Collection[str]) -> None:
        """Close the innermost open element in ``tags`` and its descendants, unless a boundary tag is reached first."""
        for depth in range(len(self._open) - 1, 0, -1):
            tag, container_idx, *_ = self._open[depth]
            if tag in tags:
                if container_idx != self._open[-1][1]:
                    self._end_block()
                del self._open[depth:]
            if tag in tags or tag in boundary_tags:
                return

    def _enter(self, parent_idx: int, tag: str, attributes: dict[str, str]) -> int:
        """Record a block element in its parent, and return the index of the container that its text belongs to."""
        parent = self.containers[parent_idx]
        parent.children.append(tag)
        # A heading's id is often generated from its text, so it does not indicate its role.
        if tag in PARAGRAPH_TAGS and "class" not in attributes:
            return parent_idx
        # The first class usually names the template element; later ones are page-specific, as in "post post-17 tag-news".
        primary_name = (
            attributes.get("class", "").split() or [attributes.get("id", "")]
        )[0]
        classes = DESCRIPTIVE_CLASS_RE.sub("", attributes.get("class", ""))
        words = NAME_WORD_RE.findall(
            " ".join(
                [
                    primary_name,
                    classes,
                    attributes.get("id", ""),
                    attributes.get("role", ""),
                ]
            )
        )
        signature = f"{tag}.{SERIAL_NUMBER_RE.sub('', primary_name)}"
        parent.siblings = parent.siblings or Counter()
        parent.siblings[signature] += 1
        key = hash63(f"{signature} {parent.siblings[signature]}".encode(), parent.key)
        container = Container(
            parent_idx,
            key,
            hash63(signature.encode(), parent.shape),
            is_named=bool(primary_name),
        )
        container.holds_content = tag in ("h1", "main", "article")
        if tag == "h1":
            container.kind = ContainerKind.HEADLINE
        elif tag in HEADING_TAGS and "header" in words:
            container.kind = ContainerKind.PLAIN
        elif (
            tag in BOILERPLATE_TAGS
            or tag == "form"
            or not BOILERPLATE_WORDS.isdisjoint(words)
        ):
            container.kind, container.may_be_wrapper = (
                ContainerKind.FURNITURE,
                tag not in BOILERPLATE_TAGS,
            )
        elif tag == "article" or not CONTENT_WORDS.isdisjoint(
            attributes.get(name) for name in ("role", "itemprop")
        ):
            container.kind = ContainerKind.ARTICLE
        elif tag in LISTING_TAGS:
            container.kind = ContainerKind.LISTING
        self.containers.append(container)
        return len(self.containers) - 1

    def _settle_kinds(self) -> None:
        """Flag menus by link density, and reclassify a suspected wrapper as plain if little text lies outside it."""
        for container in self.containers[1:]:
            is_menu = (
                container.link_chars > MENU_LINK_DENSITY * container.chars
                and not container.siblings
            )
            if is_menu and container.kind in (
                ContainerKind.PLAIN,
                ContainerKind.LISTING,
            ):
                container.kind = ContainerKind.FURNITURE
        content_chars = [container.chars for container in self.containers]
        for idx, container in reversed(list(enumerate(self.containers))[1:]):
            if container.kind != ContainerKind.FURNITURE:
                content_chars[container.parent] += content_chars[idx]
                self.containers[container.parent].holds_content |= (
                    container.holds_content and content_chars[idx] > 0
                )
        if self.containers[0].holds_content:
            return
        wrappers = [
            idx
            for idx, container in enumerate(self.containers)
            if container.may_be_wrapper and container.holds_content
        ]
        idx = max(wrappers, key=content_chars.__getitem__, default=0)
        if content_chars[idx] > content_chars[0]:
            while idx:
                if self.containers[idx].may_be_wrapper:
                    self.containers[idx].kind = ContainerKind.PLAIN
                idx = self.containers[idx].parent
