"""Parse an HTML page into text blocks, each assigned to a container identified by its normalized tag-class path."""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Collection
from html.parser import HTMLParser
from typing import NamedTuple

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | set("article blockquote p pre".split())
BLOCK_TAGS = PROSE_TAGS | set(
    "address aside body caption center dd details dialog div dl dt fieldset figcaption figure footer form header hr "
    "html li main menu nav ol section summary table tbody td tfoot th thead tr ul".split()
)
# Maps each tag with an optional end tag to the open elements that its start tag implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Boilerplate is detected by tag, by ARIA role, or by a keyword in the class or id.
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer header iframe menu nav noscript object script select style svg template "
    "textarea title video".split()
)
BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies share sidebar social sponsor sponsored subscribe".split()
)

# Keywords that identify an article, used to distinguish the article header from the site header.
ARTICLE_KEYWORDS = {"article", "entry", "post", "story"}

# State classes, topic classes and numeric ids vary between pages that share a template.
DYNAMIC_CLASS_PATTERN = re.compile(
    r"(?:^|[-_])(?:has|is|no|with)[-_]|^(?:author|category|format|lang|status|tag)[-_]|[-_](?:closed|open)$"
)
DYNAMIC_NUMBER_PATTERN = re.compile(
    r"(?<=[-_])(?<!col-)(?<!-(?:xs|sm|md|lg|xl)-)[a-f]*\d[\da-f]*|\d{3,}"
)
CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z]{2})(?=[A-Z][a-z]{2})")

# Deeper containers are merged into their ancestor, so unclosed tags cannot cause unbounded path growth.
MAX_PATH_DEPTH = 24

# Minimum text length at which a form or an element with a boilerplate keyword may be treated as a layout wrapper.
WRAPPED_ARTICLE_CHARS = 500


class _Element(NamedTuple):
    tag: str
    block_depth: (
        int  # stack index of the nearest open block element, including this one
    )
    path: str
    is_furniture: bool = (
        False  # definite boilerplate, based on the tag, role or style of this element or an ancestor
    )
    cover: int = (
        0  # id of the nearest suspected boilerplate element (form or keyword match), including this one, or 0
    )
    is_lead: bool = False  # inside the article header, where only the headline is kept

    @property
    def is_shown(self) -> bool:
        return not (self.is_furniture or self.cover or self.is_lead)


class BlockParser(HTMLParser):
    """Collects `paths` (container path to index) and `blocks` (container index, text, link character count).

    `n_elements` counts the elements per path, and `titled` holds the paths that have their own headline.
    Forms and elements with a boilerplate class or id are skipped unless they are listed as layout wrappers.
    """

    def __init__(self, html: str, wrapper_ids: Collection[int] = ()):
        super().__init__()
        self.n_elements = Counter()
        self.titled = set()
        self._wrappers = wrapper_ids
        self._outer_covers = [0]
        self._covered_chars = Counter()
        self._titled_covers = set()
        self.paths: dict[str, int] = {"/": 0}
        self.blocks: list[tuple[int, str, int]] = []
        self._open = [_Element("", 0, "/")]
        self._n_open = Counter()
        self._parts = []
        self._linked = 0
        self._after_break = False
        # Python refuses to parse integers with thousands of digits, and they are not valid code points anyway.
        self.feed(re.sub(r"&#\d{1000,};?", "\ufffd", html.removeprefix("\ufeff")))
        if not re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_block()
        while tag in BLOCK_TAGS and self._open[self._open[-1].block_depth].tag in (
            "p",
            *IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._close_from(self._open[-1].block_depth)
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        if tag not in VOID_TAGS:
            self._open.append(self._element(tag, dict(attrs)))
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if self._n_open[tag]:
            self._close_from(
                next(
                    i
                    for i in reversed(range(len(self._open)))
                    if self._open[i].tag == tag
                )
            )

    def handle_data(self, data: str) -> None:
        if self._open[-1].is_shown:
            self._parts.append(data)
            self._linked += len(data.strip()) if self._n_open["a"] else 0
            self._after_break = self._after_break and data.isspace()
        elif (
            self._open[-1].cover
            and not self._open[-1].is_furniture
            and not self._n_open["a"]
        ):
            self._covered_chars[self._open[-1].cover] += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a bogus comment, as browsers do. The base class raises on unknown section types."""
        return self.parse_bogus_comment(i, report)

    def find_wrappers(self) -> set[int]:
        """Return the ids of skipped elements that wrap most of the page's text, with its only headline or only text."""
        min_chars = max(
            WRAPPED_ARTICLE_CHARS, sum(len(text) for _, text, _ in self.blocks)
        )
        is_empty = not self.blocks and not any(
            "/article" in path or "/main" in path for path in self.paths
        )
        candidate_ids = (
            self._covered_chars
            if is_empty
            else () if self.titled else sorted(self._titled_covers)
        )
        candidate_id = max(
            candidate_ids, key=self._covered_chars.__getitem__, default=0
        )
        wrapper_ids = set()
        if self._covered_chars[candidate_id] >= min_chars:
            while candidate_id:
                wrapper_ids.add(candidate_id)
                candidate_id = self._outer_covers[candidate_id]
        return wrapper_ids

    def _element(self, tag: str, attrs: dict[str, str | None]) -> _Element:
        parent = self._open[-1]
        classes, ids = (_normalize_names(attrs.get(name)) for name in ("class", "id"))
        # Ignore heading ids, which are generated from the heading text, and syntax highlighting classes in code.
        names = (
            []
            if self._n_open["pre"] or self._n_open["code"]
            else classes if tag in HEADINGS else classes + ids
        )
        depth = len(self._open) if tag in BLOCK_TAGS else parent.block_depth
        element = _Element(
            tag,
            depth,
            parent.path,
            *self._standing(tag, attrs, _extract_words(" ".join(names))),
        )
        if not element.is_shown:
            return element
        if tag == "h1":
            self.titled.add(element.path)
        is_container = tag in ("article", "div", "main") or (
            tag in ("section", "td") and (classes or ids)
        )
        if (
            not is_container
            or self._n_open["article"]
            or element.path.count("/") > MAX_PATH_DEPTH
        ):
            return element
        path = element.path + ".".join([tag, *(classes or ids)]) + "/"
        self.paths.setdefault(path, len(self.paths))
        self.n_elements[path] += 1
        return element._replace(path=path)

    def _standing(
        self, tag: str, attrs: dict[str, str | None], words: set[str]
    ) -> tuple[bool, int, bool]:
        """Classify a new element and return its `is_furniture`, `cover` and `is_lead` fields."""
        parent = self._open[-1]
        if tag in ("html", "body", "main"):
            return False, 0, False
        is_header = tag == "header" or "header" in words
        is_article_header = is_header and bool(
            ARTICLE_KEYWORDS & (words | _extract_words(parent.path.split("/")[-2]))
        )
        is_boilerplate = (
            parent.is_furniture
            or (tag in BOILERPLATE_TAGS and not (is_article_header and tag == "header"))
            or attrs.get("role") in BOILERPLATE_ROLES
            or "hidden" in attrs
            or "display:none" in (attrs.get("style") or "").replace(" ", "")
        )
        in_article_header = is_article_header or parent.is_lead
        skipped_id = parent.cover
        if tag == "form" or BOILERPLATE_KEYWORDS & (
            words - {"header"} if in_article_header else words
        ):
            element_id = len(self._outer_covers)
            self._outer_covers.append(skipped_id)
            skipped_id = skipped_id if element_id in self._wrappers else element_id
        if tag == "h1" and skipped_id and not is_boilerplate:
            self._titled_covers.add(skipped_id)
        return is_boilerplate, skipped_id, in_article_header and tag != "h1"

    def _close_from(self, depth: int) -> None:
        if self._open[-1].block_depth >= depth:
            self._end_block()
        while len(self._open) > depth:
            self._n_open[self._open.pop().tag] -= 1

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            is_menu = self._linked > 0.7 * len(text) and not any(
                self._n_open[tag] for tag in PROSE_TAGS
            )
            if not is_menu:
                self.blocks.append(
                    (self.paths[self._open[-1].path], text, self._linked)
                )
        self._parts, self._linked, self._after_break = [], 0, False


def parse_page(html: str) -> BlockParser:
    """Parse a page into blocks, reparsing if the article is inside a form or a wrapper such as `sidebar-left`."""
    page = BlockParser(html)
    wrapper_ids = page.find_wrappers()
    return BlockParser(html, wrapper_ids) if wrapper_ids else page


def _extract_words(names: str) -> set[str]:
    return set(re.findall("[a-z]+", names))


def _normalize_names(attribute: str | None) -> list[str]:
    if not attribute:
        return []
    names = CAMEL_CASE_BOUNDARY.sub("-", attribute).lower().replace("/", "-").split()
    return sorted(
        {
            DYNAMIC_NUMBER_PATTERN.sub("#", name)
            for name in names
            if not DYNAMIC_CLASS_PATTERN.search(name)
        }
    )
