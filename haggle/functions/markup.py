"""HTML parsing for stored pages, where Spark's built-in functions are not enough.

Finding where an element ends in malformed HTML requires a stack, so two Arrow UDFs parse each page in one pass
and return a few raw strings. Casting and validation are handled by ``haggle.functions.page_text``.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from haggle.functions.expressions import register_pickle_by_value
from haggle.settings import SITE, Site

register_pickle_by_value(__name__)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Block elements and br. As in a browser, a </p> breaks the line even when no paragraph is open.
_LINE_BREAKING_TAGS = frozenset(
    "address article aside blockquote body br caption dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p /p pre section summary table td th tr ul".split()
)
_MARKUP = re.compile(
    r"""<(?: (script|style)(?=[\s/>]) (?:[^<]+|<(?!/\1[\s/>]))*+ [^>]*>?    # skipped with its content
           | (/?[a-z][^\s/>]*+) (|(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)++) >  # name and attributes
           | !--.*?(?:-->|\Z) | [!?][^>]*>?                                 # comment or declaration
           | /?[a-z].* )                                                    # tag cut off by the page's end
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# Decode only semicolon-terminated entities in attributes, to preserve URL parameters such as "&copy=1".
_COMPLETE_ENTITY = re.compile(r"&#?\w+;")
_SPACES = re.compile(r"[\s\xa0]+", re.ASCII)
# A lone surrogate marks line breaks while whitespace is collapsed; it cannot occur in a page or entity.
_BREAK_SENTINEL = chr(0xD800)
_DOCUMENT_ROOT = -1

_PRODUCT_PARTS_TYPE = pa.struct(
    {
        "article_text": pa.string(),
        "header_text": pa.string(),
        "has_image": pa.bool_(),
        "img_url": pa.string(),
        "badge": pa.string(),
    }
)


def _safe_unescape(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric entity with thousands of digits exceeds Python's integer conversion limit.
        return text


def _build_tag_tree(names: list[str]) -> tuple[dict[int, int], dict[int, int]]:
    """Map each opening tag's index to its parent's index and to the index where the element ends.

    An unclosed element ends with its parent or the page. A ``p`` also ends at the next sibling ``p``, and an ``li``
    at the next item in its list. A stack per tag name avoids searching for the matching opening tag.
    """
    parent, end, stack = {}, {}, [_DOCUMENT_ROOT]
    open_tags = defaultdict(lambda: [_DOCUMENT_ROOT])
    li_stack = open_tags["li"]
    ul_stack = open_tags["ul"]
    ol_stack = open_tags["ol"]
    has_unclosed_items = names.count("li") > names.count("/li")
    for tag, name in enumerate(names):
        if "/" in name:
            tag_to_close = open_tags[name[1:]][-1]
        elif (
            name == "li"
            and has_unclosed_items
            and li_stack[-1] > max(ul_stack[-1], ol_stack[-1])
        ):
            tag_to_close = li_stack[-1]
        elif name in ("li", "p") and stack[-1] == open_tags[name][-1]:
            tag_to_close = stack[-1]
        else:
            tag_to_close = _DOCUMENT_ROOT
        while _DOCUMENT_ROOT < tag_to_close <= stack[-1]:
            end[open_tags[names[stack.pop()]].pop()] = tag
        if name in _VOID_TAGS:
            parent[tag], end[tag] = stack[-1], tag
        elif name and "/" not in name:
            parent[tag] = stack[-1]
            stack.append(tag)
            open_tags[name].append(tag)
    end.update(dict.fromkeys(stack, len(names)))
    return parent, end


class _ParsedPage:
    """An HTML page as a list of tags. Elements are identified by opening tag index; None means a missing element."""

    def __init__(self, html: str | None):
        tokens = _MARKUP.split(html or "")
        self.names = [name.lower() if name else "" for name in tokens[2::4]]
        self.attributes = tokens[3::4]
        self.text_after = tokens[4::4]
        self.parent, self.end = _build_tag_tree(self.names)

    def inside(self, element: int | None) -> range:
        return range(0) if element is None else range(element + 1, self.end[element])

    def all(self, ancestor: int | None, name: str) -> Iterator[int]:
        return (tag for tag in self.inside(ancestor) if self.names[tag] == name)

    def first(self, ancestor: int | None, name: str) -> int | None:
        tags = self.inside(ancestor)
        try:
            return self.names.index(name, tags.start, tags.stop)
        except ValueError:
            return None

    def first_of_class(self, tags: Iterable[int], class_name: str) -> int | None:
        for tag in tags:
            is_candidate = tag in self.parent and class_name in self.attributes[tag]
            if (
                is_candidate
                and class_name in (self.attribute(tag, "class") or "").split()
            ):
                return tag
        return None

    def attribute(self, element: int | None, attr_name: str) -> str | None:
        for name, *value_groups in _ATTRIBUTE.findall(
            "" if element is None else self.attributes[element]
        ):
            if name.lower() == attr_name:
                return _COMPLETE_ENTITY.sub(
                    lambda match: _safe_unescape(match[0]), "".join(value_groups)
                )
        return None

    def text(self, element: int | None) -> str | None:
        """Return the visible text with one line per block, collapsing whitespace and dropping empty lines."""
        if element in (None, _DOCUMENT_ROOT):
            return None
        fragments, block_ends = [], set()
        for tag in range(element, self.end[element]):
            if self.names[tag] in _LINE_BREAKING_TAGS:
                block_ends.add(self.end.get(tag))
                fragments.append(_BREAK_SENTINEL)
            elif tag in block_ends:
                fragments.append(_BREAK_SENTINEL)
            text = self.text_after[tag]
            fragments.append(_safe_unescape(text) if "&" in text else text)
        lines = [
            line.strip(" ")
            for line in _SPACES.sub(" ", "".join(fragments)).split(_BREAK_SENTINEL)
        ]
        return "\n".join(filter(None, lines))


def _parse_item_links(
    html: str | None, results_class: str, grid_class: str
) -> list[str | None]:
    page = _ParsedPage(html)
    divs = page.all(page.first(_DOCUMENT_ROOT, "main"), "div")
    results_div = next(
        (tag for tag in divs if page.attribute(tag, "class") == results_class), None
    )
    grid = page.first_of_class(page.all(results_div, "ul"), grid_class)
    return [
        page.attribute(page.first(item, "a"), "href") for item in page.all(grid, "li")
    ]


def _resolve_url(link: str | None, page_url: str) -> str | None:
    link = (link or "").strip()
    if not link or link.startswith(("https://", "http://")):
        return link or None
    try:
        return urljoin(page_url, link)
    except ValueError:
        return link


def _parse_product_parts(
    url: str, html: str | None, gallery_class: str, badge_class: str
) -> tuple:
    page = _ParsedPage(html)
    header = page.parent.get(page.parent.get(page.first(_DOCUMENT_ROOT, "h1")))
    gallery = page.first_of_class(page.inside(_DOCUMENT_ROOT), gallery_class)
    image = page.first(gallery, "img")
    return (
        page.text(page.first(_DOCUMENT_ROOT, "article")),
        page.text(header),
        image is not None,
        _resolve_url(page.attribute(image, "src"), url),
        page.text(page.first_of_class(page.inside(gallery), badge_class)),
    )


def extract_item_links(html: Column | str, site: Site = SITE) -> Column:
    """Extract the ``href`` of the first link in each item of a search page's result grid, or null if missing."""
    css_classes = site.results_class, site.grid_class

    @F.arrow_udf("array<string>")
    def read_search_pages(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_item_links(page, *css_classes) for page in pages.to_pylist()],
            pa.list_(pa.string()),
        )

    return read_search_pages(html)


def extract_product_parts(
    url: Column | str, html: Column | str, site: Site = SITE
) -> Column:
    """Extract a product page's article text, header text, image and sale badge as a struct. Missing parts are null."""
    css_classes = site.gallery_class, site.badge_class

    @F.arrow_udf(
        "article_text STRING, header_text STRING, has_image BOOLEAN, img_url STRING, badge STRING"
    )
    def read_product_pages(urls: pa.Array, pages: pa.Array) -> pa.Array:
        rows = zip(urls.to_pylist(), pages.to_pylist())
        return pa.array(
            [_parse_product_parts(*row, *css_classes) for row in rows],
            _PRODUCT_PARTS_TYPE,
        )

    return read_product_pages(url, html)
