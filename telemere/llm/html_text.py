"""Extract the main text of web pages using line-based text density.

Stripping the markup turns a page into a list of lines: one per block element, plus empty lines at container
boundaries and in place of boilerplate. Text density, the sum of line lengths over a sliding window, rises sharply
where the article starts and drops to zero where it ends.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from telemere.llm.frames import apply_in_batches, text_or_empty

# Each alternative also matches up to the end of the input, so unclosed markup is not rescanned repeatedly.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    | <[!?][^>]*(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# HTML elements grouped by layout role.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PROSE_TAGS = set("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_CONTAINER_TAGS = set(
    "article aside body center dialog div fieldset footer form header main menu nav section td".split()
)
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _CONTAINER_TAGS
    | set("address caption dd dl dt figcaption figure hr li ol table th tr ul".split())
)
_BOILERPLATE_TAGS = set(
    "aside audio button dialog footer form head header menu nav object select svg template video".split()
)
_IMPLICITLY_CLOSED_TAGS = set("a dd dt li td th".split())

# Keywords that indicate boilerplate in `class`, `id` and `role`, and modifiers that mark a name as only a layout hint.
_BOILERPLATE_NAMES = set(
    """ad ads advert adverts advertisement advertising aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright footer header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply share sidebar signup social sponsor sponsored
    subscribe toolbar topbar""".split()
)
_MODIFIERS = set("category closed enabled has no open tag with without".split())
_ARTICLE_NAMES = set("article entry post story".split())


def extract_main_text(
    pages: DataFrame, window: int = 2, min_chars: int = 80
) -> DataFrame:
    """Add a `text` column with the main content of `html`, one block per line in document order.

    Character references are decoded and whitespace within a block is collapsed. Line lengths are summed over `window`
    lines, and a dense region must reach both `min_chars` characters and a quarter of the page's peak density. If the
    peak is below `min_chars`, it is used as the threshold. Null, empty and boilerplate-only pages yield an empty
    string. Unclosed and unmatched tags are tolerated. Rows are processed independently, without a shuffle.
    An `article` or `main` element restricts extraction only if it contains most of the dense region with the most text.
    Empty input returns no rows. Other columns are preserved unless they share the output column's name.
    """

    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                _select_main_text(_parse_lines(page), window, min_chars)
                for page in batch.to_pylist()
            ],
            pa.string(),
        )

    return pages.withColumn(
        "text", apply_in_batches(extract, text_or_empty("html"), "string")
    )


class _Line(NamedTuple):
    """A line of text. `article` is the 1-based index of its outermost enclosing article element, or 0 if none."""

    text: str
    plain_chars: int
    in_main: bool
    article: int


_GAP_LINE = _Line("", 0, False, 0)


class _Scope(NamedTuple):
    """An open element. `furniture` is the tag of the boilerplate element it belongs to, if any."""

    tag: str
    furniture: str | None
    in_main: bool
    article: int

    @property
    def is_marked(self) -> bool:
        return self.in_main or self.article > 0


def _select_main_text(lines: list[_Line], window: int, min_chars: int) -> str:
    """Join the lines from the first dense region through the last. Link text does not count towards density."""
    if not _count_plain_chars(lines):
        return ""
    lines = _narrow_to_main_content(lines, window, min_chars)
    regions = _find_dense_regions(lines, window, min_chars)
    return "\n".join(
        line.text for line in lines[regions[0].start : regions[-1].stop] if line.text
    )


def _narrow_to_main_content(
    lines: list[_Line], window: int, min_chars: int
) -> list[_Line]:
    """Restrict the lines to `article` or `main` content, based on where the largest dense region lies.

    If one article contains most of that region, keep only articles. Otherwise, if `main` does, keep `main` and
    articles. When no article contains most of it, articles below the density threshold are dropped as teasers.
    """
    largest_region = max(
        (lines[region] for region in _find_dense_regions(lines, window, min_chars)),
        key=_count_plain_chars,
    )
    half_chars = _count_plain_chars(largest_region) / 2
    if any(
        _count_plain_chars(article) > half_chars
        for article in _group_by_article(largest_region).values()
    ):
        return [line if line.article else _GAP_LINE for line in lines]
    threshold = _density_threshold(_window_char_counts(lines, window), min_chars)
    teaser_ids = {
        index
        for index, article in _group_by_article(lines).items()
        if _window_char_counts(article, window).max() < threshold
    }
    if (
        _count_plain_chars([line for line in largest_region if line.in_main])
        > half_chars
    ):
        lines = [line if line.in_main or line.article else _GAP_LINE for line in lines]
    non_teaser_lines = [line for line in lines if line.article not in teaser_ids]
    # If nothing else reaches the threshold, the short articles are the main content, so keep them.
    return (
        non_teaser_lines
        if _window_char_counts(non_teaser_lines, window).max() >= threshold
        else lines
    )


def _find_dense_regions(lines: list[_Line], window: int, min_chars: int) -> list[slice]:
    """Return a slice of lines for each region that reaches the threshold, bounded by zero-density windows."""
    densities = _window_char_counts(lines, window)
    gaps = np.flatnonzero(densities == 0)
    end_gaps = np.unique(
        np.searchsorted(
            gaps, np.flatnonzero(densities >= _density_threshold(densities, min_chars))
        )
    )
    return [slice(max(gaps[i - 1] - 1, 0), gaps[i] - min(window, 2)) for i in end_gaps]


def _window_char_counts(lines: list[_Line], window: int) -> np.ndarray:
    return np.convolve(
        [0, *(line.plain_chars for line in lines), 0], np.ones(window, int)
    )


def _density_threshold(densities: np.ndarray, min_chars: int) -> float:
    peak = densities.max()
    return min(peak, max(min_chars, peak / 4))


def _count_plain_chars(lines: list[_Line]) -> int:
    return sum(line.plain_chars for line in lines)


def _group_by_article(lines: list[_Line]) -> dict[int, list[_Line]]:
    return {
        index: list(article)
        for index, article in groupby(lines, lambda line: line.article)
        if index
    }


def _parse_lines(page: str) -> list[_Line]:
    parser, position = _LineParser(), 0
    for markup in _MARKUP.finditer(page):
        parser.add_text(page[position : markup.start()])
        position = markup.end()
        if markup["closing"]:
            parser.close(markup["tag"].lower())
        elif markup["tag"]:
            parser.open(markup["tag"].lower(), markup["attributes"])
    parser.add_text(page[position:])
    parser.end_line()
    return parser.lines


class _LineParser:
    def __init__(self) -> None:
        self.lines: list[_Line] = []
        self._scopes = [_Scope("", None, False, 0)]
        self._last_article = 0
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._plain_chars = 0
        self._prose = False

    def add_text(self, text: str) -> None:
        if text and not self._scopes[-1].furniture:
            text = html.unescape(_LONG_REFERENCE.sub(r"&#\1", text))
            self._parts.append(text)
            self._plain_chars += 0 if self._open["a"] else len(text.strip())
            self._prose = (
                self._prose
                or bool(self._plain_chars)
                or any(self._open[tag] for tag in _PROSE_TAGS)
            )

    def end_line(self) -> None:
        """Flush the current line. Link-only blocks are dropped as navigation, except paragraphs and headings."""
        if text := " ".join("".join(self._parts).split()):
            scope = self._scopes[-1]
            if self._prose:
                weight = max(self._plain_chars, int(scope.is_marked))
                self.lines.append(_Line(text, weight, scope.in_main, scope.article))
            else:
                self._add_gap()
        self._parts, self._plain_chars, self._prose = [], 0, False

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.close("p")
            self.close("head")
        if tag in _IMPLICITLY_CLOSED_TAGS and tag == self._scopes[-1].tag:
            self.close(tag)
        if tag in _BLOCK_TAGS or tag == "br":
            self._break(tag)
        is_non_link_anchor = tag == "a" and "href" not in attributes.lower()
        if not (
            tag in _VOID_TAGS
            or is_non_link_anchor
            or (tag == "svg" and attributes.endswith("/"))
        ):
            self._scopes.append(
                _build_scope(tag, attributes, self._scopes[-1], self._last_article + 1)
            )
            self._last_article = max(self._last_article, self._scopes[-1].article)
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open `tag` element and its open descendants. Unmatched end tags are ignored."""
        remaining = self._open[tag] - 1
        while self._open[tag] > remaining >= 0:
            if self._scopes[-1].tag in _BLOCK_TAGS:
                self.end_line()
            closed_tag = self._scopes.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag in _CONTAINER_TAGS:
                self._add_gap()

    def _break(self, tag: str) -> None:
        self.end_line()
        if tag in _CONTAINER_TAGS:
            self._add_gap()

    def _add_gap(self) -> None:
        """Append an empty line, except inside `article` or `main`, where a gap would split the content."""
        if not self._scopes[-1].is_marked:
            self.lines.append(_GAP_LINE)


def _build_scope(
    tag: str, attributes: str, parent: _Scope, next_article: int
) -> _Scope:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    if tag in ("html", "body"):
        return parent._replace(tag=tag)
    if tag == "main" or attrs.get("role") == "main":
        return _Scope(tag, None, True, parent.article)
    # Some sites wrap the whole page in a form, and a header inside an article contains its heading.
    inherited_boilerplate = (
        None if tag == "article" and parent.furniture == "form" else parent.furniture
    )
    in_article = parent.article > 0
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS and not (tag == "header" and in_article)
    ) or _is_marked_as_boilerplate(attrs, in_article)
    article = next_article if tag == "article" and not in_article else parent.article
    return _Scope(
        tag, tag if is_boilerplate else inherited_boilerplate, parent.in_main, article
    )


def _is_marked_as_boilerplate(attrs: dict[str, str], in_article: bool) -> bool:
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        return True
    for name in " ".join(
        attrs.get(attribute, "") for attribute in ("class", "id", "role")
    ).split():
        words = {part.lower() for part in _NAME_PART.findall(name)}
        if in_article or words & _ARTICLE_NAMES:
            words.discard("header")
        if words & _BOILERPLATE_NAMES and not words & _MODIFIERS:
            return True
    return False
