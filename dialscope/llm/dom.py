"""Parse batches of web pages into trees of block elements and text nodes, stored in flat arrays."""

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

import numpy as np

# Block-level elements by role. All other elements are inline and do not split the surrounding text.
_TAGS_BY_ROLE = {
    "text": "",
    "box": "html body div center details fieldset figure hgroup",
    "section": "section",
    "article": "article",
    "main": "main",
    "paragraph": "p pre blockquote figcaption caption summary address hr",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th",
    "header": "header",
    "furniture": "nav aside footer menu dialog",
    "form": "form",
    "control": "input button select label legend",
}
ROLES = {name: index for index, name in enumerate(_TAGS_BY_ROLE)}
_ROLE_BY_TAG = {
    tag: ROLES[role] for role, tags in _TAGS_BY_ROLE.items() for tag in tags.split()
}
_VOID_TAGS = {"hr", "input"}

# Open elements that each start tag implicitly closes, in addition to `<p>`.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_TAGS["tr"] = {"td", "th", "tr"}

# Patterns that categorise an element by its class, id or role attribute. The first match takes precedence.
HINTS = {
    "comments": r"comment|discussion|disqus|repl(?:y|ies)|respon(?:d|ses?)\b|reactions|feedback",
    "notice": r"\bads?\b|advert|banner|sponsor|promo|cookie|consent|notice|newsletter|subscri|popup|modal|shar[ei]",
    "layout": r"\b(?:has|with|no)\b|wrap|container|layout",
    "furniture": r"nav|menu|crumb|side|\brail\b|widget|related|recommend|social|foot|masthead|header|pagina|\btags\b",
    "content": r"article|content|entry|\bmain\b|\bpost\b|story|\btext\b|\bbody\b",
}
NO_HINT = len(HINTS)
_HINT_PATTERNS = [re.compile(pattern) for pattern in HINTS.values()]

_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_HIDDEN = -1

# Matches a comment, an element with no visible text, a tag, or a declaration. Unclosed markup consumes the rest
# of the input.
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
      |(script|style|title|textarea|template|noscript|iframe|svg)(?=[\s>])[^>]*+(?<!/)>.*?(?:</\1\s*>|\Z)
      |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      |[!?/][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)


class Forest(NamedTuple):
    """The DOM nodes of a batch of pages in document order. Each page has a root at depth 0 that is its own parent.

    The subtree of node `i` is the slice `i:ends[i]`. Elements with the same tag and class share an id in `styles`.
    """

    texts: list[str]
    pages: np.ndarray
    parents: np.ndarray
    ends: np.ndarray
    depths: np.ndarray
    roles: np.ndarray
    hints: np.ndarray
    styles: np.ndarray
    link_chars: np.ndarray

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree, including the node itself."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes in `mask` and all their descendants."""
        return (
            np.cumsum(mask - np.bincount(self.ends[mask], minlength=len(mask) + 1)[:-1])
            > 0
        )

    def has_role(self, *names: str) -> np.ndarray:
        """Return a mask of the nodes with any of the given roles."""
        return np.isin(self.roles, [ROLES[name] for name in names])

    def has_hint(self, *names: str) -> np.ndarray:
        """Return a mask of the nodes with any of the given hints."""
        return np.isin(self.hints, [list(HINTS).index(name) for name in names])

    def page_texts(self, mask: np.ndarray) -> list[str]:
        """Return one string per page, joining the text nodes selected by `mask` with newlines."""
        lines = [[] for _ in range(np.count_nonzero(self.depths == 0))]
        nodes = np.flatnonzero(mask & self.has_role("text"))
        for node, page in zip(nodes.tolist(), self.pages[nodes].tolist()):
            lines[page].append(self.texts[node])
        return ["\n".join(page_lines) for page_lines in lines]


class _ForestBuilder:
    """Builds a forest one page at a time, closing unclosed elements much as a browser would."""

    def __init__(self):
        self.texts = []
        self.nodes = []
        self._looks = {}
        self._styles = {}

    def _look(self, tag: str, attributes: str) -> tuple[int, int]:
        """Compute and cache an element's hint and style id."""
        values = {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes.lower())
        }
        names = " ".join(
            values.get(name, "") for name in ("class", "id", "role")
        ).replace("_", " ")
        hint = next(
            (
                index
                for index, pattern in enumerate(_HINT_PATTERNS)
                if pattern.search(names)
            ),
            NO_HINT,
        )
        is_hidden = "hidden" in values or _HIDDEN_STYLE.search(values.get("style", ""))
        style = self._styles.setdefault((tag, values.get("class")), len(self._styles))
        result = self._looks[tag, attributes] = (
            _HIDDEN if is_hidden and tag not in ("html", "body") else hint
        ), style
        return result

    def _add(
        self,
        role: int,
        hint: int = NO_HINT,
        style: int = -1,
        text: str = "",
        link_chars: int = 0,
    ) -> int:
        node = len(self.nodes)
        parent = self._open[-1][1] if self._open else node
        self.nodes.append(
            [
                self._page,
                parent,
                node + 1,
                len(self._open),
                role,
                hint,
                style,
                link_chars,
            ]
        )
        self.texts.append(text)
        return node

    def _end_text(self) -> None:
        if (text := " ".join("".join(self._run).split())) and not self._hidden:
            self._add(ROLES["text"], text=text, link_chars=min(self._linked, len(text)))
        self._run, self._linked = [], 0

    def _close_last(self) -> str:
        tag, node, is_hidden = self._open.pop()
        self.nodes[node][2] = len(self.nodes)
        self._counts[tag] -= 1
        self._hidden -= is_hidden
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag

    def _start(self, tag: str, attributes: str) -> None:
        while self._open[-1][0] == "p" or self._open[-1][
            0
        ] in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
            self._close_last()
        hint, style = self._looks.get((tag, attributes)) or self._look(tag, attributes)
        node = self._add(_ROLE_BY_TAG[tag], NO_HINT if hint == _HIDDEN else hint, style)
        if tag not in _VOID_TAGS:
            self._open.append((tag, node, hint == _HIDDEN))
            self._counts[tag] += 1
            self._hidden += hint == _HIDDEN

    def add_page(self, page: int, html: str) -> None:
        self._page, self._open, self._counts, self._run = page, [], Counter(), []
        self._linked = self._link_depth = self._hidden = 0
        self._open.append(("", self._add(ROLES["box"]), False))
        parts = iter([*_MARKUP.split(html), None, "/", "br", ""])
        for text, _, closing, tag, attributes in zip(*[parts] * 5):
            if text:
                self._run.append(unescape(text))
                self._linked += len(text) if self._link_depth else 0
            tag = tag and tag.lower()
            if tag == "a":
                self._link_depth = 0 if closing else len(self._open)
            elif tag == "br" or tag in _ROLE_BY_TAG:
                if self._run:
                    self._end_text()
                if closing:
                    while self._counts[tag] and self._close_last() != tag:
                        pass
                elif tag != "br":
                    self._start(tag, attributes)
        while self._open:
            self._close_last()


def parse_pages(htmls: Iterable[str]) -> Forest:
    """Parse possibly malformed HTML pages into a forest, decoding character references and collapsing whitespace.

    Scripts, styles, comments and hidden blocks produce no text, and `<br>` ends a text node.
    """
    builder = _ForestBuilder()
    for page, html in enumerate(htmls):
        builder.add_page(page, html)
    return Forest(
        builder.texts,
        *np.array(builder.nodes, np.int64)
        .reshape(-1, len(Forest._fields) - 1)
        .T.copy(),
    )
