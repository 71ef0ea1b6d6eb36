"""Segment HTML pages into leaf text blocks and extract features from each block's tag path and words."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.batches import WordHasher, sizes_to_offsets

# Maps each boilerplate category to the tags and the class, id and role keywords that indicate it.
BOILERPLATE_HINTS = {
    "menu": (
        "nav menu",
        "nav navbar navigation menu breadcrumb crumb pagination pager toolbar topbar skip",
    ),
    "header": ("header", "header masthead banner logo brand hdr"),
    "footer": ("footer", "footer foot contentinfo copyright legal colophon ftr"),
    "sidebar": (
        "aside",
        "sidebar side aside complementary widget rail related recommended popular trending teaser",
    ),
    "notice": (
        "dialog",
        "notice cookie consent gdpr alert popup modal dialog disclaimer notification paywall",
    ),
    "advert": (
        "",
        "ad advert advertisement advertising adsbygoogle sponsor sponsored promo promotion",
    ),
    "form": (
        "form button select fieldset",
        "form search newsletter subscribe signup login",
    ),
    "comments": ("", "comment reply replies respond response discussion disqus"),
    "details": ("", "byline meta share sharing social"),
    "hidden": ("svg canvas object video audio", "hidden"),
}
ARTICLE_WORDS = "article content main post entry story text body prose"
# Boilerplate keywords that can also name article sections, as in "side-effects" or "legal-background".
AMBIGUOUS_WORDS = "legal side rail related popular paywall form search response discussion social share".split()
_LAYOUT_TAGS = (
    "article",
    "main",
    "section",
    "div center details summary address hgroup",
    "p",
    "h1",
    "h2",
    "h3 h4 h5 h6",
    "ul ol dl",
    "li dt dd",
    "blockquote",
    "pre",
    "table tr",
    "td th",
    "figure figcaption caption",
)
_HINT_ROLES = [*BOILERPLATE_HINTS, "vague", "content"]
ROLES = [*_HINT_ROLES, "inline", *(tags.split()[0] for tags in _LAYOUT_TAGS)]
_ROLE_BITS = {role: 1 << index for index, role in enumerate(ROLES)}
_BOILERPLATE_MASK = (1 << len(BOILERPLATE_HINTS)) - 1
_TAG_BITS = {
    tag: _ROLE_BITS[tags.split()[0]] for tags in _LAYOUT_TAGS for tag in tags.split()
}
_TAG_BITS |= {
    tag: _ROLE_BITS[role]
    for role, (tags, _) in BOILERPLATE_HINTS.items()
    for tag in tags.split()
}
_BLOCK_TAGS = {*_TAG_BITS, "hr"}
_WORD_BITS = {
    word: _ROLE_BITS[role]
    for role, (_, words) in BOILERPLATE_HINTS.items()
    for word in words.split()
}
_WORD_BITS |= dict.fromkeys(ARTICLE_WORDS.split(), _ROLE_BITS["content"])
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
# Void and document-level elements, whose hints do not identify a region of the page.
_IGNORED_TAGS = set(
    "area base body col embed head html img input link meta param source track wbr".split()
)

_WORD_BUCKETS = 128
_NUM_NUMERIC_FEATURES = 15
NUM_FEATURES = 2 * len(ROLES) + len(_HINT_ROLES) + _NUM_NUMERIC_FEATURES + _WORD_BUCKETS

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    # A <script> tag is never self-closing, even if it ends with "/>".
    rf"|(script|(?:style|title|textarea|noscript|iframe|template)(?!{_ATTRIBUTES}(?<=/)>))"
    rf"(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_HINT_ATTRIBUTES = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(
    r"""\shidden(?![\w-])|display\s*:\s*none|aria-hidden=["']?true""", re.IGNORECASE
)


class _Element:
    """An HTML element, with role bitmasks for itself and its tag `path`, spanning blocks `first` to `end`."""

    __slots__ = ("depth", "end", "first", "furniture", "parent", "path", "roles", "tag")

    def __init__(self, tag: str, roles: int, parent: _Element | None, first: int):
        self.tag, self.roles, self.parent, self.first, self.end = (
            tag,
            roles,
            parent or self,
            first,
            first,
        )
        self.path, self.depth = (
            (roles | parent.path, parent.depth + 1) if parent else (0, 0)
        )
        self.furniture = (
            parent.furniture if parent and not roles & _BOILERPLATE_MASK else self
        )


class Blocks:
    """The non-empty runs of text between block-level tags in a batch of pages, with per-page `offsets`.

    Any other element also forms a block if its attributes indicate boilerplate. Scripts, styles, comments and titles
    are excluded. Character references are decoded and whitespace is collapsed. Unclosed tags and unmatched end
    tags are handled much as a browser would handle them.
    """

    def __init__(self, pages: Iterable[str]):
        self._texts: list[str] = []
        self._places: list[tuple[_Element, int, int]] = []
        self._hints = {"": 0}
        self.offsets = np.array([0, *map(self._read, pages)])
        self.texts = pa.array(self._texts, pa.string())
        columns = (
            np.array([self._describe(*context) for context in self._places], np.int64)
            .reshape(-1, 12)
            .T
        )
        (
            self._path,
            self._roles,
            self._furniture,
            self._depth,
            self._climb,
            self._linked,
        ) = columns[:6]
        self._containers = columns[6:].reshape(3, 2, -1)

    @staticmethod
    def _describe(
        leaf: _Element, shared_depth: int, link_chars: int
    ) -> tuple[int, ...]:
        parent = leaf.parent
        grandparent = leaf.parent.parent
        boilerplate = leaf.furniture
        spans = (
            parent.first,
            parent.end,
            grandparent.first,
            grandparent.end,
            boilerplate.first,
            boilerplate.end,
        )
        return (
            leaf.path,
            leaf.roles,
            boilerplate.roles,
            leaf.depth,
            shared_depth,
            link_chars,
            *spans,
        )

    def _read(self, page: str) -> int:
        texts = self._texts
        current = _Element("", 0, None, len(texts))
        open_tags = Counter()
        fragments = []
        link_chars = 0
        in_link = False
        shared_depth = 0
        nested_plain_tags = Counter()
        tokens = iter([*_MARKUP.split(page), None, "", "hr", ""])
        for text, _, is_end, tag, attributes in zip(
            tokens, tokens, tokens, tokens, tokens
        ):
            if text:
                fragments.append(unescape(text))
                link_chars += in_link * len(text)
            tag = tag and tag.lower()
            if tag and "-" in tag:
                # A custom element's tag name describes its purpose, so treat it as a class hint.
                attributes = f" class={tag} {attributes}"
            if tag == "br":
                fragments.append(" ")
            elif (
                tag in _BLOCK_TAGS
                or tag
                and self._bounds_part(
                    tag, is_end, attributes, open_tags, nested_plain_tags
                )
            ):
                if fragments and (words := "".join(fragments).split()):
                    texts.append(" ".join(words))
                    self._places.append((current, shared_depth, link_chars))
                    shared_depth = current.depth
                fragments, link_chars = [], 0
                target_count = open_tags[tag] - 1
                auto_closed_tags = (
                    ("p", *_IMPLIED_END_TAGS.get(tag, "").split())
                    if tag in _BLOCK_TAGS
                    else ()
                )
                while (
                    open_tags[tag] > target_count >= 0
                    if is_end
                    else current.tag in auto_closed_tags
                ):
                    open_tags[current.tag] -= 1
                    current.end, current = len(texts), current.parent
                    shared_depth = min(shared_depth, current.depth)
                    in_link = False
                if not is_end and tag != "hr" and not attributes.endswith("/"):
                    open_tags[tag] += 1
                    roles = _TAG_BITS.get(
                        tag, _ROLE_BITS["inline"]
                    ) | self._hinted_roles(attributes)
                    current = _Element(tag, roles, current, len(texts))
            if tag == "a":
                in_link = not is_end
        for _ in range(current.depth + 1):
            current.end, current = len(texts), current.parent
        return len(texts)

    def _bounds_part(
        self,
        tag: str,
        is_end: str,
        attributes: str,
        open_tags: Counter,
        nested_plain_tags: Counter,
    ) -> bool:
        """Return whether an inline tag opens or closes a boilerplate element, rather than a plain one nested in it."""
        if not is_end and self._hinted_roles(attributes) & _BOILERPLATE_MASK:
            return tag not in _IGNORED_TAGS and not open_tags["pre"]
        if is_end and not nested_plain_tags[tag]:
            return open_tags[tag] > 0
        nested_plain_tags[tag] += -1 if is_end else open_tags[tag] > 0
        return False

    def _hinted_roles(self, attributes: str) -> int:
        if attributes not in self._hints:
            words = [
                word.lower()
                for word in _NAME_WORDS.findall(
                    " ".join(_HINT_ATTRIBUTES.findall(attributes))
                )
            ]
            words = {
                word if word in _WORD_BITS else word.removesuffix("s") for word in words
            }
            words |= {"hidden"} if _HIDDEN.search(attributes) else set()
            roles, unambiguous_roles = (
                sum({_WORD_BITS.get(word, 0) for word in word_set})
                for word_set in (words, words - {*AMBIGUOUS_WORDS})
            )
            is_ambiguous = (
                roles & _BOILERPLATE_MASK and not unambiguous_roles & _BOILERPLATE_MASK
            )
            self._hints[attributes] = roles | _ROLE_BITS["vague"] * bool(is_ambiguous)
        return self._hints[attributes]

    def _within(self, role: str) -> np.ndarray:
        return self._path & _ROLE_BITS[role] > 0

    def _in_containers(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each block's parent, grandparent and nearest enclosing boilerplate element."""
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[self._containers[:, 1]] - prefix_sums[self._containers[:, 0]]

    def evident_labels(self) -> np.ndarray:
        """Label each block from markup alone: 1 for article text, 0 for boilerplate, NaN if ambiguous."""
        is_article = (
            self._within("article")
            & (self._furniture == 0)
            & (self._within("p") | self._within("h1"))
        )
        is_boilerplate = (self._furniture > 0) & (
            self._in_containers(self._within("h1"))[2] == 0
        )
        return np.select(
            [is_article, is_boilerplate & (self._furniture & _ROLE_BITS["vague"] == 0)],
            [1, 0],
            np.nan,
        )

    def vectors(
        self, hasher: WordHasher, batch_size: int = 8192
    ) -> Iterable[np.ndarray]:
        """Yield feature matrices in batches, with one row of `NUM_FEATURES` values per block."""
        numeric_features = self._measures()
        for start in range(0, len(self.texts), batch_size):
            chunk = slice(start, start + batch_size)
            masks = (
                (self._path, len(ROLES)),
                (self._roles, len(ROLES)),
                (self._furniture, len(_HINT_ROLES)),
            )
            tag_features = [
                mask[chunk, None] >> np.arange(num_bits) & 1 for mask, num_bits in masks
            ]
            words, offsets = hasher(self.texts[chunk])
            sizes = np.diff(offsets)
            flat_idx = (
                np.repeat(np.arange(len(sizes)) * _WORD_BUCKETS, sizes)
                + words.view(np.int64) % _WORD_BUCKETS
            )
            term_counts = np.bincount(
                flat_idx, minlength=len(sizes) * _WORD_BUCKETS
            ).reshape(-1, _WORD_BUCKETS)
            yield np.concatenate(
                [
                    *tag_features,
                    numeric_features[chunk],
                    term_counts / (sizes[:, None] + 1),
                ],
                axis=1,
                dtype=np.float32,
            )

    def _measures(self) -> np.ndarray:
        length = pc.utf8_length(self.texts).to_numpy()
        non_link_chars = np.maximum(length - self._linked, 0)
        page_non_link_chars = np.repeat(
            np.diff(sizes_to_offsets(non_link_chars)[self.offsets]),
            np.diff(self.offsets),
        )
        prev_depth = np.append(0, self._depth)
        prev_depth[self.offsets] = 0
        depth_changes = (
            np.minimum([prev_depth[:-1] - self._climb, self._depth - self._climb], 4)
            / 2
        )
        ends_sentence = pc.match_substring_regex(
            pc.utf8_slice_codeunits(self.texts, -1), "[.!?。]"
        )
        features = [
            np.minimum(np.log1p(length), 7) / 2 - 2,
            1 - non_link_chars / length.clip(1),
            ends_sentence.to_numpy(zero_copy_only=False),
            pc.match_substring(self.texts, "©").to_numpy(zero_copy_only=False),
            np.minimum(self._depth, 12) / 6,
            *depth_changes,
            *self._in_containers(non_link_chars) / (page_non_link_chars + 1),
            *(self._in_containers(self._within("h1")) > 0),
            *np.minimum(np.log(self._in_containers(np.ones(len(length), int))[:2]), 4)
            / 2,
        ]
        return np.column_stack(features).astype(np.float32)
