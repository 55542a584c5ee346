"""Detect a page's template and extract its article text by comparing it with aligned pages from the same site."""

import json
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from operator import itemgetter

from jamhouse.llm.dom import HEADING_TAGS, Element
from jamhouse.llm.furniture import (
    COMMENT_HEADING_PATTERN,
    HINTED,
    tokenise_names,
    remove_boilerplate,
)
from jamhouse.llm.outlines import ElementLine, BlockDigest, restore_tree
from jamhouse.llm.tree_matching import digest_of

# Articles quote each other, so text in a varying slot is template only if it meets both a minimum page count and share.
SURE_PAGES, SURE_SHARE = 4, 0.9
# Prose scores are multiplied by this factor directly under the title, and divided by it under a template heading.
TITLE_BONUS = 4
# An element that does not resemble the body counts as a continuation if it exceeds this fraction of the body's prose.
CONTINUATION_RATIO = 0.25

# Tags that hold body text rather than define the page layout.
_PARAGRAPH_TAGS = HEADING_TAGS | {"p", "pre", "li", "dd", "dt", "blockquote"}
_BODY_TEXT_TAGS = _PARAGRAPH_TAGS | {"ul", "ol", "dl", "figure", "figcaption"}
_TABLE_TAGS = {"caption", "tr", "td", "th"}
_SECTION_TAGS = {"div", "section"}

Path = tuple[Element, ...]


def page_texts(
    outline: str, digests: Sequence[int], lengths: Sequence[int], nodes: Sequence[dict]
) -> tuple[int, list[tuple[int, int, int]]]:
    """Return a page digest that ignores boilerplate such as ads, and each text block's (slot, digest, length)."""
    page, slots, blocks = restore_tree(outline, digests, lengths, nodes)
    entries = sorted(
        {(slots[parent], block.digest, block.length) for parent, block in blocks}
    )
    content = remove_boilerplate(page, lambda _, block: block.prose).all_blocks()
    return (
        digest_of(
            str(
                [
                    slots[page],
                    *((slots[parent], block.digest) for parent, block in content),
                ]
            )
        ),
        entries,
    )


class Wrapper:
    """Separates a page's content from the template it shares with the aligned pages of its site.

    ``nodes`` holds the ``slot`` of each node in the page structure, with that slot's statistics across all pages:
    ``pages`` with text in the slot, their ``texts`` and ``chars`` counts, the ``common`` texts and, after aggregation,
    its varying ``prose`` and the number of pages it is ``seen`` on. ``lines`` is only required for ``main_text``.
    """

    def __init__(
        self,
        outline: str,
        digests: Sequence[int],
        lengths: Sequence[int],
        nodes: Sequence[dict],
        lines: str = "",
    ):
        self._page, self._slots, blocks = restore_tree(outline, digests, lengths, nodes)
        self._figures = {node["slot"]: node for node in nodes}
        self._texts = lines.split("\n")
        self._sure, self._varying, self._versions = set(), set(self._figures), set()
        texts_by_slot = {
            slot: {} for slot, stats in self._figures.items() if "common" in stats
        }
        for parent, block in blocks:
            if self._slots[parent] in texts_by_slot:
                texts_by_slot[self._slots[parent]][block.digest] = parent
        for slot in filter(texts_by_slot.get, texts_by_slot):
            self._compare(slot, texts_by_slot[slot])
        remove_boilerplate(
            self._page,
            lambda parent, block: (
                0 if self._is_template(parent, block) else block.prose
            ),
        )
        self._prose = self._varying_prose()

    @property
    def n_aligned(self) -> int:
        return self._figures[self._slots[self._page]]["seen"]

    def slot_prose(self) -> list[tuple[int, int]]:
        """Return the varying prose length per slot. Repeated slots, such as comments or teasers, use their maximum."""
        sorted_prose = sorted(self._prose.items(), key=itemgetter(1))
        prose_by_slot = {self._slots[path[-1]]: prose for path, prose in sorted_prose}
        return list((dict.fromkeys(self._figures, 0) | prose_by_slot).items())

    def main_text(self) -> str:
        """Extract the text from the title to the end of the body, or from the ``article`` enclosing the body."""
        prose = self._prose
        if not prose:
            return ""
        unmarked = [
            path for path in prose if all(element.mark <= HINTED for element in path)
        ]
        fallback = (
            unmarked
            if any(_has_title_and_text(path[-1]) for path in unmarked)
            else prose
        )
        candidates = [path for path in prose if _is_titled_article(path)] or fallback
        body = max(candidates, key=lambda path: (self._merit(path[-1]), prose[path]))
        articles = [element for element in body if element.tag == "article"]
        span = (
            self._content(articles[-1:], body)
            if articles
            else self._title_and_body(body)
        )
        indices = [
            i
            for i, (parent, block) in enumerate(span)
            if parent.tag == "h1" or not self._is_fixed(parent, block)
        ]
        return "\n\n".join(
            self._texts[block.number]
            for _, block in (span[indices[0] : indices[-1] + 1] if indices else span)
        )

    def _compare(self, slot: int, parents_by_digest: dict[int, Element]) -> None:
        """Classify a slot by comparing this page's text digests with the slot's common texts."""
        pages, rare_texts, chars, common = itemgetter(
            "pages", "texts", "chars", "common"
        )(self._figures[slot])
        has_paragraphs = any(parent.tag == "p" for parent in parents_by_digest.values())
        constant_chars = 0
        for digest, length, count in json.loads(common):
            parents_by_digest.pop(digest, None)
            rare_texts -= count
            if count >= max(SURE_PAGES, SURE_SHARE * pages):
                constant_chars += length * count
                self._sure.add((slot, digest))
        # Only rare texts remain. A few outlier pages on a large site must not mark the slot as varying for the rest.
        if not parents_by_digest and pages - rare_texts > SURE_SHARE * pages:
            self._varying.remove(slot)
        elif has_paragraphs and 2 * constant_chars > chars:
            # The pages are versions of the same article, so their shared paragraphs are content, not template.
            self._versions.add(slot)

    def _is_template(self, parent: Element, block: BlockDigest) -> bool:
        slot = self._slots[parent]
        return (
            slot not in self._varying
            or (slot, block.digest) in self._sure
            and slot not in self._versions
        )

    def _is_fixed(self, parent: Element, block: BlockDigest) -> bool:
        """Return whether body text is common enough to be boilerplate when at either end of the span or in a box."""
        return (
            (self._slots[parent], block.digest) in self._sure
            and not self._versions
            and parent.tag not in _TABLE_TAGS
        )

    def _varying_prose(self) -> dict[Path, int]:
        """Return the length of non-template prose, keyed by the path to its container element."""
        prose_by_path = defaultdict(int)
        slot_counts = Counter(self._slots.values())

        def visit(path: Path, container: Path, in_article: bool) -> None:
            parent = path[-1]
            for child in parent.children:
                if isinstance(child, Element):
                    # Treat a leaf in a repeated slot as a paragraph, regardless of its tag.
                    is_text = (
                        child.tag in _BODY_TEXT_TAGS
                        or slot_counts[self._slots[child]] > 1
                        and not child.elements
                    )
                    child_path = (*path, child)
                    visit(
                        child_path,
                        container if is_text else child_path,
                        in_article or child.tag == "article",
                    )
                elif (
                    in_article
                    and _is_body_text(parent)
                    or not self._is_template(parent, child)
                ):
                    prose_by_path[container] += (
                        min(child.prose, 1)
                        if parent.tag in HEADING_TAGS
                        else child.prose
                    )

        visit((self._page,), (self._page,), False)
        return prose_by_path

    def _merit(self, container: Element) -> float:
        """Score a container by its slot's mean varying prose per page, weighted by its heading on this page."""
        stats = self._figures[self._slots[container]]
        mean_prose = stats["prose"] / stats["seen"]
        if _has_title_and_text(container):
            return mean_prose * TITLE_BONUS
        return (
            mean_prose / TITLE_BONUS
            if self._has_constant_heading(container)
            else mean_prose
        )

    def _has_constant_heading(self, element: Element) -> bool:
        parent, first_block = next(element.all_blocks())
        return parent.tag in HEADING_TAGS and self._is_template(parent, first_block)

    def _content(self, elements: Iterable[Element], body: Path) -> list[ElementLine]:
        """Return the content blocks of ``elements``. Body text is kept even when constant, e.g. "Ingredients"."""

        def iter_blocks(parent: Element) -> Iterator[ElementLine]:
            sections = [
                (child.tag, child.names)
                for child in parent.elements
                if child.tag in _SECTION_TAGS
            ]
            section_counts = Counter(sections) if sections else {}
            for child in parent.children:
                if isinstance(child, BlockDigest):
                    if _is_body_text(parent) or not self._is_template(parent, child):
                        yield parent, child
                elif child in body or not self._is_box(
                    child, body, section_counts.get((child.tag, child.names), 0) > 1
                ):
                    yield from iter_blocks(child)

        return list(iter_blocks(Element("", children=list(elements))))

    def _is_box(self, element: Element, body: Path, is_repeated: bool) -> bool:
        """Return whether the element is a boilerplate box: mostly links, a constant section or reader comments."""
        if (
            element.tag in _PARAGRAPH_TAGS
            or element.tag in _TABLE_TAGS
            or not (blocks := list(element.all_blocks()))
        ):
            return False
        if any(parent.tag == "h1" for parent, _ in blocks):
            return False
        if 3 * sum(block.prose for _, block in blocks) < sum(
            block.length for _, block in blocks
        ):
            return True
        if element.tag not in _SECTION_TAGS or is_repeated or len(blocks) == 1:
            return False
        if all(self._is_fixed(*line) for line in blocks):
            return True
        heading, first_block = blocks[0]
        if heading.tag not in HEADING_TAGS or not self._has_records(element):
            return False
        if COMMENT_HEADING_PATTERN.search(self._texts[first_block.number]):
            return True
        return self._is_template(heading, first_block) and not any(
            ancestor.tag == "article" for ancestor in body
        )

    def _has_records(self, element: Element) -> bool:
        """Return whether the element contains repeated multi-part records, such as comments with an author and text."""
        records = (
            node
            for node in element.walk()
            if node.tag in ("article", "div", "li") and node.elements[1:]
        )
        return max(Counter(map(self._slots.get, records)).values(), default=0) > 1

    def _title_and_body(self, body: Path) -> list[ElementLine]:
        """Return the blocks from the nearest preceding title through the body and any siblings that continue it."""
        if len(body) == 1:
            return self._content(body, body)
        ancestors, siblings = body[:-1], body[-2].elements
        sibling_prose = Counter()
        for path, prose in self._prose.items():
            if path[: len(ancestors)] == ancestors and len(path) > len(ancestors):
                sibling_prose[path[len(ancestors)]] += prose
        has_title = any(element.tag == "h1" for element in body[-1].walk())

        def is_continuation(element: Element) -> bool:
            if self._is_like(element, body[-1]):
                return True
            if (
                element.mark
                or sibling_prose[element]
                <= CONTINUATION_RATIO * sibling_prose[body[-1]]
                or self._has_records(element)
            ):
                return False
            return (
                not has_title or next(element.all_blocks())[0].tag not in HEADING_TAGS
            )

        body_index = siblings.index(body[-1])
        title_indices = [
            i
            for i in range(body_index + 1)
            if any(node.tag == "h1" for node in siblings[i].walk())
        ]
        indices = [
            i
            for i in range(max(title_indices, default=0), len(siblings))
            if is_continuation(siblings[i])
        ]
        while (
            indices[-1] + 1 < len(siblings)
            and siblings[indices[-1] + 1].tag in _BODY_TEXT_TAGS
            and not has_title
        ):
            indices.append(indices[-1] + 1)
        blocks = self._content(siblings[indices[0] : indices[-1] + 1], body)
        if any(element.tag == "h1" for element, _ in blocks):
            return blocks

        lead = []
        for parent, child in zip(
            reversed(ancestors), [siblings[indices[0]], *reversed(ancestors)]
        ):
            preceding = parent.elements[: parent.elements.index(child)]
            lead = (
                self._content(
                    (element for element in preceding if not element.mark), body
                )
                + lead
            )
        starts = [
            i
            for i, line in enumerate(lead)
            if line[0].tag == "h1" and not self._is_template(*line)
        ]
        if starts:
            return lead[starts[-1] :] + blocks
        # Use a template heading directly before the body as the title, unless the body starts with its own heading.
        has_heading = any(element.tag in HEADING_TAGS for element, _ in blocks[:1])
        headings = [line for line in lead[-1:] if line[0].tag in HEADING_TAGS]
        return [
            line for line in headings if not (has_heading and self._is_template(*line))
        ] + blocks

    def _is_like(self, element: Element, body: Element) -> bool:
        if self._slots[element] == self._slots[body]:
            return True
        shares_name = not element.mark and not tokenise_names(element.names).isdisjoint(
            tokenise_names(body.names)
        )
        return element.tag == body.tag and (body.tag == "section" or shares_name)


def _is_body_text(element: Element) -> bool:
    return (
        element.tag in HEADING_TAGS
        or element.tag in _TABLE_TAGS
        or element.tag in _BODY_TEXT_TAGS
        and not element.names
    )


def _has_title_and_text(container: Element) -> bool:
    tags = [child.tag for child in container.elements]
    return "h1" in tags and tags.count("p") > 1


def _is_titled_article(path: Path) -> bool:
    articles = (element for element in path if element.tag == "article")
    return any(next(article.all_blocks())[0].tag == "h1" for article in articles)
