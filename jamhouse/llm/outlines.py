"""Serialised pages, stored between template induction passes so that each page is parsed only once."""

import json
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from jamhouse.llm.dom import TextBlock, Element, parse, flatten_deep_nesting
from jamhouse.llm.furniture import mark_boilerplate
from jamhouse.llm.tree_matching import Aligner, Shape


class BlockDigest(NamedTuple):
    """Digest of a text block. Induction only compares texts for equality, so the text itself need not be shuffled."""

    number: int
    digest: int
    length: int
    prose: int


ElementLine = tuple[Element, BlockDigest]


class SerialisedPage(NamedTuple):
    """A page with its ``shape`` and ``outline`` as JSON. ``lines`` holds one text block per line."""

    shape: str
    outline: str
    lines: str


def outlined(source: str, use_markup: bool = True) -> SerialisedPage:
    """Parse and serialise a page.

    The outline stores the preorder index of each element's shape node and the number of link characters in each block.
    """
    page = flatten_deep_nesting(parse(source))
    aligner = Aligner()
    lines = []
    if use_markup:
        mark_boilerplate(page)
    shape = aligner.shape(page).to_json()
    return SerialisedPage(
        shape,
        json.dumps(
            _build_outline(page, 0, aligner.shape_of, lines), separators=(",", ":")
        ),
        "\n".join(lines),
    )


def _build_outline(
    element: Element, node_index: int, shapes: dict[Element, Shape], lines: list[str]
) -> list:
    """Build an element's outline, appending its text to ``lines``. Consecutive siblings of equal shape share a node."""
    entry = [element.tag, element.names, element.mark, node_index]
    shape = None
    next_index = node_index + 1
    for child in element.children:
        if isinstance(child, TextBlock):
            entry.append(len(child.text) - child.prose)
            lines.append(child.text)
            continue
        if shapes[child] is not shape:
            shape, node_index = shapes[child], next_index
            next_index += shape.size
        entry.append(_build_outline(child, node_index, shapes, lines))
    return entry


def restore_tree(
    outline: str, digests: Sequence[int], lengths: Sequence[int], nodes: Sequence[dict]
) -> tuple[Element, dict[Element, int], list[ElementLine]]:
    """Deserialise an outline into its tree, each element's ``slot`` from ``nodes``, and its (parent, block) pairs."""
    slots, element_lines = {}, []
    return (
        _restore_element(
            json.loads(outline), zip(digests, lengths), nodes, slots, element_lines
        ),
        slots,
        element_lines,
    )


def _restore_element(
    entry: list,
    blocks: Iterator[tuple[int, int]],
    nodes: Sequence[dict],
    slots: dict[Element, int],
    element_lines: list[ElementLine],
) -> Element:
    element = Element(entry[0], entry[1], mark=entry[2])
    slots[element] = nodes[entry[3]]["slot"]
    for child in entry[4:]:
        if isinstance(child, list):
            element.children.append(
                _restore_element(child, blocks, nodes, slots, element_lines)
            )
        else:
            digest, length = next(blocks)
            element.children.append(
                BlockDigest(len(element_lines), digest, length, length - child)
            )
            element_lines.append((element, element.children[-1]))
    return element
