"""Align the DOM trees of multiple pages using simple tree matching.

Simple tree matching (Yang, "Identifying syntactic differences between two programs", 1991) finds the largest set of
node pairs in which paired nodes have the same label, paired parents and the same order. Here it runs on *shapes*:
trees with text removed and consecutive identical siblings collapsed, so that ten paragraphs match three. Pages from the
same site share most shapes, and only distinct shapes are matched.
"""

import json
import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import xxhash

from jamhouse.llm.dom import Element

# Minimum fraction of the smaller tree's nodes that must match for two pages to share a layout.
LAYOUT_SIMILARITY_THRESHOLD = 0.5
# The matching cache is cleared when it reaches this size. This does not affect results.
MAX_CACHE_SIZE = 100_000

# Digits in a name, as in "post-1234", identify the page rather than a part of the layout.
_FIRST_NAME_PATTERN = re.compile(r"\s*([^\s\d]*)")
# Matches a "tag.name" label in a shape's JSON.
NAMED_LABEL_PATTERN = r'"(\w++)\.(?:[^"\\]|\\.)*+"'


@dataclass(frozen=True, eq=False)
class Shape:
    label: str
    children: tuple["Shape", ...]
    size: int

    def to_json(self) -> str:
        return f"[{','.join([json.dumps(self.label), *(child.to_json() for child in self.children)])}]"


def digest_of(text: str) -> int:
    """Return a signed 64-bit hash that is stable across processes."""
    return xxhash.xxh3_64_intdigest(text.encode(errors="surrogatepass")) - 2**63


def generalised(
    shape: str, rare_labels: Collection[str] | None
) -> tuple[str, list[int]]:
    """Return the shape's JSON with ``rare_labels`` reduced to their tags, and a hash of each root-to-node label path."""
    rare_label_set = set(rare_labels or ())
    path_hashes = set()
    shape = re.sub(
        NAMED_LABEL_PATTERN,
        lambda match: f'"{match[1]}"' if match[0] in rare_label_set else match[0],
        shape,
    )
    stack = [(0, json.loads(shape))]
    while stack:
        parent_hash, (label, *children) = stack.pop()
        path_hash = digest_of(f"{parent_hash} {label}")
        path_hashes.add(path_hash)
        stack += ((path_hash, child) for child in children)
    return shape, sorted(path_hashes)


def slots_of(host: str, shape: str, candidates: Iterable[str]) -> list[int]:
    """Return each node's *slot* in preorder, using the first similar candidate (or the shape itself) as the *layout*.

    Nodes with the same role on their pages share a slot. A slot is a hash of the host, the layout and the aligned
    path, so it is consistent across tasks.
    """
    aligner = Aligner()
    page_shape = aligner.load(shape)
    layout = next(
        (
            candidate
            for candidate in map(aligner.load, candidates)
            if aligner.resembles(page_shape, candidate)
        ),
        page_shape,
    )
    return list(
        aligner.slots(page_shape, layout, digest_of(f"{host} {layout.to_json()}"))
    )


class Aligner:
    """Aligns shapes to a layout, whose nodes define the slots. Shapes are interned: equal shapes are the same object."""

    def __init__(self):
        self.shape_of: dict[Element, Shape] = {}
        self._shapes: dict[tuple, Shape] = {}
        self._matchings: dict[tuple[Shape, Shape], tuple[int, dict[int, int]]] = {}

    def shape(self, element: Element) -> Shape:
        label = (
            f"{element.tag}.{_FIRST_NAME_PATTERN.match(element.names)[1]}"
            if element.names
            else element.tag
        )
        children = tuple(
            shape for shape, _ in groupby(map(self.shape, element.elements))
        )
        self.shape_of[element] = self._shared(label, children)
        return self.shape_of[element]

    def load(self, shape: str) -> Shape:
        """Parse a shape from the output of :meth:`Shape.to_json`."""

        def build_shape(node: list) -> Shape:
            return self._shared(node[0], tuple(map(build_shape, node[1:])))

        return build_shape(json.loads(shape))

    def resembles(self, shape: Shape, layout: Shape) -> bool:
        """Return whether the shapes meet the similarity threshold. Roots always match, so two matches are the minimum."""
        return self.match(shape, layout)[0] >= max(
            2, LAYOUT_SIMILARITY_THRESHOLD * min(shape.size, layout.size)
        )

    def slots(
        self, shape: Shape, layout_node: Shape | None, slot: int
    ) -> Iterator[int]:
        """Yield each node's slot in preorder. Unmatched nodes with the same label and parent slot share a slot."""
        yield slot
        pairs = self.match(shape, layout_node)[1] if layout_node else {}
        for i, child in enumerate(shape.children):
            layout_child = layout_node.children[pairs[i]] if i in pairs else None
            yield from self.slots(
                child, layout_child, digest_of(f"{slot} {pairs.get(i, child.label)}")
            )

    def match(self, left: Shape, right: Shape) -> tuple[int, dict[int, int]]:
        """Return the size of the maximum matching and a mapping from matched left to right child indices."""
        if left is right:
            return left.size, {i: i for i in range(len(left.children))}
        if left.label != right.label:
            return 0, {}
        if (left, right) not in self._matchings:
            size, pairs = self._match_children(left.children, right.children)
            if len(self._matchings) >= MAX_CACHE_SIZE:
                self._matchings.clear()
            self._matchings[left, right] = size + 1, pairs
        return self._matchings[left, right]

    def _match_children(
        self, left: tuple[Shape, ...], right: tuple[Shape, ...]
    ) -> tuple[int, dict[int, int]]:
        """Compute an exact maximum matching in linear space by halving ``left`` and finding where to split ``right``.

        Based on Hirschberg, "A linear space algorithm for computing maximal common subsequences", 1975.
        """
        size = 0
        pairs = {}
        stack = [(0, len(left), 0, len(right))]
        while stack:
            i, left_end, j, right_end = stack.pop()
            # Pairing identical shapes is always optimal, so a common prefix needs no dynamic programming table.
            while i < left_end and j < right_end and left[i] is right[j]:
                size, pairs[i] = size + left[i].size, j
                i, j = i + 1, j + 1
            if i == left_end or j == right_end:
                continue
            left_mid = (i + left_end + 1) // 2
            right_slice = right[j:right_end]
            prefix_scores = self._largest_matchings(left[i:left_mid], right_slice)
            if left_mid < left_end:
                total_scores = (
                    prefix_scores
                    + self._largest_matchings(
                        left[left_mid:left_end][::-1], right_slice[::-1]
                    )[::-1]
                )
                # Break ties in favour of a matching that pairs earlier children.
                right_split = j + int(
                    prefix_scores.searchsorted(
                        prefix_scores[total_scores == total_scores.max()][-1]
                    )
                )
                stack += [
                    (i, left_mid, j, right_split),
                    (left_mid, left_end, right_split, right_end),
                ]
            elif prefix_scores[-1]:
                size, pairs[i] = (
                    size + int(prefix_scores[-1]),
                    j + int(prefix_scores.argmax()) - 1,
                )
        return size, pairs

    def _largest_matchings(
        self, left: Sequence[Shape], right: Sequence[Shape]
    ) -> np.ndarray:
        """Return the maximum matching size of ``left`` and ``right[:j]`` for each j from 0 to ``len(right)``."""
        shape_to_id = {}
        shape_ids = np.array(
            [shape_to_id.setdefault(shape, len(shape_to_id)) for shape in right]
        )
        scores = np.zeros(len(right) + 1, np.int64)
        for child in left:
            match_sizes = np.array(
                [self.match(child, right_shape)[0] for right_shape in shape_to_id]
            )
            scores[1:] = np.maximum.accumulate(
                np.maximum(scores[1:], scores[:-1] + match_sizes[shape_ids])
            )
        return scores

    def _shared(self, label: str, children: tuple[Shape, ...]) -> Shape:
        if (label, children) not in self._shapes:
            self._shapes[label, children] = Shape(
                label, children, 1 + sum(child.size for child in children)
            )
        return self._shapes[label, children]
