"""Single-process wrapper induction for one host's pages, using loops instead of Spark joins and aggregations."""

import json
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from hashlib import md5

from jamhouse.llm.articles import Wrapper, page_texts
from jamhouse.llm.outlines import outlined
from jamhouse.llm.tree_matching import (
    NAMED_LABEL_PATTERN,
    digest_of,
    generalised,
    slots_of,
)

HOST = "large.example"


def extract_main_texts(sources: Sequence[str], use_markup: bool = True) -> list[str]:
    pages = [outlined(source, use_markup) for source in sources]
    label_pages = defaultdict(set)
    for page in pages:
        for match in re.finditer(NAMED_LABEL_PATTERN, page.shape):
            label_pages[match[0]].add((page.shape, page.lines))
    rare_labels = {label for label in label_pages if len(label_pages[label]) == 1}
    counts = Counter(page.shape for page in pages)
    sorted_shapes = sorted(
        counts,
        key=lambda shape: (counts[shape], md5(f"{HOST} {shape}".encode()).hexdigest()),
    )
    templates = [generalised(shape, rare_labels) for shape in sorted_shapes]
    max_rank_by_path = {
        path: rank for rank, (_, paths) in enumerate(templates) for path in paths
    }

    slot_stats, node_stats = {}, {}
    for shape, (template, paths) in zip(sorted_shapes, templates):
        candidates = (
            templates[rank][0]
            for rank in sorted(set(map(max_rank_by_path.get, paths)), reverse=True)
        )
        node_stats[shape] = [
            slot_stats.setdefault(slot, Counter(slot=slot))
            for slot in slots_of(HOST, template, candidates)
        ]
    page_features = [
        (
            page.outline,
            *(list(map(func, page.lines.split("\n"))) for func in (digest_of, len)),
            node_stats[page.shape],
        )
        for page in pages
    ]

    contents = dict(
        sorted((page_texts(*features) for features in page_features), reverse=True)
    ).values()
    common_texts = defaultdict(list)
    for content in contents:
        for slot in {slot for slot, _, _ in content}:
            slot_stats[slot]["pages"] += 1
    for (slot, digest, length), count in Counter(
        entry for content in contents for entry in content
    ).items():
        slot_stats[slot].update(texts=count, chars=count * length)
        if count >= max(2, slot_stats[slot]["pages"] / 2):
            common_texts[slot].append((digest, length, count))
    for slot, texts in common_texts.items():
        slot_stats[slot]["common"] = json.dumps(texts)
    for features in page_features:
        for slot, prose in Wrapper(*features).slot_prose():
            slot_stats[slot].update(prose=prose, seen=1)
    return [
        Wrapper(*features, page.lines).main_text()
        for page, features in zip(pages, page_features)
    ]
