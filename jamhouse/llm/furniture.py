"""Detect boilerplate such as menus, adverts and comments from a page's markup.

Cross-page comparison misses some boilerplate, because its text can vary between pages just as an article's does.
Element names can also mislead, so they are only a signal, weighed against the page-specific prose the comparison found.
"""

import re
from collections.abc import Callable

from jamhouse.llm.dom import HEADING_TAGS, TextBlock, Element

# Element classifications. HINTED: a name merely contains a suspect word, as in "related-work" or "related-gossip".
# NAMED: the name itself indicates boilerplate. DECLARED: the tag indicates boilerplate.
PLAIN, HINTED, NAMED, DECLARED, COMMENTS = range(5)

_BOILERPLATE_TAGS = frozenset({"aside", "dialog", "footer", "menu", "nav"})
# Words in an id, class or role: those that always indicate boilerplate, those that may, and generic filler.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle adslot advert adverts advertisement breadcrumb breadcrumbs comment commentlist comments
    contentinfo disqus footer menubar nav navbar newsletter pagination popup promo signup sponsored topbar""".split()
)
_COMMENT_WORDS = frozenset(
    "comment comments commentlist discussion disqus replies reply respond responses".split()
)
_SUSPECT_WORDS = (
    _BOILERPLATE_WORDS
    | _COMMENT_WORDS
    | frozenset(
        """advertising alert banner complementary consent cookie cookies copyright dialog gdpr menu modal navigation notice
    pager recommended related search share sharing sidebar social sponsor subscribe toolbar trending widget""".split()
    )
)
_GENERIC_WORDS = frozenset(
    """area article articles bar block bottom box button buttons container form icons inline item items left links list
    media panel post posts primary right secondary section site slot stories story this tools top unit wrap
    wrapper""".split()
)
_HEADER_WORDS = {"header", "masthead"}
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Ignore names that describe the whole page, such as "has-sidebar" and "tag-cookies", and meaningless generated names.
_IGNORED_NAME_PATTERN = re.compile(
    r"(?:category|has|no|tag|topic|with)[-_]|.*\d[a-zA-Z]"
)
COMMENT_HEADING_PATTERN = re.compile(
    r"\b(?:comments?|replies|responses|readers)\b", re.IGNORECASE
)
# A NAMED element counts as the article body if it has over this many times the prose of all unmarked paragraphs.
_DOMINANCE_RATIO = 4


def mark_boilerplate(parent: Element, in_article: bool = False) -> None:
    """Classify all descendants of ``parent``. A header inside an article holds its title, so it stays ``PLAIN``."""
    for element in parent.elements:
        if (
            element.names
            or element.tag in _BOILERPLATE_TAGS
            or element.tag in ("form", "header")
        ):
            element.mark = _classify_element(element, in_article)
        mark_boilerplate(
            element,
            in_article
            or element.tag in ("article", "main")
            or "main" in element.names.split(),
        )


def tokenise_names(names: str) -> set[str]:
    return set(map(str.lower, _NAME_WORD_PATTERN.findall(names)))


def remove_boilerplate(
    root: Element, count_prose: Callable[[Element, TextBlock], int]
) -> Element:
    """Prune marked elements in place, unless they appear to be or to contain the article."""
    marked = []
    total_prose, unmarked_prose = _measure_prose(root, count_prose, marked)

    def should_keep(element: Element, prose: int) -> bool:
        if element.mark == HINTED:
            return prose > 0
        tags = {node.tag for node in element.walk()}
        has_most_prose = 2 * prose > total_prose
        if (
            "main" in tags
            or has_most_prose
            and ("h1" in tags or "article" in tags and element.mark != COMMENTS)
        ):
            return True
        is_dominant = has_most_prose and prose > _DOMINANCE_RATIO * unmarked_prose
        return (
            element.mark == NAMED
            and is_dominant
            and len(list(element.all_blocks())) > 1
        )

    to_remove = {
        element: parent
        for parent, element, prose in marked
        if not should_keep(element, prose)
    }
    for parent in set(to_remove.values()):
        parent.children = [child for child in parent.children if child not in to_remove]
    return root


def _measure_prose(
    element: Element,
    count_prose: Callable[[Element, TextBlock], int],
    marked: list[tuple[Element, Element, int]],
) -> tuple[int, int]:
    """Return the prose length outside comment sections and the prose length in unmarked or ``HINTED`` paragraphs.

    Appends ``(parent, element, prose length)`` to ``marked`` for each marked descendant.
    """
    total_prose = unmarked_prose = 0
    for child in element.children:
        if not isinstance(child, Element):
            block_prose = count_prose(element, child)
            total_prose = total_prose + block_prose
            unmarked_prose = unmarked_prose + block_prose
            continue
        child_prose, child_unmarked_prose = _measure_prose(child, count_prose, marked)
        total_prose += child_prose if child.mark != COMMENTS else 0
        unmarked_prose += child_unmarked_prose if child.mark <= HINTED else 0
        if child.mark:
            marked.append((element, child, child_prose))
    return total_prose, 0 if element.tag in HEADING_TAGS else unmarked_prose


def _classify_element(element: Element, in_article: bool) -> int:
    if element.tag in HEADING_TAGS:
        return PLAIN
    ignored_id = element.anchor if _is_heading_anchor(element) else None
    names = [
        tokenise_names(name)
        for name in element.names.split()
        if name != ignored_id and not _IGNORED_NAME_PATTERN.match(name)
    ]
    words = set().union(*names)
    matches = [name for name in names if name & _SUSPECT_WORDS]
    strong_matches = [
        name
        for name in matches
        if name & _BOILERPLATE_WORDS or name - _GENERIC_WORDS <= _SUSPECT_WORDS
    ]
    if any(name & _COMMENT_WORDS for name in strong_matches):
        return COMMENTS
    if element.tag in _BOILERPLATE_TAGS:
        return DECLARED
    is_site_header = (element.tag == "header" or words & _HEADER_WORDS) and not (
        in_article or words & _ARTICLE_WORDS
    )
    if strong_matches or is_site_header or element.tag == "form":
        return NAMED
    return HINTED if matches else PLAIN


def _is_heading_anchor(element: Element) -> bool:
    """Return whether the element's id is only a section link target, such as "discussion" or "ad-hoc-queries"."""
    words, (parent, first_block) = tokenise_names(element.anchor), next(
        element.all_blocks(), (element, None)
    )
    return (
        bool(words - {"comment", "comments"})
        and parent.tag in HEADING_TAGS
        and words <= tokenise_names(first_block.text)
    )
