"""Group a page's text blocks by tag path, and annotate each path with its position and boilerplate hint."""

from collections import Counter
from collections.abc import Iterator

from cohortwatch.llm.html_blocks import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Block,
    Element,
    BoilerplateHint,
    parse_blocks,
)

# Path positions: the headline itself, inside the headline's region, outside it, or outside its ``<article>``.
HEADLINE = "headline"
WITHIN = "within"
BESIDE = "beside"
BESIDE_ARTICLE = "beside article"

_ROOT = 0
# Display names keep only this many trailing characters. Paths are identified by ID, not by name.
_MAX_DISPLAY_CHARS = 200


class _PathTree:
    """A trie that assigns IDs to a page's distinct paths. Full path strings could take space quadratic in page size."""

    def __init__(self):
        self.names = ["/"]
        self._numbers: dict[tuple[int, str], int] = {}

    def below(self, parent: int, step: str) -> int:
        path_id = self._numbers.setdefault((parent, step), len(self.names))
        if path_id == len(self.names):
            self.names.append(f"{self.names[parent]}{step}/"[-_MAX_DISPLAY_CHARS:])
        return path_id

    def extents(self) -> list[range]:
        """Return, for each path, the range of preorder positions covering it and its descendants."""
        subtree_sizes = [1] * len(self.names)
        for (parent, _), path_id in reversed(self._numbers.items()):
            subtree_sizes[parent] += subtree_sizes[path_id]
        extents = [range(subtree_sizes[_ROOT])]
        next_position = [1]
        for (parent, _), path_id in self._numbers.items():
            extents.append(
                range(
                    next_position[parent],
                    next_position[parent] + subtree_sizes[path_id],
                )
            )
            next_position.append(extents[path_id].start + 1)
            next_position[parent] = extents[path_id].stop
        return extents


def extract_tag_paths(html: str) -> dict:
    """Return a page's ``blocks`` in document order, its ``paths`` with their block indices, and its ``regions``.

    A region is an article, a boilerplate element or another container. It lists the paths assigned directly to it.
    A path is nested in a region, at any depth, if its ``place`` is in the half-open range ``[start, end)``.
    """
    elements, blocks = parse_blocks(html)
    anchor, main_region = _find_anchor_and_region(elements, blocks)
    anchor_ancestors = set(_iter_ancestors(elements, anchor))
    has_headline = elements[anchor].tag == "h1"
    outside_position = (
        BESIDE_ARTICLE
        if has_headline and elements[main_region].tag == "article"
        else BESIDE
    )

    tree, element_paths = _PathTree(), [_ROOT]
    # Path ID -> (boilerplate hint, region, enclosing region, whether the path is in an article).
    path_info = {_ROOT: (BoilerplateHint.NONE, _ROOT, _ROOT, False)}
    for index, element in enumerate(elements[1:], start=1):
        # Give the headline's ancestors distinct paths, since a page may use the same tags for all its sections.
        needs_distinct_path = (
            index in anchor_ancestors
            and not path_info[element_paths[element.parent]][3]
            and element.tag != "article"
        )
        element_paths.append(
            path_id := tree.below(
                element_paths[element.parent], element.step + "*" * needs_distinct_path
            )
        )
        hint, parent_region, _, in_article = path_info[element_paths[element.parent]]
        element_hint = (
            BoilerplateHint.NONE if index in anchor_ancestors else element.hint
        )
        is_container = element.tag in CONTAINER_TAGS or (
            element.tag,
            elements[element.parent].tag,
        ) == ("section", "body")
        is_standalone = element_hint >= BoilerplateHint.NAME or (
            element.tag == "article" and not in_article
        )
        region = (
            path_id
            if is_standalone or (is_container and not in_article)
            else parent_region
        )
        if index in anchor_ancestors or path_id not in path_info:
            outer_region = region if is_standalone else parent_region
            path_info[path_id] = (
                max(hint, element_hint),
                region,
                outer_region,
                in_article or element.tag == "article",
            )

    nodes_by_path = {}
    regions = {}
    paths = []
    extents = tree.extents()
    for index, block in enumerate(blocks):
        nodes_by_path.setdefault(element_paths[block.element], []).append(index)
    for path_id, nodes in nodes_by_path.items():
        (hint, region, outer_region, _), preorder_index = (
            path_info[path_id],
            extents[path_id].start,
        )
        # Treat a container path with multiple text blocks as paragraphs of the enclosing region.
        index, members = regions.setdefault(
            extents[outer_region if len(nodes) > 1 else region], (len(regions), [])
        )
        members.append(len(paths))
        position = (
            WITHIN
            if preorder_index in extents[element_paths[main_region]]
            else outside_position
        )
        paths.append(
            {
                "path": tree.names[path_id],
                "place": preorder_index,
                "region": index,
                "hint": hint.name.lower(),
                "nodes": nodes,
            }
            | {
                "standing": (
                    HEADLINE
                    if has_headline and path_id == element_paths[anchor]
                    else position
                )
            }
            | {"link_chars": sum(blocks[node].link_chars for node in nodes)}
        )
    region_records = [
        {"start": extent.start, "end": extent.stop, "paths": members}
        for extent, (_, members) in regions.items()
    ]
    return {
        "blocks": [block.text for block in blocks],
        "paths": paths,
        "regions": region_records,
    }


def _iter_ancestors(elements: list[Element], index: int) -> Iterator[int]:
    while index != _ROOT:
        yield index
        index = elements[index].parent


def _find_anchor_and_region(
    elements: list[Element], blocks: list[Block]
) -> tuple[int, int]:
    """Return the element indices of the anchor (the headline, or else the largest article) and its region.

    Both default to the root. A candidate inside an element with a boilerplate name is eligible only if it is an
    article's headline, or if its scope has more text than the page's non-boilerplate parts. The anchor's
    ancestors are then treated as layout wrappers rather than boilerplate.
    """
    scopes, hints = [_ROOT], [BoilerplateHint.NONE]
    for index, element in enumerate(elements[1:], start=1):
        scopes.append(
            index
            if element.tag == "article" or element.hint >= BoilerplateHint.NAME
            else scopes[element.parent]
        )
        hints.append(max(hints[element.parent], element.hint))
    chars_by_scope = Counter()
    paragraph_counts = Counter()
    for index, text, link_chars in blocks:
        if elements[index].tag not in HEADING_TAGS:
            chars_by_scope[scopes[index]] += len(text) - link_chars
            paragraph_counts[elements[index].parent, elements[index].step] += (
                elements[index].tag == "p"
            )
    content_chars = sum(
        n_chars
        for scope, n_chars in chars_by_scope.items()
        if hints[scope] < BoilerplateHint.NAME
    )

    def rank_key(index: int) -> tuple[bool, bool, int]:
        return (
            elements[index].tag == "h1",
            elements[scopes[index]].tag == "article",
            chars_by_scope[scopes[index]],
        )

    def is_eligible(index: int) -> bool:
        is_headline, in_article, n_chars = rank_key(index)
        overrides_name_hint = (is_headline and in_article) or n_chars > content_chars
        return hints[index] < (
            BoilerplateHint.TAG if overrides_name_hint else BoilerplateHint.NAME
        )

    candidates = (
        index
        for index, element in enumerate(elements)
        if element.tag in ("h1", "article")
    )
    anchor = max(filter(is_eligible, candidates), key=rank_key, default=_ROOT)
    if elements[scopes[anchor]].tag == "article":
        return anchor, scopes[anchor]
    # Otherwise use the headline's nearest ancestor that contains a series of paragraphs.
    paragraph_containers = {
        parent
        for (parent, _), count in paragraph_counts.items()
        if count > 1 and hints[parent] <= hints[anchor]
    }
    for index in reversed(range(len(elements))):
        if index in paragraph_containers:
            paragraph_containers.add(elements[index].parent)
    return anchor, next(
        (
            index
            for index in _iter_ancestors(elements, anchor)
            if index in paragraph_containers
        ),
        _ROOT,
    )
