"""Main content extraction from a page's blocks, using text repeated across its host to detect boilerplate."""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

from tillstar.llm.html_blocks import ARTICLE, CHROME, PROSE_TAGS, UNMARKED, Block

# Weight multiplier for text in the same container as the title, used when locating the article.
_TITLE_BONUS = 3


class Coverage(NamedTuple):
    """Whether common and universal substrings cover half of a block's words, and the fraction unique to the page."""

    common: bool
    universal: bool
    own_share: float


def main_blocks(blocks: list[Block], coverage: list[Coverage]) -> list[str]:
    """Return the title and main content texts, excluding boilerplate and text repeated across the host."""
    content = {i: block for i, block in enumerate(blocks) if not _is_boilerplate(block)}
    if not content:
        return []
    common, universal, unique_ratios = zip(*coverage)
    unique_lengths = {
        i: len(block.text) * unique_ratios[i] for i, block in content.items()
    }

    # A headline that is far more repetitive than the top-ranked block is the site name, not the article title.
    min_title_ratio = (
        unique_ratios[max(content, key=lambda i: (blocks[i].zone, unique_lengths[i]))]
        / 2
    )
    headlines = (
        i
        for i, block in content.items()
        if block.tag == "h1" and block.zone >= UNMARKED
    )
    titles = {i for i in headlines if unique_ratios[i] >= min_title_ratio}

    # Use only the highest-ranked zone, unless the title shares a container with unique paragraphs in another zone.
    title_containers = {tuple(blocks[i].container) for i in titles}
    near_title = [
        b
        for i, b in content.items()
        if b.tag == "p" and not common[i] and tuple(b.container) in title_containers
    ]
    min_zone = max(block.zone for block in near_title or content.values())
    unique_lengths = {
        i: length for i, length in unique_lengths.items() if blocks[i].zone >= min_zone
    }

    body_family, main_indices = _find_main_content(blocks, unique_lengths, titles)
    paragraphs = {
        i
        for i in main_indices
        if blocks[i].family == body_family or is_declared_prose(blocks[i])
    }

    # Duplicate articles also repeat their subheadings and lists, but at about the same rate as their paragraphs.
    if all(common[i] and not universal[i] for i in paragraphs):
        min_unique_ratio = max(unique_ratios[i] for i in paragraphs) / 2
        common = [
            is_common and ratio < min_unique_ratio
            for is_common, ratio in zip(common, unique_ratios)
        ]

    # Truncate where the template resumes after the last paragraph, if that keeps at least half of the unique text.
    last_paragraph = max(paragraphs)
    template_start = min(
        (i for i in main_indices if i > last_paragraph and common[i]),
        default=len(blocks),
    )
    if _has_text_majority(
        truncated := [i for i in main_indices if i < template_start],
        main_indices,
        unique_lengths,
    ):
        main_indices = truncated

    has_unique_text = not all(universal[i] for i in paragraphs)
    selected = [
        i
        for i in main_indices
        if i in titles
        or not (universal[i] and has_unique_text if i in paragraphs else common[i])
    ]
    preceding_title = (
        sorted(i for i in titles if i < main_indices[0])[-1:]
        if titles.isdisjoint(main_indices)
        else []
    )
    return [blocks[i].text for i in preceding_title + selected]


def _find_main_content(
    blocks: list[Block], unique_lengths: dict[int, float], titles: set[int]
) -> tuple[int, list[int]]:
    """Return the block family with the most page-unique text, and the indices of the blocks in its container.

    This excludes unmarked comments and teasers. A container with neither the title nor half of the unique
    text may hold only part of the article, so in that case all candidate blocks are returned.
    """
    title_containers = {tuple(blocks[i].container) for i in titles}
    weights: Counter[int] = Counter()
    for i, length in unique_lengths.items():
        weights[blocks[i].family] += length * (
            _TITLE_BONUS if tuple(blocks[i].container) in title_containers else 1
        )
    best_block = blocks[
        max(
            unique_lengths, key=lambda i: (weights[blocks[i].family], unique_lengths[i])
        )
    ]
    container = range(*best_block.container)
    all_indices = list(unique_lengths)
    main_indices = [i for i in all_indices if i in container]
    is_article = any(i in container for i in titles) or _has_text_majority(
        main_indices, all_indices, unique_lengths
    )
    return best_block.family, main_indices if is_article else all_indices


def _has_text_majority(
    subset: list[int], all_indices: list[int], unique_lengths: dict[int, float]
) -> bool:
    return 2 * sum(map(unique_lengths.get, subset)) >= sum(
        map(unique_lengths.get, all_indices)
    )


def is_declared_prose(block: Block) -> bool:
    """Return whether the markup identifies the block as article prose."""
    return block.zone == ARTICLE and block.tag in PROSE_TAGS


def _is_boilerplate(block: Block) -> bool:
    return (
        block.zone == CHROME
        or block.link_share > 0.5
        and (block.tag == "li" or not is_declared_prose(block))
    )
