"""Extract the main text of web pages using text-to-tag ratios (Weninger et al., 2010).

Article lines have a high text-to-tag ratio. The per-line ratios are smoothed with a Gaussian kernel, so that short
lines between long ones are retained, and then split into two clusters at the optimal threshold. Because an article may
start and end with short lines, the core region comes from the element that contains most of the upper cluster, and is
then expanded to neighbours in that cluster. `<article>` and `<main>` elements act as hints in both steps, but the
whole page is searched. Links and elements marked up as menus, ads or comments count as having no text.

Pages are independent, so the job is a single pass without a shuffle.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.llm.arrays import lengths_to_offsets
from folioscope.llm.documents import encode_utf8
from folioscope.llm.html_lines import HEADING_TAGS, Block, Line, parse_lines
from folioscope.llm.tasks import Columns, map_batches

SMOOTHING_SIGMA = 1.0

_CONTAINER_TAGS = frozenset("article body center div form main td".split())
_WRAPPER_TAGS = frozenset({"center", "div", "form"})
_PROSE_TAGS = HEADING_TAGS | {"blockquote", "p", "pre"}
_MENU_LINK_DENSITY = 0.6

# Score multiplier for text that follows a headline. Other text must be this many times longer to outrank it.
_HEADLINE_BONUS = 5

# Score multiplier for text inside an <article> or <main> element.
_HINT_BONUS = 2

# Minimum fraction of a region's content that an element type needs to count as a regular part of that region.
_REGULAR_RATIO = 0.25


class _Page(NamedTuple):
    """A parsed page with per-line feature arrays.

    `content` is the line length for lines in the upper cluster and zero otherwise. `dense` marks lines that reach the
    cluster threshold without smoothing. `stray` marks lines that meet neither condition and sit directly in a wrapper
    element or the body rather than in a paragraph, list or table.
    """

    lines: list[Line]
    blocks: list[Block]
    lengths: np.ndarray
    eligible: np.ndarray
    in_article: np.ndarray
    in_main: np.ndarray
    content: np.ndarray
    dense: np.ndarray
    stray: np.ndarray


def extract_main_text(pages: DataFrame, sigma: float = SMOOTHING_SIGMA) -> DataFrame:
    """Extract the main text from `html`, returning `page_id`, `url`, `text` and `n_chars` (length in code points).

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines. Null, empty or boilerplate-only HTML produces an empty string. HTML is parsed in full even if malformed,
    with no length or depth limit. Duplicate rows, null ids and null URLs are preserved, and an empty input produces
    no rows.
    """

    def extract_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        texts = [
            main_text(html.decode(errors="replace"), sigma)
            for html in batch["html"].to_pylist()
        ]
        yield batch["page_id"], batch["url"], texts

    input_df = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        encode_utf8("html").alias("html"),
    )
    extracted_df = map_batches(
        input_df, extract_batch, "page_id bigint, url string, text string"
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def main_text(html: str, sigma: float = SMOOTHING_SIGMA) -> str:
    lines, blocks = parse_lines(html)
    lengths = np.array([len(line.text) for line in lines], np.int64)
    in_article, in_main = (
        _block_line_mask(lines, (b for b in blocks if b.tag == tag))
        for tag in ("article", "main")
    )
    eligible = _eligible_line_mask(lines, blocks, lengths, in_article, in_main)
    if not eligible.any():
        return ""
    ratios = np.array(
        [
            max(len(line.text) - line.link_characters, 1) / max(line.tags, 1)
            for line in lines
        ]
    )
    # Log-scale the ratios so that a single very long paragraph does not form its own cluster.
    log_ratios = np.log1p(ratios * eligible)
    smoothed = smooth(log_ratios, sigma)
    threshold = min(two_means_threshold(smoothed), smoothed[eligible].max())
    in_upper_cluster = eligible & (smoothed >= threshold)
    dense = eligible & (log_ratios >= threshold)
    stray = (
        np.array(
            [
                line.block.tag in _WRAPPER_TAGS or line.block is blocks[0]
                for line in lines
            ]
        )
        & ~in_upper_cluster
        & ~dense
    )
    page = _Page(
        lines,
        blocks,
        lengths,
        eligible,
        in_article,
        in_main,
        lengths * in_upper_cluster,
        dense,
        stray,
    )
    keep_mask = _expand_core(page, _find_core_lines(page, _find_main_container(page)))
    return "\n".join(lines[line].text for line in np.flatnonzero(keep_mask))


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster in the optimal 2-means split.

    A zero is appended so that constant input falls entirely in the upper cluster.
    """
    sorted_values = np.sort(np.append(values, 0))
    lower_sizes = np.arange(1, len(sorted_values))
    lower_sums = np.cumsum(sorted_values)[:-1]
    split_scores = (
        lower_sums**2 / lower_sizes
        + (sorted_values.sum() - lower_sums) ** 2 / lower_sizes[::-1]
    )
    return sorted_values[np.argmax(split_scores) + 1]


def _block_line_mask(lines: list[Line], blocks: Iterable[Block]) -> np.ndarray:
    depth_changes = np.zeros(len(lines) + 1, np.int64)
    for block in blocks:
        depth_changes[block.first] += 1
        depth_changes[block.end] -= 1
    return np.cumsum(depth_changes[:-1]) > 0


def _eligible_line_mask(
    lines: list[Line],
    blocks: list[Block],
    lengths: np.ndarray,
    in_article: np.ndarray,
    in_main: np.ndarray,
) -> np.ndarray:
    """Return a mask of the lines that are neither boilerplate nor link-heavy menus."""
    in_headline = _block_line_mask(
        lines, (block for block in blocks if block.tag == "h1")
    )
    cum_chars = lengths_to_offsets(lengths)
    cum_headlines = lengths_to_offsets(in_headline)
    cum_main_lines = lengths_to_offsets(in_main)

    def contains_main_content(block: Block) -> bool:
        """Detect boilerplate false positives, such as a wrapper named after its sidebar or an article's own header."""
        if (
            0
            < cum_main_lines[-1]
            == cum_main_lines[block.end] - cum_main_lines[block.first]
        ):
            return True
        has_most_text = (
            2 * (cum_chars[block.end] - cum_chars[block.first]) > cum_chars[-1]
            and block.tag in _CONTAINER_TAGS
        )
        return cum_headlines[block.end] > cum_headlines[block.first] and (
            has_most_text or (in_article | in_main)[block.first]
        )

    is_menu = [
        line.link_characters > _MENU_LINK_DENSITY * len(line.text)
        and line.block.tag not in _PROSE_TAGS
        for line in lines
    ]
    boilerplate = (
        block
        for block in blocks
        if block.is_furniture and not contains_main_content(block)
    )
    return ~_block_line_mask(lines, boilerplate) & ~np.array(is_menu, bool)


def _find_main_container(page: _Page) -> Block:
    """Return the container with the highest weighted content length, or an ancestor that also has content paragraphs.

    Single-line elements, siblings with the same tag and class, and elements inside an `<article>` count towards their
    parent's container.
    """
    lines = page.lines
    blocks = page.blocks
    has_hint = page.in_article | page.in_main
    sibling_counts = Counter((block.parent, block.tag, block.kind) for block in blocks)
    block_to_container = {blocks[0]: blocks[0]}
    for block in blocks[1:]:
        is_fragment = (
            block.end - block.first < 2
            or block.kind
            and sibling_counts[block.parent, block.tag, block.kind] > 1
        )
        is_container = (
            block.tag in ("article", "main")
            or block.tag in _CONTAINER_TAGS
            and not is_fragment
        )
        block_to_container[block] = (
            block
            if is_container and block_to_container[block.parent].tag != "article"
            else block_to_container[block.parent]
        )
    scores = Counter()
    with_headline = set()
    with_paragraphs = set()
    follows_headline = False
    for line, line_score in zip(
        lines, (page.content * np.where(has_hint, _HINT_BONUS, 1)).tolist(), strict=True
    ):
        scores[block_to_container[line.block]] += line_score
        if line.block.tag == "h1":
            follows_headline = True
        elif line_score and line.block.tag not in HEADING_TAGS:
            if follows_headline:
                with_headline.add(block_to_container[line.block])
            if line.block.tag == "p":
                with_paragraphs.add(line.block.parent)
            follows_headline = False
    container = max(
        scores,
        key=lambda candidate: scores[candidate]
        * (_HEADLINE_BONUS if candidate in with_headline else 1),
    )
    while (
        container.tag == "div"
        and container.parent in with_paragraphs
        and container.parent is not blocks[0]
    ):
        container = container.parent
    return container


def _find_core_lines(page: _Page, container: Block) -> slice:
    """Return the container's line range with low-content wrappers trimmed from both ends.

    For an `<article>`, only the `stray` lines of those wrappers are trimmed.
    """
    container_lines = range(container.first, container.end)
    signatures = {
        line: _wrapper_signature(page.lines[line].block, container)
        for line in container_lines
        if page.eligible[line]
    }
    char_counts = Counter()
    for line, signature in signatures.items():
        char_counts[signature] += page.content[line]
    min_chars = _REGULAR_RATIO * char_counts.total()
    is_article = container.tag == "article"
    regular_lines = [
        line
        for line, signature in signatures.items()
        if signature is None
        or char_counts[signature] >= min_chars
        or is_article
        and not page.stray[line]
    ]
    core_lines = (
        regular_lines
        if page.content[regular_lines].sum() >= min_chars
        else container_lines
    )
    return slice(core_lines[0], core_lines[-1] + 1)


def _expand_core(page: _Page, core: slice) -> np.ndarray:
    """Return a mask of the core, its headline, and the lines out to the furthest neighbours that continue its text.

    A neighbour qualifies if it has at least two dense lines or `_REGULAR_RATIO` of the core's text length. Any text
    qualifies between the headline and the core, or inside the core's `<main>` element. Outside an `<article>` or
    `<main>` that contains the headline, a neighbour must meet both conditions or have as much text as the core.
    """
    has_hint = page.in_article | page.in_main
    headlines = [
        line
        for line in np.flatnonzero(page.eligible).tolist()
        if page.lines[line].block.tag == "h1"
    ]
    headline = [line for line in headlines if line < core.stop][-1:] or [
        line for line in headlines if has_hint[line]
    ][:1]
    usable = page.eligible & ~_block_line_mask(
        page.lines, _find_teasers_and_comments(page, core, headline)
    )
    content_lengths = np.where(page.dense, page.lengths, page.content)
    core_length = content_lengths[core].sum()
    is_delimited = has_hint[core].all() and has_hint[headline].any()

    def is_continuation(neighbour: list[int]) -> bool:
        length_ratio = content_lengths[neighbour].sum() / core_length
        has_paragraphs = page.dense[neighbour].sum() > 1
        if any(
            line <= neighbour[-1] < core.start or line in neighbour for line in headline
        ):
            return True
        if (
            page.in_main[core.start]
            and page.in_main[neighbour].all()
            and not page.in_article[neighbour].any()
        ):
            return length_ratio > 0
        if is_delimited and not has_hint[neighbour].any():
            return (
                length_ratio >= 1 or has_paragraphs and length_ratio >= _REGULAR_RATIO
            )
        return has_paragraphs or length_ratio >= _REGULAR_RATIO

    continuation_lines = [
        line
        for lines in _iter_neighbour_lines(page, core, usable)
        if is_continuation(lines)
        for line in lines
    ]
    endpoints = [
        core.start,
        core.stop - 1,
        *(
            line
            for line in continuation_lines
            if not page.stray[line] and line not in headline
        ),
    ]
    keep_mask = np.zeros(len(page.lines), bool)
    keep_mask[min(endpoints) : max(endpoints) + 1] = keep_mask[headline] = True
    return keep_mask & usable


def _find_teasers_and_comments(
    page: _Page, core: slice, headline: list[int]
) -> Iterator[Block]:
    """Yield teaser and comment blocks outside the core that are not labelled as such in the markup.

    These are sibling wrappers with the same tag and class that each start with a byline and, if the core has a
    headline, `<article>` elements with fewer lines and fewer dense lines than the core. Blocks with the same parent,
    tag and class as a block that overlaps the core are exempt.
    """
    core_sibling_keys = {
        (block.parent, block.tag, block.kind)
        for block in page.blocks
        if _overlaps(block, core)
    }
    num_core_lines = page.eligible[core].sum()
    num_core_dense = page.dense[core].sum()
    byline_groups = defaultdict(list)
    for block in page.blocks:
        sibling_key = (block.parent, block.tag, block.kind)
        span = slice(block.first, block.end)
        if sibling_key in core_sibling_keys or any(
            block.first <= line < block.end for line in headline
        ):
            continue
        if block.tag == "article":
            if (
                headline
                and page.eligible[span].sum() < num_core_lines
                and page.dense[span].sum() < num_core_dense
            ):
                yield block
        elif block.tag in _WRAPPER_TAGS and block.end - block.first > 1:
            if (
                page.lines[block.first].block.tag in _WRAPPER_TAGS
                and not page.dense[block.first]
            ):
                byline_groups[sibling_key].append(block)
    yield from (
        block for group in byline_groups.values() if len(group) > 1 for block in group
    )


def _iter_neighbour_lines(
    page: _Page, core: slice, usable: np.ndarray
) -> Iterator[list[int]]:
    """Yield the usable lines outside the core, grouped by outermost container or by the gap between such containers."""
    block_to_group = {}
    for block in page.blocks:
        is_container = block.tag in _CONTAINER_TAGS or block.tag == "section"
        is_group_root = (
            _overlaps(block, core) or is_container and _overlaps(block.parent, core)
        )
        block_to_group[block] = block if is_group_root else block_to_group[block.parent]
    for side in range(core.start), range(core.stop, len(page.lines)):
        for _, lines in groupby(
            (line for line in side if usable[line]),
            lambda line: block_to_group[page.lines[line].block],
        ):
            yield list(lines)


def _overlaps(block: Block, span: slice) -> bool:
    return block.first < span.stop and block.end > span.start


def _wrapper_signature(block: Block, container: Block) -> tuple[str, str] | None:
    """Return the (tag, class) of the closest wrapper at or above `block` inside `container`, or None if absent."""
    while block is not container and block.tag not in _WRAPPER_TAGS:
        block = block.parent
    return None if block is container else (block.tag, block.kind)
