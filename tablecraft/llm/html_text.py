"""Extract the main text of web pages using text-to-tag ratios.

Based on Weninger, Hsu and Han, "CETR: content extraction via tag ratios" (2010):

1. Parse the page into lines, one per block, so line breaks in the HTML source do not matter.
2. Compute each line's ratio of prose characters to tags. Links and boilerplate are not prose.
3. Smooth the ratios with a Gaussian kernel and threshold them into a high and a low cluster.
4. Use the high-ratio lines to find content regions. Start from the top-scoring region and expand in
   both directions as far as high-ratio lines outweigh low-ratio ones. This recovers the title and
   short paragraphs, and excludes text-heavy notices and sidebars even without boilerplate keywords.
"""

from collections import Counter
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tablecraft.functions.columns import ColumnOrName
from tablecraft.llm.batches import map_in_slices
from tablecraft.llm.html_lines import ELSEWHERE, Line, Region, parse_page

# Standard deviation of the Gaussian kernel, in lines.
SMOOTHING = 1.0

# If the markup identifies the article, prose is scaled by this factor per content level outside it.
_OUTSIDE_WEIGHT = 0.001

# A region with prose within _TITLE_REACH lines below a title is weighted by _TITLE_WEIGHT.
_TITLE_REACH, _TITLE_WEIGHT = 3, 4

# Structural affinity of a region to the top-scoring region: none, weak or strong.
_FOREIGN, _LOOSE, _FIRM = range(3)


def extract_main_text(html: ColumnOrName, smoothing: float = SMOOTHING) -> Column:
    """Extract each page's content blocks in order, one per line, with whitespace normalized.

    Pages are never truncated, and malformed markup is tolerated. A null or empty page, or one
    without prose, yields an empty string. Rows and other columns are unchanged.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page or "", smoothing) for page in pages.to_pylist()],
            pa.string(),
        )

    return map_in_slices(html, lambda: extract_batch, "string")


def extract_page_text(html: str, smoothing: float = SMOOTHING) -> str:
    """Extract the main text of a single page."""
    lines, regions = parse_page(html)
    ratios = _text_to_tag_ratios(lines)
    if not ratios.any():
        return ""
    smoothed = gaussian_smooth(ratios, smoothing)
    is_high = smoothed >= cluster_threshold(smoothed)
    # Smoothing also boosts lines next to prose, so a seed line needs a sufficient raw ratio too.
    is_seed = is_high & (ratios >= smoothed / 2)
    is_seed[ratios.argmax()] = True
    return "\n".join(
        _ArticleExtractor(lines, regions, ratios, is_high, is_seed).blocks()
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth values with a Gaussian kernel truncated at three sigmas, using zero padding."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the high cluster's minimum in the two-way split minimizing within-cluster variance."""
    sorted_values = np.sort(np.append(values, 0))
    n_low = np.arange(1, len(sorted_values))
    deviation = n_low * sorted_values.mean() - np.cumsum(sorted_values)[:-1]
    return sorted_values[1 + np.argmax(deviation**2 / (n_low * n_low[::-1]))]


def _text_to_tag_ratios(lines: list[Line]) -> np.ndarray:
    """Return prose-to-tag ratios, square-rooted so one huge block cannot form its own cluster."""
    prose_chars = np.array(
        [line.prose_chars * (not line.place.furniture) for line in lines], float
    )
    content_levels = np.array([line.place.standing for line in lines], int)
    # Comments and teasers often use <article> too, and must not outrank the text below the title.
    is_reference = (
        is_lead if (is_lead := _is_article_lead(lines)).any() else prose_chars > 0
    )
    level_gaps = np.maximum(
        content_levels[is_reference].max(initial=ELSEWHERE) - content_levels, 0
    )
    return np.sqrt(
        prose_chars
        * _OUTSIDE_WEIGHT**level_gaps
        / [max(line.tags, 1) for line in lines]
    )


def _is_article_lead(lines: list[Line]) -> np.ndarray:
    """Return a mask of the prose in the first few lines after an ``h1``, skipping boilerplate."""
    is_lead, remaining = np.zeros(len(lines), bool), 0
    for index, line in enumerate(lines):
        if not line.place.furniture:
            is_lead[index] = remaining > 0 and not line.is_links and not line.is_heading
            remaining = _TITLE_REACH if line.place.block == "h1" else remaining - 1
    return is_lead


class _ArticleExtractor:
    """Expands the top-scoring content region (the anchor) across non-boilerplate lines."""

    def __init__(
        self,
        lines: list[Line],
        regions: list[Region],
        ratios: np.ndarray,
        is_high: np.ndarray,
        is_seed: np.ndarray,
    ) -> None:
        self._regions = regions
        self._frame = self._around(lines[0].place.region) & self._around(
            lines[-1].place.region
        )
        content_indices = [
            index for index, line in enumerate(lines) if not line.place.furniture
        ]
        self._lines = [lines[index] for index in content_indices]
        self._is_high = is_high[content_indices]
        self._is_mark = is_seed[content_indices]
        self._homes = np.array([line.place.region for line in self._lines])
        self._is_links = np.array([line.is_links for line in self._lines])
        self._is_heading = np.array([line.is_heading for line in self._lines])
        self._is_prose = ~self._is_links & ~self._is_heading
        self._n_lines = np.bincount(self._homes, minlength=len(regions))
        self._anchor = self._heaviest_region(ratios[content_indices] ** 2)

    def blocks(self) -> list[str]:
        """Return the article's lines and any high-ratio lines among them, excluding link lists."""
        in_anchor = self._homes == self._anchor
        # A region that wraps the whole page gives no useful boundaries, so use its seed lines.
        is_core = in_anchor & (self._is_mark | (self._anchor not in self._frame))
        core_indices = np.flatnonzero(is_core if is_core.any() else in_anchor)
        title_index = self._title_above(
            core_indices[self._is_prose[core_indices].argmax()]
        )
        affinity = self._ties(title_index)[self._homes]
        is_related = affinity != _FOREIGN
        core_indices = np.union1d(
            core_indices, np.flatnonzero(self._is_mark & (affinity == _FIRM))
        )
        in_span = self._extent(core_indices, is_related, title_index)

        has_link = np.array([line.prose_chars < len(line.text) for line in self._lines])
        n_seeds = self._per_region(self._is_mark)
        n_links = self._per_region(np.where(is_related, self._is_links, has_link))
        n_prose = np.where(is_related, self._per_region(self._is_prose), n_seeds)
        kinds = np.array([region.kind for region in self._regions])
        is_anchor_kind = is_related & (kinds[self._homes] == kinds[self._anchor])
        is_link_list = (n_links >= np.maximum(n_prose, 1)) & ~is_anchor_kind
        is_high_after_seed = self._is_high & np.logical_or.accumulate(
            self._is_mark & in_span
        )
        is_content = (
            in_span
            & (is_related | is_high_after_seed | (n_seeds > 0))
            & ~is_link_list
            & ~self._is_links
        )
        if title_index is not None:
            is_content[title_index] = True
        return [self._lines[index].text for index in np.flatnonzero(is_content)]

    def _heaviest_region(self, weights: np.ndarray) -> int:
        """Return the top region with seed or lead lines, grouping matching one-line siblings."""
        has_lead = self._per_region(_is_article_lead(self._lines)) > 0
        weights = weights * np.where(has_lead, _TITLE_WEIGHT, self._is_mark)

        totals, best_by_group = Counter(), {}
        for region_id, weight in zip(
            self._homes.tolist(), weights.tolist(), strict=True
        ):
            if weight:
                group = (
                    self._regions[region_id]
                    if self._n_lines[region_id] == 1
                    else region_id
                )
                totals[group] += weight
                best_by_group[group] = max(
                    best_by_group.get(group, ()), (weight, region_id)
                )
        return best_by_group[max(totals, key=totals.get)][1]

    def _title_above(self, start_index: int) -> int | None:
        """Find an ``h1`` sharing a region with the anchor, else the top heading below any menu."""
        preceding = range(start_index, -1, -1)
        h1_index = next(
            (i for i in preceding if self._lines[i].place.block == "h1"), None
        )
        if h1_index is not None and (
            self._homes[h1_index] == self._anchor or self._shared(h1_index)
        ):
            return h1_index
        candidates = takewhile(lambda index: not self._is_links[index], preceding)
        headings = (index for index in candidates if self._is_heading[index])
        return min(
            headings, key=lambda index: self._lines[index].place.block, default=None
        )

    def _ties(self, title_index: int | None) -> np.ndarray:
        """Return each region's affinity to the anchor; related regions belong to the article.

        Affinity is strong within the same article or outline, and weak for regions of the same kind
        or siblings under a common title. Sections and table cells inherit their parent's affinity.
        """
        is_section = self._sections()
        root_id = self._anchor
        while (root := self._regions[root_id]).in_article or (
            (is_section[root_id] or (root.tag == "td" and self._n_lines[root_id] == 1))
            and root.parent not in self._frame
        ):
            root_id = root.parent
        is_fragment = root.tag != "article"
        # Elements without a class may match by coincidence, unless each wraps a single line.
        both_single_line = (self._n_lines == 1) & (self._n_lines[root_id] == 1)
        may_repeat = is_fragment & (
            both_single_line | root.has_class | (root.tag == "section")
        )
        common_ancestors = (
            self._shared(title_index) if title_index is not None else set()
        )
        is_wrapped = (
            is_fragment and bool(common_ancestors) and root_id not in common_ancestors
        )

        affinity = [_FOREIGN] * len(self._regions)
        for region_id, region in enumerate(self._regions):
            in_outline = is_section[region_id] or region.tag == "section"
            both_sections = is_section[region_id] and is_section[root_id]
            if region_id == root_id:
                affinity[region_id] = _LOOSE if root_id in self._frame else _FIRM
            elif affinity[region.parent] and (
                in_outline or region.in_article or region.tag == "td"
            ):
                affinity[region_id] = affinity[region.parent]
            elif (may_repeat[region_id] and region.kind == root.kind) or (
                (is_wrapped or both_sections)
                and root.parent in (region_id, region.parent)
            ):
                affinity[region_id] = _FIRM if both_sections else _LOOSE
        return np.array(affinity)

    def _sections(self) -> list[bool]:
        """Return whether each region starts with a subheading of its parent region."""
        blocks = [line.place.block for line in self._lines]
        levels = [*np.where(self._is_heading & ~self._is_links, blocks, ""), ""]
        starts = np.full(len(self._regions), len(self._lines))
        np.minimum.at(starts, self._homes, np.arange(len(self._lines)))
        parents = [region.parent for region in self._regions]
        for region_id in reversed(range(len(parents))):
            starts[parents[region_id]] = min(
                starts[parents[region_id]], starts[region_id]
            )
        return [
            parent_start < start
            and "" < levels[parent_start] <= levels[start] != "h1"
            and region.tag != "article"
            for region, parent_start, start in zip(
                self._regions, starts[parents], starts, strict=True
            )
        ]

    def _extent(
        self, core_indices: np.ndarray, is_related: np.ndarray, title_index: int | None
    ) -> np.ndarray:
        """Return a line mask for the top-scoring span of whole elements around the core lines.

        Related and seed lines score +1, and other lines -1. Each unrelated region also scores -1,
        which excludes isolated paragraphs and runs of paragraphs in separate containers.
        """
        below_title = np.arange(len(is_related)) >= (title_index or 0)
        scores = np.where(
            (is_related | (self._is_mark & below_title)) & ~self._is_links, 1, -1
        )
        scores[core_indices[-1] :] *= ~self._is_heading[core_indices[-1] :]
        region_starts = np.unique(self._homes, return_index=True)[1]
        scores[region_starts] -= ~is_related[region_starts]

        # A branch is an outermost region next to or inside the anchor, and is never split.
        ancestors = self._around(self._anchor)
        branches = []
        for region_id, region in enumerate(self._regions):
            branches.append(
                0 if region_id in ancestors else branches[region.parent] or region_id
            )
        branch_ids = np.array(branches)[self._homes]
        is_boundary = np.concatenate(
            [
                [True],
                (branch_ids[1:] != branch_ids[:-1]) | (branch_ids[1:] == 0),
                [True],
            ]
        )
        prefix_sums = np.where(is_boundary, np.append(0, scores.cumsum()), np.nan)

        start = core_indices[0] - np.nanargmin(prefix_sums[core_indices[0] :: -1])
        end = core_indices[-1] + 1 + np.nanargmax(prefix_sums[core_indices[-1] + 1 :])
        in_span = np.zeros(len(scores), bool)
        in_span[start if title_index is None else min(start, title_index) : end] = True
        return in_span

    def _per_region(self, flags: np.ndarray) -> np.ndarray:
        """Return, for each line, the number of flagged lines in its region."""
        return np.bincount(self._homes, flags)[self._homes]

    def _shared(self, line_index: int) -> set[int]:
        """Return the common ancestors of a line and the anchor, excluding page-wide regions."""
        return (
            self._around(self._homes[line_index])
            & self._around(self._anchor) - self._frame
        )

    def _around(self, region_id: int) -> set[int]:
        """Return the IDs of a region and all its ancestors."""
        ancestors = {region_id}
        while region_id:
            ancestors.add(region_id := self._regions[region_id].parent)
        return ancestors
