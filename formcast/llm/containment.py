"""An exact set-containment join with prefix, length and positional filters.

The filters follow Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate
detection" (2008). Sets are ascending lists of token ranks, with the rarest corpus token first.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence


class ContainmentIndex:
    """Inverted index for finding templates with at least a `threshold` fraction of their tokens in a block."""

    def __init__(self, templates: Sequence[Sequence[int]], threshold: float):
        self._templates = list(map(frozenset, templates))
        self._needed = [_min_overlap(len(tokens), threshold) for tokens in templates]
        # Prefix filter: a block that meets the threshold must contain one of the template's rarest tokens.
        self._postings = defaultdict(list)
        for template_id, tokens in enumerate(templates):
            for position in range(len(tokens) - self._needed[template_id] + 1):
                self._postings[tokens[position]].append(
                    (template_id, len(tokens) - position)
                )

    def contained(self, block: Sequence[int]) -> Iterator[tuple[int, float]]:
        """Yield each matching template's index and the fraction of its tokens found in the block."""
        overlaps: dict[int, float] = defaultdict(int)
        for position, token in enumerate(block):
            for template_id, template_remaining in self._postings.get(token, ()):
                # Length filter: the overlap cannot exceed the block's size.
                if len(block) < self._needed[template_id]:
                    continue
                # Positional filter: any further overlap is bounded by the shorter remaining suffix.
                can_meet_threshold = (
                    overlaps[template_id]
                    + min(len(block) - position, template_remaining)
                    >= self._needed[template_id]
                )
                overlaps[template_id] += 1 if can_meet_threshold else -math.inf
        for template_id in (
            template_id for template_id, count in overlaps.items() if count > 0
        ):
            overlap = len(self._templates[template_id].intersection(block))
            if overlap >= self._needed[template_id]:
                yield template_id, overlap / len(self._templates[template_id])


def _min_overlap(size: int, threshold: float) -> int:
    """Return the minimum overlap (at least 1) for a set of `size` tokens to meet the threshold."""
    return max(math.ceil(round(threshold * size, 9)), 1)
