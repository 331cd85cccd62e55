"""Cutting a long row of indivisible groups into contiguous parts whose largest is least."""

from bisect import bisect_right
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

# Together with the page size, these bound what the search holds, whatever the number of groups.
_PREFETCH_STEPS = 32
_MAX_PAGES = 1024


class Cut(NamedTuple):
    """A place between two groups, by the size and the rows that lie before it."""

    size: int
    rows: int


class BoundaryIndex:
    """Look-ups in a stored table of groups, of which only the pages around cuts are ever read.

    The groups lie end to end on a line. Each has the columns ``start`` and ``end``, and the
    numbers ``first_row`` and ``end_row`` of its rows. A page is ``page_size`` of that line, so it
    holds no more groups than that.
    """

    def __init__(self, groups: DataFrame, page_size: int):
        self._groups = groups.select("start", "first_row", "end", "end_row")
        self._page_size = page_size
        self._pages: dict[int, list[Cut]] = {}
        extents = groups.selectExpr(
            "max(end)", "max(end_row)", "max(end - start)"
        ).first()
        size, rows, self.largest_group = (extent or 0 for extent in extents)
        self.end = Cut(size, rows)

    def around(self, position: int, stride: int) -> tuple[Cut, Cut]:
        """The nearest cuts at or before and at or after a position.

        ``stride`` is how far on the next look-ups are expected, so that one job serves many.
        """
        position = min(max(position, 0), self.end.size)
        page = position // self._page_size
        if page not in self._pages:
            self._fetch(position + step * stride for step in range(_PREFETCH_STEPS))
        cuts = self._pages[page]
        at = bisect_right(cuts, position, key=lambda cut: cut.size) - 1
        return cuts[at], cuts[at + (cuts[at].size < position)]

    def _fetch(self, positions: Iterable[int]) -> None:
        width = self._page_size
        near = (
            at + shift for at in positions for shift in (-width // 4, 0, width // 4)
        )
        pages = {at // width for at in near if 0 <= at <= self.end.size}
        if len(self._pages) + len(pages) > _MAX_PAGES:
            self._pages.clear()
        pages -= self._pages.keys()
        overlaps = (
            f"(start < {(page + 1) * width} AND end >= {page * width})"
            for page in pages
        )
        groups = self._groups.filter(" OR ".join(overlaps)).collect()
        cuts = {Cut(*edge) for group in groups for edge in (group[:2], group[2:])}
        self._pages |= dict.fromkeys(pages, sorted(cuts | {self.end}))


def minimax_cuts(line: BoundaryIndex, parts: int) -> list[Cut]:
    """Where each of the parts starts.

    Filling each part to the smallest capacity would leave the last ones light or empty. So among
    the cuts that keep to that capacity, each is the nearest to an even share of what is left.
    """
    capacity = find_min_capacity(line, parts)
    earliest = [line.end]
    for _ in range(parts - 1):
        earliest.append(line.around(earliest[-1].size - capacity, -capacity)[1])

    cuts = [Cut(0, 0)]
    for left in range(parts, 1, -1):
        start = cuts[-1].size
        share = -((start - line.end.size) // left)
        before, after = line.around(start + share, share)
        short = start + share - before.size
        over = after.size - start - share
        nearest = before if before.size > start and short <= over else after
        latest = line.around(start + capacity, share)[0]
        cuts.append(min(max(nearest, earliest[left - 1]), latest))
    return cuts


def find_min_capacity(line: BoundaryIndex, parts: int) -> int:
    """The least size of a part at which filling them one after another places every group."""
    even = -(-line.end.size // parts)
    low = max(even, line.largest_group)
    high = even + line.largest_group
    while low < high:
        capacity, reached = (low + high) // 2, 0
        for _ in range(parts):
            reached = line.around(reached + capacity, capacity)[0].size
        if reached == line.end.size:
            high = capacity
        else:
            low = capacity + 1
    return low
