"""Which figures of a table with totals to withhold, so that small ones stay unknown.

Every row and every column of the table adds up to its total, so a withheld figure can be worked
out when it is the only one missing from a sum, or becomes so after others are worked out.  Take
rows and columns (the totals among them) as nodes and each withheld figure as a link between its
row and its column: a figure can then be worked out exactly when its link lies on no cycle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Hashable, Sequence
from heapq import heappop, heappush
from itertools import count


def _links(figures: Sequence[tuple[Hashable, Hashable]], chosen: Collection[int]) -> dict[tuple, list[tuple]]:
    """For each row and column, the chosen figures in it and where they lead."""
    links = defaultdict(list)
    for i in sorted(chosen):
        row, column = ("row", figures[i][0]), ("column", figures[i][1])
        links[row].append((i, column))
        links[column].append((i, row))
    return links


def deducible(figures: Sequence[tuple[Hashable, Hashable]], withheld: Collection[int]) -> set[int]:
    """The withheld figures that follow from the others; ``figures`` holds each one's row and column."""
    links = _links(figures, withheld)
    place, entered = {}, {}
    for start in links:
        ahead = [(None, start)]
        while ahead:
            figure, node = ahead.pop()
            if node not in place:
                place[node], entered[node] = len(place), figure
                ahead += links[node]
    earliest, found = {}, set()
    for node in reversed(place):
        back = [earliest[end] if entered[end] == i else place[end] for i, end in links[node] if i != entered[node]]
        earliest[node] = min([place[node], *back])
        if earliest[node] == place[node] and entered[node] is not None:
            found.add(entered[node])
    return found


def _cheapest_cover(figures: Sequence[tuple[Hashable, Hashable]], cost: Sequence[float], withheld: set[int], figure: int) -> set[int]:
    """Figures that close a cycle through ``figure`` at the least cost; those withheld already cost nothing."""
    links = _links(figures, range(len(figures)))
    start, goal = ("row", figures[figure][0]), ("column", figures[figure][1])
    ahead, reached, turn = [(0, 0, start, None)], {}, count(1)
    while goal not in reached:
        spent, _, node, came = heappop(ahead)
        if node in reached:
            continue
        reached[node] = came
        for i, end in links[node]:
            if i != figure and end not in reached:
                heappush(ahead, (spent + (0 if i in withheld else cost[i]), next(turn), end, (i, node)))
    cover, node = set(), goal
    while node != start:
        i, node = reached[node]
        cover.add(i)
    return cover


def covering_figures(figures: Sequence[tuple[Hashable, Hashable]], cost: Sequence[float], small: set[int]) -> set[int]:
    """Figures to withhold beside the ``small`` ones, so that none of these can be worked out.

    ``figures`` holds the row and column of every figure of one table, all totals included; a
    combination that is not there is known to be zero.  Figures of low ``cost`` are taken first,
    and none is withheld without need.
    """
    withheld = set(small)
    while open_figures := deducible(figures, withheld):
        withheld |= _cheapest_cover(figures, cost, withheld, min(open_figures))
    for figure in sorted(withheld - small, key=lambda i: (-cost[i], i)):
        fewer = withheld - {figure}
        while (lost := deducible(figures, fewer)) and not lost & small:
            fewer -= lost
        if not lost:
            withheld = fewer
    return withheld - small
