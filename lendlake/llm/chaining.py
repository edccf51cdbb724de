"""Chain the seed matches of two texts, and align a chain into passages. For use inside tasks.

An anchor `(x, y)` says that the same seed starts at word x of a text and word y of its source.
"""

from bisect import bisect_left
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise, product, takewhile
from operator import eq
from typing import NamedTuple

Anchor = tuple[int, int]

# Past a chain's end, up to four words of either text may be skipped if three then match.
_SKIPS = sorted(product(range(5), repeat=2), key=lambda skip: (max(skip), -min(skip)))[
    1:
]
_RESYNC_WORDS = 3
# An extension is given up once it has fallen this many words behind its best score.
_DROP_OFF_WORDS = 6


class Passage(NamedTuple):
    """Words from 0, ends excluded. `identity` is the share of the alignment that matches."""

    start: int
    end: int
    source_start: int
    source_end: int
    identity: float


class _MaxFenwickTree:
    """A Fenwick tree: the greatest `(value, item)` among the first places, in logarithmic time."""

    NOTHING = (float("-inf"), -1)

    def __init__(self, size: int):
        self._tree = [self.NOTHING] * (size + 1)

    def offer(self, place: int, entry: tuple[float, int]) -> None:
        node = place + 1
        while node < len(self._tree) and entry > self._tree[node]:
            self._tree[node] = entry
            node += node & -node

    def best_before(self, place: int) -> tuple[float, int]:
        best = self.NOTHING
        while place:
            best = max(best, self._tree[place])
            place &= place - 1
        return best


def score_chains(
    anchors: Sequence[Anchor], gap_cost: float
) -> tuple[list[float], list[int]]:
    """For anchors of rising x: the best chain that ends in each, and its last but one, or -1.

    A chain rises in both texts. It gains 1 for each anchor and pays `gap_cost` for each word of
    either text between them. That cost splits into a part for each of the two anchors, so the best
    predecessor is a maximum over the anchors of lower y.
    """
    heights = sorted({y for _, y in anchors})
    tree = _MaxFenwickTree(len(heights))
    scores = []
    previous = []
    for number, (x, y) in enumerate(anchors):
        place = bisect_left(heights, y)
        toll = gap_cost * (x + y)
        value, before = tree.best_before(place)
        scores.append(1 + max(value - toll, 0))
        previous.append(before if value > toll else -1)
        tree.offer(place, (scores[-1] + toll, number))
    return scores, previous


def find_collinear_chains(
    anchors: Sequence[Anchor], max_gap: int
) -> Iterator[list[Anchor]]:
    """Share the anchors out among chains, best first, and cut these at gaps over `max_gap`."""
    scores, previous = score_chains(anchors, 1 / (2 * max_gap))
    is_used = [False] * len(anchors)
    for number in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain: list[Anchor] = []
        while number >= 0 and not is_used[number]:
            x, y = anchors[number]
            if chain and max(chain[-1][0] - x, chain[-1][1] - y) > max_gap:
                yield chain[::-1]
                chain = []
            chain.append((x, y))
            is_used[number], number = True, previous[number]
        if chain:
            yield chain[::-1]


def build_prefix_lcs_lookup(a: list[int], b: list[int]) -> Callable[[int, int], int]:
    """`common_words` of `a[:x]` and `b[:y]` for any x and y, from one pass over the table."""
    same = sum(takewhile(bool, map(eq, a, b)))
    rows = list(_iter_lcs_rows(a[same:], b[same:]))

    def common(x: int, y: int) -> int:
        if min(x, y) <= same:
            return min(x, y)
        return x - (rows[y - same] & (1 << x - same) - 1).bit_count()

    return common


def _iter_lcs_rows(a: list[int], b: list[int]) -> Iterator[int]:
    """For each prefix of b, an integer with a bit for each word of a that adds no match."""
    places: dict[int, int] = {}
    for place, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << place
    row = everywhere = (1 << len(a)) - 1
    yield row
    for word in b:
        matched = row & places.get(word, 0)
        row = (row + matched | row - matched) & everywhere
        yield row


def lcs_length(a: list[int], b: list[int]) -> int:
    """The length of a longest common subsequence, with one row of the table in an integer."""
    if a == b:
        return len(a)
    return len(a) - deque(_iter_lcs_rows(a, b), maxlen=1)[0].bit_count()


def _extend_alignment(
    a: list[int], b: list[int], min_identity: float
) -> tuple[int, int, int, int]:
    """How far two texts stay alike from their start: words of each, matches, aligned length."""
    x = y = matches = length = 0
    best_score, best = 0.0, (0, 0, 0, 0)
    while True:
        while x < len(a) and y < len(b) and a[x] == b[y]:
            x = x + 1
            y = y + 1
            matches = matches + 1
            length = length + 1
        score = matches - min_identity * length
        if score >= best_score:
            best_score, best = score, (x, y, matches, length)
        elif score < best_score - _DROP_OFF_WORDS:
            return best
        for dx, dy in _SKIPS:
            ahead = a[x + dx : x + dx + _RESYNC_WORDS]
            if (
                len(ahead) == _RESYNC_WORDS
                and ahead == b[y + dy : y + dy + _RESYNC_WORDS]
            ):
                x = x + dx
                y = y + dy
                length = length + max(dx, dy)
                break
        else:
            return best


def align(
    a: list[int], b: list[int], chain: list[Anchor], reach: int, min_identity: float
) -> Iterator[Passage]:
    """Align the words between a chain's anchors, and up to `reach` words beyond its ends.

    Where the whole falls short of `min_identity`, it is cut at its worst gap and both sides are
    tried again.
    """
    gaps = [
        (lcs_length(a[x0:x1], b[y0:y1]), max(x1 - x0, y1 - y0))
        for (x0, y0), (x1, y1) in pairwise(chain)
    ]
    pending = [(0, len(chain) - 1)]
    while pending:
        first, last = pending.pop()
        (x0, y0), (x1, y1) = chain[first], chain[last]
        before_a = a[max(x0 - reach, 0) : x0]
        before_b = b[max(y0 - reach, 0) : y0]
        back_x, back_y, *back = _extend_alignment(
            before_a[::-1], before_b[::-1], min_identity
        )
        on_x, on_y, *onward = _extend_alignment(
            a[x1 : x1 + reach], b[y1 : y1 + reach], min_identity
        )
        matches, length = map(sum, zip(back, onward, *gaps[first:last]))
        if length and matches >= min_identity * length:
            yield Passage(
                x0 - back_x, x1 + on_x, y0 - back_y, y1 + on_y, matches / length
            )
        elif first < last:
            middle = (first + last) // 2
            costs = (
                (gaps[n][0] - gaps[n][1], abs(n - middle), n)
                for n in range(first, last)
            )
            *_, worst = min(costs)
            pending += [(first, worst), (worst + 1, last)]
