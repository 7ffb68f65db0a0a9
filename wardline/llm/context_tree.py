"""Context-tree weighting over bytes, for many contexts at once.

Each byte is coded as eight binary decisions.  Every decision has a tree of byte
contexts, from none to ``depth`` preceding bytes, whose nodes hold a
Krichevsky-Trofimov estimate.  A node mixes its own estimate with its children's, half
and half, by how well each has predicted the training bytes.

A *gram* is a context with the byte that follows it, in one integer: the nearest
preceding byte first, the following byte last.  Grams in ascending order have the grams
of every subtree side by side.
"""

from __future__ import annotations

import numpy as np

LN2 = np.log(2.0)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural log of the gamma function for positive ``x`` (Stirling's series)."""
    shift = np.ones_like(x)
    for i in range(6):
        shift = shift * (x + i)
    y = x + 6
    return ((y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3)
            + 1 / (1260 * y**5) - np.log(shift))


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


class Nodes:
    """The nodes of one context length for one of the eight decisions."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, decision: int):
        below = np.uint64(8 - decision)
        keys = grams >> below
        first = np.append(True, keys[1:] != keys[:-1]) if len(keys) else np.zeros(0, bool)
        starts = np.flatnonzero(first)
        #: context and the bits decided so far
        self.context = keys[starts] >> np.uint64(decision)
        self.bits = keys[starts] & np.uint64((1 << decision) - 1)
        #: the node of every gram
        self.of_gram = np.cumsum(first) - 1
        bit = (grams >> (below - np.uint64(1)) & np.uint64(1)).astype(float)
        total = np.add.reduceat(counts, starts) if len(starts) else counts[:0]
        self.ones = np.add.reduceat(counts * bit, starts) if len(starts) else counts[:0]
        self.zeros = total - self.ones
        self.own = log_kt(self.zeros, self.ones)
        self.weighted = self.own
        self.share = np.ones(len(starts))

    def mix(self, children: np.ndarray) -> None:
        """Weight the own estimate against the children's summed log probability."""
        self.weighted = np.logaddexp(self.own, children) - LN2
        self.share = np.exp(self.own - LN2 - self.weighted)

    @property
    def estimate(self) -> np.ndarray:
        return (self.ones + 0.5) / (self.zeros + self.ones + 1.0)


def shorten(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grams with the farthest context byte dropped, summed; and where each gram went."""
    short = grams >> np.uint64(16) << np.uint64(8) | grams & np.uint64(255)
    unique, place = np.unique(short, return_inverse=True)
    return unique, np.bincount(place, weights=counts, minlength=len(unique)), place


class Subtree:
    """All nodes from context length ``top`` to ``depth`` for ascending distinct grams.

    Counts may be zero: such grams only ask for a prediction and change no other.
    ``beneath`` gives, for each decision and node of length ``depth``, the summed log
    probability of longer contexts that are kept elsewhere.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, depth: int, top: int,
                 beneath: list[np.ndarray] | None = None):
        self.grams, self.places = grams, []
        levels = [(grams, counts.astype(float))]
        for _ in range(depth - top):
            *shorter, place = shorten(*levels[-1])
            levels.append(tuple(shorter))
            self.places.append(place)
        self.levels = [[Nodes(g, c, decision) for decision in range(8)] for g, c in levels]
        for nodes, longer in zip(self.levels[0], beneath or []):
            nodes.mix(longer)
        for lower, upper, place in zip(self.levels, self.levels[1:], self.places):
            for child, parent in zip(lower, upper):
                above = np.zeros(len(child.own), np.int64)
                above[child.of_gram] = parent.of_gram[place]
                parent.mix(np.bincount(above, weights=child.weighted, minlength=len(parent.own)))

    @property
    def roots(self) -> list[Nodes]:
        return self.levels[-1]

    def carry(self, mixed: list[np.ndarray], left: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Take the mixture from the roots down to the nodes of length ``depth``.

        For each decision and node, ``mixed`` is the probability of a one as far as
        shorter contexts settle it, and ``left`` the weight left to longer ones.
        """
        ones, rests = [], []
        for decision, (one, rest) in enumerate(zip(mixed, left)):
            for i in range(len(self.levels) - 1, -1, -1):
                nodes = self.levels[i][decision]
                one = one + rest * nodes.share * nodes.estimate
                rest = rest * (1 - nodes.share)
                if i:
                    below = self.levels[i - 1][decision]
                    above = np.zeros(len(below.own), np.int64)
                    above[below.of_gram] = nodes.of_gram[self.places[i - 1]]
                    one, rest = one[above], rest[above]
            ones.append(one)
            rests.append(rest)
        return ones, rests

    def log10_probability(self, mixed: list[np.ndarray], left: list[np.ndarray]) -> np.ndarray:
        """Log10 probability of each gram's last byte in its context; see ``carry``."""
        result = np.zeros(len(self.grams))
        for decision, one in enumerate(self.carry(mixed, left)[0]):
            one = one[self.levels[0][decision].of_gram]
            bit = self.grams >> np.uint64(7 - decision) & np.uint64(1)
            result += np.log10(np.where(bit == 1, one, 1 - one))
        return result
