"""Groups of similar items within one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np


class Groups:
    """Numbered items in groups that merge; the smaller group is relabelled."""

    def __init__(self, count: int):
        self.label = np.arange(count)
        self.members = {i: [i] for i in range(count)}

    def merge(self, a: int, b: int) -> bool:
        a, b = int(self.label[a]), int(self.label[b])
        if a == b:
            return False
        if len(self.members[a]) < len(self.members[b]):
            a, b = b, a
        moved = self.members.pop(b)
        self.label[moved] = a
        self.members[a].extend(moved)
        return True

    def connect(self, a: int, others: np.ndarray, similar: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
        """Merge item ``a`` with the group of every similar item among ``others``, likeliest first.

        Yields the links that merged groups. Of each other group, items are
        tried one by one until one is similar; the rest are never compared.
        """
        others = others[self.label[others] != self.label[a]]
        while len(others):
            _, ahead = np.unique(self.label[others], return_index=True)
            tried = others[np.sort(ahead)]
            for b in tried[similar(a, tried)].tolist():
                if self.merge(a, b):
                    yield a, b
            others = np.delete(others, ahead)
            others = others[self.label[others] != self.label[a]]
