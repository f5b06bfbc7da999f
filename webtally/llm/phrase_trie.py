"""A HAT-trie that counts phrases of word numbers within bounded memory.

Phrases hang under their first word. A container is a hash table from the rest of a phrase to its count. One
that grows too large bursts: its phrases move to a container for each next word, so frequent beginnings get a
deeper trie and rare ones stay together. When the whole trie is too large, its largest subtrees leave it as sorted runs.
"""

from collections.abc import Iterable, Iterator

#: Entries from which a container bursts, and entries of the whole trie from which subtrees are spilled.
BURST, LIMIT = 4096, 800_000

Phrase = tuple[int, ...]


class Container:
    """The phrases with one beginning: counts by the rest of the phrase, or containers by its next word."""

    __slots__ = ("children", "counts")

    def __init__(self):
        self.counts: dict[Phrase, int] = {}
        self.children: dict[int, Container] | None = None

    def add(self, rest: Phrase, count: int) -> bool:
        """Count a phrase; returns whether it is new."""
        node = self
        while node.children is not None and len(rest) > 1:
            if rest[0] not in node.children:
                node.children[rest[0]] = Container()
            node, rest = node.children[rest[0]], rest[1:]
        known = node.counts.get(rest)
        node.counts[rest] = (known or 0) + count
        if len(rest) > 1 and len(node.counts) > BURST:
            node.burst()
        return known is None

    def burst(self) -> None:
        counts, self.counts, self.children = self.counts, {}, {}
        for rest, count in counts.items():
            self.add(rest, count)

    def phrases(self, beginning: Phrase) -> Iterator[tuple[Phrase, int]]:
        """All phrases and their counts."""
        for rest, count in self.counts.items():
            yield beginning + rest, count
        for word, child in (self.children or {}).items():
            yield from child.phrases((*beginning, word))


class PhraseTrie:
    """Counts of phrases, with a subtree for each first word."""

    def __init__(self, limit: int = LIMIT):
        self.limit, self.size = limit, 0
        self.subtrees: dict[int, Container] = {}
        self.sizes: dict[int, int] = {}

    def add(self, counts: Iterable[tuple[Phrase, int]]) -> Iterator[list[tuple[Phrase, int]]]:
        """Count phrases; yields the sorted runs that have to leave the trie meanwhile."""
        subtrees, sizes = self.subtrees, self.sizes
        for phrase, count in counts:
            first, rest = phrase[0], phrase[1:]
            subtree = subtrees.get(first)
            if subtree is None:
                subtree, sizes[first] = subtrees.setdefault(first, Container()), 0
            if rest in subtree.counts:
                subtree.counts[rest] += count
            elif subtree.add(rest, count):
                sizes[first] += 1
                self.size += 1
                if self.size >= self.limit:
                    yield from self.spill(self.limit // 2)

    def spill(self, keep: int = 0) -> Iterator[list[tuple[Phrase, int]]]:
        """Take out whole subtrees as sorted runs, the largest first, until at most `keep` entries are left."""
        for first in sorted(self.sizes, key=self.sizes.get, reverse=True):
            if self.size <= keep:
                return
            self.size -= self.sizes.pop(first)
            yield sorted(self.subtrees.pop(first).phrases((first,)))
