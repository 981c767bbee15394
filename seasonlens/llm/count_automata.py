"""Acyclic automata that map phrases to how often they occur.

The first arc of every path is a text's language, the next ones are words, and a state
holds the number of occurrences of the phrase that leads to it.  States are kept by
depth, sorted by the state they come from and their arc's label, so automata are built
from sorted phrases one depth after the other, and united in the same way.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from seasonlens.llm.shingles import mix

SCHEMA = "names array<string>, sizes array<int>, parents array<int>, labels array<int>, counts array<long>"


@dataclass
class Depth:
    """The states at one depth: the state before each, its arc's label among the names, and its count."""

    parents: np.ndarray
    labels: np.ndarray
    counts: np.ndarray


def name_marks(names: Iterable[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(name) for name in names), np.uint64)


def next_marks(before: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Marks of phrases from those without the last word and the mark of that word."""
    return mix(before * np.uint64(31) + names)


def _sorted_states(parents: np.ndarray, labels: np.ndarray, counts: np.ndarray | None, names: int) -> tuple[Depth, np.ndarray]:
    """States with equal parents and labels made one, and where each went."""
    keys, at, found = np.unique(parents.astype(np.int64) * names + labels, return_inverse=True, return_counts=True)
    if counts is not None:
        found = np.zeros(len(keys), np.int64)
        np.add.at(found, at, counts)
    return Depth((keys // names).astype(np.int32), (keys % names).astype(np.int32), found.astype(np.int64)), at


@dataclass
class CountAutomaton:
    names: pa.Array
    depths: list[Depth]

    @classmethod
    def of_occurrences(cls, names: pa.Array, symbols: np.ndarray, languages: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> CountAutomaton:
        """All phrases that begin at ``starts`` in ``symbols`` with up to as many words as ``lengths`` says."""
        depth, state = _sorted_states(np.zeros(len(starts), np.int32), languages, None, len(names))
        depths = [depth]
        for words in range(int(lengths.max(initial=0))):
            longer = lengths > words
            starts, lengths, state = starts[longer], lengths[longer], state[longer]
            depth, state = _sorted_states(state, symbols[starts + words], None, len(names))
            depths.append(depth)
        return cls(names, depths)._with_used_names()

    @classmethod
    def union(cls, automata: list[CountAutomaton]) -> CountAutomaton:
        """One automaton with the phrases of all and their counts added up."""
        every = pa.concat_arrays([a.names for a in automata]).dictionary_encode()
        codes, first, new_labels = every.indices.to_numpy(), 0, []
        for a in automata:
            new_labels.append(codes[first : first + len(a.names)])
            first += len(a.names)
        places = [np.zeros(1, np.int32) for _ in automata]
        depths = []
        for d in range(max(len(a.depths) for a in automata)):
            held = [i for i, a in enumerate(automata) if d < len(a.depths)]
            parts = [(places[i][automata[i].depths[d].parents], new_labels[i][automata[i].depths[d].labels], automata[i].depths[d].counts) for i in held]
            depth, at = _sorted_states(*(np.concatenate(x) for x in zip(*parts, strict=True)), len(every.dictionary))
            depths.append(depth)
            for i, own in zip(held, np.split(at, np.cumsum([len(p[0]) for p in parts])[:-1]), strict=True):
                places[i] = own
        return cls(every.dictionary, depths)

    def frequent(self, least: int, words: int) -> CountAutomaton:
        """Without phrases of ``words`` words or more that occur fewer than ``least`` times, and without paths to none."""
        depths: list[Depth] = []
        wanted = np.zeros(0, np.int32)
        for d in range(len(self.depths) - 1, -1, -1):
            depth = self.depths[d]
            kept = depth.counts >= least if d >= words else np.zeros(len(depth.counts), bool)
            kept[wanted] = True
            if depths:
                depths[0].parents = (np.cumsum(kept) - 1)[depths[0].parents].astype(np.int32)
            depths.insert(0, Depth(depth.parents[kept], depth.labels[kept], depth.counts[kept]))
            wanted = np.unique(depths[0].parents)
        while depths and not len(depths[-1].counts):
            depths.pop()
        return CountAutomaton(self.names, depths)._with_used_names()

    def _with_used_names(self) -> CountAutomaton:
        used = np.unique(np.concatenate([np.zeros(0, np.int32), *(d.labels for d in self.depths)]))
        return CountAutomaton(self.names.take(pa.array(used)), [Depth(d.parents, np.searchsorted(used, d.labels).astype(np.int32), d.counts) for d in self.depths])

    def phrases(self, words: int) -> list[tuple[list[str], int]]:
        """(language and words, count) of every phrase of at least ``words`` words."""
        names, before, found = self.names.to_pylist(), [[]], []
        for d, depth in enumerate(self.depths):
            before = [[*before[p], names[n]] for p, n in zip(depth.parents.tolist(), depth.labels.tolist(), strict=True)]
            if d >= words:
                found += zip(before, depth.counts.tolist(), strict=True)
        return found

    def marks(self, words: int) -> np.ndarray:
        """Marks of all phrases of ``words`` words."""
        names, found = name_marks(self.names.to_pylist()), np.zeros(0, np.uint64)
        for d, depth in enumerate(self.depths[: words + 1]):
            found = next_marks(found[depth.parents], names[depth.labels]) if d else names[depth.labels]
        return found if len(self.depths) > words else found[:0]

    def arcs(self) -> list[dict[tuple[int, str], tuple[int, int]]]:
        """By depth: (state, name) to (next state, count)."""
        names = self.names.to_pylist()
        return [{(p, names[n]): (state, count) for state, (p, n, count) in enumerate(zip(d.parents.tolist(), d.labels.tolist(), d.counts.tolist(), strict=True))} for d in self.depths]

    def row(self) -> tuple:
        flat = [np.concatenate([getattr(d, part) for d in self.depths] or [np.zeros(0, np.int64)]) for part in ("parents", "labels", "counts")]
        return (self.names, np.array([len(d.counts) for d in self.depths], np.int32), *flat)

    @classmethod
    def read(cls, names: pa.Array, sizes: np.ndarray, parents: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> CountAutomaton:
        cuts = np.cumsum(sizes)[:-1]
        return cls(names, [Depth(*parts) for parts in zip(*(np.split(x, cuts) for x in (parents, labels, counts)), strict=True)] if len(sizes) else [])


def composed(arcs: list[dict[tuple[int, str], tuple[int, int]]], phrase: list[str]) -> int:
    """The count at the end of the path that ``phrase`` takes, 0 if there is none."""
    state = count = 0
    for depth, name in enumerate(phrase):
        step = arcs[depth].get((state, name)) if depth < len(arcs) else None
        if step is None:
            return 0
        state, count = step
    return count
