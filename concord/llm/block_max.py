"""Exact search for the nearest sparse vectors, with a block-max index.

Vectors lie in blocks of 64.  For each rare term the index holds the blocks in
which it occurs, its largest weight in each and, behind that, its vectors there.
The largest weights bound the score that any vector of a block can reach.  The
most promising blocks are read first; then only those whose bound still reaches
the k-th best score found.  Where too many blocks can matter, the lists are read
whole.  Frequent terms, which occur in nearly every block and could skip
nothing, go through a matrix product.
"""

from __future__ import annotations

import numpy as np

BLOCK = 64
FREQUENT = 0.05        # terms in a larger share of the vectors go through the matrix product
PROMISING = 2          # blocks that give the first score to beat
MANY = 0.2             # of the blocks; when more can matter, whole lists are read, which is faster than picking
TERMS_TOGETHER = 4096  # whose bounds are worked out at a time
SLACK = 1e-5           # covers the rounding of scores and bounds


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places from each start on, as many as its size says."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class BlockMaxIndex:
    """An index of ``vectors``, each a pair of ascending terms and weights above
    0; terms are numbered from 0 to ``terms`` - 1."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], terms: int) -> None:
        # Vectors with the same heaviest terms share a block, which keeps its bounds low.
        heaviest = [tuple(t[np.argsort(-w, kind="stable")[:3]]) for t, w in vectors]
        self.vector = np.array(sorted(range(len(vectors)), key=heaviest.__getitem__), dtype=np.int64)
        self.blocks = -(-len(vectors) // BLOCK)
        none = [np.zeros(0, dtype=np.int32)]
        term = np.concatenate([vectors[i][0] for i in self.vector] or none)
        weight = np.concatenate([vectors[i][1] for i in self.vector] or none).astype(np.float32, copy=False)
        place = np.repeat(np.arange(len(vectors), dtype=np.int32), [len(vectors[i][0]) for i in self.vector])
        frequent = np.flatnonzero(np.bincount(term, minlength=terms) > FREQUENT * len(vectors))
        self.row = np.full(terms, -1, dtype=np.int32)
        self.row[frequent] = np.arange(len(frequent))
        self.matrix = np.zeros((len(frequent), self.blocks * BLOCK), dtype=np.float32)
        dense = self.row[term] >= 0
        self.matrix[self.row[term[dense]], place[dense]] = weight[dense]
        rare = np.flatnonzero(~dense)
        rare = rare[np.argsort(term[rare], kind="stable")].astype(np.int32)
        term, self.place, self.weight = term[rare], place[rare], weight[rare]
        block = self.place // BLOCK
        new = np.flatnonzero(np.diff(term, prepend=-1) | np.diff(block, prepend=-1))
        self.first = np.append(new, len(rare)).astype(np.int32)  # of each list: one term's vectors in one block
        self.block = block[new]
        self.largest = np.maximum.reduceat(self.weight, new) if len(new) else self.weight
        self.lists = np.searchsorted(term[new], np.arange(terms + 1)).astype(np.int32)

    def search(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[list[tuple[float, int]]]:
        """The ``k`` vectors of highest score above 0 for each query, as (score,
        vector); ties go to the vector that came first."""
        if not self.blocks or not queries:
            return [[] for _ in queries]
        dense = np.zeros((len(queries), len(self.matrix)), dtype=np.float32)
        for i, (terms, weights) in enumerate(queries):
            row = self.row[terms]
            dense[i, row[row >= 0]] = weights[row >= 0]
        scores = (dense @ self.matrix).reshape(len(queries), self.blocks, BLOCK)
        bounds = scores.max(axis=2) + self.bounds(queries)
        return [self.resolve(*query, score, bound, k) for query, score, bound in zip(queries, scores, bounds)]

    def bounds(self, queries: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The most that rare terms can add to a score in each block."""
        term = np.concatenate([terms for terms, _ in queries])
        weight = np.concatenate([weights for _, weights in queries])
        query = np.repeat(np.arange(len(queries)), [len(terms) for terms, _ in queries])
        rare = self.lists[term + 1] > self.lists[term]
        distinct, at = np.unique(term[rare], return_inverse=True)
        weight, query = weight[rare], query[rare]
        total = np.zeros((len(queries), self.blocks), dtype=np.float32)
        for start in range(0, len(distinct), TERMS_TOGETHER):
            part = distinct[start:start + TERMS_TOGETHER]
            sizes = self.lists[part + 1] - self.lists[part]
            lists = spans(self.lists[part], sizes)
            largest = np.zeros((len(part), self.blocks), dtype=np.float32)
            largest[np.repeat(np.arange(len(part)), sizes), self.block[lists]] = self.largest[lists]
            own = (at >= start) & (at < start + TERMS_TOGETHER)
            asked = np.zeros((len(queries), len(part)), dtype=np.float32)
            asked[query[own], at[own] - start] = weight[own]
            total += asked @ largest
        return total

    def resolve(self, terms: np.ndarray, weights: np.ndarray, scores: np.ndarray, bounds: np.ndarray,
                k: int) -> list[tuple[float, int]]:
        """Add the rare terms to ``scores`` in every block that can hold one of the
        ``k`` best, and return these."""
        # Rare terms only add to a score, so the k-th best so far is a score to beat.
        least = np.partition(scores, scores.size - k, axis=None)[-k] if scores.size > k else 0
        if np.count_nonzero(bounds >= max(least - SLACK, 1e-9)) > MANY * self.blocks:
            self.add_lists(scores, self.first[self.lists[terms]], self.first[self.lists[terms + 1]], weights)
            read = np.ones(self.blocks, dtype=bool)
        else:
            read = self.read_blocks(terms, weights, scores, bounds, k)
        found = scores.ravel() if read.all() else scores[read].ravel()
        least = max(np.partition(found, -k)[-k] if len(found) > k else 0, 1e-9)
        near = np.flatnonzero(found >= max(least - 1e-6, 1e-9))
        best = np.flatnonzero(read)[near // BLOCK] * BLOCK + near % BLOCK
        pairs = zip(scores.ravel()[best].tolist(), self.vector[best].tolist())
        return sorted(pairs, key=lambda x: (-round(x[0], 6), x[1]))[:k]

    def read_blocks(self, terms: np.ndarray, weights: np.ndarray, scores: np.ndarray, bounds: np.ndarray,
                    k: int) -> np.ndarray:
        """Complete ``scores`` in the most promising blocks, then in those whose
        bound still reaches the ``k``-th best; returns which blocks were read."""
        sizes = self.lists[terms + 1] - self.lists[terms]
        lists = spans(self.lists[terms], sizes)
        block, weight = self.block[lists], np.repeat(weights, sizes)
        read = np.zeros(self.blocks, dtype=bool)
        wanted = np.zeros(self.blocks, dtype=bool)
        wanted[np.argsort(-bounds)[:PROMISING]] = True
        while wanted.any():
            here = np.flatnonzero(wanted[block])
            self.add_lists(scores, self.first[lists[here]], self.first[lists[here] + 1], weight[here])
            read |= wanted
            found = scores[read].ravel()
            least = max(np.partition(found, -k)[-k] if len(found) > k else 0, 1e-9)
            wanted = ~read & (bounds >= least - SLACK) & (bounds > 0)
        return read

    def add_lists(self, scores: np.ndarray, first: np.ndarray, end: np.ndarray, weights: np.ndarray) -> None:
        """Add to ``scores`` what the vectors from each ``first`` to its ``end`` get
        from a term of such weight."""
        entries = spans(first, end - first)
        scores += np.bincount(self.place[entries], self.weight[entries] * np.repeat(weights, end - first),
                              scores.size).reshape(scores.shape)
