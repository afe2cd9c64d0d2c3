"""Subword segmentation lattice with forward Viterbi scoring and backward A* search."""

import heapq
from collections.abc import Iterator, Mapping, Sequence
from itertools import count, pairwise

import numpy as np

# Sentinel prepended to each word. A lone surrogate cannot occur in any text or piece.
_WORD_START = "\udfff"
_UNREACHABLE_SCORE = -(1 << 60)

# The low bits of a candidate's score encode the index of its incoming edge.
_MAX_EDGES = 1024


class SuffixTrie:
    """Array-backed trie of reversed pieces for vectorized matching at many end positions."""

    def __init__(self, ids: Mapping[str, int]):
        alphabet = sorted(set(map(ord, "".join(ids))))
        self.symbol = np.zeros(0x110000, np.int32)
        self.symbol[alphabet] = np.arange(1, len(alphabet) + 1)
        children: list[dict[int, int]] = [{}]
        terminals = {}
        for piece, piece_id in ids.items():
            node = 0
            for character in reversed(piece):
                node = children[node].setdefault(
                    int(self.symbol[ord(character)]), len(children)
                )
                if node == len(children):
                    children.append({})
            terminals[node] = piece_id
        self.piece = np.array(
            [terminals.get(node, -1) for node in range(len(children))], np.int32
        )

        # A node's child is at `base[node] + symbol`, and is valid only if its `parent` is the node.
        base, slots = [], [0] * len(alphabet)
        self.parent = np.full(len(children), -1, np.int32)
        for node, transitions in enumerate(children):
            symbols = range(
                min(transitions, default=0), max(transitions, default=-1) + 1
            )
            base.append(len(slots) - symbols.start)
            slots += [transitions.get(symbol, 0) for symbol in symbols]
            self.parent[list(transitions.values())] = node
        self.base = np.array(base, np.int32)
        self.child = np.array(slots + [0] * (len(alphabet) + 1), np.int32)

    def matches(
        self, text: str, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find pieces ending at `ends`; return group bounds per end, piece ids and source nodes."""
        symbols = self.symbol[
            np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        ]
        batches = []
        match_counts = np.zeros(len(ends), np.int32)
        end_idx = np.arange(len(ends))
        node = np.zeros(len(ends), np.int32)
        pos = ends
        while len(end_idx):
            child = self.child.take(self.base.take(node) + symbols.take(pos))
            active = np.flatnonzero(self.parent.take(child) == node)
            end_idx = end_idx.take(active)
            node = child.take(active)
            pos = pos.take(active) - 1
            pieces = self.piece.take(node)
            hits = np.flatnonzero(pieces >= 0)
            group = end_idx.take(hits)
            batches.append(
                (group, match_counts.take(group), pieces.take(hits), pos.take(hits))
            )
            match_counts[group] += 1
        bounds = np.append(0, np.cumsum(match_counts))
        ids = np.empty(bounds[-1], np.int32)
        sources = np.empty(bounds[-1], np.int32)
        for group, edge_idx, pieces, source_nodes in batches:
            edges = bounds.take(group) + edge_idx
            ids[edges], sources[edges] = pieces, source_nodes
        return bounds, ids, sources


class Lattice:
    """Segmentation lattice for a batch of words. Nodes are positions in a word; edges are pieces.

    `scores` holds integers indexed by piece id, so ties are exact. Every character must be a piece.
    """

    def __init__(self, words: Sequence[str], trie: SuffixTrie, scores: np.ndarray):
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        self.word_ends = np.cumsum(sizes) - 1
        self.depth = np.arange(sizes.sum()) - np.repeat(
            self.word_ends + 1 - sizes, sizes
        )
        downcast_depth = self.depth.astype(np.min_scalar_type(sizes.max(initial=0)))
        nodes = np.argsort(downcast_depth, kind="stable").astype(np.int32)
        self.group = np.empty_like(nodes)
        self.group[nodes] = np.arange(len(nodes))
        text = _WORD_START.join(["", *words])
        self.bounds, self.pieces, self.sources = trie.matches(text, nodes)
        self.scores = scores
        self._run_viterbi(nodes)

    def _run_viterbi(self, nodes: np.ndarray) -> None:
        """Compute each node's `best` score and `last_edge` backpointer, vectorized across words.

        Also tracks second-best scores. A word's margin is the gap between its top two scores.
        """
        self.best = np.zeros(len(nodes), np.int64)
        self.last_edge = np.zeros(len(nodes), np.int64)
        second_best = np.full(len(nodes), _UNREACHABLE_SCORE)
        for low, high in pairwise(np.cumsum(np.bincount(self.depth)).tolist()):
            bounds = self.bounds[low : high + 1]
            edges = slice(bounds[0], bounds[-1])
            starts = bounds[:-1] - bounds[0]
            sources = self.sources[edges]
            edge_scores = self.scores.take(self.pieces[edges])
            path_scores = self.best.take(sources) + edge_scores
            edge_idx = np.arange(len(path_scores)) - starts.repeat(
                bounds[1:] - bounds[:-1]
            )
            best_idx = (
                starts
                + np.maximum.reduceat(path_scores * _MAX_EDGES + edge_idx, starts)
                % _MAX_EDGES
            )
            targets = nodes[low:high]
            self.best[targets], self.last_edge[targets] = (
                path_scores.take(best_idx),
                best_idx + bounds[0],
            )
            path_scores[best_idx] = second_best.take(
                sources.take(best_idx)
            ) + edge_scores.take(best_idx)
            second_best[targets] = np.maximum.reduceat(path_scores, starts)
        self.word_scores = self.best[self.word_ends]
        self.margins = self.word_scores - second_best[self.word_ends]

    def best_paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened piece ids of the best segmentations and each word's end offset."""
        on_path = np.zeros(len(self.depth), bool)
        nodes = self.word_ends
        while len(nodes):
            on_path[nodes] = True
            nodes = self.sources[self.last_edge[nodes]]
            nodes = nodes[self.depth[nodes] > 0]
        return self.pieces[self.last_edge[on_path]], np.cumsum(on_path)[self.word_ends]

    def search(self, word_ids: Sequence[int]) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield all segmentations of a word sequence, best first, as (score loss, ids per word).

        A* searches backward, using each node's forward score as an exact heuristic. A partial
        path's loss therefore equals that of its best completion, and no expansion is wasted. Ties
        are broken in LIFO order, so one path is completed before another is started.
        """
        tiebreaker = count(0, -1)
        queue = [(0, 0, len(word_ids), None, None)]
        while queue:
            loss, _, word_idx, node, path = heapq.heappop(queue)
            if node is None or not self.depth[node]:
                if not word_idx:
                    yield loss, _backtrack(path, len(word_ids))
                    continue
                word_idx -= 1
                node = self.word_ends[word_ids[word_idx]]
            edges = slice(
                *self.bounds[self.group[node] : self.group[node] + 2].tolist()
            )
            baseline = loss + self.best.item(node)
            for piece, source in zip(
                self.pieces[edges].tolist(), self.sources[edges].tolist()
            ):
                next_loss = baseline - self.best.item(source) - self.scores.item(piece)
                next_path = word_idx, piece, path
                heapq.heappush(
                    queue, (next_loss, next(tiebreaker), word_idx, source, next_path)
                )


def _backtrack(path: tuple | None, n_words: int) -> list[list[int]]:
    ids: list[list[int]] = [[] for _ in range(n_words)]
    while path:
        word_idx, piece, path = path
        ids[word_idx].append(piece)
    return ids
