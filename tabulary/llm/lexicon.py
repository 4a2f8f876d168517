"""A word lexicon as a minimal acyclic transducer, kept in one memory-mapped file.

Words run along the arcs of an automaton that shares common beginnings and
common endings.  Each arc carries a number; along a word they add up to the
word's place in the sorted lexicon, where its token ids are.  Many words are
walked at once: every step moves all of them on by one byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tabulary.llm import text as T

#: Longest word, in bytes, that a lexicon takes.
LONGEST = 64


def _letters(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words as rows of byte values, filled up with -1, and their lengths."""
    size = np.array([len(w) for w in words], np.int64)
    rows = np.full((len(words), int(size.max(initial=0))), -1, np.int16)
    rows[np.arange(rows.shape[1]) < size[:, None]] = np.frombuffer(b"".join(words), np.uint8)
    return rows, size


def transducer(words: list[bytes]) -> dict[str, np.ndarray]:
    """Arcs and final states for distinct words in byte order.

    The words first form a tree.  From the leaves up, nodes with equal
    continuations become one state; a continuation is told by a 64-bit hash.
    """
    rows, size = _letters(words)
    n, depth = rows.shape
    same = np.ones((n, depth), bool)
    same[:1] = False
    same[1:] = rows[1:] == rows[:-1]
    shared = np.logical_and.accumulate(same, axis=1).sum(axis=1)  # letters in common with the word before
    # node[i, d]: the tree's node after d letters of word i; 0 is the root
    made = (np.arange(1, depth + 1) > shared[:, None]) & (np.arange(1, depth + 1) <= size[:, None])
    node = np.zeros((n, depth + 1), np.int64)
    node[:, 1:][made] = np.arange(1, made.sum() + 1)
    node = np.maximum.accumulate(node, axis=0)
    first = np.zeros(made.sum() + 1, np.int64)  # the first word through each node
    owner, at = np.nonzero(made)
    first[1:] = owner
    parent, letter = np.zeros(len(first), np.int64), np.zeros(len(first), np.int64)
    parent[1:], letter[1:] = node[owner, at], rows[owner, at]

    final = np.zeros(len(first), bool)
    final[node[np.arange(n), size]] = True
    state = final.astype(np.uint64)
    level = np.zeros(len(first), np.int64)
    level[1:] = at + 1
    for d in range(depth, 0, -1):
        here = np.flatnonzero(level == d)
        state[here] = T.mix(state[here] + np.uint64(7))
        np.add.at(state, parent[here], T.mix(state[here] * np.uint64(257) + letter[here].astype(np.uint64)))
    state[0] = T.mix(state[:1] + np.uint64(7))[0]

    _, kept, state = np.unique(state, return_index=True, return_inverse=True)
    arcs = np.flatnonzero(np.isin(parent, kept) & (level > 0))
    key = state[parent[arcs]] << 8 | letter[arcs]
    order = np.argsort(key)
    arcs = arcs[order]
    return {"arc": key[order], "target": state[arcs].astype(np.int32),
            "add": (first[arcs] - first[parent[arcs]]).astype(np.int32),  # words between the two in order
            "final": final[kept].astype(np.int8), "root": state[:1].astype(np.int32)}


def write_lexicon(path: str, words: list[bytes], ids: pa.ListArray) -> None:
    """Compile distinct words, sorted by their bytes, with the ids of each into ``path``."""
    columns = transducer(words) if words else {
        "arc": np.zeros(0, np.int64), "target": np.zeros(0, np.int32), "add": np.zeros(0, np.int32),
        "final": np.zeros(1, np.int8), "root": np.zeros(1, np.int32)}
    columns["ids"] = ids.flatten().to_numpy().astype(np.int32)
    columns["begin"] = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())]).astype(np.int32)
    row = pa.record_batch([pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c))
                           for c in columns.values()], names=list(columns))
    with pa.OSFile(path, "wb") as file, pa.ipc.new_file(file, row.schema) as writer:
        writer.write_batch(row)


class Lexicon:
    """A compiled lexicon, read in place from its file."""

    def __init__(self, path: str):
        row = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        part = {name: row.column(name).values for name in row.schema.names}
        self.arc, self.target, self.add, self.final, root = (
            part[c].to_numpy() for c in ("arc", "target", "add", "final", "root"))
        self.root = int(root[0])
        self.ids = pa.ListArray.from_arrays(part["begin"], part["ids"])

    def __len__(self) -> int:
        return len(self.ids)

    def places(self, words: pa.Array) -> np.ndarray:
        """The place of each word in the lexicon, -1 for one that it lacks."""
        offsets, data = T.text_buffers(words)
        begin, size = offsets[:-1], np.diff(offsets)
        out = np.full(len(size), -1, np.int64)
        word = np.arange(len(size)) if len(self) else np.zeros(0, np.int64)
        state, place = np.full(len(word), self.root, np.int64), np.zeros(len(word), np.int64)
        step = 0
        while len(word):
            ends = size[word] == step
            done = ends & (self.final[state] == 1)
            out[word[done]] = place[done]
            word, state, place = word[~ends], state[~ends], place[~ends]
            key = state << 8 | data[begin[word] + step]
            at = np.minimum(np.searchsorted(self.arc, key), len(self.arc) - 1)
            found = self.arc[at] == key
            at = at[found]
            word, state, place = word[found], self.target[at].astype(np.int64), place[found] + self.add[at]
            step += 1
        return out
