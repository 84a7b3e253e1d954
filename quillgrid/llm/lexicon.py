"""A word list as a minimal acyclic automaton whose outputs lead to each word's token ids.

Words with equal endings share states.  The numbers along a word's transitions
add up to its place in the sorted list, which is where its ids stand.  Everything
is kept in one array, so that all processes of a machine can map the same file;
many words are looked up at once, one letter of all of them at a time.
"""

from __future__ import annotations

import numpy as np


def build_lexicon(entries: dict[bytes, list[int]]) -> np.ndarray:
    """The automaton of all words of ``entries`` (none of them empty) with their ids."""
    words = sorted(entries)
    states: dict[tuple, int] = {}  # (whether a word ends here, transitions) -> number; children come before parents
    path: list[tuple[list, list]] = [([False], [])]
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth:
            (ends,), edges = path.pop()
            number = states.setdefault((ends, tuple(edges)), len(states))
            if path:
                path[-1][1].append((last[len(path) - 1], number))

    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        close(shared + 1)
        path.extend(([False], []) for _ in word[shared:])
        path[-1][0][0] = True
        last = word
    close(0)

    below: list[int] = []  # words that can be finished from a state
    keys, targets, outputs = [], [], []
    for number, (ends, edges) in enumerate(states):
        passed = int(ends)
        for letter, target in edges:
            keys.append(number << 8 | letter)
            targets.append(target)
            outputs.append(passed)
            passed += below[target]
        below.append(passed)
    ids = [entries[word] for word in words]
    sections = [keys, targets, outputs, [ends for ends, _ in states], np.cumsum([0, *map(len, ids)]), [i for found in ids for i in found]]
    return np.concatenate([[len(s) for s in sections], *sections]).astype(np.int64)


class Lexicon:
    """Looks words up in an array made by :func:`build_lexicon`, such as a mapped file."""

    def __init__(self, data: np.ndarray):
        bounds = 6 + np.cumsum([0, *data[:6]])
        self.keys, self.targets, self.outputs, self.ends, self.offsets, self.ids = (data[a:b] for a, b in zip(bounds, bounds[1:]))

    def find(self, letters: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """For each word ``letters[start:stop]`` its place in the sorted list, or -1."""
        places = np.full(len(starts), -1)
        live = np.arange(len(starts)) if len(self.keys) else np.arange(0)
        state, place, at = np.full(len(live), len(self.ends) - 1), np.zeros(len(live), np.int64), starts[live]
        while len(live):
            done = at == stops[live]
            ended = done & (self.ends[state] != 0)
            places[live[ended]] = place[ended]
            live, state, place, at = live[~done], state[~done], place[~done], at[~done]
            key = state << 8 | letters[at]
            edge = np.searchsorted(self.keys, key)
            edge[edge == len(self.keys)] = 0
            known = self.keys[edge] == key
            live, edge = live[known], edge[known]
            state, place, at = self.targets[edge], place[known] + self.outputs[edge], at[known] + 1
        return places
