"""Suffix automata: all phrases of a sequence of words, in about as many states as it has words."""

from __future__ import annotations


def suffix_automaton(word_ids: list[int]) -> tuple[list[dict[int, int]], list[int], list[int], list[int]]:
    """Transitions, suffix link and longest length of every state, and the state of each prefix.

    Each phrase of the words leads from the root to one state.  Phrases that end at the
    same places share it; the link leads to the longest suffix that ends at more places.
    The root is state 1, and 0 stands for no state.
    """
    follow: list[dict[int, int]] = [{}, {}]
    link, length, prefixes, last = [0, 0], [0, 0], [], 1
    for word in word_ids:
        new = len(follow)
        follow.append({})
        link.append(1)
        length.append(length[last] + 1)
        at = last
        while at and word not in follow[at]:
            follow[at][word] = new
            at = link[at]
        if at:
            old = follow[at][word]
            if length[old] > length[at] + 1:  # its shorter phrases now end at more places than its longer ones
                split = len(follow)
                follow.append(follow[old].copy())
                link.append(link[old])
                length.append(length[at] + 1)
                link[old] = split
                while at and follow[at].get(word) == old:
                    follow[at][word] = split
                    at = link[at]
                old = split
            link[new] = old
        prefixes.append(new)
        last = new
    return follow, link, length, prefixes
