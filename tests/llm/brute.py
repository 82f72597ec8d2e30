"""Plain versions of the corpus operators' rules, for small tables that a test builds."""

import re
from itertools import combinations

import numpy as np


def shingles(text, split=re.compile(r"[^\x20\x09-\x0D]+")):
    words = split.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def similar(a, b):
    return bool(a) and 4 * len(a & b) >= 3 * len(a | b)


def components(ids, links):
    """The smallest id that each one reaches."""
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def near_groups(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = components(sets, [(a, b) for a, b in combinations(sets, 2) if similar(sets[a], sets[b])])
    return {(i, len(s), root[i], root[i] == i) for i, s in sets.items()}


def near_vectors(rows, cosine=0.98):
    unit = {}
    for i, v, label in rows:
        x = np.array([np.nan if c is None else c for c in v or []], float)
        if label is not None and len(x) and np.isfinite(x).all() and x.any():
            unit[i] = x / np.linalg.norm(x)
    labels = {i: label for i, _, label in rows}
    links = [(a, b) for a, b in combinations(unit, 2)
             if labels[a] == labels[b] and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= cosine]
    root = components(labels, links)
    return {(i, sum(i in pair for pair in links), root[i], root[i] == i) for i in labels}


def without_repeats(rows, length=100):
    """Per document: bytes, removed bytes, spans and what stays."""
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            gone[at : at + length] |= data[at : at + length] in seen
            seen.add(data[at : at + length])
        out[i] = len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), bytes(np.frombuffer(data, np.uint8)[~gone])
    return out
