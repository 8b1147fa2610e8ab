"""Brute-force versions of the text operators, for small inputs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def components(docs: list[tuple[int, str | None]], words: int, percent: int) -> dict[int, tuple[int, int]]:
    """Set size and smallest reachable id of every document, from all pairs."""
    sets = {}
    for i, text in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        sets[i] = {tuple(w[j:j + words]) for j in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} if w else set()
    group = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def benchmark_hits(docs, items, span: int = 10) -> dict[int, tuple[int, int, list[str]]]:
    """Words, words inside shared spans, and items, by looking up every window."""
    split = lambda text: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    windows = defaultdict(set)
    for item, text in items:
        w = split(text)
        for i in range(len(w) - min(span, len(w)) + 1) if w else ():
            windows[tuple(w[i:i + span])].add(item)
    out = {}
    for doc, text in docs:
        w, hit, found = split(text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if items_here := windows.get(tuple(w[i:i + size])):
                    found |= items_here
                    hit.update(range(i, i + size))
        out[doc] = (len(w), len(hit), sorted(map(str, found)))
    return out


def without_repeats(docs, length: int = 50) -> dict[int, tuple[int, int, int, bytes]]:
    """Bytes, removed bytes, removed runs and what is left."""
    first, out = {}, {}
    for doc, text in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if first.get(data[i:i + length], doc) < doc:
                gone[i:i + length] = b"\1" * length
        for i in range(len(data) - length + 1):
            first.setdefault(data[i:i + length], doc)
        out[doc] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(b for b, g in zip(data, gone) if not g))
    return out


def rule_counts(text: str | None) -> tuple[int, ...]:
    """Words, characters in words, symbols, repeated lines, words in repeated runs of three."""
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(zip(w, w[1:], w[2:]))
    covered = {j for i in range(len(w) - 2) if runs[tuple(w[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def personal_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    digits = lambda s: re.sub("[^0-9]", "", s)
    return {
        "email": [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)],
        "ip": [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) <= 255 for p in m[0].split("."))],
        "card": [m.span() for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))],
        "phone": [m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m[0])) <= 15]}
