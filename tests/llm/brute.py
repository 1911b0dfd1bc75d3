"""Plain answers to the questions that the text operators answer, one document at a time."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict

import xxhash

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def runs(places: set[int]) -> int:
    return sum(p - 1 not in places for p in places)


def fingerprint(text: str | None) -> int:
    w = words((text or "").translate(LOWER))
    shingles = [" ".join(w[k : k + 3]) for k in range(len(w) - 2)] or ([" ".join(w)] if w else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def components(fps: list[int], most: int) -> list[int]:
    """The position of the first fingerprint that links reach, for each."""
    links = [(a, b) for b in range(len(fps)) for a in range(b) if (fps[a] ^ fps[b]).bit_count() <= most]
    root, old = list(range(len(fps))), None
    while root != old:
        old = list(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def repeated_words(text: str | None) -> int:
    w = words(text)
    windows = [tuple(w[k : k + 3]) for k in range(len(w) - 2)]
    often = Counter(windows)
    return len({k + i for k, g in enumerate(windows) if often[g] > 1 for i in range(3)})


def repeated_bytes(texts: list[bytes], size: int) -> list[set[int]]:
    often = Counter(t[k : k + size] for t in texts for k in range(len(t) - size + 1))
    return [{k + i for k in range(len(t) - size + 1) if often[t[k : k + size]] > 1 for i in range(size)} for t in texts]


def earlier_words(texts: dict[int, str | None], size: int) -> dict[int, set[int]]:
    first: dict[tuple[str, ...], int] = {}
    out = {}
    for doc_id in sorted(texts):
        w = words(texts[doc_id])
        windows = [tuple(w[k : k + size]) for k in range(len(w) - size + 1)]
        out[doc_id] = {k + i for k, g in enumerate(windows) if first.setdefault(g, doc_id) < doc_id for i in range(size)}
    return out


def maximal_repeats(pieces: list[list[str]], copies: list[int], ids: list[int], size: int) -> dict[tuple, list[tuple[int, int]]]:
    """The places of each passage that repeats and can't be extended, by its words, occurrences and smallest id."""
    places = defaultdict(list)
    for p, w in enumerate(pieces):
        for k in range(len(w)):
            for end in range(k + size, len(w) + 1):
                places[tuple(w[k:end])].append((p, k))
    out = {}
    for words_in, where in places.items():
        before = {pieces[p][k - 1] if k else None for p, k in where}
        after = {(pieces[p] + [None])[k + len(words_in)] for p, k in where}
        n = sum(copies[p] for p, _ in where)
        if n > 1 and all(len(side) > 1 or None in side for side in (before, after)):
            out[words_in, n, min(ids[p] for p, _ in where)] = where
    return out


def benchmark_hits(text: str | None, items: list[tuple[int, str | None]], size: int) -> tuple[int, int, list[str]]:
    """Words of the text, words inside benchmark windows, and the items with such windows."""
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = defaultdict(set)
    for item, t in items:
        w = cut(t)
        for k in range(max(1, len(w) - size + 1) if w else 0):
            windows[tuple(w[k : k + size])].add(item)
    w, hit, found = cut(text), set(), set()
    for g, held in windows.items():
        for k in range(len(w) - len(g) + 1):
            if tuple(w[k : k + len(g)]) == g:
                hit |= set(range(k, k + len(g)))
                found |= held
    return len(w), len(hit), sorted(map(str, found))


def base_scores(texts: list[str | None]) -> list[float]:
    tokens = [[*words((t or "").translate(LOWER)), None] for t in texts]
    counts = Counter(w for t in tokens for w in t)
    total = sum(counts.values())
    return [sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t) for t in tokens]


def class_score(text: str | None, known: dict[bytes, tuple[int, int]], moves, discount: float, endings: int) -> float:
    """The log10 probability of a text, where `known` has the count and class of each word and `moves` the class steps."""
    tokens_in, words_in, near = Counter(), Counter(), defaultdict(lambda: Counter())
    for w, (n, own) in known.items():
        tokens_in[own] += n
        words_in[own] += 1
        near[zlib.crc32(w[-3:]) % endings][own] += 1
    most = min(words_in, key=lambda c: (-words_in[c], c))
    total, before = 0.0, known[b"\n"][1]
    for w in [*(x.encode() for x in words((text or "").translate(LOWER))), b"\n"]:
        group = near[zlib.crc32(w[-3:]) % endings]
        n, own = known.get(w, (0, max(group, key=lambda c: (group[c], c)) if group else most))
        mass = n - discount if n else max(discount * words_in[own], 0.5)
        total += moves[before, own] + math.log10(mass / max(tokens_in[own], 1))
        before = own
    return total


def source_divergence(rows: list[tuple[str | None, str | None, str | None]], least: int, top: int) -> set[tuple]:
    """All ranked differences for rows of text, lang and source."""
    cut = lambda t: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    out = set()
    for lang in {g or "" for _, g, _ in rows}:
        texts = [(s or "", cut(t)) for t, g, s in rows if (g or "") == lang]
        held = Counter(w for _, t in texts for w in set(t))
        kept = [w for w, n in held.items() if n >= least]
        counts = {s: Counter(w for z, t in texts if z == s for w in t) for s in {s for s, _ in texts}}
        counts[None] = sum(counts.values(), Counter())
        total = {s: sum(c[w] for w in kept) for s, c in counts.items()}
        p = {s: {w: 1 + 10**9 * (c[w] + 2) // (total[s] + 2 * len(kept)) for w in kept} for s, c in counts.items()}
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s in counts.keys() - {None}:
            pairs = [(-sum(f(p[s][w], p[o][w]) for w in kept), o) for o in counts if o not in (s, None)]
            terms = [(-f(p[s][w], p[None][w]), w) for w in kept if counts[s][w] and p[s][w] > p[None][w]]
            for part, ranked in (("pair", sorted(pairs, key=lambda x: (x[0], x[1].encode()))), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
                out |= {(lang, s, part, item, -v, k) for k, (v, item) in enumerate(ranked, 1)}
    return out


def aligned(texts: list[str | None], first, second) -> list[tuple]:
    """Numbers of tokens, groups, links, best links and their counts, and the written groups, link by link; encoders as in the library."""
    every, pairs = [], Counter()
    for text in texts:
        tokens = [[int(k) for k in encode([text or ""])[0]] for encode, _ in (first, second)]
        if not text or any(b"".join(of_id[k] for k in ids) != (" " + text).encode() for ids, (_, of_id) in zip(tokens, (first, second))):
            every.append(([], [], [], 0, ""))
            continue
        spans = []
        for ids, (_, of_id) in zip(tokens, (first, second)):
            end = 0
            spans.append([(k, end, end := end + len(of_id[k])) for k in ids])
        a, b = spans
        links = [(x, y) for x, s, e in a for y, t, u in b if s < u and t < e]
        common = sorted({e for *_, e in a} & {e for *_, e in b})
        cut = lambda side, lo, hi: ",".join(str(k) for k, s, e in side if lo < e <= hi)
        groups = ";".join(f"{cut(a, lo, hi)}|{cut(b, lo, hi)}" for lo, hi in zip([0, *common], common))
        every.append((a, b, links, len(common), groups))
        pairs.update(set(links))
    best = Counter()
    for (x, _), n in pairs.items():
        best[x] = max(best[x], n)
    return [(len(a), len(b), g, len(links), sum(pairs[x] == best[x[0]] for x in links), sum(pairs[x] for x in links), text) for a, b, links, g, text in every]


def alike(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    """Set size and smallest linked doc_id by comparing all pairs of documents."""
    sets = []
    for _, text in rows:
        w = words((text or "").translate(LOWER))
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    root = [i for i, _ in rows]
    links = [(a, b) for b in range(len(sets)) for a in range(b) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    old = None
    while root != old:
        old = list(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return {i: (len(s), r) for (i, _), s, r in zip(rows, sets, root)}
