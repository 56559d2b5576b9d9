"""Plain Python versions of the corpus operators, for tables small enough to check row by row."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(0x41, 0x5B)}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def shared_lines(docs):
    """{doc_id: (n_lines, n_dropped, digest)} when lines of three documents or more stay in the last one only."""
    key = lambda line: line.strip("\x20\x09\x0a\x0b\x0c\x0d").translate(LOWER)
    where = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                where[key(line)].add(i)
    gone = lambda i, line: len(where.get(key(line), ())) >= 3 and max(where[key(line)]) != i
    out = {}
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not gone(i, x)]
        out[i] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    return out


def repeated_passages(docs, width=20):
    """{doc_id: (n_words, n_removed, digest)} without the words of windows that start earlier too."""
    seen, out = set(), {}
    for i, text in sorted(docs):
        words, gone = WORD.findall(text or ""), set()
        for k in range(len(words) - width + 1):
            window = tuple(words[k : k + width])
            if window in seen:
                gone.update(range(k, k + width))
            seen.add(window)
        out[i] = (len(words), len(gone), sha(" ".join(w for k, w in enumerate(words) if k not in gone)))
    return out


def contamination(docs, items, width=10):
    """{doc_id: (n_words, n_hit, n_items, digest, contaminated)}."""
    grams = defaultdict(set)
    for item, text in items:
        words = ITEM_WORD.findall((text or "").translate(LOWER))
        own = min(width, len(words))
        for k in range(len(words) - own + 1 if own else 0):
            grams[tuple(words[k : k + own])].add(str(item))
    widths, out = {len(g) for g in grams}, {}
    for i, text in docs:
        words, hit, found = ITEM_WORD.findall((text or "").translate(LOWER)), set(), set()
        for w in widths:
            for k in range(len(words) - w + 1):
                if named := grams.get(tuple(words[k : k + w])):
                    hit.update(range(k, k + w))
                    found |= named
        out[i] = (len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit))
    return out


def near_groups(docs, width=4, percent=85):
    """{doc_id: (n_shingles, component_id)} by comparing every pair of documents."""
    sets = {}
    for i, text in docs:
        words = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + width]) for k in range(max(len(words) - width, 0) + 1)} if words else set()
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    holders, common = defaultdict(list), Counter()
    for i, own in sets.items():
        for s in own:
            for j in holders[s]:
                common[j, i] += 1
            holders[s].append(i)
    for (i, j), both in common.items():
        if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
            a, b = sorted((root(i), root(j)))
            group[b] = a
    return {i: (len(sets[i]), root(i)) for i in sets}


def fixed_secrets(text):
    """(start, kind, end) of what the three fixed patterns find, short findings dropped afterwards."""
    patterns = [
        (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE, 2, 12),
        ("AKIA[A-Z0-9]+", 0, 0, 18),
        ("[0-9a-f]+", 0, 0, 16),
    ]
    found = [(m.start(), kind, m.end()) for kind, (p, flags, group, least) in enumerate(patterns) for m in re.finditer(p, text, flags) if len(m[group]) >= least]
    return sorted(found)


def chat_turns(rows):
    """{conv_id: (n_turns, digest of roles and texts, digest and length of what assistants say)} of (conv_id, turn, role, text)."""
    chats = defaultdict(list)
    for conv, turn, role, text in rows:
        chats[conv].append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for conv, turns in chats.items():
        turns.sort()
        learnt = "".join(text for *_, role, text in turns if role == "assistant")
        out[conv] = (len(turns), sha("".join(f"{role}\n{text}\n" for *_, role, text in turns)), len(learnt), sha(learnt))
    return out
