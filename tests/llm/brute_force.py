"""Plain Python versions of the corpus operators, for comparison on small tables."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def visible_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def letter_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER))


def windows(words: list[str], size: int) -> list[tuple[str, ...]]:
    """All runs of ``size`` words, or all words of a shorter list."""
    return [tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []


def page_digests(pages: dict[int, str | None]) -> dict[int, tuple]:
    """page_id: (payload_bytes, payload_digest, record_type, refers_to)."""
    payloads = {page: (html or "").encode() for page, html in pages.items()}
    last: dict[bytes, int] = {}
    for page, payload in payloads.items():
        last[payload] = max(page, last.get(payload, page))
    return {page: (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                   *(("response", None) if last[payload] == page else ("revisit", last[payload])))
            for page, payload in payloads.items()}


def benchmark_overlap(docs: dict[int, str | None], items: dict, size: int = 10) -> dict[int, tuple[int, int, list[str]]]:
    """doc_id: (n_words, n_hit, sorted item ids)."""
    owners = defaultdict(set)
    for item, text in items.items():
        for window in windows(letter_words(text), size):
            owners[window].add(str(item))
    sizes = {len(window) for window in owners}
    found = {}
    for doc, text in docs.items():
        words, hit, names = letter_words(text), set(), set()
        for n in sizes:
            for i in range(len(words) - n + 1):
                if (names_here := owners.get(tuple(words[i:i + n]))) is not None:
                    hit.update(range(i, i + n))
                    names |= names_here
        found[doc] = (len(words), len(hit), sorted(names))
    return found


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    text = text or ""
    words = visible_words(text)
    lines = [line for line in text.split("\n") if visible_words(line)]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def near_duplicates(docs: dict[int, str | None], shingle: int, percent: int) -> dict[int, tuple[int, int]]:
    """doc_id: (n_shingles, component_id), from the overlap of every two documents that share a shingle."""
    sets = {doc: set(windows(visible_words((text or "").translate(_LOWER)), shingle)) for doc, text in docs.items()}
    root = {doc: doc for doc in docs}

    def top(doc: int) -> int:
        while root[doc] != doc:
            doc = root[doc]
        return doc

    places = defaultdict(list)
    for doc in sorted(docs):
        shared = Counter(other for x in sets[doc] for other in places[x])
        for other, both in shared.items():
            if 100 * both >= percent * (len(sets[doc]) + len(sets[other]) - both):
                a, b = sorted((top(doc), top(other)))
                root[b] = a
        for x in sets[doc]:
            places[x].append(doc)
    return {doc: (len(sets[doc]), top(doc)) for doc in docs}


def phrase_places(text: str | None, phrases: dict[str, str]) -> tuple[int, list[int], str]:
    """Number of words, start of every phrase, and the labels."""
    words = letter_words(text)
    found = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(i for i, _ in found), ",".join(sorted({label for _, label in found}))


def ids_crc32(ids) -> int:
    return zlib.crc32(np.asarray(ids, "<u4").tobytes())


def maximal_conversations(turns: dict[int, list[tuple]]) -> set[int]:
    """Conversations that are no beginning of another; of equal ones the smallest id."""
    return {a for a, one in turns.items()
            if not any(other[:len(one)] == one and (len(other) > len(one) or b < a) for b, other in turns.items() if b != a)}


def widespread_lines(docs: list[tuple[str | None, str | None]], min_sites: int, min_chars: int) -> set[str]:
    """Lines on so many distinct sites, from (site, text)."""
    sites = defaultdict(set)
    for site, text in docs:
        for line in (text or "").split("\n"):
            if len(line.strip(" ")) >= min_chars:
                sites[line.strip(" ")].add(site or "")
    return {line for line, at in sites.items() if len(at) >= min_sites}
