"""Brute-force reference implementations of the corpus operators, and a synthetic text generator."""

import itertools
import random
import re
import string
from collections import Counter, defaultdict

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ta ne su ri po va de".split(),
    "bb": "sch ung ber keit zü ach ein pf ö gen".split(),
    "cc": "при вет мо жу да ло ски ня ту ре".split(),
}


def prose(seed, n_words, lang="aa"):
    """Generate synthetic sentences with `n_words` words in total."""
    rng = random.Random(f"{lang} {seed}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def removed_byte_masks(texts, window_size=50):
    """Return a mask per document ID marking bytes in any window that also occurs in a document with a smaller ID."""
    seen, masks = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        ]
        masks[doc_id] = np.zeros(len(data), bool)
        for start, window in enumerate(windows):
            if window in seen:
                masks[doc_id][start : start + window_size] = True
        seen.update(windows)
    return masks


def shingles(text, width=5):
    words = WORD.findall((text or "").translate(_LOWER))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard_edges(sets, threshold_pct=75):
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in sorted(sets.items()):
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter()
    for doc_ids, count in Counter(map(tuple, inverted_index.values())).items():
        for pair in itertools.combinations(doc_ids, 2):
            overlaps[pair] += count
    return [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= threshold_pct * (len(sets[a]) + len(sets[b]) - n)
    ]


def connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def base_counts(text):
    """Count words, characters in words, symbols, duplicate lines and words covered by repeated 8-grams."""
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
