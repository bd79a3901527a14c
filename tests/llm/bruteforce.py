"""Pure-Python reference versions of the text operators, for small inputs. Documents are (doc_id, text) pairs."""

import math
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)


def words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def windows(sequence, width):
    return [
        tuple(sequence[start : start + width])
        for start in range(len(sequence) - width + 1)
    ]


def shingles(text, width):
    tokens = words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return (
        frozenset(windows(tokens, min(width, len(tokens)))) if tokens else frozenset()
    )


def find_jaccard_pairs(sets, threshold):
    """Return the Jaccard similarity of every pair of sets that meets the threshold, keyed by index pair."""
    min_similarity = Fraction(str(threshold))
    similarities = {}
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if (
            left
            and right
            and min(len(left), len(right))
            >= 0.99 * threshold * max(len(left), len(right))
        ):
            overlap = len(left & right)
            if (
                overlap
                and Fraction(overlap, len(left) + len(right) - overlap)
                >= min_similarity
            ):
                similarities[i, j] = overlap / (len(left) + len(right) - overlap)
    return similarities


def near_duplicate_groups(docs, width, threshold):
    shingle_sets = [shingles(text, width) for _, text in docs]
    groups = [{row} for row in range(len(docs))]
    for i, j in find_jaccard_pairs(shingle_sets, threshold):
        if groups[i] is not groups[j]:
            merged = groups[i] | groups[j]
            for row in merged:
                groups[row] = merged
    group_ids = [
        min((docs[row][0] for row in group if docs[row][0] is not None), default=None)
        for group in groups
    ]
    return [
        (doc[0], len(shingle_set), group_id, len(group))
        for doc, shingle_set, group_id, group in zip(
            docs, shingle_sets, group_ids, groups
        )
    ]


def text_statistics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = windows(tokens, 3)
    counts = Counter(trigrams)
    repeated_offsets = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_offsets),
    )


def contamination(docs, items, width=13):
    """Yield each document's id, word count, matched word offsets and sorted ids of matching benchmark items."""

    def tokenize(text):
        return re.findall(
            "[0-9a-z\x80-\U0010ffff]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in (
            windows(tokenize(text), min(width, len(tokenize(text))))
            if tokenize(text)
            else ()
        ):
            item_ids_by_ngram[ngram].add(item_id)
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in docs:
        tokens, hit_offsets, item_ids = tokenize(text), set(), set()
        for size in ngram_sizes:
            for start, ngram in enumerate(windows(tokens, size)):
                if ngram in item_ids_by_ngram:
                    hit_offsets.update(range(start, start + size))
                    item_ids.update(item_ids_by_ngram[ngram])
        yield doc_id, len(tokens), sorted(hit_offsets), sorted(
            str(item_id) for item_id in item_ids - {None}
        )


def repeated_passages(docs, width=50):
    """Deduplicate passages across documents, yielding each document's id, remaining words and removed offsets."""
    first_doc_id_by_hash = {}
    for doc_id, text in sorted(
        (doc for doc in docs if doc[0] is not None), key=lambda doc: doc[0]
    ):
        for ngram in windows(words(text), width):
            first_doc_id_by_hash.setdefault(hash(ngram), doc_id)
    for doc_id, text in docs:
        tokens, removed_offsets = words(text), set()
        for start, ngram in enumerate(
            windows(tokens, width) if doc_id is not None else ()
        ):
            if first_doc_id_by_hash[hash(ngram)] < doc_id:
                removed_offsets.update(range(start, start + width))
        yield doc_id, [
            token for i, token in enumerate(tokens) if i not in removed_offsets
        ], sorted(removed_offsets)


def find_secrets_by_pattern(text):
    text = text or ""
    spans = [
        ("assign", *match.span())
        for match in SECRET_ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 12
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def peak_entropy(text, width):
    return max(
        -sum(
            count / width * math.log2(count / width)
            for count in Counter(window).values()
        )
        for window in windows(text, width)
    )
