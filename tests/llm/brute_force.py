"""Brute-force reference implementations of the deduplication operators, over lists of (doc_id, text)."""

from itertools import combinations


def split_words(text) -> list[bytes]:
    return (text or "").encode().split()


def duplicate_classes(rows, shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = tuple(word.lower() for word in split_words(text))
        starts = range(max(1, len(words) - shingle_size + 1)) if words else ()
        shingles[doc_id] = {
            hash(words[start : start + shingle_size]) for start in starts
        }
    cluster_ids = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if (
            left
            and 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right))
            and cluster_ids[left_id] != cluster_ids[right_id]
        ):
            overlap = len(left & right)
            if 5 * overlap >= 4 * (len(left) + len(right) - overlap):
                min_id, max_id = sorted((cluster_ids[left_id], cluster_ids[right_id]))
                cluster_ids = {
                    doc_id: min_id if label == max_id else label
                    for doc_id, label in cluster_ids.items()
                }
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            cluster_ids[doc_id],
            cluster_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    ]


def remaining_words(rows, window_size: int) -> dict[int, list[bytes]]:
    seen_ngrams, words_by_doc = set(), {}
    for doc_id, text in sorted(rows):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            if (ngram := tuple(words[start : start + window_size])) in seen_ngrams:
                removed_positions.update(range(start, start + window_size))
            seen_ngrams.add(ngram)
        words_by_doc[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return words_by_doc
