"""Synthetic text and documents for the corpus tests, and reference implementations of the operators."""

import random
import re
from collections import defaultdict
from itertools import combinations

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that could collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "key",
    "_key",
    "decision",
    "kept",
    "hits",
    "row",
    "size",
    "count",
    "id",
    "score",
    "spans",
    "odd.name",
)

SYLLABLES = {
    "en": "th he in er an re on at en nd ti es or te ing wh".split(),
    "de": "sch ein ung ch ge ber keit lich pf tz ü ä ver zu ie au".split(),
    "fr": "eau oi que é è ment eux ç ai ou elle tre aux ier pa le".split(),
}


def words(rng: random.Random, count: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(count)
    ]


def random_text(rng: random.Random, count: int, lang: str = "en") -> str:
    return " ".join(words(rng, count, lang))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = random_text(rng, 1, "fr")
    return " ".join(tokens)


def documents(spark, rows, num_partitions: int = 3):
    """Build a documents DataFrame from (id, text) pairs, or from texts, using each text's index as its id."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    records = [
        (doc_id, text, "en", "web", None if text is None else len(text))
        for doc_id, text in pairs
    ]
    return spark.createDataFrame(records, DOCUMENTS_SCHEMA).coalesce(num_partitions)


def with_clashing_columns(df):
    return df.selectExpr("*", *[f"'{name}' AS `{name}`" for name in CLASHING_COLUMNS])


def assert_clashing_columns_kept(df, rows):
    assert df.columns[: 5 + len(CLASHING_COLUMNS)] == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        *CLASHING_COLUMNS,
    ]
    assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def components_of(nodes, edges) -> dict:
    neighbours, component_ids = defaultdict(set), {}
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    for node in sorted(nodes):
        stack = [node]
        while stack:
            if (current := stack.pop()) not in component_ids:
                component_ids[current] = node
                stack.extend(neighbours[current])
    return component_ids


def shingle_set(text: str | None, shingle_size: int) -> set:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + shingle_size])
        for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    }


def near_duplicate_components(texts: dict, shingle_size: int) -> dict:
    shingles = {
        doc_id: shingle_set(text, shingle_size) for doc_id, text in texts.items()
    }

    def meets_jaccard_threshold(left: set, right: set) -> bool:
        if not left or 5 * min(len(left), len(right)) < 4 * max(len(left), len(right)):
            return False
        return 9 * len(left & right) >= 4 * (len(left) + len(right))

    return components_of(
        shingles,
        [
            pair
            for pair in combinations(shingles, 2)
            if meets_jaccard_threshold(*map(shingles.get, pair))
        ],
    )


def duplicate_byte_masks(pairs, window: int = 50) -> list[bytearray]:
    """Return a mask per (id, text) pair, with 1 for each byte in a window that also occurs in a lower-id document."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in pairs]
    min_id_by_window = {}
    for doc_id, data in sorted(pair for pair in encoded if pair[0] is not None):
        for start in range(len(data) - window + 1):
            min_id_by_window.setdefault(data[start : start + window], doc_id)
    masks = [bytearray(len(data)) for _, data in encoded]
    for (doc_id, data), mask in zip(encoded, masks):
        for start in range(0 if doc_id is None else len(data) - window + 1):
            if min_id_by_window[data[start : start + window]] < doc_id:
                mask[start : start + window] = b"\1" * window
    return masks


def benchmark_hits(texts, items) -> list[tuple[int, int, list[str]]]:
    """Return the word count, matched word count and matching benchmark item ids for each text."""

    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    windows, results = defaultdict(set), []
    for item_id, tokens in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(tokens) - 9, bool(tokens))):
            windows[tuple(tokens[start : start + 10])].add(item_id)
    widths = {len(window) for window in windows}
    for tokens in map(tokenize, texts):
        matched_positions, matched_ids = set(), set()
        for width in widths:
            for start in range(len(tokens) - width + 1):
                if item_ids := windows.get(tuple(tokens[start : start + width])):
                    matched_positions.update(range(start, start + width))
                    matched_ids |= item_ids
        results.append(
            (
                len(tokens),
                len(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results
