"""Passage search shuffles its corpus once and serializes the chunks of a skewed cell compactly."""

import numpy as np
import pyarrow as pa

from tastegrid.kernels.arrow import pack_rows
from tastegrid.llm import holders
from tastegrid.llm.passages import _PAGES_SCHEMA, _load_pages
from tastegrid.llm.word_store import WordStore
from tests.checks import downstream_operators


def test_page_lookup_does_not_shuffle_word_store(spark):
    rows = [(-1, 0, 0, "a " * 300), (-1, 1, 768, "b c"), (2, 2, 0, ""), (3, 3, 0, "d")]
    store = WordStore(
        spark.createDataFrame(
            rows, "doc_id long, text_hash long, offset long, text string"
        ),
        303,
    )
    requests = [(-1, page) for page in range(5)] + [(2, 0), (3, 1), (4, 0)]
    pages = store.serve(
        spark.createDataFrame(requests, "doc_id long, page long"),
        _load_pages,
        _PAGES_SCHEMA,
    )
    (operators_after_scan,) = downstream_operators(pages, "Bucketed: true")
    assert "Exchange" not in operators_after_scan
    actual = sorted(
        (page.holder, page.page, page.text_hash, len(page.words) // 4)
        for page in pages.collect()
    )
    assert actual == [(-1, 0, 0, 256), (-1, 1, 0, 44), (-1, 3, 1, 2)]


def test_chunk_serialization_is_lossless_and_under_half_the_raw_size():
    rng = np.random.default_rng(1)
    words = rng.integers(1 << 32, size=50_000, dtype=np.uint32)[
        rng.zipf(1.2, (2000, 340)) % 50_000
    ]
    fields = {
        name: rng.integers(-99, 99, 2000)
        for name in (*holders._VISIT_COLUMNS, "piece", "pieces")
    }
    (record,) = holders._serialize_piece(
        pa.table({**fields, "words": pack_rows(words)})
    ).to_pylist()
    assert len(record["packed"]) < words.nbytes / 2
    visits, deserialized_words = holders._deserialize_piece({**record, "partner": 1})
    np.testing.assert_array_equal(deserialized_words, words)
    np.testing.assert_array_equal(
        [vars(visits)[name] for name in holders._VISIT_COLUMNS], [*fields.values()][:-2]
    )
