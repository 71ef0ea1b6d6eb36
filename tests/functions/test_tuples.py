import tracemalloc

import numpy as np
import pyarrow as pa

from millrace.functions.tuples import batches_to_tuples


def test_converts_long_arrays_with_bounded_memory():
    entries = pa.StructArray.from_arrays(
        [np.arange(128_000)] * 3, ["number", "fits", "value"]
    )
    batch = pa.record_batch(
        {
            "page": np.arange(1000),
            "rows": pa.ListArray.from_arrays(np.arange(1001) * 128, entries),
        }
    )
    pages = []
    tracemalloc.start()
    try:
        for page, rows in batches_to_tuples([batch[:0], batch]):
            assert rows == [
                (number,) * 3 for number in range(128 * page, 128 * page + 128)
            ]
            pages.append(page)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert pages == list(range(1000))
    assert peak_bytes < 10_000_000


def test_preserves_nested_nulls_and_empty_values():
    entry_type = pa.struct(
        {"tags": pa.list_(pa.string()), "props": pa.map_(pa.string(), pa.int64())}
    )
    populated = {"tags": ["a", None], "props": [("b", None)]}
    all_null = {"tags": None, "props": None}
    batch = pa.record_batch(
        {
            "rows": pa.array(
                [[populated], None, [], [None, all_null, populated]],
                pa.list_(entry_type),
            )
        }
    )
    assert list(batches_to_tuples([batch[1:]])) == [
        (None,),
        ([],),
        ([None, (None, None), (["a", None], {"b": None})],),
    ]
