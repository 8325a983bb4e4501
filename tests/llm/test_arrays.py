import tracemalloc

import numpy as np

from crease.llm.arrays import repeated_values, squeeze


def test_repeated_values_take_little_more_memory_than_all_values():
    rng = np.random.default_rng(3)
    parts = [np.sort(rng.integers(0, 1 << 20, 20_000).astype(np.uint64) << np.uint64(40)) for _ in range(50)]
    values, times = np.unique(np.concatenate(parts), return_counts=True)
    squeezed = [(squeeze(p), len(p)) for p in parts]
    tracemalloc.start()
    found = repeated_values(iter(squeezed), 1_000_000)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.tolist() == values[times > 1].tolist()
    assert most < 2 * 8 * 1_000_000


def test_no_value_repeats_among_none_or_one():
    assert repeated_values([], 0).tolist() == []
    assert repeated_values([(squeeze(np.array([7], np.uint64)), 1)], 1).tolist() == []
