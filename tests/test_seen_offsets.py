"""Landed copies are dropped at any later time, with little state."""

import numpy as np
from hypothesis import given, settings, strategies as st
from listinglens.streaming.seen_offsets import in_ranges, merge_ranges


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(0, 60), min_size=1, unique=True), max_size=6))
def test_ranges_hold_what_was_added(batches):
    starts = ends = np.array([], np.int64)
    added = set()
    for batch in batches:
        offsets = np.array(batch)
        assert in_ranges(starts, ends, offsets).tolist() == [o in added for o in batch]
        new = offsets[~in_ranges(starts, ends, offsets)]
        if len(new):
            starts, ends = merge_ranges(starts, ends, new)
        added |= set(batch)
    assert [o for a, b in zip(starts, ends) for o in range(a, b + 1)] == sorted(added)
    assert (starts[1:] > ends[:-1] + 1).all()
