"""Tests for output buffering, which makes workers alternate between reading input and emitting results."""

import pyarrow as pa
import pytest

from tickwatch.llm.batches import buffer_output

BATCHES = [pa.record_batch({"n": [n] * 100}) for n in range(7)]
BATCH_BYTES = BATCHES[0].get_total_buffer_size()


@pytest.mark.parametrize(
    ("max_bytes", "read_by_then"),
    [
        (100 * BATCH_BYTES, [7] * 7),
        (3 * BATCH_BYTES, [3, 3, 3, 6, 6, 6, 7]),
        (1, [1, 2, 3, 4, 5, 6, 7]),
    ],
)
def test_buffer_flushes_in_order_at_end_of_input_or_size_limit(max_bytes, read_by_then):
    consumed = []

    def passthrough(batches):
        for batch in batches:
            consumed.append(batch)
            yield batch

    outputs = [
        (result, len(consumed))
        for result in buffer_output(passthrough, max_bytes)(BATCHES)
    ]
    assert outputs == list(zip(BATCHES, read_by_then))


def test_empty_input_returns_no_batches():
    assert list(buffer_output(iter)([])) == []
