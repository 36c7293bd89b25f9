"""Most tests rely on `assert_same_table`, so verify that it detects every kind of mismatch."""

import pyarrow as pa
import pytest

from tests.support import NAN, assert_same_table


@pytest.mark.parametrize(
    ("actual", "expected"),
    [
        ([1.0], [1.000001]),
        ([1], [1.0]),
        ([NAN], [None]),
        (["a "], ["a"]),
        ([1, 1, 2], [1, 2, 2]),
        ([1], [1, 1]),
        ([[1.0, 2.0]], [[2.0, 1.0]]),
        ([[]], [None]),
    ],
)
def test_detects_mismatches(actual, expected):
    with pytest.raises(AssertionError):
        assert_same_table(pa.table({"x": actual}), pa.table({"x": expected}))


def test_ignores_row_order_and_floating_point_error():
    actual = [0.1 + 0.2, NAN, -0.0]
    expected = [0.0, 0.3, NAN]
    assert_same_table(pa.table({"x": actual}), pa.table({"x": expected}))
