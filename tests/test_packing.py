"""Lists of numbers survive being packed as bytes, also in slices and selections."""

import numpy as np
import pyarrow as pa
import pytest

from nextwatch.functions.packing import pack, unpack


@pytest.mark.parametrize("dtype", [np.int32, np.int64])
def test_packed_lists_come_back(dtype):
    rows = [[1, -2, 3], [], None, [2**31 - 1], [7, 7]]
    lists = pa.array(rows, pa.list_(pa.from_numpy_dtype(dtype)))
    packed = pack(lists)
    assert packed.null_count == 1
    for part, expected in ((packed, rows), (packed.slice(2, 2), rows[2:4]), (packed.take(pa.array([4, None, 0])), [rows[4], None, rows[0]]),
                           (packed.slice(0, 0), []), (pack(lists.slice(3)), rows[3:])):
        assert unpack(part, dtype).to_pylist() == [row or [] for row in expected]
