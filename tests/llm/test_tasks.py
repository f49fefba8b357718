"""Tests for converting Arrow columns to Python values."""

import pyarrow as pa

from scorekeep.llm.tasks import _arrow_to_list


def test_arrow_to_list_preserves_nested_values_in_every_slice():
    populated = {"n": 2**62 + 1, "is": True, "text": "é"}
    all_null = {"n": None, "is": None, "text": None}
    rows = [
        [populated, populated],
        None,
        [],
        [all_null, populated],
        [None],
        [populated],
    ]
    column = pa.array(rows)
    for start in range(len(rows)):
        for end in range(start, len(rows) + 1):
            assert repr(_arrow_to_list(column[start:end])) == repr(
                column[start:end].to_pylist()
            )
