"""Round-trip tests for bundles, which avoid shuffling full histories on every training epoch."""

import random

import pyarrow as pa

from nextreel.functions.bundles import bundle, decode_bundles


def test_bundle_round_trip_preserves_nested_extreme_and_null_values():
    table = pa.table(
        {
            "id": [2**63 - 1, None, -(2**63)],
            "keys": [[1, None], None, []],
            "tokens": [[["a", "ß"], []], [None], None],
        }
    )
    bundles = pa.array([bundle(table[:1]), bundle(table[1:], scattered=["id", "keys"])])
    assert decode_bundles(bundles).to_pylist() == table.to_pylist()
