"""The command-line catalogue lists each query once, with the (spark, data_dir) signature."""

from __future__ import annotations

import inspect

from policylens.catalog import BATCH_QUERIES, STORING_QUERIES


def test_catalogue_signatures():
    assert not set(BATCH_QUERIES) & set(STORING_QUERIES)
    for name, fn in {**BATCH_QUERIES, **STORING_QUERIES}.items():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "data_dir"], name
        assert fn.__name__ == name
    for fn in STORING_QUERIES.values():
        third = list(inspect.signature(fn).parameters.values())[2]
        assert third.default is None
