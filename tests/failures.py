"""Fault injection for simulating an application crash partway through a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tillhouse.schema.table import Table
from tillhouse.sources.lake import Lake


@contextmanager
def stopped_after(method: str, table: Table) -> Iterator[None]:
    """Inject a failure after a `Lake` method writes `table`, and assert the block raises it."""
    original_write = getattr(Lake, method)

    def write_then_fail(lake: Lake, target_table: Table, *args, **kwargs) -> None:
        original_write(lake, target_table, *args, **kwargs)
        if target_table is table:
            raise RuntimeError("stopped midway")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped midway"
    ):
        patch.setattr(Lake, method, write_then_fail)
        yield
