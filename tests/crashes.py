"""Fault injection for simulating a job crash just before or after a publish."""

from collections.abc import Callable
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from wardlake.sources import TableStore


@contextmanager
def crash(when: Callable[[set[str]], bool] = bool, after_publishing: bool = False):
    """Inject a failure at the first publish whose tables satisfy ``when``; assert the job raises."""
    original_publish = TableStore.publish

    def failing_publish(store, changes, notes=None):
        should_fail = when({change.table for change in changes})
        if after_publishing or not should_fail:
            original_publish(store, changes, notes)
        if should_fail:
            raise OSError("simulated crash")

    with patch.object(TableStore, "publish", failing_publish), pytest.raises(
        Exception, match="simulated"
    ):
        yield
