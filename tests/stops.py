"""Fault injection for interrupting a job at a specific call."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(
    owner, name: str, when: Callable[..., bool] = lambda *args: True
) -> Iterator[None]:
    """Fail the first call to ``owner.name`` that matches ``when`` and assert the block raises."""
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if when(*args):
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(owner, name, inject_failure)
        yield
