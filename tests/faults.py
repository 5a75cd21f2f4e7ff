"""Fault injection for failing a job at a chosen commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from ringledger.storage.filesystem import Journal


@contextmanager
def stopping_at(
    table: str, commit_no: int = 1, *, committed: bool = False
) -> Iterator[None]:
    """Inject a failure at a commit to ``table`` and assert that the block raises it.

    The failure occurs just before the commit, or just after it if ``committed`` is true.
    """
    original_write, commits = Journal.write, count(1)

    def write_or_fail(journal: Journal, version: int, entry: dict) -> None:
        fails = (
            journal.folder.path.endswith(f"/{table}/_manifests")
            and next(commits) == commit_no
        )
        if committed or not fails:
            original_write(journal, version, entry)
        if fails:
            raise OSError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception) as exc_info:
        patch.setattr(Journal, "write", write_or_fail)
        yield
    assert "stopped for the test" in f"{exc_info.value} {exc_info.value.__cause__}"
