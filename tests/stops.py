"""Fault injection that fails a job just before it commits a write."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from leafline.storage.filesystem import Folder


@contextmanager
def stopped_before_publishing(table: str, after: int = 0) -> Iterator[None]:
    """Inject a failure between writing data files and committing them, and assert that the block raises it.

    ``table`` is a suffix of the table's path. The first ``after`` writes to that table succeed.
    """
    original_publish = Folder.publish_text
    remaining_writes = iter(range(after))

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(table) and next(remaining_writes, None) is None:
            raise RuntimeError("made-up power cut")
        original_publish(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up power cut"
    ):
        patch.setattr(Folder, "publish_text", publish_or_fail)
        yield
