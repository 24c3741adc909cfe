"""Seeing which files tasks open and which folders they list."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from leafline.sources.per_file import TaskStorage


@contextmanager
def touched_under(folder: Path) -> Iterator[set[str]]:
    """A set that afterwards has every path within ``folder`` that a task opened or listed.

    Plans must be built within the block, as the spy travels to the tasks with their code.
    """
    log = str(folder / f"{os.urandom(8).hex()}.log")
    resolve = TaskStorage.resolve
    touched = set()

    def resolve_and_tell(storage, address):
        with open(log, "a") as lines:
            lines.write(f"{address}\n")
        return resolve(storage, address)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(TaskStorage, "resolve", resolve_and_tell)
        yield touched
    addresses = Path(log).read_text().splitlines()
    touched.update(
        address.split(f"{folder}/")[1]
        for address in addresses
        if f"{folder}/t" in address
    )
