"""Which merged folders stand for the batches of a growing table.

A table kept batch by batch would read ever more folders. So every eighth batch also
writes one folder that stands for the last eight, every sixty-fourth one for the last
sixty-four, and so on. All earlier batches are then found in at most seven folders per
power of eight, each row is rewritten once per power, and nothing is ever deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import TypeVar

MERGE_EVERY = 8
Folder = TypeVar("Folder")


def merged_span(batch: int) -> int:
    """How many batches, up to ``batch`` (counted from 0), a merged folder written now stands for.

    1 means that none is due.
    """
    span = 1
    while (batch + 1) % (span * MERGE_EVERY) == 0:
        span *= MERGE_EVERY
    return span


def covering_folders(first: int, last: int, finished: Callable[[int], Mapping[int, Folder]]) -> list[Folder]:
    """Folders that together hold the batches ``first`` to ``last``, oldest first.

    ``finished`` gives a batch's finished folders by the number of batches they
    stand for. It is asked only about the batches whose folders are taken.
    """
    chosen = []
    while last >= first:
        spans = {span: folder for span, folder in finished(last).items() if last - span + 1 >= first}
        span = max(spans, default=1)
        if spans:
            chosen.append(spans[span])
        last -= span
    return chosen[::-1]
