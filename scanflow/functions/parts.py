"""Working through Arrow batches in small parts.

Spark fills a batch with up to 10,000 rows. A small file may become many pixels, so
a task that answered for a whole batch at once would hold all of them in several forms.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd

ROWS = 256  # images whose results a task holds at a time


def in_parts(
    work: Callable[[pd.Series | pd.DataFrame], pd.Series | pd.DataFrame], batches: Iterator[pd.Series | pd.DataFrame], rows: int = ROWS
) -> Iterator[pd.Series | pd.DataFrame]:
    """What ``work`` gives for each run of at most ``rows`` rows, in their order."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield work(batch.iloc[start : start + rows])
