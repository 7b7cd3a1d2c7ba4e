"""A fake object store with a paginated listing API."""

from __future__ import annotations

import bisect
import itertools
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

from pyspark import cloudpickle

from lakescout.sources.paged import Page, PagedStore, PageRequest

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class FakeStore(PagedStore):
    """Lists sorted paths per container.

    If ``diary`` is set, the first request for each container and page token times out.
    Marker files in that directory track which requests have already been attempted.
    """

    paths: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {"raw": ["a.csv"]}
    )
    page_size: int = 3
    pages_per_pass: int = PagedStore.pages_per_pass
    can_seek: bool = False
    etag: str = '"v1"'
    diary: Path | None = None

    def list_page(self, request: PageRequest) -> Page:
        marker_file = self.diary and self.diary / f"{request.container} {request.token}"
        if marker_file and not marker_file.exists():
            marker_file.touch()
            raise TimeoutError("Try again.")
        paths = self.paths[request.container]
        start = bisect.bisect_left(paths, request.prefix)
        if request.start_after is not None:
            start = bisect.bisect_right(paths, request.start_after)
        start = int(request.token or start)
        candidates = paths[start : start + self.page_size + 1]
        matches = list(
            itertools.takewhile(
                lambda path: path.startswith(request.prefix), candidates
            )
        )
        next_token = (
            str(start + self.page_size) if len(matches) > self.page_size else None
        )
        return Page(list(map(self._entry, matches[: self.page_size])), next_token)

    def _entry(self, path: str) -> dict:
        properties = {
            "etag": self.etag,
            "access_tier": "Cool",
            "metadata": {"owner": "ana"},
        }
        return dict(
            properties, full_path=path, is_directory=path.endswith("dir"), size_bytes=4
        )
