"""Run a batch of catalog search requests and record the invalid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakescout.operators.search import get_rejected_requests, serve_searches
from lakescout.sources.store import Store
from lakescout.sources.store_tables import CATALOG, REFUSED_SEARCHES


def run_searches(searches: DataFrame, store: Store) -> DataFrame:
    """Return the result page for each valid request, and store invalid ones with the reason."""
    with store.update() as snapshot:
        snapshot.replace(REFUSED_SEARCHES, get_rejected_requests(searches))
    return serve_searches(searches, store.read(CATALOG))
