"""Settings for the built-in queries, configured for the June 2025 sample lake."""

from __future__ import annotations

from datetime import datetime

from lakescout.functions.uris import StorageDomains
from lakescout.operators.lineage import ScanRun
from lakescout.operators.notifications import parse_recipients
from lakescout.plans.notify import Mailing

DOMAINS = StorageDomains(
    azure="cloud.example", aws="cloud.example", google="cloud.example"
)

# Timestamps of the last catalog write, the lake scan and the post-scan notification.
CATALOG_TIME = datetime(2025, 6, 1)
SCAN_TIME = datetime(2025, 6, 8)
NOTIFY_TIME = datetime(2025, 6, 8, 0, 5)

SCAN_RUN = ScanRun.scheduled(SCAN_TIME)

MAILING_CONFIG = Mailing(
    recipients=parse_recipients(" lead@gov.example, ,audit@gov.example"),
    catalog_url="https://catalog.example",
)

ALLOWED_SUFFIXES = (".csv", ".JSON", "parquet", ".csv.gz")
LISTING_LIMITS = (10_001, 25)

# Maximum number of characters that a hosted entity detector accepts per request.
DETECTOR_MAX_CHARS = 5120

# Time-based train/test split: models train on data before these cutoffs and are tested on the rest.
LABEL_HOLDOUT_START = datetime(2025, 6, 6)
REVIEW_HOLDOUT_START = datetime(2025, 3, 1)
