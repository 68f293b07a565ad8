"""Scans and parsers of landed inputs: fetch records, referrer bodies, legacy CSV lines."""

from repopulse.sources.landed import Landing
from repopulse.sources.legacy_csv import accepted_lines, history_rejects, parse_lines
from repopulse.sources.referrers import accepted_responses, parse_responses, rejected_responses

__all__ = [
    "Landing",
    "accepted_lines",
    "accepted_responses",
    "history_rejects",
    "parse_lines",
    "parse_responses",
    "rejected_responses",
]
