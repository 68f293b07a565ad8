"""DataFrame operators: selection, per-run extraction, keyed upsert, reports, audits."""
