"""End-to-end jobs: history refresh and upsert, legacy import, reports."""
