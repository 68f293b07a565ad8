"""Structured Streaming maintenance of the histories as payload files land."""

from repopulse.streaming.history_stream import SOURCES, HistoryStream

__all__ = ["SOURCES", "HistoryStream"]
