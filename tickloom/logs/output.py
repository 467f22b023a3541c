"""Structured logging for this library, in the JSON format that ``tickloom.logs.lines`` loads."""

from __future__ import annotations

import json
import logging
import traceback
from collections.abc import Mapping
from datetime import UTC, datetime

from tickloom.logs.lines import MISSING_RUN_ID


def log_line(timestamp: float, level: str, message: str, fields: Mapping) -> str:
    """Format a JSON log line. ``timestamp`` is in epoch seconds."""
    line = {
        "timestamp": datetime.fromtimestamp(timestamp, UTC).isoformat(),
        "level": level,
        "correlation_id": MISSING_RUN_ID,
        "message": message,
    }
    return json.dumps(line | dict(fields), default=str)


class LineFormatter(logging.Formatter):
    """Format records as JSON, adding ``static_fields`` and any in ``extra={"fields": ...}``."""

    def __init__(self, **static_fields: str) -> None:
        super().__init__()
        self._constant = static_fields

    def format(self, record: logging.LogRecord) -> str:
        fields = {
            **self._constant,
            "logger": record.name,
            **getattr(record, "fields", {}),
        }
        if record.exc_info:
            fields["exception"] = "".join(traceback.format_exception(*record.exc_info))
        return log_line(record.created, record.levelname, record.getMessage(), fields)
