"""Strict (fail-fast) ingest: stop processing at the first invalid message."""

from pyspark.sql import DataFrame

from sensorloom.analytics.messages import select_rejected


class BadMessageError(ValueError):
    """Raised when a message cannot be parsed into a reading."""

    def __init__(self, offset: int, reason: str, payload: str | None):
        super().__init__(f"message {offset} is rejected ({reason}): {payload}")
        self.offset = offset
        self.reason = reason
        self.payload = payload


def find_first_message_error(validated: DataFrame) -> BadMessageError | None:
    """Return the error for the rejected message with the lowest offset, or None if all are valid.

    The caller should raise it after persisting the preceding readings.
    """
    rejected = select_rejected(validated).select("msg_offset", "reason", "payload")
    first_rejected = rejected.orderBy("msg_offset").first()
    return first_rejected and BadMessageError(*first_rejected)
