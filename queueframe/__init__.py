"""queueframe: message queues as Spark tables and streams.

Messages are rows of one fixed five-column envelope (``content``, ``correlationId``,
``jmsType``, ``messageId``, ``queue``).  The package reads and publishes them in batch
and with Structured Streaming, keeps acknowledgements as receipt tables, removes
redeliveries, parses typed payloads and runs the usual operational reports over
queues, all as ordinary DataFrame plans.
"""

from queueframe.functions.envelope import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA, bare_queue, to_envelope
from queueframe.sources.store import QueueStore

__all__ = ["ENVELOPE_COLUMNS", "ENVELOPE_SCHEMA", "QueueStore", "bare_queue", "to_envelope"]
