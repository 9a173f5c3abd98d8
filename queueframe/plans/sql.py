"""Shared pieces of the DuckDB statements that restate what each job returns.

They restate the body rules in DuckDB's JSON functions: a body is an object when its
first non-blank character is ``{`` and it parses; integers are JSON integers, numbers
any JSON number, strings JSON strings; ``ts`` must be ISO-8601 with zone or offset.
"""

BARE_QUEUE = "CASE WHEN starts_with(queue, 'queue://') THEN substr(queue, 9) ELSE queue END"
ISO_TS = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})"
# Messages with the bare queue and the body as JSON when it is one object.
MESSAGES_CTE = (
    "m AS (SELECT content, correlationId, jmsType, messageId, " + BARE_QUEUE + " AS queue, "
    r"CASE WHEN regexp_matches(content, '^\s*\{') THEN try_cast(content AS JSON) END AS j "
    "FROM queue_messages)")
# Pending rows: no ack of the same messageId on the bare queue.
PENDING_CTE = (
    "p AS (SELECT * FROM m WHERE messageId IS NULL OR NOT EXISTS "
    "(SELECT 1 FROM queue_acks a WHERE a.messageId = m.messageId AND a.queue = m.queue))")


def int_field(name: str, j: str = "j") -> str:
    return f"CASE WHEN json_type({j}, '$.{name}') IN ('UBIGINT', 'BIGINT') THEN try_cast({j}->>'$.{name}' AS BIGINT) END"


def num_field(name: str, j: str = "j") -> str:
    return (f"CASE WHEN json_type({j}, '$.{name}') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') "
            f"THEN try_cast({j}->>'$.{name}' AS DOUBLE) END")


def str_field(name: str, j: str = "j") -> str:
    return f"CASE WHEN json_type({j}, '$.{name}') = 'VARCHAR' THEN {j}->>'$.{name}' END"


def ts_field(name: str = "ts", j: str = "j") -> str:
    return (f"CASE WHEN json_type({j}, '$.{name}') = 'VARCHAR' AND regexp_full_match({j}->>'$.{name}', '{ISO_TS}') "
            f"THEN try_cast({j}->>'$.{name}' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END")


def exact_sum(expr: str) -> str:
    return f"CAST(sum(CAST({expr} AS DECIMAL(38, 10))) AS DOUBLE)"
