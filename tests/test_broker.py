"""The mq data source against a made-up file-backed stand-in broker (tests/stub_broker)."""

import tempfile
import tracemalloc

import pytest
from tests import stub_broker as sb

PROVIDER = "tests.stub_broker.SpoolProvider"


def _opts(root, **extra):
    return {"connection": PROVIDER, "Queue": "orders", "stub.root": root, **extra}


def _load(root, ids):
    sb.load(root, "orders", [{"content": f"m{i}", "messageId": f"ID:{i}" if i % 3 else None} for i in ids])


def test_stand_in_broker_reads_a_file_as_messages_are_asked_for(tmp_path):
    sb.load(str(tmp_path), "orders", ({"content": "x" * 1_000} for _ in range(20_000)))
    client = sb.SpoolProvider().connect({"stub.root": str(tmp_path), "queue": "orders"})
    tracemalloc.start()
    assert client.receive(0)["content"] == "x" * 1_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    client.close()
    assert peak < 5_000_000


def test_stand_in_broker_keeps_acknowledgements_of_one_file_in_memory(tmp_path):
    for _ in range(40):
        sb.load(str(tmp_path), "orders", ({"content": "x"} for _ in range(2_000)))
    client = sb.SpoolProvider().connect({"stub.root": str(tmp_path), "queue": "orders"})
    tracemalloc.start()
    while m := client.receive(0):
        client.ack(m)
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    client.close()
    assert held < 1_500_000 and sb.pending(str(tmp_path), "orders") == []


def test_stand_in_broker_needs_little_memory_for_what_was_acknowledged(tmp_path):
    sb.load(str(tmp_path), "orders", ({"content": str(i)} for i in range(50_000)))
    options = {"stub.root": str(tmp_path), "queue": "orders"}
    client = sb.SpoolProvider().connect(options)
    while m := client.receive(0):
        if m["content"] not in ("7", "49999"):
            client.ack(m)
    client.close()
    client = sb.SpoolProvider().connect(options)
    tracemalloc.start()
    assert [client.receive(0)["content"] for _ in range(2)] == ["7", "49999"] and client.receive(0) is None
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    client.close()
    assert peak < 1_000_000
