"""Many queues drained at once from the made-up stand-in broker, and the adapters with made-up client libraries."""

import sys
from types import SimpleNamespace

import pytest
from queueframe.sources.providers import AmqProvider, RmqProvider

BODIES = [None, "", "plain", "ünï"]


class MadeUpStomp:
    """Hands every sent message back to the listener, as a queue would."""

    class ConnectionListener:
        pass

    class Connection:
        def __init__(self, hosts, auto_content_length=True):
            self.frames, self.acked, self.sized = [], [], auto_content_length

        def set_listener(self, name, listener):
            self.listener = listener

        def connect(self, *login, wait):
            self.login = login

        def subscribe(self, dest, id, ack):
            for f in self.frames:
                self.listener.on_message(f)

        def send(self, dest, body, headers):
            size = {"content-length": str(len(body))} if self.sized else {}
            self.frames.append(SimpleNamespace(body=body, headers={**headers, **size, "message-id": "m", "ack": len(self.frames)}))

        def ack(self, handle, subscription):
            self.acked.append(handle)

        def disconnect(self):
            pass


class MadeUpPika:
    """A connection whose channel keeps published messages in a list."""

    PlainCredentials = ConnectionParameters = BasicProperties = staticmethod(lambda *args, **named: SimpleNamespace(**named))

    class BlockingConnection:
        def __init__(self, params):
            self.kept, self.acked = [], []

        def channel(self):
            return self

        def basic_publish(self, exchange, queue, body, props):
            self.kept.append((SimpleNamespace(delivery_tag=len(self.kept)), props, body))

        def consume(self, queue, inactivity_timeout):
            yield self.kept.pop(0) if self.kept else (None, None, None)

        def basic_ack(self, tag):
            self.acked.append(tag)

        def close(self):
            pass


@pytest.mark.parametrize("name,library,provider", [("stomp", MadeUpStomp, AmqProvider), ("pika", MadeUpPika, RmqProvider)])
def test_adapters_return_what_was_sent(monkeypatch, name, library, provider):
    monkeypatch.setitem(sys.modules, name, library)
    client = provider().connect({"queue": "q", "host": "h", "port": "1", "username": "u", "password": "p", "virtualhost": "/"})
    for body in BODIES:
        client.send({"content": body, "correlationId": "c", "jmsType": "t", "messageId": None})
    got = [client.receive(10) for _ in BODIES]
    assert [(m["content"], m["correlationId"], m["jmsType"], m["notText"]) for m in got] == [(b, "c", "t", None) for b in BODIES]
    assert client.receive(10) is None
    client.ack(got[1])
    assert client.conn.acked == [1]


def test_adapters_tell_messages_that_are_not_text(monkeypatch):
    monkeypatch.setitem(sys.modules, "pika", MadeUpPika)
    monkeypatch.setitem(sys.modules, "stomp", MadeUpStomp)
    options = {"queue": "q", "host": "h", "port": "1", "username": "u", "password": "p", "virtualhost": "/"}
    rabbit, active = RmqProvider().connect(options), AmqProvider().connect(options)
    rabbit.channel.basic_publish("", "q", b"\xff\x00", SimpleNamespace(headers=None, correlation_id=None, type=None, message_id=None))
    active.conn.frames.append(SimpleNamespace(body="x", headers={"content-length": "1"}))
    assert "UTF-8" in rabbit.receive(10)["notText"] and "length" in active.receive(10)["notText"]
