"""Broker providers: how a task connects to a message broker.

A provider is a class with a no-argument constructor and ``connect(options)``
returning a client with four methods::

    receive(timeout_ms) -> dict | None   # one message, or None after timeout_ms idle
    send(message: dict) -> None         # message keys: the envelope columns
    ack(message: dict) -> None          # acknowledge a message this client received
    close() -> None

A received message that is not text carries the reason as ``notText``; reading such a queue fails
before anything is acknowledged.  Neither protocol has a null body, so a header marks one.

``connection`` names a provider: ``amq`` (ActiveMQ over STOMP) or ``rmq``
(RabbitMQ over AMQP), each needing its optional client library, or the dotted path
of any provider class, imported inside the task.  Kafka is read and written through
Spark's own Kafka source and sink (see ``functions.kafka``).
"""

from __future__ import annotations

import importlib
import queue as _queue


NULL_BODY = "null-body"


class ProviderUnavailable(RuntimeError):
    pass


class NotTextMessage(ValueError):
    """A queue holds a message whose body is not text."""


class _StompClient:
    """ActiveMQ through STOMP (optional ``stomp.py``); client acknowledgement mode."""

    def __init__(self, options: dict[str, str]):
        try:
            import stomp
        except ImportError as e:
            raise ProviderUnavailable("connection=amq needs the stomp.py package on the executors") from e
        host, port = options.get("host", "localhost"), int(options.get("port", "61613"))
        self.dest = "/queue/" + options["queue"]
        self.inbox: _queue.Queue = _queue.Queue()
        self.conn = stomp.Connection([(host, port)], auto_content_length=False)  # with a length, ActiveMQ takes text for bytes
        outer = self

        class Listener(stomp.ConnectionListener):
            def on_message(self, frame):
                outer.inbox.put(frame)

        self.conn.set_listener("queueframe", Listener())
        self.conn.connect(options.get("username"), options.get("password"), wait=True)
        self.sub = "queueframe-1"
        self.subscribed = False

    def receive(self, timeout_ms: int):
        if not self.subscribed:
            self.conn.subscribe(self.dest, id=self.sub, ack="client-individual")
            self.subscribed = True
        try:
            frame = self.inbox.get(timeout=timeout_ms / 1000.0)
        except _queue.Empty:
            return None
        h = frame.headers
        binary = "it has a content length, as byte messages do" if "content-length" in h else None
        return {"content": None if NULL_BODY in h else frame.body, "notText": binary, "correlationId": h.get("correlation-id"), "jmsType": h.get("type"),
                "messageId": h.get("message-id"), "queue": self.dest[len("/queue/"):], "_ack": h.get("ack")}

    def send(self, message: dict) -> None:
        headers = {k: v for k, v in (("correlation-id", message.get("correlationId")),
                                     ("type", message.get("jmsType")),
                                     (NULL_BODY, "true" if message.get("content") is None else None)) if v is not None}
        self.conn.send(self.dest, message.get("content") or "", headers=headers)

    def ack(self, message: dict) -> None:
        self.conn.ack(message["_ack"], self.sub)

    def close(self) -> None:
        self.conn.disconnect()


class _AmqpClient:
    """RabbitMQ through AMQP 0-9-1 (optional ``pika``); manual acknowledgement."""

    def __init__(self, options: dict[str, str]):
        try:
            import pika
        except ImportError as e:
            raise ProviderUnavailable("connection=rmq needs the pika package on the executors") from e
        creds = pika.PlainCredentials(options["username"], options["password"])
        params = pika.ConnectionParameters(host=options["host"], port=int(options["port"]),
                                           virtual_host=options["virtualhost"], credentials=creds)
        self.conn = pika.BlockingConnection(params)
        self.channel = self.conn.channel()
        self.queue = options["queue"]

    def receive(self, timeout_ms: int):
        for method, props, body in self.channel.consume(self.queue, inactivity_timeout=timeout_ms / 1000.0):
            if method is None:
                return None
            content, binary = None, None
            if NULL_BODY not in (props.headers or {}):
                try:
                    content = body.decode("utf-8")
                except UnicodeDecodeError as e:
                    binary = f"its bytes are not UTF-8 ({e.reason} at {e.start})"
            return {"content": content, "notText": binary, "correlationId": props.correlation_id, "jmsType": props.type, "messageId": props.message_id,
                    "queue": self.queue, "_tag": method.delivery_tag}
        return None

    def send(self, message: dict) -> None:
        import pika
        props = pika.BasicProperties(correlation_id=message.get("correlationId"), type=message.get("jmsType"),
                                     message_id=message.get("messageId"),
                                     headers={NULL_BODY: "true"} if message.get("content") is None else None)
        self.channel.basic_publish("", self.queue, (message.get("content") or "").encode("utf-8"), props)

    def ack(self, message: dict) -> None:
        self.channel.basic_ack(message["_tag"])

    def close(self) -> None:
        self.conn.close()


class AmqProvider:
    def connect(self, options: dict[str, str]):
        return _StompClient(options)


class RmqProvider:
    def connect(self, options: dict[str, str]):
        return _AmqpClient(options)


ALIASES = {"amq": AmqProvider, "rmq": RmqProvider}


def load_provider(connection: str):
    """Instantiate the provider named by ``connection`` (alias or dotted class path)."""
    if connection in ALIASES:
        return ALIASES[connection]()
    if connection == "kafka":
        raise ProviderUnavailable("read Kafka with spark.read.format('kafka') and queueframe.functions.kafka")
    module, _, cls = connection.rpartition(".")
    return getattr(importlib.import_module(module), cls)()
