"""A made-up stand-in broker for tests: queues are folders of JSON-lines files.

Provider path: ``tests.stub_broker.SpoolProvider`` with option ``stub.root``.  It needs
no server or port.  Loaded messages stay until acknowledged.  Open connections compete for
the files of a queue, so no message goes to two of them; unacknowledged ones return when
a connection closes, as on a JMS broker.  Sent messages, acknowledgements and closed connections are recorded as files.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid


def _qdir(root: str, queue: str) -> str:
    return os.path.join(root, queue.replace("/", "_"))


def load(root: str, queue: str, messages) -> int:
    """Put messages (dicts with envelope keys) on a queue; returns how many."""
    d = os.path.join(_qdir(root, queue), "loaded")
    os.makedirs(d, exist_ok=True)
    n = 0
    with open(os.path.join(d, f"{uuid.uuid4().hex}.jsonl"), "w", encoding="utf-8") as f:
        for m in messages:
            f.write(json.dumps({**{k: m.get(k) for k in ("content", "correlationId", "jmsType", "messageId")},
                                "bodyKind": m.get("bodyKind", "text")}) + "\n")
            n += 1
    return n


def _files(d: str) -> list[str]:
    """Every data file under ``d`` (nested folders included, hidden and bookkeeping files skipped)."""
    return [os.path.join(base, name) for base, _, files in sorted(os.walk(d)) for name in sorted(files)
            if not name.startswith((".", "_")) and not name.endswith(".crc")]


def _lines(files: list[str]) -> list[str]:
    out = []
    for name in files:
        with open(name, encoding="utf-8") as f:
            out.extend(line.rstrip("\n") for line in f if line.strip())
    return out


def _read_lines(d: str) -> list[str]:
    return _lines(_files(d))


def _loaded(root: str, queue: str) -> list[str]:
    """Files of waiting messages: put there by ``load``, or by Spark with one folder per queue."""
    folder = re.sub(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", queue)
    return _files(os.path.join(_qdir(root, queue), "loaded")) + _files(os.path.join(root, f"queue={folder}"))


def _key(file: str) -> str:
    return hashlib.sha256(file.encode()).hexdigest()


def _waiting(root: str, queue: str, file: str):
    """The messages of a file that nobody has acknowledged, each with its place in the file.
    Acknowledged places are kept as runs, so a byte a message is all that this holds."""
    acked, key = bytearray(), _key(file)
    for run in _read_lines(os.path.join(_qdir(root, queue), "acked", key)):
        first, end = map(int, run.split())
        acked.extend(bytes(max(0, end - len(acked))))
        acked[first:end] = b"\1" * (end - first)
    with open(file, encoding="utf-8") as lines:
        for place, line in enumerate(filter(str.strip, lines)):
            if place >= len(acked) or not acked[place]:
                yield {**json.loads(line), "_file": key, "_place": place}


def pending(root: str, queue: str) -> list[dict]:
    return [m for file in _loaded(root, queue) for m in _waiting(root, queue, file)]


def sent(root: str, queue: str) -> list[dict]:
    return [json.loads(x) for x in _read_lines(os.path.join(_qdir(root, queue), "sent"))]


def closed_connections(root: str, queue: str) -> int:
    return len(_read_lines(os.path.join(_qdir(root, queue), "closed")))


class SpoolClient:
    def __init__(self, options: dict[str, str]):
        self.root = options["stub.root"]
        self.queue = options["queue"]
        self.origin = options.get("stub.origin")
        self.fail_after = int(options.get("stub.fail_after", "-1"))
        self.fail_ack = options.get("stub.fail_ack", "false") == "true"
        self.files = iter(_loaded(self.root, self.queue))
        self.claims: list[str] = []
        self.todo = iter(())
        self.outbox: list[dict] = []
        self.acks: dict[str, list[list[int]]] = {}  # for each file runs of places: the first one and the end
        self.id = uuid.uuid4().hex

    def receive(self, timeout_ms: int):
        m = next(self.todo, None)
        while m is None:
            file = next(self.files, None)
            if file is None:
                return None
            self.todo = self._claim(file)
            m = next(self.todo, None)
        if m.get("bodyKind", "text") != "text":
            m["notText"] = f"its kind is {m['bodyKind']}"
        return m

    def _claim(self, file: str):
        """The waiting messages of a file, unless another open connection holds it."""
        claim = os.path.join(_qdir(self.root, self.queue), "claims", _key(file))
        os.makedirs(os.path.dirname(claim), exist_ok=True)
        try:
            os.close(os.open(claim, os.O_CREAT | os.O_EXCL))
        except FileExistsError:
            return
        self.claims.append(claim)
        yield from _waiting(self.root, self.queue, file)

    def send(self, message: dict) -> None:
        if 0 <= self.fail_after <= len(self.outbox):
            raise RuntimeError("made-up send failure for a test")
        self.outbox.append({"origin": self.origin, **message})

    def ack(self, message: dict) -> None:
        if self.fail_ack:
            raise RuntimeError("made-up acknowledgement failure for a test")
        # Those of one file come together, so only the last file's wait in memory.
        if message["_file"] not in self.acks or len(self.acks[message["_file"]]) == 10_000:
            self._write_acks()
        runs, place = self.acks.setdefault(message["_file"], []), message["_place"]
        if runs and runs[-1][1] == place:
            runs[-1][1] += 1
        else:
            runs.append([place, place + 1])

    def _write_acks(self) -> None:
        for key, runs in self.acks.items():
            self._write(f"acked/{key}", [f"{first} {end}" for first, end in runs])
        self.acks = {}

    def _write(self, sub: str, lines: list[str]) -> None:
        d = os.path.join(_qdir(self.root, self.queue), sub)
        os.makedirs(d, exist_ok=True)
        with open(os.path.join(d, f"{self.id}.txt"), "a", encoding="utf-8") as f:
            for line in lines:
                f.write(line + "\n")

    def close(self) -> None:
        if self.outbox:
            self._write("sent", [json.dumps(m) for m in self.outbox])
        self._write_acks()
        for claim in self.claims:
            os.remove(claim)
        self._write("closed", [self.id])
        self.outbox, self.claims = [], []


class SpoolProvider:
    def connect(self, options: dict[str, str]) -> SpoolClient:
        return SpoolClient(options)
