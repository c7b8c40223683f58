"""A key-value store client for tests of the store sinks."""

from __future__ import annotations

import json
import os
import uuid


class JsonLinesStore:
    """A key-value store client backed by JSON-lines files.

    It has the pipeline surface the sinks use (``hset``, ``set``, ``execute``);
    a Redis pipeline from ``redis.Redis(...).pipeline()`` has the same methods.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self.ops: list = []

    def hset(self, name: str, key: str, value: str) -> None:
        self.ops.append(["hset", name, key, value])

    def set(self, name: str, value: str) -> None:
        self.ops.append(["set", name, value])

    def execute(self) -> None:
        if self.ops:
            os.makedirs(self.folder, exist_ok=True)
            with open(os.path.join(self.folder, f"{uuid.uuid4().hex}.jsonl"), "w") as f:
                for op in self.ops:
                    f.write(json.dumps(op) + "\n")
        self.ops = []

    @staticmethod
    def replay(folder: str) -> tuple[dict, dict]:
        """Hashes and strings after applying every written operation in file order."""
        hashes: dict = {}
        strings: dict = {}
        if not os.path.isdir(folder):
            return hashes, strings
        files = sorted(os.listdir(folder), key=lambda f: os.path.getmtime(os.path.join(folder, f)))
        for name in files:
            with open(os.path.join(folder, name)) as f:
                for line in f:
                    op = json.loads(line)
                    if op[0] == "hset":
                        hashes.setdefault(op[1], {})[op[2]] = op[3]
                    else:
                        strings[op[1]] = op[2]
        return hashes, strings
