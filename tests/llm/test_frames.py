"""Tests for serialization of the objects that operators broadcast to executors."""

from __future__ import annotations

import pickle
import subprocess
import sys
from unittest import mock

import numpy as np

from marketlayers.llm.frames import broadcast_by_value
from marketlayers.llm.words import HashSet

WORKER_SCRIPT = """
import pickle, sys
sys.modules["marketlayers"] = None
entries = pickle.load(sys.stdin.buffer)
print(entries.find(entries.hashes)[1])
"""


def test_broadcast_object_works_when_package_is_not_importable():
    session = mock.Mock(**{"sparkContext.broadcast": pickle.dumps})
    payload = broadcast_by_value(session, HashSet(np.array([9, 4], np.uint64)))
    assert (
        subprocess.check_output(
            [sys.executable, "-c", WORKER_SCRIPT], input=payload
        ).strip()
        == b"[1 0]"
    )
