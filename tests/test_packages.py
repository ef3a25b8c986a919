"""The library stands without the package for training-data preparation."""

from __future__ import annotations

import subprocess
import sys

BLOCKED = """
import importlib, pkgutil, sys
sys.modules["lodestar.llm"] = None
import lodestar
for found in pkgutil.walk_packages(lodestar.__path__, "lodestar."):
    if not found.name.startswith("lodestar.llm"):
        importlib.import_module(found.name)
"""


def test_no_module_needs_the_corpus_package():
    subprocess.run([sys.executable, "-c", BLOCKED], check=True, timeout=120)
