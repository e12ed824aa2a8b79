"""Every library module imports on its own, without the entry module or run helpers."""

import os
import subprocess
import sys

import quakelake

IMPORT_ALL = """
import importlib, pkgutil, sys
import quakelake
for info in pkgutil.walk_packages(quakelake.__path__, "quakelake."):
    importlib.import_module(info.name)
assert not [name for name in sys.modules if name == "__spark_entry__" or name.split(".")[0] == "_checks"]
"""


def test_library_imports_standalone():
    root = os.path.dirname(os.path.dirname(quakelake.__file__))
    done = subprocess.run([sys.executable, "-c", IMPORT_ALL], cwd=root, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr
