"""Where the test tables live: TEST_DATA_DIR holds the sf0.001, sf0.01 and sf0.1 folders."""

from __future__ import annotations

import os


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)
