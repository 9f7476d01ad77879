"""Reads tokenizer definitions on Spark's driver, from where they are sent to the tasks."""

from __future__ import annotations

import os
from pathlib import Path


def read_tokenizer(name: str, path: str | None = None) -> str:
    """The JSON definition at `path`, or that of file `name` in the folder TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], name)).read_text(encoding="utf-8")
