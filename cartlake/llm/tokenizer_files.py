"""Helpers for locating and reading tokenizer definition files."""

import os
from pathlib import Path

# Definitions are broadcast, so their size is capped. The largest published ones are about half this.
MAX_DEFINITION_BYTES = 64 << 20


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of the file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"give the folder that holds {name}, or set TOKENIZER_DIR to it"
        )
    return str(Path(folder) / name)


def read_definition(path: str) -> str:
    """Read a ``tokenizers`` JSON file as a string. The file only needs to exist on the driver."""
    if Path(path).stat().st_size > MAX_DEFINITION_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer definition")
    return Path(path).read_text(encoding="utf-8")
