"""Path resolution for the vocabulary files of public tokenizers."""

import os
from pathlib import Path


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in a local folder, by default ``TOKENIZER_DIR``.

    Only the driver reads the file. Its contents are sent to the executors.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)
