"""The pretrained SentencePiece tokenizer shared by token counting, windowing and language models."""

import os
from pathlib import Path

from sentencepiece import SentencePieceProcessor as Tokenizer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_MODEL_FILE = "piece_bpe_32k.model"


def read_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizer from ``path``, defaulting to :data:`DEFAULT_MODEL_FILE` in ``$TOKENIZER_DIR``.

    The tokenizer is serialised with the tasks that use it, so the file is only needed on the driver.
    """
    return Tokenizer(
        model_proto=Path(
            path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_MODEL_FILE)
        ).read_bytes()
    )
