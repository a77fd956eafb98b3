"""Load the public tokenizer files used by the jobs. They are read on the driver, so executors need no copy."""

import os
from pathlib import Path

from rollbook.llm.lattice import PieceVocabulary
from rollbook.llm.tokenizing import WordEncoder

END_OF_DOCUMENT = 2


def load_training_encoder(directory: str | None = None) -> WordEncoder:
    """Load the tokenizer used for training sequences."""
    return WordEncoder(resolve_vocabulary_path("word_bpe_49k.json", directory))


def load_language_vocabulary(directory: str | None = None) -> PieceVocabulary:
    """Load the SentencePiece vocabulary used for language identification."""
    return PieceVocabulary.from_sentencepiece(
        resolve_vocabulary_path("piece_bpe_32k.model", directory)
    )


def resolve_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR.")
    return Path(directory) / name
