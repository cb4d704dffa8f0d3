"""Loaders for the vocabulary files of public tokenizers.

Files are read on the driver and serialized with the tasks, so executors need no local copy.
"""

import json
import math
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BYTE_LEVEL_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"

# The pre-tokenization regex that a byte-level BPE applies before merging.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path to `filename` in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], filename)


def load_piece_scores(path: str) -> dict[str, float]:
    """Load the log probability of each non-special SentencePiece piece, with spaces decoded.

    A unigram model stores log probabilities. A BPE model stores only merge ranks, which are
    converted using Zipf's law: the n-th piece is 1/n as likely as the first.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = [model.get_score(piece_id) for piece_id in ids]
    if all(score.is_integer() for score in scores):
        ranks = range(1, len(ids) + 1)
        total = sum(1 / rank for rank in ranks)
        scores = [-math.log(rank * total) for rank in ranks]
    return {
        model.id_to_piece(piece_id).replace("▁", " "): score
        for piece_id, score in zip(ids, scores)
    }


class TextEncoder:
    """Encodes text to token ids using a `tokenizers` JSON file, without special tokens.

    Special token strings in the input are encoded as ordinary text, so documents cannot inject them.
    A plain byte-level BPE runs on tiktoken, which produces the same ids several times faster.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._ranks = _byte_level_ranks(json.loads(self._definition))

    def load(self) -> Callable[[str], np.ndarray]:
        """Return a function that encodes a text to token ids. Each task loads its own."""
        if not self._ranks:
            return self._load_general()
        encoding = tiktoken.Encoding(
            "byte_level",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

        def encode(text: str) -> np.ndarray:
            try:
                return encoding.encode_to_numpy(text, disallowed_special=())
            except ValueError:
                # tiktoken's regex engine fails on about a million consecutive spaces.
                return self._load_general()(text)

        return encode

    def _load_general(self) -> Callable[[str], np.ndarray]:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: np.array(
            tokenizer.encode(text, add_special_tokens=False).ids, "uint32"
        )


def _byte_level_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE with ids in merge order, or return None."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    expected_pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        model.get("type") != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or definition["normalizer"]
        or not expected_pre_tokenizer.items() <= pre_tokenizer.items()
        or not all(token["special"] for token in definition["added_tokens"])
    ):
        return None

    # Visible Latin-1 characters map to their own byte; other bytes use code points from U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    char_to_byte = {
        chr(byte): byte for byte in range(256) if byte not in remapped_bytes
    }
    char_to_byte |= {
        chr(256 + index): byte for index, byte in enumerate(remapped_bytes)
    }

    vocab = model["vocab"]
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    if not char_to_byte.keys() <= vocab.keys() or merged_tokens != sorted(
        set(merged_tokens), key=vocab.get
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in [*char_to_byte, *merged_tokens]
    }
