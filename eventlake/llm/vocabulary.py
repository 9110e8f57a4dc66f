"""Reading byte-level BPE vocabularies in the JSON form of the ``tokenizers`` library."""

from __future__ import annotations

import json
import re

# Splits a text into the pieces that are merged one by one.
PIECE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Blocks whose characters have had the same class (letter, number, space) in every
# Unicode version that current libraries carry.  Texts with others go to the
# ``tokenizers`` library itself, whose tables decide how they are split.
_SETTLED = re.compile(
    "[\u0000-ԯא-תؠ-ۿऄ-हก-ฺḀ-ỿ -⁤₠-₿"
    "℀-⯿　-ヿ一-龥가-힣！-～\U0001f300-\U0001f64f]*"
)


LONG_SPACE = 100_000  # white space in one run that the merging encoder may refuse


def is_settled(text: str) -> bool:
    """Whether the merging encoder splits the text as the library does, and can."""
    if len(text) > LONG_SPACE and any(m.end() - m.start() > LONG_SPACE for m in re.finditer(r"\s+", text)):
        return False
    return text.isascii() or _SETTLED.fullmatch(text) is not None


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids of all byte strings, and ids of the special tokens, of a vocabulary file."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = byte_letters()
    tokens = {
        bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special
    }
    return tokens, special


def merging_encoder(path: str):
    """A ``tiktoken`` encoding with the merges and special tokens of a vocabulary file."""
    import tiktoken

    tokens, special = read_vocabulary(path)
    return tiktoken.Encoding("corpus", pat_str=PIECE_PATTERN, mergeable_ranks=tokens, special_tokens=special)


def library_encoder(path: str):
    """The ``tokenizers`` library's own encoder, without truncation or padding."""
    import tokenizers

    full = tokenizers.Tokenizer.from_file(path)
    full.no_truncation()
    full.no_padding()
    return lambda text: full.encode(text, add_special_tokens=False).ids
