"""BPE vocabularies for token counting: pre-tokenization, initial symbols and merge ranks."""

from __future__ import annotations

import base64
import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import regex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer

# Default pre-tokenization regex for byte-level tokenizers.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# SentencePiece encodes a space as this character.
SPACE = "▁"


class PieceVocabulary:
    """A SentencePiece BPE model with byte fallback. The library is only used to load it and normalize text."""

    def __init__(self, model: bytes):
        self._model = model = SentencePieceProcessor(model_proto=model)
        ids = range(model.get_piece_size())
        normal_ids = [
            i
            for i in ids
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
        ]
        self._ranks = {model.id_to_piece(i): -model.get_score(i) for i in normal_ids}
        if (
            not any(map(model.is_byte, ids))
            or any(map(model.is_unused, ids))
            or not self._is_built_by_merges()
        ):
            raise ValueError("only plain BPE models with byte fallback can be counted")
        self._chunk = _chunk_pattern(self._ranks)

    def _is_built_by_merges(self) -> bool:
        ranks = self._ranks
        return all(rank.is_integer() for rank in ranks.values()) and all(
            len(piece) == 1
            or any(
                piece[:i] in ranks and piece[i:] in ranks for i in range(1, len(piece))
            )
            for piece in ranks
        )

    def chunks(self, text: str) -> list[str]:
        """Normalize the text and split it at boundaries that no piece can span."""
        return self._chunk.findall(self._model.normalize(text))

    def symbols(self, chunk: str) -> list[str | None]:
        """Split a chunk into characters. An out-of-vocabulary character becomes one unmergeable None per byte."""
        return [
            symbol
            for c in chunk
            for symbol in (c if c in self._ranks else [None] * len(c.encode()))
        ]

    def rank(self, left: str, right: str) -> float | None:
        return self._ranks.get(left + right)


def _chunk_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Build a regex that splits before spaces and around words, so trailing punctuation doesn't alter a word's chunk.

    Word characters are the connected component of "e" in the graph of characters that are adjacent within a piece,
    so no piece spans a word boundary.
    """
    adjacency = defaultdict(set)
    for left, right in {
        pair for piece in pieces for pair in pairwise(piece.lstrip(SPACE))
    }:
        adjacency[left].add(right)
        adjacency[right].add(left)
    if SPACE in adjacency:
        return re.compile(".+", re.DOTALL)
    word_chars, frontier = set(), {"e"}
    while frontier:
        word_chars |= frontier
        frontier = {
            neighbor for char in frontier for neighbor in adjacency[char]
        } - word_chars
    char_class = re.escape("".join(sorted(word_chars)))
    return re.compile(f"{SPACE}*(?:[{char_class}]+|[^{SPACE}{char_class}]+)|{SPACE}+")


class ByteVocabulary:
    """A byte-level BPE model. Each string in ``added_tokens`` is a single token wherever it occurs.

    Some models apply a ``normalizer`` first and append an ``end_of_word_suffix`` to the last byte of each chunk.
    """

    def __init__(
        self,
        pair_ranks: dict[tuple[bytes, bytes], int],
        pattern: str,
        added_tokens: frozenset[str] = frozenset(),
        normalizer: Normalizer | None = None,
        end_of_word_suffix: bytes = b"",
    ):
        self._ranks = pair_ranks
        self._pattern = regex.compile(pattern)
        self._added = added_tokens
        self._normalizer = normalizer
        self._word_end = end_of_word_suffix
        if self._pattern.groups:
            raise ValueError(
                "the pattern that cuts a text must have no capturing group"
            )
        longest_first = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({longest_first or '(?!)'})")

    def chunks(self, text: str) -> Iterator[str]:
        for part in self._added_pattern.split(text):
            if part in self._added:
                yield part
            else:
                yield from self._pattern.findall(
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )

    def symbols(self, chunk: str) -> list[bytes | None]:
        if chunk in self._added:
            return [None]
        symbols = [byte.to_bytes() for byte in chunk.encode()]
        return symbols[:-1] + [last + self._word_end for last in symbols[-1:]]

    def rank(self, left: bytes, right: bytes) -> int | None:
        return self._ranks.get((left, right))


Vocabulary = PieceVocabulary | ByteVocabulary


def load_vocabulary(path: str, pattern: str = BYTE_LEVEL_PATTERN) -> Vocabulary:
    """Load a SentencePiece ``.model``, a byte-level ``.json`` or a ``.tiktoken`` rank file (which needs ``pattern``).

    The file is only needed on the submitting machine. Raises ``ValueError`` for unsupported model types, which would
    produce incorrect token counts.
    """
    file = Path(path)
    if file.suffix == ".model":
        return PieceVocabulary(file.read_bytes())
    if file.suffix == ".json":
        return _from_merge_list(file.read_bytes())
    if file.suffix == ".tiktoken":
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(str.split, file.read_text().splitlines())
        }
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        return ByteVocabulary(
            {(a, b): rank for a, b, rank in splits if a in ranks and b in ranks},
            pattern,
        )
    raise ValueError(f"unknown kind of tokenizer file: {file.name}")


def _from_merge_list(content: bytes) -> ByteVocabulary:
    config = json.loads(content)
    model = config["model"]
    added_tokens = config["added_tokens"]
    if model["type"] != "BPE" or any(
        map(model.get, ("ignore_merges", "dropout", "continuing_subword_prefix"))
    ):
        raise ValueError(
            "only BPE models that always apply their merges, without prefixes, can be counted"
        )
    normalizer = config["normalizer"] and Tokenizer.from_buffer(content).normalizer
    unsupported_flags = [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if normalizer else []),
    ]
    if any(token[flag] for token in added_tokens for flag in unsupported_flags):
        raise ValueError(
            "only added tokens that match exactly as they are written can be counted"
        )

    # Printable Latin-1 characters encode their own byte value; the remaining bytes map to code points from 256 up.
    printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(
        enumerate(sorted(set(range(256)) - set(printable_bytes)), start=256)
    )
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return ByteVocabulary(
        {
            tuple(part.translate(byte_decoder).encode("latin-1") for part in pair): i
            for i, pair in enumerate(pairs)
        },
        _get_pre_tokenizer_pattern(config["pre_tokenizer"]),
        frozenset(token["content"] for token in added_tokens),
        normalizer,
        (model.get("end_of_word_suffix") or "").encode(),
    )


def _get_pre_tokenizer_pattern(pre_tokenizer: dict | None) -> str:
    match pre_tokenizer:
        case {"type": "ByteLevel", "add_prefix_space": False} if pre_tokenizer.get(
            "use_regex", True
        ):
            return BYTE_LEVEL_PATTERN
        case {
            "pretokenizers": [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        }:
            return pattern
    raise ValueError(
        "only byte-level models that cut a text by one pattern can be counted"
    )
