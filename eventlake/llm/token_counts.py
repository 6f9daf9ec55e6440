"""Count byte-level byte-pair encoding (BPE) tokens without materializing them.

Each pre-tokenized piece starts as a linked list of bytes. A heap supplies the adjacent pair with
the lowest merge rank until none remain; the token count is the number of bytes minus the number of
merges. This takes O(n log n) time even for a single very long word.
"""

import heapq
import json
import sys
import unicodedata
from pathlib import Path

import regex
from pyspark.sql import DataFrame
from tokenizers import Regex, pre_tokenizers

from eventlake.llm.rows import sections, with_text_columns

# Byte-level pre-tokenization pattern. Merges cannot cross the boundaries between its pieces.
_PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Bytes that map to themselves in the vocabulary. The rest map to U+0100 and up, in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_PIECE_CACHE_SIZE = 500_000
_MAX_CACHED_PIECE_LENGTH = 64
_NO_SYMBOL = -1


class TokenCounter:
    """Token counter that matches the ``tokenizers`` library for the byte-level BPE at ``path``.

    An added token, such as ``<|endoftext|>``, counts as one token wherever it appears. No special
    tokens are prepended or appended. The file is read once, by the process that creates the counter.
    """

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        vocab = config["model"]["vocab"]
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        byte_to_char = {
            byte: chr(0x100 + index) for index, byte in enumerate(non_printable)
        }
        self._symbols = [
            vocab[byte_to_char.get(byte, chr(byte))] for byte in range(256)
        ]
        self._ranks: dict[tuple[int, int], int] = {}
        self._merged: list[int] = []
        for rank, merge in enumerate(config["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._ranks[vocab[left], vocab[right]] = rank
            self._merged.append(vocab[left + right])
        added_tokens = sorted(
            (token["content"].encode() for token in config["added_tokens"]), key=len
        )
        self._added = regex.compile(
            b"|".join(map(regex.escape, reversed(added_tokens))) or b"(?!)"
        )
        self._piece = regex.compile(_PRETOKENIZER_PATTERN)
        alnum_chars = regex.findall(
            r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
        )
        self._recent_characters = {
            char for char in alnum_chars if unicodedata.category(char) == "Cn"
        }
        self._counts: dict[str, int] = {}

    def count(self, text: bytes) -> int:
        """Return the number of tokens in a UTF-8 text."""
        parts = self._added.split(text)
        total = len(parts) - 1
        get_cached_count = self._counts.get
        for section in (section for part in parts for section in sections(part)):
            pieces = self._pieces(section.decode(errors="replace"))
            total += sum(
                [get_cached_count(piece) or self._learn(piece) for piece in pieces]
            )
        return total

    def _pieces(self, text: str) -> list[str]:
        if text.isascii() or self._recent_characters.isdisjoint(text):
            return self._piece.findall(text)
        # Support for recent Unicode characters varies, so use the library's slower pre-tokenizer.
        pre_tokenizer = pre_tokenizers.Split(Regex(_PRETOKENIZER_PATTERN), "isolated")
        return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]

    def _learn(self, piece: str) -> int:
        data = piece.encode()
        count = len(data) - self._merges(data)
        if len(self._counts) >= _PIECE_CACHE_SIZE:
            self._counts.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self._counts[piece] = count
        return count

    def _merges(self, data: bytes) -> int:
        """Count the BPE merges applied to one piece, breaking ties by the leftmost pair."""
        get_rank = self._ranks.get
        merged_ids = self._merged
        # One sentinel node both follows the last node and, at index -1, precedes the first.
        symbols = [*map(self._symbols.__getitem__, data), _NO_SYMBOL]
        next_nodes = list(range(1, len(data) + 2))
        prev_nodes = list(range(-1, len(data)))
        ranks = map(get_rank, zip(symbols, symbols[1:]))
        heap = [(rank, node) for node, rank in enumerate(ranks) if rank is not None]
        heapq.heapify(heap)
        num_merges = 0
        while heap:
            rank, node = heapq.heappop(heap)
            right_node = next_nodes[node]
            if get_rank((symbols[node], symbols[right_node])) != rank:
                continue
            num_merges += 1
            symbols[node] = symbol = merged_ids[rank]
            symbols[right_node] = _NO_SYMBOL
            next_nodes[node] = next_node = next_nodes[right_node]
            prev_nodes[next_node] = node
            prev_node = prev_nodes[node]
            if (rank := get_rank((symbols[prev_node], symbol))) is not None:
                heapq.heappush(heap, (rank, prev_node))
            if (rank := get_rank((symbol, symbols[next_node]))) is not None:
                heapq.heappush(heap, (rank, node))
        return num_merges


def count_tokens(
    documents: DataFrame, tokenizer_path: str, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, each full text's token count using the tokenizer at ``tokenizer_path``.

    Null texts have zero tokens, and invalid UTF-8 is counted as the replacement character.
    Duplicate rows are preserved, and an existing ``n_tokens`` column is replaced.
    """
    counter = TokenCounter(tokenizer_path)
    return with_text_columns(
        documents,
        text,
        lambda texts: [list(map(counter.count, texts))],
        "n_tokens bigint",
    )


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(any(map(token.get, token_options)) for token in config["added_tokens"])
    ):
        raise ValueError(
            "only a plain byte-level BPE, without normaliser or affixes, is supported"
        )
