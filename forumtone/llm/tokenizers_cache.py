"""Fast exact use of public tokenizers over many texts.

A byte-level tokenizer never joins a character that isn't white space with
white space behind it.  A text can therefore be cut in front of each run of
white space and the pieces encoded one by one, and as most pieces are words
seen before, a cache of pieces answers for them.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Callable
from functools import lru_cache

#: The characters that Unicode calls white space, as the tokenizers' patterns do.
WHITE_SPACE = r"\t-\r \x85\xa0  -     　"
PIECE = f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+"
PIECES = re.compile(PIECE)

#: Pieces that a worker remembers beside those it was given.
CACHED_PIECES = 600_000
#: These marks stand in a token of their own when they follow a letter.
MARKS = frozenset(".,;:!?")
#: Longer pieces are encoded each time.
CACHED_CHARS = 64


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load(path: str) -> tuple[Callable[[list[str]], list[list[int]]], str | None]:
    """A function that encodes texts, and a special token if texts may be cut into pieces for it.

    Such a token ends whatever stands before it, so that many pieces can be
    encoded as one text.
    """
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: model.encode(texts, num_threads=1), None
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    import json

    import tokenizers

    model = tokenizers.Tokenizer.from_file(path)
    model.no_truncation()
    model.no_padding()
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    before = spec.get("pre_tokenizer") or {}
    cut = (before.get("type") == "ByteLevel" and not before.get("add_prefix_space") and before.get("use_regex", True)
           and not spec.get("normalizer")
           and not any(re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]))
    special = [t["content"] for t in spec["added_tokens"] if t["special"]]
    return lambda texts: [x.ids for x in model.encode_batch_fast(texts, add_special_tokens=False)], special[0] if cut and special else None


#: How byte-level tokenizers split a text before they join bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def _bytes_by_letter() -> dict[str, int]:
    """The letters that stand for bytes in a vocabulary: visible ones for themselves, the others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=4)
def text_encoder(path: str) -> Callable[[str], bytes]:
    """A function from a whole text to its token ids, as little-endian unsigned 32-bit numbers.

    A byte-level tokenizer whose merges make tokens in the order of their ids is
    run by tiktoken, which gives the same ids several times faster.
    """
    encode, cut = load(path)
    if cut:
        import json

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        made = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        plain = not any(model.get(option) for option in ("dropout", "ignore_merges", "byte_fallback", "continuing_subword_prefix", "end_of_word_suffix"))
        if plain and all(a < b for a, b in zip(made, made[1:])):
            import tiktoken

            special = {t["content"]: t["id"] for t in spec["added_tokens"]}
            letters = _bytes_by_letter()
            ranks = {bytes(map(letters.__getitem__, token)): i for token, i in model["vocab"].items() if token not in special}
            fast = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
            return lambda text: fast.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()
    return lambda text: packed(encode([text])[0])


def encode_pieces(path: str, pieces: list[str]) -> list[list[int]]:
    """The ids of each piece, encoded together; pieces that hold the special token are encoded alone."""
    encode, between = load(path)
    plain = [p for p in pieces if between not in p] if between else []
    if len(plain) < len(pieces) or not pieces:
        return encode(pieces)
    ids = encode([between.join(["", *pieces, ""])])[0]
    ends = [i for i, x in enumerate(ids) if x == ids[0]]
    return [ids[a + 1:b] for a, b in zip(ends, ends[1:])]


class PieceCache:
    """What ``value`` makes of each piece's ids, from a table of frequent pieces or from pieces met before.

    The values of neighbouring pieces can be added.
    """

    def __init__(self, path: str, value: Callable[[list[int]], object], frequent: dict | None = None):
        self.path, self.value = path, value
        self.encode, self.cut = load(path)
        self.frequent = {**({m: value(encode_pieces(path, [m])[0]) for m in MARKS} if self.cut else {}), **(frequent or {})}
        self.known = dict(self.frequent)

    def _learn(self, pieces: set[str]) -> dict:
        """The values of unknown pieces.  A mark behind a letter is split off, as most words are known without it."""
        stems = {p: p[:-1] if p[-1] in MARKS and p[-2:-1].isalpha() else p for p in pieces}
        new = [s for s in set(stems.values()) if s not in self.known]
        values = dict(zip(new, map(self.value, encode_pieces(self.path, new))))
        for piece, stem in stems.items():
            if piece is not stem:
                values[piece] = (values[stem] if stem in values else self.known[stem]) + self.frequent[piece[-1]]
        if len(self.known) + len(values) > len(self.frequent) + CACHED_PIECES:
            self.known = dict(self.frequent)
        self.known.update((p, v) for p, v in values.items() if len(p) <= CACHED_CHARS)
        return values

    def values(self, text: str) -> list:
        """The values of a text's pieces, in order."""
        if not self.cut:
            return [self.value(self.encode([text])[0])]
        pieces = PIECES.findall(text)
        found = list(map(self.known.get, pieces))
        if None in found:
            missing = [i for i, v in enumerate(found) if v is None]
            new = self._learn({pieces[i] for i in missing})
            for i in missing:
                found[i] = new[pieces[i]]
        return found


def packed(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit numbers."""
    numbers = array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()
