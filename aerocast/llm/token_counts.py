"""Token counts of whole texts under a SentencePiece model, without keeping the tokens."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_BYTES = 4 << 20
KNOWN_PARTS = 1 << 18  # counts of parts remembered in a worker before it starts afresh
SPACE = "▁"  # how the model writes a space
BOUNDARY = re.compile(f"(?<=[^ {SPACE}]) ")


class PartCounter:
    """Counts tokens part by part.

    When no piece of the vocabulary has a space after another character, nothing is ever merged
    across such a place, so a text may be cut there. The cut takes one space away; the model puts it
    back, as it starts every text with one.
    """

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        self.cuts = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces) and self._keeps_spaces()
        self.known: dict[str, int] = {}

    def _keeps_spaces(self) -> bool:
        return self.model.decode(self.model.encode("a  b ")) == "a  b " and self.model.encode(" ") != []

    def parts(self, text: str) -> list[str]:
        if not self.cuts:
            return [text]
        if "  " in text or SPACE in text or text.startswith(" "):
            return BOUNDARY.split(text)
        return text.split(" ")

    def count(self, texts: list[str]) -> list[int]:
        parts = [self.parts(t) if t else [] for t in texts]
        new = set().union(*parts) - self.known.keys()
        if len(self.known) + len(new) > KNOWN_PARTS:
            self.known.clear()
            new = set().union(*parts)
        words = list(new)
        self.known.update(zip(words, map(len, self.model.encode(words, num_threads=1)), strict=True))
        if self.cuts:
            self.known[""] = 1  # what is left of a space at the end of a text
        return [sum(map(self.known.__getitem__, p)) for p in parts]


def token_counter(model_path: str) -> Callable[[Column], Column]:
    """A column function: the number of tokens of each whole text; null counts as empty.

    The model file is read once, here, and travels with the function. Texts are encoded in groups
    of about ``BATCH_BYTES``, whatever the length of single ones.
    """
    with open(model_path, "rb") as f:
        model = f.read()

    @F.pandas_udf("bigint")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PartCounter(model)
        for texts in batches:
            out: list[int] = []
            group: list[str] = []
            held = 0
            for text in texts:
                group.append(text or "")
                held += len(group[-1])
                if held >= BATCH_BYTES:
                    out += counter.count(group)
                    group, held = [], 0
            yield pd.Series(out + counter.count(group), dtype="int64")

    return n_tokens
