"""The piece table of a SentencePiece model file, with unigram scores.

A unigram model file holds a log-probability for each piece, used as it is.  Other files
hold merge ranks, all of them whole numbers; there a piece's log-probability follows from
its rank by Zipf's law.  Scores are rounded to 1/1024, so that sums of them are exact.
"""

from __future__ import annotations

import math
import re

from sentencepiece import SentencePieceProcessor

SPACE = "▁"
MARKED_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
#: What an unknown character costs beyond the least likely piece.
UNKNOWN = 10.0


def marked_words(text: str) -> list[str]:
    """The words of a text, each with the blanks before it; no piece reaches across such a boundary."""
    return MARKED_WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []


class Pieces:
    """Pieces by their text, each with its id and score; unknown characters become their bytes."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        given = {i: model.get_score(i) for i in plain}
        if all(s == int(s) for s in given.values()):
            given = {i: -math.log(n + 2) for n, i in enumerate(sorted(plain, key=lambda i: (-given[i], i)))}
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.scores = {p: round(given[i] * 1024) / 1024 for p, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        #: All texts that a piece ends with; those that aren't pieces can't be chosen.
        self.endings = dict.fromkeys((p[i:] for p in self.ids for i in range(len(p))), -math.inf) | self.scores
        self.unknown = min(self.scores.values()) - UNKNOWN
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if crossing := [p for p in self.ids if SPACE in p.lstrip(SPACE)]:
            raise ValueError(f"pieces reach across words: {crossing[:3]}")

    def best_last(self, text: str, end: int, scores: list[float]) -> tuple[float, int]:
        """The best score of ``text[:end]``, given those of shorter prefixes, and where its last piece starts."""
        best, start = -math.inf, end - 1
        for at in range(end - 1, -1, -1):
            score = self.endings.get(text[at:end])
            if score is None:
                break
            if scores[at] + score >= best:
                best, start = scores[at] + score, at
        return (best, start) if best > -math.inf else (scores[end - 1] + self.unknown, end - 1)
