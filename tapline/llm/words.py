"""Splitting text the way a SentencePiece BPE vocabulary allows it to be split."""

from __future__ import annotations

import re

SPACE = "▁"  # stands for a space inside pieces

# A pre-token: a run of spaces and the characters up to the next space. No piece of the
# vocabularies used here holds a space after another character, so no merge crosses the
# border between two pre-tokens and each can be encoded by itself.
PRE_TOKEN = re.compile(" +[^ ]*")


def pre_tokens(text: str) -> list[str]:
    """The pre-tokens of a text, the first one with the space that the encoder puts before
    every text. An empty text has none."""
    return PRE_TOKEN.findall(" " + text.replace(SPACE, " ")) if text else []


def check_borders(pieces: list[str]) -> None:
    """Raise if some piece spans two pre-tokens, which rules out encoding them one by one."""
    crossing = [p for p in pieces if re.search(f"[^{SPACE}]{SPACE}", p)]
    if crossing:
        raise ValueError(f"pieces that span words are not supported: {crossing[:3]}")
