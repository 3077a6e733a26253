"""Chat transcripts as plain text, parsed back into turns by a hidden Markov model.

A transcript is lines of text. Some turns open with a speaker marker such as
``User:``, others with none. The hidden state of a line is who speaks and
whether the line opens a turn. What a line shows is its marker, its length, how
it ends and what kind of line it is. All probabilities are counted from
labelled conversations, and the likeliest states are found by Viterbi.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import ship_package

ROLES = ("system", "user", "assistant")
MARKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "question", "q", "customer", "me"),
    "assistant": ("assistant", "ai", "bot", "answer", "a", "agent", "model"),
}
SAMPLE_CONVERSATIONS = 3000
STATES = [(role, opens) for role in ROLES for opens in (True, False)]

_MARKER = re.compile(r"\s*[#*\[<]*\s*([A-Za-z]{1,12})\s*[\]>*]*\s*:\s*[*]*\s*")
_SPEAKER = {word: role for role, words in MARKERS.items() for word in words}
_WIDTHS = (5, 5, 8, 5)  # number of values of each feature


def marker(line: str) -> tuple[str | None, str]:
    """The role that a line's speaker marker names, if any, and the line without it."""
    found = _MARKER.match(line)
    role = _SPEAKER.get(found[1].lower()) if found else None
    return (role, line[found.end() :]) if role else (None, line)


def line_features(lines: list[str]) -> np.ndarray:
    """Per line: marker, last character, length and kind, as small numbers."""
    out = np.zeros((len(lines), len(_WIDTHS)), np.int64)
    for k, line in enumerate(lines):
        role, text = marker(line)
        text = text.strip()
        out[k] = (
            0 if role is None else 1 + ROLES.index(role),
            0 if not text else 1 + min(3, ".?:".find(text[-1]) % 4),
            min(7, len(text).bit_length() // 2 + (len(text) > 200)),
            4 if k == 0 else 0 if not text else 1 if text[0] in "-*#|`>" else 2 if text[0].isupper() else 3,
        )
    return out


@dataclass
class TranscriptModel:
    first: np.ndarray
    moves: np.ndarray
    shows: list[np.ndarray]

    def roles(self, lines: list[str]) -> list[int]:
        """The likeliest state of every line."""
        seen = line_features(lines)
        emitted = sum(table[:, seen[:, k]] for k, table in enumerate(self.shows)).T
        best, back = self.first + emitted[0], np.zeros((len(lines), len(STATES)), np.int8)
        for k in range(1, len(lines)):
            step = best[:, None] + self.moves
            back[k] = step.argmax(axis=0)
            best = step.max(axis=0) + emitted[k]
        path = [int(best.argmax())]
        for k in range(len(lines) - 1, 0, -1):
            path.append(int(back[k, path[-1]]))
        return path[::-1]


def learn_transcripts(examples: Iterable[tuple[list[str], list[int]]]) -> TranscriptModel:
    """Count states, moves and features in ``(lines, states)`` of labelled transcripts."""
    size = len(STATES)
    first, moves = np.ones(size), np.full((size, size), 0.01)
    shows = [np.full((size, width), 0.1) for width in _WIDTHS]
    for lines, states in examples:
        if not lines:
            continue
        first[states[0]] += 1
        np.add.at(moves, (states[:-1], states[1:]), 1)
        seen = line_features(lines)
        for k, table in enumerate(shows):
            np.add.at(table, (states, seen[:, k]), 1)
    for k, (_, opens) in enumerate(STATES):  # a transcript opens with a turn, and a turn goes on as its own role
        first[k] *= opens
        for j, (role, starts) in enumerate(STATES):
            moves[k, j] *= starts or role == STATES[k][0]
    with np.errstate(divide="ignore"):
        return TranscriptModel(
            np.log(first / first.sum()), np.log(moves / moves.sum(axis=1, keepdims=True)),
            [np.log(table / table.sum(axis=1, keepdims=True)) for table in shows],
        )


def label_lines(turns: list[tuple[str, str]]) -> tuple[list[str], list[int]]:
    """Lines and states of a transcript whose turns ``(role, text)`` are known."""
    lines, states = [], []
    for role, text in turns:
        for k, line in enumerate(text.split("\n")):
            lines.append(line)
            states.append(STATES.index((role, k == 0)))
    return lines, states


def fit_transcripts(labelled: DataFrame) -> TranscriptModel:
    """Learn from about ``SAMPLE_CONVERSATIONS`` rows of ``labelled (id, turns)``.

    ``turns`` is an array of ``(role, text)`` in order, with markers as they are
    written. Conversations with a missing text or an unknown role are not used.
    """
    known = F.forall("turns", lambda turn: turn["role"].isin(*ROLES) & turn["text"].isNotNull())
    usable = labelled.where(F.coalesce(known, F.lit(False)))
    sample = usable.where(F.pmod(F.xxhash64("id"), F.lit(max(1, usable.count()))) < SAMPLE_CONVERSATIONS)
    return learn_transcripts(label_lines([tuple(turn) for turn in row["turns"]]) for row in sample.toLocalIterator())


def parse(model: TranscriptModel, transcript: str) -> list[dict[str, str]]:
    """The turns ``(role, marker, text)`` of a transcript; blank text has none.

    Only a marker that names the role found for the turn is taken off its text.
    The turns' markers and texts, joined by line breaks, are the whole transcript.
    """
    if not transcript.strip():
        return []
    turns: list[dict] = []
    lines = transcript.split("\n")
    for line, state in zip(lines, model.roles(lines), strict=True):
        role, opens = STATES[state]
        if opens or not turns:
            named, text = marker(line)
            text = text if named == role else line
            turns.append({"role": role, "marker": line[: len(line) - len(text)], "text": [text]})
        else:
            turns[-1]["text"].append(line)
    return [turn | {"text": "\n".join(turn["text"])} for turn in turns]


def render(turns: list[dict[str, str]]) -> str:
    """Turns in the canonical form, which :func:`read_back` reads; backslashes and ``<|`` within a text are escaped."""
    return "".join(
        f"<|{t['role']}|>\n{t['text'].replace('\\', '\\\\').replace('<|', '<\\|')}\n<|end|>\n" for t in turns
    )


def read_back(chat: str) -> list[tuple[str, str]]:
    """``(role, text)`` of every turn in the canonical form."""
    found = re.findall(r"<\|(\w+)\|>\n(.*?)\n<\|end\|>\n", chat, re.DOTALL)
    return [(role, re.sub(r"\\([\\|])", r"\1", text)) for role, text in found]


def format_transcripts(docs: DataFrame, model: TranscriptModel, text_col: str = "transcript") -> DataFrame:
    """``docs`` with ``turns`` and ``chat``, replacing columns so named.

    ``turns`` is an array of ``(role, marker, text)``, ``chat`` the canonical
    rendering of roles and texts. A null or blank transcript has no turns and an empty chat.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("struct<turns: array<struct<role: string, marker: string, text: string>>, chat: string>")
    def convert(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            turns = parse(model, text.as_py() or "")
            rows.append({"turns": turns, "chat": render(turns)})
        turn = pa.struct([("role", pa.string()), ("marker", pa.string()), ("text", pa.string())])
        return pa.array(rows, pa.struct([("turns", pa.list_(turn)), ("chat", pa.string())]))

    found: Column = F.col("_parsed")
    return docs.withColumn("_parsed", convert(text_col)).withColumns({"turns": found["turns"], "chat": found["chat"]}).drop(
        "_parsed"
    )
