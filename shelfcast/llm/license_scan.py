"""Licence notices and identifier tags in whole texts.

An Aho-Corasick automaton finds all phrases in one pass over a text's words, so the
cost doesn't depend on how many phrases there are. Where it finds an identifier tag
(``SPDX-License-Identifier:``), the expression after it is parsed by the shunting-yard
method and evaluated: ``or`` leaves a choice and takes the least restrictive side, ``and``
takes the most restrictive, and ``with`` names an exception that halves the restriction.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.text import slices
from shelfcast.sources.tables import table_path

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: More notices that are reported as labels but aren't counted.
NOTICES = {
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "creative commons attribution": "cc-by",
    "public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
#: How much each family restricts use, from 0 to 1; families that aren't listed count as 1.
RESTRICTION = {"public-domain": 0.1, "mit": 0.2, "bsd": 0.2, "apache": 0.3, "cc-by": 0.4, "mpl": 0.5, "lgpl": 0.6, "gpl": 0.8}

_TAG = "spdx license identifier"
_TAGGED = re.compile(r"spdx-license-identifier\s*:([^\n]*)", re.IGNORECASE)
_PART = re.compile(r"[()]|[A-Za-z0-9.+-]+")
_BINDS = {"or": 1, "and": 2, "with": 3}
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

FOUND = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels array<string>, labels array<string>, score double"


def family(identifier: str) -> str:
    """``gpl`` for ``GPL-3.0-only``, and so on; an unknown identifier stands for itself."""
    name = identifier.lower()
    return next((f for f in RESTRICTION if name == f or name.startswith(f + "-")), name)


def evaluate(expression: str) -> tuple[list[str], float]:
    """The licence families of an expression and how much they restrict together.

    Reading ends where the expression stops making sense; what came before counts.
    """
    operands: list[tuple[list[str], float]] = []
    operators: list[str] = []

    def apply() -> None:
        operator = operators.pop()
        (right, b), (left, a) = operands.pop(), operands.pop()
        if operator == "with":
            operands.append((left, a / 2))
        else:
            operands.append((left + right, min(a, b) if operator == "or" else max(a, b)))

    wants_operand = True
    for part in _PART.findall(expression):
        word = part.lower()
        if wants_operand == (word in _BINDS or word == ")"):
            break
        if word == "(":
            operators.append(word)
        elif word == ")":
            while operators and operators[-1] != "(":
                apply()
            if not operators:
                break
            operators.pop()
        elif word in _BINDS:
            while operators and _BINDS.get(operators[-1], 0) >= _BINDS[word]:
                apply()
            operators.append(word)
            wants_operand = True
        else:
            name = family(part)
            operands.append(([name], RESTRICTION.get(name, 1.0)))
            wants_operand = False
    if wants_operand:  # an operator or bracket that nothing follows
        while operators and operators[-1] == "(":
            operators.pop()
        operators = operators[:-1]
    while operators:
        if operators[-1] == "(":
            operators.pop()
        else:
            apply()
    return operands[-1] if operands else ([], 0.0)


def find_licences(docs: DataFrame, phrases: dict[str, str], notices: dict[str, str], text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Licences named in each text, as `FOUND`.

    Words are runs of letters, digits and characters beyond ASCII, lower-cased (A-Z).
    ``n_base`` counts the places where the words of one of ``phrases`` stand in a row, and
    ``first_word`` and ``last_word`` are the first and last word at which one starts. ``labels``
    adds those of ``notices`` and of identifier tags. ``score`` is the restriction of all
    that was found together, 0 if nothing was. A null text has no words.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for phrase in {**notices, **phrases, _TAG: ""}:
            automaton.add_word(f" {phrase} ", phrase)
        automaton.make_automaton()
        for batch in slices(batches, "text"):
            rows = [_found(automaton, body or "", phrases, notices) for body in batch["text"].to_pylist()]
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, kinds))], names=names)

    names = [part.split()[0] for part in FOUND.split(", ")]
    kinds = [pa.int64()] * 4 + [pa.list_(pa.string())] * 2 + [pa.float64()]
    return docs.selectExpr(f"`{doc_id}` AS doc_id", f"`{text}` AS text").mapInArrow(scan, FOUND)


def _found(automaton: ahocorasick.Automaton, text: str, phrases: dict[str, str], notices: dict[str, str]) -> tuple:
    words = b" ".join(text.encode().translate(_PLAIN).split()).decode()
    padded = f" {words} "
    hits = [(end - len(phrase) - 1, phrase) for end, phrase in automaton.iter(padded)]
    starts = [at for at, phrase in hits if phrase in phrases]
    word_at = lambda at: padded.count(" ", 0, at)
    base = {phrases[phrase] for _, phrase in hits if phrase in phrases}
    named = base | {notices[phrase] for _, phrase in hits if phrase in notices}
    scores = [RESTRICTION.get(name, 1.0) for name in named]
    if any(phrase == _TAG for _, phrase in hits):
        for labels, score in map(evaluate, _TAGGED.findall(text)):
            named |= set(labels)
            scores.append(score)
    first, last = (word_at(min(starts)), word_at(max(starts))) if starts else (None, None)
    return words.count(" ") + bool(words), len(starts), first, last, sorted(base), sorted(named), max(scores, default=0.0)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = find_licences(docs, PHRASES, NOTICES)
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})
