"""Finding credentials in texts: fixed patterns, and literals assigned to sensitive names.

A lexer reads source code, configuration and markup into tokens, and a parser reads assignments from
them: each gives the literals and names of its value to its target. Names pass on what they are set to,
wherever in the text that happens. A literal counts as a secret if one of the names it reaches is
sensitive enough and it looks random enough. All of it takes time in proportion to the text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stewardry.llm.rows import pack, unpack

KINDS = ("assign", "access", "hex", "literal")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")

# No part of a token is ever read twice, so that the lexer can't be slowed down by what it reads. An
# apostrophe inside a word opens no string.
_TOKEN = re.compile(
    r"""(?P<string>[rbuf]{0,2}(?:\"{3}[\s\S]*?\"{3}|"(?:[^"\\\n]|\\.)*+")|(?<!\w)[rbuf]{0,2}(?:'{3}[\s\S]*?'{3}|'(?:[^'\\\n]|\\.)*+')|`(?:[^`\\]|\\.)*+`)
    |(?P<escape>\\[\s\S])
    |(?P<word>\$\{\w++\}|[\w$/][\w$./+-]*+(?:::[\w$]++)*+)
    |(?P<compare>[=!]==?|[<>]=)
    |(?P<set>:=|=>|[:=])
    |(?P<mark>\S|\n)""",
    re.ASCII | re.IGNORECASE | re.VERBOSE,
)
_QUOTES = re.compile(r"""[rbuf]{0,2}("{3}|'{3}|["'`])""", re.IGNORECASE)
_PADDING = re.compile(r"={1,2}(?![\w+/=.\"'$-])", re.ASCII)
_ELEMENT = re.compile(r"<([A-Za-z][\w:.-]*+)(?:\s[^<>]*+)?>\s*+([^<\s]++)\s*+</", re.ASCII)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

#: How strongly a name marks a secret, from 0 to 1, if it holds this anywhere.
SENSITIVE_PARTS = {"password": 1.0, "passwd": 1.0, "secret": 1.0, "apikey": 1.0, "api_key": 1.0, "api-key": 1.0, "credential": 0.9}
#: The same for whole words of a name, as in ``auth_header`` or ``authHeader``.
SENSITIVE_WORDS = {"pwd": 0.9, "pass": 0.9, "token": 0.9, "tokens": 0.9, "private": 0.7, "auth": 0.6, "key": 0.5}
#: Texts without any of these hold no sensitive name, so their assignments needn't be read.
_HINT = re.compile("|".join(sorted({*SENSITIVE_PARTS, *SENSITIVE_WORDS})), re.IGNORECASE)

Span = tuple[int, int]


class Token(NamedTuple):
    kind: str
    start: int
    end: int


class Assignments:
    """What the names of one text are set to."""

    def __init__(self, text: str):
        self.text = text
        self.literals: dict[str, list[Span]] = defaultdict(list)
        self.names: dict[str, list[Span]] = defaultdict(list)
        self.values: dict[Span, str] = {}
        #: Names beside the value of a typed declaration may be types, which many literals share.
        self.types: dict[str, list[Span]] = defaultdict(list)
        inner = [(0, len(text))]
        while inner:
            inner += self._read(*inner.pop())
        for element in _ELEMENT.finditer(text):
            self._set(element[1], [element.span(2)], [])

    def _inside(self, token: Token) -> Span:
        """Where the content of a string lies."""
        quotes = _QUOTES.match(self.text, token.start)
        return quotes.end(), token.end - len(quotes[1])

    def _set(self, target: str, literals: list[Span], names: list[Span]) -> None:
        self.literals[target] += literals
        self.names[target] += names

    def _read(self, start: int, end: int) -> list[Span]:
        """Read the assignments of a stretch of text; gives back the strings that may hold more."""
        tokens = [Token(m.lastgroup, m.start(), m.end()) for m in _TOKEN.finditer(self.text, start, end)]
        typed, typed_until = None, -1
        for at, token in enumerate(tokens):
            if token.kind != "set":
                continue
            target = self._target(tokens, at)
            literals, names, stop = self._value(tokens, at + 1, end)
            if typed and typed_until == at:
                self._set(typed, literals, names)
                if target:
                    self.types[target] += literals + names
            elif target:
                self._set(target, literals, names)
            typed = None
            if self.text[token.start] == ":" and target:
                # What follows a colon may be a type, with the value behind an equals sign.
                while stop < len(tokens) and tokens[stop].kind in ("word", "mark") and self.text[tokens[stop].start] not in ";{}\n":
                    stop += 1
                if stop < len(tokens) and self.text[tokens[stop].start : tokens[stop].end] == "=" and not literals:
                    typed, typed_until = target, stop
        return [inside for t in tokens if t.kind == "string" for inside in [self._inside(t)] if re.search("[:=]", self.text[slice(*inside)])]

    def _target(self, tokens: list[Token], at: int) -> str | None:
        """The name before an operator: a word, or a string as in ``"name": ...`` and ``x["name"] = ...``."""
        at -= 1
        while at >= 0 and tokens[at].kind == "mark" and self.text[tokens[at].start] in "]?!":
            at -= 1
        if at < 0 or tokens[at].kind not in ("word", "string"):
            return None
        a, b = self._inside(tokens[at]) if tokens[at].kind == "string" else tokens[at][1:]
        return _plain(self.text[a:b])

    def _value(self, tokens: list[Token], at: int, limit: int) -> tuple[list[Span], list[Span], int]:
        """Literals and names of the expression that begins here, and the token after it.

        Strings that are joined count as one literal. Each argument of a call counts, and one that an
        earlier argument names, as in ``getenv("NAME", "default")``, goes to that name as well.
        """
        literals: list[Span] = []
        names: list[Span] = []
        joined: list[Span] = []
        depth, open_, first = 0, True, at

        def close() -> None:
            if joined:
                span = joined[0][0], joined[-1][1]
                self.values[span] = "".join(self.text[a:b] for a, b in joined)
                for a, b in literals[:1] if depth else ():
                    self.literals[_plain(self.text[a:b])].append(span)
                literals.append(span)
                joined.clear()

        while at < len(tokens) and tokens[at].kind != "set":
            token, mark = tokens[at], self.text[tokens[at].start]
            if token.kind == "string":
                if not open_ and not joined:
                    break
                joined.append(self._inside(token))
                open_ = False
            elif token.kind == "word":
                if not open_:
                    break
                close()
                end = token.end
                if at == first and re.search(r"\d", self.text[token.start : end]) and (padding := _PADDING.match(self.text, end, limit)):
                    end = padding.end()
                names.append((token.start, end))
                open_ = self.text[token.start : end] in ("new", "await")
            elif mark in "+.&":
                open_ = True
            elif mark in "([":
                close()
                depth, open_ = depth + 1, True
            elif mark in ")]" and depth:
                close()
                depth, open_ = depth - 1, False
            elif mark in ",|?" and (depth or mark != ","):
                close()
                open_ = True
            elif token.kind != "escape" and not (mark == "\n" and (depth or joined and open_)):
                break
            at += 1
        close()
        return literals, names, at

    def found(self, threshold: float) -> list[Span]:
        """Literals that reach a sensitive name, directly or through other names."""
        best: dict[str, float] = {}
        for target in sorted({*self.literals, *self.names}, key=name_score, reverse=True):
            score, reached = name_score(target), [target]
            while reached and score:
                name = reached.pop()
                if name not in best:
                    best[name] = score
                    reached += [_plain(self.text[a:b]) for a, b in self.names.get(name, ())]
        scores: dict[Span, float] = {}
        for spans, score_of in ((self.literals, best.get), (self.types, name_score)):
            for name, own in spans.items():
                for span in own:
                    scores[span] = max(scores.get(span, 0.0), score_of(name) or 0.0)
        for name, own in self.names.items():
            for a, b in own:
                # A word that is never set itself is a literal without quotes.
                if not self.literals.get(_plain(self.text[a:b])):
                    scores[a, b] = max(scores.get((a, b), 0.0), best.get(name, 0.0))
        value = lambda span: self.values.get(span, self.text[slice(*span)])
        return sorted(span for span, score in scores.items() if score >= threshold and score * literal_score(value(span)) >= threshold)


def _plain(name: str) -> str:
    return name.strip("${}").removeprefix("self.").removeprefix("this.")


def name_score(name: str) -> float:
    lower = name.lower()
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    return max([s for part, s in SENSITIVE_PARTS.items() if part in lower] + [SENSITIVE_WORDS.get(word, 0.0) for word in words], default=0.0)


def literal_score(literal: str) -> float:
    """Up to 1 for long literals of many different characters that mix letters and digits."""
    if len(literal) < 8 or re.search(r"\s", literal):
        return 0.0
    mixed = bool(re.search(r"[0-9]", literal)) + bool(re.search(r"[A-Za-z]", literal))
    return min(1.0, len(set(literal)) / 12) * mixed / 2


def assigned_literals(text: str, threshold: float = 0.45) -> list[Span]:
    """Spans of literals that reach a sensitive name; joined strings count from the first to the last one."""
    return Assignments(text).found(threshold) if _HINT.search(text) else []


def secret_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every finding, sorted; ``kind`` is an index of ``KINDS``."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found + [(a, 3, b) for a, b in assigned_literals(text)])


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``secrets``: kind, start and end (code points, exclusive) of each finding in the text.

    An input column of that name is replaced. Null texts count as empty ones.
    """

    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def scan(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for texts in columns:
            yield pa.array([[(KINDS[k], a, b) for a, k, b in secret_spans(text.as_py() or "")] for text in texts], kind)

    scanned = pack(docs, text=text_col).withColumn("secrets", scan(F.col("text")))
    return unpack(scanned, docs.columns, {text_col: F.col("text")}, secrets=F.col("secrets"))
