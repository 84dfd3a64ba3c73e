"""Licences in texts, found by templates with optional and replaceable wording.

A template is plain text with the markup that licence lists use:

- ``<<beginOptional>>`` and ``<<endOptional>>`` enclose words that may be missing;
- ``<<var;name="holder";match=".{1,20}">>`` stands for 1 to 20 words of any kind
  (``.+``: 1 to 50, ``.*``: 0 to 50), and ``match="this file|this work"`` for one of
  several wordings.

All other words must stand in the text, in order, with nothing between them. Case of
A-Z, punctuation and white space don't matter. The templates together become one
automaton over words, which starts wherever a template can begin.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigrove.llm.license_templates import PHRASES, TEXTS, Template
from trigrove.llm.words import words_of

MOST_WORDS = 50
MAX_STATES = 20_000
MARKUP = re.compile(r"<<(\w+)((?:;[^<>]*)?)>>")
ANY_WORDS = re.compile(r"\.(?:([+*])|\{(\d+),(\d+)\})")

FOUND = "n_words long, n_license_words long, places array<struct<license:string,template:string,start:long,length:long>>"
FOUND_TYPE = pa.list_(pa.struct([("license", pa.string()), ("template", pa.string()), ("start", pa.int64()), ("length", pa.int64())]))


class State:
    """Where the templates may be after some words."""

    __slots__ = ("ends", "next", "points")

    def __init__(self, points: frozenset[int], ends: tuple[int, ...]):
        self.points, self.ends, self.next = points, ends, {}


class Automaton:
    """Finds the places of several templates in a list of words."""

    def __init__(self, templates: Sequence[Template]):
        self.templates = list(templates)
        self.edges: list[list[tuple[bytes | None, int]]] = []
        self.skips: list[list[int]] = []
        self.ends: dict[int, int] = {}
        starts = []
        for number, template in enumerate(self.templates):
            starts.append(self._point())
            self.ends[self._compile(template.text, starts[-1])] = number
        self.words = {w: w for edges in self.edges for w, _ in edges if w is not None}
        self.states: dict[frozenset[int], State] = {}
        self.first = self._state(starts)
        if self.first.ends:
            raise ValueError(f"template without mandatory words: {self.templates[self.first.ends[0]].name}")
        edges = [e for p in self.first.points for e in self.edges[p]]
        if any(w is None for w, _ in edges):
            raise ValueError("a template can't begin with replaceable words")
        self.firsts = frozenset(w for w, _ in edges)

    def _point(self) -> int:
        self.edges.append([])
        self.skips.append([])
        return len(self.edges) - 1

    def _follow(self, at: int, words: Sequence[bytes | None]) -> int:
        """Adds a path of words from ``at`` (None: any word) and returns its end."""
        for word in words:
            to = self._point()
            self.edges[at].append((word, to))
            at = to
        return at

    def _replaceable(self, at: int, match: str) -> int:
        end = self._point()
        if any_words := ANY_WORDS.fullmatch(match):
            sign, least, most = any_words.groups()
            least, most = (int(sign == "+"), MOST_WORDS) if sign else (int(least), int(most))
            for _ in range(least):
                at = self._follow(at, [None])
            self.skips[at].append(end)
            for _ in range(most - least):
                at = self._follow(at, [None])
                self.skips[at].append(end)
        else:
            for wording in match.split("|"):
                self.skips[self._follow(at, words_of(wording))].append(end)
        return end

    def _compile(self, text: str, at: int) -> int:
        opened, done = [], 0
        for mark in MARKUP.finditer(text):
            at = self._follow(at, words_of(text[done : mark.start()]))
            done = mark.end()
            if mark[1] == "beginOptional":
                opened.append(at)
            elif mark[1] == "endOptional" and opened:
                to = self._point()
                self.skips[at].append(to)
                self.skips[opened.pop()].append(to)
                at = to
            elif mark[1] == "var" and (match := re.search(r';match="([^"]*)"', mark[2])):
                at = self._replaceable(at, match[1])
            else:
                raise ValueError(f"unexpected markup {mark[0]}")
        if opened:
            raise ValueError("<<beginOptional>> without <<endOptional>>")
        return self._follow(at, words_of(text[done:]))

    def _state(self, points: Sequence[int]) -> State:
        reached, todo = set(points), list(points)
        while todo:
            new = [p for p in self.skips[todo.pop()] if p not in reached]
            reached.update(new)
            todo += new
        key = frozenset(reached)
        if key not in self.states:
            self.states[key] = State(key, tuple(sorted(self.ends[p] for p in key if p in self.ends)))
        return self.states[key]

    def _step(self, state: State, word: bytes | None) -> State | None:
        """The state after ``word`` (None: a word that no template has)."""
        if word not in state.next:
            points = [to for p in state.points for w, to in self.edges[p] if w is None or w == word]
            if len(self.states) > MAX_STATES:
                # States are found again when they are needed.
                self.states = {}
                self.first.next.clear()
            state.next[word] = self._state(points) if points else None
        return state.next[word]

    def find(self, words: list[bytes]) -> list[tuple[int, int, int]]:
        """Number of the template, start and length of each place, by start. Of places
        of one template within each other, the longest counts."""
        found, last = [], {}
        if self.firsts.isdisjoint(words):
            return found
        for start in [i for i, w in enumerate(words) if w in self.firsts]:
            state, at, ends = self.first, start, {}
            while at < len(words) and (state := self._step(state, self.words.get(words[at]))):
                at += 1
                for number in state.ends:
                    ends[number] = at
            for number, end in sorted(ends.items()):
                if end > last.get(number, 0):
                    found.append((number, start, end - start))
                    last[number] = end
        return found


def find_licenses(
    docs: DataFrame, templates: Sequence[Template] = PHRASES + TEXTS, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_license_words`` (words
    within a place) and ``places``: the licence, template, first word (counted from 0)
    and number of words of each, by start.

    Words are runs of ASCII letters, digits and characters beyond ASCII. Null and empty
    texts have none. Keys may be null or repeat; other columns are left out.
    """
    templates = tuple(templates)
    Automaton(templates)  # reports mistakes in the markup at once

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(templates)
        for batch in batches:
            rows = []
            for value in batch[1].cast(pa.binary()):
                words = words_of(value.as_py() or b"")
                places, covered, end = [], 0, 0
                for number, start, length in automaton.find(words):
                    places.append((templates[number].license, templates[number].name, start, length))
                    covered += max(0, start + length - max(end, start))
                    end = max(end, start + length)
                rows.append((len(words), covered, places))
            counts, covered, places = zip(*rows, strict=True) if rows else ((), (), ())
            named = [[dict(zip(("license", "template", "start", "length"), p, strict=True)) for p in found] for found in places]
            columns = [batch[0], pa.array(counts, pa.int64()), pa.array(covered, pa.int64()), pa.array(named, FOUND_TYPE)]
            yield pa.record_batch(columns, ["doc_id", "n_words", "n_license_words", "places"])

    source = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))
    return source.mapInArrow(scan, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, {FOUND}")
