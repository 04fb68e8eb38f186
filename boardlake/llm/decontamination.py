"""Find and remove benchmark passages with a generalised suffix automaton.

The automaton holds every word sequence that occurs in some benchmark item.  A
document's words are streamed through it while the length of the longest match
ending at each word is tracked; once that length reaches the window, the last
words are a passage of an item.  An item shorter than the window counts when it
occurs whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardlake.llm.texts import map_rows, map_texts
from boardlake.session import materialize

# Benchmark words in one automaton, which bounds what is sent to the executors;
# a larger benchmark is matched by several automata, one after the other.
AUTOMATON_WORDS = 500_000
# All bytes that end a word become blanks, and A-Z become lower case.
_TABLE = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def word_list(text: str) -> list[bytes]:
    """Lower-case words: runs of ASCII letters, digits and all non-ASCII characters."""
    return text.encode().translate(_TABLE).split()


@dataclass
class Automaton:
    """States are numbered; each stands for word sequences that end at the same places."""

    window: int
    words: dict[bytes, int] = field(default_factory=dict)
    step: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    longest: list[int] = field(default_factory=lambda: [0])
    items: dict[int, set] = field(default_factory=dict)  # of states that end a window
    whole: dict[int, dict[int, set]] = field(default_factory=dict)  # short items by end state and length
    least: int = 0  # words of the shortest passage

    def _new(self, longest: int, step: dict[int, int], link: int) -> int:
        self.longest.append(longest)
        self.step.append(step)
        self.link.append(link)
        return len(self.link) - 1

    def _extend(self, last: int, word: int) -> int:
        """The state of the sequence of `last` followed by `word`, after adding it."""
        known = self.step[last].get(word)
        made = -1 if known is not None else self._new(self.longest[last] + 1, {}, 0)
        at = last
        while known is None and at >= 0:
            self.step[at][word] = made
            at = self.link[at]
            known = self.step[at].get(word) if at >= 0 else None
        if known is None:
            return made
        if self.longest[known] != self.longest[at] + 1:  # shorter sequences get a state of their own
            split = self._new(self.longest[at] + 1, dict(self.step[known]), self.link[known])
            self.link[known] = split
            while at >= 0 and self.step[at].get(word) == known:
                self.step[at][word] = split
                at = self.link[at]
            known = split
        if made < 0:
            return known
        self.link[made] = known
        return made

    def build(self, benchmark: list[tuple[int | None, str]]) -> Automaton:
        texts = [(item, [self.words.setdefault(w, len(self.words)) for w in word_list(text)]) for item, text in benchmark]
        for _, words in texts:
            last = 0
            for word in words:
                last = self._extend(last, word)
        for item, words in texts:
            at, alone = 0, {item}  # one set for all states that no other item reaches
            for word in words:
                up = at = self.step[at][word]
                while self.longest[up] >= self.window and item not in (held := self.items.get(up, ())):
                    if len(held) > 1:
                        held.add(item)
                    else:
                        self.items[up] = alone.union(held) if held else alone
                    up = self.link[up]
            if 0 < len(words) < self.window:
                self.whole.setdefault(at, {}).setdefault(len(words), set()).add(item)
        self.least = min([self.window, *(n for ends in self.whole.values() for n in ends)])
        return self

    def matches(self, text: str) -> tuple[int, list[tuple[int, int]], set]:
        """Number of words, merged word spans of all passages, and the items they are from."""
        words = word_list(text)
        spans: list[tuple[int, int]] = []
        seen: set[tuple[int, int]] = set()
        state = length = 0
        step, link, longest = self.step, self.link, self.longest
        for at, word in enumerate(map(self.words.get, words), 1):
            if word is None:
                state = length = 0
                continue
            following = step[state].get(word)
            while following is None and state:
                state = link[state]
                length = longest[state]
                following = step[state].get(word)
            if following is None:
                continue
            state, length = following, length + 1
            if length >= self.least:
                for size, passage in self._passages(state, length):
                    seen.add(passage)
                    start = at - size
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, at))
        items = [self.whole[at][size] if size else self.items[at] for at, size in seen]
        return len(words), spans, set().union(*items)

    def _passages(self, state: int, length: int) -> Iterator[tuple[int, tuple[int, int]]]:
        """Number of words, and identity, of the windows and short items that end a match."""
        while state > 0:
            if length >= self.window > self.longest[self.link[state]] and self.longest[state] >= self.window:
                yield self.window, (state, 0)
            for size in self.whole.get(state, ()):
                if size <= length:
                    yield size, (state, size)
            state = self.link[state]


def item_sets(benchmark: DataFrame, most_words: int) -> Iterator[list[tuple[int | None, str]]]:
    """All items with a text, in lists of about most_words words at most; one empty list if there are none."""
    held, n, made = [], 0, False
    for row in benchmark.where(F.col("text").isNotNull()).select("item_id", "text").toLocalIterator():
        held.append((row.item_id, row.text))
        n += len(word_list(row.text))
        if n >= most_words:
            yield held
            held, n, made = [], 0, True
    if held or not made:
        yield held


def automata(benchmark: DataFrame, window: int, most_words: int = AUTOMATON_WORDS) -> Iterator[Automaton]:
    """Automata over all items with a text, each of about most_words words at most."""
    for items in item_sets(benchmark, most_words):
        yield Automaton(window).build(items)


def _covered() -> Column:
    """Number of words in the column `spans`, whose spans may overlap."""
    return F.expr(
        "aggregate(array_sort(spans), struct(0L as upto, 0L as n), (s, x) -> struct("
        "greatest(s.upto, x.end) as upto, s.n + greatest(0L, x.end - greatest(s.upto, x.start)) as n), s -> s.n)"
    )


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, most_words: int = AUTOMATON_WORDS) -> DataFrame:
    """One row per document with the benchmark passages in its whole text.

    Columns: doc_id, n_words, n_hit (words inside a passage), n_items (items with
    a passage there), items_sha256 (of their ids, sorted as text and joined by
    commas), contaminated, spans (of words, end exclusive) and items.  Null texts
    have no words.  Items without words match nothing, items without an id mark
    words but are not listed.  Repeated rows come back repeated.
    """
    rows = docs.select(
        "doc_id", "text",
        F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)").alias("spans"),
        F.expr("cast(array() as array<bigint>)").alias("items"),
    )
    for k, automaton in enumerate(automata(benchmark, window, most_words)):
        rows = materialize(rows, "passages") if k else rows

        def search(texts: list[str], automaton: Automaton = automaton) -> dict:
            found = [automaton.matches(t) for t in texts]
            return {
                "n_words": [n for n, _, _ in found],
                "new_spans": [[{"start": a, "end": b} for a, b in spans] for _, spans, _ in found],
                "new_items": [[i for i in items if i is not None] for _, _, items in found],
            }

        fields = "n_words bigint, new_spans array<struct<start: bigint, end: bigint>>, new_items array<bigint>"
        rows = map_texts(rows, lambda search=search: search, fields, ("doc_id", "text", "spans", "items")).select(
            "doc_id", "text", "n_words", F.concat("spans", "new_spans").alias("spans"),
            F.array_union("items", "new_items").alias("items"),
        )
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return rows.select(
        "doc_id", "n_words", _covered().alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"), "spans", "items",
    )


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, those that touch or overlap as one."""
    made: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if made and start <= made[-1][1]:
            made[-1] = (made[-1][0], max(end, made[-1][1]))
        else:
            made.append((start, end))
    return made


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without these word spans, a blank in place of each."""
    at = [m.span() for m in _WORD.finditer(text)]
    kept, upto = [], 0
    for start, end in spans:
        kept.append(text[upto : at[start][0]])
        upto = at[end - 1][1]
    return " ".join([*kept, text[upto:]])


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, most_covered: float = 0.5,
                    most_words: int = AUTOMATON_WORDS) -> DataFrame:
    """The rows of docs without benchmark passages in their text.

    Passages of at least `window` words, and whole shorter items, are cut out; a
    document of which more than the share `most_covered` of the words would go is
    dropped.  Other texts stay as they are, null ones included.
    """
    sets = item_sets(benchmark, most_words)
    items = next(sets)
    if next(sets, None) is not None:
        return _remove_by_several(docs, benchmark, window, most_covered, most_words)
    automaton = Automaton(window).build(items)

    def clean(texts: list[str]) -> dict:
        made = {"clean": [], "covered": []}
        for text in texts:
            words, spans, _ = automaton.matches(text)
            left = words
            while spans:  # a cut can bring the two ends of another passage together
                text = cut_words(text, spans)
                left, spans, _ = automaton.matches(text)
            made["clean"].append(text if left < words else None)
            made["covered"].append((words - left) / max(1, words))
        return made

    found = map_rows(docs, lambda: clean, "clean string, covered double")
    return found.where(F.col("covered") <= most_covered).select(
        *[F.coalesce("clean", "row.text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    )


def _remove_by_several(docs: DataFrame, benchmark: DataFrame, window: int, most_covered: float, most_words: int) -> DataFrame:
    """remove_passages with a benchmark that takes several automata.

    All of them search a text before it is cut, and those that were cut are
    searched by all again, so the result is that of one automaton over all items.
    """
    spans_type = "array<struct<start: bigint, end: bigint>>"

    cut = F.udf(lambda text, spans: cut_words(text, merged(spans)), "string")
    clean = []
    others = F.struct(*[F.lit(None).cast("string").alias(c) if c == "text" else F.col(c) for c in docs.columns])
    rows = docs.select(others.alias("row"), "text", F.lit(0).cast("bigint").alias("gone"))
    while not clean or not rows.isEmpty():
        rows = rows.withColumn("spans", F.expr(f"cast(array() as {spans_type})"))
        for automaton in automata(benchmark, window, most_words):

            def search(texts: list[str], automaton: Automaton = automaton) -> dict:
                found = [automaton.matches(t) for t in texts]
                return {"n_words": [n for n, _, _ in found], "new_spans": [[{"start": a, "end": b} for a, b in spans] for _, spans, _ in found]}

            found = map_texts(rows, lambda search=search: search, f"n_words bigint, new_spans {spans_type}", ("row", "text", "gone", "spans"))
            rows = materialize(found.select("row", "text", "gone", "n_words", F.concat("spans", "new_spans").alias("spans")), "passages")
        clean.append(rows.where(F.size("spans") == 0).select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]))
        # n_words are those left by earlier cuts, gone are those that they took.
        total, gone = F.col("gone") + F.col("n_words"), F.col("gone") + _covered()
        hit = rows.where(F.size("spans") > 0).where(gone / total <= most_covered)
        rows = materialize(hit.select("row", cut("text", "spans").alias("text"), gone.alias("gone")), "decontaminated")
    return reduce(DataFrame.unionByName, clean)
