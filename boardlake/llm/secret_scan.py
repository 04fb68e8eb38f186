"""Find secrets by regex rules, with a trigram index to pick the texts to verify.

From each rule's regex the words are derived of which one must occur in every
match, and from them a Boolean query: all trigrams of one of the words.  The
documents are indexed by the trigrams that such queries use.  Intersecting the
postings gives each rule's candidates, and only these are searched with the
regex.  A rule without a mandatory trigram searches every text.

Everything runs on DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardlake.session import materialize


@dataclass(frozen=True)
class Rule:
    """A match counts if its group `value` has at least `least` characters."""

    kind: str
    regex: str
    value: int = 0
    least: int = 0


# In the order in which spans that start together are listed.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("github", r"(ghp|gho|ghu|ghs|ghr|github_pat)_[A-Za-z0-9_]{36,}"),
    Rule("slack", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"(sk|rk)_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
BASE_KINDS = ("assign", "access", "hex")
MASK = "[secret]"
_MOST_WORDS = 64


def _joined(parts: list[set[str] | None]) -> set[str] | None:
    words = {""}
    for part in parts:
        if part is None or len(words) * len(part) > _MOST_WORDS:
            return None
        words = {a + b for a in words for b in part}
    return words


def _words(code, arg) -> set[str] | None:
    """All texts that this part of a regex matches, in lower case; None if there are too many."""
    if code is op.LITERAL:
        return {chr(arg).lower()}
    if code is op.AT:
        return {""}
    if code is op.SUBPATTERN:
        return _joined([_words(*part) for part in arg[3]])
    if code is op.BRANCH:
        options = [_joined([_words(*part) for part in option]) for option in arg[1]]
        return None if None in options else set().union(*options)
    if code is op.IN and all(c is op.LITERAL for c, _ in arg):
        return {chr(c).lower() for _, c in arg}
    if code in (op.MAX_REPEAT, op.MIN_REPEAT) and arg[1] == 1:
        inner = _joined([_words(*part) for part in arg[2]])
        return inner if inner is None or arg[0] else inner | {""}
    return None


def trigram_query(regex: str) -> list[list[str]]:
    """Alternatives, of which every match holds all trigrams of at least one; [] if any text may match."""
    runs, run = [], {""}
    for code, arg in _parser.parse(regex):
        words = _words(code, arg)
        longer = None if words is None else _joined([run, words])
        if longer is None:
            runs.append(run)
        run = longer or words or {""}
    best = max([*runs, run], key=lambda words: min(map(len, words)))
    if min(map(len, best)) < 3:
        return []
    options = {frozenset(w[i : i + 3] for i in range(len(w) - 2)) for w in best}
    return sorted(sorted(o) for o in options if not any(o > other for other in options))


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """(trigram, doc_id) for each of these trigrams that a text holds, whatever its case."""
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(g)), F.lit(g)) for g in trigrams]))
    return docs.select("doc_id", F.lower("text").alias("low")).select("doc_id", F.explode(held).alias("trigram"))


def rule_candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, kinds): the rules that have to search a document, but for those that search all."""
    terms = [
        (rule.kind, i, len(trigrams), trigram)
        for rule in rules
        for i, trigrams in enumerate(trigram_query(rule.regex))
        for trigram in trigrams
    ]
    if not terms:
        return docs.select("doc_id", F.array().cast("array<string>").alias("kinds")).limit(0)
    index = materialize(trigram_postings(docs, sorted({t[-1] for t in terms})), "trigrams")
    queries = docs.sparkSession.createDataFrame(terms, "kind string, word int, needed int, trigram string")
    met = (
        index.join(F.broadcast(queries), "trigram")  # as many rows as the rules have trigrams
        .groupBy("doc_id", "kind", "word", "needed")
        .agg(F.countDistinct("trigram").alias("n"))
        .where("n = needed")
    )
    return met.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def short_runs(array: Column) -> Column:
    """The array cut into about as many runs as each of them is long."""

    def cut(items: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(items))).cast("int")
        return F.transform(F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0))), lambda i: F.slice(items, i * size + 1, size))

    # As the only item of an array, so that the array is computed once and not for every run.
    return F.flatten(F.transform(F.array(array), cut))


def _spans(rule: Rule, order: int) -> Column:
    """The rule's matches in `text`, left to right, as (start, order, kind, end)."""
    regex = F.lit(rule.regex)
    parts = F.arrays_zip(
        F.transform(F.split("text", rule.regex, -1), F.char_length).alias("gap"),
        F.transform(F.regexp_extract_all("text", regex, F.lit(0)), F.char_length).alias("size"),
        F.transform(F.regexp_extract_all("text", regex, F.lit(rule.value)), F.char_length).alias("value"),
    )
    no_spans = F.expr("cast(array() as array<struct<start: int, end: int>>)")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.coalesce(part["size"], F.lit(0))
        one = F.array(F.struct(start.alias("start"), end.alias("end")))
        counts = part["value"] >= rule.least  # null after the last match
        return F.struct(end.alias("at"), F.when(counts, F.concat(state["found"], one)).otherwise(state["found"]).alias("found"))

    # An array is copied whenever it grows, so matches gather in short ones first.
    def add_run(state: Column, run: Column) -> Column:
        return F.aggregate(run, F.struct(state["at"].alias("at"), no_spans.alias("found")), add, lambda last: F.struct(
            last["at"].alias("at"), F.concat(state["runs"], F.array(last["found"])).alias("runs")))

    nothing = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<array<struct<start: int, end: int>>>)").alias("runs"))
    return F.transform(
        F.flatten(F.aggregate(short_runs(parts), nothing, add_run, lambda state: state["runs"])), lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), s["end"].alias("end"))
    )


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of docs (doc_id, text and any others) with a column `secrets`.

    secrets lists (start, order, kind, end) of all matches in the whole text, by
    start and then in the rules' order; start and end count characters, end is
    exclusive.  Null texts have none.  Candidates are looked up by doc_id; rows
    that share one are searched for all rules that any of them needs.
    """
    whole = docs.withColumn("text", F.coalesce("text", F.lit("")))
    kinds = rule_candidates(whole.select("doc_id", "text"), rules).withColumnRenamed("doc_id", "__id")
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.join(kinds, F.col("doc_id").eqNullSafe(F.col("__id")), "left")
    none = F.expr("cast(array() as array<struct<start: int, order: int, kind: string, end: int>>)")
    found = [
        F.when(F.array_contains("kinds", rule.kind), _spans(rule, i)).otherwise(none) if trigram_query(rule.regex)
        else F.when(F.regexp_like("text", F.lit(rule.regex)), _spans(rule, i)).otherwise(none)
        for i, rule in enumerate(rules)
    ]
    return rows.select("row.*", F.array_sort(F.concat(*found)).alias("secrets"))


def listed(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, counts of the base kinds, base_sha256 and spans.

    spans lists all secrets of the whole text as kind:start:end; base_sha256 is
    the digest of such a list of the base kinds alone.  Repeated rows come back
    repeated; an empty table gives an empty one.
    """
    found = find_secrets(docs.select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(kind) for kind in BASE_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The rows of docs with MASK in place of every secret in their text.

    Null and empty texts stay as they are, and repeated rows stay repeated.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text")

    def cut(state: Column, span: Column) -> Column:
        before = F.substring(state["part"], state["at"] - state["first"] + 1, span["start"] - state["at"])
        kept = F.when(span["start"] >= state["at"], F.concat(state["kept"], F.array(F.concat(before, F.lit(MASK)))))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"), state["first"].alias("first"), state["part"].alias("part"),
            kept.otherwise(state["kept"]).alias("kept"),
        )

    def cut_run(state: Column, run: Column) -> Column:
        """Looks up the part of the text that holds these spans once, and each span within it."""
        first, last = state["at"], F.greatest(state["at"], F.array_max(F.transform(run, lambda s: s["end"])))
        part = F.substring(F.col("text"), first + 1, last - first)
        start = F.struct(first.alias("at"), first.alias("first"), part.alias("part"), nothing.alias("kept"))
        return F.aggregate(run, start, cut, lambda end: F.struct(
            end["at"].alias("at"), F.concat(state["kept"], F.array(F.array_join(end["kept"], ""))).alias("kept")))

    def rest(state: Column) -> Column:
        return F.concat(F.array_join(state["kept"], ""), F.substring(F.col("text"), state["at"] + 1, F.char_length("text")))

    nothing = F.expr("cast(array() as array<string>)")
    begin = F.struct(F.lit(0).alias("at"), nothing.alias("kept"))
    masked = F.when(F.size("secrets") > 0, F.aggregate(short_runs(F.col("secrets")), begin, cut_run, rest)).otherwise(F.col("text"))
    return find_secrets(rows).select(*[masked.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
