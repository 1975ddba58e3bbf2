"""Find secrets (passwords, access keys, tokens, private keys) in texts.

Most texts hold no secret, and most rules need some fixed letters to match. A
rule's regular expression therefore yields a Boolean query over trigrams: the
three-letter strings that every match must hold. Each batch of texts gets an
inverted index from those trigrams to the texts that hold them. Intersecting
and uniting its postings leaves the candidates, and only these are searched
with the expression. Rules without a mandatory trigram search every text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser as expressions

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchpulse.llm.texts import PIECE_BYTES, bytes_and_bounds, documents, map_texts


@dataclass(frozen=True)
class Rule:
    """A kind of secret: an expression, and how long a group of its match must be.

    A match that is too short is dropped, and the search goes on after it.
    """

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1
    any_case: bool = False

    def compiled(self) -> re.Pattern[str]:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


#: Rules whose spans make up the digest, in the order in which spans at one place are listed.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, shortest=8, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", shortest=16),
    Rule("hex", r"[0-9a-f]+", shortest=32),
)

#: Keys whose issuers give them a fixed beginning.
ISSUED_KEY_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    # A run that is no token is read to its end, so that it is not searched again from each further "eyJ" in it.
    Rule("web_token", r"eyJ(?:([A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++)|[A-Za-z0-9_-]++)", group=1, shortest=37),
    Rule("code_host", r"(?:gh[pousr]_|github_pat_|glpat-)[A-Za-z0-9_-]+", shortest=24),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", shortest=20),
    Rule("payment", r"[rs]k_(?:live|test)_[A-Za-z0-9]+", shortest=24),
    Rule("map_service", r"AIza[A-Za-z0-9_-]+", shortest=39),
    Rule("url_login", r"(?<![a-z])[a-z]+://[^\s/:@]+:[^\s/:@]+@"),
)

RULES = BASE_RULES + ISSUED_KEY_RULES

#: All clauses must hold; a clause holds if one of its alternatives does; an alternative is a set of trigrams that must all occur.
Query = frozenset[frozenset[frozenset[str]]]
MOST_STRINGS = 64


def trigrams(s: str) -> frozenset[str]:
    return frozenset(s[i : i + 3] for i in range(len(s) - 2))


def trigram_query(pattern: str) -> Query:
    """What trigrams, in lower case, any match of ``pattern`` must hold."""
    clauses: set[frozenset[frozenset[str]]] = set()

    def need(strings: set[str]) -> None:
        if all(len(s) >= 3 for s in strings):
            clauses.add(frozenset(map(trigrams, strings)))

    def characters(items: Iterable) -> set[str] | None:
        """The characters of a class, if few."""
        found: set[str] = set()
        for kind, value in items:
            if kind is op.LITERAL:
                found.add(chr(value).lower())
            elif kind is op.RANGE and value[1] - value[0] < 8:
                found |= {chr(c).lower() for c in range(value[0], value[1] + 1)}
            else:
                return None
        return found if len(found) <= 8 else None

    def strings_of(node: tuple) -> set[str] | None:
        """All strings that a node matches, or None if they are many; what they need is then noted."""
        kind, value = node
        if kind is op.LITERAL:
            return {chr(value).lower()}
        if kind is op.IN:
            return characters(value)
        if kind is op.SUBPATTERN:
            return walk(value[3])
        if kind is op.BRANCH:
            every = [exact(branch) for branch in value[1]]
            return None if None in every else set().union(*every)
        if kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
            least, most, inner = value
            if (least, most) == (0, 1):
                return None if (s := exact(inner)) is None else s | {""}
            if least and (s := walk(inner)) is not None:
                need(s)
            return None
        return {""} if kind in (op.AT, op.ASSERT, op.ASSERT_NOT) else None

    def exact(nodes: Iterable) -> set[str] | None:
        """The strings of an optional part: nothing that it needs is mandatory."""
        held = set(clauses)
        found = walk(nodes)
        clauses.intersection_update(held)
        return found

    def walk(nodes: Iterable) -> set[str] | None:
        run, whole = {""}, True
        for node in nodes:
            found = strings_of(node)
            if found is None or len(run) * len(found) > MOST_STRINGS:
                need(run)
                run, whole = found or {""}, False
            else:
                run = {a + b for a, b in product(run, found)}
        if whole:
            return run
        need(run)
        return None

    if (found := walk(expressions.parse(pattern))) is not None:
        need(found)
    return frozenset(clauses)


class TrigramIndex:
    """Postings of chosen trigrams over a batch of texts: for each, the texts that hold it."""

    def __init__(self, wanted: Iterable[str]):
        self.wanted = sorted(wanted)
        self.number = np.zeros(1 << 24, np.int16)
        for i, t in enumerate(self.wanted, 1):
            a, b, c = t.encode()
            self.number[a << 16 | b << 8 | c] = i
        self.lower = np.arange(256, dtype=np.uint32)
        self.lower[65:91] += 32

    def postings(self, texts: pa.Array) -> dict[str, np.ndarray]:
        data, bounds = bytes_and_bounds(texts)
        pairs = [np.zeros(0, np.int64)]
        for at in range(0, len(data), PIECE_BYTES):
            x = self.lower[data[at : at + PIECE_BYTES + 2]]
            found = self.number[x[:-2] << 16 | x[1:-1] << 8 | x[2:]]
            hits = np.flatnonzero(found)
            text = np.searchsorted(bounds, hits + at, "right") - 1
            inside = hits + at + 3 <= bounds[text + 1]
            pairs.append(np.unique(found[hits[inside]].astype(np.int64) * len(texts) + text[inside]))
        number, text = np.divmod(np.unique(np.concatenate(pairs)), max(len(texts), 1))
        cuts = np.searchsorted(number, np.arange(1, len(self.wanted) + 2))
        return {t: text[cuts[i] : cuts[i + 1]] for i, t in enumerate(self.wanted)}


def candidates(query: Query, postings: dict[str, np.ndarray], n: int) -> np.ndarray:
    """Texts that can match: clauses intersect, and so do the trigrams of an alternative; alternatives unite."""
    found = np.arange(n)
    for clause in query:
        either = np.zeros(0, np.int64)
        for alternative in clause:
            every = found
            for t in sorted(alternative, key=lambda t: len(postings[t])):
                every = np.intersect1d(every, postings[t], assume_unique=True)
            either = np.union1d(either, every)
        found = either
    return found


def rule_spans(rule: Rule) -> Callable[[str], list[tuple[int, int]]]:
    """A function giving the spans of a rule in a text."""
    search = rule.compiled().finditer
    if rule.group == 0 and (m := re.fullmatch(r"(\[[^\]]+\])\+", rule.pattern)):
        # One class, repeated: a run that is long enough is found without stopping at each short one.
        long_run = re.compile(rf"{m[1]}{{{rule.shortest},}}", re.ASCII).finditer
        return lambda text: [m.span() for m in long_run(text)]
    return lambda text: [m.span() for m in search(text) if m.end(rule.group) - m.start(rule.group) >= rule.shortest]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``secrets`` for every whole text: an array of ``kind``,
    ``start``, ``end`` (code points, end exclusive) and ``value``, by start and
    then in the order of ``rules``.

    Matches of one rule don't overlap; those of different rules may. A NULL or
    empty text has an empty array; repeated rows are searched each.
    """

    def start():
        queries = [trigram_query(r.pattern) for r in rules]
        index = TrigramIndex({t for q in queries for clause in q for alternative in clause for t in alternative})
        spans = [rule_spans(r) for r in rules]

        def each(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
            postings, held = index.postings(texts), texts.to_pylist()
            found: list[list[tuple[int, int, int]]] = [[] for _ in held]
            for k, query in enumerate(queries):
                for i in candidates(query, postings, len(held)).tolist():
                    found[i] += [(a, k, b) for a, b in spans[k](held[i])]
            secrets = [[{"kind": rules[k].kind, "start": a, "end": b, "value": text[a:b]} for a, k, b in sorted(x)] for text, x in zip(held, found)]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))
            return pa.RecordBatch.from_arrays([ids, pa.array(secrets, kind)], ["doc_id", "secrets"])

        return each

    return map_texts(docs, "secrets array<struct<kind:string,start:int,end:int,value:string>>", start)


def secrets_query(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, a digest of their spans, and all spans."""
    base = [r.kind for r in BASE_RULES]
    spans = lambda a: F.array_join(F.transform(a, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(documents(spark, folder)).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in base),
        F.sha2(spans(F.filter("secrets", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        spans(F.col("secrets")).alias("spans"),
    )
