"""Find and mask personal data, with built-in Spark functions only.

Regular expressions propose spans, checksums and limits confirm them, and words
near a span raise its score. Positions come from the gaps between matches:
splitting a text by an expression gives the text before each match, so running
lengths of gaps and matches are the starts and ends.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchpulse.llm.texts import documents


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``pattern`` finds candidates, ``hint`` is a cheap test of the whole text that
    holds wherever ``pattern`` can match, ``valid`` confirms a candidate,
    ``score`` is how sure a confirmed one is by itself, and ``near`` lists words
    that make it surer.
    """

    name: str
    pattern: str
    hint: str
    valid: Callable[[Column], Column]
    score: float
    near: str


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check: from the right, every
    second digit counts double, less 9 if that has two digits; the sum ends in 0."""
    figures = F.split(F.reverse(number), "").cast("array<int>")
    value = lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    return F.aggregate(F.transform(figures, value), F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an account number passes the mod-97 check: with its first four
    characters at the end and letters as 10 to 35, the number leaves 1."""
    plain = F.regexp_replace(account, " ", "")
    figures = F.split(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4))), "")
    values = F.transform(F.filter(figures, lambda c: c != ""), lambda c: F.conv(c, 36, 10).cast("int"))
    return F.aggregate(values, F.lit(0), lambda a, v: (a * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1


def length_within(number: Column, least: int, most: int) -> Column:
    return F.length(number).between(least, most)


# The expressions of the base kinds use possessive repeats, and a match starts where
# a run of its characters starts or where the last match ended (\G). Both leave their
# matches as they are, but a long run is read once and not once per character.

#: Kinds whose spans make up the digest, in the order in which spans at one place are listed.
BASE_KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", lambda v: F.lit(True), 0.8, "mail|contact|write|correo|kontakt|courriel"),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}", ".", lambda v: ~F.exists(F.split(v, r"\."), lambda p: F.lpad(F.ltrim(p, F.lit("0")), 3, "0") > "255") & ~F.rlike(v, F.lit("[1-9][0-9]{3}")), 0.6, "ip|address|host|server|login"),
    Kind("card", r"(?:(?<![0-9])|\G)[0-9]++(?:[\x20-][0-9]++)*+", "", lambda v: length_within(digits(v), 14, 19) & luhn(digits(v)), 0.7, "card|visa|master|credit|debit|tarjeta|karte|carte"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", lambda v: length_within(digits(v), 10, 15), 0.6, "phone|call|tel|mobile|fax|llama|ruf"),
)
#: Countries by the length of their account numbers, without spaces.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def account_pattern() -> str:
    """Account numbers of each country's own length, so that a word or number after one is no part of it."""
    by_length = (f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, countries in ACCOUNT_LENGTHS.items())
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(by_length)})(?![A-Za-z0-9])"


#: Further kinds, told by a checksum.
ACCOUNT_KINDS = (
    Kind("iban", account_pattern(), "", mod97, 0.9, "iban|account|bank|cuenta|konto|compte"),
)
KINDS = BASE_KINDS + ACCOUNT_KINDS
NEARBY = 40
CONTEXT = 0.2

#: Long lists are gone through in parts of so many, as adding to a list copies it.
PART = 128

SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string,score:double>>"


def held(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def in_parts(items: Column, state: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Go through an array part by part; ``step`` gets the state and the next part."""
    starts = lambda x: F.sequence(F.lit(1), F.greatest(F.size(x), F.lit(1)), F.lit(PART))
    return held(items, lambda x: F.aggregate(starts(x), state, lambda s, i: step(s, F.slice(x, i, PART))))


def kind_spans(text: Column, kind: Kind, rank: int) -> Column:
    """The confirmed spans of one kind in a text."""
    pattern = F.lit(kind.pattern)
    gaps = F.split(text, kind.pattern, -1)
    pairs = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"), F.slice(gaps, F.lit(2), F.size(gaps)).alias("after"))
    state = lambda at, found: F.struct(at.alias("at"), found.alias("found"))
    none_found = F.expr("CAST(array() AS array<struct<start:int,end:int,value:string,near:string>>)")

    # Words near a match come from the text between matches: looking them up in the whole text would read it once per match.
    around = lambda p: F.lower(F.concat(F.right(p["gap"], F.lit(NEARBY)), F.lit(" "), F.left(F.coalesce(p["after"], F.lit("")), F.lit(NEARBY))))

    def step(s: Column, p: Column) -> Column:
        start = s["at"] + F.length(p["gap"])
        end = start + F.coalesce(F.length(p["value"]), F.lit(0))
        keep = p["value"].isNotNull() & kind.valid(p["value"])
        span = F.struct(start.alias("start"), end.alias("end"), p["value"].alias("value"), around(p).alias("near"))
        return state(end, F.when(keep, F.array_append(s["found"], span)).otherwise(s["found"]))

    part = lambda s, some: held(F.aggregate(some, state(s["at"], none_found), step), lambda p: state(p["at"], F.concat(s["found"], p["found"])))
    found = in_parts(pairs, state(F.lit(0), none_found), part)["found"]
    scored = F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind.name).alias("kind"), s["value"].alias("value"),
        (F.lit(kind.score) + F.when(F.rlike(s["near"], F.lit(rf"\b(?:{kind.near})")), CONTEXT).otherwise(0.0)).alias("score"),
    ))
    none = F.expr(f"CAST(array() AS {SPAN})")
    return F.when(F.contains(text, F.lit(kind.hint)) & F.rlike(text, pattern), scored).otherwise(none)


def find_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS, least_score: float = 0.5) -> DataFrame:
    """``docs`` with a column ``personal_data``: spans by start and then in the
    order of ``kinds``, as an array of ``start``, ``rank``, ``end``, ``kind``,
    ``value`` and ``score``.

    Positions are code points, with the end exclusive. Matches of one kind don't
    overlap; those of different kinds may. A NULL or empty text has an empty
    array. A column of that name in ``docs`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    every = F.array_sort(F.flatten(F.array(*(kind_spans(text, k, i) for i, k in enumerate(kinds)))))
    return docs.withColumn("personal_data", F.filter(every, lambda s: s["score"] >= least_score))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets. Of overlapping
    spans the first names the mask, and all that they cover goes."""
    state = lambda at, parts: F.struct(at.alias("at"), parts.alias("parts"))
    no_parts = F.expr("CAST(array() AS array<string>)")

    def mask(some: Column, near: Column, first: Column) -> Column:
        """Mask some spans in the text from ``first`` on."""

        def step(s: Column, x: Column) -> Column:
            new = F.array(F.substr(near, s["at"] - first + 1, x["start"] - s["at"]), F.concat(F.lit("["), F.upper(x["kind"]), F.lit("]")))
            return state(F.greatest(s["at"], x["end"]), F.when(x["start"] >= s["at"], F.concat(s["parts"], new)).otherwise(s["parts"]))

        return F.aggregate(some, state(first, no_parts), step)

    def part(s: Column, some: Column) -> Column:
        last = F.coalesce(F.array_max(F.transform(some, lambda x: x["end"])), s["at"])
        near = F.substr(text, s["at"] + 1, F.greatest(last - s["at"], F.lit(0)))
        done = held(near, lambda n: mask(some, n, s["at"]))
        return held(done, lambda d: state(d["at"], F.concat(s["parts"], F.array(F.array_join(d["parts"], "")))))

    whole = held(in_parts(spans, state(F.lit(0), no_parts), part), lambda s: F.concat(F.array_join(s["parts"], ""), F.substr(text, s["at"] + 1)))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def personal_data_query(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts of the base kinds, a digest of their spans, and all spans."""
    base = [k.name for k in BASE_KINDS]
    spans = lambda a: F.array_join(F.transform(a, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long")
    return find_personal_data(documents(spark, folder).select("doc_id", "text")).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in base),
        F.sha2(spans(F.filter("personal_data", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        spans(F.col("personal_data")).alias("spans"),
    )
