"""Personal data in texts: patterns propose spans, checks confirm them.

Card numbers must pass the Luhn check and bank account numbers (IBAN) the
mod-97 check.  Words near a span raise its score.  Everything is a column
expression, so texts never leave the JVM.

The patterns give the leftmost matches that don't overlap.  They are written
so that a match can't start inside a run that an earlier start has already
tried, and with possessive repeats, which keeps matching linear in texts that
have very long runs of digits or letters.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("."), F.lit(0))


def luhn(match: Column) -> Column:
    """13 to 19 digits of which, from the right, every second one counts double, and which add up to a ten."""
    value = lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(2 * c.cast("int") - F.when(c > "4", 9).otherwise(0))
    total = F.aggregate(
        F.transform(_characters(F.reverse(_digits(match))), value), F.lit(0), lambda a, b: a + b.cast("int")
    )
    return F.when(F.length(_digits(match)).between(13, 19), total % 10 == 0).otherwise(False)


def mod_97(match: Column) -> Column:
    """An account number whose first four characters, put last, make a number that leaves 1 (A counts as 10)."""
    bare = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(bare, F.lit(5)), F.left(bare, F.lit(4)))
    rest = lambda a, c: F.when(c <= "9", (a * 10 + F.ascii(c) - 48) % 97).otherwise((a * 100 + F.ascii(c) - 55) % 97)
    return F.aggregate(_characters(turned), F.lit(0), rest) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    Texts without ``needs`` hold none.  A span scores ``score``, and 0.3 more
    with one of the words ``near`` beside it; it counts from 0.5.
    """

    name: str
    pattern: str
    check: Callable[[Column], Column]
    near: str
    score: float = 0.7
    needs: str = ""


#: Characters of an account number (IBAN) in each country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban() -> str:
    """Account numbers of their country's length; of other countries, as long as they go on."""
    countries = {size: names.replace(" ", "|") for size, names in IBAN_LENGTHS.items()}
    known = "|".join(f"(?:{names})[0-9]{{2}}(?: ?[A-Z0-9]){{{size - 4}}}+" for size, names in countries.items())
    start = rf"\b(?:{'|'.join(countries.values())})[0-9]{{2}}"
    other = rf"(?!{start})[A-Z]{{2}}[0-9]{{2}}(?: ?(?!{start})[A-Z0-9]){{11,30}}+"
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{known}|{other})\b"


_PART = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: In the order in which spans are listed.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), "mail|contact|write", needs="@"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: m.rlike(rf"^{_PART}[.]{_PART}[.]{_PART}[.]{_PART}$"), "address|host|server", needs="."),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", luhn, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(9, 15), "phone|call|tel|mobile",
         needs="+"),
    Kind("iban", _iban(), mod_97, "iban|bank|account|konto|compte|cuenta"),
    Kind("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
         lambda m: F.lit(True), "ssn|social security|tax", score=0.3, needs="-"),
)

#: Characters on either side of a span that are searched for context words.
NEARBY = 40


#: Matches of a text are located in blocks, as appending to an array copies it.
BLOCK = 128


def spans_of(text: Column, pattern: str) -> Column:
    """The leftmost matches that don't overlap, as structs (start, end, value).

    Positions count code points and ``end`` is the one after the match.  They
    come from the lengths of the matches and of the gaps between them: first
    where each block of matches starts, then where each match in it does.
    """
    places = "array<struct<start:int,end:int,value:string>>"
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(matches.alias("value"), F.split(text, pattern, -1).alias("gap"))
    sizes = lambda pair: F.length(pair["gap"]) + F.coalesce(F.length(pair["value"]), F.lit(0))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def add_block(done: Column, block: Column) -> Column:
        size = F.aggregate(block, F.lit(0), lambda total, pair: total + sizes(pair))
        own = F.struct(done["at"].alias("at"), block.alias("pairs"))
        return F.struct((done["at"] + size).alias("at"), F.concat(done["blocks"], F.array(own)).alias("blocks"))

    def located(block: Column) -> Column:
        start = F.struct(block["at"].alias("at"), F.array().cast(places).alias("spans"))
        return F.aggregate(F.filter(block["pairs"], lambda p: p["value"].isNotNull()), start, add, lambda done: done["spans"])

    start = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<at:int,pairs:array<struct<value:string,gap:string>>>>").alias("blocks"))

    def located_in_blocks(pairs: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(pairs), F.lit(BLOCK))
        cut = F.transform(firsts, lambda first: F.slice(pairs, first, F.lit(BLOCK)))
        return F.flatten(F.transform(F.aggregate(cut, start, add_block, lambda done: done["blocks"]), located))

    # as the one element of an array, the matches are made once and not for every block
    found = F.get(F.transform(F.array(pairs), located_in_blocks), F.lit(0))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(places))


#: Characters of a part, see below.
PART = 1024


def parts_of(text: Column) -> Column:
    """A text in parts of PART characters: Spark finds a place in a text by counting from its start."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PART}}}"), F.lit(0))


def stretch(parts: Column, start: Column, length: Column) -> Column:
    """The ``length`` characters after the first ``start`` of a text in parts, or as many as it has."""
    first = F.floor(start / PART).cast("int")
    own = F.slice(parts, first + 1, F.floor((start + length) / PART).cast("int") - first + 1)
    return F.substr(F.array_join(own, ""), start - first * PART + 1, length)


def find_personal_data(docs: DataFrame, text_col: str = "text", out_col: str = "spans") -> DataFrame:
    """``docs`` with a column of the spans found: structs (kind, start, end, score).

    Spans are listed by kind, in the order of KINDS, then by start.  Spans of
    different kinds may overlap.  Null and empty texts have none.  Every row is
    scanned by itself; a column that has the name of ``out_col`` is replaced.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    found = {"__parts": parts_of(text)}
    for kind in KINDS:
        spans = spans_of(text, kind.pattern)
        found[f"__{kind.name}"] = F.when(text.contains(kind.needs), spans) if kind.needs else spans

    def scored(kind: Kind) -> Column:
        def beside(s: Column) -> Column:
            first = F.greatest(s["start"] - NEARBY, F.lit(0))
            return F.lower(stretch(F.col("__parts"), first, s["end"] + NEARBY - first))

        confirmed = F.filter(F.col(f"__{kind.name}"), lambda s: kind.check(s["value"]))
        spans = F.transform(confirmed, lambda s: F.struct(
            F.lit(kind.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
            (F.lit(kind.score) + F.when(beside(s).rlike(kind.near), 0.3).otherwise(0.0)).alias("score"),
        ))
        return F.coalesce(F.filter(spans, lambda s: s["score"] >= 0.5),
                          F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>"))

    return docs.withColumns(found).withColumn(out_col, F.concat(*map(scored, KINDS))).drop(*found)
