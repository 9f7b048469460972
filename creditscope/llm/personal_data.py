"""Personal data in text: patterns propose spans, checksums confirm them, context words weigh them.

Everything is a DataFrame expression.  The patterns read each character a
bounded number of times: possessive quantifiers never step back, and a run of
letters is tried only from its start or from the end of the match before it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditscope.llm.corpus import read_table

#: Characters before a match that are searched for context words.
CONTEXT_CHARS = 40
#: No kind has a shorter match, so this many characters bound how many matches the context can hold.
LEAST_CHARS = 4
#: Matches of one text that are read together; array expressions copy what they extend, so short arrays keep long texts linear.
BLOCK = 100
SPAN = "struct<start:int,rank:int,end:int,kind:string,score:double>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _small_parts(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: part.try_cast("double") <= 255)


def _card_number(match: Column) -> Column:
    digits = _digits(match)
    return (F.length(digits) <= 19) & F.call_function("luhn_check", digits)


def _phone_length(match: Column) -> Column:
    return F.length(_digits(match)).between(9, 15)


def _iban_checksum(match: Column) -> Column:
    """The number formed by the moved digits and letters leaves 1 when divided by 97."""
    plain = F.regexp_replace(match, " ", "")
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def append(rest: Column, sign: Column) -> Column:
        code = F.ascii(sign)
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.split(moved, "(?!^)(?!$)"), F.lit(0), append) == 1


#: Countries by the length of their account numbers.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Numbers of the length that their country sets; those of other countries reach as far as capitals and digits do."""
    known = "|".join(f"(?:{names.replace(' ', '|')})[0-9]{{2}}(?: ?+[A-Z0-9]){{{length - 4}}}" for length, names in IBAN_LENGTHS.items())
    others = f"(?!{'|'.join(IBAN_LENGTHS.values()).replace(' ', '|')})[A-Z]{{2}}[0-9]{{2}}(?: ?+[A-Z0-9]){{11,30}}+"
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{known}|{others})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data; matches count if ``confirm`` holds and the score reaches 0.5.

    ``score`` is that of a confirmed match, 0.3 more if a context word stands shortly before it.
    """

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str


#: In the order in which spans with the same start are listed.
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True), 0.7, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _small_parts, 0.6, "ip|address|server|host"),
    Kind("card", r"[0-9](?:[ -]?+[0-9]){11,}+", _card_number, 0.6, "card|visa|payment|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _phone_length, 0.6, "tel|phone|call|fax|mobile"),
    Kind("iban", _iban_pattern(), _iban_checksum, 0.7, "iban|account|konto|compte|cuenta"),
    Kind("national_phone", r"(?<![0-9+])(?<![0-9+)][ .(-])0[0-9][ ().0-9-]+[0-9](?![0-9])", _phone_length, 0.3, "tel|phone|call|fax|mobile"),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once."""
    return F.transform(F.array(value), use)[0]


def _pieces(text: Column, kind: Kind) -> Column:
    """Blocks of matches, each with its score and the text between it and the match before; the rest of the text comes last, without a match."""
    cut = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("match"),
        F.split(text, kind.pattern, -1).alias("gap"),
    )
    earlier = CONTEXT_CHARS // LEAST_CHARS  # pieces before a block that its contexts may need

    def block(pieces: Column, number: Column) -> Column:
        extra = F.when(number > 0, earlier).otherwise(0)
        return _let(
            F.slice(pieces, number * BLOCK + 1 - extra, extra + BLOCK),
            lambda part: F.transform(
                F.sequence(extra + 1, F.greatest(F.size(part), extra + 1)),
                lambda i: _let(part[i - 1], lambda piece: F.struct(piece["match"].alias("match"), piece["gap"].alias("gap"), _score(part, piece, i - 1, kind).alias("score"))),
            ),
        )

    return _let(cut, lambda pieces: F.transform(F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / BLOCK).cast("int")), lambda number: block(pieces, number)))


def _score(pieces: Column, piece: Column, i: Column, kind: Kind) -> Column:
    """Score of the match in ``piece``, number ``i``; its context may reach back over earlier matches."""
    most = CONTEXT_CHARS // LEAST_CHARS
    earlier = F.slice(pieces, F.greatest(i - most + 1, F.lit(1)), F.least(i, F.lit(most)))
    before = F.concat(F.array_join(F.transform(earlier, lambda p: F.concat(p["gap"], p["match"])), ""), piece["gap"])
    near = F.lower(F.substring(before, -CONTEXT_CHARS, CONTEXT_CHARS)).rlike(rf"\b(?:{kind.context})")
    return F.when(piece["match"].isNotNull() & kind.confirm(piece["match"]), kind.score + F.when(near, 0.3).otherwise(0.0))


def _size(piece: Column) -> Column:
    return F.length(piece["gap"]) + F.coalesce(F.length(piece["match"]), F.lit(0))


def _spans(text: Column, rank: int, kind: Kind) -> Column:
    none = F.array().cast(f"array<{SPAN}>")

    def read(done: Column, piece: Column) -> Column:
        start, end = done["at"] + F.length(piece["gap"]), done["at"] + _size(piece)
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind.name).alias("kind"), piece["score"].alias("score"))
        found = F.when(piece["score"] >= 0.5, F.concat(done["found"], F.array(span.cast(SPAN)))).otherwise(done["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    def placed(blocks: Column, sizes: Column) -> Column:
        """The finds of each block, which begins where the blocks before it end."""
        begins = lambda number: F.aggregate(F.slice(sizes, 1, number), F.lit(0), lambda total, size: total + size)
        return F.transform(blocks, lambda block, number: F.aggregate(block, F.struct(begins(number).alias("at"), none.alias("found")), read, lambda done: done["found"]))

    total = lambda block: F.aggregate(block, F.lit(0), lambda size, piece: size + _size(piece))
    read_all = _let(_pieces(text, kind), lambda blocks: _let(F.transform(blocks, total), lambda sizes: F.flatten(placed(blocks, sizes))))
    return F.when(text.rlike(kind.pattern), read_all).otherwise(none)


def find_spans(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """``docs`` with a column ``spans``: kind, start, end (code points, end exclusive) and score of each find.

    Spans are ordered by start, then by kind as in KINDS; those of different
    kinds may overlap.  A null or empty text has an empty list.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = F.sort_array(F.concat(*(_spans(whole, rank, kind) for rank, kind in enumerate(KINDS))))
    return docs.withColumn(spans, found)


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every find in ``text`` replaced by its kind in brackets; null stays null."""

    def masked(whole: Column, kind: Kind) -> Column:
        def mask(piece: Column) -> Column:
            shown = F.when(piece["score"] >= 0.5, F.lit(f"[{kind.name}]")).otherwise(F.coalesce(piece["match"], F.lit("")))
            return F.concat(piece["gap"], shown)

        return F.when(whole.rlike(kind.pattern), F.array_join(F.transform(F.flatten(_pieces(whole, kind)), mask), "")).otherwise(whole)

    order = {"email": 0, "phone": 1, "iban": 2}  # a card number may be part of the others
    for kind in sorted(KINDS, key=lambda k: order.get(k.name, 3)):
        docs = docs.withColumn(text, masked(F.col(text), kind))
    return docs


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of e-mail addresses, IP addresses, card and phone numbers in every document."""
    basic = [k.name for k in KINDS[:4]]
    found = find_spans(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    count = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long")
    return found.select(
        "doc_id",
        *(count(name).alias(f"n_{name}") for name in basic),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(basic))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
