"""Format-preserving pseudonyms for personal data in texts, as Spark expressions.

A keyed Feistel network permutes the values of each format among themselves:
card numbers stay card numbers with a right check digit, dates stay dates,
phone numbers, network addresses, e-mail addresses and secret tokens keep their
shape.  Equal values get equal pseudonyms in every document, different values
get different ones, and whoever has the key can undo it.

Formats and their checks:

* payment cards: 13 to 19 digits, in groups or not, with a valid Luhn digit, also between other numbers;
* social security numbers ``ddd-dd-dddd`` with an area, group and serial that can be issued;
* phone numbers: an international or bracketed area prefix and 7 to 12 digits in groups;
* IPv4 addresses with four numbers up to 255;
* dates ``yyyy-mm-dd``, ``yyyy/mm/dd``, ``dd.mm.yyyy`` and ``mm/dd/yyyy`` that exist, in the 72,900 days from 1900-01-01;
* e-mail addresses: letters and digits of the part before the @;
* secret tokens: 32 or more hex digits, with letters and digits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
DAYS = 270 * 270
FIRST_DAY = "1900-01-01"

EMAIL = r"(?<![A-Za-z0-9._%+\-])[A-Za-z0-9._%+\-]++@(?:[A-Za-z0-9\-]{1,63}\.){1,8}[A-Za-z]{2,24}"
TOKEN = r"(?<![A-Za-z0-9])(?=[0-9]*[a-fA-F])(?=[a-fA-F]*[0-9])[0-9a-fA-F]{32,}(?![A-Za-z0-9])"
ADDRESS = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)"
DATE = r"(?<![\w/.\-])(?:\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?![\w/\-]|\.\d)"
SOCIAL = r"(?<![\w\-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w\-])"
PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .\-]?(?:\(\d{2,4}\)[ .\-]?)?|\(\d{2,4}\)[ .\-]?|\d{3}[.\-](?=\d{3}[.\-]\d{4}))\d{2,4}(?:[ .\-]?(?!\d{4}[ \-](?:\d{4}[ \-]\d{4}[ \-]\d|\d{6}[ \-]\d{4}))\d{2,4}){1,3}(?!\w)"
#: A run of numbers with 13 digits or more, up to the next value of another format; :func:`cards` finds the card numbers in it.
CARD = rf"(?<!\w)(?=\d(?:[ \-]?\d){{12}})\d++(?!\w)(?:[ \-](?!{DATE}|{SOCIAL}|{PHONE}|{ADDRESS})\d++(?!\w))*+"
#: How card numbers are written, tried in this order at each number of a run.
CARD_SHAPES = (r"\d{13,19}", r"\d{4}(?:[ \-]\d{4}){3}", r"\d{4}[ \-]\d{6}[ \-]\d{4,5}", r"\d{4}(?:[ \-]\d{4}){3}[ \-]\d{1,3}")
#: Tried in this order at each place of a text.
ANY = "|".join((EMAIL, TOKEN, ADDRESS, DATE, SOCIAL, PHONE, CARD))


def _drawn(key: str | Column, kind: str, index: Column, value: Column, size: Column) -> Column:
    """A keyed pseudo-random number below ``size``, from 52 bits of SHA-256."""
    mac = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), index.cast("string"), value.cast("string"), size.cast("string"), F.lit(key)), 256)
    return F.conv(F.substring(mac, 1, 13), 16, 10).cast("long") % size


def permute(value: Column, low: Column, high: Column, key: str | Column, kind: str, invert: bool = False) -> Column:
    """Permute 0 <= value < low * high with a Feistel network over (value / low, value % low).

    Even rounds add to the high part what the low part draws, odd rounds the other way round.
    """
    sign = -1 if invert else 1
    rounds = F.array(*[F.lit(r) for r in (reversed(range(ROUNDS)) if invert else range(ROUNDS))])
    start = F.struct(F.floor(value / low).cast("long").alias("a"), (value % low).cast("long").alias("b"))

    def turn(x: Column, r: Column) -> Column:
        even = r % 2 == 0
        a = F.when(even, F.pmod(x["a"] + sign * _drawn(key, kind, r, x["b"], high), high)).otherwise(x["a"])
        b = F.when(even, x["b"]).otherwise(F.pmod(x["b"] + sign * _drawn(key, kind, r, x["a"], low), low))
        return F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))

    return F.aggregate(rounds, start, turn, lambda x: x["a"] * low + x["b"])


def permute_digits(digits: Column, key: str | Column, kind: str, invert: bool = False) -> Column:
    """Permute the strings of 2 to 18 digits of one length among themselves."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    low, high = (F.rpad(F.lit("1"), half + 1, "0").cast("long"), F.rpad(F.lit("1"), n - half + 1, "0").cast("long"))
    return F.lpad(permute(digits.cast("long"), low, high, key, kind, invert).cast("string"), n, "0")


def _chars(text: Column) -> Column:
    return F.split(text, "")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"[^0-9]", "")


def _into(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced in turn by ``digits``."""

    def put(x: Column, c: Column) -> Column:
        digit = c.between("0", "9")
        text = F.concat(x["text"], F.when(digit, F.substring(digits, x["n"] + 1, F.lit(1))).otherwise(c))
        return F.struct(text.alias("text"), (x["n"] + digit.cast("int")).alias("n"))

    return F.aggregate(_chars(shape), F.struct(F.lit("").alias("text"), F.lit(0).alias("n")), put, lambda x: x["text"])


def luhn_sum(digits: Column) -> Column:
    """The Luhn sum of a digit string modulo 10; 0 for a valid number."""

    def add(x: Column, c: Column) -> Column:
        d = c.cast("int") * F.when(x["twice"], 2).otherwise(1)
        return F.struct((x["sum"] + d - F.when(d > 9, 9).otherwise(0)).alias("sum"), (~x["twice"]).alias("twice"))

    start = F.struct(F.lit(0).alias("sum"), F.lit(False).alias("twice"))
    return F.aggregate(_chars(F.reverse(digits)), start, add, lambda x: x["sum"] % 10)


def card(value: Column, key: str | Column, invert: bool = False) -> Column:
    """Another valid card number with the same first digit and grouping; an invalid one stays."""
    digits = _digits(value)
    body = F.concat(F.substring(digits, 1, 1), permute_digits(digits.substr(F.lit(2), F.length(digits) - 2), key, "card", invert))
    check = (10 - luhn_sum(F.concat(body, F.lit("0")))) % 10
    return F.when(luhn_sum(digits) == 0, _into(value, F.concat(body, check.cast("string")))).otherwise(value)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _card_at(numbers: Column, i: Column) -> Column:
    """The card number that starts with the number at ``i`` (from 1), of the first shape that has a valid check digit; or null."""

    def search(rest: Column) -> Column:
        shaped = F.array(*[F.regexp_extract(rest, rf"^[ \-]?{shape}(?!\d)", 0) for shape in CARD_SHAPES])
        return F.get(F.filter(shaped, lambda c: F.when(c != "", luhn_sum(_digits(c)) == 0).otherwise(False)), F.lit(0))

    return _let(F.array_join(F.slice(numbers, i, 5), ""), search)


def cards(run: Column, key: str | Column, invert: bool = False) -> Column:
    """A run of numbers with every card number in it replaced, from left to right.

    A run without a card number in a usual shape counts as one number in unusual groups.
    """

    def replace(numbers: Column) -> Column:
        places = F.transform(numbers, lambda _, i: F.struct((i + 1).alias("at"), _card_at(numbers, i + 1).alias("card")))
        found = F.filter(places, lambda p: p["card"].isNotNull())

        def step(x: Column, p: Column) -> Column:
            before = F.array_join(F.slice(numbers, x["next"], p["at"] - x["next"]), "")
            new = F.struct(
                F.concat(x["parts"], F.array(before, card(p["card"], key, invert))).alias("parts"),
                (p["at"] + F.regexp_count(p["card"], F.lit(r"\d+"))).alias("next"),
            )
            return F.when(p["at"] >= x["next"], new).otherwise(x)

        start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(1).alias("next"))
        end = lambda x: F.concat(F.array_join(x["parts"], ""), F.array_join(F.slice(numbers, x["next"], F.size(numbers)), ""))
        return F.when(F.size(found) > 0, F.aggregate(found, start, step, end))

    whole = F.when(F.length(_digits(run)).between(13, 19), card(run, key, invert)).otherwise(run)
    return F.coalesce(_let(F.split(run, r"(?=[ \-])"), replace), whole)


def phone(value: Column, key: str | Column, invert: bool = False) -> Column:
    """Another number with the same prefix: the last 7 digits change, or all but the first of fewer than 8."""
    digits = _digits(value)
    n = F.length(digits)
    kept = F.greatest(n - 7, F.lit(1))
    return _into(value, F.concat(F.substring(digits, F.lit(1), kept), permute_digits(digits.substr(kept + 1, n - kept), key, "phone", invert)))


def social(value: Column, key: str | Column, invert: bool = False) -> Column:
    """Another number of the same area: group 01-99 and serial 0001-9999 change."""
    digits = _digits(value)
    rest = (F.substring(digits, 4, 2).cast("long") - 1) * 9999 + F.substring(digits, 6, 4).cast("long") - 1
    new = permute(rest, F.lit(9999), F.lit(99), key, "social", invert)
    group, serial = F.floor(new / 9999) + 1, new % 9999 + 1
    return F.concat(F.substring(value, 1, 4), F.lpad(group.cast("string"), 2, "0"), F.lit("-"), F.lpad(serial.cast("string"), 4, "0"))


def address(value: Column, key: str | Column, invert: bool = False) -> Column:
    """Another IPv4 address."""
    number = F.aggregate(F.split(value, r"\."), F.lit(0).cast("long"), lambda x, p: x * 256 + p.cast("long"))
    new = permute(number, F.lit(65536), F.lit(65536), key, "address", invert)
    return F.concat_ws(".", *[F.shiftrightunsigned(new, s).bitwiseAND(F.lit(255).cast("long")).cast("string") for s in (24, 16, 8, 0)])


def date(value: Column, key: str | Column, invert: bool = False) -> Column:
    """Another date in the same notation; a date that doesn't exist or lies outside the period stays."""
    notation = F.when(value.rlike(r"^\d{4}-"), "yyyy-MM-dd").when(value.rlike(r"^\d{4}/"), "yyyy/MM/dd").when(value.contains("."), "dd.MM.yyyy").otherwise("MM/dd/yyyy")
    first = F.when(notation.startswith("yyyy"), 1).otherwise(7)
    month, day = F.when(first == 1, 6).when(notation == "MM/dd/yyyy", 1).otherwise(4), F.when(first == 1, 9).when(notation == "MM/dd/yyyy", 4).otherwise(1)
    iso = F.concat_ws("-", value.substr(first, F.lit(4)), value.substr(month, F.lit(2)), value.substr(day, F.lit(2)))
    number = F.datediff(F.try_to_timestamp(iso, F.lit("yyyy-MM-dd")), F.lit(FIRST_DAY).cast("date")).cast("long")
    new = F.date_add(F.lit(FIRST_DAY).cast("date"), permute(number, F.lit(270), F.lit(270), key, "date", invert).cast("int")).cast("string")
    y, m, d = F.substring(new, 1, 4), F.substring(new, 6, 2), F.substring(new, 9, 2)
    shown = F.when(notation == "yyyy-MM-dd", new).when(notation == "yyyy/MM/dd", F.concat_ws("/", y, m, d)).when(notation == "dd.MM.yyyy", F.concat_ws(".", d, m, y)).otherwise(F.concat_ws("/", m, d, y))
    return F.when(number.between(0, DAYS - 1), shown).otherwise(value)


def letters(value: Column, alphabet: str, key: str | Column, kind: str, invert: bool = False) -> Column:
    """Permute strings over ``alphabet`` of one length, whose other characters stay in place.

    A Feistel network over the two halves: each round shifts every letter of one
    half by what the other half draws for its place.
    """
    size, sign = len(alphabet), -1 if invert else 1
    half = F.floor(F.length(value) / 2).cast("int")
    rounds = F.array(*[F.lit(r) for r in (reversed(range(ROUNDS)) if invert else range(ROUNDS))])

    def shifted(part: Column, other: Column, r: Column) -> Column:
        def one(c: Column, i: Column) -> Column:
            at = F.position(c, F.lit(alphabet))
            new = F.pmod(at - 1 + sign * _drawn(key, kind, F.concat_ws(",", r, i), other, F.lit(size)), F.lit(size))
            return F.when(at > 0, F.substring(F.lit(alphabet), (new + 1).cast("int"), F.lit(1))).otherwise(c)

        return F.array_join(F.transform(_chars(part), one), "")

    def turn(x: Column, r: Column) -> Column:
        even = r % 2 == 0
        return F.struct(F.when(even, shifted(x["a"], x["b"], r)).otherwise(x["a"]).alias("a"), F.when(even, x["b"]).otherwise(shifted(x["b"], x["a"], r)).alias("b"))

    start = F.struct(F.substring(value, F.lit(1), half).alias("a"), value.substr(half + 1, F.length(value)).alias("b"))
    return F.aggregate(rounds, start, turn, lambda x: F.concat(x["a"], x["b"]))


def email(value: Column, key: str | Column, invert: bool = False) -> Column:
    """Another address at the same domain; letters come out in lower case."""
    name, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    return F.concat(letters(F.lower(name), "abcdefghijklmnopqrstuvwxyz0123456789", key, "email", invert), F.lit("@"), domain)


def token(value: Column, key: str | Column, invert: bool = False) -> Column:
    """Another hex string of the same length, in lower case."""
    return letters(F.lower(value), "0123456789abcdef", key, "token", invert)


def pseudonym(value: Column, key: str | Column, invert: bool = False) -> Column:
    """The pseudonym of one value that ``ANY`` found."""
    return (
        F.when(value.contains("@"), email(value, key, invert))
        .when(value.rlike("^[0-9a-fA-F]*[a-fA-F][0-9a-fA-F]*$"), token(value, key, invert))
        .when(value.rlike(rf"^{ADDRESS}$"), address(value, key, invert))
        .when(value.rlike(rf"^{DATE}$"), date(value, key, invert))
        .when(value.rlike(rf"^{SOCIAL}$"), social(value, key, invert))
        .when(value.rlike(rf"^{PHONE}$"), phone(value, key, invert))
        .otherwise(cards(value, key, invert))
    )


def hidden(spark: SparkSession, key: str) -> Column:
    """The key as a subquery's result, which plans and event logs don't show."""
    return spark.sql("SELECT key FROM VALUES (:key) AS secrets(key)", args={"key": key}).scalar()


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None, invert: bool = False) -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced; ``count_col`` adds how many values changed.

    The texts between the found values stay as they are, as do null and empty
    texts, all other columns (a column named ``count_col`` is replaced) and
    repeated rows; an empty table gives an empty result.  The key stands in no
    plan.  ``invert`` with the same key restores the values.  A card number right after another number of four
    digits is the exception: one time in ten the two look like a card number
    themselves once the card's digits have changed, and aren't restored.
    """
    text = F.col(text_col)
    found = F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).otherwise(F.array().cast("array<string>"))
    out = docs.withColumns({"__found": found, "__key": hidden(docs.sparkSession, key)})
    out = out.withColumn("__new", F.transform("__found", lambda v: pseudonym(v, F.col("__key"), invert)))
    # The text is what stands between the values (one piece more than values) with the new values put back.
    pieces = F.zip_with(F.split(text, ANY, -1), "__new", lambda piece, new: F.concat(piece, F.coalesce(new, F.lit(""))))
    out = out.withColumn("__text", F.when(F.size("__found") > 0, F.array_join(pieces, "")).otherwise(text))
    changed = F.size(F.filter(F.arrays_zip(F.col("__found").alias("a"), F.col("__new").alias("b")), lambda p: p["a"] != p["b"]))
    if count_col:
        out = out.withColumn("__count", changed)
    columns = {text_col: F.col("__text")} | ({count_col: F.col("__count")} if count_col else {})
    names = [*docs.columns, *([count_col] if count_col and count_col not in docs.columns else [])]
    return out.select(*[columns.get(c, F.col(c)).alias(c) for c in names])
