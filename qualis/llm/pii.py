"""Format-preserving pseudonyms for personal data in texts.

Cards, phone numbers, addresses and dates are recognised by form, validated
(check digit, octets, calendar), and replaced by another valid value of the
same form. The replacement is a keyed Feistel permutation of all values of
that form, so equal values stay equal across documents, different ones stay
different, and no table of pseudonyms is kept. Mail addresses have no such
numeric form; they become a keyed digest. All of it is Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
MAIL = r"(?<![\p{L}\p{N}_.%+-])[\p{L}\p{N}_.%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+"
IPV4 = r"\d{1,3}(?:\.\d{1,3}){3}"
DATE = r"\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4}"
# Country codes of one and two digits; all others have three.
COUNTRY_CODE = r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
# A digit of a phone number with what may separate it from the one before, and a trunk zero in brackets.
NEXT = r"(?:(?: - | ?\(|\)[ -]?|[ \u00A0\u202F./-])?\d)"
TRUNK = r"(?:[ \u00A0\u202F]?\(0\))?"
# Numbers of fixed length end there, even if another number follows; the others have 8 to 15 digits in all.
# Groups of three zeros are a sum such as +25 000 000.
INTERNATIONAL = (rf"\+(?!\d{{1,3}}(?:[ .]000)+(?!\d))(?:[17]{NEXT}{{10}}|3[34]{TRUNK}{NEXT}{{9}}|44{TRUNK}{NEXT}{{9,10}}|"
                 rf"(?![017]|3[34]|44)(?:\d{{2}}{TRUNK}{NEXT}{{6,13}}|\d{{3}}{TRUNK}{NEXT}{{5,12}}))")
PHONE = r"\+\d{1,3}[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}|" + INTERNATIONAL
CARD = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
ANY = rf"{MAIL}|(?<![\p{{L}}\d.+])(?:{IPV4}|{DATE}|{PHONE}|{CARD})(?![\p{{L}}\d]|[.-]\d)"
# 1900-01-01 to 2099-12-31 holds 17 * 4297 days.
FIRST_DAY, DAY_HALVES = "1900-01-01", (17, 4297)


def permute(value: Column, halves: tuple[int | Column, int | Column], form: str, key: str, rounds: int = ROUNDS) -> Column:
    """A keyed permutation of the numbers below ``halves[0] * halves[1]``.

    A Feistel network over the two mixed-radix digits of the number: each round
    shifts one of them by a keyed digest of the other.
    """
    a, b = [h.cast("long") if isinstance(h, Column) else F.lit(h).cast("long") for h in halves]

    def step(state: Column, i: Column) -> Column:
        def shifted(moved: str, other: str, size: Column) -> Column:
            digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(form), i.cast("string"), state[other].cast("string")), 256)
            return F.pmod(state[moved] + F.conv(F.substring(digest, 1, 14), 16, 10).cast("long"), size)
        left = i % 2 == 0
        return F.struct(F.when(left, shifted("l", "r", a)).otherwise(state["l"]).alias("l"),
                        F.when(left, state["r"]).otherwise(shifted("r", "l", b)).alias("r"))

    start = F.struct(F.floor(value / b).cast("long").alias("l"), F.pmod(value, b).cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(rounds - 1)), start, step, lambda s: s["l"] * b + s["r"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _permute_digits(digits: Column, form: str, key: str) -> Column:
    """Another string of as many digits (at most 18)."""
    n = F.length(digits)
    halves = [F.pow(F.lit(10), half).cast("long") for half in (F.floor(n / 2), F.ceil(n / 2))]
    return F.lpad(permute(digits.cast("long"), tuple(halves), form, key).cast("string"), n, "0")


def _luhn_sum(digits: Column) -> Column:
    """Luhn's sum, with the last digit as the check digit."""
    def weighed(d: Column, i: Column) -> Column:
        doubled = d.cast("int") * 2
        return F.when(i % 2 == 0, d.cast("int")).otherwise(F.when(doubled > 9, doubled - 9).otherwise(doubled))
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), weighed), F.lit(0), lambda s, d: s + F.coalesce(d, F.lit(0)))


def _in_form_of(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced by ``digits``, in order."""
    def put(c: Column, i: Column) -> Column:
        nth = F.length(_digits(F.substr(value, F.lit(1), i + 1)))
        return F.when(c.rlike(r"^\d$"), F.substr(digits, nth, F.lit(1))).otherwise(c)
    return F.array_join(F.transform(F.split(value, ""), put), "")


def pseudonym(value: Column, key: str) -> Column:
    """The replacement of one recognised value; the value itself if it isn't valid."""
    digits = _digits(value)
    n = F.length(digits)

    octets = F.split(value, r"\.")
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda s, o: s * 256 + o.cast("long"))
    moved = permute(number, (1 << 16, 1 << 16), "ipv4", key)
    ip = F.concat_ws(".", *[F.pmod(F.shiftright(moved, s), F.lit(256)).cast("string") for s in (24, 16, 8, 0)])

    def date(pattern: str) -> Column:
        day = F.date_diff(F.try_to_date(value, pattern), F.lit(FIRST_DAY).cast("date"))
        other = F.date_add(F.lit(FIRST_DAY).cast("date"), permute(day, DAY_HALVES, "date", key).cast("int"))
        return F.when((day >= 0) & (day < DAY_HALVES[0] * DAY_HALVES[1]), F.date_format(other, pattern)).otherwise(value)

    # An international phone number keeps its country code and a trunk zero in brackets.
    code = F.when(value.startswith("+"), F.length(F.regexp_extract(digits, f"^(?:{COUNTRY_CODE})", 0))
                  + value.contains("(0)").cast("int")).otherwise(0)
    phone = F.concat(F.substr(digits, F.lit(1), code), _permute_digits(F.substr(digits, code + 1, n - code), "phone", key))
    body = _permute_digits(F.substr(digits, F.lit(1), n - 1), "card", key)
    card = F.concat(body, F.pmod(-_luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string"))

    return (F.when(value.contains("@"), F.concat(F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lower(value)), 256), 1, 16),
                                                 F.lit("@example.invalid")))
             .when(value.rlike(f"^(?:{IPV4})$"), F.when(F.forall(octets, lambda o: o.cast("int") < 256), ip).otherwise(value))
             .when(value.rlike(r"^\d{4}-\d{2}-\d{2}$"), date("yyyy-MM-dd"))
             .when(value.rlike(r"^\d{2}/\d{2}/\d{4}$"), date("dd/MM/yyyy"))
             .when(value.rlike(r"^\d{2}\.\d{2}\.\d{4}$"), date("dd.MM.yyyy"))
             .when(value.rlike(f"^(?:{PHONE})$"), _in_form_of(value, phone))
             .when(_luhn_sum(digits) % 10 == 0, _in_form_of(value, card))
             .otherwise(value))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """One row per document: its text with pseudonyms, and how many values were replaced.

    Reads ``doc_id`` and ``text``. ``key`` selects the permutations: who has it
    can undo them, so keep it secret. Numbers that only look like personal data
    (a failed check digit, an impossible date) stay. A null text stays null
    with 0 replacements. Returns doc_id, text, n_replaced.
    """
    found = F.when(F.col("text").rlike("[0-9@]"), F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
    marked = docs.select("doc_id", "text", found.alias("found")) \
                 .withColumn("new", F.transform("found", lambda v: pseudonym(v, key)))
    gaps = F.split("text", ANY, -1)
    rebuilt = F.array_join(F.transform(gaps, lambda gap, i: F.concat(gap, F.coalesce(F.get("new", i), F.lit("")))), "")
    changed = F.size(F.filter(F.arrays_zip("found", "new"), lambda v: v["found"] != v["new"]))
    return marked.select("doc_id", F.when(F.size("found") > 0, rebuilt).otherwise(F.col("text")).alias("text"),
                         F.when(F.size("found") > 0, changed).otherwise(0).alias("n_replaced"))
