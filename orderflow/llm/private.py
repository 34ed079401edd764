"""Keyed pseudonyms for personal data that keep each value's format.

Card numbers, phone numbers, network addresses, dates, e-mail addresses and
credentials are found and validated, and each is replaced by another value of
the same format through a Feistel network: a keyed permutation of all values of
that format. Equal values get equal pseudonyms in every document, different
values never share one, and a card number keeps a valid check digit.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.expressions import bind
from orderflow.session import table_path

ROUNDS = 8
# Spark keeps settings with this word in their name out of its logs.
KEY_SETTING = "spark.orderflow.pseudonym.secret"

# Months of a date are checked by parsing it, octets and check digits by arithmetic.
EMAIL = "(?<![\\p{L}\\p{N}._%+-])[\\p{L}\\p{N}._%+-]{1,64}+@[A-Za-z0-9-]{1,63}+(?:\\.[A-Za-z0-9-]{1,63}+)+"
CREDENTIAL = "(?i:(?<![\\p{L}\\p{N}])(?:password|passwd|secret|token|api[_-]?key))[\"']?\\s?[=:]\\s?[\"']?[A-Za-z0-9+/_-]{8,128}"
ADDRESS = "(?<![\\d.])\\d{1,3}(?:\\.\\d{1,3}){3}(?!\\.?\\d)"
DATE = "(?<!\\d)(?:(?:19|20)\\d\\d-[01]\\d-[0-3]\\d|[0-3]\\d([./])[0-3]\\d\\1(?:19|20)\\d\\d)(?!\\d)"
PHONE = "(?<!\\d)(?:\\+\\d{1,3}[ -]?)?\\(?\\d{3}\\)?[ -]\\d{3}[ -]\\d{4}(?!\\d)"
ABROAD = "(?<!\\d)\\+\\d{1,3}(?:[ -]\\(?\\d{2,5}\\)?){2,4}(?!\\d)|(?<!\\d)\\+\\d{8,15}(?!\\d)"
CARD = "(?<![\\d.])\\d(?:[ -]?\\d){12,18}(?!\\d)"
ANY = "|".join((EMAIL, CREDENTIAL, ADDRESS, DATE, PHONE, ABROAD, CARD))

FIRST_DAY = "1900-01-01"
DAYS = (150, 487)  # 150 * 487 days: all of 1900 to 2099 and the next day
WALK = 60  # three days in five are after the 12th, so this many steps always meet one


def _feistel(left: Column, right: Column, sizes: tuple, tweak: Column) -> Column:
    """A struct (a, b): the pair (left, right) permuted among all pairs below ``sizes``.

    Each round adds to one half a keyed hash of the other, modulo the half's size.
    """

    def noise(other: Column, i: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", tweak, i, other), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def turn(pair: Column, i: Column) -> Column:
        a, b = pair["a"], pair["b"]
        return F.when(
            i % 2 == 0, F.struct(F.pmod(a + F.pmod(noise(b, i), sizes[0]), sizes[0]).alias("a"), b.alias("b"))
        ).otherwise(F.struct(a.alias("a"), F.pmod(b + F.pmod(noise(a, i), sizes[1]), sizes[1]).alias("b")))

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def _permuted(text: Column, radix: int, tweak: Column) -> Column:
    """Digits, or lower-case letters and digits, permuted among all strings of their length.

    Strings of over 20 characters are permuted in pieces of 20.
    """
    powers = F.array(*[F.lit(radix**k).cast("long") for k in range(11)])

    def piece(start: Column) -> Column:
        part = F.substr(text, start, F.lit(20))
        half = F.floor(F.length(part) / 2).cast("int")
        rest = F.length(part) - half
        number = lambda s: F.coalesce(F.conv(s, radix, 10).cast("long"), F.lit(0))
        sizes = (F.get(powers, half), F.get(powers, rest))
        pair = _feistel(
            number(F.substr(part, F.lit(1), half)), number(F.substr(part, half + 1, rest)), sizes,
            F.concat_ws("|", tweak, start, F.length(text)),
        )
        spelled = lambda n, size: F.lpad(F.lower(F.conv(n.cast("string"), 10, radix)), size, "0")
        return bind(pair, lambda p: F.concat(
            F.when(half > 0, spelled(p["a"], half)).otherwise(""), spelled(p["b"], rest)
        ))

    starts = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)), F.lit(20))
    return F.when(F.length(text) == 0, text).otherwise(F.array_join(F.transform(starts, piece), ""))


def _refill(match: Column, letters: str, fresh: Column) -> Column:
    """``match`` with its characters of the class ``letters`` replaced in order by ``fresh``, case kept."""

    def place(at: Column) -> Column:
        old = F.substr(match, at, F.lit(1))
        before = F.regexp_count(F.substr(match, F.lit(1), at), F.lit(letters))
        new = F.substr(fresh, before, F.lit(1))
        return F.when(~old.rlike(letters), old).when(old.rlike("[A-Z]"), F.upper(new)).otherwise(new)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(match)), place), "")


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """The check sum of ``digits`` from the right; ``doubled`` is 1 if the last digit counts double."""
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        d = F.substr(digits, n - i, F.lit(1)).cast("int")
        twice = F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        return total + F.when(i % 2 == 1 - doubled, twice).otherwise(d)

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), add)


def _pseudonym(match: Column, key: str) -> Column:
    """The pseudonym of one match of ``ANY``; the match itself if it isn't a valid value."""
    tweak = lambda kind: F.lit(f"{key}|{kind}")
    only = lambda text, letters: F.regexp_replace(text, f"[^{letters}]", "")

    def alphanumeric(text: Column, kind: str) -> Column:
        plain = F.lower(only(text, "A-Za-z0-9"))
        fresh = F.when(plain.rlike("^[0-9a-f]{16,}$"), _permuted(plain, 16, tweak(kind))).otherwise(
            _permuted(plain, 36, tweak(kind))
        )
        return bind(fresh, lambda f: _refill(text, "[A-Za-z0-9]", f))

    def address(text: Column) -> Column:
        o = F.transform(F.split(text, "\\."), lambda x: x.cast("int"))
        at = lambda i: F.get(o, F.lit(i))
        size = F.lit(65536)
        pair = _feistel(at(0) * 256 + at(1), at(2) * 256 + at(3), (size, size), tweak("address"))
        fresh = bind(pair, lambda p: F.concat_ws(
            ".", F.shiftright(p["a"], 8), p["a"] % 256, F.shiftright(p["b"], 8), p["b"] % 256
        ))
        return F.when(F.exists(o, lambda x: x > 255), text).otherwise(fresh)

    def date(text: Column, form: str, least_day: int = 1) -> Column:
        first = F.lit(FIRST_DAY).cast("date")
        day = F.date_diff(F.try_to_timestamp(text, F.lit(form)).cast("date"), first)
        on = lambda day: F.date_add(first, day.cast("int"))

        def permuted(day: Column) -> Column:
            pair = _feistel(F.floor(day / DAYS[1]), day % DAYS[1], tuple(map(F.lit, DAYS)), tweak("date"))
            return bind(pair, lambda p: (p["a"] * DAYS[1] + p["b"]).cast("long"))

        fresh = permuted(day)
        if least_day > 1:
            # Going on until a day of the same kind comes keeps it a permutation of these days.
            fresh = F.aggregate(
                F.sequence(F.lit(1), F.lit(WALK)), fresh,
                lambda d, _: F.when(F.dayofmonth(on(d)) >= least_day, d).otherwise(permuted(d)),
            )
        return F.when((day >= 0) & (day < DAYS[0] * DAYS[1]), F.date_format(on(fresh), form))

    def phone(text: Column) -> Column:
        country = F.regexp_extract(text, "^(?:\\+\\d{1,3}(?=[ (-]))?", 0)
        number = F.substr(text, F.length(country) + 1, F.length(text))
        fresh = _permuted(only(number, "0-9"), 10, tweak("phone"))
        return F.concat(country, bind(fresh, lambda f: _refill(number, "[0-9]", f)))

    def card(text: Column) -> Column:
        def valid(digits: Column) -> Column:
            body = _permuted(F.substr(digits, F.lit(1), F.length(digits) - 1), 10, tweak("card"))
            with_check = bind(body, lambda b: F.concat(b, ((10 - _luhn_sum(b, 1) % 10) % 10).cast("string")))
            return F.when(_luhn_sum(digits, 0) % 10 != 0, text).otherwise(
                bind(with_check, lambda f: _refill(text, "[0-9]", f))
            )

        return bind(only(text, "0-9"), valid)

    local, secret = F.regexp_extract(match, "^[^@]+", 0), F.regexp_extract(match, "[A-Za-z0-9+/_-]{8,128}$", 0)
    head = lambda whole, end: F.substr(whole, F.lit(1), F.length(whole) - F.length(end))
    return (
        F.when(match.rlike("@"), F.concat(alphanumeric(local, "mail"), F.regexp_extract(match, "@.*$", 0)))
        .when(match.rlike("^[A-Za-z]"), F.concat(head(match, secret), alphanumeric(secret, "secret")))
        .when(match.rlike("^\\d+(?:\\.\\d+){3}$"), address(match))
        .when(match.rlike("^\\d{4}-\\d\\d-\\d\\d$"), F.coalesce(date(match, "yyyy-MM-dd"), match))
        .when(match.rlike("^\\d\\d\\.\\d\\d\\.\\d{4}$"), F.coalesce(date(match, "dd.MM.yyyy"), match))
        # The month comes first unless that gives no date.
        .when(match.rlike("^\\d\\d/"), F.coalesce(date(match, "MM/dd/yyyy"), date(match, "dd/MM/yyyy", 13), match))
        .when(match.rlike(f"^(?:{PHONE}|{ABROAD})$"), phone(match))
        .otherwise(card(match))
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every private value in ``text`` replaced, all else unchanged.

    Texts without private values, null and empty texts stay as they are, an empty table
    stays empty, repeated rows get the same text, and further columns are kept (``n_chars``, where there is
    one, is not counted anew). Whoever knows ``key`` can undo the pseudonyms.
    """
    text = F.col("text")
    # Splitting gives one part more than there are matches.
    parts, matches = F.split(text, ANY, -1), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    fresh = F.array_append(F.transform(matches, lambda m: _pseudonym(m, key)), "")
    rebuilt = F.array_join(F.zip_with(parts, fresh, lambda a, b: F.concat(a, b)), "")
    return docs.withColumn("text", F.when(text.rlike(ANY), rebuilt).otherwise(text))


_OWN_KEY = secrets.token_hex(32)


def pseudonym_key(spark: SparkSession) -> str:
    """The key from the session setting ``spark.orderflow.pseudonym.secret``.

    Without one, a random key that this process forgets when it ends: nobody can undo
    its pseudonyms, and those of another run differ.
    """
    return spark.conf.get(KEY_SETTING, _OWN_KEY)


def pseudonymised_documents_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text with pseudonyms in place of personal data."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return pseudonymise(docs, pseudonym_key(spark)).select("doc_id", "text")
