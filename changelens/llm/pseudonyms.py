"""Format-preserving pseudonyms for personal data in text.

Numbers and dates that pass their own validity test are replaced by others of
the same format, chosen by a keyed Feistel permutation: the same value always
gets the same pseudonym, so documents stay linked, two values never share one,
and only the holder of the key can go back.  Everything is built from Spark SQL
functions.  What is not valid (a 16-digit order number without a right check
digit, an address part over 255, 30 February) is left as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMAIL = r"(?<![^\s<>()\[\],;:\"'])[^\s@<>()\[\],;:\"']++@[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?(?:\.[A-Za-z0-9-]+)++"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
ISO_DATE = r"(?<![\d-])(?:19|20)\d\d-[01]\d-[0-3]\d(?![\d-])"
DAY_DATE = r"(?<![\d./])[0-3]\d([./])[01]\d\1(?:19|20)\d\d(?![\d/])"
SECURITY = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
PHONE = r"(?<![\d+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<!\d)(?:\(\d{3}\) |\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
ACCOUNT = r"(?<![A-Za-z0-9])[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
#: All digits in a row, up to a date or the like; a card may be a part of them.  Without
#: a way back in the loops (+), texts of any length are searched in bounded memory.
CARD = rf"(?<![\d.-])\d(?:[ -]?(?!{ISO_DATE}|{SECURITY}|(?<!\d)\d{{3}}[ .-]\d{{3}}[ .-]\d{{4}}(?!\d))\d){{12,}}+"
SECRET = r"(?<=[=:] ?[\"'])[0-9a-f]{32,64}(?=[\"'])"
#: The first that fits at a place counts.  What starts with a digit, sign or bracket is tried only there.
ANY = "|".join((rf"(?=[\d+(])(?:{'|'.join((DAY_DATE, ADDRESS, ISO_DATE, SECURITY, PHONE, CARD))})", EMAIL, rf"(?=[A-Z]{{2}}\d){ACCOUNT}", rf"(?=[0-9a-f]{{32}}){SECRET}"))

#: Numbers in a row that are looked through at a time.
BLOCK = 500

FIRST_DAY, LAST_DAY = "1900-01-01", "2099-12-31"
#: The number of days from FIRST_DAY to LAST_DAY, as a product.
DAYS = (17, 4297)


def _noise(key: str, kind: str, turn: Column, value: Column, below: Column) -> Column:
    digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), turn.cast("string"), below.cast("string"), value.cast("string")), 256)
    return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), below)


def permute(key: str, kind: str, a: Column, b: Column, below_a: Column, below_b: Column, turns: int = 5) -> Column:
    """A keyed permutation of the pairs (a, b), 0 <= a < below_a and 0 <= b < below_b.

    A Feistel network of 2 * ``turns`` rounds: each round adds to one half a
    keyed hash of the other, modulo the half's range, so it can be undone.
    Returns a struct of ``a`` and ``b``.
    """

    def turn(s: Column, i: Column) -> Column:
        a = F.pmod(s["a"] + _noise(key, kind + "a", i, s["b"], below_a), below_a)
        return F.struct(a.alias("a"), F.pmod(s["b"] + _noise(key, kind + "b", i, a, below_b), below_b).alias("b"))

    start = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(turns)), start, turn)


def _let(value: Column, then) -> Column:
    """``then(value)`` with the value computed once."""
    return F.transform(F.array(value), then)[0]


def _power(digits: Column) -> Column:
    return F.rpad(F.lit("1"), digits + 1, "0").cast("long")


def permute_digits(key: str, kind: str, digits: Column) -> Column:
    """A digit string of the same length (2 to 36), by a permutation of all such strings."""
    left = F.floor(F.length(digits) / 2).cast("int")
    right = F.length(digits) - left
    pair = permute(key, kind, F.substr(digits, F.lit(1), left), F.substr(digits, left + 1), _power(left), _power(right))
    return _let(pair, lambda p: F.concat(F.lpad(p["a"].cast("string"), left, "0"), F.lpad(p["b"].cast("string"), right, "0")))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _refill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced, in order, by ``digits``."""

    def fill(new: Column) -> Column:
        def char(i: Column) -> Column:
            own = F.substr(shape, i, F.lit(1))
            return F.when(own.rlike("[0-9]"), F.substr(new, F.length(_digits(F.substr(shape, F.lit(1), i))), F.lit(1))).otherwise(own)

        return F.array_join(F.transform(F.sequence(F.lit(1), F.length(shape)), char), "")

    return _let(digits, fill)


def luhn_sum(digits: Column, doubled: int) -> Column:
    """Sum of the digits, from the right; every second one doubled, from place ``doubled`` (0 or 1) on."""

    def add(total: Column, i: Column) -> Column:
        d = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        twice = d * 2 - F.when(d > 4, 9).otherwise(0)
        return total + F.when(F.pmod(i, F.lit(2)) == doubled, twice).otherwise(d)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _mod97(account: Column) -> Column:
    """Remainder by 97 of an account number, its first four characters moved to the end."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def add(rest: Column, c: Column) -> Column:
        value = F.when(c.rlike("[0-9]"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
        return F.pmod(rest * F.when(value > 9, 100).otherwise(10) + value, F.lit(97))

    return F.aggregate(F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0), add)


def _is_card(m: Column) -> Column:
    return _let(_digits(m), lambda d: F.length(d).between(13, 19) & d.rlike("[1-9]") & (F.pmod(luhn_sum(d, 1), F.lit(10)) == 0))


def _parts(m: Column) -> Column:
    """A matched value as structs of ``value`` and ``kept``: whether it stays as it is.

    Of digits in a row, from the left, the longest part between separators that
    is a valid card is a value of its own; what lies beside it is kept.
    """
    part = lambda value, kept: F.struct(value.alias("value"), F.lit(kept).alias("kept"))

    def split(numbers: Column) -> Column:
        run = lambda i, n: F.array_join(F.slice(numbers, i, n), "")

        def step(s: Column, i: Column) -> Column:
            most = F.least(F.lit(19), F.size(numbers) - i + 1)
            fits = F.filter(F.sequence(most, F.lit(1), F.lit(-1)), lambda n: _is_card(run(i, n)))
            add = lambda n: F.struct(
                F.concat(s["parts"], F.array(F.when(n.isNull(), part(numbers[i - 1], True)).otherwise(part(run(i, n), False)))).alias("parts"),
                (i + F.coalesce(n, F.lit(1))).alias("next"),
            )
            return F.when(i < s["next"], s).otherwise(_let(F.get(fits, F.lit(0)), add))

        # Parts are gathered in blocks, as adding to one long list would copy it each time.
        def block(s: Column, first: Column) -> Column:
            own = F.struct(F.array().cast("array<struct<value:string,kept:boolean>>").alias("parts"), s["next"].alias("next"))
            made = F.aggregate(F.sequence(first, F.least(first + BLOCK - 1, F.size(numbers))), own, step)
            return _let(made, lambda m: F.struct(F.concat(s["parts"], F.array(m["parts"])).alias("parts"), m["next"].alias("next")))

        start = F.struct(F.array().cast("array<array<struct<value:string,kept:boolean>>>").alias("parts"), F.lit(1).alias("next"))
        return F.aggregate(F.sequence(F.lit(1), F.size(numbers), F.lit(BLOCK)), start, block, lambda s: F.flatten(s["parts"]))

    in_a_row = m.rlike(r"^\d[\d -]*$") & (F.length(_digits(m)) >= 13)
    return F.when(in_a_row, _let(F.regexp_extract_all(m, F.lit(r"\d+[ -]?"), F.lit(0)), split)).otherwise(F.array(part(m, False)))


def _card(key: str, m: Column) -> Column:
    body = F.substr(_digits(m), F.lit(2), F.length(_digits(m)) - 2)
    new = F.concat(F.substr(_digits(m), F.lit(1), F.lit(1)), permute_digits(key, "card", body))
    return _let(new, lambda n: _refill(m, F.concat(n, F.pmod(-luhn_sum(n, 0), F.lit(10)).cast("string"))))


def _account(key: str, m: Column) -> Column:
    """The digits after the first four characters are permuted, then the check digits set right."""
    body = F.substr(m, F.lit(5))
    moved = F.concat(F.substr(m, F.lit(1), F.lit(2)), F.lit("00"), _refill(body, permute_digits(key, "account", _digits(body))))
    return _let(moved, lambda n: F.concat(F.substr(n, F.lit(1), F.lit(2)), F.lpad((98 - _mod97(n)).cast("string"), 2, "0"), F.substr(n, F.lit(5))))


def _date(key: str, m: Column, form: str) -> Column:
    day = F.datediff(F.try_to_timestamp(m, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date")).cast("long")
    pair = permute(key, "date", F.floor(day / DAYS[1]), F.pmod(day, F.lit(DAYS[1])), F.lit(DAYS[0]), F.lit(DAYS[1]))
    return _let(pair, lambda p: F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), (p["a"] * DAYS[1] + p["b"]).cast("int")), form))


def _address(key: str, m: Column) -> Column:
    part = lambda i: F.split(m, r"\.")[i].cast("long")
    pair = permute(key, "address", part(0) * 256 + part(1), part(2) * 256 + part(3), F.lit(65536), F.lit(65536))
    return _let(pair, lambda p: F.concat_ws(".", *[F.floor(x / 256).cast("string") if high else F.pmod(x, F.lit(256)).cast("string") for x in (p["a"], p["b"]) for high in (True, False)]))


def pseudonym(key: str, m: Column) -> Column:
    """The pseudonym of one matched value, or the value itself if it isn't valid.

    Phone and social security numbers keep their layout and, for phones, the
    country code.  A card keeps its first digit and gets a right check digit, an
    account number its country and right check digits.  An e-mail address keeps
    its domain; its name, like a secret key, has no numeric format to permute
    and is replaced by a keyed digest.
    """
    whole = lambda p: m.rlike(f"^(?:{p})$")
    country = F.regexp_extract(m, r"^\+\d{1,3}(?=[ .(-])", 0)
    rest = F.substr(m, F.length(country) + 1)
    name = F.translate(F.substring(F.sha2(F.concat_ws(":", F.lit(key), F.lit("mail"), F.lower(m)), 256), 1, 16), "0123456789", "ghijklmnop")
    secret = F.substr(F.sha2(F.concat_ws(":", F.lit(key), F.lit("secret"), m), 256), F.lit(1), F.length(m))
    octets = F.forall(F.split(m, r"\."), lambda x: x.cast("int") < 256)
    dated = lambda form: F.try_to_timestamp(m, F.lit(form)).isNotNull()
    return (
        F.when(F.contains(m, F.lit("@")), F.concat(name, F.lit("@"), F.substring_index(m, "@", -1)))
        .when(whole(r"\d{1,3}(?:\.\d{1,3}){3}"), F.when(octets, _address(key, m)).otherwise(m))
        .when(whole(r"\d{4}-\d\d-\d\d"), F.when(dated("yyyy-MM-dd"), _date(key, m, "yyyy-MM-dd")).otherwise(m))
        .when(whole(r"\d\d\.\d\d\.\d{4}"), F.when(dated("dd.MM.yyyy"), _date(key, m, "dd.MM.yyyy")).otherwise(m))
        .when(whole(r"\d\d/\d\d/\d{4}"), F.when(dated("dd/MM/yyyy"), _date(key, m, "dd/MM/yyyy")).when(dated("MM/dd/yyyy"), _date(key, m, "MM/dd/yyyy")).otherwise(m))
        .when(whole(r"\d{3}-\d\d-\d{4}"), _refill(m, permute_digits(key, "security", _digits(m))))
        .when(whole(r"[A-Z]{2}\d\d.*"), F.when((_mod97(m) == 1) & (F.length(_digits(m)) >= 6), _account(key, m)).otherwise(m))
        .when(whole(r"[0-9a-f]{32,64}"), secret)
        .when(whole(r"\d[\d -]*") & (F.length(_digits(m)) >= 13), F.when(_is_card(m), _card(key, m)).otherwise(m))
        .otherwise(F.concat(country, _refill(rest, permute_digits(key, "phone", _digits(rest)))))
    )


def pseudonymise(docs: DataFrame, key: str, text: str = "text", count: str = "n_replaced") -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced, and ``count``: how many values were.

    Whole texts are searched.  A null text stays null with the count 0; all
    other columns are kept, one named like ``count`` is replaced.  Rows are
    treated alone, so nothing is shuffled and no value is hot.
    """
    if not key:
        raise ValueError("a secret key is needed")
    own = F.col("own")[text]
    found = F.when(own.rlike("[0-9@]") & own.rlike(ANY), F.regexp_extract_all(own, F.lit(ANY), F.lit(0)))
    between = F.split(own, ANY, -1)
    new = F.col("new")
    changed = F.size(F.filter(F.zip_with(F.flatten("found"), F.flatten(new), lambda a, b: a["value"] != b), lambda changed: changed))
    joined = F.concat(F.array_join(F.zip_with(F.slice("between", 1, F.size(new)), new, lambda a, b: F.concat(a, F.array_join(b, ""))), ""), F.element_at("between", -1))
    kept = [c for c in docs.columns if c != count]
    # Together in one column, the documents' own names can't clash with those used here.
    rows = (
        docs.select(F.struct(*kept).alias("own"))
        .withColumn("found", F.transform(found, _parts))
        .withColumn("new", F.transform("found", lambda parts: F.transform(parts, lambda p: F.when(p["kept"], p["value"]).otherwise(pseudonym(key, p["value"])))))
        .withColumn("between", F.when(F.col("found").isNotNull(), between))
    )
    return rows.select(
        *[F.when(F.col("found").isNull(), own).otherwise(joined).alias(c) if c == text else F.col("own")[c].alias(c) for c in kept],
        F.when(F.col("found").isNull(), 0).otherwise(changed).cast("int").alias(count),
    )
