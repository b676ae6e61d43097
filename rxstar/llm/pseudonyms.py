"""Replacing personal data with keyed pseudonyms of the same format.

Card numbers, bank accounts, telephone numbers, social security numbers, IPv4 addresses and dates
are recognised by pattern, validated, and permuted by a Feistel network within the valid values of
their format: a card number becomes another with a right check digit, a date another date.
Equal values get equal pseudonyms in all documents and different values different ones. E-mail
addresses, IPv6 addresses and secret tokens have no small set of valid values; they get a keyed digest of the
same shape. Everything runs as Spark expressions.

No pattern can tell a card number from other digits, as that takes its check digit. So the places
where a right card number begins are marked in the text first; only those are taken for cards, and
digits beside them stay open to the other kinds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

# Country codes of telephone numbers, and those whose numbers mostly have the same count of digits.
COUNTRY = r"(?:7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)(?:[ .\-]?\(0\))?"
COUNTS = {8: "45|47|65|852", 9: "27|31|33|34|41|48|51|61|66|84|351|353|380|420|971|972", 10: "7|30|44|52|57|63|90|91|92", 11: "86"}
NEXT_DIGIT = r"[ .\-]?(?:\(\d{1,4}\)|\d)"
COUNTED = "|".join(rf"(?:{codes})(?:[ .\-]?\(0\))?(?:{NEXT_DIGIT}){{{count}}}(?!\d)" for count, codes in COUNTS.items())
# Sixteen digits after a plus sign are a card number, as telephone numbers have fifteen at most.
ABROAD = rf"(?<![\d+])\+(?!(?:\d{{4}}[ \-]?){{3}}\d{{4}})(?:{COUNTED}|{COUNTRY}(?:{NEXT_DIGIT}){{5,12}}(?!\d))"

MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
SECRET_SIGN = r"(?:token|secret|password|passwd|api[_\-]?key|access[_\-]?key)[\x22']?\s{0,3}[=:]"
SECRET_NAME = SECRET_SIGN + r"\s{0,3}"
# A secret without quotes holds a letter and a digit, which words after a colon don't.
MIXED = r"(?=[A-Za-z+/_\-.=]*\d)(?=[0-9+/_\-.=]*[A-Za-z])"
HEX = "[0-9A-Fa-f]{1,4}"

# Java patterns of the values to look for; they are tried in this order at each place of a text.
# Some begin with a look at the first character, which tells most places apart quickly.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9])[A-Za-z0-9](?:[A-Za-z0-9._%+\-]{0,62}[A-Za-z0-9_%+\-])?@(?:[\p{L}0-9\-]{1,63}\.){1,8}[\p{L}]{2,24}",
    "secret": rf"(?=[apstAPST])(?i:{SECRET_NAME}[\x22'])[A-Za-z0-9+/_\-.=]{{8,}}+(?=[\x22'])",
    "bare_secret": rf"(?=[abpstABPST])(?:(?i:{SECRET_NAME}|(?<!\w)bearer\s{{1,3}}){MIXED}[A-Za-z0-9+/_\-.=]{{7,}}[A-Za-z0-9+/_\-=]|(?<!\w)A[KS]IA[0-9A-Z]{{16}}(?!\w))",
    "account": r"(?=[A-Z])(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "ipv6": rf"(?=[0-9A-Fa-f])(?<![\w:.])(?=[A-Fa-f:]*\d)(?:(?:{HEX}:){{7}}{HEX}|(?:{HEX}:){{1,6}}:(?:{HEX}(?::{HEX}){{0,5}})?)(?![\w:])",
    "worded_date": rf"(?=[\dADFJMNOS])(?<![\w.])(?:\d{{1,2}} (?:{MONTHS})|(?:{MONTHS}) \d{{1,2}},) \d{{4}}(?!\w)",
    "ip": r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\d)",
    "date": r"(?<![\d\-/])(?:\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}-\d{1,2}-\d{4}|(?<!\d\.)\d{1,2}\.\d{1,2}\.\d{4}(?!\.\d))(?![\d\-/])",
    "ssn": r"(?<![\d\-])(?:\d{3}-\d{2}-\d{4}|(?<!\d )\d{3} \d{2} \d{4}(?! \d))(?![\d\-])",
    "phone": r"(?<![\d+])(?:(?:(?:\+?1[ .\-]?)?\(\d{3}\) ?|\+1[ .\-]?\d{3}[ .\-]?)\d{3}[ .\-]?\d{4}|[2-9]\d{2}[ .\-]\d{3}[ .\-]\d{4}|(?<!\d\.)1?[2-9]\d{9}(?!\.\d))(?!\d)|" + ABROAD,
}

# A card number is marked by this character and a letter for its length; the character itself is doubled.
MARK = "\x1a"
LENGTHS = dict(zip(range(13, 20), "abcdefg"))
MARKED_CARD = "|".join(rf"\x1a{letter}\d(?:[ \-]?(?:\x1a[a-g])?\d){{{length - 1}}}" for length, letter in LENGTHS.items())
LETTERED = "|".join(PATTERNS[kind] for kind in ("email", "secret", "bare_secret", "account", "ipv6", "worded_date"))
# The other kinds begin with a digit, a plus sign or a parenthesis, which is quick to see.
NUMBERS = "|".join(PATTERNS[kind] for kind in ("ip", "date", "ssn", "phone"))
# Within a word no value begins but the name of a secret, which tells most places apart before any pattern is tried.
BEGIN = r"(?=[\d+(\x1a]|[apstAPST][aceopACEOP]|(?<![A-Za-z0-9])[A-Za-z])"
ANY = rf"{BEGIN}(?:{LETTERED}|(?=[\d+(])(?:{NUMBERS})|(?=\x1a)(?:\x1a\x1a|{MARKED_CARD}))"

# Each match of `ANY` holds one of these signs. They begin with characters that are rare within words, so a text
# without any is told quickly, while `ANY` has to try each word as the beginning of an address or a secret.
SIGNS = "|".join([
    "@", r"\x1a", rf":(?:{HEX})?:", rf"[=:](?<=(?i:{SECRET_SIGN}))", r"(?i:bearer)\s", "A[KS]IA", r"[A-Z]{2}\d{2}", PATTERNS["worded_date"], NUMBERS
])
SIGNS = rf"(?=[A-Zb\d@:=+(\x1a])(?:{SIGNS})"

# How card numbers are grouped. Among other digits they must also begin like an issuer's number.
GROUPINGS = [(4, 4, 4, 4), (4, 6, 5), (4, 6, 4), (4, 5, 6), (4, 3, 3, 3), (4, 4, 5), (8, 8), (4, 4, 4, 4, 3), (6, 13), (4, 4, 4, 4, 2), (4, 4, 4, 4, 1)]
ISSUER = r"(?=[3-6]|2[2-7]|9792|1\d{3}[ \-]\d{5}[ \-])"
CARD_SHAPES = [r"\d{13,19}", *[ISSUER + r"[ \-]".join(rf"\d{{{size}}}" for size in sizes) for sizes in GROUPINGS]]
# A digit where a card number may begin. Group 1: the longest stretch of up to 19 digits from there;
# group 2: the same if no other digits are beside it, which may then be grouped in any way.
STRETCH = r"\d(?:[ \-]?\d){12,18}"
CARD_START = rf"(?=\d)(?<!\d)(?=({STRETCH})(?!\d))(?=((?<!\d[ \-]){STRETCH}(?![ \-]?\d))?)\d"
BEFORE_CARDS = "|".join([r"\x1a", *[PATTERNS[kind] for kind in ("email", "secret", "bare_secret", "account")], ABROAD, CARD_START])
BEFORE_CARDS = rf"{BEGIN}(?:{BEFORE_CARDS})"


def keyed(key: str, *parts: Column) -> Column:
    """A keyed digest of the parts as 64 hexadecimal digits."""
    inner = F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)
    return F.sha2(F.concat(F.lit(key), inner), 256)


def permute(key: str, kind: str, left: Column, right: Column, lefts: Column | int, rights: Column | int) -> Column:
    """Permute pairs (left, right) with 0 <= left < lefts and 0 <= right < rights, as a struct.

    Each round adds a keyed function of one half to the other half within its own range, which can
    be undone, so the whole is a permutation of all pairs. The rounds run as a fold over their
    numbers, which keeps the expression small.
    """

    def step(pair: Column, turn: Column) -> Column:
        number = lambda half: F.conv(F.substring(keyed(key, F.lit(kind), turn, half), 1, 12), 16, 10).cast("bigint")
        return F.when(
            turn % 2 == 0, F.struct(((pair["l"] + number(pair["r"])) % lefts).alias("l"), pair["r"].alias("r"))
        ).otherwise(F.struct(pair["l"].alias("l"), ((pair["r"] + number(pair["l"])) % rights).alias("r")))

    start = F.struct(left.cast("bigint").alias("l"), right.cast("bigint").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def padded(number: Column, width: Column | int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def pour(digits: Column, shape: Column) -> Column:
    """Put `digits` in the places of the digits of `shape`, keeping all its other characters."""
    place = lambda i: F.length(digits_of(F.substring(shape, F.lit(1), i)))
    char = lambda i: F.substring(shape, i, F.lit(1))
    return F.array_join(
        F.transform(F.sequence(F.lit(1), F.length(shape)), lambda i: F.when(char(i).rlike(r"\d"), F.substring(digits, place(i), F.lit(1))).otherwise(char(i))), ""
    )


def luhn_sum(digits: Column, doubled: int) -> Column:
    """The Luhn sum of digits counted from the right; `doubled` is 1 if the second digit is doubled, 0 if the first."""
    weigh = lambda d, i: F.when(i % 2 == doubled, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d)
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: weigh(d.cast("int"), i))
    return F.aggregate(values, F.lit(0), lambda total, d: total + d)


def is_card(value: Column) -> Column:
    """Whether the digits of a value end in their right check digit and are not all the same."""
    digits = digits_of(value)
    return (luhn_sum(digits, 1) % 10 == 0) & ~digits.rlike(r"^(\d)\1*$")


def mark_cards(text: Column) -> Column:
    """Put a mark before each card number of a text, also where other digits stand beside it.

    Marked numbers may overlap; the first one counts. Digits within e-mail addresses,
    secrets and telephone numbers of other countries are not marked.
    """

    def mark(stretch: Column, alone: Column) -> Column:
        shaped = [F.regexp_extract(stretch, rf"^(?:{shape})(?!\d)", 0) for shape in CARD_SHAPES]
        others = "|".join(PATTERNS[kind] for kind in ("date", "ssn", "phone"))
        free = F.when(alone.rlike(others), "").otherwise(alone)
        cards = F.filter(F.array(*shaped, free), lambda card: F.when(card == "", False).otherwise(is_card(card)))
        letters = F.transform(cards, lambda card: F.substring(F.lit("".join(LENGTHS.values())), F.length(digits_of(card)) - 12, F.lit(1)))
        return F.coalesce(F.concat(F.lit(MARK), F.get(letters, F.lit(0))), F.lit(""))

    found = [F.regexp_extract_all(text, F.lit(BEFORE_CARDS), F.lit(group)) for group in range(3)]
    marked = F.transform(
        F.arrays_zip(*[part.alias(name) for part, name in zip(found, ("value", "stretch", "alone"))]),
        lambda m: F.concat(F.when(m["value"] == MARK, MARK).when(m["stretch"] == "", "").otherwise(mark(m["stretch"], m["alone"])), m["value"]),
    )
    return F.when(text.rlike(rf"\x1a|{CARD_START}"), woven(F.split(text, BEFORE_CARDS, -1), marked)).otherwise(text)


def woven(gaps: Column, values: Column) -> Column:
    """The text of gaps and the values between them, of which there is one less."""
    return F.array_join(F.flatten(F.zip_with(gaps, values, lambda gap, value: F.array(gap, F.coalesce(value, F.lit(""))))), "")


def pseudonym_card(value: Column, key: str) -> Column:
    """Thirteen to nineteen digits with a right check digit; the check digit is worked out anew."""
    digits = digits_of(value)
    body = F.length(digits) - 1

    def permuted(size: int) -> Column:
        half = size // 2
        pair = permute(key, f"card{size}", F.substring(digits, 1, half), F.substring(digits, half + 1, size - half), 10**half, 10 ** (size - half))
        return F.concat(padded(pair["l"], half), padded(pair["r"], size - half))

    number = F.coalesce(*[F.when(body == size, permuted(size)) for size in range(12, 19)])
    checked = F.transform(F.array(number), lambda n: F.concat(n, ((10 - luhn_sum(n, 0) % 10) % 10).cast("string")))[0]
    return pour(checked, value)


def pseudonym_phone(value: Column, key: str) -> Column:
    """The country code stays; the digits after it are permuted, and their first stays one that may come first.

    North American numbers have ten digits there, with or without the country code before them.
    """
    power = lambda size: F.element_at(F.array(*[F.lit(10**k) for k in range(10)]), size + 1)
    abroad = value.rlike(r"^\+[2-9]")
    code = F.when(abroad, digits_of(F.regexp_extract(value, rf"^\+{COUNTRY}", 0))).otherwise(F.left(digits_of(value), F.length(digits_of(value)) - 10))

    def permuted(parts: Column) -> Column:
        digits, size = parts["digits"], parts["size"]
        left, right = F.left(digits, size).cast("bigint"), F.substring(digits, size + 1, F.length(digits) - size)
        # Area codes begin with 2 to 9, numbers abroad with 1 to 9; others are permuted among themselves.
        border = F.when(parts["abroad"], 1).otherwise(2) * power(size - 1)
        low = F.when(left >= border, border).otherwise(0)
        lefts = F.when(left >= border, power(size) - border).otherwise(border)
        pair = permute(key, "phone", left - low, right, lefts, power(F.length(right)))
        return F.transform(F.array(pair), lambda p: F.concat(parts["code"], padded(p["l"] + low, size), padded(p["r"], F.length(right))))[0]

    digits = F.substring(digits_of(value), F.length(code) + 1, F.length(value))
    size = F.when(abroad, F.floor(F.length(digits) / 2).cast("int")).otherwise(3)
    parts = F.struct(code.alias("code"), digits.alias("digits"), size.alias("size"), abroad.alias("abroad"))
    return pour(F.transform(F.array(parts), permuted)[0], value)


def pseudonym_ssn(value: Column, key: str) -> Column:
    """Areas 001 to 899 but 666, groups from 01, serials from 0001."""
    sign = F.substring(value, 4, 1)
    area, group, serial = (F.split_part(value, sign, F.lit(k)).cast("bigint") for k in (1, 2, 3))
    valid = (area > 0) & (area < 900) & (area != 666) & (group > 0) & (serial > 0)
    pair = permute(key, "ssn", area - F.when(area > 666, 2).otherwise(1), (group - 1) * 9999 + serial - 1, 898, 99 * 9999)
    text = F.transform(F.array(pair), lambda p: F.concat_ws(
        "-", padded(p["l"] + F.when(p["l"] >= 665, 2).otherwise(1), 3), padded(F.floor(p["r"] / 9999) + 1, 2), padded(p["r"] % 9999 + 1, 4)
    ))[0]
    return F.when(valid, F.replace(text, F.lit("-"), sign)).otherwise(value)


def account_rest(account: Column) -> Column:
    """What an account number leaves when divided by 97, its first four characters moved to the end and A read as 10."""
    moved = F.split(F.concat(F.substring(account, F.lit(5), F.length(account)), F.left(account, F.lit(4))), "")
    return F.aggregate(moved, F.lit(0), lambda rest, c: F.when(c.rlike(r"\d"), rest * 10 + F.try_to_number(c, F.lit("9")).cast("int")).otherwise(rest * 100 + F.ascii(c) - 55) % 97)


def pseudonym_account(value: Column, key: str) -> Column:
    """International bank account numbers with right check digits: the country and all letters stay."""
    bare = F.replace(value, F.lit(" "), F.lit(""))
    digits = F.substring(digits_of(bare), F.lit(3), F.length(bare))
    half = F.floor(F.length(digits) / 2).cast("int")
    power = lambda size: F.element_at(F.array(*[F.lit(10**k).cast("bigint") for k in range(16)]), size + 1)
    left, right = F.left(digits, half), F.substring(digits, half + 1, F.length(digits))
    country = F.regexp_replace(bare, r"\d", "")
    pair = permute(key, "account", F.concat(F.lit("0"), left), right, power(half), power(F.length(right)))
    new = F.transform(F.array(pair), lambda p: pour(F.concat(F.lit("00"), padded(p["l"], half), padded(p["r"], F.length(right))), value))
    checked = F.transform(new, lambda n: F.concat(F.left(n, F.lit(2)), padded(98 - account_rest(F.replace(n, F.lit(" "), F.lit(""))), 2), F.substring(n, F.lit(5), F.length(n))))[0]
    valid = (account_rest(bare) == 1) & F.length(bare).between(15, 34) & (F.length(digits).between(8, 30)) & (F.length(country) < 20)
    return F.when(valid, F.when(half > 0, checked)).otherwise(value)


def pseudonym_ipv6(value: Column, key: str) -> Column:
    """An address in the range reserved for documentation."""
    digest = keyed(key, F.lit("ipv6"), F.lower(value))
    return F.concat_ws(":", F.lit("2001:db8"), *[F.substring(digest, 1 + 4 * k, 4) for k in range(6)])


def pseudonym_ip(value: Column, key: str) -> Column:
    """Four numbers up to 255; unspecified, loopback and broadcast addresses name nobody and stay."""
    part = lambda k: F.split_part(value, F.lit("."), F.lit(k)).cast("bigint")
    valid = (part(1) < 256) & (part(2) < 256) & (part(3) < 256) & (part(4) < 256)
    common = value.isin("0.0.0.0", "127.0.0.1", "255.255.255.255")
    pair = permute(key, "ip", part(1) * 256 + part(2), part(3) * 256 + part(4), 65536, 65536)
    text = F.transform(F.array(pair), lambda p: F.concat_ws(
        ".", *[x.cast("string") for x in (F.floor(p["l"] / 256), p["l"] % 256, F.floor(p["r"] / 256), p["r"] % 256)]
    ))[0]
    return F.when(valid & ~common, text).otherwise(value)


def pseudonym_date(value: Column, key: str) -> Column:
    """Calendar dates from 1900 to 2099: 73,049 days, or 17 times 4,297.

    Where the year comes last, the month is first before a slash and the day before other signs, unless
    only the other order gives a date. So that the order can be told from the pseudonym as well, days up
    to the 12th are permuted among themselves, by going on until one is met, and so are the later ones.
    """
    first = F.lit("1900-01-01").cast("date")
    sign = F.regexp_extract(value, r"\D", 0)
    part = lambda k: F.get(F.split(value, r"\D"), F.lit(k))
    day_of = lambda *order: F.datediff(F.try_to_date(F.concat_ws("-", *map(part, order)), "yyyy-M-d"), first)
    early = lambda day: F.dayofmonth(F.date_add(first, day.cast("int"))) <= 12

    def permuted(day: Column) -> Column:
        pair = permute(key, "date", F.floor(day / 4297), day % 4297, 17, 4297)
        return F.transform(F.array(pair), lambda p: p["l"] * 4297 + p["r"])[0]

    def written(found: Column) -> Column:
        day = found["day"].cast("bigint")
        new = F.aggregate(F.sequence(F.lit(1), F.lit(99)), permuted(day), lambda now, _: F.when(early(now) == early(day), now).otherwise(permuted(now)))
        return F.transform(F.array(new), lambda n: F.date_format(F.date_add(first, n.cast("int")), "yyyy-MM-dd"))[0]

    def tried(order: tuple, form: str) -> Column:
        day = day_of(*order)
        return F.when(day.between(0, 73048), F.struct(day.alias("day"), F.lit(form).alias("form")))

    year_first, month_first, day_first = tried((0, 1, 2), "$1-$2-$3"), tried((2, 0, 1), "$2-$3-$1"), tried((2, 1, 0), "$3-$2-$1")
    found = F.when(value.rlike(r"^\d{4}"), year_first).when(sign == "/", F.coalesce(month_first, day_first)).otherwise(F.coalesce(day_first, month_first))
    text = F.transform(F.array(found), lambda f: F.when(f.isNotNull(), F.regexp_replace(written(f), F.lit(r"(\d+)-(\d+)-(\d+)"), f["form"])))[0]
    return F.coalesce(F.replace(text, F.lit("-"), sign), value)


def pseudonym_worded_date(value: Column, key: str) -> Column:
    """Dates with the month as an English word get the same other date as those in figures."""

    def renamed(form: str) -> Column:
        day = F.date_format(F.try_to_timestamp(value, F.lit(form)), "yyyy-MM-dd")
        return F.date_format(F.try_to_timestamp(F.transform(F.array(day), lambda d: pseudonym_date(d, key))[0], F.lit("yyyy-MM-dd")), form)

    return F.coalesce(F.when(value.rlike(r"^\d"), renamed("d MMMM yyyy")).otherwise(renamed("MMMM d, yyyy")), value)


def pseudonym_email(value: Column, key: str) -> Column:
    """A made-up user at a made-up host of a domain reserved for examples; case is ignored."""
    host = F.lower(F.split_part(value, F.lit("@"), F.lit(2)))
    return F.concat(
        F.lit("user."), F.substring(keyed(key, F.lit("user"), F.lower(value)), 1, 16), F.lit("@h"), F.substring(keyed(key, F.lit("host"), host), 1, 8), F.lit(".example.org")
    )


def pseudonym_secret(value: Column, key: str) -> Column:
    """The name before the secret and padding at its end stay; the rest becomes as many hexadecimal digits."""
    named = rf"(?i)^(?:{SECRET_NAME}[\x22']?|bearer\s+|A[KS]IA)"
    secret = F.regexp_replace(value, named, "")
    padding = F.regexp_extract(value, r"=*$", 0)
    name = F.left(value, F.length(value) - F.length(secret))
    size = F.length(secret) - F.length(padding)
    digest = F.repeat(keyed(key, F.lit("secret"), secret), F.ceil(size / 64).cast("int"))
    return F.concat(name, F.left(F.when(name.rlike("^A[KS]IA$"), F.upper(digest)).otherwise(digest), size), padding)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of `ANY`; a match that is no valid value stays as it is."""
    kinds = {
        "bare_secret": pseudonym_secret, "email": pseudonym_email, "account": pseudonym_account, "ipv6": pseudonym_ipv6, "worded_date": pseudonym_worded_date, "ip": pseudonym_ip, "date": pseudonym_date, "ssn": pseudonym_ssn, "phone": pseudonym_phone,
    }
    card = F.transform(F.array(F.regexp_replace(value, r"\x1a[a-g]", "")), lambda bare: pseudonym_card(bare, key))[0]
    result = F.when(value == MARK * 2, MARK).when(value.startswith(MARK), card).when(value.rlike(r"[\x22'][^\x22']*$"), pseudonym_secret(value, key))
    for kind, replace in kinds.items():
        bare = PATTERNS[kind]
        result = result.when(value.rlike(f"^(?:{bare})$"), replace(value, key))
    return result.otherwise(value)


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace the personal data in a text column; all other columns and texts stay as they are.

    The text is split at the matches, each match is replaced, and the parts are put together again.
    Null texts stay null. Repeated rows get equal results. The key decides the pseudonyms: keep it
    secret, and use one key for all tables that are to stay linked.
    """
    column = F.col(f"`{text}`")

    def replaced(marked: Column) -> Column:
        values = F.transform(F.regexp_extract_all(marked, F.lit(ANY), F.lit(0)), lambda value: pseudonym(value, key))
        return F.when(marked.rlike(SIGNS) & marked.rlike(ANY), woven(F.split(marked, ANY, -1), values)).otherwise(marked)

    return docs.withColumn(text, F.transform(F.array(mark_cards(column)), replaced)[0])
