"""Format-preserving pseudonyms for personal data.

Numbers and dates that pass their format's validation are permuted within that
format by a keyed Feistel network. The permutation depends on the key alone, so
a value has the same pseudonym in every document, different values never share
one, and whoever holds the key could undo it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.expressions import let

ROUNDS = 8

CARD = r"(?<![\w.])(?:\d{4}(?:[ -]?\d{4}){3}(?:[ -]?\d{1,3})?|\d{4}[ -]?\d{6}[ -]?\d{4,5}|\d{13,19})(?!\w)"

#: Country codes by how many digits follow them; the last entry has all other codes.
PHONE_DIGITS = {
    "10": "1|7|52|54|57|58|63|90|91|92|98", "9": "27|31|33|34|41|48|51|56|61|351|380|420|421", "8": "45|47|65|852",
    "9,10": "44|81", "10,11": "55|86", "8,9": "32|66|353|966|971|972",
    "7,12": "20|3[069]|4[0369]|53|6[0246]|8[24]|9[345]|2[1-689]\\d|3[578]\\d|42\\d|50\\d|59\\d|6[789]\\d|8[0578]\\d|9[679]\\d",
}
PHONE = r"(?<![\w+])\+(?:\d{1,3} ?\(\d{2,4}\) ?\d{3}[ -]?\d{4}|" + "|".join(
    rf"(?:{codes})(?: ?\(0\))?(?:[ ().-]{{0,2}}\d){{{digits}}}" for digits, codes in PHONE_DIGITS.items()) + r")(?!\d)"
#: Numbers of the North American plan without their country code.
LOCAL_PHONE = r"(?<![\w+./-])(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}(?![\w/-])"

#: Countries by the length of their account numbers, without country and check digits.
ACCOUNT_LENGTHS = {
    11: "NO", 12: "BE", 14: "DK|FI|FO|GL|NL", 15: "MK|SI", 16: "AT|BA|EE|KZ|LT|LU|XK", 17: "CH|CR|HR|LI|LV", 18: "BG|BH|DE|GB|GE|IE|ME|RS",
    19: "AE|GI|IL|IQ|TL", 20: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 21: "PT|ST", 22: "IS|TR", 23: "FR|GR|IT|MC|MR|SM",
    24: "AL|AZ|CY|DO|GT|HU|LB|PL|SV|BY", 25: "BR|EG|PS|QA|UA", 26: "JO|KW|MU", 27: "MT|SC",
}
ACCOUNT = r"(?<![0-9A-Za-z])(?:" + "|".join(
    rf"(?:{own})\d\d(?: ?[0-9A-Z]){{{length}}}" for length, own in ACCOUNT_LENGTHS.items()) + r")(?![0-9A-Za-z])"

ADDRESS = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)"
HEX = "[0-9A-Fa-f]{1,4}"
#: Global, local and link addresses, whole or with one run of zeros left out.
LONG_ADDRESS = (rf"(?<![\w:.])(?=[23Ff][0-9A-Fa-f]{{3}}:)(?:(?:{HEX}:){{7}}{HEX}|{HEX}(?::{HEX}){{0,5}}::(?:{HEX}(?::{HEX}){{0,5}})?)(?![\w:])")

YEAR, MONTH_OR_DAY = r"(?:1[89]|2[01])\d\d", r"(?:0?[1-9]|[12]\d|3[01])"
DATE = "(?:" + "|".join(
    [rf"(?<![\w-]){YEAR}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\w-])"]
    + [rf"(?<![\w./-]){YEAR}{mark}{MONTH_OR_DAY}{mark}{MONTH_OR_DAY}(?![\w/-])" for mark in ("/", r"\.")]
    + [rf"(?<![\w./-]){MONTH_OR_DAY}{mark}{MONTH_OR_DAY}{mark}{YEAR}(?![\w/-])" for mark in ("/", r"\.", "-")]) + ")"
MAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
SECRET = r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])"
PRIVATE = "|".join([MAIL, ACCOUNT, PHONE, ADDRESS, LONG_ADDRESS, DATE, SECRET, CARD, LOCAL_PHONE])

#: Dates are permuted within the 400 years from this day on, a whole cycle of the calendar.
FIRST_DAY, CYCLE_DAYS = "1800-01-01", 146_097


def feistel(left: Column, right: Column, left_size: int | Column, right_size: int | Column, key: str, kind: str) -> Column:
    """A keyed permutation of pairs of whole numbers below the two sizes, as struct ``left, right``.

    Each round adds a keyed hash of one half to the other half, which can be taken back.
    """
    left_size, right_size = (F.lit(n).cast("long") if isinstance(n, int) else n.cast("long") for n in (left_size, right_size))
    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))

    def mixed(number: int, half: Column, size: Column) -> Column:
        text = F.concat_ws("|", F.lit(key), F.lit(kind), F.lit(number).cast("string"), left_size.cast("string"), right_size.cast("string"), half.cast("string"))
        return F.pmod(F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long"), size)

    state = start
    for number in range(ROUNDS):
        if number % 2:
            state = let(state, lambda s, n=number: F.struct(s.left.alias("left"), ((s.right + mixed(n, s.left, right_size)) % right_size).alias("right")))
        else:
            state = let(state, lambda s, n=number: F.struct(((s.left + mixed(n, s.right, left_size)) % left_size).alias("left"), s.right.alias("right")))
    return state


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Digits permuted among all digit strings of their length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    halves = feistel(F.substr(digits, F.lit(1), half), F.substr(digits, half + 1, rest), F.pow(F.lit(10.0), half), F.pow(F.lit(10.0), rest), key, kind)
    return let(halves, lambda h: F.concat(F.lpad(h.left.cast("string"), half, F.lit("0")), F.lpad(h.right.cast("string"), rest, F.lit("0"))))


def check_sum(digits: Column) -> Column:
    """Sum of a digit string by the card rule, where the second digit from the right and every other one on count double."""
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), lambda d, at: let(
        d.cast("int") * (1 + at % 2), lambda n: F.when(n > 9, n - 9).otherwise(n))), F.lit(0), lambda total, n: total + n)


def with_digits(text: Column, digits: Column) -> Column:
    """The text with its digits replaced by others, one by one; all else keeps its place."""
    marks = F.split(text, "")
    return F.array_join(F.transform(marks, lambda mark, at: F.when(mark.rlike("^[0-9]$"), F.substr(
        digits, F.length(F.regexp_replace(F.substr(text, F.lit(1), at + 1), "[^0-9]", "")), F.lit(1))).otherwise(mark)), "")


def remainder_97(text: Column) -> Column:
    """Remainder of an account number by 97, with A to Z as 10 to 35."""
    return F.aggregate(F.split(text, ""), F.lit(0), lambda total, mark: F.when(mark == "", total).when(
        mark.rlike("[0-9]"), (total * 10 + mark.cast("int")) % 97).otherwise((total * 100 + F.ascii(mark) - 55) % 97))


def account_pseudonym(found: Column, digits: Column, key: str) -> Column:
    """An account number with other digits and their check digits. Letters, which name country and bank, stay."""
    plain = F.replace(found, F.lit(" "), F.lit(""))
    country, rest = F.substring(plain, 1, 2), F.substr(plain, F.lit(5))
    inner = permuted_digits(F.substr(digits, F.lit(3)), key, "account")
    new = let(inner, lambda own: F.concat(F.lpad((98 - remainder_97(F.concat(with_digits(rest, own), country, F.lit("00")))).cast("string"), 2, "0"), own))
    return F.when(remainder_97(F.concat(rest, F.substring(plain, 1, 4))) == 1, with_digits(found, new)).otherwise(found)


def long_address_pseudonym(found: Column, key: str) -> Column:
    """An address of eight groups, written in full. Its network and its interface are permuted each for itself."""
    def groups(text: Column) -> Column:
        return F.filter(F.split(text, ":"), lambda group: group != "")

    left, right = groups(F.substring_index(found, "::", 1)), F.when(found.contains("::"), groups(F.substring_index(found, "::", -1))).otherwise(groups(F.lit("")))
    whole = F.concat(left, F.array_repeat(F.lit("0"), 8 - F.size(left) - F.size(right)), right)
    number = F.array_join(F.transform(whole, lambda group: F.lpad(group, 4, "0")), "")

    def half(number: Column, start: int, kind: str) -> Column:
        parts = [F.conv(F.substring(number, at, 8), 16, 10).cast("long") for at in (start, start + 8)]
        return let(feistel(*parts, 1 << 32, 1 << 32, key, kind), lambda h: F.concat(F.lpad(F.hex(h.left), 8, "0"), F.lpad(F.hex(h.right), 8, "0")))

    new = let(number, lambda n: F.lower(F.concat(half(n, 1, "network"), half(n, 17, "interface"))))
    return F.when(F.size(whole) == 8, F.regexp_replace(new, r"(.{4})(?=.)", "$1:")).otherwise(found)


def date_pseudonym(found: Column, key: str) -> Column:
    """A date in the order and with the marks of the one found; day before month where both orders are possible."""
    first = F.lit(FIRST_DAY).cast("date")
    mark = F.regexp_extract(found, r"\d([/.-])", 1)
    plain = F.translate(found, "/.", "--")

    def permuted(day: Column) -> Column:
        return let(feistel(F.floor(day / 5411), day % 5411, CYCLE_DAYS // 5411, 5411, key, "date"), lambda d: (d.left * 5411 + d.right).cast("int"))

    def written(date: Column, form: str) -> Column:
        return let(permuted(F.datediff(date, first)), lambda day: F.date_format(F.date_add(first, day), form))

    def month_first(date: Column) -> Column:
        # Only days after the 12th show this order, so the permutation goes on until it meets one.
        day = F.aggregate(F.sequence(F.lit(1), F.lit(100)), permuted(F.datediff(date, first)), lambda day, _: F.when(
            F.dayofmonth(F.date_add(first, day)) > 12, day).otherwise(permuted(day)))
        return let(day, lambda day: F.date_format(F.date_add(first, day), "MM-dd-yyyy"))

    new = F.when(plain.rlike(r"^\d{4}"), written(F.try_to_date(plain, "yyyy-M-d"), "yyyy-MM-dd")).otherwise(F.coalesce(
        written(F.try_to_date(plain, "d-M-yyyy"), "dd-MM-yyyy"), month_first(F.try_to_date(plain, "M-d-yyyy"))))
    short = F.when(plain.rlike(r"(?:^|-)\d(?:-|$)"), F.regexp_replace(new, r"\b0", "")).otherwise(new)
    return F.coalesce(F.replace(short, F.lit("-"), mark), found)


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one value that the pattern found; a number that fails its validation stays as it is."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    n = F.length(digits)
    card = let(permuted_digits(F.substr(digits, F.lit(1), n - 1), key, "card"), lambda own: F.concat(
        own, F.pmod(-check_sum(F.concat(own, F.lit("0"))), F.lit(10)).cast("string")))
    country = F.length(F.coalesce(F.nullif(F.regexp_extract(found, r"^\+(\d{1,3}) ?\(", 1), F.lit("")), F.regexp_extract(
        found, rf"^\+({'|'.join(PHONE_DIGITS.values())})", 1)))
    phone = F.concat(F.substr(digits, F.lit(1), country), permuted_digits(F.substr(digits, country + 1, n - country), key, "phone"))
    parts = F.transform(F.split(found, r"\."), lambda part: part.cast("int"))
    address = let(feistel(F.get(parts, 0) * 256 + F.get(parts, 1), F.get(parts, 2) * 256 + F.get(parts, 3), 65_536, 65_536, key, "address"),
                  lambda a: F.concat_ws(".", F.floor(a.left / 256), a.left % 256, F.floor(a.right / 256), a.right % 256))
    keyed = F.sha2(F.concat_ws("|", F.lit(key), found), 256)
    secret = F.when(F.upper(found) == found, F.upper(keyed)).otherwise(keyed)
    return (F.when(found.contains("@"), F.concat(F.lit("user-"), F.substring(keyed, 1, 16), F.lit("@example.com")))
            .when(found.startswith("+"), with_digits(found, phone))
            .when(found.contains(":"), long_address_pseudonym(found, key))
            .when(found.rlike(f"^(?:{ACCOUNT})$"), account_pseudonym(found, digits, key))
            .when(found.rlike(f"^(?:{DATE})$"), date_pseudonym(found, key))
            .when(found.rlike(f"^(?:{LOCAL_PHONE})$"), with_digits(found, permuted_digits(digits, key, "phone")))
            .when(found.rlike(r"^\d+\."), address)
            .when((n == F.length(F.regexp_replace(found, "[ -]", ""))) & (n < 20), F.when(check_sum(digits) % 10 == 0, with_digits(found, card)).otherwise(found))
            .otherwise(F.substr(secret, F.lit(1), F.length(found))))


def pseudonymise(df: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``df`` with personal data in ``text`` replaced, and ``n_private``, the number of values replaced.

    Card and account numbers with right check digits, telephone numbers, network
    addresses and dates are permuted within their format. Mail addresses and long
    hexadecimal secrets get a keyed digest in the same form. NULL stays NULL;
    text without such values stays as it is.
    """
    value = F.col(text)
    found = F.regexp_extract_all(value, F.lit(f"({PRIVATE})"), F.lit(1))

    def replaced(found: Column) -> Column:
        new = F.transform(found, lambda one: pseudonym(one, key))
        gaps = F.split(value, PRIVATE)
        return let(new, lambda new: F.struct(F.array_join(F.transform(gaps, lambda gap, at: F.concat(gap, F.coalesce(F.get(new, at), F.lit("")))), "").alias("text"),
                                             F.size(F.filter(F.zip_with(found, new, lambda a, b: a != b), lambda x: x)).alias("n")))

    result = F.when(value.rlike(r"[0-9@]"), let(found, replaced))
    name = "_".join(["private", *df.columns])
    return (df.withColumn(name, result).withColumn(text, F.coalesce(F.col(f"`{name}`.text"), value))
            .withColumn("n_private", F.coalesce(F.col(f"`{name}`.n"), F.lit(0))).drop(name))
