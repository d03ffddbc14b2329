"""Format-preserving pseudonyms for personal numbers, dates and addresses.

Card, account and telephone numbers, network addresses and dates are checked
and then moved to another valid value of the same form by a keyed Feistel
permutation.  Equal values get equal pseudonyms in all documents, different
ones different pseudonyms, and nobody can undo it without the key.  E-mail
addresses and secrets, which have no fixed form, get a keyed digest.

Everything is a column expression, so texts never leave Spark's own format.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10

# What may be personal, by form.  The values are checked afterwards.
EMAIL = r"(?<![\w.+-])[\w.+-]{1,64}+@[\w-]{1,63}(?:\.[\w-]{1,63}){1,8}"
# A quoted secret ends at its closing quote.  Another one ends at white space, a quote or an angle bracket,
# and looks like one: no name with a bracket after it, as in program code, but letters and digits, or very long.
SECRET = (
    r"(?<![A-Za-z])(?i:token|secret|password|passwd|api_?key)[\"']? ?[:=] ?"
    r"(?:\".+?(?<!\\)(?=\")|'.+?(?<!\\)(?=')|(?![A-Za-z_][\w.]*[(\[])"
    r"(?:(?=[^\s\"'<>]{6})(?=[^\s\"'<>\d]*\d)(?=[^\s\"'<>A-Za-z]*[A-Za-z])|(?=\d{6})|(?=[\w-]{24}))[^\s\"'<>]+)"
)
# Length of the account numbers of each country; they may hold letters.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST", 26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
ACCOUNT = (
    r"(?<!\w)(?=[A-Z]{2}\d\d)(?:" + "|".join(rf"(?:{names})\d\d(?: ?[A-Z0-9]){{{n - 4}}}(?!\w)" for n, names in ACCOUNT_LENGTHS.items())
    + r"|[A-Z]{2}\d{2}(?: ?\d{4}){2,6}(?: ?\d{1,3})?(?!\w))"
)
PHONE = (
    r"(?<![\w+])\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)"
    r"|(?<![\w+])\+[2-9]\d{0,2}(?:[ .-]?\(?\d{1,4}\)?){2,5}(?!\d)"
    r"|(?<!\w)\(\d{3}\) ?\d{3}-\d{4}(?!\w)|(?<![\w-])\d{3}-\d{3}-\d{4}(?![\w-])"
)
NETWORK = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)"
DATE = r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?![\w/-]|\.\d)"
CARD = r"(?<![\w.-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)"
PERSONAL = "|".join([EMAIL, SECRET, ACCOUNT, PHONE, NETWORK, DATE, CARD])


def keyed_number(key: str, *of: Column) -> Column:
    """A number of 60 bits that depends on the key and all the given values."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *[c.cast("string") for c in of]), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permute(key: str, form: Column, a: Column, b: Column, a_values: Column, b_values: Column) -> Column:
    """A keyed permutation of all pairs with a < a_values and b < b_values, another one for each `form`.

    In turn each half is moved, within its range, by a number that the other
    half and the key determine; so every step can be undone.
    """

    def step(pair: Column, turn: Column) -> Column:
        first = turn % 2 == 1
        by = keyed_number(key, form, turn, F.when(first, pair["b"]).otherwise(pair["a"]))
        return F.struct(
            F.when(first, (pair["a"] + by % a_values) % a_values).otherwise(pair["a"]).alias("a"),
            F.when(first, pair["b"]).otherwise((pair["b"] + by % b_values) % b_values).alias("b"),
        )

    start = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def letters(text: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.substr(text, i, F.lit(1)))


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def with_digits(text: Column, digits: Column) -> Column:
    """`text` with its digits replaced by the given ones, all else in place."""
    place = lambda i: F.length(digits_of(F.substr(text, F.lit(1), i)))
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.when(
        F.substr(text, i, F.lit(1)).between("0", "9"), F.substr(digits, place(i), F.lit(1))
    ).otherwise(F.substr(text, i, F.lit(1)))), "")


def permute_digits(key: str, kind: str, digits: Column) -> Column:
    """Another string of as many digits."""
    left = F.floor(F.length(digits) / 2).cast("int")
    right = F.length(digits) - left
    size = lambda n: F.pow(F.lit(10.0), n).cast("long")
    moved = permute(
        key, F.concat(F.lit(kind), F.length(digits)), F.substr(digits, F.lit(1), left), F.substr(digits, left + 1, right), size(left), size(right)
    )
    # One lambda, so that the permutation is worked out once.
    return F.transform(F.array(moved), lambda p: F.concat(F.lpad(p["a"].cast("string"), left, F.lit("0")), F.lpad(p["b"].cast("string"), right, F.lit("0"))))[0]


def checksum(digits: Column) -> Column:
    """Luhn's sum: every second digit from the right counts twice, 9 less if above 9."""
    values = F.transform(letters(F.reverse(digits)), lambda c, i: c.cast("int") * (1 + i % 2) - F.when((i % 2 == 1) & (c > "4"), 9).otherwise(0))
    return F.aggregate(values, F.lit(0), lambda total, x: total + x)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def card(key: str, found: Column) -> Column:
    """Keeps the first digit, which names the kind of card, and a valid check digit."""

    def moved(digits: Column) -> Column:
        inner = permute_digits(key, "card", F.substr(digits, F.lit(2), F.length(digits) - 2))
        check = lambda body: F.concat(body, ((10 - checksum(F.concat(body, F.lit("0"))) % 10) % 10).cast("string"))
        new = let(F.concat(F.substr(digits, F.lit(1), F.lit(1)), inner), check)
        return F.when(checksum(digits) % 10 == 0, let(new, lambda d: with_digits(found, d))).otherwise(found)

    return let(digits_of(found), moved)


def remainder(text: Column) -> Column:
    """The number `text` modulo 97, where A to Z stand for 10 to 35."""

    def add(total: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code < 65, (total * 10 + code - 48) % 97).otherwise((total * 100 + code - 55) % 97)

    return F.aggregate(letters(text), F.lit(0), add)


def account(key: str, found: Column) -> Column:
    """International account numbers: country, a bank's four letters and length stay, the check digits are right."""

    def moved(plain: Column) -> Column:
        country, body = F.substr(plain, F.lit(1), F.lit(2)), F.substr(plain, F.lit(5), F.length(plain) - 4)
        digits = digits_of(body)

        def other_letters(body: Column) -> Column:
            # Moved by a number that the new digits determine, so this can be undone.
            by = lambda i: keyed_number(key, F.lit("account"), digits_of(body), i) % 26
            return F.array_join(F.transform(letters(body), lambda c, i: F.when(
                (i >= 4) & (c >= "A"), F.char(65 + (F.ascii(c) - 65 + by(i)) % 26)).otherwise(c)), "")

        checked = lambda b: F.concat(country, F.lpad((98 - remainder(F.concat(b, country, F.lit("00")))).cast("string"), 2, "0"), b)
        new = let(let(let(with_digits(body, permute_digits(key, "account", digits)), other_letters), checked), lambda n: with_letters(found, n))
        valid = (F.length(digits) > 1) & (remainder(F.concat(body, F.substr(plain, F.lit(1), F.lit(4)))) == 1)
        return F.when(valid, new).otherwise(found)

    return let(F.replace(found, F.lit(" "), F.lit("")), moved)


def with_letters(text: Column, new: Column) -> Column:
    """`text` with all but its spaces replaced by the characters of `new`."""
    place = lambda i: F.length(F.replace(F.substr(text, F.lit(1), i), F.lit(" "), F.lit("")))
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.when(
        F.substr(text, i, F.lit(1)) == " ", " ").otherwise(F.substr(new, place(i), F.lit(1)))), "")


def phone(key: str, found: Column) -> Column:
    """Keeps the country code and the digit after it; 8 to 15 digits are a number."""

    def moved(digits: Column) -> Column:
        head = F.when(~found.startswith("+"), 1).when(found.startswith("+1"), 2).otherwise(3)
        new = F.concat(F.substr(digits, F.lit(1), head), permute_digits(key, "phone", F.substr(digits, head + 1, F.length(digits) - head)))
        return F.when(F.length(digits).between(8, 15), let(new, lambda d: with_digits(found, d))).otherwise(found)

    return let(digits_of(found), moved)


def network(key: str, found: Column) -> Column:
    """Any other address of four numbers below 256."""

    def moved(parts: Column) -> Column:
        pair = permute(key, F.lit("network"), parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], F.lit(65536), F.lit(65536))
        text = lambda p: F.concat_ws(".", *[x.cast("string") for half in (p["a"], p["b"]) for x in (F.floor(half / 256), half % 256)])
        return F.when(F.forall(parts, lambda n: n < 256), let(pair, text)).otherwise(found)

    return let(F.split(found, r"\.").cast("array<int>"), moved)


def other_day(key: str, day: Column) -> Column:
    """Another day of the same century, for days from 1900 to 2099."""
    late = F.year(day) >= 2000
    first = F.when(late, F.lit("2000-01-01")).otherwise("1900-01-01").cast("date")
    n = F.datediff(day, first)
    # The days of a century: 75 x 487 and, as 1900 was no leap year, 92 x 397.
    a_values, b_values = F.when(late, 75).otherwise(92), F.when(late, 487).otherwise(397)
    pair = permute(key, F.concat(F.lit("date"), late.cast("string")), F.floor(n / b_values), n % b_values, a_values, b_values)
    return let(pair, lambda p: F.date_add(first, (p["a"] * b_values + p["b"]).cast("int")))


def date(key: str, found: Column) -> Column:
    """Another day of the same century.  With slashes the month comes first, unless it is above 12."""
    day_first = found.contains("/") & (F.substr(found, F.lit(1), F.lit(2)) > "12")
    pick = lambda use: F.when(found.contains("-"), use("yyyy-MM-dd")).when(found.contains("."), use("dd.MM.yyyy")).when(day_first, use("dd/MM/yyyy")).otherwise(use("MM/dd/yyyy"))

    def moved(day: Column) -> Column:
        # Days up to the 12th would read as month first: go on to the next day that doesn't.
        further = lambda d, _: F.when(F.dayofmonth(d) <= 12, other_day(key, d)).otherwise(d)
        turns = F.when(day_first, F.sequence(F.lit(1), F.lit(64))).otherwise(F.array().cast("array<int>"))
        new = F.aggregate(turns, other_day(key, day), further)
        return F.when(F.year(day).between(1900, 2099), let(new, lambda d: pick(lambda form: F.date_format(d, form)))).otherwise(found)

    return let(F.try_to_timestamp(found, pick(F.lit)).cast("date"), moved)


def email(key: str, found: Column) -> Column:
    return F.concat(F.lit("user"), F.lpad(keyed_number(key, F.lit("email"), F.lower(found)).cast("string"), 19, "0"), F.lit("@example.com"))


def secret(key: str, found: Column) -> Column:
    """The name before the secret stays; the secret is as long as before, but has at least 16 characters."""
    name = F.regexp_extract(found, r"^[^:=]*[:=] ?[\"']?", 0)
    value = F.substr(found, F.length(name) + 1, F.length(found))
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit("secret"), value), 512)
    size = F.greatest(F.length(value), F.lit(16))
    return F.concat(name, F.substr(F.repeat(digest, F.ceil(size / 128).cast("int")), F.lit(1), size))


def pseudonym(key: str, found: Column) -> Column:
    """What stands for a match of PERSONAL; the match itself if it isn't valid."""
    return (
        F.when(found.rlike("[:=]"), secret(key, found))
        .when(found.contains("@"), email(key, found))
        .when(found.rlike("^[A-Z]"), account(key, found))
        .when(found.rlike(rf"^(?:{PHONE})$"), phone(key, found))
        .when(found.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), network(key, found))
        .when(found.rlike(r"^(\d{4}-\d\d-\d\d|\d\d([./])\d\d\2\d{4})$"), date(key, found))
        .otherwise(card(key, found))
    )


def pseudonymise(df: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace personal values in the column `text` and add `n_pseudonyms`, how many.

    Numbers that fail their check, and all other text, stay as they are.  A
    null text stays null with 0 pseudonyms.  An existing column
    `n_pseudonyms` is replaced.
    """
    parts = {"_found": F.regexp_extract_all(F.col(text), F.lit(PERSONAL), F.lit(0))}
    df = df.drop("n_pseudonyms").withColumns(parts)
    df = df.withColumn("_new", F.transform("_found", lambda m: F.coalesce(pseudonym(key, m), m)))
    between = F.zip_with(F.split(text, PERSONAL, -1), "_new", lambda before, new: F.concat(before, F.coalesce(new, F.lit(""))))
    changed = F.size(F.filter(F.zip_with("_found", "_new", lambda a, b: a != b), lambda x: x))
    return df.withColumns({
        text: F.when(F.size("_found") > 0, F.array_join(between, "")).otherwise(F.col(text)),
        "n_pseudonyms": F.when(F.size("_found") > 0, changed).otherwise(0),
    }).drop("_found", "_new")
