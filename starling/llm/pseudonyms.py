"""Format-preserving pseudonyms for personal data, in Spark's own functions only.

Found in a text and replaced by a value of the same kind:

* card numbers with a valid check digit: other digits, again with a valid one
* telephone numbers and social security numbers: the country code and all punctuation stay
* IPv4 addresses
* dates that exist, written 2001-12-31, 31.12.2001 or 12/31/2001, of the years 1800 to 2199
* e-mail addresses: the name before the @ becomes letters, as many as it had

Numbers and dates go through a keyed Feistel network: each value is a number below
a * b, kept as two parts, and every round adds a hash of one part to the other. That
is a permutation of the format's values: equal values stay equal in all
documents, different ones stay different, and only the key's owner can tell
which they were. Numbers that fail validation are not personal data and stay.

Null texts stay null; all other columns and the number of rows are untouched.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_SETTING = "starling.pseudonym.key"
ROUNDS = 8
#: 400 years, after which the calendar repeats, have 189 * 773 days.
FIRST_DAY, DAY_PARTS = "1800-01-01", (189, 773)

PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)|(?<![\w+(])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?![\w-])",
    "date": r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?![\w/-]|\.\d)",
    "ip": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)",
    "ssn": r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])",
}
#: Groups of digits that may hold a card number, up to where another kind of value begins.
PATTERNS["card"] = rf"(?<![\w-])(?=\d(?:[ -]?\d){{12}})\d++(?:[ -](?!{'|'.join(PATTERNS[k] for k in ('phone', 'date', 'ip', 'ssn'))})\d++)*(?![\w-])"
#: How card numbers are written: unbroken, or in the groups printed on cards with one separator throughout.
CARD = r"^(?:\d{13,19}|\d{4}([ -])(?:\d{4}\1\d{4}\1\d{1,4}(?:\1\d{3})?|\d{6}\1\d{4,5}))$"
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def feistel(high: Column, low: Column, parts: tuple[Column | int, Column | int], kind: str, key: str) -> Column:
    """A keyed permutation of the pairs (high, low) with high < parts[0] and low < parts[1]."""
    a, b = (F.lit(p).cast("long") if isinstance(p, int) else p for p in parts)

    def hashed(part: Column, turn: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn.cast("string"), part.cast("string")), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def step(state: Column, turn: Column) -> Column:
        odd = turn % 2 == 1
        return F.struct(F.when(odd, (state["high"] + hashed(state["low"], turn) % a) % a).otherwise(state["high"]).alias("high"),
                        F.when(odd, state["low"]).otherwise((state["low"] + hashed(state["high"], turn) % b) % b).alias("low"))

    start = F.struct(high.cast("long").alias("high"), low.cast("long").alias("low"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def permuted_digits(digits: Column, kind: str, key: str) -> Column:
    """Other digits, as many as there were (2 to 36)."""
    size = F.length(digits)
    left = F.floor(size / 2).cast("int")
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    return let(feistel(digits.substr(F.lit(1), left), digits.substr(left + 1, size), (power(left), power(size - left)), kind, key),
               lambda out: F.concat(F.lpad(out["high"].cast("string"), left, "0"), F.lpad(out["low"].cast("string"), size - left, "0")))


def refilled(value: Column, digits: Column, skip: Column | int = 0) -> Column:
    """``value`` with ``digits`` in place of its own, except for the first ``skip`` digits."""
    seen = lambda i: F.length(F.regexp_replace(value.substr(F.lit(1), i + 1), "[^0-9]", "")) - skip
    return F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(c.rlike("[0-9]") & (seen(i) > 0), digits.substr(seen(i), F.lit(1))).otherwise(c)), "")


def luhn_sum(digits: Column, first_weight: int) -> Column:
    """The digits added up from the right, every second one doubled; the last one counts ``first_weight`` times."""
    def add(total: Column, i: Column) -> Column:
        d = digits.substr(F.length(digits) - i, F.lit(1)).cast("int") * F.when(i % 2 == 0, first_weight).otherwise(3 - first_weight)
        return total + F.when(d > 9, d - 9).otherwise(d)
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def is_card(value: Column) -> Column:
    """Whether the 13 to 19 digits of ``value`` end in a valid check digit."""
    return let(F.regexp_replace(value, "[^0-9]", ""), lambda digits: F.length(digits).between(13, 19) & (luhn_sum(digits, 1) % 10 == 0))


def card_pseudonym(value: Column, key: str) -> Column:
    """Card numbers among the groups of ``value`` replaced: those in a usual form, or else all groups together."""
    def checked(body: Column) -> Column:
        return F.concat(body, ((10 - luhn_sum(body, 2) % 10) % 10).cast("string"))

    def changed(card: Column) -> Column:
        return let(F.regexp_replace(card, "[^0-9]", ""), lambda digits: let(let(permuted_digits(digits.substr(F.lit(1), F.length(digits) - 1), "card", key), checked),
                                                                            lambda new: refilled(card, new)))

    def of(groups: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            tried = F.transform(F.sequence(F.lit(5), F.lit(1), F.lit(-1)), lambda n: F.array_join(F.slice(groups, i, n), ""))
            cards = F.filter(tried, lambda t: F.when(F.rtrim(F.regexp_replace(t, "-$", "")).rlike(CARD), is_card(t)).otherwise(False))
            taken = lambda found: F.when(F.size(found) > 0, F.struct(F.concat(state["text"], changed(found[0])).alias("text"), (i + F.regexp_count(found[0], F.lit("[0-9]+"))).alias("next")))
            return F.when(i < state["next"], state).otherwise(F.coalesce(let(cards, taken), F.struct(F.concat(state["text"], groups[i - 1]).alias("text"), (i + 1).alias("next"))))

        start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
        return F.aggregate(F.sequence(F.lit(1), F.size(groups)), start, step, lambda state: state["text"])

    usual = let(F.regexp_extract_all(value, F.lit("[0-9]+[ -]?"), F.lit(0)), of)
    return let(usual, lambda new: F.when((new == value) & is_card(value), changed(value)).otherwise(new))


def number_pseudonym(value: Column, kind: str, kept: int, key: str) -> Column:
    """The last ``kept`` digits replaced."""
    def of(digits: Column) -> Column:
        skip = F.length(digits) - kept
        return let(permuted_digits(digits.substr(skip + 1, F.lit(kept)), kind, key), lambda new: refilled(value, new, skip))

    return let(F.regexp_replace(value, "[^0-9]", ""), of)


def ip_pseudonym(value: Column, key: str) -> Column:
    def written(out: Column) -> Column:
        return F.concat_ws(".", *(part.cast("int").cast("string") for p in ("high", "low") for part in (F.floor(out[p] / 256), out[p] % 256)))

    def of(octets: Column) -> Column:
        out = feistel(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], (65536, 65536), "ip", key)
        return F.when(F.forall(octets, lambda x: x <= 255), let(out, written)).otherwise(value)

    return let(F.transform(F.split(value, "[.]"), lambda x: x.cast("int")), of)


def date_pseudonym(value: Column, key: str) -> Column:
    first = F.lit(FIRST_DAY).cast("date")
    forms = F.when(value.rlike("^[0-9]{4}-"), "yyyy-MM-dd").when(value.contains("."), "dd.MM.yyyy").otherwise("MM/dd/yyyy")

    def of(number: Column) -> Column:
        new = let(feistel(F.floor(number / DAY_PARTS[1]), number % DAY_PARTS[1], DAY_PARTS, "date", key),
                  lambda out: F.date_add(first, (out["high"] * DAY_PARTS[1] + out["low"]).cast("int")))
        written = F.when(value.contains("-"), F.date_format(new, "yyyy-MM-dd")).when(value.contains("."), F.date_format(new, "dd.MM.yyyy")).otherwise(F.date_format(new, "MM/dd/yyyy"))
        return F.when(number.between(0, DAY_PARTS[0] * DAY_PARTS[1] - 1), written).otherwise(value)

    return let(F.datediff(F.try_to_timestamp(value, forms).cast("date"), first), of)


def email_pseudonym(value: Column, key: str) -> Column:
    """The name before the @ as letters from a keyed hash; beyond 64 they repeat."""
    name = F.substring_index(value, "@", 1)
    letters = F.translate(F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(value)), 256), "0123456789abcdef", "bcdfghjklmnprstv")
    size = F.length(name)
    return F.concat(F.repeat(letters, F.ceil(size / 64).cast("int")).substr(F.lit(1), size), value.substr(size + 1, F.length(value)))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value, by the first pattern that it matches as a whole."""
    out = {"email": email_pseudonym(value, key), "phone": number_pseudonym(value, "phone", 10, key), "date": date_pseudonym(value, key),
           "ip": ip_pseudonym(value, key), "ssn": number_pseudonym(value, "ssn", 9, key), "card": card_pseudonym(value, key)}
    chosen = out.pop("card")  # a value that is nothing else
    for kind in reversed(out):
        chosen = F.when(value.rlike(f"^(?:{PATTERNS[kind]})$"), out[kind]).otherwise(chosen)
    return chosen


def pseudonymise(df: DataFrame, key: str, text: str = "text", found: str | None = None) -> DataFrame:
    """``df`` with the personal data in ``text`` replaced; ``found`` names a column for the number of values replaced."""
    source = F.col(text)

    def rewritten(values: Column) -> Column:
        def joined(new: Column) -> Column:
            between = F.zip_with(F.split(source, ANY, -1), new, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit(""))))
            count = F.size(F.filter(F.zip_with(values, new, lambda a, b: a != b), lambda x: x))
            return F.struct(F.array_join(between, "").alias("text"), count.cast("long").alias("n"))
        return F.when(F.size(values) > 0, let(F.transform(values, lambda v: pseudonym(v, key)), joined))

    done = F.when(source.rlike("[0-9@]"), let(F.regexp_extract_all(source, F.lit(ANY), F.lit(0)), rewritten))
    changed = {text: F.coalesce(done["text"], source)} | ({found: F.coalesce(done["n"], F.lit(0).cast("long"))} if found else {})
    return df.withColumns(changed)


def session_key(spark) -> str:
    """The secret key of this deployment, from the session's settings. Where none is set, a random one is drawn for the
    session: its pseudonyms agree with each other, but nobody can undo them or make them again."""
    if not spark.conf.get(KEY_SETTING, None):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def pseudonymised_documents(spark, data_dir: str) -> DataFrame:
    """Every document with the personal data in its text replaced, and how many values that were."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return pseudonymise(documents, session_key(spark), found="n_replaced")
