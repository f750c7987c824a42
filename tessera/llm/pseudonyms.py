"""Format-preserving pseudonyms for personal data.

Personal values found in a text are replaced by others of the same format: a
card number by a card number that passes its checksum, an address by an
address, a date by a date.  A keyed Feistel network permutes the values of each
format, so a value becomes the same pseudonym in every document and stays
linked across them, two values never become the same one, and whoever has the
key can turn pseudonyms back.

Each kind has a pattern, a check that tells real values from look-alikes, and a
numbering of its values.  The network permutes the numbers; a result outside
the format is permuted again until it is inside (cycle walking).
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
import string
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROUNDS = 8


def permute(value: int, size: int, key: bytes, tweak: str, back: bool = False) -> int:
    """A keyed permutation of 0 .. size-1: a Feistel network with cycle walking."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
            seen = left if back else right
            digest = hashlib.blake2b(f"{tweak}:{size}:{turn}:{seen}".encode(), key=key, digest_size=16).digest()
            mixed = int.from_bytes(digest, "big") & mask
            left, right = (right ^ mixed, left) if back else (right, left ^ mixed)
        value = left << half | right
        if value < size:
            return value


def _into(value: str, symbols: str) -> str:
    """``value`` with its letters and digits replaced by ``symbols`` in order; signs stay."""
    rest = iter(symbols)
    return "".join(next(rest) if c.isalnum() else c for c in value)


def check_digit(digits: str) -> str:
    """The digit that makes ``digits`` pass the Luhn checksum."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return str(-sum(n // 10 + n % 10 for n in doubled) % 10)


def _digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def _card(value: str, turn: Callable[[int, int, str], int]) -> str | None:
    """Payment cards keep their first digit and length, and pass the checksum; other numbers stay."""
    digits = _digits(value)
    if check_digit(digits[:-1]) != digits[-1]:
        return None
    body = digits[1:-1]
    number = digits[0] + f"{turn(int(body), 10 ** len(body), 'card ' + digits[0]):0{len(body)}d}"
    return _into(value, number + check_digit(number))


#: Numbers divided by single spaces or hyphens; a card may stand anywhere among them.
NUMBERS = re.compile(r"(?<![\w.])\d++(?:[ -]\d++(?!\w))*+(?!\w)", re.ASCII)
#: Lengths of cards, the usual ones first.
CARD_LENGTHS = (16, 15, 14, 13, 19, 18, 17)


def _card_ends(groups: list[re.Match], first: int) -> list[int]:
    """Where a card that begins with group ``first`` may end, as group numbers, the likeliest first.

    Cards among other numbers begin with 2 to 6 and have groups of four digits or
    more, but for the last; a card that is alone may be divided in any way.
    """
    ends, length = {}, 0
    for last in range(first, len(groups)):
        length += len(groups[last][0])
        if length > max(CARD_LENGTHS):
            break
        alone = first == 0 and last == len(groups) - 1
        if alone or groups[first][0][0] in "23456" and all(len(g[0]) >= 4 for g in groups[first:max(last, first + 1)]):
            ends[length] = last
    return [ends[length] for length in CARD_LENGTHS if length in ends]


def _cards(numbers: str, turn: Callable[[int, int, str], int]) -> tuple[str, int]:
    """The numbers with their cards replaced, and how many cards there were."""
    groups, parts, done, first, count = list(re.finditer(r"\d+", numbers)), [], 0, 0, 0
    while first < len(groups):
        start, following = groups[first].start(), first + 1
        for last in _card_ends(groups, first):
            if card := _card(numbers[start:groups[last].end()], turn):
                parts += [numbers[done:start], card]
                done, following, count = groups[last].end(), last + 1, count + 1
                break
        first = following
    return "".join([*parts, numbers[done:]]), count


#: Country codes: one digit, two digits, or three.
COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})", re.ASCII)
#: The most digits behind the country code; 15 with the code where a country is not listed.
PHONE_DIGITS = {
    **dict.fromkeys(("45", "47", "65", "852"), 8),
    **dict.fromkeys(("27", "31", "32", "33", "34", "36", "40", "41", "46", "48", "51", "61", "66", "351", "353",
                     "380", "420", "966", "971", "972"), 9),
    **dict.fromkeys(("1", "7", "20", "30", "44", "52", "57", "63", "64", "81", "82", "84", "90", "91", "92"), 10),
    **dict.fromkeys(("39", "49", "55", "86"), 11),
}


def _phone_alone(value: str) -> str:
    """A phone number without the numbers that follow it: whole groups, as many as its country's format holds."""
    if not (country := COUNTRY.match(value)):
        return value
    code = country[0][1:]
    most = len(code) + PHONE_DIGITS.get(code, 15 - len(code))
    ends = [group.end() for group in re.finditer(r"\d+\)?", value) if len(_digits(value[:group.end()])) <= most]
    return value[:ends[-1]] if ends else value


def _other_phone(body: str, code: str, turn: Callable[[int, int, str], int]) -> str:
    """The pseudonym of the digits behind a code; a first 0 has a meaning, so it neither comes nor goes."""
    found = body
    while True:
        found = f"{turn(int(found), 10 ** len(body), 'phone ' + code):0{len(body)}d}"
        if (found[0] == "0") == (body[0] == "0"):
            return found


def _phone(value: str, turn: Callable[[int, int, str], int]) -> str | None:
    """Phone numbers keep their country code."""
    digits, country = _digits(value), COUNTRY.match(value)
    if not country:
        return None
    code = country[0][1:]
    body = digits[len(code):]
    if not 7 <= len(body) <= PHONE_DIGITS.get(code, 14):
        return None
    return _into(value, code + _other_phone(body, code, turn))


def _address(value: str, turn: Callable[[int, int, str], int]) -> str | None:
    """IPv4 addresses; version numbers and the like with parts above 255 stay."""
    parts = [int(part) for part in value.split(".")]
    if max(parts) > 255 or any(part != str(int(part)) for part in value.split(".")):
        return None
    number = turn(int.from_bytes(bytes(parts), "big"), 1 << 32, "ipv4")
    return ".".join(map(str, number.to_bytes(4, "big")))


_FIRST_DAY, _LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()


def _other_day(day: date, turn: Callable[[int, int, str], int], tweak: str,
               fits: Callable[[date], bool] = lambda day: True) -> date | None:
    """The pseudonym of a day of 1900 to 2099 among the days that fit the same format."""
    number, size = day.toordinal() - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1
    if not 0 <= number < size:
        return None
    while True:
        number = turn(number, size, tweak)
        if fits(found := date.fromordinal(_FIRST_DAY + number)):
            return found


def _date(value: str, turn: Callable[[int, int, str], int]) -> str | None:
    """Dates that exist, year first."""
    try:
        day = _other_day(date.fromisoformat(value.replace("/", "-")), turn, "date")
    except ValueError:
        return None
    return day and day.isoformat().replace("-", value[4])


def _short_date(value: str, turn: Callable[[int, int, str], int]) -> str | None:
    """Dates with the year last: month first where that is a date, else day first; widths stay."""
    first, second, year = re.split("[/.-]", value)

    def parts(day: date, month_first: bool) -> tuple[int, int]:
        return (day.month, day.day) if month_first else (day.day, day.month)

    month_first = int(first) <= 12
    month, number = (first, second) if month_first else (second, first)
    try:
        day = date(int(year), int(month), int(number))
    except ValueError:
        return None

    def fits(day: date) -> bool:
        widths = zip(parts(day, month_first), (first, second))
        return (month_first or day.day > 12) and all(part < 10 ** len(old) for part, old in widths)

    if found := _other_day(day, turn, f"date {month_first} {len(first)} {len(second)}", fits):
        new = parts(found, month_first)
        return f"{new[0]:0{len(first)}d}{value[len(first)]}{new[1]:0{len(second)}d}{value[-5]}{found.year}"
    return None


MONTHS = ("January February March April May June July August September October November December").split()


def _named_date(value: str, turn: Callable[[int, int, str], int]) -> str | None:
    """Dates with the month's English name, in full or as three letters; a day of one digit stays one."""
    name = re.search("[A-Za-z]{3,}", value)[0]
    number, year = re.findall(r"\d+", value)
    month = [known[:3].lower() for known in MONTHS].index(name[:3].lower()) + 1
    short = len(name) == 3 and month != 5  # May is its own short form and counts as a full name
    try:
        day = date(int(year), month, int(number))
    except ValueError:
        return None
    found = _other_day(day, turn, f"date {short} {len(number)}",
                       lambda day: day.day < 10 ** len(number) and not (short and day.month == 5))
    if not found:
        return None
    written = MONTHS[found.month - 1][:3 if short else None]
    written = written.upper() if name.isupper() else written.lower() if name.islower() else written
    new = iter((f"{found.day:0{len(number)}d}", str(found.year)))
    return re.sub(r"\d+", lambda _: next(new), value.replace(name, written))


def _national_phone(value: str, turn: Callable[[int, int, str], int]) -> str | None:
    """Phone numbers without a country code; ten digits are permuted as behind +1, a leading 0 stays."""
    digits = _digits(value)
    code, body = ("0", digits[1:]) if re.match(r"\(?0", value) else ("1", digits[-10:])
    lead = digits[:len(digits) - len(body)]
    return _into(value, lead + _other_phone(body, code, turn))


@lru_cache(maxsize=4096)
def _alphabet(c: str) -> tuple[str, str]:
    """A name for the class of a letter or digit, and the characters that may stand for it.

    Beyond ASCII these are the characters of the same category among the 256 around it.
    """
    for name, alphabet in (("0", string.digits), ("a", string.ascii_lowercase), ("A", string.ascii_uppercase)):
        if c in alphabet:
            return name, alphabet
    page, category = ord(c) >> 8, unicodedata.category(c)
    near = (chr(code) for code in range(max(128, page << 8), page + 1 << 8))
    return f"<{page} {category}>", "".join(n for n in near if n.isalnum() and unicodedata.category(n) == category)


def _turned(symbols: str, alphabets: list[str], turn: Callable[[int, int, str], int], tweak: str) -> str:
    """The pseudonym of symbols that each have an alphabet; together they are one number."""
    number, size, found = 0, 1, []
    for c, alphabet in zip(symbols, alphabets):
        number, size = number * len(alphabet) + alphabet.index(c), size * len(alphabet)
    number = turn(number, size, tweak)
    for alphabet in reversed(alphabets):
        number, at = divmod(number, len(alphabet))
        found.append(alphabet[at])
    return "".join(reversed(found))


def _symbols(value: str, turn: Callable[[int, int, str], int], tweak: str) -> str:
    """Letters become letters of their case and script, and digits digits."""
    classes = [_alphabet(c) if c.isalnum() else (c, "") for c in value]
    # the tweak names the classes, so that values of one format are permuted among themselves
    return _into(value, _turned("".join(filter(str.isalnum, value)), [alphabet for _, alphabet in classes if alphabet],
                                turn, f"{tweak} {''.join(name for name, _ in classes)}"))


def _mail(value: str, turn: Callable[[int, int, str], int]) -> str | None:
    """Mail addresses keep their domain."""
    name, domain = value.rsplit("@", 1)
    return f"{_symbols(name, turn, 'mail ' + domain.lower())}@{domain}"


def _access_key(value: str, turn: Callable[[int, int, str], int]) -> str | None:
    """Cloud access keys keep their prefix."""
    return value[:4] + _symbols(value[4:], turn, "access key")


def _secret(value: str, turn: Callable[[int, int, str], int]) -> str | None:
    """Passwords and tokens written after their name; signs stay, hexadecimal ones stay hexadecimal."""
    name = re.match(SECRET_NAME, value)[0]
    secret = value[len(name):]
    if re.fullmatch("[0-9a-f]+", secret):
        return name + f"{turn(int(secret, 16), 16 ** len(secret), 'secret'):0{len(secret)}x}"
    return name + _symbols(secret, turn, "secret")


def _social_security(value: str, turn: Callable[[int, int, str], int]) -> str | None:
    """Social security numbers with an area, group and serial number that can be issued."""
    def issued(number: int) -> bool:
        area, group, serial = number // 10**6, number // 10**4 % 100, number % 10**4
        return 0 < area < 900 and area != 666 and group > 0 and serial > 0

    if not issued(number := int(_digits(value))):
        return None
    while not issued(number := turn(number, 10**9, "social security")):
        pass
    return _into(value, f"{number:09d}")


#: Lengths of international bank account numbers by country, as registered.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "PT ST",
    26: "IS TR", 27: "FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU",
    31: "MT SC", 32: "LC"}.items() for country in countries.split()}


def _iban_alone(value: str) -> str:
    """An account number without what follows it; only its first letters if it is none."""
    length = IBAN_LENGTHS.get(value[:2], 0)
    ends = [group.end() for group in re.finditer(r"\w+", value) if len(value[:group.end()].replace(" ", "")) == length]
    return value[:ends[0]] if ends and _iban(value[:ends[0]], lambda number, *_: number) else value[:2]


def _iban(value: str, turn: Callable[[int, int, str], int]) -> str | None:
    """International bank account numbers keep their country and pass the checksum."""
    country, check, account = value[:2], value[2:4], value[4:].replace(" ", "")

    def checksum(account: str) -> str:
        return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"

    if not account or check != checksum(account):
        return None
    found = _symbols(account, turn, "iban " + country)
    return _into(value, country + checksum(found) + found)


def _long_address(value: str, turn: Callable[[int, int, str], int]) -> str | None:
    """IPv6 addresses; digits and letters keep their places and leading zeros stay, so the way of writing does too."""
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return None
    alphabets = []
    for group in value.split(":"):
        zeros = len(group) - len(group.lstrip("0"))
        for place, c in enumerate(group):
            digits = "0" if place < zeros else "123456789" if place == zeros else string.digits
            alphabets.append(digits if c.isdigit() else "abcdef" if c.islower() else "ABCDEF")
    written = " ".join(f"{alphabet[0]}{len(alphabet)}" for alphabet in alphabets)
    return _into(value, _turned(value.replace(":", ""), alphabets, turn, f"ipv6 {written}"))


def _loose_date(value: str, turn: Callable[[int, int, str], int]) -> str | None:
    """Dates with the year first and a month or day of one digit; widths stay."""
    year, month, number = re.split("[/-]", value)
    try:
        day = date(int(year), int(month), int(number))
    except ValueError:
        return None
    found = _other_day(day, turn, f"date {len(month)} {len(number)} last",
                       lambda day: day.month < 10 ** len(month) and day.day < 10 ** len(number))
    return found and f"{found.year}{value[4]}{found.month:0{len(month)}d}{value[4]}{found.day:0{len(number)}d}"


#: What stands before a password or token, and the characters that end one.
SECRET_NAME = r"(?i:password|passwd|secret|token|api_?key) ?[=:] ?[\"']?"
SECRET_END = r"\s\"'<>,;"
MONTH = "|".join(f"{name[:3]}(?:{name[3:]})?" if name[3:] else name for name in MONTHS)
#: Kind, pattern, and the function that gives a value's pseudonym, or None for a look-alike.
#: Cards are looked for afterwards, in the text between these values.
KINDS = (
    ("mail", r"(?u:[^\W_][\w\u0300-\u036f.%+-]*)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", _mail),
    ("access_key", r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])", _access_key),
    # long ones, or those of eight characters and more with letters and digits; not mail addresses
    ("secret", rf"{SECRET_NAME}(?![^\s@]+@[\w-]+\.)(?:(?=[^{SECRET_END}]*[A-Za-z])(?=[^{SECRET_END}]*\d)[^{SECRET_END}]{{8,}}"
               rf"(?<=[A-Za-z0-9])(?![A-Za-z0-9])|[A-Za-z0-9]{{12,}})", _secret),
    ("iban", r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)", _iban),
    ("social_security", r"(?<![\w.-])\d{3}-\d\d-\d{4}(?![\w-])", _social_security),
    ("long_address", r"(?<![\w:.])(?=[A-Fa-f:]*\d)(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])", _long_address),
    ("dotted_card", r"(?<![\w.])\d{4}\.\d{4}\.\d{4}\.\d{1,4}(?!\w|\.\d)", _card),
    ("phone", r"(?<![\w+])\+\d{1,3}(?:[ .-]?\(?\d{1,4}\)?){2,6}(?!\w)", _phone),
    ("national_phone", r"(?<![\w.+-])(?:(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|0\d(?:[ .]\d\d){4}"
                       # groups of four digits may belong to a card
                       r"|(?:\(0\d{2,4}\)|0\d\d|(?<!\d{4}[ -])0\d{3}|0\d{4})[ /-]\d{3,4}[ -]?\d{3,4})(?!\w|[.-]\d)",
     _national_phone),
    ("address", r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)", _address),
    ("date", r"(?<![\w/-])(?:19|20)\d\d(?:-\d\d-|/\d\d/)\d\d(?:(?=[Tt]\d\d)|(?![\w/-]))", _date),
    ("loose_date", r"(?<![\w/-])(?:19|20)\d\d(?:-\d\d?-|/\d\d?/)\d\d?(?![\w/-])", _loose_date),
    ("short_date", r"(?<![\w/.-])\d\d?(?:/\d\d?/|\.\d\d?\.|-\d\d?-)(?:19|20)\d\d(?![\w/-]|\.\d)",
     _short_date),
    ("named_date", rf"(?<![\w-])(?i:(?:{MONTH}) \d\d?,? |\d\d?[ -](?:{MONTH})[ -])(?:19|20)\d\d(?![\w-])",
     _named_date),
)
ANY_KIND = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern, _ in KINDS), re.ASCII)
#: Every value has one of these: text between them is skipped quickly.
HINT = re.compile(r"@|AKIA|(?:[Pp]ass|PASS|(?i:secret|token|key) ?[=:])|::|:[0-9A-Fa-f]{1,4}:|\d[ ().-]{0,3}\d[ ().-]{0,3}\d|\d\.\d", re.ASCII)
#: Kinds that are counted with another one.
COUNTED_AS = {"national_phone": "phone", "short_date": "date", "named_date": "date", "loose_date": "date",
              "long_address": "address", "dotted_card": "card"}
#: Kinds whose pattern may take in what follows a value, and the function that leaves it out.
ALONE = {"phone": _phone_alone, "iban": _iban_alone}
PSEUDONYM = {kind: function for kind, _, function in KINDS}


@dataclass(frozen=True)
class Pseudonymiser:
    """Replaces personal values in texts; ``back`` turns pseudonyms into the values again."""

    key: bytes
    back: bool = False

    def __post_init__(self):
        if not 16 <= len(self.key) <= 64:
            raise ValueError("the key must have 16 to 64 bytes")

    def _turn(self, value: int, size: int, tweak: str) -> int:
        return permute(value, size, self.key, tweak, self.back)

    def replace(self, text: str) -> tuple[str, dict[str, int]]:
        """The text with pseudonyms, and how many values of each kind it had."""
        counts: dict[str, int] = {}
        if not HINT.search(text):
            return text, counts

        def cards(match: re.Match) -> str:
            if len(match[0]) < min(CARD_LENGTHS):
                return match[0]
            found, count = _cards(match[0], self._turn)
            if count:
                counts["card"] = counts.get("card", 0) + count
            return found

        parts, done, at = [], 0, 0
        while match := ANY_KIND.search(text, at):
            kind, value = match.lastgroup, match[0]
            value = ALONE[kind](value) if kind in ALONE else value
            at = match.start() + len(value)
            if (found := PSEUDONYM[kind](value, self._turn)) is not None:
                kind = COUNTED_AS.get(kind, kind)
                counts[kind] = counts.get(kind, 0) + 1
                parts += [NUMBERS.sub(cards, text[done:match.start()]), found]
                done = at
        return "".join([*parts, NUMBERS.sub(cards, text[done:])]), counts


@lru_cache(maxsize=2)
def _pseudonymiser(key: bytes, back: bool) -> Pseudonymiser:
    return Pseudonymiser(key, back)


def pseudonymise(docs: DataFrame, key: bytes, back: bool = False, *,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, text with pseudonyms, n_replaced and the counts per kind.

    Nothing is shuffled.  A null text stays null and has no values, an empty one
    stays empty, and long ones are searched to their end; repeated rows get the
    same text each.  ``back`` restores the original values.
    """
    Pseudonymiser(key, back)  # a wrong key fails here, not in a task
    kinds = [*(kind for kind in PSEUDONYM if kind not in COUNTED_AS), "card"]

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replace = _pseudonymiser(key, back).replace
        for batch in batches:
            found = [(None, {}) if value is None else replace(value) for value in batch["text"].to_pylist()]
            counts = [pa.array([count.get(kind, 0) for _, count in found], pa.int64()) for kind in kinds]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([value for value, _ in found], pa.string()),
                 pa.array([sum(count.values()) for _, count in found], pa.int64()), *counts],
                ["doc_id", "text", "n_replaced", *(f"n_{kind}" for kind in kinds)])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    counts = [T.StructField(name, T.LongType()) for name in ("n_replaced", *(f"n_{kind}" for kind in kinds))]
    return rows.mapInArrow(step, T.StructType([rows.schema["doc_id"], T.StructField("text", T.StringType()), *counts]))
