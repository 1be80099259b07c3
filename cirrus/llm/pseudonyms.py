"""Format-preserving pseudonyms for personal data in texts.

Numbers and dates that pass validation, e-mail addresses and keys are replaced by others of the
same format: a keyed Feistel network permutes all values of a format, so equal values get equal
pseudonyms in every document, different values stay different, and the holder of the key can
turn them back. Card numbers keep a right check digit, dates stay dates, phone numbers keep
their country code and punctuation. Digits in one piece without a valid check digit, such as
times, book and order numbers, stay as they are.
"""

from __future__ import annotations

import bisect
import datetime
import functools
import hashlib
import math
import re
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column

from cirrus.llm.texts import text_function

ROUNDS = 10

# Characters of international account numbers by country.
ACCOUNT_SIZES = {
    "AT": 20, "BE": 16, "CH": 21, "CZ": 24, "DE": 22, "DK": 18, "EE": 20, "ES": 24, "FI": 18, "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28,
    "IE": 22, "IT": 27, "LT": 20, "LU": 20, "LV": 21, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SE": 24, "SI": 19, "SK": 24,
}
ACCOUNT = "|".join(rf"{c}\d\d(?: ?[A-Z\d]{{4}}){{{n // 4 - 1}}}" + (rf" ?[A-Z\d]{{{n % 4}}}" if n % 4 else "") for c, n in ACCOUNT_SIZES.items())

MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December")
MONTH = f"(?:{'|'.join(MONTHS)})"

# Tried from left to right at each place.
PATTERN = re.compile(
    r"(?P<email>[A-Za-z0-9][A-Za-z0-9._%+-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})"
    r"|(?<![\d.])(?P<address>(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d))(?!\.?\d)"
    r"|(?<!\d)(?P<date>\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d\d(?:\d\d)?|\d\d?\.\d\d?\.\d{4}"
    rf"|\d\d? {MONTH} \d{{4}}|{MONTH} \d\d?, \d{{4}})(?!\d)"
    r"|(?P<phone>\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}|\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4})(?!\d)"
    r"|(?<![A-Za-z0-9])(?P<secret>(?=[a-f]*\d)(?=\d*[a-f])[0-9a-f]{32,64}|(?=[A-F]*\d)(?=\d*[A-F])[0-9A-F]{32,64})(?![A-Za-z0-9])"
    r"|(?<![\d-])(?P<security>\d{3}-\d\d-\d{4})(?![\d-])"
    rf"|(?<![A-Za-z0-9])(?=[A-Za-z][A-Za-z]\d\d)(?P<account>(?i:{ACCOUNT}))(?![A-Za-z0-9])"
    # Digits in one piece, or grouped as on cards (16 or 19, 15, 14, 13 and 19 digits) and in national phone numbers.
    r"|(?<!\d)(?P<number>\d{13,19}|\d{4}(?P<gap>[ -])(?:\d{4}(?P=gap)\d{4}(?P=gap)\d{4}(?:(?P=gap)\d{3}(?!\d))?|\d{6}(?P=gap)\d{4,5}|\d{4}(?P=gap)\d{5})"
    r"|\d{6}[ -]\d{13}|[2-9]\d\d[ .-][2-9]\d\d[ .-]\d{4}|\([2-9]\d\d\) ?[2-9]\d\d[ .-]\d{4}|0[1-9](?:[ -]\d\d){4})(?!\d)",
    re.ASCII,
)

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DATE_PARTS = re.compile(rf"\d+|{MONTH}", re.ASCII)
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()


def luhn_valid(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


class Permutation:
    """A keyed permutation of the numbers below a size; ``back`` undoes it."""

    def __init__(self, key: bytes, back: bool = False):
        self.key, self.back = key, back

    def __call__(self, value: int, size: int, kind: str) -> int:
        """Permutes ``value`` among ``size`` values. Each ``kind`` has a permutation of its own."""
        if size < 2:
            return value
        # Two halves, each changed in turn by a keyed function of the other. The halves cover a
        # little more than the size; values beyond it are permuted on until they fall inside.
        half = math.isqrt(size - 1) + 1
        while True:
            high, low = divmod(value, half)
            for turn in range(ROUNDS)[:: -1 if self.back else 1]:
                if self.back:
                    high, low = (low - self._mixed(high, turn, size, kind)) % half, high
                else:
                    high, low = low, (high + self._mixed(low, turn, size, kind)) % half
            value = high * half + low
            if value < size:
                return value

    def _mixed(self, part: int, turn: int, size: int, kind: str) -> int:
        message = f"{kind}/{size}/{turn}/{part}".encode()
        return int.from_bytes(hashlib.blake2b(message, key=self.key, digest_size=32).digest(), "big")

    def symbols(self, text: str, kind: str, keep: Callable[[str], bool] = lambda new: True) -> str:
        """Permutes digits among digits and letters among letters of their case; all else stays.

        ``keep`` narrows the format: results outside it are permuted on. The input must be inside.
        """
        sets = [next((s for s in (DIGITS, LOWER, UPPER) if c in s), c) for c in text]
        return self.places(text, sets, kind, keep)

    def places(self, text: str, sets: Sequence[str], kind: str, keep: Callable[[str], bool] = lambda new: True) -> str:
        """As :meth:`symbols`, with the characters allowed at each place given."""
        size = 1
        for allowed in sets:
            size *= len(allowed)
        while True:
            value = 0
            for c, allowed in zip(text, sets, strict=True):
                value = value * len(allowed) + allowed.index(c)
            value = self(value, size, f"{kind}/{'.'.join(str(len(s)) for s in sets)}")
            new = []
            for allowed in reversed(sets):
                value, at = divmod(value, len(allowed))
                new.append(allowed[at])
            text = "".join(reversed(new))
            if keep(text):
                return text


def _digits_only(value: str, change: Callable[[str], str], skip: int = 0) -> str:
    """Changes the digits after the first ``skip`` characters and puts them back in their places."""
    new = iter(change("".join(c for c in value[skip:] if c in DIGITS)))
    return value[:skip] + "".join(next(new) if c in DIGITS else c for c in value[skip:])


def _date_class(day: datetime.date) -> tuple[bool, ...]:
    """What a date shows in some notation: its numbers of one digit, whether the day could be a month,
    and whether a year of two digits means it (1969 to 2068)."""
    return day.day > 9, day.day > 12, day.month > 9, 1969 <= day.year <= 2068


@functools.cache
def _dates_by_class() -> dict[tuple[bool, ...], list[datetime.date]]:
    classes: dict[tuple[bool, ...], list[datetime.date]] = {}
    for number in range(FIRST_DAY, LAST_DAY + 1):
        day = datetime.date.fromordinal(number)
        classes.setdefault(_date_class(day), []).append(day)
    return classes


def _date(value: str, permute: Permutation) -> str | None:
    """Permutes dates among those of their class, so one date has one pseudonym in all notations."""
    parts = DATE_PARTS.findall(value)
    # The order of day, month and year. With slashes the day comes first, unless the second number can only be a day.
    if "-" in value:
        order = "ymd"
    elif parts[0] in MONTHS or ("/" in value and int(parts[1]) > 12):
        order = "mdy"
    else:
        order = "dmy"
    read = {unit: MONTHS.index(part) + 1 if part in MONTHS else int(part) for unit, part in zip(order, parts, strict=True)}
    if len(parts[order.index("y")]) == 2:
        read["y"] += 1900 if read["y"] > 68 else 2000
    try:
        day = datetime.date(read["y"], read["m"], read["d"])
    except ValueError:
        return None
    alike = _dates_by_class().get(kind := _date_class(day), [])
    at = bisect.bisect_left(alike, day)
    if at == len(alike) or alike[at] != day:
        return None
    new = alike[permute(at, len(alike), f"date/{kind}")]
    numbers = {"y": new.year, "m": new.month, "d": new.day}
    written = (
        MONTHS[new.month - 1] if part in MONTHS else f"{numbers[unit] % 10 ** len(part):0{len(part)}}"
        for unit, part in zip(order, parts, strict=True)
    )
    return DATE_PARTS.sub(lambda part: next(written), value)


def _is_card(digits: str) -> bool:
    # The few cards of 13 digits begin with 4; book numbers and times in milliseconds do not.
    return (13 < len(digits) <= 19 or (len(digits) == 13 and digits[0] == "4")) and luhn_valid(digits)


def _national(digits: str, permute: Permutation) -> str:
    """Ten digits of a phone number without its country: each plan's numbers stay among themselves."""

    def plan(number: str) -> int:
        return 1 if re.match(r"0[1-9]", number, re.ASCII) else 2 if re.match(r"[2-9]\d\d[2-9]", number, re.ASCII) else 0

    return permute.symbols(digits, "national", lambda new: plan(new) == plan(digits))


def _number(value: str, permute: Permutation) -> str | None:
    digits = "".join(c for c in value if c in DIGITS)
    if len(digits) == 10:
        return _digits_only(value, lambda d: _national(d, permute))
    if len(value) == 23:
        # Three more digits are mostly a security code: they belong to the card only if it is none without them.
        if _is_card(digits[:16]):
            return f"{_number(value[:19], permute)}{value[19:]}"
        if _is_card(digits):
            return _digits_only(value, lambda d: permute.symbols(d, "card", lambda new: _is_card(new) and not _is_card(new[:16])))
        return None
    return _digits_only(value, lambda d: permute.symbols(d, "card", _is_card)) if _is_card(digits) else None


def _account(value: str, permute: Permutation) -> str | None:
    country, given, rest = (plain := value.replace(" ", ""))[:2], plain[2:4], plain[4:]

    def check(rest: str) -> str:
        return f"{98 - int(''.join(str(int(c, 36)) for c in f'{rest}{country}00')) % 97:02}"

    if check(rest) != given:
        return None
    rest = permute.symbols(rest, "account")
    new = iter(f"{country}{check(rest)}{rest}")
    return "".join(c if c == " " else next(new) for c in value)


def _email(value: str, permute: Permutation) -> str:
    name, _, host = value.rpartition("@")
    host, _, top = host.rpartition(".")
    return f"{permute.symbols(name, 'name')}@{permute.symbols(host, 'host')}.{top}"


def _phone(value: str, permute: Permutation) -> str:
    code = re.match(r"\+(?:1|7|\d{2,3}?(?=\D)|\d\d)", value, re.ASCII)
    # North American numbers have the same pseudonym with and without their country code.
    alone = code is not None and code[0] == "+1"
    return _digits_only(value, lambda d: _national(d, permute) if alone and len(d) == 10 else permute.symbols(d, "phone"), code.end() if code else 1)


def _address(value: str, permute: Permutation) -> str:
    whole = int.from_bytes(bytes(map(int, value.split("."))), "big")
    return ".".join(map(str, permute(whole, 1 << 32, "address").to_bytes(4, "big")))


def _secret(value: str, permute: Permutation) -> str:
    signs = DIGITS + (LOWER[:6] if any(c in LOWER for c in value) else UPPER[:6])
    return permute.places(value, [signs] * len(value), "secret", lambda new: any(c in DIGITS for c in new) and any(c not in DIGITS for c in new))


KINDS: dict[str, Callable[[str, Permutation], str | None]] = {
    "email": _email,
    "address": _address,
    "date": _date,
    "phone": _phone,
    "secret": _secret,
    "security": lambda value, permute: _digits_only(value, lambda d: permute.symbols(d, "security")),
    "account": _account,
    "number": _number,
}


def replace_personal(text: str, permute: Permutation) -> tuple[str, list[str], list[int]]:
    """The text with pseudonyms, and the kind and start (in the new text) of each."""
    parts, kinds, starts, at, size, look = [], [], [], 0, 0, 0
    while match := PATTERN.search(text, look):
        kind = match.lastgroup
        new = KINDS[kind](match[0], permute)
        if new is None:
            # What is no value as a whole may still hold one further on.
            look = match.start() + 1
            continue
        parts += [text[at : match.start()], new]
        kinds.append(kind)
        size += match.start() - at
        starts.append(size)
        size += len(new)
        at = look = match.end()
    return "".join([*parts, text[at:]]) if parts else text, kinds, starts


def pseudonymized(text: Column | str, key: bytes, back: bool = False) -> Column:
    """A struct for each whole text: ``text`` with pseudonyms, their ``kinds`` and ``starts``.

    ``key`` (1 to 64 bytes, kept secret) decides all pseudonyms; ``back`` restores the originals
    from texts made with the same key. Null and empty texts come back empty, without pseudonyms.
    """

    def replace(texts: list[str]) -> pd.DataFrame:
        permute = Permutation(key, back)
        return pd.DataFrame([replace_personal(t, permute) for t in texts], columns=["text", "kinds", "starts"])

    return text_function("struct<text: string, kinds: array<string>, starts: array<int>>", replace)(text)
