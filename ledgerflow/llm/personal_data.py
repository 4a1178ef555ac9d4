"""Personal data in texts: email and network addresses, card, phone and account numbers, logins.

One pass of an Aho-Corasick automaton finds the anchors of a text: at-signs,
digits, plus signs, the scheme of a web address, and cues such as ``IBAN``.
A small parser for each kind then expands its anchor to the whole item and
checks it. A text without anchors costs no more than that pass.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerflow.llm.text import whole_text

KINDS = ("email", "ip", "card", "phone", "account", "login")
SPANS = "array<struct<kind: string, start: int, end: int>>"

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
DIGITS = re.compile(r"[0-9]+")
DIGIT_CHAIN = re.compile(r"[0-9](?:[\x20-]?[0-9])*")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOGIN = re.compile(r"://([^\s/?#@:]{1,256}(?::[^\s/?#@]{0,256})?@[A-Za-z0-9.-]{1,253})")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}")
ACCOUNT = re.compile(r"[0-9](?:[\x20-]?[0-9]){5,16}(?![A-Za-z0-9])")
# What may stand between a cue and its number.
BEFORE_ACCOUNT = re.compile(r"(?:\x20?(?:number|Number|NUMBER|no|No|NO|nr|Nr))?[\x20.:#=]{1,4}")
CUES = ("iban", "account", "acct", "konto", "ssn", "social security")

# A parser takes a text, the place of an anchor and the end of the last match of
# its kind, and gives the item's start and end, whether it holds, and from where
# to look for the next one.
Found = tuple[int, int, bool, int]


def _email(text: str, at: int, floor: int) -> Found | None:
    start = at
    while start > floor and text[start - 1] in LOCAL:
        start -= 1
    domain = DOMAIN.match(text, at + 1) if start < at else None
    return domain and (start, domain.end(), True, domain.end())


def _ip(text: str, at: int, floor: int) -> Found:
    found = IP.match(text, at)
    if found is None:
        return at, at, False, DIGITS.match(text, at).end()
    parts = (part.lstrip("0") for part in found.group().split("."))
    return at, found.end(), all(len(p) <= 3 and int(p or 0) <= 255 for p in parts), found.end()


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + doubled) % 10 == 0


def _card(text: str, at: int, floor: int) -> Found:
    end = DIGIT_CHAIN.match(text, at).end()
    digits = text[at:end].replace(" ", "").replace("-", "") if end - at >= 13 else ""
    return at, end, 13 <= len(digits) <= 19 and passes_luhn(digits), end


def _phone(text: str, at: int, floor: int) -> Found | None:
    found = PHONE.match(text, at)
    return found and (at, found.end(), 9 <= len(re.sub(r"[^0-9]", "", found.group())) <= 15, found.end())


def _login(text: str, at: int, floor: int) -> Found | None:
    found = LOGIN.match(text, at)
    return found and (found.start(1), found.end(), True, found.end())


def passes_mod97(iban: str) -> bool:
    """Whether the check digits of an international account number hold."""
    moved = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _account(text: str, at: int, floor: int) -> Found | None:
    cue = next(c for c in CUES if text[at:at + len(c)].lower() == c)
    between = BEFORE_ACCOUNT.match(text, at + len(cue))
    if between is None:
        return None
    start = between.end()
    iban = IBAN.match(text, start)
    if iban is not None:
        # capitals after the number look like a part of it; its check digits tell where it ends
        for end in range(iban.end(), start + 14, -1):
            ends_word = text[end - 1] != " " and not text[end:end + 1].isalnum()
            if ends_word and passes_mod97(text[start:end].replace(" ", "")):
                return start, end, True, end
    found = ACCOUNT.match(text, start)
    return found and (start, found.end(), True, found.end())


PARSERS: dict[str, Callable[[str, int, int], Found | None]] = {
    "email": _email, "ip": _ip, "card": _card, "phone": _phone, "account": _account, "login": _login}


def build_automaton() -> ahocorasick.Automaton:
    """Finds every anchor; each comes with its length and the kinds it may begin."""
    anchors = {"@": ("email",), "+": ("phone",), "://": ("login",)}
    anchors |= {digit: ("ip", "card") for digit in "0123456789"}
    anchors |= {form: ("account",) for cue in CUES for form in (cue, cue.upper(), cue.capitalize(), cue.title())}
    automaton = ahocorasick.Automaton()
    for anchor, kinds in anchors.items():
        automaton.add_word(anchor, (len(anchor), kinds))
    automaton.make_automaton()
    return automaton


def personal_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the personal data of a text, by kind as in ``KINDS``, then start."""
    floors = dict.fromkeys(KINDS, 0)
    spans: dict[str, list[tuple[str, int, int]]] = {kind: [] for kind in KINDS}
    for last, (length, kinds) in automaton.iter(text):
        at = last + 1 - length
        for kind in kinds:
            if at < floors[kind]:
                continue
            found = PARSERS[kind](text, at, floors[kind])
            if found is not None:
                start, end, holds, floors[kind] = found
                if holds:
                    spans[kind].append((kind, start, end))
    return [span for kind in KINDS for span in spans[kind]]


def find_personal_data(docs: DataFrame, column: str = "personal") -> DataFrame:
    """``docs`` with the places of personal data in ``text`` in a further column.

    It holds one (kind, start, end) for each item, by kind as in ``KINDS``, then
    start; places count characters, and the end is the first one after the
    item. Items of one kind never overlap; of different kinds they may: a
    card number in a login is both. A column of that name is replaced and all
    others stay as they are. A missing or empty text has no items, texts are
    read whole, and each row stands for itself.
    """
    @F.arrow_udf(SPANS)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = build_automaton()
        for texts in batches:
            found = [[dict(zip(("kind", "start", "end"), span)) for span in personal_spans(text, automaton)]
                     for text in texts.to_pylist()]
            yield pa.array(found, pa.list_(pa.struct(
                [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return docs.withColumn(column, spans(whole_text(F.col("text"))))
