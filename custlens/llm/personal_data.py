"""Personal data in texts: anchors found in one pass, expanded by local parsers.

An Aho-Corasick automaton finds the short strings that every kind of personal
data must contain: the at-sign of an address, the start of a number, a plus
before a digit, a scheme, a cue such as "account". A parser for the kind then
reads the boundaries around the anchor and checks the result. Text without
anchors is read once and costs no parsing.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.types import (ArrayType, IntegerType, StringType, StructField, StructType)

from custlens.llm.rows import map_texts

# Kinds in the order in which spans are listed. The first four are exact
# formats; the others depend on a cue in front of them.
BASE_KINDS = ("email", "ip", "card", "phone")
CUED_KINDS = ("login", "secret", "account", "street")
KINDS = BASE_KINDS + CUED_KINDS

# Words that introduce an account or identity number.
ACCOUNT_CUES = ("account", "acct", "iban", "konto", "compte", "cuenta", "passport", "ssn")
# Words that introduce a credential.
SECRET_CUES = ("token", "secret", "password", "api_key", "apikey", "access_key")
# Words that end a street's name; the house number stands before the name.
STREET_CUES = (" street", " avenue", " road", " lane")

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://([^\s/@:]+:[^\s/@]+)@[A-Za-z0-9.-]+")
ACCOUNT = re.compile(r"(?:[\s:#.]|no|number|nr)*((?=[A-Z0-9 -]{0,40}[0-9]{4})[A-Z0-9](?:[ -]?[A-Z0-9]){7,33})\b",
                     re.ASCII)
SECRET = re.compile(r"""["']?\s{0,3}[:=]\s{0,3}["']?([A-Za-z0-9_/+.=-]{16,})""")
HOUSE = re.compile(r"\b[0-9]{1,5}[a-z]?(?: [A-Z][\w'.-]*){1,4}$")
# Longest name of a street with its house number.
STREET_LENGTH = 80
NOT_DIGITS = re.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit at the end of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


@lru_cache(1)
def _automaton() -> ahocorasick.Automaton:
    anchors = ahocorasick.Automaton()
    anchors.add_word("@", "email")
    anchors.add_word("://", "login")
    for digit in "0123456789":
        anchors.add_word(digit, "number")
        anchors.add_word("+" + digit, "phone")
    for kind, cues in (("account", ACCOUNT_CUES), ("secret", SECRET_CUES), ("street", STREET_CUES)):
        for cue in cues:
            # Cues count in lower case, capitalised and in capitals.
            for form in {cue, cue.title(), cue.upper()}:
                anchors.add_word(form, kind)
    anchors.make_automaton()
    return anchors


class _Finder:
    """The spans of one text; each parser starts at an anchor's last character."""

    def __init__(self, text: str):
        self.text = text
        self.spans: list[tuple[str, int, int]] = []
        # Where the last candidate of each kind ended. Candidates that fail
        # their check still use up their characters.
        self.done = dict.fromkeys(KINDS, 0)

    def keep(self, kind: str, start: int, end: int) -> None:
        self.spans.append((kind, start, end))

    def email(self, at: int) -> None:
        start, floor = at, self.done["email"]
        while start > floor and self.text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(self.text, at + 1)):
            self.done["email"] = domain.end()
            self.keep("email", start, domain.end())

    def number(self, at: int) -> None:
        if at >= self.done["ip"]:
            if found := IP.match(self.text, at):
                self.done["ip"] = found.end()
                if all(int(part[-4:]) <= 255 and len(part.lstrip("0")) <= 3 for part in found.groups()):
                    self.keep("ip", at, found.end())
            else:
                # No digit of this run can start an address either.
                end = at + 1
                while end < len(self.text) and "0" <= self.text[end] <= "9":
                    end += 1
                self.done["ip"] = end
        if at >= self.done["card"]:
            if found := CARD.match(self.text, at):
                self.done["card"] = found.end()
                digits = NOT_DIGITS.sub("", found[0])
                if 13 <= len(digits) <= 19 and passes_luhn(digits):
                    self.keep("card", at, found.end())

    def phone(self, at: int) -> None:
        start = at - 1
        if start >= self.done["phone"] and (found := PHONE.match(self.text, start)):
            self.done["phone"] = found.end()
            if 9 <= len(NOT_DIGITS.sub("", found[0])) <= 15:
                self.keep("phone", start, found.end())

    def login(self, at: int) -> None:
        if found := LOGIN.match(self.text, at - 2):
            self.keep("login", *found.span(1))

    def account(self, at: int) -> None:
        found = ACCOUNT.match(self.text, at + 1)
        if found and found.start(1) > at + 1 and found.start(1) >= self.done["account"]:
            self.done["account"] = found.end(1)
            self.keep("account", *found.span(1))

    def secret(self, at: int) -> None:
        if found := SECRET.match(self.text, at + 1):
            self.keep("secret", *found.span(1))

    def street(self, at: int) -> None:
        word = self.text.rfind(" ", 0, at)
        first = max(self.done["street"], word - STREET_LENGTH)
        found = HOUSE.search(self.text[first:word])
        if found and not self.text[at + 1:at + 2].isalpha():
            self.done["street"] = at + 1
            self.keep("street", first + found.start(), at + 1)


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """Personal data in a text: (kind, start, end) by kind as listed, then start.

    Offsets count code points and the end is exclusive.
    """
    finder = _Finder(text)
    for at, anchor in _automaton().iter(text):
        getattr(finder, anchor)(at)
    order = {kind: n for n, kind in enumerate(KINDS)}
    return sorted(finder.spans, key=lambda span: (order[span[0]], span[1]))


def find_personal_data(df: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Spans of personal data in every text: (id, spans of (kind, start, end)).

    Repeated rows and null ids give a row each, a null or empty text has no
    spans, and other columns are ignored.
    """
    span = StructType([StructField("kind", StringType(), False),
                       StructField("start", IntegerType(), False),
                       StructField("end", IntegerType(), False)])

    def start():
        return lambda texts: [[[{"kind": k, "start": s, "end": e} for k, s, e in find_spans(text)]
                               for text in texts]]

    return map_texts(df, [id_column], text_column,
                     StructType([StructField("spans", ArrayType(span, False))]), start)
