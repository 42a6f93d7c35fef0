"""Personal data found from anchors.

An Aho-Corasick automaton finds at-signs, schemes, digits and cue words in one
pass over a text.  A small local parser then expands each anchor to the
boundaries of an address or number and validates it, so the cost away from
anchors is that of the automaton alone.

Kinds of spans, in the order of the output:

* ``email``, ``ip`` (parts up to 255), ``card`` (13 to 19 digits passing the
  Luhn check) and ``phone`` (international, 9 to 15 digits);
* ``account``: the value behind a cue such as ``password=`` or ``token:``, an
  access key id, or an IBAN with right check digits;
* ``address``: a URL that carries a user name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from .words import slices

KINDS = ("email", "ip", "card", "phone", "account", "address")
CUES = ("password", "passwd", "token", "secret", "api_key", "apikey", "iban")

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_SPACED = re.compile(r"[0-9](?:[ -]?[0-9])*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_VALUE = re.compile(r"""[ ]*[:=][ ]*["']?([A-Za-z0-9_+/.-]{8,})""")
_KEY_ID = re.compile(r"AKIA[0-9A-Z]{16}(?![0-9A-Za-z])")
_IBAN = re.compile(r"[ :]*([A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]){11,30})")
_USER_URL = re.compile(r"://[^\s/@:]+(?::[^\s/@]*)?@[^\s/\"'<>]+")


@lru_cache(maxsize=1)
def _anchors():
    import ahocorasick

    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
    found.add_word("@", ("at", 1))
    found.add_word("+", ("plus", 1))
    found.add_word("://", ("scheme", 3))
    found.add_word("AKIA", ("key id", 4))
    for cue in CUES:
        for form in {cue, cue.upper(), cue.capitalize()}:
            found.add_word(form, ("cue", len(cue)))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def valid_iban(text: str) -> bool:
    """Whether the check digits of an IBAN are right."""
    moved = text[4:] + text[:4]
    return 15 <= len(text) <= 34 and int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """All (kind, start, end) of a text, by kind and start, in code points."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    mail_end = numbers_end = dotted_end = 0
    for last, (anchor, size) in _anchors().iter(text):
        at = last - size + 1
        if anchor == "digit":
            if at >= numbers_end:
                # A run begins here: any earlier digit next to it would have led to it.
                numbers_end = _SPACED.match(text, at).end()
                digits = text[at:numbers_end].replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and passes_luhn(digits):
                    found["card"].append((at, numbers_end))
            if at >= dotted_end:
                run = _DOTTED.match(text, at)
                dotted_end = run.end()
                parts, start = run[0].split("."), at
                for i in range(0, len(parts) - 3, 4):
                    four = parts[i : i + 4]
                    end = start + sum(map(len, four)) + 3
                    if all(len(x) <= 3 and int(x) <= 255 for x in (p.lstrip("0") or "0" for p in four)):
                        found["ip"].append((start, end))
                    start = end + 1
        elif anchor == "at":
            start = at
            while start > mail_end and _LOCAL.match(text[start - 1]):
                start -= 1
            domain = _DOMAIN.match(text, at + 1)
            if start < at and domain:
                mail_end = domain.end()
                found["email"].append((start, mail_end))
        elif anchor == "plus":
            phone = _PHONE.match(text, at)
            if phone and 9 <= sum(c.isdigit() for c in phone[0]) <= 15:
                found["phone"].append(phone.span())
        elif anchor == "scheme":
            start = at
            while start and text[start - 1].isascii() and text[start - 1].isalpha():
                start -= 1
            url = _USER_URL.match(text, at)
            if url and start < at:
                found["address"].append((start, url.end()))
        else:
            value = None
            if anchor == "key id" and not text[at - 1 : at].isalnum():
                value = _KEY_ID.match(text, at)
                span = value and value.span()
            elif anchor == "cue" and text[at : at + size].lower() == "iban":
                value = _IBAN.match(text, at + size)
                span = value and value.span(1)
                while value and span[1] - span[0] >= 15 and not valid_iban(text[span[0] : span[1]].replace(" ", "")):
                    span = (span[0], span[1] - 1)  # the run may hold words that follow the number
                if value and span[1] - span[0] < 15:
                    value = None
            elif anchor == "cue":
                value = _VALUE.match(text, at + size)
                if value and not any(c.isdigit() for c in value[1]):
                    value = None
                span = value and value.span(1)
            if value and (not found["account"] or found["account"][-1][1] <= span[0]):
                found["account"].append(span)
    return [(kind, *span) for kind in KINDS for span in found[kind]]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document: doc_id and ``spans``, an array of (kind, start, end).

    Spans are ordered by kind, then start, and count code points.  A null or empty text
    has no spans; repeated rows give repeated results; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for batch, texts in slices(batches):
            spans = [[dict(zip(("kind", "start", "end"), x, strict=True)) for x in find_spans(t.decode())] for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, spans array<struct<kind: string, start: int, end: int>>")
