"""PII detection and redaction: one Aho-Corasick pass finds anchors, which parsers expand into spans.

A parser takes the text, an anchor's ``start`` and ``end``, and the offset it has already consumed
up to (``read``). It inspects only the text around the anchor and is not called again for anchors
within the consumed range.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from kitwatch.llm import arrays
from kitwatch.llm.documents import select_texts

# PII kinds that are detected by format alone.
BASE_KINDS = ("email", "ip", "card", "phone")

_SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long>>"
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN_LABEL = "[A-Za-z0-9-]+"


class _ParseResult(NamedTuple):
    start: int
    end: int
    valid: bool


_Parser = Callable[[str, int, int, int], _ParseResult | None]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and its PII ``spans``, each with ``kind``, ``start`` and ``end``.

    Offsets are in code points, with an exclusive end. Spans are sorted by start offset, then by
    their order in ``RULES``. Spans of the same kind never overlap; spans of different kinds may.

    Null and empty texts have no spans, and long texts are never truncated. Null and duplicate ids
    are passed through, other columns are ignored, and empty input returns no rows.
    """
    return select_texts(docs).mapInArrow(
        partial(_scan_pii_batches, False), f"doc_id long, {_SPANS_SCHEMA}"
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Return the :func:`find_personal_data` columns plus the redacted ``text``.

    Each span is replaced by a tag such as ``[EMAIL]``. Overlapping spans are merged and use the
    first span's tag. Null texts remain null.
    """
    return select_texts(docs).mapInArrow(
        partial(_scan_pii_batches, True), f"doc_id long, {_SPANS_SCHEMA}, text string"
    )


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in string.digits]


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return (
        all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
        and len(octets) == 4
    )


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _make_digit_count_check(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_extract_digits(value)) <= max_digits


def _is_secret(value: str) -> bool:
    return not value.isalpha() and len(set(value)) > 3


def _make_anchor_parser(
    pattern: str, validator: Callable[[str], bool] = bool
) -> _Parser:
    """Build a parser for values that start with their anchor."""
    regex = re.compile(pattern)

    def parse(text: str, start: int, end: int, read: int) -> _ParseResult | None:
        match = regex.match(text, start)
        return match and _ParseResult(*match.span(), validator(match[0]))

    return parse


def _make_keyword_parser(
    separator: str, pattern: str, validator: Callable[[str], bool] = bool
) -> _Parser:
    """Build a parser for values that follow a keyword and a ``separator``, such as a colon."""
    regex = re.compile(f"(?i:{separator})({pattern})")

    def parse(text: str, start: int, end: int, read: int) -> _ParseResult | None:
        match = None if text[start - 1 : start].isalpha() else regex.match(text, end)
        return match and _ParseResult(*match.span(1), validator(match[1]))

    return parse


def _make_email_parser(dot_pattern: str) -> _Parser:
    """Build a parser that expands an at sign to include the local part and the domain."""
    domain_regex = re.compile(f"{_DOMAIN_LABEL}(?:{dot_pattern}{_DOMAIN_LABEL})+")

    def parse(text: str, start: int, end: int, read: int) -> _ParseResult | None:
        local_start = start
        while local_start > read and text[local_start - 1] in _LOCAL_PART_CHARS:
            local_start -= 1
        match = domain_regex.match(text, end) if local_start < start else None
        return match and _ParseResult(local_start, match.end(), True)

    return parse


_IBAN = re.compile(r"[ :#]{1,4}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")


def _parse_iban(text: str, start: int, end: int, read: int) -> _ParseResult | None:
    """Parse the longest prefix with a valid mod-97 checksum, as uppercase text may follow the IBAN."""
    if not (match := _IBAN.match(text, end)):
        return None
    groups = match[1].split(" ")
    while len(iban := "".join(groups)) >= 15:
        if int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1:
            return _ParseResult(
                match.start(1), match.start(1) + len(" ".join(groups)), True
            )
        groups.pop()
    return None


_HEX_BEFORE = re.compile(r"(?<![\w:])[0-9A-Fa-f]{0,4}\Z")
_HEX_GROUPS = re.compile(r"[0-9A-Fa-f:]+")


def _parse_ipv6(text: str, start: int, end: int, read: int) -> _ParseResult | None:
    if not (prefix := _HEX_BEFORE.search(text, max(start - 4, read), start)):
        return None
    match = _HEX_GROUPS.match(text, prefix.start())
    try:
        ipaddress.IPv6Address(match[0])
    except ValueError:
        return _ParseResult(*match.span(), False)
    ends_at_boundary = not text[match.end() : match.end() + 1].isalnum()
    return _ParseResult(
        *match.span(), ends_at_boundary and len(_extract_digits(match[0])) >= 3
    )


_HOUSE_NUMBER_BEFORE = re.compile(
    r"(?<![\w.,-])[0-9]{1,5}[A-Za-z]?(?: [A-Z][\w'-]+){1,3}\Z"
)
_STREET_TYPE = re.compile(r" [A-Z][a-z]+\b")
_STREET_NAME_BEFORE = re.compile(r"\b[A-ZÄÖÜ][\w-]+\Z")
_HOUSE_NUMBER_AFTER = re.compile(r" [0-9]{1,4}[a-z]?\b")
_STREET_LOOKBACK_CHARS = 80


def _parse_street_address(
    text: str, start: int, end: int, read: int
) -> _ParseResult | None:
    """Parse an address with the house number first ("12 Mill Road") or last ("Mühlstraße 12")."""
    search_start = max(start - _STREET_LOOKBACK_CHARS, read)
    if text[start] == " ":
        suffix = _STREET_TYPE.match(text, start)
        prefix = (
            suffix
            and suffix.end() == end
            and _HOUSE_NUMBER_BEFORE.search(text, search_start, start)
        )
    else:
        suffix = _HOUSE_NUMBER_AFTER.match(text, end)
        prefix = suffix and _STREET_NAME_BEFORE.search(text, search_start, start)
    return _ParseResult(prefix.start(), suffix.end(), True) if prefix else None


_NUMBER_SEPARATOR = r"\.?(?: (?:number|no\.?|nr\.?))?(?: is)?[ :#]{1,4}"

# Maps each PII kind to its case-insensitive anchors and its parser.
RULES: dict[str, tuple[tuple[str, ...], _Parser]] = {
    "email": (("@",), _make_email_parser(r"\.")),
    "ip": (
        tuple(string.digits),
        _make_anchor_parser(r"[0-9]+(?:(?:\.[0-9]+){3})?", _is_ip),
    ),
    "card": (
        tuple(string.digits),
        _make_anchor_parser(r"[0-9](?:[ -]?[0-9])+", _is_card),
    ),
    "phone": (
        ("+",),
        _make_anchor_parser(
            r"\+[0-9][ ().0-9-]+[0-9]", _make_digit_count_check(10, 15)
        ),
    ),
    "spelled_email": (
        ("[at]", "(at)", " [at] ", " (at) "),
        _make_email_parser(r"(?:\.| ?[\[(](?i:dot)[\])] ?)"),
    ),
    "handle": (
        ("@",),
        _make_anchor_parser(r"(?<![^\s(])@[A-Za-z]\w{2,29}(?![\w(@-]|\.\w)"),
    ),
    "url": (
        ("http://", "https://", "ftp://", "sftp://", "ssh://"),
        _make_anchor_parser(
            rf"\b[A-Za-z]+://(?:[^\s/@]+@)?{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})+(?::[0-9]+)?"
            r"""(?:[/?#][^\s<>"]*[^\s<>".,;:!?')\]]|/)?"""
        ),
    ),
    "ipv6": ((":",), _parse_ipv6),
    "street_address": (
        (
            " street",
            " avenue",
            " road",
            " lane",
            " boulevard",
            "straße",
            "strasse",
            "straat",
        ),
        _parse_street_address,
    ),
    "local_phone": (
        ("phone", "telephone", "tel", "mobile", "fax"),
        _make_keyword_parser(
            _NUMBER_SEPARATOR,
            r"\(?[0-9][ ().0-9/-]{5,24}[0-9]",
            _make_digit_count_check(7, 15),
        ),
    ),
    "iban": (("iban",), _parse_iban),
    "account": (
        ("account", "acct", "konto", "compte", "cuenta"),
        _make_keyword_parser(
            _NUMBER_SEPARATOR, r"[0-9](?:[ -]?[0-9])+\b", _make_digit_count_check(6, 20)
        ),
    ),
    "national_id": (
        ("ssn", "social security"),
        _make_keyword_parser(
            _NUMBER_SEPARATOR,
            r"(?!000|666|9)[0-9]{3}-?(?!00)[0-9]{2}-?(?!0000)[0-9]{4}\b",
        ),
    ),
    "secret": (
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        _make_keyword_parser(
            r"""["']? ?[=:] ?["']?""", r"""[^\s"',;]{5,}[^\s"',;.]""", _is_secret
        ),
    ),
    "access_key": (
        ("akia", "ghp_"),
        _make_anchor_parser(r"\b(?:AKIA[A-Z0-9]{16}|ghp_[A-Za-z0-9]{36})\b"),
    ),
}


def _build_automaton() -> ahocorasick.Automaton:
    """Build an automaton that maps each anchor to its length and the indexed rules it triggers."""
    automaton = ahocorasick.Automaton()
    for rule_index, (kind, (anchors, parser)) in enumerate(RULES.items()):
        for anchor in anchors:
            _, existing_rules = automaton.get(anchor, (0, ()))
            automaton.add_word(
                anchor, (len(anchor), (*existing_rules, (rule_index, kind, parser)))
            )
    automaton.make_automaton()
    return automaton


def _find_spans(
    automaton: ahocorasick.Automaton, text: str, lowercase_text: str
) -> list[tuple[str, int, int]]:
    spans, cursors = [], [0] * len(RULES)
    for last_index, (length, rules) in automaton.iter(lowercase_text):
        start = last_index + 1 - length
        for rule_index, kind, parser in rules:
            if start >= cursors[rule_index] and (
                parsed := parser(text, start, last_index + 1, cursors[rule_index])
            ):
                cursors[rule_index] = parsed.end
                if parsed.valid:
                    spans.append((parsed.start, rule_index, parsed.end, kind))
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def _redact_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _scan_pii_batches(
    redact: bool, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    automaton = _build_automaton()
    for batch in arrays.rebatch_by_text_size(batches):
        spans, redacted_texts = [], []
        for raw_bytes in batch["text"].cast(pa.large_binary()).to_pylist():
            text = (raw_bytes or b"").decode()
            spans.append(
                _find_spans(automaton, text, (raw_bytes or b"").lower().decode())
            )
            redacted_texts.append(
                _redact_spans(text, spans[-1])
                if redact and raw_bytes is not None
                else None
            )
        result = batch.select(["doc_id"]).append_column(
            "spans", pa.array(spans, pa.list_(_SPAN_TYPE))
        )
        yield (
            result.append_column("text", pa.array(redacted_texts, pa.string()))
            if redact
            else result
        )
