"""Detect and redact secrets in text, including multi-part credentials whose parts are only sensitive together."""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, chain, groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from cardmill.llm.arrays import union_spans
from cardmill.llm.texts import with_text_columns, replace_spans

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_LINK_DISTANCE = 256
PLACEHOLDER = "[SECRET]"


class Rule(NamedTuple):
    """A detection rule for one kind of credential part: the pattern's last group, or the whole match if it has none.

    ``needs`` lists the roles that can confirm the part. A rule is *standalone* if it lists none, and *weak* otherwise.
    Matches never span lines. A slow pattern sets ``signs`` to characters of which every match contains at least one,
    so that lines without them can be skipped.
    """

    kind: str
    role: str | None
    pattern: str
    min_length: int = 1
    needs: tuple[str, ...] = ()
    signs: str = ""

    def is_completed_by(self, other: "Rule") -> bool:
        """Check whether ``other`` confirms this rule. If ``other`` is weak, the confirmation must be mutual."""
        return other.role in self.needs and (
            not other.needs or self.role in other.needs
        )


class CredentialPart(NamedTuple):
    start: int
    rule_no: int
    end: int


_ASSIGNMENT = r"""["']? *[:=] *["']?"""
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
_LONG_VALUE = (
    rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)"
)
# Key names that are also common words match only as whole words, and not when followed by a colon and a plain word.
_AMBIGUOUS_NAME = r"(?<![a-z])(?:pass|secret|token)(?!: *[a-z'-]+[.!?]*(?![^\s,;]))"
_SECRET_NAME = rf"(?=[aps])(?:pass(?:word|wd|phrase)|pwd|(?:api|access|secret)_?key|{_AMBIGUOUS_NAME})"
_ANY_VALUE = rf"""(?i){_SECRET_NAME}{_ASSIGNMENT}([^\s"',;&<>]+)"""
_MIXED_CHARS_LOOKAHEAD = "".join(
    f"(?={_KEY_CHARACTER}*?[{characters}])" for characters in ("0-9", "A-Z", "a-z")
)
_RANDOM_KEY = rf"(?<!{_KEY_CHARACTER})(?={_KEY_CHARACTER}{{20}}){_MIXED_CHARS_LOOKAHEAD}{_KEY_CHARACTER}+=*"
_USER = rf"(?i)(?:user(?:name)?|login|(?:user|client|account|key)_?id){_ASSIGNMENT}([A-Za-z0-9_.@-]+)"
_ADDRESS = r"[A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?"
_HOST = rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT}(?:https?://)?((?>{_ADDRESS}))(?!://|[^\s/]{{0,256}}@)"
# Plain HTTP(S) URLs are too common in prose to count as endpoints.
_SERVICE = rf"://(?:[^\s/@]*@|(?i:(?<!http://)(?<!https://)))({_ADDRESS})"

# Rules without ``needs`` are reported wherever they match. Rule order breaks ties between spans with the same start.
RULES = (
    Rule("assign", SECRET, _LONG_VALUE, min_length=12, signs=":="),
    Rule("access", IDENTIFIER, r"AKIA[A-Z0-9]+", min_length=18),
    Rule("hex", None, r"[0-9a-f]{16,}"),
    Rule(
        "password",
        SECRET,
        _ANY_VALUE,
        min_length=4,
        needs=(IDENTIFIER, ENDPOINT),
        signs=":=",
    ),
    Rule("password", SECRET, r"://[^\s:/@]*:([^\s/@]+)@", needs=(IDENTIFIER, ENDPOINT)),
    Rule("key", SECRET, _RANDOM_KEY, needs=(IDENTIFIER,), signs="0-9"),
    Rule("user", IDENTIFIER, _USER, min_length=2, needs=(SECRET,), signs=":="),
    Rule("user", IDENTIFIER, r"://([^\s:/@]+):[^\s/@]+@", needs=(SECRET,)),
    Rule("endpoint", ENDPOINT, _SERVICE, needs=(SECRET,)),
    Rule("endpoint", ENDPOINT, _HOST, min_length=2, needs=(SECRET,), signs=":="),
)
KINDS = tuple(dict.fromkeys(rule.kind for rule in RULES))
STANDALONE_KINDS = tuple(rule.kind for rule in RULES if not rule.needs)

_PATTERNS = [re.compile(rule.pattern, re.ASCII) for rule in RULES]
_SCOPE_END = re.compile(r"\n(?=[ \t\r]*\n|\[[^\]\n]+\][ \t\r]*\n)")
_SECRET_TYPE = (
    "struct<kind: string, start: long, end: long, linked: boolean, match_start: long>"
)
_FINDINGS_SCHEMA = f"secrets array<{_SECRET_TYPE}>, redacted string"


def scan_credentials(
    docs: DataFrame, reach: int = MAX_LINK_DISTANCE, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Add the ``secrets`` found in each text and a ``redacted`` copy of the text, without a shuffle.

    Long assigned values, access key ids and long hex strings are always reported. Short passwords, random-looking
    keys, usernames and hosts are very common, so they are reported only if a complementary part lies within ``reach``
    characters in the same scope, which is a paragraph or a ``[section]`` of a config file.

    Each secret has a ``kind``, the ``start`` and ``end`` of its value (code points, end exclusive), and a ``linked``
    flag that is true if another part was needed to confirm it. ``match_start`` is the start of the full match, which
    for an assignment is the key name. Secrets are sorted by start and then by ``RULES`` order. Kinds may overlap; the
    value spans are merged and each merged span is replaced by one placeholder. Rows are scanned independently. A null
    text has no secrets and stays null, and empty input gives an empty result.
    """
    scanned = with_text_columns(
        docs, partial(_scan, reach=reach, placeholder=placeholder), _FINDINGS_SCHEMA
    )
    return scanned.withColumn("redacted", coalesce("redacted", "text"))


def redact_credentials(
    docs: DataFrame, reach: int = MAX_LINK_DISTANCE, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace the secrets in ``text`` with placeholders, keeping all rows and exactly the input columns."""
    scanned = scan_credentials(
        docs.select("text", struct("*").alias("row")), reach, placeholder
    )
    return scanned.select(
        col("row").withField("text", col("redacted")).alias("row")
    ).select("row.*")


def find_credentials(text: str, reach: int = MAX_LINK_DISTANCE) -> list[CredentialPart]:
    """Return the reportable credential parts of a single text, sorted by position."""
    return _select_reportable_parts(text, sorted(_candidates(text)), reach)


def _select_reportable_parts(
    text: str, parts: list[CredentialPart], reach: int
) -> list[CredentialPart]:
    scope_ends = [match.start() for match in _SCOPE_END.finditer(text)] if parts else []
    scopes = groupby(parts, lambda part: bisect_left(scope_ends, part.start))
    return [
        part
        for _, scope_parts in scopes
        for part in _link_parts(list(scope_parts), reach)
    ]


def _candidates(text: str) -> dict[CredentialPart, int]:
    """Map every part matched by a rule to the start offset of its full match."""
    search_spans = {"": [(0, len(text))]}
    match_starts = {}
    for rule_no, (rule, pattern) in enumerate(zip(RULES, _PATTERNS, strict=True)):
        if rule.signs not in search_spans:
            line_tails = re.finditer(f"[{rule.signs}].*", text)
            search_spans[rule.signs] = [
                (text.rfind("\n", 0, tail.start()) + 1, tail.end())
                for tail in line_tails
            ]
        for match in chain.from_iterable(
            pattern.finditer(text, *span) for span in search_spans[rule.signs]
        ):
            start, end = match.span(pattern.groups)
            if end - start >= rule.min_length:
                match_starts[CredentialPart(start, rule_no, end)] = match.start()
    return match_starts


class _IntervalIndex:
    """The sorted side of an interval join. Each lookup is one binary search, however many parts the scope has."""

    def __init__(self, parts: list[CredentialPart]):
        self._starts = [part.start for part in parts]
        self._furthest = list(accumulate((part.end for part in parts), max))

    def spanning(self, max_start: int, min_end: int) -> bool:
        n_started = bisect_right(self._starts, max_start)
        return n_started > 0 and self._furthest[n_started - 1] >= min_end


def _link_parts(
    scope_parts: list[CredentialPart], reach: int
) -> Iterator[CredentialPart]:
    """Yield a scope's standalone parts, plus weak parts confirmed by a nearby part and not inside a standalone one."""
    standalone = _IntervalIndex(
        [part for part in scope_parts if not RULES[part.rule_no].needs]
    )
    complements_by_rule = {
        rule_no: _IntervalIndex(
            [
                other
                for other in scope_parts
                if RULES[rule_no].is_completed_by(RULES[other.rule_no])
            ]
        )
        for rule_no in {part.rule_no for part in scope_parts}
    }
    for part in scope_parts:
        is_confirmed = complements_by_rule[part.rule_no].spanning(
            part.end + reach, part.start - reach
        )
        if not RULES[part.rule_no].needs or (
            is_confirmed and not standalone.spanning(part.start, part.end)
        ):
            yield part


def _scan(texts: Sequence[bytes], reach: int, placeholder: str) -> Iterator[tuple]:
    for encoded in texts:
        text = encoded.decode(errors="replace")
        match_starts = _candidates(text)
        if not (parts := _select_reportable_parts(text, sorted(match_starts), reach)):
            yield [], None
            continue
        starts, _, ends = np.array(parts).T
        secrets = [
            (
                RULES[part.rule_no].kind,
                part.start,
                part.end,
                bool(RULES[part.rule_no].needs),
                match_starts[part],
            )
            for part in parts
        ]
        yield secrets, replace_spans(text, *union_spans(starts, ends), placeholder)
