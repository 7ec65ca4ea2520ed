"""PII patterns, and the regex, gazetteer and context labelers that vote on candidate spans.

Every pattern has bounded backtracking, so matching takes linear time even on adversarial input.
"""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

FOR, ABSTAIN, AGAINST = 1, 0, -1

_CONTEXT_CHARS, _CONTEXT_WORDS = 48, 4


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Common given and family names in several languages.
_GIVEN_NAMES = _words(
    """ahmed aisha alejandro alice amanda andrea andrew anna anne antonio barbara brian camille carlos
    carmen charles chen christopher claire daniel david elena elizabeth emily emma fatima francisco george hans helen
    isabel ivan james jane javier jean jennifer jessica john jose josé joseph juan julia karen kevin klaus laura linda
    lisa lucas luis manuel margaret maria maría marie mary matthew michael michel miguel mohammed nancy nicolas olga
    olivia pablo patricia paul pedro peter pierre priya raj richard robert sarah sofia sophie stefan steven susan
    thomas ursula wei william wolfgang yuki"""
)
_FAMILY_NAMES = _words(
    """ali anderson becker bernard brown chen clark davis doe dubois dupont durand fernandez
    fernández fischer garcia garcía gonzalez gonzález harris hernandez ivanov jackson johnson jones khan kim kumar lee
    lewis li lopez lópez martin martinez martínez meyer miller moore moreau müller nguyen patel perez pérez robinson
    rodriguez rodríguez rossi sanchez sánchez sato schmidt schneider silva singh smith suzuki taylor thompson wagner
    walker wang weber williams wilson zhang"""
)
# Words that indicate a non-person entity, such as a place or organisation, and placeholder values for secrets.
_NON_PERSON_WORDS = _words(
    """agreement airport association avenue bank center church city college commons company
    corporation council county department foundation general group hospital inc institute library licence license ltd
    museum national park policy public school service society software states university
    changeme example false none null placeholder redacted required todo true undefined"""
)
# Context words that precede a non-personal number or identifier.
_NEGATIVE_CUES = _words(
    """build checksum commit digest doi ean hash invoice isbn issn order ref release revision
    section serial sha sku ticket tracking version"""
)

_WORD_RE = regex.compile(r"\p{L}+")
_NON_DIGIT_RE = regex.compile(r"[^0-9]")
_FALSE_POSITIVE_RE = regex.compile(
    r"""(?x) (?:19|20)\d\d[-./][01]?\d[-./][0-3]?\d(?:[ ]\d+)? | [0-3]?\d[-./][0-3]?\d[-./](?:19|20)\d\d(?:[ ]\d+)?
    | (?:19|20)\d\d(?:[ /-](?:19|20)\d\d)+ | \d+\.\d+ | \d{1,3}(?:[. ]\d{3})*[. ]000 | 97[89](?:-?\d){10}
    | \p{AHex}{8}(?:-\p{AHex}{4}){3}-\p{AHex}{12} | (.)(?:[ .-]?\1)+"""
)


def _extract_digits(text: str) -> str:
    return _NON_DIGIT_RE.sub("", text)


def _passes_luhn(text: str) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(text))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _is_card_number(text: str) -> bool:
    return 14 <= len(_extract_digits(text)) <= 19 and _passes_luhn(text)


def _passes_mod_97(text: str) -> bool:
    compact = text.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _has_valid_octets(text: str) -> bool:
    return all(
        (len(digits := octet.lstrip("0")), digits) <= (3, "255")
        for octet in text.split(".")
    )


def _is_ip_address(text: str) -> bool:
    try:
        return not ipaddress.ip_address(text).is_unspecified
    except ValueError:
        return False


@dataclass(frozen=True)
class Pattern:
    """A regex for one ``kind`` of PII. Only texts matching the ``hint`` prefilter, evaluated in Arrow, are searched."""

    kind: str
    hint: str
    expression: str

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        return (match.span() for match in regex.finditer(self.expression, text))


@dataclass(frozen=True)
class Rule(Pattern):
    """A pattern whose matches are always treated as PII if they pass the ``accepts`` validator."""

    accepts: Callable[[str], bool]


@dataclass(frozen=True)
class Suspect(Pattern):
    """A high-recall pattern, with the metadata that labelers use to vote on its matches.

    ``cues`` are context words that usually precede a match, ``form`` is a regex for its typical format, ``check``
    validates its digits, and ``listed`` is a regex for known prefixes, suffixes or substrings of real values.
    """

    cues: frozenset[str]
    form: str | None = None
    check: Callable[[str], bool] | None = None
    listed: str | None = None


RULES = (
    Rule(
        "email",
        "@",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda text: True,
    ),
    Rule("ip", r"[0-9]", r"[0-9]++(*SKIP)(?:\.[0-9]++){3}", _has_valid_octets),
    Rule("card", r"[0-9]", r"[0-9](?:[ -]?[0-9]++)++", _is_card_number),
    Rule(
        "phone",
        r"[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(_extract_digits(text)) <= 15,
    ),
)

_SECRET_NAMES = (
    r"(?i:pass(?:word|wd|wort|phrase)|pwd|secret|token|(?:api|access|private)[_ -]?key)"
)
_CAPITALISED = r"\p{Lu}\p{Ll}{1,30}+(?:[-']?\p{Lu}\p{Ll}{1,30}+)?"
_TITLES = r"(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sra?)\.? "
_STREET_TYPES = r"(?:Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Ln|Drive|Court|Way|Place|Terrace)"
_STREET_PREFIXES = r"(?i:rue|avenue|boulevard|calle|avenida)"
_STREET_SUFFIXES = r"(?:straße|strasse|weg|platz|allee|gasse)"

CANDIDATE_PATTERNS = (
    Suspect(
        "email",
        r"(?i)@|[\[({]at[\])}]| dot ",
        r"(?i)(?<![\w.%+-])[\w.%+-]{1,64}+(?:(?:@| ?[\[({]at[\])}] ?)[\w-]{1,63}+"
        r"(?:(?:\.| ?[\[({]dot[\])}] ?| dot )[\w-]{1,63}+){1,8}| at [\w-]{1,63}+(?: dot [\w-]{1,63}+){1,8})",
        _words("contact correo courriel email kontakt mail mailto reach write"),
        form=r"(?i).+(?:@|[\[({]at).+\W\p{L}{2,}",
        listed=r"(?i)\W(?:au|br|ca|ch|cn|co|com|de|edu|es|eu|fr|gov|info|io|jp|net|nl|org|ru|uk|us)$",
    ),
    Suspect(
        "ip",
        r"[0-9]",
        r"(?=[0-9A-Fa-f]{1,4}+[.:])(?<![\w.:])"
        r"(?:[0-9]{1,3}(?:\.[0-9]{1,3}){3}|\p{AHex}{1,4}(?:::?\p{AHex}{1,4}){3,7})(?![\w:]|\.\d)",
        _words("addr client connected gateway host ip ipv login server"),
        check=_is_ip_address,
    ),
    Suspect(
        "card",
        r"[0-9]",
        r"[0-9](?<![\w.-].)(?:[ .-]?[0-9]){12,18}(?![.-]?\w)",
        _words(
            "amex card carte credit debit karte kreditkarte mastercard paid tarjeta visa"
        ),
        form=r"[2-6]\d{3}([ .-]?)(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})",
        check=_passes_luhn,
    ),
    Suspect(
        "phone",
        r"[0-9]",
        r"[+(0-9](?<![\w.+-].)(?:[ ()./-]{0,2}[0-9]){6,15}(?![.-]?\w)",
        _words(
            "appelez call cell contact dial fax llame mobile phone reach tel telefon telephone teléfono tél"
        ),
        form=r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+(?:\D*\d){8,}|(?=(?:\D*\d){10})\(?0\d{1,4}\D.+",
    ),
    Suspect(
        "national_id",
        r"[0-9]",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _words("identity national security social ssn taxpayer"),
        form=r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
    ),
    Suspect(
        "iban",
        r"[0-9]",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _words("account bank compte cuenta iban konto transfer"),
        check=_passes_mod_97,
    ),
    Suspect(
        "secret",
        _SECRET_NAMES + r"[\"']? ?[=:]",
        _SECRET_NAMES + r"[\"']? ?[=:] ?[\"']?\K[^\s\"',;]{5,}[^\s\"',;.]",
        _words("apikey key passphrase passwd password passwort pwd secret token"),
        form=r"\p{L}*+\P{L}.*",
    ),
    Suspect(
        "secret",
        r"[0-9]|[A-Z]{16}",
        r"(?<![\w-])(?=[\w-]{20})(?:(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]++|[A-Z]{20})(?![\w-])",
        _words("apikey authorization bearer credential key password secret token"),
        listed=r"^(?:AKIA|ASIA|AIza|eyJ|gh[opsu]_|github_pat_|glpat-|sk-|sk_live_|xox[abp]-)",
    ),
    Suspect(
        "name",
        rf"\p{{Lu}}\p{{Ll}}+ \p{{Lu}}|{_TITLES}\p{{Lu}}",
        rf"(?=\p{{Lu}})(?<!\w)(?:{_TITLES}\K{_CAPITALISED}(?: {_CAPITALISED}){{0,2}}"
        rf"|(?!(?:Dear|Hello|Hi|Call|Contact) )({_CAPITALISED})(?! \1\b)(?: \p{{Lu}}\.)?"
        rf"(?: (?!{_TITLES}){_CAPITALISED}){{1,2}})\b",
        _words(
            "author contact customer dear dr frau herr mme mr mrs ms name named patient prof signed sr sra"
        ),
    ),
    Suspect(
        "address",
        r"[0-9]",
        rf"[0-9](?<!\w.)[0-9]{{0,4}},? (?:(?:{_CAPITALISED} ){{1,3}}{_STREET_TYPES}\b"
        rf"|{_STREET_PREFIXES}(?: \p{{Ll}}{{2,3}}){{0,2}}(?: {_CAPITALISED}){{1,3}})"
        rf"|(?:\p{{Lu}}\p{{Ll}}{{2,30}}{_STREET_SUFFIXES}|(?:Calle|Avenida)(?: \p{{L}}{{2,30}}){{1,3}})"
        r",? [0-9]{1,4}\b",
        _words("address adresse dirección live lives living resides ship wohnt"),
        listed=rf"\b(?:{_STREET_TYPES}|{_STREET_PREFIXES})\b|{_STREET_SUFFIXES}\b",
    ),
    Suspect(
        "birth_date",
        r"[0-9]",
        r"[0-9](?<![\w./-].)(?:[0-9]{3}-[01][0-9]-[0-3][0-9]|[0-9]?[./][0-3]?[0-9][./](?:19|20)[0-9]{2})\b",
        _words(
            "birth birthday born dob geboren geburtsdatum nacida nacido nacimiento naissance né née"
        ),
    ),
)

PII_KINDS = tuple(
    dict.fromkeys(pattern.kind for pattern in (*RULES, *CANDIDATE_PATTERNS))
)


class Candidate(NamedTuple):
    """A candidate pattern's match, with its lowercased words and the context words before and after it."""

    suspect: Suspect
    start: int
    end: int
    value: str
    words: list[str]
    before: list[str]
    after: list[str]

    @classmethod
    def at(cls, text: str, pattern: Suspect, start: int, end: int) -> Candidate:
        before = _WORD_RE.findall(text[max(start - _CONTEXT_CHARS, 0) : start].lower())[
            -_CONTEXT_WORDS:
        ]
        after = _WORD_RE.findall(text[end : end + _CONTEXT_CHARS].lower())[:1]
        return cls(
            pattern,
            start,
            end,
            text[start:end],
            _WORD_RE.findall(text[start:end].lower()),
            before,
            after,
        )

    def votes(self) -> list[int]:
        return [labeler(self) for labeler in LABELERS]


def prefilter_texts(
    texts: pa.Array, patterns: tuple[Pattern, ...]
) -> Iterator[tuple[int, str, list[Pattern]]]:
    """For each text that matches a hint, yield its row index, the text and the patterns whose hints matched."""
    matches_by_hint = {
        hint: pc.match_substring_regex(texts, hint)
        for hint in {pattern.hint for pattern in patterns}
    }
    match_mask = np.column_stack(
        [
            matches_by_hint[pattern.hint].to_numpy(zero_copy_only=False)
            for pattern in patterns
        ]
    )
    for row in np.flatnonzero(match_mask.any(axis=1)).tolist():
        yield row, texts[row].as_py(), [
            pattern for pattern, has_hint in zip(patterns, match_mask[row]) if has_hint
        ]


def usual_form(candidate: Candidate) -> int:
    format_regex = candidate.suspect.form
    return (
        ABSTAIN
        if format_regex is None
        else FOR if regex.fullmatch(format_regex, candidate.value) else AGAINST
    )


def check_digits(candidate: Candidate) -> int:
    validator = candidate.suspect.check
    return (
        ABSTAIN if validator is None else FOR if validator(candidate.value) else AGAINST
    )


def lookalike(candidate: Candidate) -> int:
    """Vote against common false positives: dates, years, amounts, ISBNs, UUIDs and a single repeated character."""
    return (
        AGAINST
        if candidate.suspect.kind != "birth_date"
        and _FALSE_POSITIVE_RE.fullmatch(candidate.value)
        else ABSTAIN
    )


def listed_part(candidate: Candidate) -> int:
    gazetteer_regex = candidate.suspect.listed
    return (
        FOR
        if gazetteer_regex and regex.search(gazetteer_regex, candidate.value)
        else ABSTAIN
    )


def given_name(candidate: Candidate) -> int:
    return ABSTAIN if _GIVEN_NAMES.isdisjoint(candidate.words[:2]) else FOR


def family_name(candidate: Candidate) -> int:
    is_applicable = candidate.suspect.kind in ("name", "email")
    return (
        FOR
        if is_applicable and _FAMILY_NAMES.intersection(candidate.words)
        else ABSTAIN
    )


def impersonal_word(candidate: Candidate) -> int:
    is_applicable = candidate.suspect.kind in ("name", "secret")
    return (
        AGAINST
        if is_applicable and _NON_PERSON_WORDS.intersection(candidate.words)
        else ABSTAIN
    )


def cue(candidate: Candidate) -> int:
    return ABSTAIN if candidate.suspect.cues.isdisjoint(candidate.before) else FOR


def counter_cue(candidate: Candidate) -> int:
    return ABSTAIN if _NEGATIVE_CUES.isdisjoint(candidate.before[-2:]) else AGAINST


REGEX_LABELERS = (usual_form, check_digits, lookalike)
GAZETTEER_LABELERS = (listed_part, given_name, family_name, impersonal_word)
CONTEXT_LABELERS = (cue, counter_cue)
LABELERS = (*REGEX_LABELERS, *GAZETTEER_LABELERS, *CONTEXT_LABELERS)
