"""Recognizers that find candidate PII spans in text, and labeling functions that vote on them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    conv,
    flatten,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    struct,
    transform,
    when,
)

from kerbstone.llm.expressions import build_alternation_pattern, find_match_spans

ENTITY_TYPES = (
    "email",
    "ip",
    "card",
    "phone",
    "ssn",
    "iban",
    "birthdate",
    "address",
    "name",
)

# Gazetteers.
GIVEN_NAMES = """
    Ahmed Alice Ana Andrea Andreas Anna Antonio Barbara Carlos Carmen Charles Daniel David Elizabeth
    Emma Fatima Francisco Hans Isabel James Jane Jean Jennifer Jessica John Jose José Joseph Juan
    Julia Karen Klaus Laura Linda Luis Manuel Maria María Marie Mark Mary Michael Michel Mohammed
    Nathalie Olivia Patricia Paul Peter Philippe Pierre Priya Richard Robert Sabine Sarah Sophie
    Stefan Susan Thomas Ursula Wei William Wolfgang
""".split()
SURNAMES = """
    Bernard Brown Chen Davis Dubois Fernández Fischer Garcia García González Johnson Jones Khan Kim
    López Martin Martínez Meyer Miller Moreau Müller Nguyen Patel Rodríguez Schmidt Schneider Singh
    Smith Taylor Wang Weber Williams Wilson
""".split()
STREET_TYPES = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street Way".split()
)
TOP_LEVEL_DOMAINS = """
    au br ca ch cn com de edu es eu fr gov in io it jp net nl org pl ru uk us
""".split()
IBAN_COUNTRIES = (
    "AT BE CH CZ DE DK ES FI FR GB GR HU IE IT LU NL NO PL PT RO SE".split()
)
CARD_ISSUER_PREFIXES = (
    "22 23 24 25 26 27 30 34 35 36 37 4 51 52 53 54 55 6011 62 64 65".split()
)
CALLING_CODES = (
    "1 7 20 27 31 32 33 34 39 41 43 44 46 48 49 52 55 61 81 82 86 90 91 351".split()
)
NON_PERSON_WORDS = """
    airport association bank college commons company corp foundation gmbh hospital hotel inc
    institute library licence license ltd museum noreply postmaster public school university
    0.0.0.0 127.0.0.1 255.255.255.0
""".split()

# Context words that typically precede a person's name or a non-personal number, respectively.
NAME_CUES = """
    dear dr frau hello herr hi madame monsieur mr mrs ms name prof señor señora signed
""".split()
NEGATIVE_CUES = (
    "build chapter invoice isbn model order release section serial sku version".split()
)
SENTENCE_OPENERS = [
    *map(str.capitalize, NAME_CUES),
    "Ask",
    "Call",
    "Contact",
    "From",
    "The",
    "To",
]


class LabelingFunction(NamedTuple):
    """A labeling function and its prior probabilities of firing on PII and non-PII spans."""

    name: str
    on_true: float
    on_false: float


LABELING_FUNCTIONS = (
    LabelingFunction("regex: usual format", 0.95, 0.4),
    LabelingFunction("regex: valid number", 0.99, 0.1),
    LabelingFunction("gazetteer: listed", 0.8, 0.05),
    LabelingFunction("context: cue", 0.3, 0.01),
    LabelingFunction("regex: inside a longer token", 0.01, 0.2),
    LabelingFunction("gazetteer: impersonal", 0.005, 0.3),
    LabelingFunction("context: counter cue", 0.005, 0.2),
)
SPAN_FEATURES = ("follows a colon", "begins a line", "ends a sentence", "is long")


@dataclass(frozen=True)
class PatternRecognizer:
    """A regex that finds candidates of one entity type, and the checks used to label them."""

    kind: str
    pattern: str
    # Cheap prefilter regex: texts that do not match it skip the full search.
    trigger: str
    # Prior probability that a candidate is PII.
    prior: float
    cues: str
    usual: str | None = None
    valid: Callable[[Column], Column] | None = None
    listed: str | None = None
    # Whether valid candidates are always treated as PII, regardless of the votes.
    certain: bool = False


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0).cast("array<int>")


def _passes_luhn(value: Column) -> Column:
    terms = transform(
        reverse(_extract_digits(value)),
        lambda digit, i: when((i % 2 == 1) & (digit < 9), 2 * digit % 9).otherwise(
            digit
        ),
    )
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0


def _passes_mod_97(value: Column) -> Column:
    rotated = regexp_replace(value, "^(.{4})(.*)", "$2$1")
    chars = regexp_extract_all(rotated, lit(r"\S"), 0)
    numbers = transform(chars, lambda char: conv(char, 36, 10))
    digits = _extract_digits(array_join(numbers, ""))
    return aggregate(digits, lit(0), lambda acc, digit: (10 * acc + digit) % 97) == 1


def _has_valid_octets(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")


_DIGIT = "[0-9]"
_EMAIL_CUES = "contact correo courriel e-mail email mail write"
_PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
_CARD_LABELS = {
    "cues": "amex card carte credit kreditkarte mastercard tarjeta visa",
    "usual": r"^[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})$",
    "valid": _passes_luhn,
    "listed": f"^{build_alternation_pattern(CARD_ISSUER_PREFIXES)}",
}

# The lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows on very
# long runs of letters or digits.
RECOGNIZERS = (
    PatternRecognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trigger="@",
        prior=0.9,
        cues=_EMAIL_CUES,
        usual=r"\.[A-Za-z]{2,}$",
        listed=rf"(?i)\.{build_alternation_pattern(TOP_LEVEL_DOMAINS)}$",
        certain=True,
    ),
    PatternRecognizer(
        "email",
        r"(?<![\w.])[\w.]++ ?[(\[]at[)\]] ?[\w-]++(?:(?: ?[(\[]dot[)\]] ?|\.)[\w-]++)++",
        trigger=r"[(\[]at[)\]]",
        prior=0.7,
        cues=_EMAIL_CUES,
        usual=r"\W[A-Za-z]{2,}$",
        listed=rf"(?i)\W{build_alternation_pattern(TOP_LEVEL_DOMAINS)}$",
    ),
    PatternRecognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        trigger=_DIGIT,
        prior=0.8,
        cues="address client host ip server",
        usual=r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$",
        valid=_has_valid_octets,
        certain=True,
    ),
    PatternRecognizer(
        "card",
        r"[0-9](?<![0-9][ -]?[0-9])(?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
        trigger=_DIGIT,
        prior=0.5,
        certain=True,
        **_CARD_LABELS,
    ),
    # A card number adjacent to another number.
    PatternRecognizer(
        "card",
        r"(?<![0-9])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
        trigger=_DIGIT,
        prior=0.5,
        **_CARD_LABELS,
    ),
    PatternRecognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        trigger=_DIGIT,
        prior=0.7,
        cues=_PHONE_CUES,
        usual=r"^\+[0-9]{1,3}(?:[ .-]?\(?[0-9]{1,4}+\)?){2,6}$",
        valid=lambda value: regexp_count(value, lit(_DIGIT)).between(9, 15),
        listed=rf"^\+{build_alternation_pattern(CALLING_CODES)}",
        certain=True,
    ),
    PatternRecognizer(
        "phone",
        r"(?:\+1 )?(?:\([0-9]{3}\) ?|(?<![0-9])[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        trigger=_DIGIT,
        prior=0.6,
        cues=_PHONE_CUES,
        usual="[)-]",
    ),
    PatternRecognizer(
        "ssn",
        r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
        trigger=_DIGIT,
        prior=0.4,
        cues="security social ssn",
        valid=lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
    ),
    PatternRecognizer(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
        trigger=_DIGIT,
        prior=0.3,
        cues="account compte cuenta iban konto",
        valid=_passes_mod_97,
        listed=f"^{build_alternation_pattern(IBAN_COUNTRIES)}",
    ),
    PatternRecognizer(
        "birthdate",
        r"(?<![0-9])(?:[0-9]{4}-[01][0-9]-[0-3][0-9]|[0-3]?[0-9][./][0-3]?[0-9][./][0-9]{4})\b",
        trigger=_DIGIT,
        prior=0.1,
        cues="birth birthday born dob geboren nacimiento naissance",
    ),
    PatternRecognizer(
        "address",
        r"(?<![0-9.-])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}",
        trigger=_DIGIT,
        prior=0.3,
        cues="address adresse deliver dirección lives resides",
        listed=rf" {build_alternation_pattern(STREET_TYPES)}(?: |$)",
    ),
    PatternRecognizer(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?= \p{{Lu}})(?<!{build_alternation_pattern(SENTENCE_OPENERS)})"
        r"(?: \p{Lu}\p{Ll}++){1,2}",
        trigger=r" \p{Lu}(?<=\p{Ll} .)",
        prior=0.3,
        cues=" ".join(NAME_CUES),
        listed=f"(?:^| ){build_alternation_pattern(GIVEN_NAMES)} | {build_alternation_pattern(SURNAMES)}$",
    ),
)


def find_candidate_spans(text: Column) -> Column:
    """Return an array of the candidate spans that the ``RECOGNIZERS`` find in a text.

    Each span has ``start``, ``end``, ``finder`` (the recognizer index), a ``certain`` flag,
    ``votes`` (one per entry in ``LABELING_FUNCTIONS``, null for an abstention) and ``traits``
    (the values of the ``SPAN_FEATURES``).
    """
    spans_by_trigger: dict[str, list[Column]] = {}
    for index, recognizer in enumerate(RECOGNIZERS):
        spans_by_trigger.setdefault(recognizer.trigger, []).append(
            _propose_spans(text, index, recognizer)
        )
    candidates = [
        when(text.rlike(trigger), _concat_non_null_arrays(arrays))
        for trigger, arrays in spans_by_trigger.items()
    ]
    return transform(_concat_non_null_arrays(candidates), _with_common_votes)


def _concat_non_null_arrays(arrays: list[Column]) -> Column:
    return flatten(F.filter(F.array(*arrays), lambda array: array.isNotNull()))


def _propose_spans(
    text: Column, recognizer_index: int, recognizer: PatternRecognizer
) -> Column:
    abstain = lit(None).cast("boolean")

    def label_match(match: Column) -> Column:
        votes = F.array(
            match.value.rlike(recognizer.usual) if recognizer.usual else abstain,
            recognizer.valid(match.value) if recognizer.valid else abstain,
            match.value.rlike(recognizer.listed) if recognizer.listed else abstain,
            _is_preceded_by_cue(match, recognizer.cues.split()),
        )
        return struct(
            match.alias("match"),
            lit(recognizer_index).alias("finder"),
            votes.alias("votes"),
        )

    return transform(find_match_spans(text, recognizer.pattern), label_match)


def _with_common_votes(proposal: Column) -> Column:
    match = proposal.match
    common_votes = F.array(
        match.before.rlike(r"[\p{L}0-9_]-?\z") | match.after.rlike(r"^-?[\p{L}0-9_]"),
        match.value.rlike(rf"(?i)\b{build_alternation_pattern(NON_PERSON_WORDS)}\b"),
        _is_preceded_by_cue(match, NEGATIVE_CUES),
    )
    features = F.array(
        match.before.rlike(r": *\z"),
        match.before.rlike(r"\n *\z") | (match.start == 0),
        match.after.rlike(r"^(?:[.!?\n]|\z)"),
        match.end - match.start > 16,
    )
    is_certain_if_valid = lit([recognizer.certain for recognizer in RECOGNIZERS])[
        proposal.finder
    ]
    is_valid = coalesce(proposal.votes[1], lit(True))
    return struct(
        match.start.alias("start"),
        match.end.alias("end"),
        proposal.finder.alias("finder"),
        (is_certain_if_valid & is_valid).alias("certain"),
        concat(proposal.votes, common_votes).alias("votes"),
        features.alias("traits"),
    )


def _is_preceded_by_cue(match: Column, cues: list[str]) -> Column:
    """Check whether any of ``cues`` is among the three words before a match."""
    return match.before.rlike(
        rf"(?iU)\b{build_alternation_pattern(cues)}(?:\W++\w++){{0,2}}\W+\z"
    )
