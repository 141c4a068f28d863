"""PII kind definitions and the three weak labelers that vote on each candidate span.

A vote is 1 (PII), -1 (not PII) or 0 (abstain). The regex labeler validates a span's format and
checksum, the gazetteer looks it up in lists, and the context labeler checks the preceding words.
Patterns are possessive and match only from the start of a character run, so they take linear time.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

_NEVER_MATCH_PATTERN = "(?!)"


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Gazetteers: small lists of frequent English, German, French and Spanish names and words.
_GIVEN_NAMES = _regex_alternation(
    "Ana Andreas Anna Antonio Barbara Carlos Carmen Catherine Daniel David Elizabeth Emily Emma"
    " Hans James Jane Javier Jean Jennifer John José Juan Julia Laura Linda Maria María Marie Mary"
    " Michael Michel Patricia Paul Peter Pierre Richard Robert Sarah Sophie Stefan Susan Thomas"
    " William"
)
_SURNAMES = _regex_alternation(
    "Bernard Brown Davis Dubois Fernández Fischer García González Johnson Jones López Martin"
    " Martínez Miller Moreau Müller Rodríguez Schmidt Schneider Smith Taylor Weber Williams Wilson"
)
_TITLES = _regex_alternation(
    "Dear Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"
)
_STREET_TYPES = _regex_alternation(
    "Ave Avenue Boulevard Court Drive Lane Place Rd Road St Street Way"
)
_MAIL_PROVIDERS = _regex_alternation(
    "aol gmail gmx hotmail icloud mail orange outlook proton web yahoo"
)
_ROLE_ACCOUNTS = _regex_alternation(
    "admin info no-reply noreply postmaster sales support webmaster"
)
_IBAN_COUNTRIES = _regex_alternation(
    "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE"
)
_KEY_PREFIXES = _regex_alternation(
    "AIza AKIA ghp_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-"
)

_PHONE_CUES = _regex_alternation(
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)
_NUMBERING_CUES = _regex_alternation(
    "build invoice isbn order part serial sku ticket tracking version"
)
_OCTET_PATTERN = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})"
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"
_NAME_PART_PATTERN = rf"(?!{_TITLES}(?!\p{{L}})){_CAPITALISED_WORD_PATTERN}(?!\p{{L}})"


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)


def _binary_vote(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(-1)


def _make_regex_labeler(
    positive_regex: str, negative_regex: str = _NEVER_MATCH_PATTERN
) -> Callable[[Column], Column]:
    return lambda value: _vote(value.rlike(positive_regex), value.rlike(negative_regex))


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _card_vote(value: Column) -> Column:
    digits = _extract_digits(value)
    return _binary_vote(
        F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    )


def _iban_vote(value: Column) -> Column:
    """Validate the mod-97 checksum, with the first four characters moved to the end and A = 10."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.concat(F.substring(value, 5, 64), F.substring(value, 1, 4))
    return _binary_vote(
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit(r"\w"), 0), F.lit(0), update_remainder
        )
        == 1
    )


class PiiKind(NamedTuple):
    """Candidate extraction pattern and labeler rules for one kind of PII.

    If ``needs`` is non-empty, only texts containing one of its characters are searched. For a
    ``base`` kind the regex labeler's vote is final; the classifier decides the other kinds.
    """

    name: str
    pattern: str
    regex_vote: Callable[[Column], Column]
    gazetteer_vote: Callable[[Column], Column]
    cues: str
    counter_cues: str = _NUMBERING_CUES
    needs: str = "0123456789"
    base: bool = False

    def votes(self, value: Column, left_context: Column) -> list[Column]:
        """Return the regex, gazetteer and context votes for a span, given the preceding text."""
        has_cue, has_counter_cue = (
            left_context.rlike(rf"(?iU)(?<!\p{{L}}){cues}(?:[\W_]++\w++)?[\W_]*+\z")
            for cues in (self.cues, self.counter_cues)
        )
        return [
            self.regex_vote(value),
            self.gazetteer_vote(value),
            _vote(has_cue, has_counter_cue),
        ]


LABELERS = ("regex", "gazetteer", "context")

PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _make_regex_labeler("@"),
        _make_regex_labeler(
            rf"(?i)@{_MAIL_PROVIDERS}[0-9]*\.", f"(?i)^{_ROLE_ACCOUNTS}@"
        ),
        _regex_alternation("contact correo courriel email kontakt mail mailto"),
        needs="@",
        base=True,
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda value: _binary_vote(
            value.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$")
        ),
        _make_regex_labeler(_NEVER_MATCH_PATTERN, r"^(?:0|10|127|192\.168|255)\."),
        _regex_alternation("address client host ip login"),
        base=True,
    ),
    PiiKind(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        _card_vote,
        _make_regex_labeler("^(?:3[47]|4[0-9]|5[1-5]|6[05]).{10}"),
        _regex_alternation("amex card carte karte mastercard tarjeta visa"),
        base=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: _binary_vote(F.length(_extract_digits(value)).between(9, 15)),
        _make_regex_labeler(r"^\+(?:1|3[0-49]|4[013-9]|5[1-8])"),
        _PHONE_CUES,
        needs="+",
        base=True,
    ),
    PiiKind(
        "local_phone",
        r"(?=[(0-9])(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        _make_regex_labeler(r"^\([2-9]|^[2-9]..-...-", "^[(]?[01]"),
        _make_regex_labeler(_NEVER_MATCH_PATTERN, "^[(]?8(?:00|33|44|55|66|77|88)"),
        _PHONE_CUES,
    ),
    PiiKind(
        "ssn",
        "[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _make_regex_labeler("^", "^(?:000|666|9)|-00-|-0000"),
        _make_regex_labeler(_NEVER_MATCH_PATTERN, "123-45-6789|111-11-1111"),
        _regex_alternation("security ssn"),
    ),
    PiiKind(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        _iban_vote,
        _make_regex_labeler(f"^{_IBAN_COUNTRIES}"),
        _regex_alternation("account compte cuenta iban konto"),
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+",
        _make_regex_labeler(
            "^(?=[^a-z]*+[a-z])(?=[^A-Z]*+[A-Z])[^_-]++$", "^[^A-Za-z]++$"
        ),
        _make_regex_labeler(f"^{_KEY_PREFIXES}"),
        _regex_alternation("apikey bearer key passwd password secret token"),
        _regex_alternation("checksum commit digest hash md5 sha1 sha256"),
    ),
    PiiKind(
        "birth_date",
        r"(?=[0-9])\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        _make_regex_labeler(_NEVER_MATCH_PATTERN, "(?!19|20)[0-9]{4}"),
        _make_regex_labeler(_NEVER_MATCH_PATTERN),
        _regex_alternation("birth birthday born dob geboren nacida nacido né née"),
    ),
    PiiKind(
        "address",
        rf"(?=[0-9])\b[0-9]{{1,5}}(?: {_CAPITALISED_WORD_PATTERN}){{2,4}}",
        _make_regex_labeler(_NEVER_MATCH_PATTERN),
        lambda value: _binary_vote(value.rlike(rf" {_STREET_TYPES}\b")),
        _regex_alternation("address adresse dirección lives resides"),
    ),
    PiiKind(
        "name",
        rf"(?={_CAPITALISED_WORD_PATTERN} \p{{Lu}})(?<!\p{{L}}){_NAME_PART_PATTERN}(?: {_NAME_PART_PATTERN}){{1,2}}",
        _make_regex_labeler(_NEVER_MATCH_PATTERN, r"^(\p{L}++) \1"),
        _make_regex_labeler(
            rf"(?U)\b{_GIVEN_NAMES} |\s{_SURNAMES}$", f" {_STREET_TYPES}$"
        ),
        rf"(?:{_TITLES}(?=\.? \z)|name(?= is \z|: ?\z))",
        needs="",
    ),
)
