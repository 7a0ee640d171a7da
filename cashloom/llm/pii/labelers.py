"""High-recall PII candidate patterns and the weak labelers that vote on their matches.

Regex labelers check a candidate's format, gazetteers check the words in it, and context
labelers check the surrounding words. Each votes positive, votes negative or abstains.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers: common words in English, French, German and Spanish, in that order.
GIVEN_NAMES = """
    James John Robert Michael William David Richard Thomas Daniel Peter Paul Mary Patricia Jennifer
    Linda Elizabeth Susan Sarah Jane Emily Emma Alice Jean Pierre Louis Michel Marie Camille Sophie
    Claire Hans Klaus Stefan Andreas Lukas Anna Ursula Katharina José Juan Carlos Luis Miguel María
    Maria Carmen Lucía Laura
"""
SURNAMES = """
    Smith Johnson Williams Brown Jones Miller Davis Wilson Taylor Anderson Moore Clark Martin
    Bernard Dubois Durand Dupont Leroy Moreau Müller Schmidt Schneider Fischer Weber Meyer Wagner
    Becker García Garcia Rodríguez González Fernández López Martínez Sánchez Pérez
"""
INSTITUTIONS = (
    "License Inc Ltd Company University Foundation Public City Université GmbH Banco"
)
STREET_WORDS = (
    "Street St Road Rd Avenue Ave Lane Drive Rue Straße Weg Platz Calle Avenida"
)
MONTHS = "January February March April May June July August September October November December"
MAIL_PROVIDERS = "gmail yahoo hotmail outlook icloud proton orange gmx"
TOP_LEVEL_DOMAINS = "com org net edu gov io uk fr de es"
# Prefixes of well-known access keys and of IBANs from large countries.
KEY_PREFIXES = r"AKIA ASIA AIza gh[pousr]_ xox[abp]- sk_live_ (GB|FR|DE|ES)\d\d"

# Context cues: nearby words that indicate a kind of data.
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Dear Contact Monsieur Madame Mme Herr Frau Señor Señora"
)
NAME_CUES = "name named signed author patient customer nom nombre"
SPEECH_CUES = "said says wrote lives born née geboren"
ADDRESS_CUES = "address lives living resides deliver ship adresse anschrift dirección"
NUMBER_CUES = (
    "phone tel call mobile fax ssn security passport account born birth dob telefon"
)
SECRET_CUES = (
    "password passwd pwd secret token key bearer iban passport passwort contraseña"
)
NON_PII_CUES = "version isbn doi order invoice page commit checksum sha md5 model"


class Labeler(NamedTuple):
    """Labels a candidate's ``value``, ``before`` or ``after`` field using two optional patterns."""

    name: str
    field: str
    supports: str | None = None
    opposes: str | None = None

    def vote(self, candidate: Column) -> Column:
        """Return 1 if only ``supports`` matches, -1 if only ``opposes`` matches, otherwise 0."""
        matches = (
            candidate[self.field].rlike(pattern).cast("int") if pattern else F.lit(0)
            for pattern in (self.supports, self.opposes)
        )
        return next(matches) - next(matches)


class VotedKind(NamedTuple):
    name: str
    clue: str
    pattern: str
    labelers: tuple[Labeler, ...]

    def signals(self, candidate: Column) -> Column:
        """Return an array of the labelers' votes followed by the candidate's ``TRAITS``."""
        return F.array(
            *(labeler.vote(candidate) for labeler in (*self.labelers, *TRAITS))
        )


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _whole_word_pattern(words: str) -> str:
    return rf"(?<!\p{{L}}){_any_of(words)}(?!\p{{L}})"


def _preceding_cue_pattern(cues: str) -> str:
    """Build a regex for a cue at the end of the text, optionally followed by one linking word."""
    return rf"(?iu){_whole_word_pattern(cues)}\W{{0,4}}(?:(?:is|at|on|to|no|number)\W{{1,4}})?\z"


# Additional features that let the final classifier generalise beyond the labelers' votes.
TRAITS = (
    Labeler("long", "value", r"^.{16}"),
    Labeler("mixed case", "value", r"^\P{Ll}*+\P{Lu}++\p{Lu}"),
    Labeler("field value", "before", r"[:=][ \"']{0,3}\z"),
    Labeler("opens sentence", "before", r"(^|[.!?\n]) ?\z"),
)

_NON_PERSON_PATTERN = _whole_word_pattern(f"{INSTITUTIONS} {STREET_WORDS}")
_NON_PII_PATTERN = _preceding_cue_pattern(NON_PII_CUES)
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}{1,24}+(?!\p{L})"
_AT = r"(?: ?[\[(]at[\])] ?| at )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"

VOTED_KINDS = (
    VotedKind(
        "name",
        "any",
        rf"(?=\p{{Lu}}\p{{Ll}}++ \p{{Lu}})(?<!\p{{L}})(?!{_any_of(TITLES)} )"
        rf"{_CAPITALISED_WORD_PATTERN}(?: {_CAPITALISED_WORD_PATTERN}){{1,2}}",
        (
            Labeler("regex", "value", opposes=r"(?<!\S)(\S+) \1(?!\S)"),
            Labeler("given names", "value", _whole_word_pattern(GIVEN_NAMES)),
            Labeler(
                "surnames", "value", _whole_word_pattern(SURNAMES), _NON_PERSON_PATTERN
            ),
            Labeler(
                "context before",
                "before",
                _preceding_cue_pattern(f"{TITLES} {NAME_CUES}"),
            ),
            Labeler(
                "context after",
                "after",
                rf"^,? (was )?{_whole_word_pattern(SPEECH_CUES)}",
            ),
        ),
    ),
    VotedKind(
        "address",
        "digit",
        rf"\d(?<![\w.-]\d)\d{{0,4}}(?: {_CAPITALISED_WORD_PATTERN}){{2,4}}",
        (
            Labeler("regex", "value", opposes=r"^(19|20)\d\d | (\S+) \2(?!\S)"),
            Labeler(
                "street words",
                "value",
                _whole_word_pattern(STREET_WORDS),
                _whole_word_pattern(MONTHS),
            ),
            Labeler("context before", "before", _preceding_cue_pattern(ADDRESS_CUES)),
            Labeler(
                "context after",
                "after",
                r"^,? (Apt|Suite|Flat)\b|^,[\p{L} ,]{1,30}\d{5}\b",
            ),
        ),
    ),
    VotedKind(
        "number",
        "digit",
        r"[(\d](?<![\w.+].)[\d ()./-]{5,30}\d(?!\w)",
        (
            Labeler(
                "regex",
                "value",
                r"^(\d{3}-\d\d-\d{4}|\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}"
                r"|0\d{1,4}([ ./-]\d{2,8}){1,4})$",
                r"^(\d+\.\d+|\d{4} ?- ?\d{4}|97[89][\d-]{10,14})$",
            ),
            Labeler("country code", "before", r"\+\d{1,3}[ .-]?\z"),
            Labeler("service lines", "value", opposes=r"^(1[ -])?\(?8(00|66|77|88)\b"),
            Labeler(
                "context before",
                "before",
                _preceding_cue_pattern(NUMBER_CUES),
                _NON_PII_PATTERN,
            ),
            Labeler(
                "context after", "after", opposes=r"^ ?([%€$]|(USD|EUR|km|kg|bytes)\b)"
            ),
        ),
    ),
    VotedKind(
        "secret",
        "digit",
        r"(?<![\w-])(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]{8,}+",
        (
            Labeler(
                "regex",
                "value",
                r"^(\p{XDigit}{16,}+|[A-Z\d]{16,}+|\w{32,}+)$",
                r"^([A-Za-z]++[_-]?\d{1,4}|\d{1,4}-?[a-z]++)$",
            ),
            Labeler("key prefixes", "value", f"^{_any_of(KEY_PREFIXES)}"),
            Labeler(
                "context before",
                "before",
                _preceding_cue_pattern(SECRET_CUES),
                _NON_PII_PATTERN,
            ),
        ),
    ),
    VotedKind(
        "contact",
        "spelled_at",
        rf"(?<![\w.])[\w.]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,3}}",
        (
            Labeler("regex", "value", r"[\[(]at[\])]| at \S+ dot "),
            Labeler("mail providers", "value", _whole_word_pattern(MAIL_PROVIDERS)),
            Labeler("domains", "value", _whole_word_pattern(TOP_LEVEL_DOMAINS) + "$"),
            Labeler(
                "context before",
                "before",
                _preceding_cue_pattern("mail email contact write reach"),
            ),
        ),
    ),
)
