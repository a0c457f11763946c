"""PII detector definitions: patterns, validation checks, gazetteers and context cues per type.

Checks and gazetteers are SQL expressions over ``found`` (the matched text) and ``digits`` (its
digits). The patterns use possessive quantifiers and only match from the start of a character run.
They find the same matches as the plain forms, but in linear time and without recursion on long runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from billwright.functions.quoting import literal


@dataclass(frozen=True)
class PiiDetector:
    """Detection rules for one format of a PII type.

    Attributes:
        kind: The PII type to detect.
        pattern: Regex whose leftmost non-overlapping matches are the candidates.
        needs: Cheap SQL prefilter on ``text`` that must be true whenever the pattern can match.
        shape: SQL predicate that a match must satisfy to become a candidate.
        check: Strict format validation, used by the regex labeler.
        gazetteer: SQL predicate for a known entry in the match, used by the gazetteer labeler.
        cues: Words that indicate PII when they closely precede a match, for the context labeler.
        needs_cue: Whether the format is so common that a missing cue is negative evidence.
        certain: Whether passing the check confirms the match, regardless of the other labelers.
    """

    kind: str
    pattern: str
    needs: str
    cues: str
    shape: str = "true"
    check: str | None = None
    gazetteer: str | None = None
    needs_cue: bool = False
    certain: bool = False


def build_word_pattern(words: str) -> str:
    """Build a regex alternation from a whitespace-separated list of words."""
    return f"(?:{'|'.join(words.split())})"


def _rlike_expr(pattern: str, column: str = "found") -> str:
    return f"{column} RLIKE {literal(pattern)}"


# Common top-level domains in email addresses.
_TOP_LEVEL_DOMAINS = build_word_pattern("""
    at au br ca ch cn co com de edu es eu fr gov in info io it jp mx net nl org uk
""")

# Issuer prefixes of the major card networks.
_CARD_ISSUER_PREFIXES = build_word_pattern(
    "2[2-7] 30 34 35 36 37 38 4 5[0-8] 6011 62 64 65 67"
)

# Codes of countries that use IBANs.
_IBAN_COUNTRY_CODES = build_word_pattern(
    "AT BE CH CZ DE DK ES FI FR GB GR HU IE IT LU NL NO PL PT RO SE"
)

# Frequent given names in English, French, German and Spanish.
_GIVEN_NAMES = build_word_pattern("""
    Alejandro Alice Ana Andrea Andreas Andrew Anna Anne Anthony Antonio Barbara Brian Camille Carlos
    Carmen Catherine Charles Christian Christine Christopher Claire Daniel David Diego Elena
    Elizabeth Emily Emma Francisco George Hannah Hans Helen Isabel Isabelle Jacques James Jane
    Javier Jean Jennifer Jessica John José Joseph Juan Julia Karen Karl Katharina Kevin Klaus Laura
    Linda Lisa Louis Lucas Lucía Luis Manuel Margaret Maria María Marie Martin Mary Matthew Michael
    Michel Miguel Monika Nancy Nathalie Nicolas Olivia Pablo Patricia Paul Pedro Peter Petra
    Philippe Pierre Richard Robert Sabine Sandra Sarah Sophie Stefan Steven Susan Thomas Ursula
    William Wolfgang
""")

# Honorifics and street name suffixes.
_TITLES = "dr frau herr madame miss mme monsieur mr mrs ms prof señor señora sr sra"
_STREET_SUFFIXES = build_word_pattern(
    "Avenue Boulevard Court Drive Lane Place Road Square Street Terrace Way"
)
_STREET_ABBREVIATIONS = build_word_pattern("Ave Blvd Ct Dr Ln Rd St")

# Context words indicating that the following number or name is probably not PII.
NEGATIVE_CUES = build_word_pattern("""
    artikel bestellung build commande factura facture hotel invoice isbn item model order part
    pedido rechnung release serial sku ticket tracking version
""")

_LUHN_DOUBLED_DIGITS = "array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)"
_LUHN_CHECK_SQL = f"""aggregate(
    transform(split(reverse(digits), ''), (d, i) -> if(i % 2 = 0, int(d), {_LUHN_DOUBLED_DIGITS}[int(d)])),
    0, (sum, d) -> sum + d) % 10 = 0"""
_IPV4_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
_IBAN_CHECK_SQL = """aggregate(
    split(replace(substr(found, 5) || left(found, 4), ' '), ''), 0,
    (rest, c) -> (rest * if(c < 'A', 10, 100) + int(conv(c, 36, 10))) % 97) = 1"""

_EMAIL_CUES = "contact contacto correo courriel e-mail email kontakt mail write"
_CARD_CUES = "amex card carte karte kreditkarte mastercard tarjeta visa"
_PHONE_CUES = (
    "call cell fax handy mobile móvil phone tel telefon teléfono telephone téléphone"
)
_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_AT, _DOT = (rf"(?: ?[\[(]{word}[\])] ?| {word} )" for word in ("at", "dot"))
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"

PII_DETECTORS = (
    PiiDetector(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="contains(text, '@')",
        check="true",
        gazetteer=_rlike_expr(rf"(?i)\.{_TOP_LEVEL_DOMAINS}$"),
        cues=_EMAIL_CUES,
        certain=True,
    ),
    PiiDetector(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        needs="has_digit",
        check=_rlike_expr(rf"^(?:{_IPV4_OCTET_PATTERN}\.){{3}}{_IPV4_OCTET_PATTERN}$"),
        cues="address client host ip login server",
        certain=True,
    ),
    PiiDetector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        needs="has_digit",
        shape="length(digits) BETWEEN 12 AND 19",
        check=_LUHN_CHECK_SQL,
        gazetteer=_rlike_expr(f"^{_CARD_ISSUER_PREFIXES}", "digits"),
        cues=_CARD_CUES,
        certain=True,
    ),
    PiiDetector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs="has_digit",
        check="length(digits) BETWEEN 9 AND 15",
        cues=_PHONE_CUES,
        certain=True,
    ),
    PiiDetector(
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHARS}){_EMAIL_LOCAL_CHARS}++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
        needs=" OR ".join(
            f"contains(text, '{dot}')" for dot in (" dot ", "[dot]", "(dot)")
        ),
        gazetteer=_rlike_expr(rf"(?i)\b{_TOP_LEVEL_DOMAINS}$"),
        cues=_EMAIL_CUES,
    ),
    # The next two handle adjacent numbers, which the `certain` patterns merge into one match.
    PiiDetector(
        "phone",
        r"\+1[ .-]?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
        needs="has_digit",
        check="true",
        cues=_PHONE_CUES,
    ),
    PiiDetector(
        "card",
        r"[0-9](?<![0-9]{2})[0-9]{3}(?:[0-9]{11,12}|(?:[ -][0-9]{4}){3})(?![0-9])",
        needs="has_digit",
        shape=_LUHN_CHECK_SQL,
        check="true",
        gazetteer=_rlike_expr(f"^{_CARD_ISSUER_PREFIXES}", "digits"),
        cues=_CARD_CUES,
    ),
    PiiDetector(
        "phone",
        r"(?:\([0-9]{2,5}\) ?|[0-9](?<![0-9+].)[0-9]{1,4}[ ./-])"
        r"[0-9]{2,8}(?:[ .-][0-9]{2,4}(?![0-9])){0,3}+",
        needs="has_digit",
        shape="length(digits) BETWEEN 7 AND 12",
        check=_rlike_expr(
            r"^(?:\(?[2-9][0-9]{2}\W{1,2}[2-9][0-9]{2}\W[0-9]{4}|\(?0[1-9].{9,})$"
        ),
        cues=_PHONE_CUES,
    ),
    PiiDetector(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?",
        needs="has_digit",
        check=_IBAN_CHECK_SQL,
        gazetteer=_rlike_expr(f"^{_IBAN_COUNTRY_CODES}"),
        cues="account bank compte cuenta iban konto",
    ),
    PiiDetector(
        "national_id",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        needs="has_digit",
        check=_rlike_expr(r"^(?!000|666|9)...-(?!00)..-(?!0000)"),
        cues="security social ssn taxpayer",
    ),
    PiiDetector(
        "birth_date",
        r"[0-9](?<![0-9].)(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})(?![0-9])",
        needs="has_digit",
        cues="birth birthday born dob geboren geburtsdatum nacida nacido nacimiento naissance née",
        needs_cue=True,
    ),
    PiiDetector(
        "address",
        rf"[0-9](?<!\S.)[0-9]{{0,4}} (?:{_CAPITALISED_WORD_PATTERN} ){{1,3}}(?:{_STREET_SUFFIXES}|{_STREET_ABBREVIATIONS})\b",
        needs="has_digit",
        gazetteer=_rlike_expr(f"{_STREET_SUFFIXES}$"),
        cues="address deliver home lived lives moved resides ship",
    ),
    PiiDetector(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?= \p{{Lu}}\p{{Ll}})(?<!\b(?iu:{build_word_pattern(_TITLES)}))"
        rf"(?! {_GIVEN_NAMES} \p{{Lu}}) {_CAPITALISED_WORD_PATTERN}",
        needs="true",
        gazetteer=_rlike_expr(f"^{_GIVEN_NAMES} "),
        cues=f"{_TITLES} name named signed",
    ),
)

PII_TYPES = tuple(dict.fromkeys(detector.kind for detector in PII_DETECTORS))
