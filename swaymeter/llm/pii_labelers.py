"""Where personal data may stand in a text, and the labelers that vote on each such span. All are SQL expressions.

Every pattern is possessive and starts only where a match can, so its work is linear in any text.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    conv,
    forall,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

PRIVATE, ABSTAIN, HARMLESS = 1, 0, -1

# Common given and family names of English, German, French and Spanish speakers, and a few others.
GIVEN_NAMES = """
    james john robert michael william david richard joseph thomas charles daniel matthew paul peter george
    mary patricia jennifer linda elizabeth barbara susan jessica sarah karen emily emma olivia sophia alice laura
    hans klaus jürgen stefan wolfgang lukas ursula monika petra sabine katharina julia
    jean pierre michel philippe jacques françois marie nathalie isabelle sylvie camille claire
    josé juan carlos luis miguel javier maría maria carmen lucía isabel mohammed ahmed fatima priya wei yuki
""".split()
FAMILY_NAMES = """
    smith johnson williams brown jones miller davis wilson anderson taylor moore jackson thompson clark walker
    müller schmidt schneider fischer weber meyer wagner becker schulz hoffmann
    martin bernard dubois durand leroy moreau laurent lefebvre dupont
    garcía garcia rodríguez rodriguez martínez martinez lópez lopez gonzález sánchez pérez
    wang chen kim nguyen patel khan
""".split()
# Words that are often capitalised, but are no part of a person's name.
COMMON_WORDS = """
    the of and to in is that for it with as was on be by are this from have der die das und den von mit
    la le les et un une el los las new north south east west united general public national international
    license licence university institute company bank church street avenue road city county river park
    january february march july september october november december monday tuesday wednesday thursday friday
""".split()
# Words before and after a span that show it to be a thing or an amount.
NON_PII_WORDS_BEFORE = "version release build isbn order invoice serial part commit sha1 sha256 md5 checksum hash".split()
NON_PII_WORDS_AFTER = "inc ltd llc gmbh corp foundation university award units bytes dollars euros km kg".split()


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    def weighted(digit: Column, place: Column) -> Column:
        scaled = digit.cast("int") * (1 + place % 2)
        return when(scaled > 9, scaled - 9).otherwise(scaled)

    luhn = aggregate(
        transform(split(reverse(_extract_digits(value)), ""), weighted),
        lit(0),
        lambda a, b: a + b,
    )
    return when(
        length(_extract_digits(value)).between(14, 19), luhn % 10 == 0
    ).otherwise(False)


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda part: part.cast("double") <= 255)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


def _is_iban(value: Column) -> Column:
    def shifted_in(rest: Column, symbol: Column) -> Column:
        number = conv(symbol, 36, 10).cast("int")
        return (rest * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), r"^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), shifted_in) == 1


@dataclass(frozen=True)
class PiiKind:
    """One written form of personal data. ``pattern`` finds its candidates, and the rest is what the labelers know.

    ``check`` tests a value's arithmetic. ``typical`` and ``unlikely`` are patterns for a whole value. ``starts`` and
    ``ends`` list how known values begin and end, and ``before`` and ``after`` the words that stand near them.
    """

    name: str
    pattern: str
    check: Callable[[Column], Column] | None = None
    typical: str = ""
    unlikely: str = ""
    starts: str = ""
    ends: str = ""
    before: str = ""
    after: str = ""


_EMAIL_TLDS = r"\b(?:com|org|net|edu|gov|io|de|fr|es|uk)"
_EMAIL_KEYWORDS = "e-?mail|mail|contact|write|reach|courriel|correo"
_PHONE_KEYWORDS = "phone|tel|telephone|call|mobile|cell|fax|telefon|téléphone|teléfono"

# Forms that are personal data whenever they pass their check, each with a character that no match can lack.
UNAMBIGUOUS_KINDS = {
    PiiKind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        typical=r".{1,64}@.+\.[A-Za-z]{2,12}",
        unlikely=r"(?:no-?reply|git|root)@.*|.*\.(?:png|jpg|[0-9]++)",
        ends=_EMAIL_TLDS,
        before=_EMAIL_KEYWORDS,
    ): "@",
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip,
        typical=r"[1-9][0-9]{1,2}(?:\.[0-9]{1,3}){3}",
        unlikely=r"(?:0|127)\..*|[0-9](?:\.[0-9]){3}",
        before="ip|address|host|server|client|login",
    ): "[0-9]",
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _is_card,
        typical=r"[0-9]{15,16}|[0-9]{4}(?:[ -][0-9]{4}){3}",
        unlikely="[0 -]++",
        starts="4|5[1-5]|3[47]|6011",
        before="card|visa|mastercard|amex|payment|karte|carte|tarjeta",
        after="exp|expires|cvv|cvc",
    ): "[0-9]",
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _is_phone,
        typical=r"\+[0-9]{1,3}[ -].*",
        starts=r"\+(?:1|33|34|44|49)",
        before=_PHONE_KEYWORDS,
    ): r"\+",
}

# Forms that harmless text has too. Where several match, the first counts.
AMBIGUOUS_KINDS = (
    PiiKind(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?",
        _is_iban,
        starts="de|fr|es|gb|it|nl|ch|at|be",
        before="iban|account|bank|konto|compte|cuenta",
    ),
    PiiKind(
        "national_id",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        typical=".*",
        unlikely=r"(?:000|666|9).*|.*-00-.*|.*0000",
        before="ssn|social security|taxpayer",
    ),
    PiiKind(
        "phone",
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|0[1-9](?:[ .][0-9]{2}){4}|0[0-9]{2,4}[ /][0-9]{6,8}",
        typical=r"\(?[2-9].*|0.*",
        before=_PHONE_KEYWORDS,
        after="ext|extension",
    ),
    PiiKind(
        "birth_date",
        r"[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2}",
        typical=r".*[./](?:19|20)..|(?:19|20)..-.*",
        before="born|birth|birthday|dob|geboren|née?|nacid[oa]",
    ),
    PiiKind(
        "address",
        r"[0-9]{1,5}(?: \p{Lu}\p{Ll}{1,20}+){2,3}",
        ends=r"\b(?:street|st|avenue|ave|road|rd|lane|drive|boulevard|court)",
        before="lives|live|living|resides|address|moved|ship",
        after="apt|apartment|suite|flat|[0-9]{5}",
    ),
    PiiKind(
        "name",
        r"(?!(?:Dear|Mrs?|Ms|Dr|Herr|Frau|Contact|Call|Ask) )\p{Lu}\p{Ll}{1,20}+(?: \p{Lu}\.)? \p{Lu}\p{Ll}{1,20}+",
        typical=r"\S+ .\. \S+",
        unlikely=r"(\S+) \1",
        starts=f"(?:{'|'.join(GIVEN_NAMES)}) ",
        ends=f" (?:{'|'.join(FAMILY_NAMES)})",
        before="mrs?|ms|dr|prof|dear|name|named|signed|patient|contact|herr|frau|madame|monsieur|señora?",
        after="said|says|wrote|lives|born|aged|sagte|dijo",
    ),
    PiiKind(
        "email",
        r"[A-Za-z0-9._]{1,64}+ ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}+(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]{1,63}+){1,8}+",
        typical=".*[a-z]{2}",
        ends=_EMAIL_TLDS,
        before=_EMAIL_KEYWORDS,
    ),
    PiiKind(
        "secret",
        r"(?=[A-Za-z_-]{0,24}+[0-9])(?![0-9_-]{20})[A-Za-z0-9_-]{20,128}+",
        typical=r"[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|[A-Z0-9]{20}|[a-z_]{2,8}[_-][A-Za-z0-9]{24,}",
        unlikely=r"(?:[a-z0-9]{1,12}[_-]){3,}.*",
        starts="akia|asia|aiza|gh[opsu]_|sk[_-]|xox[abp]-",
        before="token|key|api_key|secret|password|passwd|bearer",
    ),
)

PII_KINDS = (*UNAMBIGUOUS_KINDS, *AMBIGUOUS_KINDS)


def _vote(subject: Column, template: str, private: str, harmless: str = "") -> Column:
    """An objection goes before an approval. An empty pattern matches nothing."""
    vote = lit(ABSTAIN)
    for pattern, value in ((private, PRIVATE), (harmless, HARMLESS)):
        if pattern:
            vote = when(
                subject.rlike(template.replace("PATTERN", pattern)), value
            ).otherwise(vote)
    return vote


def _vote_by_format(kind: PiiKind, span: Column) -> Column:
    return _vote(span.value, r"\A(?:PATTERN)\z", kind.typical, kind.unlikely)


def _vote_by_validator(kind: PiiKind, span: Column) -> Column:
    return (
        when(kind.check(span.value), PRIVATE).otherwise(HARMLESS)
        if kind.check
        else lit(ABSTAIN)
    )


def _vote_by_prefix(kind: PiiKind, span: Column) -> Column:
    common = f"(?:{'|'.join(COMMON_WORDS)}) " if kind.name == "name" else ""
    return _vote(span.value, r"(?iU)\A(?:PATTERN)", kind.starts, common)


def _vote_by_suffix(kind: PiiKind, span: Column) -> Column:
    common = f" (?:{'|'.join(COMMON_WORDS)})" if kind.name == "name" else ""
    return _vote(span.value, r"(?iU)(?:PATTERN)\z", kind.ends, common)


def _vote_by_words_before(kind: PiiKind, span: Column) -> Column:
    return _vote(
        span.before,
        r"(?iU)\b(?:PATTERN)(?:\W++\w++){0,2}\W*+\z",
        kind.before,
        "|".join(NON_PII_WORDS_BEFORE),
    )


def _vote_by_words_after(kind: PiiKind, span: Column) -> Column:
    return _vote(
        span.after,
        r"(?iU)\A\W*+(?:\w++\W++)?(?:PATTERN)\b",
        kind.after,
        "|".join(NON_PII_WORDS_AFTER),
    )


# Two labelers each of patterns, gazetteers and context. A span has its ``value`` and the text ``before`` and ``after``.
LABELERS: dict[str, Callable[[PiiKind, Column], Column]] = {
    "form": _vote_by_format,
    "check": _vote_by_validator,
    "known_start": _vote_by_prefix,
    "known_end": _vote_by_suffix,
    "words_before": _vote_by_words_before,
    "words_after": _vote_by_words_after,
}
