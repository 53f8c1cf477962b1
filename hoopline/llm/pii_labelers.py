"""Candidate patterns and labeling functions for each kind of PII.

Conditions are SQL expressions over a candidate's ``it.span`` and its context, ``it.before`` and ``it.after``. A
labeler votes 1 for PII, -1 for not PII, or 0 to abstain. The patterns use possessive quantifiers and match only
from the start of a run, so they take linear time and constant stack space on any text.
"""

from __future__ import annotations

from dataclasses import dataclass

from hoopline.llm.expressions import sql_string

LABELERS = ("regex", "gazetteer", "before", "after")

# Gazetteers, written as regex alternations.
MAIL_PROVIDERS = (
    "gmail|googlemail|yahoo|outlook|hotmail|icloud|aol|proton|protonmail|gmx|yandex"
)
ROLE_MAILBOXES = "no-?reply|info|support|admin|sales|webmaster|postmaster"
RESERVED_NETWORKS = r"0\.|127\.|255\.|192\.0\.2\.|198\.51\.100\.|203\.0\.113\."
CARD_ISSUERS = "4|5[1-5]|2[2-7]|3[04-8]|6011|62|64[4-9]|65"
CALLING_CODES = "1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
TOLL_FREE_CODES = "800|833|844|855|866|877|888"
SAMPLE_NATIONAL_IDS = "123-45-6789|078-05-1120|219-09-9999"
KEY_PREFIXES = "AKIA|ASIA|AIza|gh[pousr]_|glpat-|xox[abp]-|sk-|[sr]k_live_"
STREET_TYPES = "Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Drive|Terrace"
AMBIGUOUS_STREET_TYPES = "Court|Place|Square|Way"
GIVEN_NAMES = (
    "Ahmed|Aisha|Alice|Andrew|Anna|Antonio|Barbara|Carlos|Carmen|Charles|Daniel|David|Elizabeth|Emily|Emma|Fatima|"
    "Hans|Ivan|James|Jane|Jean|Jennifer|Jessica|John|José|Joseph|Juan|Julia|Karen|Laura|Linda|Lisa|Maria|Marie|Mary|"
    "Matthew|Michael|Mohammed|Olga|Olivia|Patricia|Paul|Peter|Pierre|Priya|Richard|Robert|Sarah|Sophie|Susan|Thomas|"
    "William"
)
INSTITUTION_WORDS = "Inc|Ltd|Company|Foundation|University|College|License|Commons|Street|Avenue|Road|Park|Saint"
SALUTATIONS = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Madame|Monsieur|Señor|Señora|Dear"

# Features that the span classifier uses in addition to the labeler votes.
SPAN_FEATURES = {
    "long": "length(it.span) >= 24",
    "grouped": "it.span RLIKE '[ -]'",
    "quoted": "right(it.before, 1) IN ('\"', '\\'', '<')",
    "ends_line": "left(it.after, 1) IN ('', '\\n')",
}


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    Labelers vote on the ``plausible`` matches of ``pattern``. Those also ``certain`` are kept regardless of votes.
    """

    name: str
    pattern: str
    regex: str
    gazetteer: str
    before: str
    after: str
    plausible: str = "true"
    certain: str = "false"


def _rlike(pattern: str, text: str = "it.span") -> str:
    return f"{text} RLIKE {sql_string(pattern)}"


def _vote(yes: str = "false", no: str = "false") -> str:
    return f"CASE WHEN {no} THEN -1 WHEN {yes} THEN 1 ELSE 0 END"


def _binary_vote(condition: str) -> str:
    return f"if({condition}, 1, -1)"


def _left_context_vote(
    positive_cues: str, negative_cues: str, words_between: int = 2
) -> str:
    """Return SQL voting 1 shortly after a positive cue, or -1 after a negative cue or if the span starts mid-token."""
    gap_pattern = rf"\b(?:\W++\w++){{0,{words_between}}}\W*+\z"
    has_positive_cue, has_negative_cue = (
        _rlike(rf"(?iu)(?<![^\W_])(?:{cues}){gap_pattern}", "it.before")
        for cues in (positive_cues, negative_cues)
    )
    starts_mid_token = _rlike(r"[\p{L}\p{N}_/]\z", "it.before")
    return _vote(has_positive_cue, f"{has_negative_cue} OR {starts_mid_token}")


def _right_context_vote(positive_cues: str) -> str:
    """Return SQL voting 1 if a positive cue directly follows the span, or -1 if the span ends mid-token."""
    return _vote(
        _rlike(rf"(?iu)\A\W++(?:{positive_cues})\b", "it.after"),
        _rlike(r"\A[\p{L}\p{N}_@]", "it.after"),
    )


_DIGIT_COUNT_SQL = "regexp_count(it.span, '[0-9]')"
_VALID_OCTETS_SQL = "forall(split(it.span, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))"
_LUHN_CHECK_SQL = """
    aggregate(
        transform(
            cast(regexp_extract_all(reverse(it.span), '[0-9]', 0) AS array<int>),
            (digit, place) -> if(place % 2 = 0, digit, 2 * digit - if(digit > 4, 9, 0))),
        0, (checksum, digit) -> checksum + digit) % 10 = 0"""
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"
_PHONE_CUES = "phone|telephone|tel|mobile|cell|call|fax|telefon|téléphone|teléfono"
_SERIAL_CUES = "order|invoice|serial|tracking|isbn|sku|ticket"

KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        certain="true",
        regex=_binary_vote(_rlike(r"\.[A-Za-z]{2,}+\z")),
        gazetteer=_vote(
            _rlike(rf"(?i)@(?:{MAIL_PROVIDERS})\."),
            _rlike(rf"(?i)\A(?:{ROLE_MAILBOXES})@"),
        ),
        before=_left_context_vote("e-?mail|mailto|contact|write|reach", "ssh|git|npm"),
        after=_right_context_vote("wrote|writes"),
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        plausible=_VALID_OCTETS_SQL,
        certain="true",
        regex=_binary_vote(_rlike(r"\A[0-9]{2,3}(?:\.[0-9]{1,3}){3}\z")),
        gazetteer=_vote(no=_rlike(rf"\A(?:{RESERVED_NETWORKS})")),
        before=_left_context_vote(
            "ip|address|host|client|login", "version|release|section|build"
        ),
        after=_right_context_vote("port|logged|connected"),
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){11,}+",
        plausible=f"{_DIGIT_COUNT_SQL} <= 19",
        certain=_LUHN_CHECK_SQL,
        regex=_binary_vote(_LUHN_CHECK_SQL),
        gazetteer=_binary_vote(_rlike(rf"\A(?:{CARD_ISSUERS})")),
        before=_left_context_vote(
            "card|visa|mastercard|amex|kreditkarte|tarjeta", _SERIAL_CUES
        ),
        after=_right_context_vote("exp|expires|expiry|cvv|cvc"),
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        plausible=f"{_DIGIT_COUNT_SQL} >= 7 AND {_DIGIT_COUNT_SQL} <= 15",
        certain=f"{_DIGIT_COUNT_SQL} >= 9",
        regex=_binary_vote(f"{_DIGIT_COUNT_SQL} >= 9"),
        gazetteer=_vote(_rlike(rf"\A\+(?:{CALLING_CODES})[ (-]"), _rlike(r"\A\+0")),
        before=_left_context_vote(_PHONE_CUES, "utc|gmt|total|balance"),
        after=_right_context_vote("ext|mobile|home|work"),
    ),
    PiiKind(
        "local_phone",
        r"[(0-9](?<![0-9+(].)[0-9]{2,3}(?:\) ?|[.-])[0-9]{3}[.-][0-9]{4}(?![.-]?[0-9])",
        regex=_vote(_rlike(r"\A\([2-9][0-9]{2}\)"), _rlike(r"\A[0-9]{4}")),
        gazetteer=_vote(no=_rlike(rf"\A\(?(?:{TOLL_FREE_CODES})")),
        before=_left_context_vote(_PHONE_CUES, _SERIAL_CUES),
        after=_right_context_vote("ext|mobile|home|work"),
    ),
    PiiKind(
        "national_id",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        regex=_vote(no=_rlike(r"\A(?:000|666|9)|-00-|-0000")),
        gazetteer=_vote(no=_rlike(SAMPLE_NATIONAL_IDS)),
        before=_left_context_vote("ssn|social security|taxpayer|tax id", _SERIAL_CUES),
        after=_right_context_vote("ssn"),
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])[\w-]{20,}+",
        plausible=f"{_rlike('[0-9]')} AND {_rlike('[A-Za-z]')}",
        regex=_vote(
            _rlike(r"\A(?=.*?[a-z][0-9]++[A-Z])(?=.*?[A-Z][0-9]++[a-z])"),
            _rlike("[g-z][a-z]{9}"),
        ),
        gazetteer=_vote(
            _rlike(rf"\A(?:{KEY_PREFIXES})"), _rlike("(?i)example|placeholder|xxxx")
        ),
        before=_left_context_vote(
            "token|secret|password|passwd|key|apikey|bearer",
            "commit|revision|checksum|md5|sha[0-9]*",
        ),
        after=_right_context_vote("is (?:my|the) (?:password|key|token)"),
    ),
    PiiKind(
        "address",
        rf"[0-9](?<![0-9].)[0-9]{{0,4}}+(?: {_CAPITALISED_WORD_PATTERN}){{1,3}}? (?:{STREET_TYPES}|{AMBIGUOUS_STREET_TYPES})\b",
        regex=_vote(no=_rlike(r"\A0")),
        gazetteer=_vote(_rlike(rf" (?:{STREET_TYPES})\z")),
        before=_left_context_vote(
            "lives?|living|resides?|address|ship|deliver",
            "page|chapter|figure",
            words_between=1,
        ),
        after=_right_context_vote("apt|apartment|suite|unit|flat"),
    ),
    PiiKind(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:{SALUTATIONS}) ){_CAPITALISED_WORD_PATTERN}(?: \p{{Lu}}\.)?(?: {_CAPITALISED_WORD_PATTERN}){{1,2}}+",
        regex=_vote(_rlike(r" \p{Lu}\. "), _rlike(r"\A(\S++) \1(?!\S)")),
        gazetteer=_vote(
            _rlike(rf"(?<!\S)(?:{GIVEN_NAMES}) "),
            _rlike(rf"\b(?:{INSTITUTION_WORDS})\b"),
        ),
        before=_left_context_vote(
            f"{SALUTATIONS}|name is|named|signed|regards|sincerely",
            "the",
            words_between=0,
        ),
        after=_right_context_vote("said|says|wrote|was born|lives"),
    ),
)
