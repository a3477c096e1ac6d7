"""Personal data (PII) detection and redaction using regex matching, checksum validation and context scoring.

Everything runs as one projection of built-in functions, without a shuffle. The patterns use possessive
quantifiers and match only from the start of a character run, so that very long runs cause neither
quadratic backtracking nor a stack overflow in the regex engine.
"""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm import checksums
from wardbook.llm.arrays import bind, prefix_sums
from wardbook.llm.corpus import text_or_empty, with_derived_columns

CONTEXT_CHARACTERS = 40
SUPPORT_POINTS, DOUBT_POINTS = 35, 10


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one kind of personal data.

    A ``pattern`` match that passes the ``confirm`` validator has a base score of ``points`` out of 100.
    A nearby ``support`` keyword raises the score, and a nearby ``doubt`` keyword lowers it. Texts that
    don't match the cheap prefilter pattern ``needs`` are skipped.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    points: int
    support: Sequence[str]
    doubt: Sequence[str] = ("order", "invoice", "serial", "isbn", "version")
    needs: str = "[0-9]"


def _has_digits(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda match: F.length(checksums.extract_digits(match)).between(
        min_digits, max_digits
    )


def _is_card_number(match: Column) -> Column:
    return _has_digits(12, 19)(match) & checksums.passes_luhn(match)


def _is_ipv4_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: octet.rlike("^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _is_issued_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


def _is_valid_npi(match: Column) -> Column:
    # The NPI check digit includes the 80840 prefix for US health identifiers.
    return checksums.passes_luhn(F.concat(F.lit("80840"), match))


def _has_letters_and_digits(match: Column) -> Column:
    return match.rlike("[0-9]") & match.rlike("[A-Za-z]")


def _add_token_boundaries(pattern: str) -> str:
    return f"(?<![0-9A-Za-z+-])(?:{pattern})(?![0-9A-Za-z]|-[0-9])"


# These meet the default score threshold regardless of context.
CONTEXT_FREE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
        85,
        ("email", "mail", "contact"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ipv4_address,
        60,
        ("ip", "host", "client"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card_number,
        70,
        ("card", "credit", "debit", "visa", "mastercard"),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _has_digits(9, 15),
        65,
        ("phone", "tel", "call", "mobile", "fax"),
    ),
)

RECOGNIZERS = (
    *CONTEXT_FREE_RECOGNIZERS,
    Recognizer(
        "iban",
        _add_token_boundaries(
            "[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)"
        ),
        checksums.passes_mod_97,
        75,
        ("iban", "account", "bank"),
    ),
    Recognizer(
        "ssn",
        _add_token_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        _is_issued_ssn,
        50,
        ("ssn", "social security"),
    ),
    Recognizer(
        "provider_number",
        _add_token_boundaries("[12][0-9]{9}"),
        _is_valid_npi,
        30,
        ("npi", "provider"),
    ),
    Recognizer(
        "local_phone",
        _add_token_boundaries(
            r"(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        ),
        lambda match: match.rlike(r"^\(?[2-9]"),
        30,
        ("phone", "tel", "call", "mobile", "fax"),
    ),
    Recognizer(
        "secret",
        "(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}+",
        _has_letters_and_digits,
        25,
        ("token", "key", "secret", "password", "bearer"),
    ),
)


def with_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``personal_data``: the ``kind``, ``start``, ``end``, ``value`` and ``score`` of each finding.

    Offsets are zero-based, end-exclusive and counted in code points. Findings are sorted by start, then
    by the order of ``recognizers``. Findings can overlap only if they are of different kinds, and a
    match that fails validation isn't retried with a shorter span.

    A null or empty text yields an empty list. Reads only ``text``, without truncation, so ids and duplicates
    have no effect. An empty corpus returns no rows, and an existing ``personal_data`` column is overwritten.
    """
    return docs.withColumn(
        "personal_data", _detect_personal_data(recognizers, min_score)
    )


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace ``with_personal_data`` findings in ``text`` with placeholders such as ``[EMAIL]``, and add ``n_finds``.

    Overlapping findings share the first one's placeholder. Null texts and texts without findings are unchanged.
    """

    def build_columns(findings: Column) -> dict[str, Column]:
        text = F.when(
            F.size(findings) > 0, _redact_spans(F.col("text"), findings)
        ).otherwise(F.col("text"))
        return {"text": text, "n_finds": F.size(findings).cast("long")}

    return with_derived_columns(
        docs, _detect_personal_data(recognizers, min_score), build_columns
    )


def _redact_spans(text: Column, findings: Column) -> Column:
    """Replace the findings' spans with placeholders.

    With starts and ends sorted independently, the text to keep lies between an end and the next start.
    """

    # Spark's substring scans a string from the start, but can seek directly in fixed-width UTF-32 bytes.
    def slice_text(utf32: Column, start: Column, end: Column) -> Column:
        part = F.substring(utf32, 4 * start + 1, 4 * (end - start))
        return F.decode(F.concat(F.lit(BOM_UTF32_BE), part), "UTF-32")

    def redact(utf32: Column, ends: Column) -> Column:
        def build_segment(finding: Column, i: Column) -> Column:
            placeholder = F.format_string("[%s]", F.upper(finding["kind"]))
            return F.when(
                finding["start"] >= ends[i],
                F.concat(slice_text(utf32, ends[i], finding["start"]), placeholder),
            )

        suffix = slice_text(utf32, F.element_at(ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(findings, build_segment), ""), suffix)

    sorted_ends = F.sort_array(F.array_append(findings["end"], 0))
    return bind(
        F.encode(text, "UTF-32"),
        lambda utf32: bind(sorted_ends, lambda ends: redact(utf32, ends)),
    )


def _detect_personal_data(
    recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    text = text_or_empty()
    prefilters = list(dict.fromkeys(recognizer.needs for recognizer in recognizers))

    def run_recognizers(prefilter_hits: Column) -> Column:
        return F.concat(
            *(
                F.when(
                    prefilter_hits[prefilters.index(recognizer.needs)],
                    _find_matches(text, recognizer, rank),
                ).otherwise(F.array())
                for rank, recognizer in enumerate(recognizers)
            )
        )

    findings = bind(
        F.array(*(text.rlike(prefilter) for prefilter in prefilters)), run_recognizers
    )
    sorted_findings = F.sort_array(
        F.filter(findings, lambda finding: finding["score"] >= min_score)
    )
    return F.transform(sorted_findings, lambda finding: finding.dropFields("rank"))


def _find_matches(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return all matches, with a null score if validation fails. Offsets are prefix sums of gap and match lengths."""

    def build_findings(matches: Column, gaps: Column) -> Column:
        def build_finding(end: Column, i: Column) -> Column:
            return F.struct(
                (end - F.length(matches[i])).alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                matches[i].alias("value"),
                F.when(
                    recognizer.confirm(matches[i]),
                    _score_match(recognizer, gaps[i], gaps[i + 1]),
                ).alias("score"),
            )

        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(prefix_sums(segment_lengths), build_finding)

    def locate_matches(matches: Column) -> Column:
        findings = bind(
            F.split(text, recognizer.pattern),
            lambda gaps: build_findings(matches, gaps),
        )
        return F.when(F.size(matches) > 0, findings).otherwise(F.array())

    return bind(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), locate_matches
    )


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context = F.concat_ws(
        " ",
        F.right(before, F.lit(CONTEXT_CHARACTERS)),
        F.left(after, F.lit(CONTEXT_CHARACTERS)),
    )

    def has_keyword(keywords: Sequence[str]) -> Column:
        return (
            context.rlike(rf"(?i)(?<!\p{{L}})(?:{'|'.join(keywords)})(?!\p{{L}})").cast(
                "int"
            )
            if keywords
            else F.lit(0)
        )

    adjustment = SUPPORT_POINTS * has_keyword(
        recognizer.support
    ) - DOUBT_POINTS * has_keyword(recognizer.doubt)
    return F.least(adjustment + recognizer.points, F.lit(100)) / 100
