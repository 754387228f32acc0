"""Find credentials in text, by their known forms and by the entropy of random-looking strings.

The scan is one expression of built-in functions per row: no Python runs and nothing is shuffled.
"""

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    concat,
    element_at,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)


@dataclass(frozen=True)
class Signature:
    """A known form of credential. A match counts if its ``group`` has ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """A run of ASCII ``alphabet`` is suspect if any ``window`` characters have ``min_bits``."""

    kind: str
    alphabet: str
    min_bits: float
    window: int = 20


SIGNATURES = (
    Signature(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Signature("access", "AKIA[A-Z0-9]{16,}"),
    Signature("hex", "[0-9a-f]{24,}"),
)

# From narrow to wide. About 19 in 20 random windows of a class reach its threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 3.0),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 3.5),
    CharacterClass(
        "entropy_mixed", string.ascii_letters + string.digits + "+/_-", 3.75
    ),
)

# Strings that look random but are no secret: UUIDs, plain numbers, names and paths made of words,
# constants in capitals, alphabets, and placeholders.
ALLOW_LIST = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^[0-9+/_-]+$",
    r"^[/_-]*+(?:(?:[A-Z]?[a-z]{2,}+[0-9]{0,2}+|[0-9]++(?![A-Za-z]))[/_-]*+)++$",
    r"^[A-Z]*+(?:_[A-Z]++)++$",
    r"(?i)abcdefgh|01234567",
    r"(?i)example|placeholder|changeme|xxxxxx",
)

_BLOCK_SIZE = 256
# Entropy terms are whole multiples of this unit, so that adding and removing them never drifts.
_UNIT = 2.0**-32


def scan_secrets(
    docs: DataFrame,
    signatures: Sequence[Signature] = SIGNATURES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Set ``secrets``: the spans ``(start, end, kind, entropy)`` in each row's ``text``.

    Positions count code points from 0, and ends are exclusive. Spans are ordered by start, then by
    kind as listed; those of different kinds may overlap. A run of a character class is judged as
    the narrowest class that it fits, and reported whole with the entropy of its most varied
    window, unless a pattern of ``allow_list`` occurs in it. Signatures are never suppressed.

    Every row is kept, repeated or not. A null or empty text has no spans.
    """
    text = coalesce("text", lit(""))
    found = [
        _signature_spans(text, form, place) for place, form in enumerate(signatures)
    ]
    if classes:
        found.append(_entropy_spans(text, classes, allow_list, len(signatures)))
    spans = transform(sort_array(concat(*found)), lambda span: span.dropFields("place"))
    return docs.withColumn("secrets", spans)


def peak_entropy(candidate: Column, characters: CharacterClass) -> Column:
    """The greatest Shannon entropy, in bits per character, of any window of a run of the class.

    A window of ``w`` characters has ``log2(w) - sum(c * log2(c)) / w`` over their counts ``c``.
    Moving it on changes two counts, and so two terms of the sum.
    """
    window = characters.window
    terms = [
        round(count * math.log2(count or 1) / _UNIT) for count in range(window + 1)
    ]
    gains = array(*(lit(b - a).cast("long") for a, b in zip(terms, terms[1:])))

    def state(counts: Column, total: Column, least: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), least.alias("least")
        )

    def slide(codes: Column) -> Column:
        def step(before: Column, position: Column) -> Column:
            counts = before["counts"]
            entering = codes[position]
            leaving = get(codes, position - window)
            lost = coalesce(get(gains, get(counts, leaving) - 1), lit(0))
            total = before["total"] + gains[counts[entering]] - lost
            moved = transform(
                counts,
                lambda count, code: when(code == entering, count + 1)
                .when(code == leaving, count - 1)
                .otherwise(count),
            )
            least = F.least(before["least"], when(position >= window - 1, total))
            return when(entering == leaving, before).otherwise(
                state(moved, total, least)
            )

        zeros = array_repeat(lit(0), len(characters.alphabet))
        empty = state(zeros, lit(0).cast("long"), lit(None).cast("long"))
        return aggregate(sequence(lit(0), size(codes) - 1), empty, step)["least"]

    alphabet = lit(characters.alphabet)
    codes = transform(
        split(candidate, ""), lambda letter: F.position(letter, alphabet) - 1
    )
    return math.log2(window) - _let(codes, slide) * _UNIT / window


def _signature_spans(text: Column, form: Signature, place: int) -> Column:
    def counts(match: Column) -> Column:
        value = regexp_extract(match["value"], form.pattern, form.group)
        return length(value if form.group else match["value"]) >= form.min_length

    matches = F.filter(_find_matches(text, form.pattern), counts)
    return transform(
        matches, lambda match: _span_struct(match, form.kind, place, lit(None))
    )


def _entropy_spans(
    text: Column,
    classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
    first_place: int,
) -> Column:
    def of_class(number: int, characters: CharacterClass) -> Column:
        narrower = [
            f"^{_run(other.alphabet, other.window)}$" for other in classes[:number]
        ]
        excused = (
            "|".join(f"(?:{pattern})" for pattern in [*narrower, *allow_list]) or "(?!)"
        )
        candidates = _find_matches(text, _run(characters.alphabet, characters.window))
        spans = transform(
            F.filter(candidates, lambda match: ~match["value"].rlike(excused)),
            lambda match: _span_struct(
                match,
                characters.kind,
                first_place + number,
                peak_entropy(match["value"], characters),
            ),
        )
        return F.filter(spans, lambda span: span["entropy"] >= characters.min_bits)

    # Most texts have no candidate of any class, which one pass shows.
    letters = "".join(sorted({letter for each in classes for letter in each.alphabet}))
    has_candidate = text.rlike(_run(letters, min(each.window for each in classes)))
    spans = concat(*(of_class(number, each) for number, each in enumerate(classes)))
    return when(has_candidate, spans).otherwise(array())


def _run(alphabet: str, min_length: int) -> str:
    return f"[{re.escape(alphabet)}]{{{min_length},}}"


def _span_struct(match: Column, kind: str, place: int, entropy: Column) -> Column:
    return struct(
        (match["end"] - length(match["value"])).alias("start"),
        lit(place).alias("place"),
        match["end"].alias("end"),
        lit(kind).alias("kind"),
        entropy.cast("double").alias("entropy"),
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """``(value, end)`` of each match. The ends follow from the lengths of matches and gaps."""

    def located(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        steps = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        pairs = zip_with(
            values,
            _let(steps, _running_totals),
            lambda value, end: struct(value.alias("value"), end.alias("end")),
        )
        return when(size(values) > 0, pairs).otherwise(array())

    return _let(regexp_extract_all(text, lit(pattern), 0), located)


def _running_totals(values: Column) -> Column:
    """Appending copies an array, so totals are gathered in blocks that are appended whole."""

    def add_block(totals: Column, first: Column) -> Column:
        block = aggregate(
            F.slice(values, first, _BLOCK_SIZE),
            F.slice(totals, -1, 1),
            lambda sums, value: concat(sums, array(element_at(sums, -1) + value)),
        )
        return concat(totals, F.slice(block, 2, _BLOCK_SIZE))

    firsts = sequence(lit(1), size(values), lit(_BLOCK_SIZE))
    return F.slice(aggregate(firsts, array(lit(0)), add_block), 2, size(values))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it."""
    return transform(array(value), body)[0]
