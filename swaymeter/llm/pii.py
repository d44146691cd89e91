"""Finding and masking personal data by weak supervision, with SQL functions only.

Mail addresses, IP addresses, card numbers and international phone numbers count whenever they pass their checks.
Names, street addresses, birth dates, account numbers, secrets and local phone numbers look like much harmless
text. For those, labelers vote, and a classifier that was trained on the corpus's own votes decides.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    get,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    reverse,
    right,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from swaymeter.llm.pii_labelers import (
    UNAMBIGUOUS_KINDS,
    AMBIGUOUS_KINDS,
    PII_KINDS,
    LABELERS,
    PiiKind,
)
from swaymeter.llm.pii_model import SpanClassifier, traits
from swaymeter.llm.text import evaluate_once, null_to_empty
from swaymeter.sources.scratch import materialize

# How many characters on either side of a span the labelers see.
CONTEXT_CHARS = 40
_AMBIGUOUS_ALTERNATIVES = "|".join(kind.pattern for kind in AMBIGUOUS_KINDS)
_AMBIGUOUS_PII_PATTERN = (
    r"(?<![a-z\p{L}\p{N}_-])(?:" + _AMBIGUOUS_ALTERNATIVES + r")(?![\p{L}\p{N}])"
)


@dataclass(frozen=True)
class PiiDetector:
    """A doubtful span counts if its probability is above ``threshold``.

    The classifier is fitted to at most ``max_examples`` candidates. The labelers' reliabilities rest on all of them.
    """

    threshold: float = 0.5
    max_examples: int = 20_000

    def fit(self, docs: DataFrame) -> SpanClassifier:
        """Learn a classifier from a corpus, to look at its reliabilities or to use it on other documents."""
        return self._fit(_extract_candidates(docs, lit(0)))

    def find(
        self,
        docs: DataFrame,
        carry: Sequence[str] = ("doc_id",),
        classifier: SpanClassifier | None = None,
    ) -> DataFrame:
        """Return per row the columns ``carry`` and its ``spans``, by start and then by kind.

        A span has ``kind``, ``start`` and ``end`` in code points (the end exclusive), ``is_certain`` and the
        classifier's ``score``. Certain spans of different kinds may overlap; doubtful ones overlap nothing.
        Without a ``classifier``, one is learnt from these documents.

        Only ``text`` is read, and a null one has no spans. Other columns may hold anything, and a carried one
        called ``spans`` is replaced. Repeated rows get equal spans, and each counts in the fit. An empty table gives
        an empty result. Whole texts are read once and never shuffled, in time nearly linear in their length.
        """
        carried = [name for name in carry if name != "spans"]
        found = self._find(docs, struct(*carry), classifier)
        return found.select(
            *(col("row")[name].alias(name) for name in carried), "spans"
        )

    def redact(
        self, docs: DataFrame, classifier: SpanClassifier | None = None
    ) -> DataFrame:
        """Return every row with a mark such as ``[email]`` in place of each span. A null text stays null."""
        text, spans = col("row.text"), col("spans")

        def masked(known: Column) -> Column:
            def stretch(start: Column, end: Column) -> Column:
                return array_join(
                    F.slice(known.characters, start + 1, greatest(end - start, lit(0))),
                    "",
                )

            def marked(span: Column, at: Column) -> Column:
                before = stretch(zeroifnull(get(known.reach, at - 1)), span.start)
                return concat(before, lit("["), span.kind, lit("]"))

            rest = stretch(array_max(known.reach), size(known.characters))
            return concat(array_join(transform(spans, marked), ""), rest)

        known = struct(
            split(text, "").alias("characters"),
            _prefix_scan(spans.end, greatest).alias("reach"),
        )
        redacted = col("row").withField(
            "text", when(size(spans) > 0, evaluate_once(known, masked)).otherwise(text)
        )
        return (
            self._find(docs, struct("*"), classifier)
            .select(redacted.alias("row"))
            .select("row.*")
        )

    def _fit(self, stored: DataFrame) -> SpanClassifier:
        return SpanClassifier.fit(
            stored.select(inline("candidates")), self.max_examples
        )

    def _find(
        self, docs: DataFrame, row: Column, classifier: SpanClassifier | None
    ) -> DataFrame:
        stored = _extract_candidates(docs, row)
        classifier = classifier or self._fit(stored)

        def scored(candidate: Column) -> Column:
            return struct(
                lit([kind.name for kind in PII_KINDS])[candidate.kind_no].alias("kind"),
                candidate.start.alias("start"),
                candidate.end.alias("end"),
                (candidate.kind_no < len(UNAMBIGUOUS_KINDS)).alias("is_certain"),
                classifier.probability(candidate).alias("score"),
            )

        spans = transform("candidates", scored)
        accepted = F.filter(
            spans, lambda span: span.is_certain | (span.score > self.threshold)
        )
        return stored.select(
            "row",
            evaluate_once(accepted, _drop_overlapping_ambiguous_spans).alias("spans"),
        )


def summarise_pii_spans(found: DataFrame) -> DataFrame:
    """Per ``doc_id`` of :meth:`PersonalData.find`: its certain spans counted by kind and digested, and all as text."""

    def spelt(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count(name: str) -> Column:
        return (
            size(F.filter("certain", lambda span: span.kind == name))
            .cast("bigint")
            .alias(f"n_{name}")
        )

    return found.withColumn(
        "certain", F.filter("spans", lambda span: span.is_certain)
    ).select(
        "doc_id",
        *(count(kind.name) for kind in UNAMBIGUOUS_KINDS),
        sha2(spelt(col("certain")), 256).alias("base_sha256"),
        spelt(col("spans")).alias("spans"),
    )


def _extract_candidates(docs: DataFrame, row: Column) -> DataFrame:
    """Store each ``row`` with its ``candidates``, in order, which have the votes and traits but none of the text."""
    text = col("text")

    def certain(kind: PiiKind, needed: str) -> Column:
        spans = _find_matches(
            when(text.rlike(needed), text).otherwise(""), kind.pattern, kind.check
        )
        return transform(spans, lambda span: _apply_labelers(kind, span))

    def of_its_kind(span: Column) -> Column:
        forms = (
            when(
                span.value.rlike(rf"\A(?:{kind.pattern})\z"),
                _apply_labelers(kind, span),
            )
            for kind in AMBIGUOUS_KINDS
        )
        return coalesce(*forms)

    def described(voted: Column) -> Column:
        fields = {
            "start": voted.span.start,
            "kind_no": voted.kind_no,
            "end": voted.span.end,
            "votes": voted.votes,
        }
        fields["traits"] = traits(voted.kind_no, voted.span)
        return struct(*(field.alias(name) for name, field in fields.items()))

    doubtful = transform(_find_matches(text, _AMBIGUOUS_PII_PATTERN), of_its_kind)
    voted = concat(*(certain(*entry) for entry in UNAMBIGUOUS_KINDS.items()), doubtful)
    texts = docs.select(row.alias("row"), null_to_empty("text").alias("text"))
    return materialize(
        texts.select("row", sort_array(transform(voted, described)).alias("candidates"))
    )


def _apply_labelers(kind: PiiKind, span: Column) -> Column:
    votes = array(*(labeler(kind, span) for labeler in LABELERS.values()))
    return struct(
        span.alias("span"),
        lit(PII_KINDS.index(kind)).alias("kind_no"),
        votes.alias("votes"),
    )


def _find_matches(
    text: Column, pattern: str, check: Callable[[Column], Column] | None = None
) -> Column:
    """The leftmost matches that pass ``check``, each with ``start``, ``end``, ``value``, ``before`` and ``after``.

    SQL does not say where its matches are, but that follows from their lengths and those of the gaps between them.
    """

    def placed(values: Column, gaps: Column) -> Column:
        def span(end: Column, at: Column) -> Column:
            return struct(
                (end - length(values[at])).alias("start"),
                end.alias("end"),
                values[at].alias("value"),
                right(gaps[at], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[at + 1], lit(CONTEXT_CHARS)).alias("after"),
            )

        strides = transform(values, lambda value, at: length(gaps[at]) + length(value))
        spans = transform(_prefix_scan(strides, add), span)
        return F.filter(spans, lambda found: check(found.value)) if check else spans

    def if_any(values: Column) -> Column:
        spans = evaluate_once(split(text, pattern), lambda gaps: placed(values, gaps))
        return when(
            exists(values, check) if check else size(values) > 0, spans
        ).otherwise(array())

    return evaluate_once(regexp_extract_all(text, lit(pattern), 0), if_any)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sum, maximum or minimum along an array, by doubling. Appending one by one would be quadratic."""

    def doubled(so_far: Column, power: Column) -> Column:
        step = F.pow(lit(2), power).cast("int")
        return transform(
            so_far,
            lambda own, at: when(at >= step, combine(so_far[at - step], own)).otherwise(
                own
            ),
        )

    def of(computed: Column) -> Column:
        return aggregate(
            sequence(lit(0), length(F.bin(size(computed))) - 1), computed, doubled
        )

    return evaluate_once(values, of)


def _drop_overlapping_ambiguous_spans(spans: Column) -> Column:
    """Drop the doubtful spans that overlap a certain one."""
    ends, starts = (
        transform(spans, lambda span: when(span.is_certain, span[side]))
        for side in ("end", "start")
    )
    next_starts = reverse(_prefix_scan(reverse(starts), least))
    limits = struct(
        _prefix_scan(ends, greatest).alias("last_end"), next_starts.alias("next_start")
    )

    def kept(limit: Column) -> Column:
        def is_clear(span: Column, at: Column) -> Column:
            overlaps = (limit.last_end[at] > span.start) | (
                limit.next_start[at] < span.end
            )
            return span.is_certain | ~overlaps.eqNullSafe(True)

        return F.filter(spans, is_clear)

    return evaluate_once(limits, kept)
