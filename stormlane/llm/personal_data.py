"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Base patterns and their validation checks detect the standard formats, which are always redacted. Looser generators
add overlapping candidate spans: obfuscated emails, IPv6, national phone numbers, numbers that run into adjacent text.
Boosted trees score the candidates on format and context features, and a calibrated threshold per PII type selects
among them. Detection is a single column expression, so it needs neither a shuffle nor a Python UDF.
"""

from __future__ import annotations

import codecs
import operator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlane.functions.columns import any_of
from stormlane.llm.boosting import BoostedTrees
from stormlane.llm.expressions import (
    array_sum,
    nest_row_with_columns,
    let,
    find_all_matches,
    null_to_empty,
    prefix_scan,
)

PII_TYPES = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(len(PII_TYPES))
# Maximum number of labelled candidates used to fit the model.
MAX_TRAINING_CANDIDATES = 50_000
# Cost of a false negative relative to a false positive, used for threshold selection.
FALSE_NEGATIVE_COST = 2.0

_CONTEXT_CHARS = 24
_PII_CONTEXT_PATTERN = r"(?i)\b(tel|tél|phone|mobile|cell|call|fax|contact|mail|write|card|visa|amex|karte|carte|tarjeta|ip)"
_NON_PII_CONTEXT_PATTERN = r"(?i)\b(order|invoice|isbn|serial|part|sku|tracking|version|build|ref|total|id)\b|[$€£#]\s?$"


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex for candidate spans. It runs only on texts containing one of the ``hints`` (a digit if none are set)."""

    kind: int
    pattern: str
    hints: tuple[str, ...] = ()
    base: bool = False

    def run(self, text: Column, has_digit: Column) -> Column:
        """Return the matched ``values`` and the ``gaps`` around them, or null if the text fails the prefilter."""
        values = find_all_matches(text, self.pattern)
        gaps = F.split(text, self.pattern)
        may_match = (
            any_of(text.contains(hint) for hint in self.hints)
            if self.hints
            else has_digit
        )
        return F.when(
            may_match,
            _named_struct(
                kind=F.lit(self.kind), base=F.lit(self.base), values=values, gaps=gaps
            ),
        )


# Lookbehinds and possessive quantifiers keep matching linear-time and avoid deep recursion without changing the matches.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        EMAIL,
        r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        ("@",),
        base=True,
    ),
    CandidateGenerator(IP, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", base=True),
    CandidateGenerator(CARD, r"[0-9](?:[ -]?[0-9])++", base=True),
    CandidateGenerator(PHONE, r"\+[0-9][ ().0-9-]+[0-9]", base=True),
    CandidateGenerator(
        EMAIL,
        r"(?U)(?<![\w.%+'-])[\w.%+'-]{1,64}+@[\w-]{1,63}+(?:\.[\w-]{1,63}+){0,8}",
        ("@",),
    ),
    CandidateGenerator(
        EMAIL,
        r"(?i)(?<![\w.%+-])[\w.%+-]{1,64}+(?: ?[\[(]at[\])] ?| at | @ )"
        r"[\w-]{1,63}+(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]{1,63}+){1,8}",
        ("at]", "at)", " dot ", " @ "),
    ),
    CandidateGenerator(
        IP, r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])", (":",)
    ),
    CandidateGenerator(CARD, r"(?<![0-9])[0-9]{13,19}(?![0-9])"),
    CandidateGenerator(
        CARD,
        r"(?<![0-9])[0-9]{4}([ .-])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})(?![0-9])",
    ),
    CandidateGenerator(
        PHONE,
        r"(?<![\w+])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
    CandidateGenerator(
        PHONE,
        r"(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?)?[0-9]{2,4}(?:[ ./-]?[0-9]{2,4}){2,4}(?![0-9])",
    ),
)


@dataclass(frozen=True)
class SpanModel:
    """A boosted-tree classifier for candidate spans, with a probability threshold per PII type."""

    trees: BoostedTrees
    thresholds: tuple[float, ...]

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, max_candidates: int = MAX_TRAINING_CANDIDATES
    ) -> SpanModel:
        """Train on rows with a ``text`` and its ground-truth ``spans``, each with ``kind``, ``start`` and ``end``.

        A candidate is positive if it exactly matches a ground-truth span. Two thirds of the texts train the trees;
        the rest are held out for calibration and threshold selection.
        """

        def build_example(span: Column) -> Column:
            def is_exact_match(true_span: Column) -> Column:
                return (
                    (true_span["kind"] == _pii_type_name(span))
                    & (true_span["start"] == span["start"])
                    & (true_span["end"] == span["end"])
                )

            return F.struct(
                _build_span_features(span).alias("features"),
                F.exists("spans", is_exact_match).eqNullSafe(True).alias("label"),
            )

        candidates = F.filter(
            _find_candidate_spans(null_to_empty("text")), lambda span: ~span["base"]
        )
        examples_df = labelled_df.select(
            F.xxhash64("text").alias("draw"),
            F.inline(F.transform(candidates, build_example)),
        )
        sample = (
            examples_df.orderBy(*examples_df.columns).limit(max_candidates).collect()
        )
        is_holdout = np.array([row.draw % 3 == 0 for row in sample], bool)
        if is_holdout.all() or not is_holdout.any():
            raise ValueError(
                "The labelled texts hold too few candidates to fit and calibrate a model."
            )
        features = np.array([row.features for row in sample])
        labels = np.array([row.label for row in sample])
        trees = BoostedTrees.fit(features[~is_holdout], labels[~is_holdout]).calibrated(
            features[is_holdout], labels[is_holdout]
        )
        type_masks = [
            is_holdout & (features[:, 0] == kind) for kind in range(len(PII_TYPES))
        ]
        return cls(
            trees,
            tuple(
                _select_min_cost_threshold(
                    trees.probabilities(features[mask]), labels[mask]
                )
                for mask in type_masks
            ),
        )

    def spans(self, text: Column) -> Column:
        """Return the spans to redact as ``(kind, start, end, base)``, sorted by start and then by kind.

        Offsets are in code points. All valid base spans are included, even if they overlap. A selected candidate is
        dropped if another span contains it.
        """

        def is_selected(span: Column) -> Column:
            meets_threshold = (
                let(_build_span_features(span), self.trees.probability)
                >= F.lit(list(self.thresholds))[span["kind"]]
            )
            return F.when(span["base"], _passes_base_check(span)).otherwise(
                meets_threshold
            )

        def containment_sort_key(span: Column) -> Column:
            fields = {
                "start": span["start"],
                "minus_end": -span["end"],
                "added": ~span["base"],
                "kind": span["kind"],
            }
            return _named_struct(**fields, end=span["end"])

        def drop_nested_candidates(spans: Column) -> Column:
            def filter_by_max_end(running_max_end: Column) -> Column:
                return F.filter(
                    spans,
                    lambda s, i: ~s["added"]
                    | (i == 0)
                    | (s["end"] > F.get(running_max_end, i - 1)),
                )

            return let(prefix_scan(spans["end"], F.greatest), filter_by_max_end)

        def output_sort_key(span: Column) -> Column:
            return _named_struct(
                start=span["start"],
                kind=span["kind"],
                end=span["end"],
                base=~span["added"],
            )

        def to_output_span(span: Column) -> Column:
            return _named_struct(
                kind=_pii_type_name(span),
                start=span["start"],
                end=span["end"],
                base=span["base"],
            )

        selected_spans = let(
            F.sort_array(
                F.transform(
                    F.filter(_find_candidate_spans(text), is_selected),
                    containment_sort_key,
                )
            ),
            drop_nested_candidates,
        )
        return F.transform(
            F.sort_array(F.transform(selected_spans, output_sort_key)), to_output_span
        )


def find(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` in its full text; see ``SpanModel.spans``.

    Null or empty texts have no spans. Rows are processed independently, regardless of id. Other columns are dropped.
    """
    return nest_row_with_columns(
        documents, spans=model.spans(null_to_empty("text"))
    ).select("row.doc_id", "spans")


def redact(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans are merged into one placeholder with the type of the first. Texts without spans, including
    nulls, are unchanged. If an ``n_chars`` column exists, it is updated for redacted texts.
    """
    text = F.col("text")
    redacted_text = let(
        model.spans(null_to_empty(text)),
        lambda spans: F.when(F.size(spans) > 0, _mask_spans(text, spans)),
    )
    row = F.col("row").withField("text", F.coalesce("changed", "row.text"))
    if "n_chars" in documents.columns:
        length = F.length("changed").cast(documents.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    return (
        nest_row_with_columns(documents, changed=redacted_text)
        .select(row.alias("row"))
        .select("row.*")
    )


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum of a digit string modulo 10, which is 0 if its check digit is valid."""

    def weight_digit(digit: Column, position: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + position % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    return array_sum(F.transform(F.split(F.reverse(digits), ""), weight_digit)) % 10


def _find_candidate_spans(text: Column) -> Column:
    def run_generators(text: Column, has_digit: Column) -> Column:
        results = F.array(
            *(generator.run(text, has_digit) for generator in CANDIDATE_GENERATORS)
        )
        return F.flatten(
            F.transform(
                F.filter(results, lambda result: F.array_size(result["values"]) > 0),
                _locate_matches,
            )
        )

    return let(
        text,
        lambda text: let(
            text.rlike("[0-9]"), lambda has_digit: run_generators(text, has_digit)
        ),
    )


def _locate_matches(found: Column) -> Column:
    """Derive the offsets and context of one generator's matches from the gaps between them."""
    values, gaps = found["values"], found["gaps"]
    end_offsets = prefix_scan(
        F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value)),
        operator.add,
    )
    return F.transform(
        end_offsets,
        lambda end, i: _named_struct(
            kind=found["kind"],
            base=found["base"],
            start=end - F.length(values[i]),
            end=end,
            value=values[i],
            before=F.substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS),
            after=F.substring(gaps[i + 1], 1, _CONTEXT_CHARS),
        ),
    )


def _passes_base_check(span: Column) -> Column:
    digits = _extract_digits(span)
    return (
        F.when(
            span["kind"] == IP,
            F.forall(
                F.split(span["value"], r"\."), lambda octet: octet.cast("double") <= 255
            ),
        )
        .when(
            span["kind"] == CARD,
            F.length(digits).between(12, 19) & (luhn_remainder(digits) == 0),
        )
        .when(span["kind"] == PHONE, F.length(digits).between(9, 15))
        .otherwise(True)
    )


def _build_span_features(span: Column) -> Column:
    value = span["value"]
    digits = _extract_digits(span)
    features = {
        "kind": span["kind"],
        "length": F.length(value),
        "digits": F.length(digits),
        "groups of digits": F.regexp_count(value, F.lit("[0-9]+")),
        "colons": F.regexp_count(value, F.lit(":")),
        "first character": F.ascii(value),
        "passes Luhn": luhn_remainder(digits) == 0,
        "starts like a dialled number": value.rlike(r"^[+(0]"),
        "ends in three and four digits": value.rlike(r"\D[0-9]{3}\D[0-9]{4}$"),
        "holds a date or years": value.rlike(
            r"^(19|20)[0-9]{2}\D|^[0-9]{2}\D[0-9]{2}\D(19|20)[0-9]{2}"
        ),
        "grouped by thousands": value.rlike(r"^[0-9]{1,3}([ .][0-9]{3})+$"),
        "compressed address": value.contains("::"),
        "ends like a domain": value.rlike(
            r"(?i)\W(com|org|net|edu|gov|info|[a-z]{2})$"
        ),
        "personal cue before": span["before"].rlike(_PII_CONTEXT_PATTERN),
        "impersonal cue before": span["before"].rlike(_NON_PII_CONTEXT_PATTERN),
        "inside a longer code": span["before"].rlike(r"\w[./_-]$")
        | span["after"].rlike(r"^[./_-]?\w"),
        "unit after": span["after"].rlike(r"^ ?([%$€£]|(EUR|USD|km|kg|ms|bytes)\b)"),
    }
    return F.array(*(feature.cast("double") for feature in features.values()))


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. UTF-32 allows slicing at a code point without scanning the preceding text."""

    def build_masked_text(utf32_bytes: Column, running_max_end: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips a leading byte-order mark, so prepend one to preserve any that belongs to the text.
            with_bom = F.concat(
                F.lit(codecs.BOM_UTF32_BE),
                F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start)),
            )
            return F.decode(with_bom, "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(running_max_end, i - 1), F.lit(0))
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= previous_end,
                F.concat(slice_text(previous_end, span["start"]), placeholder),
            )

        return F.concat_ws(
            "",
            F.transform(spans, build_segment),
            slice_text(F.element_at(running_max_end, -1), F.length(text)),
        )

    running_max_end = prefix_scan(spans["end"], F.greatest)
    return let(
        F.encode(text, "UTF-32"),
        lambda utf32_bytes: let(
            running_max_end,
            lambda running_max_end: build_masked_text(utf32_bytes, running_max_end),
        ),
    )


def _select_min_cost_threshold(probabilities: np.ndarray, labels: np.ndarray) -> float:
    """Return the threshold with the lowest holdout cost, breaking ties by distance to the Bayes-optimal threshold."""

    def compute_cost(threshold: float) -> tuple[float, float]:
        predictions = probabilities >= threshold
        return FALSE_NEGATIVE_COST * np.sum(labels & ~predictions) + np.sum(
            ~labels & predictions
        ), abs(threshold - 1 / (1 + FALSE_NEGATIVE_COST))

    return min((n / 20 for n in range(1, 20)), key=compute_cost)


def _extract_digits(span: Column) -> Column:
    return F.regexp_replace(span["value"], "[^0-9]", "")


def _pii_type_name(span: Column) -> Column:
    return F.lit(list(PII_TYPES))[span["kind"]]


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
