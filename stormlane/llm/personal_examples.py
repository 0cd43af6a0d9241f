"""Synthetic training data for the PII model, for corpora without annotations.

Fake PII values and hard negatives are embedded in short sentences, so the ground-truth spans are known and the model
is never trained on real personal data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlane.llm.expressions import nested_literal, let
from stormlane.llm.personal_data import luhn_remainder

EXAMPLE_COUNT = 6000

# In a template, each wildcard becomes a random character from its set, and a trailing "=" the Luhn check digit.
_WILDCARDS = {
    "#": "0123456789",
    "^": "23456789",
    "~": "abcdefghijklmnopqrstuvwxyz",
    "&": "0123456789abcdef",
}
# For each PII type: its value formats and the context words that may precede a value.
_PII_TEMPLATES = {
    "email": (
        [
            "~~~~.~~~~~@~~~~~~.com",
            "~~é~~##@~~~~.~~",
            "ñ~~~.##@~~~~#.~~~~~~~.org",
            "o'~~~~@~~~~~.net",
            "~~~~~ [at] ~~~~~~ [dot] com",
            "~~~~(at)~~~~~.~~",
            "~~~.~~~~ at ~~~~~~ dot org",
            "~~~~ @ ~~~~~.edu",
        ],
        ["mail", "e-mail:", "write to", "contact"],
    ),
    "ip": (
        [
            "2###:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&",
            "2###:&&&:&&&&::&&&&:&&&",
            "fe80::&&&&:&&&:&&&&:&&&&",
            "2###:&&&::#",
        ],
        ["IP", "from", "ip address:"],
    ),
    "card": (
        [
            "4##############=",
            "5##############=",
            "6011###########=",
            "37############=",
            "4### #### #### ###=",
            "5###-####-####-###=",
            "4###.####.####.###=",
            "34## ###### ####=",
        ],
        ["card", "Visa", "card number:", "Karte", "carte", "tarjeta"],
    ),
    "phone": (
        [
            "(^##) ^##-####",
            "+1 (^##) ^##-####",
            "1-^##-^##-####",
            "^##-^##-####",
            "^##.^##.####",
            "+## ## #### ####",
            "+## ### #######",
            "0^# #### ####",
            "0^ ## ## ## ##",
            "0^#/########",
            "(0^#) #### ####",
        ],
        ["call", "Tel.", "phone:", "tél", "fax", "mobile"],
    ),
}
# Formats that count as PII only when preceded by a context word.
_AMBIGUOUS_TEMPLATES = {
    "phone": ["^##^######", "^## ### ###"],
    "card": ["^###############"],
}
# Non-PII formats (dates, times, amounts, codes, etc.) and the context words that may precede them.
_HARD_NEGATIVE_TEMPLATES = (
    [
        "20##-0#-1#",
        "20##-0#-1# 1#:##:##",
        "0#.0#.19##",
        "1#/0#/20##",
        "1#:##:##",
        "19##-20##",
        "19## 19## 20## 20##",
        "1# 2# 3# 4#",
        "^# ### ###",
        "^##.###.###",
        "^#.######",
        "^#####",
        "^#######",
        "1#########",
        "^##^######",
        "17###########",
        "978##########",
        "978-#-###-#####-#",
        "^###############",
        "^#################",
        "0.##############",
        "~~-####-####-##",
        "&&::&&&",
        "~~~~@~~~~~~",
        "#@#.##",
        "~~~~~ @ #.##",
        "look at the dot product",
    ],
    [
        "order",
        "invoice",
        "ISBN",
        "serial",
        "tracking",
        "version",
        "total",
        "ref",
        "$",
        "#",
    ],
)
_FILLER_WORDS = ["", "the", "and", "see", "is", "de", "und", "on"]
_SUFFIXES = ["", ".", ", and", " or", " today", "\n"]


def generate_synthetic_examples(
    spark: SparkSession, count: int = EXAMPLE_COUNT
) -> DataFrame:
    """Generate ``count`` deterministic rows of ``text`` and ground-truth ``spans``. About half are hard negatives."""
    specs = [
        *(
            _build_template_spec(kind, formats, context_words + _FILLER_WORDS)
            for kind, (formats, context_words) in _PII_TEMPLATES.items()
        ),
        *(
            _build_template_spec(kind, formats, _PII_TEMPLATES[kind][1])
            for kind, formats in _AMBIGUOUS_TEMPLATES.items()
        ),
        *[
            _build_template_spec(
                None,
                _HARD_NEGATIVE_TEMPLATES[0],
                _HARD_NEGATIVE_TEMPLATES[1] + _FILLER_WORDS,
                [" EUR", " km"],
            )
        ]
        * 7,
    ]
    spec_schema = "struct<kind: string, formats: array<string>, cues: array<string>, endings: array<string>>"
    sampled_specs_df = spark.range(count).select(
        "id",
        _random_choice(nested_literal(specs, f"array<{spec_schema}>"), "setting").alias(
            "s"
        ),
    )
    parts_df = sampled_specs_df.select(
        "s.kind",
        F.concat(_random_choice(F.col("s.cues"), "cue"), F.lit(" ")).alias("before"),
        let(
            _fill_template(_random_choice(F.col("s.formats"), "format")),
            _with_check_digit,
        ).alias("value"),
        _random_choice(F.col("s.endings"), "ending").alias("after"),
    )
    span = F.struct(
        "kind",
        F.length("before").alias("start"),
        F.length(F.concat("before", "value")).alias("end"),
    )
    spans = F.filter(F.array(span), lambda s: s["kind"].isNotNull())
    return parts_df.select(
        F.concat("before", "value", "after").alias("text"), spans.alias("spans")
    )


def _build_template_spec(
    kind: str | None,
    formats: list[str],
    context_words: list[str],
    units: list[str] | None = None,
) -> dict:
    return {
        "kind": kind,
        "formats": formats,
        "cues": context_words,
        "endings": _SUFFIXES + (units or []),
    }


def _random_choice(choices: Column, salt: str | Column) -> Column:
    return choices[F.pmod(F.hash("id", F.lit(salt)), F.size(choices))]


def _fill_template(pattern: Column) -> Column:
    wildcards = nested_literal(
        {wildcard: list(choices) for wildcard, choices in _WILDCARDS.items()},
        "map<string, array<string>>",
    )
    characters = F.transform(
        F.split(pattern, ""),
        lambda char, i: F.coalesce(_random_choice(wildcards[char], i), char),
    )
    return F.array_join(characters, "")


def _with_check_digit(value: Column) -> Column:
    digits = F.regexp_replace(F.translate(value, "=", "0"), "[^0-9]", "")
    return F.replace(
        value, F.lit("="), F.pmod(-luhn_remainder(digits), 10).cast("string")
    )
