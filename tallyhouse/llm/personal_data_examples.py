"""Synthetic training data for bootstrapping the PII tagger when no annotated texts are available.

All values are randomly generated from templates, not taken from real people. They are surrounded by
random filler words so that the tagger learns their shapes and the context words that precede them.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.identifiers import is_card
from tallyhouse.session import create_metadata_df

EXAMPLE_SCHEMA = "text string, spans array<struct<kind string, start int, end int>>"

# Templates for each PII kind. «» delimit the PII span, (a|b) is a random choice and ⟨⟩ are literal
# parentheses. {3d} samples three characters from alphabet d below; {word}, {Word} and {card} are
# randomly generated.
PII_TEMPLATES = {
    "name": (
        "(Mr.|Mrs.|Ms.|Dr.|Mr|Mrs|Herr|Frau|Madame|Monsieur|Señor|Señora) «{Word}(| {Word})»",
        "(My name is|my name is|Name:|name:|Dear|signed by|Regards,) «{Word} {Word}»",
    ),
    "address": (
        "(|lives at |address: )«({2d}|{3d}|{4d}) {Word}(| {Word}) (Street|Road|Avenue|Lane|Drive)»",
    ),
    "phone": (
        "(|call |phone: |Tel. )«⟨{3d}⟩ {3d}-{4d}»",
        "(|call |phone: |fax )«{3d}-{3d}-{4d}»",
        "(call|phone:|Phone:|tel:|Tel.|mobile) «({3d}.{3d}.{4d}|{3d} {3d} {4d}|{4d} {7d}|{10d})»",
        "«+{1d} ⟨{3d}⟩ {3d}-{4d}»",
        "«+{2d} ({2d} {4d} {4d}|{3d} {7d})»",
    ),
    "email": (
        "«{word}(|.{word}|{2d}|.{2d})@{word}(|{1d}.{word}).(com|org|net)»",
        "«{word}(|.{word}) ([at] {word} [dot]|⟨at⟩ {word} ⟨dot⟩) (com|org|net)»",
    ),
    "card": (
        "(|card |{3d}-{4d} |{2d}.{3d}.{2d}.{3d} )«{card}»(| {2d}/{2d}| {3d}.{2d}.{3d}.{2d})",
    ),
    "national_id": ("(|SSN |SSN: |social security number )«{3d}-{2d}-{4d}»",),
    "account": (
        "(|IBAN |IBAN: |account )«{2A}{2d}({18d}|{4A}{14d})»",
        "(|IBAN |IBAN: |account )«{2A}{2d} {4d} {4d} {4d} {4d} {2d}»",
    ),
    "secret": (
        "(password|Password|passwd|pwd|secret|token|api_key)(=|: | = )«({1d}{7m}|{1d}{17x})»",
        '(password|secret|token|api_key)(=|: | = )"«({1d}{11m}|{32x}|{40x})»"',
        "(password|secret|token)=«({18x}|{24m})»",
        "«(AKIA{16U}|ghp_{36m}|sk-{32m})»",
    ),
}
# Hard negatives: text that resembles PII but is not.
NON_PII_TEMPLATES = (
    "(|in |since |page |No. |#|$)({1d}|{2d}|{3d}|{4d}|{6d})(|%|.{2d}|,{3d})",
    "(Version|version|v) {1d}(|.{1d}|.{2d}.{1d})",
    "({4d}-{2d}-{2d}|{2d}/{2d}/{4d}|{2d}.{2d}.{4d}|{2d}:{2d}|{4d}-{4d}|⟨{4d}⟩|[{2d}])",
    "(|order |ISBN |id=|ref: )({8d}|{10d}|{13d}|{16d}|{3A}-{7d}|{3d}-{1d}-{4d}-{4d}-{1d})",
    "({4d} {4d} {4d} {4d}|{4d}-{4d}-{4d}-{4d}|{2d} {3d} {2d} {4d}|{1d} + {2d} = {2d})",
    "({2d}|{3d}).({1d}|{3d}).({2d}|{3d}).({2d}|{3d})",
    "(|commit |sha1 |checksum: |md5=)({8x}|{32x}|{40x}|{word}{2d}|{2A}{3d})",
    "(|the |by |is |of |at ){Word}(| {Word}| {Word} {Word}| {Word} {Word} {Word})",
    "(|the )({3A}|{8A}|{20A}) {Word}(| {Word})",
    "({2d}|{4d}) {Word}(| {Word})",
    "(the|a|your) (password|token|secret|name|account|phone) (is|of|and) {word}",
    "{Word} {Word} {Word} {Word}(| {Word} {Word} {Word})",
    "(@{word}|https://{word}.org/{word}/{4d})",
)
_ALPHABETS = {
    "d": string.digits,
    "x": "0123456789abcdef",
    "A": string.ascii_uppercase,
    "U": string.ascii_uppercase + "234567",
    "m": string.ascii_letters + string.digits,
}
_COMMON_WORDS = "the of and to in is at by for it a on de la en que der die und".split()


def generate_synthetic_examples(spark: SparkSession, count: int = 3000) -> DataFrame:
    """Deterministically generate ``count`` short texts with ``spans``. Half contain no PII."""
    rng = random.Random(0)
    pii_templates = [
        (kind, template)
        for kind, templates in PII_TEMPLATES.items()
        for template in templates
    ]
    rows = []
    for i in range(count):
        kind, template = (
            rng.choice(pii_templates)
            if i % 2
            else (None, rng.choice(NON_PII_TEMPLATES))
        )
        suffix = rng.choice(["", "", "", ",", "."])
        annotated = f"{_random_filler(rng)} {_fill_template(template, rng)}{suffix} {_random_filler(rng)}".strip()
        spans = [
            {"kind": kind, "start": annotated.find("«"), "end": annotated.find("»") - 1}
        ]
        rows.append((re.sub("[«»]", "", annotated), spans if kind else []))
    return create_metadata_df(spark, rows, EXAMPLE_SCHEMA)


def _fill_template(template: str, rng: random.Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[2] == "card":
            prefix = _fill_template("{15d}", rng)
            return next(
                prefix + digit for digit in string.digits if is_card(prefix + digit)
            )
        if not match[1]:
            return (
                _random_word(rng).capitalize()
                if match[2] == "Word"
                else _random_word(rng)
            )
        return "".join(rng.choices(_ALPHABETS[match[2]], k=int(match[1])))

    variant = re.sub(
        r"\(([^()]*)\)", lambda match: rng.choice(match[1].split("|")), template
    )
    return (
        re.sub(r"\{(\d*)(\w+)\}", fill_placeholder, variant)
        .replace("⟨", "(")
        .replace("⟩", ")")
    )


def _random_word(rng: random.Random) -> str:
    return "".join(
        rng.choices(string.ascii_lowercase, k=rng.choice([2, 3, 4, 5, 6, 7, 9, 14]))
    )


def _random_filler(rng: random.Random) -> str:
    """Generate filler that mimics web text, including repeated words and stray punctuation."""
    words = []
    for _ in range(rng.choice([0, 2, 3, 5])):
        word = rng.choice(_COMMON_WORDS) if rng.random() < 0.35 else _random_word(rng)
        word = rng.choices([word, word.capitalize(), word.upper()], [17, 2, 1])[0]
        if words and words[-1].endswith("."):
            word = word.capitalize()
        punctuation = rng.choice(string.punctuation) * rng.randint(1, 3)
        words += [word] * rng.choices([0, 2, 9], [30, 1, 1])[0]
        words.append(word + rng.choices(["", ",", ".", punctuation], [20, 2, 4, 3])[0])
    return " ".join(words)
