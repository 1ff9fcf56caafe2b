"""Personal data in texts: patterns propose spans, checksums confirm them, context words score them.

Emails, IP addresses, payment cards (Luhn), phone numbers and bank accounts (IBAN, mod 97) are found
with SQL expressions alone, so the work stays inside Spark's own execution. Positions count code
points from 0 and their ends are exclusive. Spans of different kinds may overlap.

A null or empty text has no spans; a null text stays null when it is masked. Rows and other columns
are kept as they are; a column whose name clashes with a result is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """How one kind is found. ``may_hold`` and ``is_valid`` are SQL; ``is_valid`` reads ``digits`` or ``value``.

    The patterns are possessive and start where a run starts, which keeps them linear on long runs.
    """

    pattern: str
    may_hold: str
    is_valid: str
    context: str
    score: float


_LUHN = """aggregate(transform(split(reverse({digits}), ''), (d, i) ->
    if(i % 2 = 0, int(d), if(d > '4', 2 * int(d) - 9, 2 * int(d)))), 0, (a, d) -> a + d) % 10 = 0"""
_MOD_97 = """aggregate(split(concat(substring({compact}, 5), left({compact}, 4)), ''), 0L, (a, c) ->
    if(c <= '9', (a * 10 + ascii(c) - 48) % 97, (a * 100 + ascii(c) - 55) % 97)) = 1"""
_DIGITS = "regexp_replace(value, '[^0-9]', '')"

#: Countries by the length of their account numbers (IBAN). The length tells where a number ends when more text follows.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(f"(?:{c.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, c in IBAN_COUNTRIES.items())

RULES = {
    "email": Rule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "contains({text}, '@')", "true", "mail|contact|kontakt|correo|courriel|write to", 0.8,
    ),
    "ip": Rule(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"{text} rlike r'[0-9]\.[0-9]'",
        r"forall(split(value, r'\.'), p -> p rlike '^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$')",
        r"\bip\b|address|host|server|login|adresse|dirección", 0.6,
    ),
    "card": Rule(
        r"[0-9](?:[ -]?[0-9])++", r"{text} rlike r'[0-9](?:[ -]?[0-9]){{12}}'",
        f"length({_DIGITS}) between 13 and 19 and {_LUHN.format(digits=_DIGITS)}",
        r"card|visa|master|amex|credit|karte|carte|tarjeta", 0.7,
    ),
    "phone": Rule(
        r"\+[0-9][ ().0-9-]+[0-9]", "contains({text}, '+')", f"length({_DIGITS}) between 9 and 15",
        r"phone|call|tel|mobile|fax|anruf|appel|llama", 0.6,
    ),
    "iban": Rule(
        rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])",
        r"{text} rlike r'[A-Z]{{2}}[0-9]{{2}} ?[A-Z0-9]'",
        _MOD_97.format(compact="replace(value, ' ', '')"),
        r"iban|account|bank|konto|compte|cuenta", 0.7,
    ),
}

#: A context word within this many characters before a span raises its score by ``CONTEXT_SCORE``.
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.2

_SPAN = "struct<kind:string,start:int,end:int,score:double>"


def _spans(kind: str, rule: Rule, text: str) -> str:
    """Spans of one kind: the texts between the matches give the positions of the matches."""
    pieces = f"arrays_zip(split({text}, r'{rule.pattern}', -1), regexp_extract_all({text}, r'{rule.pattern}', 0))"
    valid = rule.is_valid.replace("value", "x['1']")
    score = f"{rule.score}D + if(right(lower(x['0']), {CONTEXT_CHARS}) rlike r'{rule.context}', {CONTEXT_SCORE}D, 0D)"
    step = f"""named_struct(
        'at', a.at + length(x['0']) + coalesce(length(x['1']), 0),
        'found', if(x['1'] is not null and {valid}, array_append(a.found, named_struct('kind', '{kind}',
            'start', a.at + length(x['0']), 'end', a.at + length(x['0']) + length(x['1']), 'score', {score})), a.found))"""
    start = f"named_struct('at', 0, 'found', cast(array() as array<{_SPAN}>))"
    found = f"aggregate({pieces}, {start}, (a, x) -> {step}, a -> a.found)"
    return f"case when {rule.may_hold.format(text=text)} then {found} else cast(array() as array<{_SPAN}>) end"


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``personal_data``: an array of kind, start, end and score, by kind and then by start."""
    name = f"`{text}`"
    return docs.withColumn("personal_data", F.expr(f"concat({', '.join(_spans(k, r, name) for k, r in RULES.items())})"))


def mask_personal_data(docs: DataFrame, text: str = "text", min_score: float = 0.0) -> DataFrame:
    """Replace every span scored at least ``min_score`` by its kind, as in ``[EMAIL]``; overlapping spans all go."""
    name = f"`{text}`"
    cut = f"""aggregate(
        array_sort(filter(personal_data, s -> s.score >= {min_score}D), (a, b) -> int(sign(a.start - b.start))),
        named_struct('at', 0, 'cuts', cast(array() as array<struct<since:int,start:int,end:int,kind:string>>)),
        (a, s) -> if(s.end <= a.at, a, named_struct('at', s.end, 'cuts', array_append(a.cuts,
            named_struct('since', a.at, 'start', greatest(a.at, s.start), 'end', s.end, 'kind', s.kind)))),
        a -> a.cuts)"""
    masked = f"""concat(
        array_join(transform(__cuts, c -> concat(substring({name}, c.since + 1, c.start - c.since), '[', upper(c.kind), ']')), ''),
        substring({name}, element_at(__cuts, -1).end + 1))"""
    found = find_personal_data(docs, text).withColumn("__cuts", F.expr(f"if(size(personal_data) > 0, {cut}, null)"))
    out = found.withColumn(text, F.expr(f"if(size(__cuts) > 0, {masked}, {name})"))
    return out.select(*docs.columns)


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Spans of personal data in every document, counted by kind and digested for comparison."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    basic = ("email", "ip", "card", "phone")
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    spans = "filter(personal_data, s -> s.kind in ({}))".format(", ".join(f"'{k}'" for k in basic))
    return find_personal_data(docs.withColumn("text", F.coalesce("text", F.lit("")))).select(
        "doc_id",
        *(F.expr(f"cast(size(filter(personal_data, s -> s.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in basic),
        F.sha2(F.expr(listed.format(spans)), 256).alias("base_sha256"),
        F.expr(listed.format("personal_data")).alias("spans"),
    )
