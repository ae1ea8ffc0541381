"""Personal data in texts, judged by weak supervision.

Patterns propose spans: four kinds that always count, and wider ones that need
judgement.  Labelers vote on each proposal with yes, no or nothing: its form,
a gazetteer of endings and prefixes that occur in real data of its kind, the
words in front of it, and whether it stands among other personal data.
Expectation-maximisation over the counts of all vote patterns estimates how
reliable each labeler is and how likely each pattern is personal data.  A
logistic classifier of the span's kind, length and votes is trained on those
likelihoods and decides on the wider proposals.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from escrowcast.llm.corpus import documents
from escrowcast.llm.spans import count_of, listed, with_spans

# Patterns first look at the next character, which rules out most places at once.
# A run of characters starts behind another character or where the last match ended;
# saying so keeps the search linear in long runs without changing what matches.
_EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?=[0-9])(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BASE = {"email": _EMAIL, "ip": _IP, "card": _CARD, "phone": _PHONE}
WIDER = {
    "local_phone": r"(?=[(0-9])(?<![0-9A-Za-z+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])",
    "iban": r"(?=[A-Z]{2}[0-9])(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?![A-Za-z0-9])",
}
KINDS = [*BASE, *WIDER]
_NEEDS = {"email": "@", "ip": ".", "phone": "+"}

# What a well-formed span of each kind looks like.
FORM = {
    "email": r"^[A-Za-z0-9][^@]*@[A-Za-z0-9][^@]*\.[A-Za-z]{2,}$",
    "ip": r"^[1-9]", "card": r"^[3-6]", "phone": r"^\+[1-9]",
    "local_phone": r"^(\([2-9][0-9]{2}\) |[2-9][0-9]{2}([ .-]))[2-9][0-9]{2}[ .-][0-9]{4}$",
    "iban": r"^[A-Z]{2}[0-9]{2}[A-Z0-9 ]+$",
}
# Gazetteer: common mail domains, calling codes, card issuers, area codes of toll-free lines, countries with IBANs.
GAZETTEER = {
    "email": r"\.(com|org|net|edu|gov|info|de|fr|es|it|nl|uk|eu)$",
    "phone": r"^\+(1|7|20|27|3[0-469]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "card": r"^(4|5[1-5]|34|37|6011|65)",
    "local_phone": r"^\(?(800|833|844|855|866|877|888)",
    "iban": r"^(AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|IE|IT|NL|NO|PL|PT|SE)",
}
# Words in front of a span that speak for and against personal data.
FOR_WORDS = r"(?i)\b(tel|phone|call|fax|mobile|mail|contact|write|reach|card|iban|account|address|ip)\b"
AGAINST_WORDS = r"(?i)\b(version|isbn|issn|order|invoice|part|serial|page|article|no|nr)\b"
LABELERS = ("form", "gazetteer", "context", "company")
_NEAR = 200  # characters within which spans keep company


def _passes(span: Column) -> Column:
    """The checks behind the patterns: parts of an address up to 255, digits of cards and phones."""
    part_ok = F.forall(F.split(span["value"], r"\."), lambda p: F.coalesce(
        F.when(F.length(F.ltrim(p, F.lit("0"))) <= 3,
               F.when(F.ltrim(p, F.lit("0")) == "", 0).otherwise(F.ltrim(p, F.lit("0")).try_cast("int")) <= 255),
        F.lit(False)))
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    turned = F.reverse(digits)
    doubled = lambda i: F.substring(turned, i + 1, F.lit(1)).cast("int") * (1 + i % 2)
    luhn = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0),
                       lambda total, i: total + doubled(i) - F.when(doubled(i) > 9, 9).otherwise(0))
    return (F.when(span["kind"] == "ip", part_ok)
            .when(span["kind"] == "card", F.when(F.length(digits).between(13, 19), luhn % 10 == 0).otherwise(False))
            .when(span["kind"] == "phone", F.length(digits).between(9, 15)).otherwise(True))


def _matches(span: Column, patterns: dict[str, str]) -> Column:
    """1 or 0 as the span has its kind's pattern; -1 if the kind has none."""
    vote = F.lit(-1)
    for kind, pattern in patterns.items():
        vote = F.when(span["kind"] == kind, F.rlike(span["value"], F.lit(pattern)).cast("int")).otherwise(vote)
    return vote


def _judged(span: Column, others: Column) -> Column:
    """The span with the votes of all labelers."""
    beside = F.exists(others, lambda o: (o["start"] != span["start"]) & (F.abs(o["start"] - span["start"]) <= _NEAR))
    context = (F.when(F.rlike(span["before"], F.lit(FOR_WORDS)), 1)
               .when(F.rlike(span["before"], F.lit(AGAINST_WORDS)), 0).otherwise(-1))
    return F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                    F.least(F.length(span["value"]), F.lit(40)).alias("size"),
                    _matches(span, FORM).alias("form"), _matches(span, GAZETTEER).alias("gazetteer"),
                    context.alias("context"), F.when(beside, 1).otherwise(-1).alias("company"))


def propose(docs: DataFrame) -> DataFrame:
    """Add to ``docs`` the column ``_proposed``: spans of all kinds with their votes, by kind, then start.

    Wider proposals that overlap a base span are left out.
    """
    found = docs.withColumn("_text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    for kind, pattern in (BASE | WIDER).items():
        found = with_spans(found, f"_{kind}", kind, pattern, text="_text", needs=_NEEDS.get(kind, ""))
    base = F.filter(F.concat(*[F.col(f"_{k}") for k in BASE]), _passes)
    apart = F.filter(F.concat(*[F.col(f"_{k}") for k in WIDER]), lambda w: ~F.exists(
        "_base", lambda b: (b["start"] < w["end"]) & (w["start"] < b["end"])))
    return (found.withColumn("_base", base).withColumn("_wider", apart)
            .withColumn("_proposed", F.when(F.size("_base") + F.size("_wider") > 0,
                        F.transform(F.concat("_base", "_wider"), lambda s: _judged(s, F.col("_base")))))
            .drop("_text", "_base", "_wider", *[f"_{k}" for k in KINDS]))


@dataclass(frozen=True)
class SpanClassifier:
    """Weights of the classifier's features, and each labeler's share of right votes on real and on other spans."""
    weights: tuple[float, ...]
    reliability: dict[str, tuple[float, float]]

    def accepts(self, span: Column) -> Column:
        terms = zip(self.weights, _features(lambda name: span[name], lambda c: c.cast("double"), F.lit(1.0)))
        total = F.lit(0.0)
        for weight, term in terms:
            total = total + weight * term
        return total >= 0


def _features(value, number, one) -> list:
    """Kind, length and votes of a span as numbers, for columns and for arrays alike."""
    return [one, number(value("size")) / 40, *[number(value("kind") == k) for k in KINDS],
            *[number(value(labeler) == vote) for labeler in LABELERS for vote in (0, 1)]]


def estimate(votes: np.ndarray, n: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns (-1, 0, 1) with counts ``n``.

    Returns the likelihood that each pattern is personal data and, for each
    labeler, how often it votes yes on such spans and on others.
    """
    cast, yes = votes >= 0, votes == 1
    truth = np.clip((yes.sum(axis=1) + 1) / (cast.sum(axis=1) + 1.5), 0.05, 0.95)
    says_yes = np.zeros((2, votes.shape[1]))
    for _ in range(rounds):
        for k, share in enumerate((truth * n, (1 - truth) * n)):
            prior = 4 * (0.8 if k == 0 else 0.3)
            says_yes[k] = ((share[:, None] * yes).sum(axis=0) + prior) / ((share[:, None] * cast).sum(axis=0) + 4)
        rate = ((truth * n).sum() + 1) / (n.sum() + 2)
        log = np.where(cast, np.where(yes, np.log(says_yes)[:, None], np.log1p(-says_yes)[:, None]), 0).sum(axis=2)
        truth = 1 / (1 + np.exp(np.clip(log[1] - log[0] + np.log((1 - rate) / rate), -30, 30)))
    return truth, says_yes


def fit(proposed: DataFrame) -> SpanClassifier:
    """Fit on the proposals of all documents (the result of ``propose``).

    Only counts of equal patterns of kind, length and votes reach the driver;
    their number is bounded by the values these take.  Without proposals every
    wider span would be accepted, and there is none.
    """
    names = ["kind", "size", *LABELERS]
    rows = (proposed.select(F.explode("_proposed").alias("s")).groupBy(*[F.col("s")[c].alias(c) for c in names])
            .agg(F.count("*").alias("n")).orderBy(*names).collect())
    columns = {c: np.array([r[c] for r in rows]) for c in names}
    n = np.array([r["n"] for r in rows], float)
    if not rows:
        return SpanClassifier((0.0,), {})
    truth, says_yes = estimate(np.stack([columns[v] for v in LABELERS], axis=1), n)
    x = np.stack(_features(columns.get, lambda c: c.astype(float), np.ones(len(n))), axis=1)
    weights, share = np.zeros(x.shape[1]), n / n.sum()
    for _ in range(25):
        guess = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (share * (truth - guess)) - 1e-4 * weights
        bend = (x * (share * guess * (1 - guess))[:, None]).T @ x + 1e-4 * np.eye(len(weights))
        weights = weights + np.linalg.solve(bend, slope)
    return SpanClassifier(tuple(weights.tolist()), {v: (float(says_yes[0, i]), float(1 - says_yes[1, i]))
                                                    for i, v in enumerate(LABELERS)})


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add to ``docs`` (``text`` and any columns) the column ``personal``: spans with ``kind``, ``start``, ``end``.

    Spans are listed by kind, then start; ends are exclusive, places count
    code points.  Spans of the base kinds always stay, wider ones if the
    classifier accepts them.  Null and empty texts have no spans; repeated
    rows are treated one by one; no rows give no rows; an input column ``personal`` is replaced.
    The proposals are stored once, with the columns of ``docs``, for fitting and deciding alike.
    """
    return _decided(propose(docs).checkpoint())


def _decided(proposed: DataFrame) -> DataFrame:
    """Replace the stored column ``_proposed`` by the spans that count, as the column ``personal``."""
    classifier = fit(proposed)
    kept = F.filter("_proposed", lambda s: s["kind"].isin(*BASE) | classifier.accepts(s))
    short = F.transform(kept, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    none = F.array().cast("array<struct<kind: string, start: int, end: int>>")
    return proposed.withColumn("personal", F.coalesce(short, none)).drop("_proposed")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of the column ``personal`` replaced by its kind in angle brackets in ``text``.

    Spans that overlap are replaced together, under the kind of the first.
    """
    ordered = F.array_sort(F.transform("personal", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    pieces = """
        aggregate(_spans, named_struct('at', 0, 'out', cast(array() as array<string>)),
            (s, p) -> if(p.start < s.at, named_struct('at', greatest(s.at, p.`end`), 'out', s.out),
                named_struct('at', p.`end`, 'out', concat(s.out,
                    array(substring(text, s.at + 1, p.start - s.at), concat('<', p.kind, '>'))))),
            s -> concat(array_join(s.out, ''), substring(text, s.at + 1)))"""
    return (docs.withColumn("_spans", ordered)
            .withColumn("text", F.when(F.size("_spans") > 0, F.expr(pieces)).otherwise(F.col("text"))).drop("_spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, with a checksum of the places of the base kinds."""
    found = (_decided(propose(documents(spark, data_dir)).drop("text").checkpoint())
             .withColumn("base", F.filter("personal", lambda s: s["kind"].isin(*BASE))))
    return found.select("doc_id", *[count_of("base", k) for k in BASE], F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed("personal").alias("spans"))
