"""Finding personal data in texts: exact formats, and what looks like them.

Exact rules find e-mail addresses, IP addresses, payment-card numbers and
international phone numbers.  People also write these in ways no rule
accepts: a phone number without its ``+``, an address with ``(at)``.  For
those, generous patterns propose candidates and boosted trees score each by
its format and the words around it.

The trees learn from the texts themselves.  A candidate that an exact rule
accepts is a positive example, one with evidence against it (a failed
checksum, a wrong number of digits) a negative one.  Those that only lack the
mark are what the trees are there to find, so they count as neither.  The
features leave out the very marks the rules check (the ``+``, the ``@``,
checksums, number ranges).  What the trees learn is therefore how such data
looks, and that carries over to spans which lack the mark.  They learn from all
examples: those with the same features are one row that weighs as many as they
are.  Trees fitted without a part of the examples score that part.  These
scores say from which one a candidate counts: the lowest one above even odds at
which the wanted share of the accepted examples is right.

The fitted trees become a plain column expression, so candidates are scored
where they are found, in the same pass over the texts as the exact rules.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.spans import labelled, span_list, with_spans
from basketry.session import scratch_path

# The exact formats.  Possessive repeats and the test for the start of a run
# find the same matches as the plain patterns but stay linear on long runs:
#   email  [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
#   ip     [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
#   card   [0-9]([ -]?[0-9])+
#   phone  \+[0-9][ ().0-9-]+[0-9]
_LOCAL = "A-Za-z0-9._%+-"
EMAIL = rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

# The generous ones: four digits or more with marks between them, and
# anything like an address, its signs written out or not.
NUMBER_LIKE = r"(?<![0-9])[0-9](?:[\x20().-]{0,2}+[0-9]){3,}+"
ADDRESS_LIKE = (rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++\x20?(?:@|[\[(](?i:at)[\])])\x20?[A-Za-z0-9-]++"
                r"(?:(?:\.|\x20?[\[(](?i:dot)[\])]\x20?)[A-Za-z0-9-]++)*+")

#: Parts of the examples, each scored by trees fitted on the others.
FOLDS = 4

CUES = r"(?i)(phone|tel|call|fax|mobile|cell|card|visa|credit|host|mail|contact|write)\W{0,12}$"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def is_ip(text: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return text.rlike(rf"^{part}(?:\.{part}){{3}}$")


def is_card(text: Column) -> Column:
    """13 to 19 digits with a valid Luhn checksum."""
    digits = _digits(text)
    return F.when(F.length(digits).between(13, 19),
                  F.call_function("luhn_check", digits)).otherwise(False)


def is_phone(text: Column) -> Column:
    return text.startswith("+") & F.length(_digits(text)).between(9, 15)


def _refuted_number(c: Column) -> Column:
    """Evidence that a number no rule accepts is no personal data, marked or not.

    With 9 to 15 digits it can be a phone number without its ``+``, unless it
    is an IP address with a part over 255, begins with a date or runs on into
    letters other than those of an extension.
    """
    text = c["text"]
    return (~F.length(_digits(text)).between(9, 15)
            | text.rlike(r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$")
            | text.rlike(r"^(?:19|20)[0-9]{2}([.-])(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12][0-9]|3[01])(?![0-9])")
            | c["after"].rlike(r"^(?!(?i:x|ext)[.\x20]*[0-9])[A-Za-z]"))


def _refuted_address(c: Column) -> Column:
    """Whether what follows the at sign is a single word and so no domain."""
    return c["text"].rlike(r"(?:@|[\[(](?i:at)[\])])\x20?[A-Za-z0-9-]+$")


@dataclass(frozen=True)
class CandidateModel:
    """How the trees are fitted and when a candidate counts."""

    #: About how many different examples one task goes through at most while the
    #: trees learn; more examples make more tasks.
    max_examples: int = 20_000
    trees: int = 10
    depth: int = 3
    learning_rate: float = 0.3
    #: Share of accepted candidates that must be right, and how many there must be.
    precision: float = 0.98
    min_accepted: int = 30


def _features(c: Column) -> Column:
    """Format and context of a candidate, without the marks that the rules check."""
    text = c["text"]
    before = F.regexp_replace(F.right(c["before"], F.lit(32)), r"\+$", "")

    def count(characters: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{characters}]", ""))

    groups = F.transform(F.split(text, "[^A-Za-z0-9]+"), F.length)
    values = [F.length(text), count("0-9"), count("A-Za-z"), count(r"\x20"), count("-"),
              count("()"), F.size(groups), groups[0], F.element_at(groups, -1),
              F.array_max(groups), before.rlike(CUES), before.rlike("[A-Za-z0-9]$"),
              F.left(c["after"], F.lit(1)).rlike("[A-Za-z0-9]")]
    return F.array(*(v.cast("double") for v in values))


def _with_candidates(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Exact spans and scored-to-be candidates ``(start, end, features, exact, refuted)`` per text."""
    found = with_spans(
        docs.select(F.col(id_column).alias("id"),
                    F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("content")),
        "content", {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE,
                    "number": NUMBER_LIKE, "address": ADDRESS_LIKE})

    def number(c: Column) -> Column:
        text = c["text"]
        return is_ip(text) | (F.length(_digits(text)).between(9, 15) & c["before"].endswith("+")) \
            | (text.rlike(rf"^{CARD}$") & is_card(text))

    def candidates(name: str, exact, refuted) -> Column:
        return F.transform(name, lambda c: F.struct(
            c["start"].alias("start"), c["end"].alias("end"), _features(c).alias("features"),
            exact(c).alias("exact"), refuted(c).alias("refuted")))

    return found.select(
        "id", "email", F.filter("ip", lambda s: is_ip(s["text"])).alias("ip"),
        F.filter("card", lambda s: is_card(s["text"])).alias("card"),
        F.filter("phone", lambda s: is_phone(s["text"])).alias("phone"),
        F.concat(candidates("number", number, _refuted_number), candidates(
            "address", lambda c: c["text"].rlike(rf"^{EMAIL}$"), _refuted_address)).alias("candidates"))


def _tree_score(node, features: Column) -> Column:
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(F.get(features, F.lit(split.featureIndex())) <= float(split.threshold()),
                  _tree_score(node.leftChild(), features)).otherwise(
                      _tree_score(node.rightChild(), features))


class CandidateScorer:
    """Fitted trees as a column expression, with the score from which a candidate counts."""

    def __init__(self, model, threshold: float):
        self._roots = [tree._call_java("rootNode") for tree in model.trees]
        self._weights = model.treeWeights
        self.threshold = threshold

    def score(self, features: Column) -> Column:
        total = F.lit(0.0)
        for weight, root in zip(self._weights, self._roots):
            total = total + F.lit(float(weight)) * _tree_score(root, features)
        return total


def _examples(candidates: DataFrame) -> DataFrame:
    """``features, label, fold, weight`` of all examples, equal ones as one row with their number.

    Written to the shared scratch folder, as every fit reads them.
    """
    spark = candidates.sparkSession
    path = scratch_path(spark, "candidate-examples")
    # The outer form: else Spark works out the array twice, to drop empty ones first.
    (candidates.select("id", F.explode_outer("candidates").alias("c"))
     .filter("c.exact OR c.refuted")
     .groupBy(F.col("c.features").alias("features"), F.col("c.exact").cast("double").alias("label"),
              F.pmod(F.xxhash64("id", "c.start", "c.end"), F.lit(FOLDS)).alias("fold"))
     .agg(F.count("*").cast("double").alias("weight")).write.parquet(path))
    return spark.read.parquet(path)


def fit_candidate_scorer(candidates: DataFrame, settings: CandidateModel) -> CandidateScorer | None:
    """Fit and calibrate on all examples; None where the texts teach nothing.

    ``candidates`` is what :func:`_with_candidates` returns.
    """
    known = _examples(candidates)
    sorts = {label: (rows, weight) for label, rows, weight in known.groupBy("label").agg(
        F.count("*"), F.sum("weight")).collect()}  # one row per sort
    if len(sorts) < 2 or sorts[1.0][1] < settings.precision * settings.min_accepted:
        return None
    different = sum(rows for rows, _ in sorts.values())
    examples = (known.withColumn("vector", array_to_vector("features"))
                .repartition(different // settings.max_examples + 1))
    # Spark looks for places to split at among ``maxBins`` squared rows, so these are all.
    trees = GBTClassifier(featuresCol="vector", labelCol="label", weightCol="weight", maxIter=settings.trees,
                          maxDepth=settings.depth, stepSize=settings.learning_rate, seed=7,
                          maxBins=max(32, math.isqrt(different) + 1))
    steps = defaultdict(lambda: (0.0, 0.0))
    for fold in range(FOLDS):
        scorer = CandidateScorer(trees.fit(examples.filter(F.col("fold") != fold)), float("inf"))
        scored = (examples.filter(F.col("fold") == fold)
                  .groupBy(F.floor(scorer.score(F.col("features")) * 20).alias("step"))
                  .agg(F.sum("weight"), F.sum(F.col("weight") * F.col("label"))))
        for step, *sums in scored.collect():  # one row per twentieth of a score point
            steps[step] = tuple(map(sum, zip(steps[step], sums)))
    scorer = CandidateScorer(trees.fit(examples), float("inf"))
    accepted, right = 0.0, 0.0
    for step in sorted((s for s in steps if s >= 0), reverse=True):
        accepted, right = map(sum, zip((accepted, right), steps[step]))
        if accepted >= settings.min_accepted and right >= settings.precision * accepted:
            scorer.threshold = step / 20
    return scorer if scorer.threshold < float("inf") else None


def find_personal_data(docs: DataFrame, settings: CandidateModel = CandidateModel(),
                       id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data in every whole text.

    One row per input row: the id; ``exact``, an array of ``(start, place, end,
    kind)`` for ``email``, ``ip``, ``card`` and ``phone`` by kind, then start;
    and ``likely``, the same for candidates that the trees accept though no rule
    does, and that nothing speaks against.  Positions are half-open and count characters; spans of different kinds
    may overlap.  A null text counts as empty; repeated rows give repeated
    results; other columns are ignored.  Where the texts hold too few
    examples of both sorts, ``likely`` is empty.
    """
    found = _with_candidates(docs, id_column, text_column)
    scorer = fit_candidate_scorer(found, settings)
    likely = F.filter("candidates", lambda c: F.lit(False) if scorer is None else
                      ~c["exact"] & ~c["refuted"] & (scorer.score(c["features"]) >= scorer.threshold))
    kinds = ("email", "ip", "card", "phone")
    return found.select(
        F.col("id").alias(id_column),
        F.concat(*(labelled(F.col(k), k, i) for i, k in enumerate(kinds, 1))).alias("exact"),
        F.array_sort(labelled(likely, "likely", 5)).alias("likely"))


def personal_data_digest(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Counts per exact kind, a digest of the exact spans and the list of all spans."""
    def count(kind: str) -> Column:
        return F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        id_column, *(count(k).alias(f"n_{k}") for k in ("email", "ip", "card", "phone")),
        F.sha2(span_list(F.col("exact")), 256).alias("base_sha256"),
        span_list(F.concat("exact", "likely")).alias("spans"))
