"""Finding credentials in texts.

Three patterns catch secrets that announce themselves: assignments to names
such as ``password``, cloud access keys, and long runs of hexadecimal
digits.  Secrets without such a mark give themselves away by looking random.
Every long run of token characters is therefore scanned with a sliding
window, and its Shannon entropy is compared with what the run's character
class reaches at random.  The window's character counts are kept up to date
as it moves -- one character enters, one leaves -- so the cost does not grow
with the window.  Letters alone also make up long names, so they must change
case as names do not.  An allow-list suppresses well-known harmless runs, and
harmless parts such as ``example`` are cut out before the rest is scanned.

Everything runs as built-in column functions inside one pass over the texts.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.spans import labelled, span_list, with_spans

ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"([A-Za-z0-9+/_.=-]+)")
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX_RUN = r"[0-9a-f]{16,}"

MIN_ASSIGNED_CHARS = 12

_TOKEN = "A-Za-z0-9+/_="

# The start of 20 letters or more in which a single small letter stands between
# capitals.  Names written in camel case rarely have that, random letters mostly do.
_MIXED_LETTERS = r"(?<![A-Za-z])(?=[A-Za-z]{20})[A-Za-z]*?[A-Z][a-z][A-Z]"

# Harmless runs: identifiers in UUID form, words and numbers joined into paths or slugs.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    rf"^[-_/=+]*+(?:(?:(?!{_MIXED_LETTERS})[A-Za-z]{{1,30}}+|[0-9]{{1,12}}+)(?:[-_/=+]++|$))++$",
)

# Harmless parts of runs: counting sequences, long repetitions, documented samples.
ALLOWED_PARTS = (r"(?i)0123456789|abcdefghij|(.)\1{7,}+"
                 r"|example|sample|dummy|placeholder|changeme|your_?key")


@dataclass(frozen=True)
class EntropyRule:
    """Bits per character that a window of one character class must reach."""

    members: str
    alphabet: str
    bits: float


@dataclass(frozen=True)
class EntropyScan:
    """The sliding-window scan; the first class whose pattern a run has applies."""

    window: int = 20
    classes: tuple[EntropyRule, ...] = field(default=(
        EntropyRule(r"^[0-9a-fA-F]+$", "0123456789abcdefABCDEF", 3.0),
        EntropyRule("[0-9]",
                    "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-", 3.8),
        EntropyRule(_MIXED_LETTERS, "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-", 3.7),
    ))
    allowed: tuple[str, ...] = ALLOWED
    allowed_parts: str = ALLOWED_PARTS

    @property
    def candidates(self) -> str:
        """Whole runs of token characters, at least a window long."""
        return rf"(?<![{_TOKEN}-])[{_TOKEN}-]{{{self.window},}}+"


def peak_entropy(run: Column, alphabet: str, window: int) -> Column:
    """Highest entropy, in bits per character, of any window of a run.

    With counts ``c`` in a window of ``w`` characters the entropy is
    ``log2 w - sum(c log2 c) / w``.  The fold carries the counts and that sum
    and adjusts both for the character that enters and the one that leaves.
    """
    weights = F.array(F.lit(0.0), *(F.lit(c) * F.log2(F.lit(float(c))) for c in range(1, window + 2)))
    codes = F.transform(F.split(run, "(?<=.)(?=.)"), lambda c: F.instr(F.lit(alphabet), c))
    start = F.struct(F.array_repeat(F.lit(0), len(alphabet) + 1).alias("counts"),
                     F.lit(0.0).alias("total"), F.lit(float("inf")).alias("least"),
                     F.lit(0).alias("seen"))

    def scan(characters: Column) -> Column:
        def move(state: Column, entering: Column) -> Column:
            seen = state["seen"] + 1
            leaving = F.when(seen > window, F.get(characters, seen - window - 1)).otherwise(-1)
            more, fewer = F.get(state["counts"], entering), F.get(state["counts"], leaving)
            total = F.when(entering == leaving, state["total"]).otherwise(
                state["total"] + F.get(weights, more + 1) - F.get(weights, more)
                + F.when(leaving >= 0, F.get(weights, fewer - 1) - F.get(weights, fewer))
                .otherwise(0.0))
            counts = F.transform(state["counts"], lambda n, code: n
                                 + (code == entering).cast("int") - (code == leaving).cast("int"))
            return F.transform(F.array(total), lambda t: F.struct(
                counts.alias("counts"), t.alias("total"),
                F.when(seen >= window, F.least(state["least"], t)).otherwise(state["least"])
                .alias("least"), seen.alias("seen")))[0]

        return F.aggregate(characters, start, move,
                           lambda s: F.log2(F.lit(float(window))) - s["least"] / window)

    return F.transform(F.array(codes), scan)[0]


def looks_random(run: Column, scan: EntropyScan) -> Column:
    """Whether some window outside a run's harmless parts reaches its class's entropy."""
    def harmless(text: Column) -> Column:
        return reduce(Column.__or__, (text.rlike(pattern) for pattern in scan.allowed), F.lit(False))

    def random(part: Column) -> Column:
        verdict = F.lit(False)
        for rule in reversed(scan.classes):
            verdict = F.when(part.rlike(rule.members), peak_entropy(part, rule.alphabet, scan.window)
                             >= rule.bits).otherwise(verdict)
        return F.when((F.length(part) < scan.window) | harmless(part), F.lit(False)).otherwise(verdict)

    return F.when(harmless(run), F.lit(False)).otherwise(
        F.exists(F.split(run, scan.allowed_parts, -1), random))


def find_secrets(docs: DataFrame, scan: EntropyScan = EntropyScan(),
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secrets of every whole text.

    One row per input row: the id; ``secrets``, an array of ``(start, place,
    end, kind)`` in text order with half-open character positions; and
    ``marked``, the same for the pattern kinds alone.  Kinds are ``assign``
    (the whole assignment, when the value has 12 characters or more),
    ``access``, ``hex`` and ``entropy``; spans of different kinds may overlap.
    A null text counts as empty; repeated rows give repeated results; other
    columns are ignored.
    """
    found = with_spans(
        docs.select(F.col(id_column).alias("id"),
                    F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("content")),
        "content", {"assign": ASSIGNMENT, "access": ACCESS_KEY, "hex": HEX_RUN,
                    "entropy": scan.candidates})
    assigned = F.filter("assign", lambda s: F.length(
        F.regexp_extract(s["text"], ASSIGNMENT, 2)) >= MIN_ASSIGNED_CHARS)
    random = F.filter("entropy", lambda s: looks_random(s["text"], scan))
    marked = F.concat(labelled(assigned, "assign", 1), labelled(F.col("access"), "access", 2),
                      labelled(F.col("hex"), "hex", 3))
    return (found.select("id", F.array_sort(marked).alias("marked"),
                         labelled(random, "entropy", 4).alias("random"))
            .select(F.col("id").alias(id_column),
                    F.array_sort(F.concat("marked", "random")).alias("secrets"), "marked"))


def secret_digest(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Counts per pattern kind, a digest of the pattern spans and the list of all spans."""
    def count(kind: str) -> Column:
        return F.size(F.filter("marked", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        id_column, count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"), F.sha2(span_list(F.col("marked")), 256).alias("base_sha256"),
        span_list(F.col("secrets")).alias("spans"))
