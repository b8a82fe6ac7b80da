"""Secrets in texts: known formats, and strings too random to be words.

Known formats are found by pattern. Beyond them, every long run of key characters is a candidate. A
window slides over it, and the Shannon entropy inside the window is kept up to date from the counts
of the two characters that enter and leave. Windows above the limit of their own character class are
reported, so a key is held to its own limit whatever name it is joined to. Samples such as an alphabet
excuse themselves only: what stands before and after them is judged apart.
"""

from __future__ import annotations

from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

#: Known formats: name, pattern, the group that is measured, and its least number of characters.
FORMATS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
RANDOM = "random"
KINDS = (*(name for name, *_ in FORMATS), RANDOM)
WINDOW = 20
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
#: Character classes of windows and the least entropy, in bits a character, that counts as random.
CLASSES = ((r"^[0-9a-f]+$", 3.0), (r"^[0-9A-F]+$", 3.0), (r"^[A-Z0-9]+$", 3.5), (r"", 3.8))
#: Samples and the alphabet, and the parts of a candidate between them.
SAMPLE = r"(?i:abcdefghijklm(?:nopqrstuvwxyz)?|0123456789|example|placeholder)"
PART = rf"{SAMPLE}|((?:(?!{SAMPLE})[A-Za-z0-9+/_-])++)"
NUMBER = r"^[0-9]+$"
#: Parts that are harmless: digits only, and UUIDs.
ALLOWED = (NUMBER, r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$")
#: What no words have that are joined by signs, short numbers among them.
UNLIKE_WORDS = r"[A-Za-z][0-9]|[0-9][A-Za-z]|^[0-9]|[0-9]{5}"
SPAN = "array<struct<start:int,kind:int,end:int>>"


def _located(text: Column, pattern: str, group: int, least: int) -> Column:
    """Matches whose ``group`` has ``least`` characters: ``(start, end, found)``, in code points.

    Spark gives the matches and the text between them, but no places; these follow from the lengths.
    """
    expression = F.lit(pattern)
    matches = F.zip_with(F.regexp_extract_all(text, expression, F.lit(0)),
                         F.regexp_extract_all(text, expression, F.lit(group)),
                         lambda whole, part: F.struct(whole.alias("whole"), part.alias("part")))
    pieces = F.zip_with(F.split(text, pattern, -1), matches,
                        lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    nothing = F.array().cast("array<struct<start:int,end:int,found:string>>")

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]["whole"]), F.lit(0))
        found = F.array(F.struct(start.alias("start"), end.alias("end"), piece["match"]["whole"].alias("found")))
        return F.struct(end.alias("at"), F.when(F.length(piece["match"]["part"]) >= least, F.concat(state["spans"], found))
                        .otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(nothing)


def _weight(count: Column) -> Column:
    """A character's part of the entropy sum, from its count in the window."""
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(0.0)


def random_part(candidate: Column, window: int = WINDOW) -> Column:
    """First and last character, end exclusive, covered by windows above their entropy limits; null if none.

    The entropy of a window of w characters is log2(w) minus the sum of c log2(c) / w over its
    character counts c. One step changes two counts, and only their parts of the sum. It also changes how many
    characters lie outside each class. The work is in proportion to the candidate's length.
    """
    def most_weight(limit: float) -> float:
        return window * (log2(window) - limit) + 1e-9

    classes = CLASSES[:-1]
    characters = F.transform(F.regexp_extract_all(candidate, F.lit("."), F.lit(0)), lambda c: F.struct(
        F.instr(F.lit(ALPHABET), c).alias("number"),
        *[(~c.rlike(pattern)).cast("int").alias(f"outside{k}") for k, (pattern, _) in enumerate(classes)]))
    nobody = F.struct(F.lit(0).alias("number"), *[F.lit(0).alias(f"outside{k}") for k in range(len(classes))])
    moves = F.zip_with(characters, F.slice(F.concat(F.array_repeat(nobody, window), characters), F.lit(1), F.length(candidate)),
                       lambda enters, leaves: F.struct(enters.alias("enters"), leaves.alias("leaves")))

    def state_of(counts: Column, weight: Column, outside: list[Column], first: Column, last: Column, at: Column) -> Column:
        return F.struct(counts.alias("counts"), weight.alias("weight"), *[c.alias(f"outside{k}") for k, c in enumerate(outside)],
                        first.alias("first"), last.alias("last"), at.alias("at"))

    def step(state: Column, move: Column) -> Column:
        enters, leaves = move["enters"]["number"], move["leaves"]["number"]
        gained = F.get(state["counts"], enters)
        lost = F.when(leaves > 0, F.get(state["counts"], leaves)).otherwise(0)
        weight = state["weight"] + F.when(enters == leaves, 0.0).otherwise(
            _weight(gained + 1) - _weight(gained) + _weight(lost - 1) - _weight(lost))
        counts = F.transform(state["counts"], lambda count, i: count + (i == enters).cast("int")
                             - ((i == leaves) & (i > 0)).cast("int"))
        outside = [state[c] + move["enters"][c] - move["leaves"][c] for c in (f"outside{k}" for k in range(len(classes)))]
        return state_of(counts, weight, outside, state["first"], state["last"], state["at"] + 1)

    def noted(state: Column) -> Column:
        most = reduce(lambda rest, k: F.when(state[f"outside{k}"] == 0, most_weight(classes[k][1])).otherwise(rest),
                      reversed(range(len(classes))), F.lit(most_weight(CLASSES[-1][1])))
        hit = (state["at"] >= window) & (state["weight"] <= most)
        return state_of(state["counts"], state["weight"], [state[f"outside{k}"] for k in range(len(classes))],
                        F.when(hit, F.coalesce(state["first"], state["at"] - window)).otherwise(state["first"]),
                        F.when(hit, state["at"]).otherwise(state["last"]), state["at"])

    start = state_of(F.array_repeat(F.lit(0), len(ALPHABET) + 1), F.lit(0.0), [F.lit(0)] * len(classes),
                     F.lit(None).cast("int"), F.lit(None).cast("int"), F.lit(0))
    # every move comes twice: first the counts change, then comes the verdict on them
    steps = F.flatten(F.transform(moves, lambda move: F.array(
        F.struct(F.lit(True).alias("moves"), move.alias("move")), F.struct(F.lit(False).alias("moves"), move.alias("move")))))
    return F.aggregate(steps, start, lambda s, x: F.when(x["moves"], step(s, x["move"])).otherwise(noted(s)),
                       lambda s: F.when(s["last"].isNotNull(), F.struct(s["first"].alias("first"), s["last"].alias("last"))))


def secret_spans(text: Column) -> Column:
    """All spans found in a text, by start and kind, as ``(start, kind, end)`` in code points.

    ``kind`` is a place in ``KINDS``. Spans of different kinds may overlap. A null text has none.
    """
    text = F.coalesce(text, F.lit(""))
    def of_kind(kind: int, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))

    found = [of_kind(kind, _located(text, pattern, group, least))
             for kind, (_, pattern, group, least) in enumerate(FORMATS)]
    allowed = lambda found: reduce(lambda a, b: a | b, (found.rlike(p) for p in ALLOWED), ~found.rlike(UNLIKE_WORDS))
    parts = F.flatten(F.transform(_located(text, CANDIDATE, 0, WINDOW), lambda c: F.transform(
        _located(c["found"], PART, 1, WINDOW),
        lambda p: F.struct((c["start"] + p["start"]).alias("start"), p["found"].alias("found")))))
    judged = F.transform(F.filter(parts, lambda s: ~allowed(s["found"])), lambda s: F.struct(
        s["start"].alias("start"), s["found"].alias("found"), random_part(s["found"]).alias("part")))
    # a long number joined to a name is no more random than one that stands alone
    secret = F.filter(judged, lambda s: s["part"].isNotNull() & ~F.substring(
        s["found"], s["part"]["first"] + 1, s["part"]["last"] - s["part"]["first"]).rlike(NUMBER))
    found.append(F.transform(secret, lambda s: F.struct(
        (s["start"] + s["part"]["first"]).alias("start"), F.lit(len(FORMATS)).alias("kind"),
        (s["start"] + s["part"]["last"]).alias("end"))))
    return F.array_sort(F.concat(*[f.cast(SPAN) for f in found]))


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace every secret in ``text`` by ``mask``; overlapping secrets share one.

    All other columns and all rows stay as they are; a null text stays null.
    """
    def step(state: Column, span: Column) -> Column:
        kept = F.substring(F.col("doc.text"), state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(
            span["start"] >= state["at"], F.concat(state["out"], kept, F.lit(mask))).otherwise(state["out"]).alias("out"))

    text = F.col("doc.text")
    masked = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                         lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    scanned = docs.select(F.struct("*").alias("doc"), secret_spans(F.col("text")).alias("spans"))
    return scanned.select(*[F.when(F.size("spans") > 0, masked).otherwise(text).alias(c) if c == "text"
                            else F.col("doc").getField(c).alias(c) for c in docs.columns])


def document_secrets_job(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts per known format, their digest, and all spans."""
    kinds = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    scanned = read_table(spark, base, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return scanned.select(
        "doc_id", *[count(k).alias(f"n_{name}") for k, (name, *_) in enumerate(FORMATS)],
        F.sha2(listed(F.filter("found", lambda s: s["kind"] < len(FORMATS))), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))
