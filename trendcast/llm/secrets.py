"""Find credentials: by their form, and by how random their characters are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendcast.llm.columns import let, running
from trendcast.session import ensure_rdd_checkpoint_dir

# Kind and pattern. The base kinds are reported wherever they match.
ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED = 12
BASE_KINDS = [("assign", ASSIGNED), ("access", "AKIA[A-Z0-9]{14,}"), ("hex", "[0-9a-f]{16,}")]
# A run of 20 or more encoding characters with both a digit and a letter.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[0-9+/_-]*+[A-Za-z])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}+={0,2}"

UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
# Encodings from the narrowest on: name, characters of the whole token, alphabet.
ENCODINGS = [
    ("hex", "^(?:[0-9a-f]+|[0-9A-F]+)$", DIGITS + "abcdef"),
    ("base32", "^[A-Z2-7]+=*$", UPPER + "234567"),
    ("base36", "^(?:[0-9a-z]+|[0-9A-Z]+)$", DIGITS + LOWER),
    ("base64", "^[A-Za-z0-9+/_-]+=*$", UPPER + LOWER + DIGITS + "+/"),
]
FALSE_DISCOVERY = 0.01
# Parts of names in program code, such as "get", "User" or "value", and the share of
# a mixed token that they fill if it is a name. Random ones rarely reach half of it.
NAME_PART = "[A-Z]?[a-z]{3,}"
NAME_SHARE = 0.6


def _matches(text: Column, pattern: str) -> Column:
    """Start, end (in characters) and text of every match, from the gaps between them."""
    nothing = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def placed(found: Column) -> Column:
        pairs = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("gap"), found.alias("value"))
        ends = running(F.transform(pairs, lambda x: F.length(x["gap"]) + F.length(x["value"])), F.lit(0), lambda a, b: a + b)
        return F.zip_with(ends, found, lambda end, value: F.struct((end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) == 0, nothing).otherwise(placed(found)))


def _spans(text: Column, kind: str, pattern: str) -> Column:
    found = _matches(text, pattern)
    if kind == "assign":
        found = F.filter(found, lambda x: F.length(F.regexp_extract(x["value"], ASSIGNED, 1)) >= MIN_ASSIGNED)
    return F.transform(found, lambda x: F.struct(x["start"].alias("start"), F.lit([k for k, _ in BASE_KINDS].index(kind)).alias("order"), x["end"].alias("end"), F.lit(kind).alias("kind")))


def _normal_tail(z: Column) -> Column:
    """Chance that a standard normal variable exceeds ``z``, by the logistic approximation."""
    z = F.greatest(F.least(z, F.lit(8.0)), F.lit(-8.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def randomness(token: Column, alphabet: str) -> Column:
    """Chance that uniformly random characters look as orderly as ``token``, from three tests.

    Chi-squared: are all symbols about equally frequent? Runs: do symbols of the
    upper and lower half of the alphabet alternate as often as they should?
    Serial correlation: does a symbol say anything about the next one? The three
    deviations are squared and added.
    """
    k, half = len(alphabet), len(alphabet) // 2
    n = F.length(token).cast("double")

    def battery(at: Column) -> Column:
        squares = F.aggregate(F.array_distinct(at), F.lit(0.0), lambda sum, x: sum + F.pow(F.size(F.filter(at, lambda y: y == x)), F.lit(2)))
        uniform = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        next_to = F.arrays_zip(F.slice(at, 1, F.size(at) - 1).alias("a"), F.slice(at, 2, F.size(at) - 1).alias("b"))
        high = F.size(F.filter(at, lambda x: x > half)).cast("double")
        changes = F.size(F.filter(next_to, lambda x: (x["a"] > half) != (x["b"] > half)))
        expected = 2 * high * (n - high) / n
        spread = F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(0.25)))
        runs = (changes - expected) / spread
        mean = (k + 1) / 2
        product = F.aggregate(next_to, F.lit(0.0), lambda sum, x: sum + (x["a"] - mean) * (x["b"] - mean))
        serial = product / ((k * k - 1) / 12) / F.sqrt(n - 1)
        total = F.pow(F.greatest(uniform, F.lit(0.0)), F.lit(2)) + F.pow(runs, F.lit(2)) + F.pow(serial, F.lit(2))
        # Three squared normal deviations, brought back to one by their cube root.
        return let((F.pow(total / 3, F.lit(1 / 3)) - (1 - 2 / 27)) / (2 / 27) ** 0.5, _normal_tail)

    return let(F.transform(F.split(token, ""), lambda c: F.instr(F.lit(alphabet), c)), battery)


def _is_name(token: Column) -> Column:
    """Whether a token with upper-case letters or punctuation is made of word-like parts."""
    letters = F.length(F.regexp_replace(token, "[^A-Za-z0-9]", ""))
    rest = F.length(F.regexp_replace(F.regexp_replace(token, NAME_PART, ""), "[^A-Za-z0-9]", ""))
    return ~token.rlike(ENCODINGS[2][1]) & (rest <= (1 - NAME_SHARE) * letters)


def _free(found: Column, base: Column) -> Column:
    """Those of ``found`` that overlap no base span. Both are sorted by start.

    A span is free if all base spans that start before its end also end before its
    start. One pass over both, ordered by those two positions, tells the latest such end.
    """
    ends = F.transform(base, lambda b: F.struct(b["start"].alias("at"), F.lit(1).alias("order"), b["end"].alias("end"), F.lit(None).cast("int").alias("k")))
    asked = F.transform(found, lambda x, k: F.struct(x["end"].alias("at"), F.lit(0).alias("order"), F.lit(0).alias("end"), k.alias("k")))

    def judged(events: Column) -> Column:
        latest = running(F.transform(events, lambda e: e["end"]), F.lit(0), lambda a, b: F.greatest(a, b))
        answers = F.filter(F.zip_with(events, latest, lambda e, end: F.struct(e["k"].alias("k"), end.alias("end"))), lambda e: e["k"].isNotNull())
        return F.filter(F.zip_with(found, answers, lambda x, e: F.when(e["end"] <= x["start"], x)), lambda x: x.isNotNull())

    return F.when((F.size(base) == 0) | (F.size(found) == 0), found).otherwise(let(F.sort_array(F.concat(ends, asked)), judged))


def _candidates(text: Column) -> Column:
    """Runs of encoding characters with the encoding they fit, and the chance from ``randomness``."""

    def judged(x: Column) -> Column:
        token = F.translate(F.rtrim(x["value"], F.lit("=")), "-_", "+/")
        name, chance = F.lit(None).cast("string"), F.lit(None).cast("double")
        for encoding, fits, alphabet in reversed(ENCODINGS):
            own = F.lower(token) if alphabet[0] == "0" else token
            name = F.when(x["value"].rlike(fits), encoding).otherwise(name)
            chance = F.when(x["value"].rlike(fits), randomness(own, alphabet)).otherwise(chance)
        band = F.least(F.floor(F.log2(F.length(token)) * 2), F.lit(24))
        return F.struct(x["start"].alias("start"), x["end"].alias("end"), name.alias("encoding"), band.cast("int").alias("band"), chance.alias("chance"))

    return F.transform(F.filter(_matches(text, CANDIDATE), lambda x: ~_is_name(x["value"])), judged)


def _thresholds(candidates: DataFrame, false_discovery: float) -> dict[str, float]:
    """For each encoding and band of lengths, the chance up to which a token counts as text.

    Benjamini and Hochberg's rule on a histogram of the chances: of the tokens
    that are ruled out in a band, at most the given share are random. A
    band's limit follows its own tokens, since short ones betray less. The
    histogram has at most 4 encodings x 25 bands x 225 steps.
    """
    step = F.least(F.floor(-8 * F.log(F.greatest("chance", F.lit(1e-12)))), F.lit(224))
    histogram: dict[str, dict[int, int]] = {}
    for name, at, n in candidates.groupBy(F.concat_ws(":", "encoding", "band").alias("name"), step.alias("step")).count().collect():
        histogram.setdefault(name, {})[at] = n
    limits = {}
    for name, counts in histogram.items():
        total, below = sum(counts.values()), 0
        for at in sorted(counts, reverse=True):
            below += counts[at]
            if 2.718281828 ** (-at / 8) <= false_discovery * below / total:
                limits[name] = 2.718281828 ** (-at / 8)
    return limits


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", false_discovery: float = FALSE_DISCOVERY) -> DataFrame:
    """Spans of likely credentials in each text.

    Returns ``doc_id`` and ``spans``, sorted by start: ``start`` and ``end`` in
    characters, and ``kind``. The base kinds are values assigned to names like
    "password" (``assign``), access key ids (``access``) and long hexadecimal runs
    (``hex``). Besides these, a run of encoding characters is a secret
    (``random``) unless the randomness tests rule it out, it reads like a name in
    program code, or it overlaps a base span.

    Null and empty texts have no spans; repeated rows get the same ones. Only
    spans are stored between the two steps, and no text is shuffled.
    """
    ensure_rdd_checkpoint_dir(docs.sparkSession)
    own = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    base = F.sort_array(F.concat(*[_spans(own, kind, pattern) for kind, pattern in BASE_KINDS]))
    scanned = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), base.alias("base"), _candidates(own).alias("candidates")).checkpoint()
    limits = _thresholds(scanned.select(F.explode("candidates").alias("x")).select("x.*"), false_discovery)
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]) if limits else F.lit(None).cast("map<string,double>")

    def secret(x: Column) -> Column:
        return x["chance"] > F.coalesce(limit[F.concat_ws(":", x["encoding"], x["band"])], F.lit(0.0))

    more = F.transform(let(F.filter("candidates", secret), lambda found: _free(found, F.col("base"))), lambda x: F.struct(x["start"].alias("start"), F.lit(len(BASE_KINDS)).alias("order"), x["end"].alias("end"), F.lit("random").alias("kind")))
    spans = F.transform(F.sort_array(F.concat("base", more)), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind")))
    return scanned.select("doc_id", spans.alias("spans"))
