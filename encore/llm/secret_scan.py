"""Find secrets: known forms by pattern, unknown ones by a battery of randomness tests.

A key or token looks like random characters; names and words don't. Every long
run of characters with letters and digits is read in the encoding it seems to
be in. It is a candidate if a chi-squared test of its symbols, a runs test and
a serial-correlation test all find it as random as its encoding allows. Its
p-value compares how likely its characters are in ordinary text, which has
common and rare letters and changes seldom between small letters, capitals and
digits, with how likely they are as random symbols of the encoding. Over all
documents, only so many candidates are reported that the expected share of
false ones stays small. All of it runs as Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import let, stored

# Known forms in the order in which they are listed: pattern, group whose length counts, least length.
FORMS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
RANDOM = "random"
# An equals sign ends a run as padding; an inner one parts a name from its value.
RUN = r"(?<![A-Za-z0-9+/_-])[A-Za-z+/_-]*+[0-9][A-Za-z0-9+/_-]*+(?:=++(?![A-Za-z0-9+/_-]))?+"
SHORTEST = 20
CHANGE_RATE = 0.15
FALSE_SHARE = 0.01
UNLIKELY = 0.001
BINS_PER_NAT, LAST_BIN = 4, 2000
# Symbols of the encodings in value order.
HEX = "0123456789abcdef"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
# How many of 1000 letters of text are a to z, as the mean of English, German, French and Spanish.
LETTERS = [86, 16, 33, 46, 144, 14, 19, 31, 72, 4, 6, 45, 28, 77, 62, 20, 6, 67, 75, 69, 42, 12, 11, 2, 8, 5]
TEXT_SYMBOLS = "abcdefghijklmnopqrstuvwxyz0123456789+/-_"
RARITY = [-math.log(n / sum(LETTERS)) for n in LETTERS] + [math.log(10)] * 10 + [math.log(4)] * 4


def _spans(text: Column, kind: str, order: int, pattern: str, group: int, least: int) -> Column:
    """Leftmost matches of ``pattern`` that don't overlap, as structs; too short ones are dropped afterwards."""
    between, whole = F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.slice(between, F.lit(1), F.size(whole)).alias("gap"), whole.alias("whole"), counted.alias("counted"))
    item = "struct<begin:int,end:int,order:int,kind:string,text:string>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{item}>").alias("found"))

    def add(done: Column, part: Column) -> Column:
        begin = done["at"] + F.length(part["gap"])
        end = begin + F.length(part["whole"])
        span = F.struct(begin.alias("begin"), end.alias("end"), F.lit(order).alias("order"), F.lit(kind).alias("kind"),
                        part["whole"].alias("text"))
        good = F.length(part["counted"]) >= least
        return F.struct(end.alias("at"), F.when(good, F.concat(done["found"], F.array(span))).otherwise(done["found"]).alias("found"))

    return F.when(text.rlike(pattern), F.aggregate(parts, start, add, lambda done: done["found"])).otherwise(
        F.array().cast(f"array<{item}>"))


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal number exceeds ``z``, to about 0.0002."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _symbols(run: Column) -> Column:
    """The symbols of the encoding that ``run`` seems to have."""
    return F.when(run.rlike("^([0-9a-f]+|[0-9A-F]+)$"), HEX).when(run.rlike("^[A-Z2-7]+$"), BASE32).otherwise(BASE64)


def _characters(run: Column) -> Column:
    """The characters of an ASCII run as an array, which is read by position at no cost, however long the run."""
    return F.split(run, "")


def _pairs(items: Column) -> Column:
    """Every item of an array beside the next one."""
    return F.zip_with(F.slice(items, F.lit(1), F.size(items) - 1), F.slice(items, F.lit(2), F.size(items) - 1),
                      lambda a, b: F.struct(a.alias("a"), b.alias("b")))


def _randomness(run: Column) -> Column:
    """The smallest p-value of the three tests that ``run`` is uniformly random in the encoding it seems to have."""
    def test(symbols: Column) -> Column:
        plain = F.when(symbols == HEX, F.lower(run)).otherwise(F.translate(run, "-_", "+/"))
        return let(plain, lambda plain: _uniformity(plain, symbols))
    return let(_symbols(run), test)


def _uniformity(plain: Column, symbols: Column) -> Column:
    size, n = F.length(symbols).cast("double"), F.length(plain).cast("double")
    squares = F.aggregate(_characters(symbols), F.lit(0.0), lambda total, c: total + F.pow(
        n - F.length(F.replace(plain, c, F.lit(""))), F.lit(2.0)))
    codes = F.transform(_characters(plain), lambda c: F.instr(symbols, c) - 1)
    middle = (size - 1) / 2

    def sums(codes: Column) -> Column:
        ones = F.size(F.filter(codes, lambda c: 2 * c >= size)).cast("double")
        return let(_pairs(codes), lambda pairs: F.struct(
            ones.alias("ones"), (1 + F.size(F.filter(pairs, lambda x: (2 * x["a"] >= size) != (2 * x["b"] >= size)))).alias("runs"),
            F.aggregate(pairs, F.lit(0.0), lambda total, x: total + (x["a"] - middle) * (x["b"] - middle)).alias("serial"),
            size.alias("size"), n.alias("n"), squares.alias("squares")))
    return let(let(codes, sums), _least_p_value)


def _least_p_value(x: Column) -> Column:
    size, n, free = x["size"], x["n"], x["size"] - 1
    chi = F.greatest(x["squares"] * size / n - n, F.lit(0.0))
    chi_z = (F.pow(chi / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
    both = 2 * x["ones"] * (n - x["ones"])
    runs_z = F.abs(x["runs"] - both / n - 1) / F.sqrt(F.greatest(both * (both - n) / (n * n * (n - 1)), F.lit(1e-9)))
    serial_z = F.abs(x["serial"]) / ((size * size - 1) / 12 * F.sqrt(n - 1))
    return F.least(_upper_tail(chi_z), 2 * _upper_tail(runs_z), 2 * _upper_tail(serial_z))


def _surprise(run: Column) -> Column:
    """Minus log of a bound on the chance that text looks so much more like random symbols than like text.

    Under any model of text, its likelihood falls behind that of random symbols
    by a factor x with a chance of at most 1 / x; three encodings are tried.
    """
    kinds = F.translate(run, "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_",
                        "A" * 26 + "a" * 26 + "0" * 10 + "+" * 4)
    n = F.length(run)
    changes = F.size(F.filter(_pairs(_characters(kinds)), lambda x: x["a"] != x["b"]))
    rarity = F.aggregate(_characters(F.lower(run)), F.lit(0.0), lambda total, c: (
        total + F.element_at(F.lit(RARITY), F.instr(F.lit(TEXT_SYMBOLS), c))))
    in_text = rarity - changes * math.log(CHANGE_RATE / 3) - (n - 1 - changes) * math.log(1 - CHANGE_RATE)
    return F.greatest(F.lit(0.0), in_text - n * F.log(F.length(_symbols(run)).cast("double")) - math.log(3))


def _least_surprise(candidates: DataFrame) -> float:
    """The surprise from which on at most ``FALSE_SHARE`` of the reported candidates are expected to be false.

    Candidates are counted in bins, so at most ``LAST_BIN + 1`` rows reach the driver.
    """
    bins = candidates.groupBy(F.least(F.floor(F.col("surprise") * BINS_PER_NAT), F.lit(LAST_BIN)).alias("bin")).count().collect()
    tested, reported, least = sum(r["count"] for r in bins), 0, math.inf
    for r in sorted(bins, key=lambda r: -r["bin"]):
        reported += r["count"]
        if tested * math.exp(-r["bin"] / BINS_PER_NAT) <= FALSE_SHARE * reported:
            least = r["bin"] / BINS_PER_NAT
    return least


def find_secrets(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None, into: str = "secrets") -> DataFrame:
    """``keep`` columns (all by default) and ``into``: the secrets of each text, sorted by begin and kind.

    A secret has ``begin``, ``end`` (characters, end exclusive) and ``kind``:
    ``assign`` (a value given to a password, secret, token or key), ``access``
    (a cloud access key), ``hex`` (32 or more hexadecimal digits) or
    ``random``, which never overlaps one of the others. Null texts have none.
    One row for each input row.
    """
    keep = docs.columns if keep is None else keep
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = F.concat(*[_spans(text, kind, order, *form) for order, (kind, form) in enumerate(FORMS.items())])
    runs = F.filter(_spans(text, RANDOM, len(FORMS), RUN, 0, SHORTEST), lambda s: s["text"].rlike("[A-Za-z]"))
    found = docs.select(*keep, known.alias("_known"), runs.alias("_runs"))
    tested = F.transform(F.filter("_runs", lambda r: ~F.exists("_known", lambda k: (
        k["begin"] < r["end"]) & (r["begin"] < k["end"]))), lambda r: F.struct(
            r["begin"].alias("begin"), r["end"].alias("end"), r["order"].alias("order"), r["kind"].alias("kind"),
            let(F.rtrim(r["text"], F.lit("=")), lambda run: F.when(
                _randomness(run) >= UNLIKELY, _surprise(run)).otherwise(0.0)).alias("surprise")))
    found = stored(found.select(*keep, F.transform("_known", lambda k: F.struct(
        k["begin"].alias("begin"), k["end"].alias("end"), k["order"].alias("order"), k["kind"].alias("kind"))).alias("_known"),
        tested.alias("_runs")))
    least = _least_surprise(found.select(F.explode("_runs.surprise").alias("surprise")))
    added = F.transform(F.filter("_runs", lambda r: r["surprise"] >= least), lambda r: F.struct(
        r["begin"].alias("begin"), r["end"].alias("end"), r["order"].alias("order"), r["kind"].alias("kind")))
    listed = F.transform(F.array_sort(F.concat("_known", added)),
                         lambda s: F.struct(s["begin"].alias("begin"), s["end"].alias("end"), s["kind"].alias("kind")))
    return found.select(*keep, listed.alias(into))


def list_spans(spans: Column) -> Column:
    """Spans as text: ``kind:begin:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")


def without_secrets(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every run of overlapping secrets replaced by ``mark``; null stays null."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(done: Column, s: Column) -> Column:
        own = F.concat(done["out"], F.substring(text, done["at"] + 1, s["begin"] - done["at"]), F.lit(mark))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(
            (s["begin"] >= done["at"]), own).otherwise(done["out"]).alias("out"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, add, lambda done: F.concat(
        done["out"], F.substring(text, done["at"] + 1, F.length(text)))))
