"""Secret scan in built-in functions: known credential formats and high-entropy strings.

Credential formats are regular expressions.  Other candidates are runs of 20
or more token characters that mix letters and digits; the Shannon entropy of
a window sliding over each candidate decides, with one limit for each
character class.  A smaller alphabet repeats characters sooner, so its limit
is lower.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: kind, pattern, and the shortest accepted match (for assign: of the assigned value)
FORMATS = (("assign", ASSIGN, 6), ("access", "AKIA[A-Z0-9]+", 20), ("hex", "[0-9a-f]+", 24))
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: an unbroken key inside a candidate such as id=KEY or path/KEY
RUN = "[A-Za-z0-9]{20,}"
#: Character class, its pattern, and the entropy in bits from which a window counts as random: the 1% quantile of
#: random strings of 20 characters of the class, rounded down; with separators more, as paths and titles of plain
#: words reach 3.7.  The first class that fits holds.
CLASSES = (("hex", "^[0-9a-fA-F]+$", 2.9), ("base32", "^([A-Z2-7]+|[a-z2-7]+)=*$", 3.34),
           ("single case", "^([A-Z0-9]+|[a-z0-9]+)$", 3.4), ("mixed case", "^[A-Za-z0-9]+$", 3.64),
           ("separated", "^[A-Za-z0-9+/_=-]+$", 3.8))
#: well-known harmless values: placeholders, documentation samples and UUIDs
ALLOWED = (r"(?i)example|sample|placeholder|changeme|dummy|x{6}|0{8}|12345678|abcdefgh"
           r"|^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")
#: Parts of a long string that share 19 characters with the next one, so that every window lies in one of them.
PARTS = r"(?=(.{1,219})).{1,200}"
#: running totals are taken over lists of this length, then over the lists
LIST = 256


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    return F.element_at(F.transform(F.array(value), then), 1)


def _plain_words(s: Column) -> Column:
    """Whether a candidate is a path or slug of plain words and numbers: no letter stands next to a digit."""
    return s.rlike("^[A-Za-z0-9]") & ~s.rlike("[A-Za-z][0-9]|[0-9][A-Za-z]")


def totals_before(values: Column) -> Column:
    """For each number of an array the sum of those before it."""
    def running(numbers: Column, start: Column) -> Column:
        first = F.struct(start.cast("long").alias("at"), F.array().cast("array<long>").alias("all"))
        return F.aggregate(numbers, first, lambda a, n: F.struct((a["at"] + n).alias("at"), F.concat(a["all"], F.array(a["at"])).alias("all")), lambda a: a["all"])

    lists = F.transform(F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(LIST)), lambda k: F.slice(values, k, LIST))
    total = lambda numbers: F.aggregate(numbers, F.lit(0).cast("long"), lambda a, n: a + n)
    long_one = _let(lists, lambda x: _let(running(F.transform(x, total), F.lit(0)), lambda at: F.flatten(F.transform(x, lambda own, k: running(own, F.get(at, k))))))
    return F.when(F.size(values) <= LIST, running(values, F.lit(0))).otherwise(long_one)


def pattern_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as structs (start, end, found), in code points, end exclusive.

    The pieces between the matches and the matches themselves alternate, so
    their lengths add up to the positions.
    """
    def places(found: Column, between: Column) -> Column:
        sizes = F.transform(found, lambda x, k: (F.length(F.get(between, k)) + F.length(x)).cast("long"))

        def span(x: Column, k: Column, before: Column) -> Column:
            begin = (F.get(before, k) + F.length(F.get(between, k))).cast("int")
            return F.struct(begin.alias("start"), (begin + F.length(x)).alias("end"), x.alias("found"))

        return _let(totals_before(sizes), lambda before: F.transform(found, lambda x, k: span(x, k, before)))

    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                lambda found: _let(F.split(text, pattern, -1), lambda between: places(found, between)))


def window_entropy(s: Column) -> Column:
    """Highest Shannon entropy, in bits, of any window of 20 characters of ``s``."""
    return F.array_max(F.transform(F.regexp_extract_all(s, F.lit(PARTS), F.lit(1)), _part_entropy))


def _part_entropy(s: Column) -> Column:
    """The same for a short string.

    Sliding by one character changes two counts, so the sum of n * log2(n)
    over the window's characters is updated by two terms and never redone.
    """
    weight = lambda n: F.when(n > 1, n * F.log2(n)).otherwise(0.0)
    count = lambda part, c: (F.length(part) - F.length(F.replace(part, c, F.lit("")))).cast("double")

    def step(a: Column, i: Column) -> Column:
        inside = F.substring(s, F.greatest(i - WINDOW, F.lit(1)), F.least(i - 1, F.lit(WINDOW)))
        full = i > WINDOW
        leaving, rest = F.substring(inside, F.lit(1), F.lit(1)), F.when(full, F.substring(inside, F.lit(2), F.lit(WINDOW))).otherwise(inside)
        n_out, n_in = count(inside, leaving), count(rest, F.substring(s, i, F.lit(1)))
        total = a["total"] + weight(n_in + 1) - weight(n_in) - F.when(full, weight(n_out) - weight(n_out - 1)).otherwise(0.0)
        return _let(total, lambda t: F.struct(
            t.alias("total"), F.when(i >= WINDOW, F.greatest(a["best"], F.log2(F.lit(float(WINDOW))) - t / WINDOW)).otherwise(a["best"]).alias("best")))

    start = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    return F.aggregate(F.sequence(F.lit(1), F.length(s)), start, step, lambda a: a["best"])


def _accepted(kind: str, least: int) -> Callable[[Column], Column]:
    value = (lambda found: F.regexp_extract(found, ASSIGN, 2)) if kind == "assign" else (lambda found: found)
    return lambda x: F.length(value(x["found"])) >= least


def _named(spans: Column, rank: int, kind: str) -> Column:
    return F.transform(spans, lambda x: F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end"),
                                                 F.lit(kind).alias("kind"), x["found"].alias("found")))


SPANS = "array<struct<start:int,rank:int,end:int,kind:string,found:string>>"


def format_spans(text: Column) -> Column:
    """Spans of the known credential formats, by start and then kind."""
    gates = {"assign": text.rlike(ASSIGN), "access": text.contains("AKIA"), "hex": text.rlike("[0-9a-f]{24}")}
    parts = [F.when(gates[kind], _named(F.filter(pattern_spans(text, pattern), _accepted(kind, least)), rank, kind))
             .otherwise(F.array().cast(SPANS)) for rank, (kind, pattern, least) in enumerate(FORMATS)]
    return F.sort_array(F.concat(*parts))


def entropy_spans(text: Column, known: Column) -> Column:
    """Candidates of high entropy that the allow-list does not name and no known span overlaps."""
    mixed = lambda s: s.rlike("[0-9]") & s.rlike("[A-Za-z]")

    def dense(s: Column) -> Column:
        limit = F.coalesce(*[F.when(s.rlike(pattern), least) for _, pattern, least in CLASSES])
        return F.when(mixed(s), window_entropy(s) >= limit).otherwise(False)

    def random(x: Column) -> Column:
        s = x["found"]
        parts = F.array_distinct(F.concat(F.array(s), F.regexp_extract_all(s, F.lit(RUN), F.lit(0))))
        return F.when(mixed(s) & ~_plain_words(s) & ~s.rlike(ALLOWED), F.exists(parts, dense)).otherwise(False)

    free = lambda x: ~F.exists(known, lambda k: (k["start"] < x["end"]) & (x["start"] < k["end"]))
    found = F.filter(F.filter(pattern_spans(text, CANDIDATE), random), free)
    return F.when(text.rlike("[0-9]") & text.rlike(CANDIDATE), _named(found, len(FORMATS), "entropy")).otherwise(F.array().cast(SPANS))


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, known, added): spans of known formats and of further high-entropy strings.

    Spans are structs (start, rank, end, kind, found) in code points.  Null
    and empty texts have none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    both = _let(format_spans(text), lambda known: F.struct(known.alias("known"), entropy_spans(text, known).alias("added")))
    return docs.select("doc_id", both.alias("s")).select("doc_id", "s.known", "s.added")
