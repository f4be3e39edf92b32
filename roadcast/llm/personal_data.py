"""Find personal data in texts: by its form, and by the words that such data follows.

E-mail addresses, IP addresses, card and phone numbers are found by patterns. Each
find teaches the two words before it. A context that mostly precedes finds of one
kind also vouches for other identifiers behind it, such as local phone numbers, and
those for further contexts. All of it is column expressions, joins and aggregations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.llm.tables import read_table
from roadcast.session import materialize, work_path

#: Kinds in the order of their names in results. Runs are possessive and start where a
#: run starts (or the last match ended), so that no text takes more than linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS]
#: Other words that could identify someone: at least four digits or letters with digits at
#: their end. Groups of digits may have single blanks between them, as in 020 7946 0958,
#: but not before an e-mail or IP address.
BLANK = r"(?<=[0-9)])\x20(?=\(?[0-9])(?![^\s@]*+@|[0-9]++(?:\.[0-9]++){3})"
IDENTIFIER = rf"(?<!\S)[A-Za-z(]{{0,8}}+[0-9](?:[0-9A-Za-z()./-]|{BLANK}){{3,30}}(?<=[0-9])(?![0-9A-Za-z])"
#: The two words before a find; they have no digits.
CONTEXT = r"(?<!\S)([^\s0-9]+)\s+([^\s0-9]+)\s+$"
#: Distinct finds of a context, and share of one kind among them, from which it vouches.
LEAST_FINDS, LEAST_SHARE = 5, 0.8

FIND = "struct<start:int,end:int,value:string,before:string>"
#: Adding to a list or text copies it, so long ones are put together from groups of this size.
GROUP = 256
DIGITS = "regexp_replace(x.value, '[^0-9]', '')"
LUHN = f"""
    aggregate(
        sequence(1, length({DIGITS})), 0,
        (s, i) -> s + case when i % 2 = 1 then int(substr(reverse({DIGITS}), i, 1))
            else int(substr('0246813579', int(substr(reverse({DIGITS}), i, 1)) + 1, 1)) end
    ) % 10 = 0
"""
VALID = {
    "email": "true",
    "ip": (
        "coalesce(forall(split(x.value, '[.]'), "
        "p -> length(trim(leading '0' from p)) <= 3 and try_cast(right(p, 3) as int) <= 255), false)"
    ),
    "card": f"case when length({DIGITS}) between 12 and 19 then {LUHN} else false end",
    "phone": f"length({DIGITS}) between 9 and 15",
}


def _sql(pattern: str) -> str:
    return pattern.replace("\\", "\\\\").replace("'", "\\'")


def _gather(items: Column, empty: Column, step: Callable, common: Callable = lambda at, few: F.lit(0)) -> Column:
    """What ``step`` adds for each item, from left to right, joined: a struct of ``at`` and ``out``.

    ``step(at, item, shared)`` gives the next place and what to add behind ``out``. ``shared`` is
    the value of ``common(at, few)``, worked out once for each group of items.
    """
    def result(at: Column, out: Column) -> Column:
        return F.struct(at.alias("at"), out.alias("out"))

    def group(done: Column, few: Column) -> Column:
        def one(so_far: Column, item: Column, shared: Column) -> Column:
            at, more = step(so_far["at"], item, shared)
            return result(at, F.concat(so_far["out"], more))

        first = F.struct(done["at"].alias("at"), common(done["at"], few).alias("value"))
        own = F.transform(F.array(first), lambda s: F.aggregate(few, result(s["at"], empty), lambda a, x: one(a, x, s)))
        return F.aggregate(own, done, lambda before, now: result(now["at"], F.concat(before["out"], now["out"])))

    def whole(every: Column) -> Column:
        last = F.floor((F.size(every) - 1) / GROUP).cast("int")
        groups = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(every, i * GROUP + 1, F.lit(GROUP)))
        return F.aggregate(groups, result(F.lit(0), empty), group)

    return F.transform(F.array(items), whole)[0]


def _with_places(docs: DataFrame, name: str, pattern: str) -> DataFrame:
    """Add ``name``: every match in ``text`` with its place in code points and what stands before it."""
    values = docs.withColumn("_values", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    none = F.array().cast(f"array<{FIND}>")

    def place(at: Column, x: Column, _: Column) -> tuple[Column, Column]:
        start = at + F.length(x["gap"])
        end = start + F.length(x["value"])
        find = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"), F.right(x["gap"], F.lit(80)).alias("before"))
        return end, F.array(find)

    pairs = F.zip_with("_values", F.split("text", pattern, -1), lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
    places = _gather(F.filter(pairs, lambda x: x["value"].isNotNull()), none, place)["out"]
    return values.withColumn(name, F.when(F.size("_values") > 0, places).otherwise(none)).drop("_values")


def find_by_form(docs: DataFrame) -> DataFrame:
    """``docs`` (with a column ``text``) plus ``email``, ``ip``, ``card``, ``phone`` and ``other`` identifiers."""
    out = docs.withColumn("text", F.coalesce("text", F.lit("")))
    for kind, pattern in PATTERNS.items():
        out = _with_places(out, kind, pattern).withColumn(kind, F.expr(f"filter({kind}, x -> {VALID[kind]})"))
    known = " or ".join(f"(x.value rlike '{_sql(p)}' and {VALID[k]})" for k, p in PATTERNS.items())
    return _with_places(out, "other", IDENTIFIER).withColumn("other", F.expr(f"filter(other, x -> not ({known}))"))


def learned_identifiers(finds: DataFrame) -> DataFrame:
    """``context``, ``value`` and ``kind`` of other identifiers that stand where one kind of data usually does.

    ``finds`` has ``context``, ``value`` and ``kind`` (null for other identifiers). A
    value is taken behind contexts that vouch for its kind, unless most of its places are
    behind others. The finds of a context are the values known by their form and those
    taken by their places elsewhere. Values that stand elsewhere and aren't taken there
    speak against it; values that stand nowhere else say nothing. A context vouches if
    its finds agree and are not outweighed; such contexts are added until none is new.
    """
    spark = finds.sparkSession
    known = [F.max((F.col("kind") == k).cast("double")).alias(k) for k in KINDS]
    pairs = finds.groupBy("context", "value").agg(F.count("*").alias("n"), F.count("kind").alias("seeds"), *known)
    pairs = materialize(pairs.na.fill(0.0, KINDS), work_path(spark, "personal_data"))
    others = pairs.where("seeds = 0").select("context", "value", "n")
    others = others.join(others.groupBy("value").agg(F.sum("n").alias("total")), "value")
    others = materialize(others, work_path(spark, "personal_data"))
    # The more of a value's places are elsewhere, the more its doubt weighs.
    weight = 1 - F.col("n") / F.col("total")
    doubt = others.groupBy("context").agg(F.sum(weight).alias("doubt"))
    known = pairs.where("seeds > 0").select("context", *KINDS, F.lit(0.0).alias("cleared"))
    vouching = others.where("false").select("context", F.lit("").alias("kind"))
    places = [F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(k) for k in KINDS]
    every, best = sum(F.col(k) for k in KINDS), F.greatest(*KINDS)
    kind = F.coalesce(*[F.when(F.col(k) == best, F.lit(k)) for k in KINDS])
    while True:
        behind = others.join(vouching, "context")
        support = materialize(behind.groupBy("value").agg(*places), work_path(spark, "personal_data"))
        here = {k: F.when(F.col("kind") == k, F.col("n")).otherwise(0) for k in KINDS}
        taken = [(2 * (F.col(k) - here[k]) >= F.col("total") - F.col("n")).cast("double").alias(k) for k in KINDS]
        learned = others.where("n < total").join(support, "value").join(vouching, "context", "left")
        learned = learned.select("context", weight.alias("weight"), *taken).select("context", *KINDS, (F.col("weight") * best).alias("cleared"))
        counts = known.unionByName(learned).groupBy("context").agg(*[F.sum(k).alias(k) for k in [*KINDS, "cleared"]])
        sure = (every >= LEAST_FINDS) & (best >= LEAST_SHARE * every)
        new = counts.where(sure).join(doubt, "context").where(F.round(best + F.col("cleared") - F.col("doubt"), 6) >= 0)
        new = new.select("context", kind.alias("kind")).join(vouching, "context", "left_anti")
        new = materialize(new, work_path(spark, "personal_data"))
        if new.isEmpty():
            break
        vouching = vouching.unionByName(new)
    own = F.coalesce(*[F.when(F.col("kind") == k, F.col(k)) for k in KINDS])
    return behind.join(support, "value").where(2 * own >= F.col("total")).select("context", "value", "kind")


def _each(array: str, **fields: Column | str) -> Column:
    """The array with each element as a struct of the named fields of it, or constants."""
    return F.transform(
        array, lambda x: F.struct(*[(x[f] if isinstance(f, str) else f).alias(name) for name, f in fields.items()])
    )


def find_personal_data(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``base`` and ``learned``: spans (``start``, ``kind``, ``end``) by form and by context.

    Spans count code points, ``end`` exclusive, in order of ``start``; ``kind`` is a
    number from 0 in the order of ``KINDS``. Null texts have none. Columns of these
    names are replaced. Without ``keep_text`` the text isn't written along.
    """
    spark = docs.sparkSession
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if keep_text or c != text]).alias("doc"), F.col(f"`{text}`").alias("text"))
    spans = F.concat(*[_each(k, start="start", kind=F.lit(i), end="end") for i, k in enumerate(KINDS)])
    every = F.concat(*[
        _each(name, kind=F.lit(kind).cast("string"), value="value", before="before", start="start", end="end")
        for name, kind in [*zip(KINDS, KINDS), ("other", None)]
    ])
    found = find_by_form(own).select(
        "doc", F.array_sort(spans).alias("base"), every.alias("finds"), F.monotonically_increasing_id().alias("row")
    )
    found = materialize(found, work_path(spark, "personal_data"))
    words = F.concat_ws(" ", *[F.lower(F.regexp_extract("find.before", CONTEXT, i)) for i in (1, 2)])
    each = found.select("row", F.explode("finds").alias("find")).select("row", "find.*", words.alias("context")).where("context <> ' '")
    learned = learned_identifiers(each.select("context", "value", "kind"))
    number = F.array_position(F.array(*map(F.lit, KINDS)), F.col("k")).cast("int") - 1
    more = (
        each.where("kind is null").select("row", "context", "value", "start", "end").join(learned.withColumnRenamed("kind", "k"), ["context", "value"])
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", number.alias("kind"), "end"))).alias("more"))
    )
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def near(at: Column, few: Column) -> Column:
        return F.filter("base", lambda b: (b["start"] < F.array_max(few["end"])) & (b["end"] > F.array_min(few["start"])))

    def if_apart(at: Column, m: Column, shared: Column) -> tuple[Column, Column]:
        meets = F.exists(shared["value"], lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"]))
        return at, F.when(meets, none).otherwise(F.array(m))

    apart = F.when(F.col("more").isNotNull(), _gather(F.col("more"), none, if_apart, near)["out"])
    kept = [F.col(f"doc.`{c}`").alias(c) for c in docs.columns if (keep_text or c != text) and c not in ("base", "learned")]
    return found.drop("finds").join(more, "row", "left").select(*kept, "base", F.coalesce(apart, none).alias("learned"))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind, like ``<email>``; overlapping spans become one."""
    names = F.array(*[F.lit(f"<{k}>") for k in KINDS])

    def part(at: Column, few: Column) -> Column:
        return F.substring(text, at + 1, F.array_max(few["end"]) - at)

    def replace(at: Column, span: Column, shared: Column) -> tuple[Column, Column]:
        gap = F.substring(shared["value"], at - shared["at"] + 1, F.greatest(span["start"] - at, F.lit(0)))
        name = F.when(span["start"] >= at, F.element_at(names, span["kind"] + 1)).otherwise("")
        return F.greatest(at, span["end"]), F.concat(gap, name)

    done = F.transform(F.array(_gather(F.array_sort(spans), F.lit(""), replace, part)),
                       lambda d: F.concat(d["out"], F.substring(text, d["at"] + 1, F.length(text))))[0]
    return F.when(F.size(spans) > 0, done).otherwise(text)


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def documents_with_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Number and places of personal data in every document."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = find_personal_data(docs, keep_text=False)
    both = F.array_sort(F.concat("base", "learned"))
    kinds = F.transform(both, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(both).alias("spans"))
