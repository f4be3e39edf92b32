"""Clean texts line by line and reject those that lose too much, with column expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.llm.tables import read_table

#: White space between words: the ASCII characters only.
BLANKS = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
#: A line of text ends a sentence, a clause or a quotation, in any script.
ENDS = r"[\p{Po}\p{Pf}\p{Pe}&&[^#%&*@/\\•·]][\x20\x09-\x0D]*\z"
#: Menus and link lists: three separators or more.
NAVIGATION = r"(?:[|»›•·→][^|»›•·→]*){3}"
#: Whole phrases only; their words alone also stand in ordinary sentences.
BOILERPLATE = (
    r"(?i)\b(?:all rights reserved|(?:we|site|page) uses? cookies|accept (?:all )?cookies|cookie (?:policy|settings)|"
    r"enable javascript|lorem ipsum|(?:our|read the) privacy policy|terms of (?:service|use)|"
    r"(?:please )?sign (?:in|up) (?:to continue|here|now)|subscribe (?:now|here|to our newsletter))\b"
)
#: Share of a text's characters that must be left; limits of the base rules in words and percent.
LEAST_KEPT, LEAST_WORDS, MOST_REPEATED = 0.5, 10, 20
WINDOW = 5


def clean_lines(docs: DataFrame, text: str = "text", into: str = "clean_text") -> DataFrame:
    """``docs`` with ``into``, the text without lines that fail a rule, and ``kept``.

    A line fails without closing punctuation, as navigation or as boilerplate. Blank
    lines stay and don't count. ``kept`` is false where less than ``LEAST_KEPT`` of the
    characters is left; a null text stays null and isn't kept. Columns of these names
    are replaced.
    """
    lines = F.split(F.col(f"`{text}`"), "\n")

    def passes(line: Column) -> Column:
        return (line.rlike(ENDS) & ~line.rlike(NAVIGATION) & ~line.rlike(BOILERPLATE)) | ~line.rlike(r"[^\x20\x09-\x0D]")

    size = F.length(F.col(f"`{text}`"))
    cleaned = docs.withColumn(into, F.array_join(F.filter(lines, passes), "\n"))
    return cleaned.withColumn("kept", F.coalesce((size > 0) & (F.length(into) >= LEAST_KEPT * size), F.lit(False)))


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts of words, their characters, symbols, repeated lines and repeated words.

    ``n_repeat_words`` counts words in runs of ``WINDOW`` words that the text has twice
    or more. Runs are compared by 64-bit hashes. Null texts count nothing.
    """
    own = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    trimmed = F.regexp_replace(own, rf"\A{BLANKS}|{BLANKS}\z", "")
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANKS))
    lines = F.filter(F.split(own, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.withColumns({"_words": words, "_lines": lines})
    out = out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.length(own) - F.length(F.translate(own, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_words": F.transform("_words", lambda w: F.xxhash64(w)),
    })
    # The hashes beside those of the next four words; runs over the end have nulls and go.
    beside = F.arrays_zip(*[F.slice("_words", i + 1, F.greatest(F.size("_words") - i, F.lit(0))) for i in range(WINDOW)])
    runs = F.slice(F.transform(beside, lambda z: F.xxhash64(z)), 1, F.greatest(F.size("_words") - (WINDOW - 1), F.lit(0)))
    out = out.withColumn("_runs", runs)
    repeats = F.size(F.array_distinct("_runs")) < F.size("_runs")
    placed = F.array_sort(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    out = out.withColumn("_runs", F.when(repeats, placed))
    # Equal runs are neighbours now; the places of those with an equal one beside them, in order:
    places = F.expr("""
        array_sort(flatten(zip_with(
            slice(_runs, 1, size(_runs) - 1), slice(_runs, 2, size(_runs)), (a, b) -> if(a.h = b.h, array(a.i, b.i), array())
        ))) 
    """)
    out = out.withColumn("_runs", F.when(F.col("_runs").isNotNull(), F.array_distinct(places)))
    covered = F.expr(f"""
        aggregate(
            zip_with(_runs, slice(_runs, 2, size(_runs)), (a, b) -> least({WINDOW}, coalesce(b - a, {WINDOW}))), 0, (n, x) -> n + x
        )
    """)
    return out.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_words", "_lines", "_runs")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of every document, and whether it passes the base rules and keeps most of its lines."""
    docs = text_measures(clean_lines(read_table(spark, tables, "documents").select("doc_id", "text")))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return docs.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"),
    )
