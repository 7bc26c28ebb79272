"""Removing line runs that repeat across a corpus, by a suffix array over line ids.

Every line gets an id. Prefix doubling ranks the line sequences that start at each line: the rank
of 2n lines follows from the ranks of its two halves, sorted across the cluster. Suffixes with
equal ranks over a run's length form a longest-common-prefix interval, that is, all copies of one
run. In each interval the first copy stays and the lines of later copies are deleted.

Only lines that occur more than once take part, and only runs of at least ``min_words`` words
count. Every such run is made up of shortest runs that just reach ``min_words`` from their first or
to their last line. So it is enough to compare those, and ranks over ``min_words`` lines at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetally.llm.staging import staged

MIN_WORDS = 50
SPACES = " \t\r\v\f"


def _document_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _line_rows(docs: DataFrame) -> DataFrame:
    """One row per line that has a word: its place in the document, id and words."""
    lines = F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("line"), x.alias("s")))
    lines = F.filter(lines, lambda x: F.btrim(x["s"], F.lit(SPACES)) != "")
    words = F.size(F.array_remove(F.split(F.translate("at.s", SPACES, " " * len(SPACES)), " "), ""))
    return (docs.select("doc_id", _document_key().alias("doc"), F.posexplode(lines)
                        .alias("place", "at"))
            .select("doc_id", "doc", "place", "at.line", F.xxhash64("at.s").alias("r0"),
                    words.alias("words")))


def _repeated(rows: DataFrame) -> DataFrame:
    """Lines whose id occurs more than once, with the number of their unbroken run."""
    # Written first: Spark splits a join's hot keys only if neither side comes from an aggregate.
    often = staged(rows.groupBy("r0").count().where("count > 1").select("r0"), "often")
    rows = rows.join(often, "r0").dropDuplicates(["doc", "place"])
    order = Window.partitionBy("doc").orderBy("place")
    return (rows.withColumn("run", F.col("place") - F.row_number().over(order))
            .withColumn("enough", F.sum("words").over(Window.partitionBy("doc", "run"))))


def _next_rank(rows: DataFrame, level: int) -> DataFrame:
    """Add the ranks over twice as many lines; null where no other suffix shares them."""
    order = Window.partitionBy("doc", "run").orderBy("place")
    old, new = f"r{level}", f"r{level + 1}"
    rows = rows.withColumn("half", F.lead(old, 2 ** level).over(order))
    pairs = (rows.where(F.col(old).isNotNull() & F.col("half").isNotNull())
             .groupBy(old, "half").count().where("count > 1").select(old, "half")
             .repartitionByRange(old, "half").sortWithinPartitions(old, "half")
             .withColumn(new, F.monotonically_increasing_id()))
    return staged(rows.join(pairs, [old, "half"], "left").drop("half"), "ranks")


def _shortest_runs(rows: DataFrame, levels: int, min_words: int) -> DataFrame:
    """(doc_id, doc, place, lines, level, a, b) of runs that just reach ``min_words``.

    Two runs are equal if their number of lines and the ranks a and b agree: those of the first
    and of the last 2 ** level lines, which together cover the run.
    """
    order = Window.partitionBy("doc", "run").orderBy("place")
    found = []
    for ahead in (True, False):
        def near(name: str, reach: int) -> Column:
            item = F.coalesce(F.col(name).cast("long"), F.lit(-1).cast("long"))
            frame = order.rowsBetween(0, reach - 1) if ahead else order.rowsBetween(1 - reach, 0)
            values = F.collect_list(item).over(frame)
            return values if ahead else F.reverse(values)

        seen = rows.withColumn("near_words", near("words", min_words))
        for k in range(levels + 1):
            seen = seen.withColumn(f"near{k}", near(f"r{k}", 2 ** (k + 1)))
        sums = F.aggregate("near_words", F.struct(F.lit(0).cast("long").alias("sum"),
                                                  F.lit(0).alias("n")),
                           lambda t, x: F.when(t["sum"] >= min_words, t).otherwise(
                               F.struct((t["sum"] + x).alias("sum"), (t["n"] + 1).alias("n"))))
        seen = seen.withColumn("sums", sums).where(F.col("sums.sum") >= min_words)
        n = F.col("sums.n")
        level = F.floor(F.log2(n)).cast("int")
        first = F.lit(None).cast("long")
        last = F.lit(None).cast("long")
        for k in range(levels + 1):
            # Counted from this line: ahead, a run starts here; otherwise it ends here.
            far = n - 2 ** k
            begin, end = (F.lit(0), far) if ahead else (n - 1, F.lit(2 ** k - 1))
            first = F.when(level == k, F.get(f"near{k}", begin)).otherwise(first)
            last = F.when(level == k, F.get(f"near{k}", end)).otherwise(last)
        place = F.col("place") if ahead else F.col("place") - n + 1
        found.append(seen.select("doc_id", "doc", place.alias("place"), n.alias("lines"),
                                 first.alias("a"), last.alias("b")))
    return found[0].union(found[1]).where("lines = 1 or (a >= 0 and b >= 0)")


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc, line) of every line in a later copy of a repeated run."""
    rows = staged(_repeated(_line_rows(docs)).where(F.col("enough") >= min_words), "lines")
    level = 0
    while 2 ** (level + 1) <= min_words:
        rows = _next_rank(rows, level)
        level += 1
        if rows.where(F.col(f"r{level}").isNotNull()).isEmpty():
            break
    runs = staged(_shortest_runs(rows, level, min_words), "runs")
    at = F.struct("doc_id", "doc", "place")
    first = staged(runs.groupBy("lines", "a", "b").agg(F.min(at).alias("first")), "first")
    later = (runs.join(first, ["lines", "a", "b"]).where(at > F.col("first"))
             .select("doc", F.explode(F.sequence("place", F.col("place") + F.col("lines") - 1))
                     .alias("place")).distinct())
    return later.join(rows.select("doc", "place", "line"), ["doc", "place"]).select("doc", "line")


def without_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without later copies of repeated line runs; same columns, same rows.

    Copies are ordered by doc_id (null first) and place. Rows equal in doc_id and text count as
    one document and keep the same lines. Null texts stay null; a text may become empty.
    """
    drops = (repeated_runs(docs, min_words).groupBy("doc")
             .agg(F.collect_set("line").alias("__drop")).withColumnRenamed("doc", "__doc"))
    kept = F.array_join(F.filter(F.split("text", "\n"),
                                 lambda x, i: ~F.array_contains("__drop", i)), "\n")
    return (docs.withColumn("__doc", _document_key()).join(drops, "__doc", "left")
            .withColumn("text", F.when(F.col("__drop").isNull(), F.col("text")).otherwise(kept))
            .select(*docs.columns))
