"""Quality rules for documents: repeated content, and lines that a host repeats everywhere.

Only Spark's own expressions run here. Each text is read once: its metrics and
the hashes of its lines are stored, and all that follows works on this narrow
table. Lines that stand in many different documents of one host (menus,
notices, footers) are found by counting and removed, and a document that is
little more than such lines is rejected.

A line counts once for each different text of the host that has it, so a text
that was copied many times does not turn its own lines into boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import BROADCAST_ROWS, WORD_BREAK_PATTERN, read_table, saved, sized

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
# A line is boilerplate when it stands in this many different documents of its
# host and in this share of them.
MIN_LINE_DOCUMENTS = 10
MIN_LINE_SHARE = 0.05
# A document is depleted when fewer words, or a smaller share of them, remain.
MIN_WORDS_LEFT = 10
MIN_SHARE_LEFT = 0.3

METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def line_hash(line: Column) -> Column:
    """The same for lines that differ only in case or white space."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, r"\s+", " "))))


def measured(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``copy`` (the text's hash), ``host``, metrics and ``lines``.

    ``lines`` holds hash and words of every line that has a word.
    A null text has no words and no lines.
    """
    text = F.coalesce("text", F.lit(""))
    key = ["doc_id", "copy", "host"]
    split = docs.select(
        "doc_id", F.xxhash64("text").alias("copy"), F.coalesce("source", F.lit("")).alias("host"), "text",
        F.array_remove(F.split(text, WORD_BREAK_PATTERN), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]")).alias("raw"))
    hashed = split.withColumns({
        "n": F.size("words"), "hashes": F.transform("words", lambda word: F.xxhash64(word))})
    # hashes of all windows of eight words, by first word
    windows = hashed.withColumn("windows", F.expr(
        f"if(n < {WINDOW_WORDS}, cast(array() as array<bigint>), "
        f"transform(sequence(1, n - {WINDOW_WORDS - 1}), i -> xxhash64(slice(hashes, i, {WINDOW_WORDS}))))"))
    # In texts with a repeated window, each window's number goes into the low
    # bits of its hash; sorting then brings equal windows together.
    sorted_ = windows.withColumn("bits", F.length(F.bin("n"))).withColumn("keyed", F.expr(
        "if(size(array_distinct(windows)) = size(windows), null, sort_array(transform(windows, "
        "(h, i) -> shiftleft(shiftrightunsigned(h, bits), bits) | cast(i as bigint))))"))
    repeated = sorted_.withColumn("starts", F.expr(
        "sort_array(transform(filter(keyed, (x, i) -> "
        "coalesce(shiftrightunsigned(x, bits) = shiftrightunsigned(get(keyed, i - 1), bits), false) or "
        "coalesce(shiftrightunsigned(x, bits) = shiftrightunsigned(get(keyed, i + 1), bits), false)), "
        "x -> x & (shiftleft(1L, bits) - 1)))"))
    covered = F.expr(
        f"coalesce(aggregate(transform(starts, (x, i) -> least({WINDOW_WORDS}L, x - get(starts, i - 1))), "
        "0L, (total, x) -> total + x), 0L)")
    lines = F.transform("raw", lambda line: F.struct(
        line_hash(line).alias("hash"), F.size(F.array_remove(F.split(line, WORD_BREAK_PATTERN), "")).alias("words")))
    counted = repeated.select(
        *key, F.col("n").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", "")))
        .cast("long").alias("n_symbols"),
        (F.size("raw") - F.size(F.array_distinct("raw"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"), lines.alias("lines"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed).select(*key, *METRICS, "lines")


def frequent_lines(lines: DataFrame, documents: DataFrame,
                   min_documents: int = MIN_LINE_DOCUMENTS,
                   min_share: float = MIN_LINE_SHARE) -> DataFrame:
    """(host, line) of lines found in enough different documents of their host."""
    counts = (lines.select("host", "line", "copy").distinct()
              .groupBy("host", "line").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= min_documents))
    # copies of a text count once here too, or they would hide the host's boilerplate
    sizes = (documents.select("host", "copy").distinct()
             .groupBy("host").agg(F.count(F.lit(1)).alias("host_documents")))
    return (counts.join(sizes, "host")
            .where(F.col("n") >= min_share * F.col("host_documents")).select("host", "line"))


def boilerplate(documents: DataFrame, **limits: float) -> DataFrame:
    """(doc_id, copy, gone, words_removed) of measured documents that have lines above the limits.

    ``gone`` holds the hashes of these lines. ``copy`` keeps rows apart that share a doc_id.
    """
    lines = documents.select("doc_id", "copy", "host", F.posexplode("lines").alias("place", "l")).select(
        "doc_id", "copy", "host", "place", F.col("l.hash").alias("line"), F.col("l.words").alias("words"))
    frequent = sized(frequent_lines(lines, documents, **limits))
    # a set, so that repeated rows count their lines once
    found = lines.join(frequent, ["host", "line"]).groupBy("doc_id", "copy").agg(
        F.collect_set(F.struct("place", "line", "words")).alias("found"))
    return found.select("doc_id", "copy", F.array_distinct("found.line").alias("gone"),
                        F.aggregate("found.words", F.lit(0), lambda total, words: total + words).alias("words_removed"))


def judge_documents(docs: DataFrame, **limits: float) -> DataFrame:
    """Metrics and verdict of every document, one row per input row.

    ``docs`` has doc_id, text and source; other columns are ignored. A null
    source is a host of its own. A null or empty text fails the base rules.
    An empty table gives no rows. ``copy`` is the text's hash and ``gone`` the
    hashes of its lines above the limits.
    """
    documents = saved(measured(docs.select("doc_id", "text", "source")))
    removed = boilerplate(documents, **limits).withColumnsRenamed({"doc_id": "_doc", "copy": "_copy"})
    joined = documents.drop("lines").join(removed, F.col("doc_id").eqNullSafe(F.col("_doc"))
                                          & (F.col("copy") == F.col("_copy")), "left")
    words = F.coalesce("words_removed", F.lit(0)).cast("long")
    left = F.col("n_words") - words
    depleted = (words > 0) & ((left < MIN_WORDS_LEFT) | (left < MIN_SHARE_LEFT * F.col("n_words")))
    return joined.select("doc_id", *METRICS, (~F.col("base_failed") & ~depleted).alias("kept"),
                         words.alias("n_boilerplate_words"), "copy", "gone")


def keep_good_documents(docs: DataFrame, **limits: float) -> DataFrame:
    """``docs``, all columns, without bad documents and without lines above the limits.

    Documents that fail the base rules or are depleted go. From the others
    the lines that their host repeats are taken out of ``text``, and
    ``n_chars``, if there, is set to the new length.
    """
    verdicts = saved(judge_documents(docs, **limits).where("not kept or gone is not null").select(
        F.col("doc_id").alias("_doc"), F.col("copy").alias("_copy"), F.col("kept").alias("_kept"),
        F.when(F.col("kept"), F.col("gone")).alias("_gone")).distinct())
    # counted in line hashes, so the size of what is broadcast is known
    entries = verdicts.agg(F.coalesce(F.sum(1 + F.greatest(F.size("_gone"), F.lit(0))), F.lit(0))).first()[0]
    rows = docs.select(F.struct("*").alias("row"))  # whatever its columns are called
    joined = rows.join(F.broadcast(verdicts) if entries <= BROADCAST_ROWS else verdicts,
                       F.col("row.doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("row.text") == F.col("_copy")), "left")
    rest = F.array_join(F.filter(F.split("row.text", "\n"), lambda line: ~F.array_contains("_gone", line_hash(line))), "\n")
    changed = F.col("row").withField("text", rest)
    if "n_chars" in docs.columns:
        changed = changed.withField("n_chars", F.length(rest).cast(docs.schema["n_chars"].dataType))
    return joined.where(F.coalesce("_kept", F.lit(True))).select(
        F.when(F.col("_gone").isNull(), F.col("row")).otherwise(changed).alias("row")).select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality metrics and verdict for the whole ``documents`` table."""
    return judge_documents(read_table(spark, folder, "documents")).drop("copy", "gone")
