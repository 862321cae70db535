"""Removal of passages that repeat across documents, line by line.

A rolling hash over the hashes of neighbouring lines decides where a document is
cut into chunks, so an inserted or lost line moves only the cuts next to it, and
equal passages give equal chunks wherever they stand.  A line that alone has as
many words as a passage is a chunk of its own.  Short passages may hold no whole
chunk, so the shortest run of lines with a passage's words from every line on,
and back from every line, counts as a chunk too: together these cover every
passage of whole lines.  Chunks that occur again anywhere are compared byte by
byte with their first occurrence, and removed if equal.

Blank lines are passed over: they belong to no chunk, and go only where the lines
on both sides go with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletscope.llm.storage import Workspace, join_by_key

#: Copies of one chunk that are compared with its first occurrence in one place.
COPIES_TOGETHER = 500


def _once(value: Column) -> Column:
    """Compute an array once a row; as a plain column it would be computed again for each element that a lambda reads."""
    return F.explode(F.array(value))


def _chunks(docs: DataFrame, id_column: str, text_column: str, passage_words: int, chunk_words: int, divisor: int) -> DataFrame:
    """One row per chunk that may be removed: id, version, first and last line, text."""
    text = F.col(text_column)
    numbered = F.transform(F.split(text, "\n"), lambda line, i: F.struct(line.alias("line"), i.alias("at"), F.regexp_count(line, F.lit(r"\S+")).alias("words"), F.xxhash64(line).alias("hash")))
    lines = docs.where(text.isNotNull()).select(
        F.col(id_column).alias("id"), F.xxhash64(id_column, text_column).alias("version"), _once(F.filter(numbered, lambda line: line.words > 0)).alias("lines")
    ).where(F.size("lines") > 0)
    line = lambda i: F.get("lines", i)
    long = lambda i: line(i).words >= passage_words

    def ends(i: Column) -> Column:
        rolling = line(i).hash.bitwiseXOR(F.shiftleft(F.coalesce(line(i - 1).hash, F.lit(0)), 1))
        return line(i + 1).isNull() | long(i) | long(i + 1) | (F.pmod(rolling, F.lit(divisor)) == 0)

    cut = lines.select("*", _once(F.filter(F.sequence(F.lit(0), F.size("lines") - 1), ends)).alias("ends"))
    spans = F.transform("ends", lambda end, i: F.struct((F.coalesce(F.get("ends", i - 1), F.lit(-1)) + 1).alias("start"), end.alias("end")))
    words = lambda s: F.aggregate(F.sequence(s.start, s.end), F.lit(0), lambda n, i: n + line(i).words)
    worth = F.filter(spans, lambda s: F.when(s.end > s.start, words(s) >= chunk_words).otherwise(long(s.start)))
    line_of = F.flatten(F.transform("lines", lambda line, i: F.array_repeat(i, line.words)))  # of each word
    cut = cut.select("id", "version", "lines", worth.alias("worth"), _once(line_of).alias("line_of"))
    word, reach = lambda w: F.get("line_of", w), passage_words - 1
    places = F.sequence(F.lit(0), F.size("line_of") - passage_words)
    onward = F.transform(F.filter(places, lambda w: ~word(w).eqNullSafe(word(w - 1))), lambda w: F.struct(word(w).alias("start"), word(w + reach).alias("end")))
    back = F.transform(F.filter(places, lambda w: ~word(w + reach).eqNullSafe(word(w + reach + 1))), lambda w: F.struct(word(w).alias("start"), word(w + reach).alias("end")))
    runs = F.filter(F.concat(onward, back), lambda s: (s.end > s.start) | ~long(s.start))
    every = F.when(F.size("line_of") >= passage_words, F.concat("worth", runs)).otherwise(F.col("worth"))
    chunk = F.transform(F.slice("lines", F.col("span.start") + 1, F.col("span.end") - F.col("span.start") + 1), lambda line: line.line)
    return cut.select("id", "version", "lines", F.explode(every).alias("span")).select(
        "id", "version", line(F.col("span.start")).at.alias("start"), line(F.col("span.end")).at.alias("end"), F.array_join(chunk, "\n").alias("chunk")
    )


def remove_repeated_chunks(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", passage_words: int = 50, chunk_words: int = 20, divisor: int = 4,
) -> DataFrame:
    """The text of every row without the chunks that occurred before.

    A chunk of several lines with at least ``chunk_words`` words, or of one line
    with at least ``passage_words``, stays only where it occurs first: in the
    smallest id, and there at the first line.  So does every passage of whole
    lines with ``passage_words`` words.  Shorter repeats, such as closing braces,
    stay.  ``divisor`` is the mean number of lines between cuts.  Returns
    ``id``, ``text`` and ``removed_lines``, one row per input row.  Null and empty
    texts come back as they are.  Rows that repeat an id and text share their
    outcome.  Other columns are not read.
    """
    ws = Workspace(docs.sparkSession, "line-chunks")
    chunks = _chunks(docs, id_column, text_column, passage_words, chunk_words, divisor)
    place = F.struct("id", "version", "start", "end")
    hashes = ws.save(chunks.select("id", "version", "start", "end", F.xxhash64("chunk").alias("hash")))
    found = hashes.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("copies")).where("first != last")
    repeated = ws.save(found.select("hash", "first", F.ceil(F.col("copies") / COPIES_TOGETHER).cast("int").alias("parts")))
    id_bytes = F.octet_length(F.coalesce(F.col("first.id").cast("string"), F.lit("")))
    texts = ws.save(join_by_key(chunks.withColumn("hash", F.xxhash64("chunk")), repeated, "hash", "inner", 32 << 20, 48 + id_bytes))
    # A common chunk's copies are dealt into parts, each with the first occurrence.
    first = texts.where(F.col("first") == place).select("hash", F.col("chunk").alias("original"), "parts").distinct()
    first = first.select("hash", "original", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    # A run that overlaps its own first occurrence would take part of that along.
    apart = (F.col("first.version") != F.col("version")) | (F.col("start") > F.col("first.end"))
    copies = texts.where((F.col("first") != place) & apart).withColumn("part", F.pmod(F.xxhash64("version", "start"), "parts").cast("int"))
    copies = copies.join(first, ["hash", "part"]).where(F.col("chunk") == F.col("original"))
    gone = copies.select("version", F.explode(F.sequence("start", "end")).alias("line")).distinct()
    removed = ws.save(gone.groupBy("version").agg(F.collect_list("line").alias("removed")))

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(id_column, text_column).alias("version"))
    rows = join_by_key(rows, removed, "version", "left", 32 << 20, 32 + 4 * F.size("removed"))
    rows = rows.select("id", "text", "removed", _once(F.when(F.col("removed").isNotNull(), F.split("text", "\n"))).alias("lines"))
    staying = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    kept = F.array_join(F.transform(staying, lambda i: F.get("lines", i)), "\n")
    return rows.select("id", F.when(F.col("removed").isNull(), F.col("text")).otherwise(kept).alias("text"), F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).alias("removed_lines"))
