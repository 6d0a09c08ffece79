"""Mix sources to target weights along a curriculum whose weights change over training time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resultflow.llm.frames import set_aside, stored, with_running_totals

WORD = r"[^\x20\x09-\x0D]+"


def document_sizes(docs: DataFrame) -> DataFrame:
    """One small row per document: its id, source, size in words and a hash of its text."""
    return stored(docs.select(
        "doc_id", "source", F.xxhash64("text").alias("text_hash"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size")), "sizes")


def cyclic_schedule(sizes: DataFrame, weights: list[float], openings: list[float]) -> DataFrame:
    """Give the sources, by code point with null last, the weights and openings in turn.

    ``opening`` is the part of its mean weight that a source starts with; the
    weight then changes evenly and ends at ``2 - opening`` times the mean.
    """
    sources = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    ranked = with_running_totals(sources.withColumn("one", F.lit(1)), [F.col("source").asc_nulls_last()],
                                 {"rank": "one", "source_start": "source_size"})
    turn = (F.col("rank") % len(weights) + 1).cast("int")
    return stored(ranked.select(
        "source", "source_size", "source_start",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"),
        F.element_at(F.array(*[F.lit(float(o)) for o in openings]), turn).alias("opening")), "schedule")


def source_targets(schedule: DataFrame, max_repeats: int) -> DataFrame:
    """Add each source's ``target``: its share, by weight, of the words of all sources.

    No target exceeds ``max_repeats`` times the source's size; what is above goes
    to the others by weight, until none is above.  That ends at one level L with
    target = min(cap, L * weight).  Taking the sources in the order in which they
    reach their caps, the level with all earlier ones at their caps rises to L
    and then falls, so L is its maximum.
    """
    capped = stored(schedule.withColumn("cap", F.col("source_size") * float(max_repeats))
                    .withColumn("fills_at", F.col("cap") / F.col("weight")), "caps")
    total, weight = capped.agg(F.sum("source_size"), F.sum("weight")).first()
    filled = with_running_totals(capped, [F.col("fills_at"), F.col("source").asc_nulls_last()],
                                 {"caps_before": "cap", "weight_before": "weight"})
    level = F.try_divide(F.lit(float(total or 0)) - F.col("caps_before"),
                         F.lit(float(weight or 0)) - F.col("weight_before"))
    highest = filled.agg(F.max(level)).first()[0] or 0.0
    return capped.withColumn("target", F.least("cap", F.lit(highest) * F.col("weight"))).drop("cap", "fills_at")


def mix(sizes: DataFrame, schedule: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Take each source's target from its documents and place what is taken in training time.

    A source's documents stand in a fixed pseudo-random order and are gone through
    again and again, at most ``max_repeats`` times, until the target is met; the
    last document taken may be cut.  With a weight schedule that starts at
    ``opening`` and ends at ``2 - opening`` times its mean, the part of the demand
    due by time t is ``opening*t + (1-opening)*t*t``; its inverse gives each
    document the time in 0..1 at which the source's words before it are used up.

    Returns one row per input row: the columns of ``sizes``, ``source_size``,
    ``target``, ``place`` (words of its source before it), ``taken`` (words, repeats counted) and ``passes``, an array with
    ``position`` and ``words`` for each time the document is used (empty if it is
    not).  Null texts have size 0 and are never used; a null source is a source
    of its own; repeated rows are separate documents; an empty table gives no rows.
    """
    targets = source_targets(schedule, max_repeats)
    shuffled = sizes.withColumn("dealt", F.xxhash64("doc_id", "text_hash"))
    ordered = with_running_totals(shuffled, [F.col("source").asc_nulls_last(), "dealt", "doc_id", "text_hash"],
                                  {"start": "size"})
    taking = ordered.alias("d").join(targets.alias("s"), F.expr("d.source <=> s.source")).select(
        "d.doc_id", "d.source", "d.text_hash", "d.size", "s.source_size", "s.target", "s.opening",
        (F.col("start") - F.col("source_start")).alias("start"))
    goal = F.round("target").cast("long")

    def one_pass(turn: int):
        before = F.col("start") + F.lit(turn) * F.col("source_size")
        done = before / F.greatest("target", F.lit(1.0))
        opening = F.col("opening")
        when = 2 * done / (opening + F.sqrt(F.greatest(opening * opening + 4 * (1 - opening) * done, F.lit(0.0))))
        return F.struct(F.coalesce(F.when(done > 0, when), F.lit(0.0)).alias("position"),
                        F.greatest(F.least("size", goal - before), F.lit(0)).cast("long").alias("words"))

    passes = F.filter(F.array(*[one_pass(turn) for turn in range(max_repeats)]), lambda p: p["words"] > 0)
    return (taking.withColumn("passes", passes)
            .withColumn("taken", F.aggregate("passes", F.lit(0).cast("long"), lambda n, p: n + p["words"]))
            .withColumnRenamed("start", "place").drop("opening"))


def first_words(text, words):
    """A text up to the end of its n-th word, white space kept."""
    pieces = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(pieces, F.lit(1), F.greatest(words, F.lit(1)).cast("int")), "")


def _uses(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """One row per use of a document: its columns with the words used as ``text``, and ``_use``; sorted by training position.

    There are as many range partitions as the session has shuffle partitions, also
    for few rows, so that the files written from them divide the training time.
    """
    row = ["doc_id", "text_hash", "source"]
    if not mixed.where("taken > 0").groupBy(*row).count().where("count > 1").isEmpty():
        # Each of the repeated rows has uses of its own, which one copy of the text serves.
        docs = docs.withColumn("_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "_hash", "source"]).drop("_hash")
    uses = mixed.where("taken > 0").select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("source").alias("_source"), F.col("size").alias("_size"),
        "place", F.explode("passes").alias("_pass")).select("_id", "_hash", "_source", "_size", F.struct("place", "_pass.*").alias("_use"))
    matched = docs.join(uses, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
                        & F.col("source").eqNullSafe(F.col("_source")))
    text = F.when(F.col("_use.words") < F.col("_size"), first_words(F.col("text"), F.col("_use.words")))
    slices = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (matched.select(*[F.coalesce(text, "text").alias(c) if c == "text" else F.col(c) for c in docs.columns], "_use")
            .repartitionByRange(slices, "_use.position", "doc_id").sortWithinPartitions("_use.position", "doc_id"))


def mixed_documents(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents as the mix uses them: one row per use, sorted by training position.

    A document used several times appears several times; one that is cut keeps
    its first words.  Columns are those of ``docs``; of rows with equal id, text
    and source, one lends its other columns to all.
    """
    docs, names = set_aside(docs, ["_id", "_hash", "_source", "_size", "_use", "place"])
    return _uses(docs, mixed).drop("_use").withColumnsRenamed(names)


def mix_and_count(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """Write the mixed documents in the order of training and count what they hold of each document.

    Returns the rows of ``mixed`` with ``taken`` counted in the written texts.
    """
    written = stored(_uses(docs.select("doc_id", "text", "source"), mixed), "mixed")
    counted = written.groupBy(F.col("source").alias("_source"), F.col("_use.place").alias("_place")).agg(
        F.sum(F.regexp_count("text", F.lit(WORD))).alias("_taken"))
    return (mixed.join(counted, F.col("source").eqNullSafe(F.col("_source")) & (F.col("place") == F.col("_place")) & (F.col("size") > 0), "left")
            .withColumn("taken", F.coalesce("_taken", F.lit(0).cast("long"))).drop("_source", "_place", "_taken"))
