"""Mix sources to target weights by whole documents.

Every source gets a target of words. Where the target exceeds the source, each
document is taken as many whole times as surely fit; the rest of the target is
met by a Pareto order sample: documents are ranked by their random odds over
their odds of inclusion, and the lowest ranks are taken until the words are
reached. The odds of inclusion grow with the root of a document's size, so that
long documents are lost less often than short ones; what they are relative to is the
same for a whole source and follows from its target. The draws follow from the
document ids, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faktura.llm.numbering import uniform
from faktura.operators.ordered import ensure_checkpoint_dir, global_rank

WORD = r"[^\x20\x09-\x0D]+"
CELLS = 1 << 14            # steps of the rank scale on which words are summed
TYPICAL_SIZE = 256         # words; spreads the ranks evenly over the scale
BROADCAST_SOURCES = 20_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, most_copies: int) -> DataFrame:
    """Add ``target`` to ``(source, source_size, weight)``: the total size shared
    by weight, no source above ``most_copies`` times its size; what a source
    cannot take is shared among the others until none is above."""
    sources = sources.withColumn("full", F.lit(False)).checkpoint()
    while True:
        left, weights = sources.agg(
            F.sum("source_size") - F.coalesce(F.sum(F.when(F.col("full"), most_copies * F.col("source_size"))), F.lit(0)),
            F.sum(F.when(~F.col("full"), F.col("weight")))).first()
        per_weight = (left or 0) / weights if weights else 0.0
        most = (most_copies * F.col("source_size")).cast("double")
        over = ~F.col("full") & (F.col("weight") * per_weight > most)
        if sources.where(over).isEmpty():
            return sources.withColumn("target", F.when(F.col("full"), most).otherwise(F.col("weight") * per_weight)).drop("full")
        sources = sources.withColumn("full", F.col("full") | over).checkpoint()


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Add ``weight``: the given weights in turn, sources by code point, null last."""
    ranked = global_rank(sources, [F.col("source").asc_nulls_last()], "_rank")
    turns = F.array(*[F.lit(float(w)) for w in weights])
    return ranked.withColumn("weight", turns[((F.col("_rank") - 1) % len(weights)).cast("int")]).drop("_rank")


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_copies: int = 3, seed: int = 0) -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies, taken)`` per document.

    ``copies`` is how often the mix holds the document, ``taken`` its words times
    copies. A source's taken words differ from its target by half a document at
    most. Texts without words are never sampled; a null source is a source.
    Repeated rows are drawn alike.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    sources = cyclic_weights(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    sources = source_targets(sources, most_copies).checkpoint()
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sure = F.least(F.floor(share + 1e-9), F.lit(most_copies))
    plan = sources.select(
        F.col("source").alias("of"), "source_size", "target", sure.alias("sure"),
        F.greatest(share - sure, F.lit(0.0)).alias("chance"), (F.col("target") - sure * F.col("source_size")).alias("open"))
    plan = F.broadcast(plan) if sources.count() <= BROADCAST_SOURCES else plan
    drawn = sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("of")

    u = uniform("doc_id", seed=seed)
    odds = (u / (1 - u)) / F.sqrt(F.col("size") / TYPICAL_SIZE)
    open_to_chance = (F.col("chance") > 0) & (F.col("size") > 0)
    settled = drawn.where(~open_to_chance).withColumn("copies", F.col("sure").cast("int"))  # needs no order, so no sort
    drawn = drawn.where(open_to_chance).withColumn("rank", odds / (1 + odds)) \
        .withColumn("cell", F.least(F.floor(F.col("rank") * CELLS), F.lit(CELLS - 1)))
    cells = drawn.groupBy("source", "cell").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("cell")) - F.col("words")
    cells = cells.select(F.col("source").alias("of"), F.col("cell").alias("at"), before.alias("before"))
    running = F.sum("size").over(Window.partitionBy("source", "cell").orderBy("rank", "doc_id"))
    ranked = drawn.withColumn("running", running).join(cells, F.col("source").eqNullSafe(F.col("of")) & (F.col("cell") == F.col("at")))
    sampled = (F.col("before") + F.col("running") - F.col("size") / 2 <= F.col("open"))
    copies = (F.col("sure") + F.when(sampled, 1).otherwise(0)).cast("int")
    result = ["doc_id", "source", "size", "source_size", "target", "copies"]
    return ranked.withColumn("copies", copies).select(*result).unionByName(settled.select(*result)).withColumn("taken", F.col("copies") * F.col("size"))


def mixed_documents(documents: DataFrame, **how) -> DataFrame:
    """The documents of the mix, each as many times as it was taken; rows that repeat
    an id are taken alike."""
    copies = mix_sources(documents, **how).where("copies > 0").select(F.col("doc_id").alias("_taken_id"), F.col("copies").alias("_copies")).dropDuplicates(["_taken_id"])
    taken = documents.join(copies, F.col("doc_id").eqNullSafe(F.col("_taken_id")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*documents.columns)
