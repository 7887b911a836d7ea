"""Mixing sources to target weights by Poisson replication.

A source that should make up the share w of the corpus but makes up the share
s now has each of its documents repeated w / s times on average. How often one
document is repeated follows a Poisson distribution with that mean, inverted
at a point that a hash of the document gives, so a run can be repeated and
needs no coordination between tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.storage import saved
from transitlake.plans.workspace import run_folder

MAX_BROADCAST_SOURCES = 10_000


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None) -> DataFrame:
    """(source, rate) from documents (source, size): the mean number of copies that gives each source its share."""
    sizes = docs.groupBy("source").agg(F.sum("size").alias("size"))
    weight = F.lit(1.0)
    if weights is not None:
        weight = F.lit(0.0)
        for source, w in weights.items():
            weight = F.when(F.col("source") == source, float(w)).otherwise(weight)
    everything = Window.partitionBy()
    return (sizes.withColumn("weight", weight)
            .withColumn("share", F.col("weight") / F.nullif(F.sum("weight").over(everything), F.lit(0.0)))
            .select("source", F.coalesce(F.col("share") * F.sum("size").over(everything) / F.nullif("size", F.lit(0)),
                                         F.lit(0.0)).alias("rate")))


def poisson_steps(rates: DataFrame) -> DataFrame:
    """(source, steps): the distribution function of each source's Poisson distribution at 0, 1, 2 and so on."""
    most = (F.col("rate") + 12 * F.sqrt("rate") + 20).cast("int")
    up_to = Window.partitionBy("source").orderBy("k")
    ratio = F.when(F.col("k") == 0, 0.0).otherwise(F.ln(F.col("rate") / F.col("k")))
    return (rates.select("source", "rate", F.explode(F.sequence(F.lit(0), most)).alias("k"))
            .where("rate > 0 or k = 0")
            .withColumn("log_term", F.sum(ratio).over(up_to) - F.col("rate"))
            .withColumn("step", F.sum(F.exp("log_term")).over(up_to))
            .groupBy("source").agg(F.sort_array(F.collect_list("step")).alias("steps")))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, seed: int = 17, source_column: str = "source",
                id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents repeated so that sources have their target shares of all characters, in random order.

    `weights` gives each source's target weight; sources it doesn't name, and a
    null source, get none. Without it all sources found, null among them, weigh
    the same. The total stays about as large as it is. A source whose texts are
    all null or empty can't reach any share and goes. Rows repeated in id and
    text get equally many copies. Columns stay as they are."""
    folder = run_folder(docs.sparkSession, "mix_sources")
    source, text = F.col(source_column), F.col(text_column)
    sized = docs.select(source.alias("source"), F.coalesce(F.length(text), F.lit(0)).alias("size"))
    steps = saved(poisson_steps(repetition_rates(sized, weights)), f"{folder}/steps")
    if steps.count() <= MAX_BROADCAST_SOURCES:
        steps = F.broadcast(steps)
    packed = docs.select(F.struct("*").alias("_doc"), source.alias("_source"),
                         F.xxhash64(F.lit(seed), F.col(id_column), text).alias("_key"))
    point = F.shiftrightunsigned("_key", 11) / F.lit(float(1 << 53))
    copies = (packed.join(steps, packed["_source"].eqNullSafe(steps["source"]))
              .withColumn("_n", F.size(F.filter("steps", lambda step: step <= point)))
              .where("_n > 0")
              .select("_doc", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_copy"), "_key")
              .select("_doc", F.xxhash64("_key", "_copy").alias("_order")))
    return copies.repartition("_order").sortWithinPartitions("_order").select("_doc.*")
