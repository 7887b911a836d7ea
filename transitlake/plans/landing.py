"""Landing raw feed responses into bronze.

Each response that is a JSON object is stamped with the minute it was
received (local time of the configured zone) in field `data_extracao`,
replacing any stamp it carried, and written as one JSON line under the
`extract_date=YYYY_MM_DD` folder of its local day. The stamp is added at the
end of the body's own text, so every field, number and character is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.functions import is_json, local_stamp, parsed_json
from transitlake.operators.quality import ANY_OBJECT

SAO_PAULO = "America/Sao_Paulo"


def stamped_text(body: Column, parsed: Column, stamp: Column) -> Column:
    """The object in `body` on one line, with its field `data_extracao` set to `stamp`.

    Only a body that already has that field is taken apart and written anew.
    If that fails, for a field that is named twice, the stamp comes last, where
    it counts."""
    fields = F.try_variant_get(F.try_parse_json(body), "$", "map<string,variant>")
    others = F.to_json(F.map_filter(fields, lambda name, value: name != F.lit("data_extracao")))
    text = F.rtrim(F.translate(F.when(F.map_contains_key(parsed["value"], F.lit("data_extracao")), F.coalesce(others, body)).otherwise(body), "\r\n\t", "   "))
    inside = F.rtrim(F.left(text, F.length(text) - 1))
    comma = F.when(inside.endswith("{"), F.lit("")).otherwise(F.lit(","))
    return F.concat(inside, comma, F.lit('"data_extracao":"'), stamp, F.lit('"}'))


def stamp_payloads(payloads: DataFrame, zone: str = SAO_PAULO) -> DataFrame:
    """(extract_date, data_extracao, doc) for every payload whose body is a
    JSON object; other bodies give no row; repeated rows each give a row."""
    stamp, parsed = local_stamp("received_at", zone, "yyyy-MM-dd HH:mm"), F.col("parsed")
    return (payloads.select("body", "received_at", F.explode(F.array(parsed_json("body", ANY_OBJECT))).alias("parsed"))
            .where(is_json("body", parsed) & parsed["value"].isNotNull())
            .select(local_stamp("received_at", zone, "yyyy_MM_dd").alias("extract_date"), stamp.alias("data_extracao"),
                    stamped_text(F.col("body"), parsed, stamp).alias("doc")))


def write_bronze_lines(landed: DataFrame, root: str) -> None:
    """Append documents as UTF-8 JSON lines under extract_date folders."""
    (landed.select("doc", "extract_date").hint("rebalance", "extract_date")
     .write.mode("append").partitionBy("extract_date").text(root))


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines read back as (extract_date, data_extracao, doc)."""
    raw = spark.read.text(root)
    folder = F.col("extract_date") if "extract_date" in raw.columns else F.lit(None)
    return raw.select(folder.cast("string").alias("extract_date"),
                      F.from_json("value", "data_extracao string")["data_extracao"].alias("data_extracao"),
                      F.col("value").alias("doc"))


def _fingerprint(df: DataFrame) -> DataFrame:
    return df.withColumn("_h1", F.xxhash64("doc")).withColumn("_h2", F.hash("doc"))


def not_yet_landed(stamped: DataFrame, landed: DataFrame | None) -> DataFrame:
    """Stamped rows minus those already landed, as multisets: a document
    stamped k times and landed j times lands k - j more times. This makes
    landing idempotent: rerunning it on the same payloads lands nothing."""
    keys = ["extract_date", "_h1", "_h2", "doc"]
    want = _fingerprint(stamped).groupBy(*keys).agg(F.count(F.lit(1)).alias("_k"),
                                                    F.first("data_extracao").alias("data_extracao"))
    if landed is not None:
        have = _fingerprint(landed.select("extract_date", "doc")).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_j"))
        want = want.join(have, keys, "left").withColumn("_k", F.col("_k") - F.coalesce("_j", F.lit(0)))
    return (want.where(F.col("_k") > 0)
            .select("extract_date", "data_extracao", "doc",
                    F.explode(F.sequence(F.lit(1), F.col("_k").cast("int"))).alias("_copy"))
            .drop("_copy"))


def landed_in_folders(spark: SparkSession, root: str, folders) -> DataFrame:
    """Lines already landed under `root` in the given extract_date folders."""
    return read_landed(spark, root).where(F.col("extract_date").isin(list(folders)))


def ensure_root(spark: SparkSession, root: str) -> None:
    """Create an empty bronze root unless one exists, so it can be read before
    anything has landed."""
    spark.createDataFrame([], "value string").write.mode("ignore").text(root)


def land_snapshots(spark: SparkSession, payloads: DataFrame, root: str, zone: str = SAO_PAULO,
                   idempotent: bool = True) -> DataFrame:
    """Stamp payloads and append them under `root`; returns the rows this call
    landed. With `idempotent`, payloads already landed under `root` are not
    landed again."""
    stamped = stamp_payloads(payloads, zone)
    ensure_root(spark, root)
    if idempotent:
        stamped = stamped.checkpoint()
        folders = [r[0] for r in stamped.select("extract_date").distinct().collect()]
        previous = landed_in_folders(spark, root, folders)
        stamped = not_yet_landed(stamped, previous).checkpoint()
    write_bronze_lines(stamped, root)
    return stamped


def dedupe_bronze(bronze: DataFrame) -> DataFrame:
    """One row per distinct document text (byte-exact), in the earliest folder."""
    return bronze.groupBy("doc").agg(F.min("extract_date").alias("extract_date"))


def write_dedupe_bronze(bronze: DataFrame, root: str) -> None:
    """Write deduplicated bronze as JSON lines under extract_date folders."""
    write_bronze_lines(dedupe_bronze(bronze), root)
