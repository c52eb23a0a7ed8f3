"""Score document quality with a factorisation machine.

A document is a sparse vector of hashed words and a few measures of its
structure and length.  The machine weighs each feature and, through low-rank
factors, each pair of features; the sum-of-squares identity scores all pairs in
time linear in the document's features.  Training and scoring are Spark's own.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.feature import ElementwiseProduct, HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofold.llm.tables import fold_of, read, stored

TRAINING_ROWS = 8_000  # labelled documents learned from at most, chosen by the hash of their id
WORD_FEATURES = 1 << 12
MEASURES = ["m_upper", "m_symbols", "m_repeats", "m_long_words", "m_length"]
MEASURE_SCALE, WORD_SCALE = 10.0, 0.3  # a few measures against hundreds of words


def features(docs: DataFrame) -> DataFrame:
    """Add ``features`` to ``doc_id, text``; nothing else of a row is used.

    A null or empty text has no words, and measures of 0.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    chars = F.length(text)
    share = lambda pattern: F.coalesce(F.try_divide(chars - F.length(F.regexp_replace(text, pattern, "")), chars), F.lit(0.0))
    words = F.col("q_words")
    out = docs.select("*", F.array_remove(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), "").alias("q_words"),
                      share(r"\p{Lu}+").alias("m_upper"), share(r"[^\p{L}\p{N}\s.,]+").alias("m_symbols"),
                      F.least(F.log10(chars + 1.0) / 6, F.lit(1.0)).alias("m_length"))
    count = F.size(words)
    different = F.size(F.array_distinct(words))
    out = out.withColumns({
        # Plain prose has about n^0.9 different words in n; repetition far fewer.
        "m_repeats": F.when(count > 1, 1 - F.ln(different.cast("double")) / F.ln(count.cast("double"))).otherwise(0.0),
        "m_long_words": F.least(F.coalesce(F.try_divide(chars, 20.0 * count), F.lit(0.0)), F.lit(1.0))})
    steps = PipelineModel([
        HashingTF(inputCol="q_words", outputCol="q_counts", numFeatures=WORD_FEATURES),
        Normalizer(inputCol="q_counts", outputCol="q_normal"),
        VectorAssembler(inputCols=[*MEASURES, "q_normal"], outputCol="q_all"),
        ElementwiseProduct(inputCol="q_all", outputCol="features",
                           scalingVec=Vectors.dense([MEASURE_SCALE] * len(MEASURES) + [WORD_SCALE] * WORD_FEATURES))])
    return steps.transform(out).drop("q_words", "q_counts", "q_normal", "q_all", *MEASURES)


def train(docs: DataFrame, labels: DataFrame) -> FMClassificationModel | None:
    """Learn ``quality`` (0 or 1) of ``labels`` from the texts of ``docs``, joined on ``doc_id``.

    Rows without a label or an id are ignored.  At most TRAINING_ROWS are used.
    Without any labelled document there is no model.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    chosen = stored(usable.groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
                    .orderBy(F.xxhash64("doc_id")).limit(TRAINING_ROWS), "labels")
    rows = stored(features(docs.select("doc_id", "text").join(chosen, "doc_id")).select("label", "features"), "training")
    if rows.isEmpty():
        return None
    machine = FMClassifier(factorSize=4, maxIter=40, stepSize=0.1, regParam=1e-4, initStd=0.05, seed=7)
    return machine.fit(rows.coalesce(8))


def score(docs: DataFrame, model: FMClassificationModel | None) -> DataFrame:
    """Add ``score``, the probability of good quality, to every row of ``docs``; other columns stay.

    Without a model every document scores 0.5.
    """
    if model is None:
        return docs.withColumn("score", F.lit(0.5))
    scored = model.setProbabilityCol("q_probability").setRawPredictionCol("").setPredictionCol("").transform(features(docs))
    return scored.withColumn("score", vector_to_array("q_probability")[1]).drop("features", "q_probability")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from two of three folds; the third is held out."""
    docs, held_out = read(spark, data_dir, "documents").select("doc_id", "text"), fold_of("doc_id", 3) == 1
    model = train(docs, read(spark, data_dir, "labels").where(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                     F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
