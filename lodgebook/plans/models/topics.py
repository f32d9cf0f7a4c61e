"""Topic clustering of room descriptions, to infer room types where no catalog applies."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgebook.operators.columns import union_by_name
from lodgebook.operators.joins import join_lookup
from lodgebook.operators.learning import fit_kmeans
from lodgebook.operators.ranking import top_n
from lodgebook.operators.text_index import with_terms
from lodgebook.scratch import materialize
from lodgebook.sources.tables import read_repartitioned

NUM_TOPICS = 12
NUM_TOP_TERMS = 8
TERM_BUCKETS = 2**15
# Assigned to descriptions that contain none of the nearest topic's distinctive terms.
OUTLIER_TOPIC = -1


def assign_description_topics(
    rooms: DataFrame, num_topics: int = NUM_TOPICS, term_buckets: int = TERM_BUCKETS
) -> DataFrame:
    """Assign each room document a `topic` and its `telling_terms`; both are null without a usable description.

    Topics are k-means clusters of L2-normalized TF-IDF vectors, into which every term is hashed. Term sets are
    deduplicated before fitting, so a description copied across many rooms does not form its own topic. Rooms in
    `OUTLIER_TOPIC` are labelled with the rarest terms of their full description.
    """
    tokenized = with_terms(
        rooms.select("doc_key", "room_id", "description"), "description"
    )
    documents = materialize(
        tokenized.select("doc_key", "room_id", F.array_distinct("terms").alias("terms"))
    )
    corpus = documents.filter("size(terms) > 0").select(
        F.sort_array("terms").alias("terms")
    )
    corpus = materialize(corpus.distinct().sortWithinPartitions("terms"))
    if corpus.isEmpty():
        return documents.selectExpr(
            "doc_key", "room_id", "int(NULL) AS topic", "string(NULL) AS telling_terms"
        )

    stages = [
        HashingTF(inputCol="terms", outputCol="counts", numFeatures=term_buckets),
        IDF(inputCol="counts", outputCol="weights"),
        Normalizer(inputCol="weights", outputCol="features"),
    ]
    vectorizer = Pipeline(stages=stages).fit(corpus)
    model = fit_kmeans(
        vectorizer.transform(corpus).withColumn("weight", F.lit(1)), num_topics
    )

    topic_terms = F.broadcast(
        _distinctive_terms(model.transform(vectorizer.transform(corpus)))
    )
    assignments = model.transform(vectorizer.transform(documents)).join(
        topic_terms, "prediction", "left"
    )
    topic_expr = f"CASE WHEN arrays_overlap(terms, telling) THEN prediction WHEN size(terms) > 0 THEN {OUTLIER_TOPIC} END"
    assignments = materialize(
        assignments.selectExpr(
            "doc_key", "room_id", f"{topic_expr} AS topic", "terms", "telling"
        )
    )
    is_outlier = F.col("topic").eqNullSafe(OUTLIER_TOPIC)
    labelled = union_by_name(
        assignments.filter(~is_outlier),
        _highest_idf_terms(assignments.filter(is_outlier), corpus),
    )
    return labelled.selectExpr(
        "doc_key",
        "room_id",
        "topic",
        "IF(topic IS NULL, NULL, array_join(telling, ' ')) AS telling_terms",
    )


def _highest_idf_terms(documents: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return each document's highest-IDF terms, counted unhashed so that collisions cannot inflate frequencies."""
    doc_frequencies = (
        corpus.select(F.explode("terms").alias("term")).groupBy("term").count()
    )
    group_cols = ["doc_key", "room_id", "topic"]
    doc_terms = documents.select(*group_cols, F.explode("terms").alias("term"))
    return _collect_top_terms(
        join_lookup(doc_terms, doc_frequencies, "term"), F.asc("count"), group_cols
    )


def _distinctive_terms(assignments: DataFrame) -> DataFrame:
    """Return the terms whose relative document frequency in each topic most exceeds that in the rest of the corpus."""
    assignments = materialize(assignments.select("prediction", "terms"))
    topic_sizes = assignments.groupBy("prediction").agg(F.count("*").alias("texts"))
    doc_frequencies = (
        assignments.select("prediction", F.explode("terms").alias("term"))
        .groupBy("prediction", "term")
        .count()
    )
    out_of_topic_count = F.sum("count").over(Window.partitionBy("term")) - F.col(
        "count"
    )
    frequency_diff = F.col("count") / F.col("texts") - out_of_topic_count / F.greatest(
        assignments.count() - F.col("texts"), F.lit(1)
    )
    candidate_terms = (
        doc_frequencies.join(F.broadcast(topic_sizes), "prediction")
        .withColumn("lead", frequency_diff)
        .filter("lead > 0")
    )
    return _collect_top_terms(candidate_terms, F.desc("lead"), ["prediction"])


def _collect_top_terms(
    terms: DataFrame, order_by: Column, group_cols: list[str]
) -> DataFrame:
    top_terms = top_n(terms, NUM_TOP_TERMS, [order_by, "term"], "place", group_cols)
    return top_terms.groupBy(*group_cols).agg(
        F.expr("sort_array(collect_list(struct(place, term))).term AS telling")
    )


def run_description_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each room's type, inferred from the descriptions, with that type's distinctive terms."""
    return assign_description_topics(read_repartitioned(spark, data_dir, "rooms"))
