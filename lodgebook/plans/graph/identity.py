"""Identity resolution: cluster the client ids that belong to the same person."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgebook.functions.labels import tidy
from lodgebook.functions.russian import fold_yo
from lodgebook.operators.components import connected_components, build_star_edges
from lodgebook.operators.joins import join_lookup
from lodgebook.scratch import materialize
from lodgebook.sources.tables import read_table

_MATCH_KEY_COLUMNS = ["birth_date", "kind", "first", "second"]


def _build_match_key(key_type: str, first: Column, second: Column) -> Column:
    return F.struct(
        F.lit(key_type).alias("kind"), first.alias("first"), second.alias("second")
    )


def resolve_guest_identities(registrations: DataFrame) -> DataFrame:
    """Map each client id to a `person_id` (the person's lowest id), with the person's id and registration counts.

    Two ids match when their cards share a birth date and either the identity document or the full name.
    Matching is transitive, so a person can be tracked across changes of both document and name.
    """
    with_client_id = registrations.filter("client_id IS NOT NULL")
    document_key = _build_match_key(
        "document",
        F.col("card.id_number").cast("string"),
        fold_yo(tidy("card.issuer_code")),
    )
    name_key = _build_match_key(
        "name", fold_yo(tidy("card.last_name")), fold_yo(tidy("card.given_names"))
    )
    match_keys = with_client_id.select(
        "client_id", "card.birth_date", F.inline(F.array(document_key, name_key))
    )
    edges = build_star_edges(
        materialize(match_keys.dropna().distinct()), _MATCH_KEY_COLUMNS, "client_id"
    )

    components = connected_components(edges).toDF("client_id", "component")
    clients = (
        with_client_id.groupBy("client_id")
        .count()
        .join(components, "client_id", "left")
    )
    clients = clients.withColumn("component", F.coalesce("component", "client_id"))
    persons = clients.groupBy("component").agg(
        F.min("client_id").alias("person_id"),
        F.count("*").alias("person_ids"),
        F.sum("count").alias("person_registrations"),
    )
    return join_lookup(clients, persons, "component").drop("count", "component")


def run_guest_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster client ids by person, across changes of surname and identity document."""
    return resolve_guest_identities(read_table(spark, data_dir, "registrations"))
