"""The property graph `(Client)-[STAYED]->(Room)`, as two vertex tables and an edge table.

Guest ids and room ids can collide, so a vertex is identified by the composite key of label and id.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgebook.operators.columns import union_by_name
from lodgebook.operators.joins import join_lookup, join_narrow_lookup, filter_by_keys
from lodgebook.plans.stays import deduplicate_rooms, guest_stays
from lodgebook.schemas import CARD_FIELDS, columns_ddl
from lodgebook.scratch import create_scratch_dir
from lodgebook.session import run_together
from lodgebook.sources.tables import read_collections
from lodgebook.sources.versioned import KeyedTable, Ledger

ELEMENT_KEYS = ("label", "element_id")

_CARD_COLUMNS = [field.column for field in CARD_FIELDS]
# The first column is the element's id. `room_key` is the key of the room document kept after deduplication.
_COLUMNS_BY_LABEL = {
    "Client": ["client_id", "arrival_date", *_CARD_COLUMNS, "degree"],
    "Room": ["room_id", "cost", "room_key", "degree"],
    "STAYED": ["doc_key", "client_id", "room_id", "duration"],
}
LABELS = tuple(_COLUMNS_BY_LABEL)


@dataclass(frozen=True)
class StayGraph:
    """A graph with no dangling edges or isolated vertices. `most_rooms` is an upper bound on the room count."""

    clients: DataFrame
    rooms: DataFrame
    stayed: DataFrame
    most_rooms: int

    def priced_edges(self) -> DataFrame:
        """Return each edge with its room's daily `cost` and the total `stay_cost`."""
        edges = join_narrow_lookup(
            self.stayed,
            self.rooms.select("room_id", "cost"),
            "room_id",
            self.most_rooms,
        )
        return edges.withColumn("stay_cost", F.expr("bigint(duration) * cost"))

    def triplets(self) -> DataFrame:
        """Return each edge joined with properties of its source and destination vertices."""
        client_names = self.clients.select("client_id", "last_name", "given_names")
        joined = join_lookup(self.priced_edges(), client_names, "client_id")
        return joined.select(
            "doc_key", *client_names.columns, "duration", "room_id", "cost", "stay_cost"
        )

    def elements(self) -> DataFrame:
        """Union all vertices and edges into one DataFrame keyed by `label` and `element_id`."""
        labelled_dfs = zip(_COLUMNS_BY_LABEL, (self.clients, self.rooms, self.stayed))
        combined = union_by_name(
            *(df.withColumn("label", F.lit(label)) for label, df in labelled_dfs)
        )
        return combined.selectExpr(
            "*", "coalesce(doc_key, string(client_id), string(room_id)) AS element_id"
        )


def build_graph(registrations: DataFrame, rooms: DataFrame) -> StayGraph:
    """Build the graph with one edge per stay.

    A guest vertex takes its arrival date and card from the guest's latest stay, including nulls. Each property is
    aggregated separately so that Spark can prune unused columns from the scan and the shuffle.
    """
    stays = guest_stays(registrations, rooms)
    latest_aggs = [
        F.max_by(column, "seq").alias(column)
        for column in ("arrival_date", *_CARD_COLUMNS)
    ]
    degree = F.count("*").alias("degree")
    room_degrees = (
        registrations.filter("client_id IS NOT NULL").groupBy("room_id").agg(degree)
    )
    room_properties = deduplicate_rooms(rooms, "price_per_day", "doc_key").toDF(
        "room_id", "cost", "room_key"
    )
    return StayGraph(
        clients=stays.select("client_id", "seq", "arrival_date", "card.*")
        .groupBy("client_id")
        .agg(*latest_aggs, degree),
        rooms=room_properties.join(room_degrees, "room_id"),
        stayed=stays.selectExpr(
            "doc_key", "client_id", "room_id", "duration_days AS duration"
        ),
        most_rooms=rooms.count(),
    )


class GraphStore:
    """A persisted graph partitioned by label. All three partitions are updated atomically to stay consistent."""

    def __init__(self, spark: SparkSession, path: str, ledger: Ledger | None = None):
        schema = f"""element_id string, client_id bigint, room_id bigint, arrival_date date, {columns_ddl(CARD_FIELDS)},
                     cost int, room_key string, duration int, degree bigint, label string"""
        self.table = KeyedTable(
            spark,
            path,
            schema,
            ELEMENT_KEYS,
            ledger or Ledger(spark, f"{path}/_changes"),
        )

    def replace(self, graph: StayGraph) -> None:
        """Overwrite the entire stored graph with `graph`."""
        self.table.replace(graph.elements(), partition_by="label")

    def read(self) -> StayGraph:
        """Read the latest version of the graph."""
        elements = self.table.read().withColumnRenamed("element_id", "doc_key")
        clients, rooms, stayed = (
            elements.filter(F.col("label") == label).select(*columns)
            for label, columns in _COLUMNS_BY_LABEL.items()
        )
        return StayGraph(clients, rooms, stayed, most_rooms=rooms.count())

    def amend(
        self,
        change_id: str,
        affected_ids: DataFrame,
        registrations: DataFrame,
        rooms: DataFrame,
    ) -> DataFrame:
        """Recompute affected elements from the updated collections as part of a change, and return their keys.

        The `doc_key`, `client_id` and `room_id` columns of `affected_ids` identify the edges, guests and rooms.
        """

        def rebuild_elements(label: str) -> tuple[DataFrame, DataFrame]:
            id_col = _COLUMNS_BY_LABEL[label][0]
            ids = affected_ids.select(id_col).dropna().distinct()
            elements = (
                build_graph(filter_by_keys(registrations, ids), rooms)
                .elements()
                .filter(F.col("label") == label)
            )
            return (
                ids.select(
                    F.lit(label).alias("label"),
                    F.col(id_col).cast("string").alias("element_id"),
                ),
                elements,
            )

        results = run_together(
            affected_ids.sparkSession,
            *(partial(rebuild_elements, label) for label in _COLUMNS_BY_LABEL),
        )
        keys, elements = (union_by_name(*dfs) for dfs in zip(*results))
        self.table.amend(change_id, keys, elements, partition_by="label")
        return keys


def run_graph_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the graph from the collections, save it, and return its vertices and edges."""
    graph = build_graph(*read_collections(spark, data_dir))
    store = GraphStore(spark, create_scratch_dir(spark, "graph"))
    store.replace(graph)
    return store.table.read().select(
        *ELEMENT_KEYS, "client_id", "room_id", "arrival_date", "cost", "duration"
    )


def run_client_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest registration card of each guest who stayed in a known room."""
    return build_graph(*read_collections(spark, data_dir)).clients


def run_room_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily cost and stay count of each room with at least one stay."""
    return build_graph(*read_collections(spark, data_dir)).rooms.drop("room_key")


def run_stayed_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one guest-to-room edge per stay, with its duration."""
    return build_graph(*read_collections(spark, data_dir)).stayed


def run_graph_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (guest, stay, room) triplets with the cost of each stay."""
    return build_graph(*read_collections(spark, data_dir)).triplets()
