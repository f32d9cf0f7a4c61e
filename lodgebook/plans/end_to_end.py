"""End-to-end pipeline from raw documents to stay counts per room: load, export, then SQL report.

<base>/store/       the collections and their quarantined records
<base>/export/      the CSV tables
<base>/_finished/   a completion marker for each stage
"""

from pyspark.sql import DataFrame, SparkSession

from lodgebook import filesystem
from lodgebook.plans.export.sql_reports import STAYS_PER_ROOM_SQL, query_export
from lodgebook.plans.export.tables import export_tables
from lodgebook.plans.loading.load import load_collections
from lodgebook.plans.loading.store import DocumentStore
from lodgebook.scratch import create_scratch_dir
from lodgebook.sources.csv_export import EXPORT_SCHEMAS
from lodgebook.sources.tables import table_path


def documents_to_room_counts(
    spark: SparkSession, guests_path: str, rooms_path: str, base_path: str
) -> DataFrame:
    """Run the stages that have no completion marker under `base_path`, then query the exported CSV files.

    An interrupted stage restarts and overwrites its partial output. New input requires a new base path.
    """
    store_path = f"{base_path}/store"
    export_path = f"{base_path}/export"
    stages = {
        "load": lambda: load_collections(spark, guests_path, rooms_path, store_path),
        "export": lambda: export_tables(
            *DocumentStore(spark, store_path).collections(), export_path
        ),
    }
    for name, run_stage in stages.items():
        marker_path = f"{base_path}/_finished/{name}"
        if not filesystem.exists(spark, marker_path):
            run_stage()
            filesystem.touch(spark, marker_path)
    return query_export(spark, export_path, STAYS_PER_ROOM_SQL, EXPORT_SCHEMAS)


def run_documents_to_room_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incoming documents, export them as CSV and count stays per room."""
    input_paths = table_path(data_dir, "guest_feed"), table_path(data_dir, "room_files")
    return documents_to_room_counts(
        spark, *input_paths, create_scratch_dir(spark, "end-to-end")
    )
