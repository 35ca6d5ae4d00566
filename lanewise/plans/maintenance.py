"""Table maintenance: compact small files and vacuum data superseded by merges."""

from pyspark.sql import DataFrame

from lanewise.functions.expressions import named
from lanewise.sources.table import TARGET_FILE_BYTES, Table
from lanewise.sources.warehouse import Warehouse


def maintain(
    warehouse: Warehouse,
    table: Table,
    target_file_bytes: int = TARGET_FILE_BYTES,
    retained_versions: int = 0,
) -> list[str]:
    """Compact a warehouse table and keep only ``retained_versions`` previous versions.

    Table contents are unchanged, and folders referenced by the current edition are preserved. The
    library deletes only folders it wrote during this run. Superseded folders from earlier runs are
    returned so that the operator can apply their own retention policy.
    """
    pinned_folders = warehouse.published_folders()
    table.compact(target_file_bytes)
    table.free_superseded(retained_versions, pinned_folders)
    return table.superseded_folders(retained_versions, pinned_folders)


def storage_by_date(table: Table) -> DataFrame:
    """Count rows (``n_on_disk``) and files (``n_files``) per date, including superseded ones."""
    rows_per_file = table.read_all_files().groupBy(table.partition_by, "file").count()
    return rows_per_file.groupBy(table.partition_by).agg(
        *named(n_on_disk="sum(count)", n_files="count(*)")
    )
