"""Sources and sinks: raw table readers and stage tables."""

from ballotwise.sources.stages import (
    checkpoint_dir,
    new_run_dir,
    read_stage,
    stage_root,
    write_and_reload,
    write_stage,
)
from ballotwise.sources.tables import (
    CampaignTables,
    CsvExports,
    read_calendar,
    read_contributions,
    read_geo_pairs,
    read_requests,
    read_results,
    read_table,
    table_path,
    union_by_name,
)

__all__ = [
    "CampaignTables",
    "CsvExports",
    "checkpoint_dir",
    "new_run_dir",
    "read_calendar",
    "read_contributions",
    "read_geo_pairs",
    "read_requests",
    "read_results",
    "read_stage",
    "read_table",
    "stage_root",
    "table_path",
    "union_by_name",
    "write_and_reload",
    "write_stage",
]
