"""Reading the raw clinic tables under their declared schemas."""

from carelake.sources.tables import ClinicData, load_table, read_raw, table_path

__all__ = ["ClinicData", "load_table", "read_raw", "table_path"]
