"""Data lake tables maintained by the jobs, along with their schemas and write semantics."""

from crosscurrent.lake.layout import Lake
from crosscurrent.lake.partitions import GRAINS, Grain
from crosscurrent.lake.table import Table

__all__ = ["GRAINS", "Grain", "Lake", "Table"]
