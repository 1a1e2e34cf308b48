"""Readers, schemas and writers for the input tables and stored outputs."""

from parcelscope.sources.schemas import (
    CPI_SCHEMA,
    TAX_REPORT_SCHEMA,
)
from parcelscope.sources.tables import Inputs

__all__ = ["CPI_SCHEMA", "TAX_REPORT_SCHEMA", "Inputs"]
