"""End-to-end jobs of the valuation study: each reads one delivery's tables
from a data folder and returns (and, where noted, stores) its result."""
